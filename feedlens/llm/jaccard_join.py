"""Similarity join of texts on word n-grams by chosen paths.

Two texts are linked when the Jaccard similarity of their sets of five-word shingles
is at least 0.8.  The join finds the links in two steps.

1. *Candidates.*  Every distinct text gets a sketch of 64 sampled tokens (minimum
   hashes of its shingles).  Texts are split into buckets on one sampled token; buckets
   that stay large, as those of a passage that many texts quote, are split again on
   further sampled tokens, up to a fixed depth.  Small buckets are compared pair by
   pair on their sketches.  The split is repeated, each time on other tokens, until the
   target recall is reached.  Candidates form loose classes.
2. *Links.*  Each loose class meets once with its whole texts, which are compared
   exactly.  A large class is dealt out as pairs of blocks, so no task holds more than
   two blocks.  Counts and spanning edges leave a task, never pairs.

Exact copies of a text are joined as one text and get its result.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import components
from feedlens.llm.frames import byte_slices, saved, text_bytes, whole_groups
from feedlens.llm.words import find_words, shingles

SKETCH = 64
#: Tokens that each further split adds to a path, and the number of further splits.
SPLIT_TOKENS, SPLITS = 3, 3
#: Buckets up to this many texts are compared pair by pair.
SMALL_BUCKET = 48
#: Share of equal sketch tokens from which two texts are candidates; four standard
#: deviations below the similarity of a link.
LOOSE = 0.6
#: Texts and bytes of one block of a large class.
BLOCK_ROWS, BLOCK_BYTES = 1024, 4 << 20


def linked_classes(docs: DataFrame, width: int = 5, similarity: float = 0.8,
                   target_recall: float = 0.99) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): its class and number of links.

    Columns: doc_id, class_id (smallest doc_id among all texts connected by links),
    n_links (other distinct texts linked to this one), n_copies (rows with this text).

    Texts shorter than ``width`` words count as one shingle.  A text without words, or
    a null text, has no links; all such rows are copies of each other only if their
    texts are equal (null equals empty).  Repeated rows are copies.  Other columns of
    ``docs`` are ignored.  An empty table gives an empty result.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", *_text_key())
    texts = saved(keyed.select("doc_id", "k1", "k2", "text").mapInArrow(
        _sketcher(width), "doc_id long, k1 long, k2 long, n_bytes long, sketch array<int>")
        .groupBy("k1", "k2").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n_copies"),
                                 F.first("n_bytes").alias("n_bytes"), F.first("sketch").alias("sketch"))
        .withColumn("node", F.monotonically_increasing_id()))
    loose = components(_candidates(texts.where(F.size("sketch") > 0), similarity, target_recall))

    members = texts.drop("sketch").join(loose, "node")
    blocks = members.groupBy("root").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_ROWS), F.ceil(F.sum("n_bytes") / BLOCK_BYTES)).cast("int").alias("n"))
    own = F.pmod(F.xxhash64("node"), F.col("n")).cast("int")
    dealt = members.join(blocks, "root").withColumn("own", own).select(
        "k1", "k2", "first_id", "node", "own", F.explode(F.transform(
            F.sequence(F.lit(0), F.col("n") - 1),
            lambda other: F.struct(F.least("own", other).alias("low"), F.greatest("own", other).alias("high"),
                                   F.xxhash64("root", F.least("own", other), F.greatest("own", other)).alias("task")))
        ).alias("at")).select("k1", "k2", "first_id", "node", "own", "at.*")
    # One copy of each text is enough: the row that carries the smallest id.
    there = keyed.select(F.col("doc_id").alias("first_id"), "k1", "k2", "text")
    compared = saved(
        there.join(dealt, (there.k1 == dealt.k1) & (there.k2 == dealt.k2)
                   & there.first_id.eqNullSafe(dealt.first_id))
        .select("task", "node", "own", "low", "high", "text")
        .repartition("task").sortWithinPartitions("task", "node")
        .mapInArrow(_comparer(width, similarity), "node long, root long, links long"))
    classes = components(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))

    known = (texts.drop("sketch", "n_bytes").join(classes, "node", "left").join(links, "node", "left")
             .withColumn("root", F.coalesce("root", "node")))
    named = known.groupBy("root").agg(F.min("first_id").alias("class_id"))
    result = known.join(named, "root").select(
        "k1", "k2", "class_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), "n_copies")
    return keyed.drop("text").join(result, ["k1", "k2"]).select("doc_id", "class_id", "n_links", "n_copies")


def one_of_each_class(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row of each class of :func:`linked_classes`: the smallest doc_id."""
    kept = (linked_classes(docs, **options).where(F.col("doc_id").eqNullSafe(F.col("class_id")))
            .select(F.col("doc_id").alias("kept_id")).distinct())
    rows = docs.join(kept, docs["doc_id"].eqNullSafe(kept["kept_id"]), "left_semi")
    k1, k2 = _text_key()
    return (rows.withColumns({"__k1": k1, "__k2": k2}).dropDuplicates(["doc_id", "__k1", "__k2"])
            .drop("__k1", "__k2"))


def _text_key():
    """128 bits that identify a text (null: empty)."""
    text = F.coalesce("text", F.lit(""))
    return F.xxhash64(text).alias("k1"), F.xxhash64(F.lit(1), text).alias("k2")


def _sketcher(width: int):
    rng = np.random.default_rng(5)
    factors = rng.integers(0, 1 << 63, SKETCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = rng.integers(0, 1 << 63, SKETCH, dtype=np.uint64)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in byte_slices(batches):
            data, offsets = text_bytes(batch.column("text"))
            row, hashes = shingles(find_words(data, offsets), batch.num_rows, width)
            begins = np.flatnonzero(np.diff(row, prepend=-1))
            lowest = np.empty((len(begins), SKETCH), dtype=np.int32)
            for k in range(SKETCH if len(begins) else 0):
                values = ((hashes * factors[k] + shifts[k]) >> np.uint64(32)).astype(np.uint32)
                lowest[:, k] = np.minimum.reduceat(values, begins).view(np.int32)
            ends = np.zeros(batch.num_rows + 1, dtype=np.int32)
            ends[row[begins] + 1] = SKETCH
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "k1", "k2")), pa.array(np.diff(offsets)),
                 pa.ListArray.from_arrays(pa.array(np.cumsum(ends, dtype=np.int32)), pa.array(lowest.ravel()))],
                names=["doc_id", "k1", "k2", "n_bytes", "sketch"])

    return sketch


def runs_needed(similarity: float, target_recall: float) -> int:
    """Runs after which a pair of the given similarity, split once again after its
    first token, has met in a small bucket with the target probability."""
    meets = similarity ** (1 + SPLIT_TOKENS)
    return math.ceil(math.log(1 - target_recall) / math.log(1 - meets))


def _candidates(texts: DataFrame, similarity: float, target_recall: float) -> DataFrame:
    """Candidate links (a, b) between texts that share a path of sampled tokens."""
    runs = runs_needed(similarity, target_recall)
    sketches = texts.select("node", "sketch")
    paths = sketches.select("node", F.explode(F.array(*[
        F.xxhash64(F.lit(k), F.col("sketch")[k]) for k in range(runs)])).alias("path"))
    small, stars = [], []
    for depth in range(SPLITS + 1):
        sizes = paths.groupBy("path").agg(F.count("*").alias("n"), F.min("node").alias("low")).where("n > 1")
        shared = saved(paths.join(sizes, "path"))
        small.append(shared.where(F.col("n") <= SMALL_BUCKET).select("path", "node"))
        large = shared.where(F.col("n") > SMALL_BUCKET)
        if large.isEmpty():
            break
        if depth == SPLITS:
            # These share ten sampled tokens, so they are copies or nearly so.
            stars.append(large.select(F.col("node").alias("a"), F.col("low").alias("b")))
            break
        tokens = [F.element_at("sketch", (F.pmod(F.xxhash64("path", F.lit(k)), F.lit(SKETCH)) + 1).cast("int"))
                  for k in range(SPLIT_TOKENS)]
        paths = large.select("path", "node").join(sketches, "node").select(
            "node", F.xxhash64("path", *tokens).alias("path"))
    pairs = small[0]
    for more in small[1:]:
        pairs = pairs.union(more)
    found = (pairs.join(sketches, "node").repartition("path").sortWithinPartitions("path", "node")
             .mapInArrow(_matches, "a long, b long"))
    for star in stars:
        found = found.union(star)
    return found


def _matches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spanning links of the texts in each small bucket whose sketches agree."""
    for table in whole_groups(batches, "path"):
        path, node = (table.column(c).to_numpy() for c in ("path", "node"))
        sketch = table.column("sketch").combine_chunks().flatten().to_numpy().reshape(-1, SKETCH)
        left, right = [], []
        for gap in range(1, SMALL_BUCKET):
            first = np.flatnonzero(path[gap:] == path[:-gap])
            if not len(first):
                break
            alike = first[(sketch[first] == sketch[first + gap]).mean(axis=1) >= LOOSE]
            left.append(alike)
            right.append(alike + gap)
        if left:
            roots = _roots(len(node), np.concatenate(left), np.concatenate(right))
            linked = np.flatnonzero(roots != np.arange(len(node)))
            yield pa.RecordBatch.from_arrays([pa.array(node[linked]), pa.array(node[roots[linked]])], names=["a", "b"])


def _roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest position connected to each of ``size`` positions by the given links."""
    root = np.arange(size)
    while True:
        low = np.minimum(root[left], root[right])
        merged = root.copy()
        for ends in (left, right, root[left], root[right]):
            np.minimum.at(merged, ends, low)
        merged = merged[merged]
        if (merged == root).all():
            return root
        root = merged


def _comparer(width: int, similarity: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "task"):
            task = table.column("task").to_numpy()
            bounds = np.concatenate(([0], np.flatnonzero(task[1:] != task[:-1]) + 1, [len(task)]))
            for start, stop in zip(bounds[:-1], bounds[1:]):
                yield _compared(table.slice(start, stop - start).combine_chunks(), width, similarity)

    return compare


def _compared(group: pa.Table, width: int, similarity: float) -> pa.RecordBatch:
    """Exact links of one block, or between two blocks: node, a linked root, links."""
    node, place = np.unique(group.column("node").to_numpy(), return_index=True)
    own, low, high = (group.column(c).to_numpy()[place] for c in ("own", "low", "high"))
    text = group.column("text").combine_chunks().take(pa.array(place))
    rows, hashes = [], []
    for first, part in _numbered(byte_slices([pa.RecordBatch.from_arrays([text], names=["text"])])):
        row, shingle = shingles(find_words(*text_bytes(part.column("text"))), part.num_rows, width)
        rows.append(row + first)
        hashes.append(shingle)
    shared = shared_counts(np.concatenate(rows), np.concatenate(hashes), len(node))
    size = np.diag(shared)
    alike = shared >= similarity * (size[:, None] + size[None, :] - shared) - 1e-6
    np.fill_diagonal(alike, False)
    if low[0] != high[0]:
        alike &= own[:, None] != own[None, :]
    roots = _roots(len(node), *np.nonzero(alike))
    return pa.RecordBatch.from_arrays(
        [pa.array(node), pa.array(node[roots]), pa.array(alike.sum(axis=1))], names=["node", "root", "links"])


def _numbered(parts: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Each part with the number of rows before it."""
    first = 0
    for part in parts:
        yield first, part
        first += part.num_rows


def shared_counts(row: np.ndarray, value: np.ndarray, size: int, columns: int = 2048) -> np.ndarray:
    """Matrix of the numbers of distinct values that each two of ``size`` rows share."""
    order = np.lexsort((row, value))
    row, value = row[order], value[order]
    fresh = np.concatenate(([True], (row[1:] != row[:-1]) | (value[1:] != value[:-1])))
    row, value = row[fresh], value[fresh]
    column = np.cumsum(np.concatenate(([0], value[1:] != value[:-1])))
    total = np.zeros((size, size), dtype=np.float64)
    total[np.diag_indices(size)] = np.bincount(row, minlength=size)
    # Values of a single row add nothing off the diagonal.
    common = np.bincount(column)[column] > 1
    row, column = row[common], column[common]
    if len(row):
        _, column = np.unique(column, return_inverse=True)
        off = np.zeros_like(total)
        for start in range(0, column[-1] + 1, columns):
            first, last = np.searchsorted(column, (start, start + columns))
            present = np.zeros((size, columns), dtype=np.float32)
            present[row[first:last], column[first:last] - start] = 1
            off += present @ present.T
        np.fill_diagonal(off, total.diagonal())
        total = off
    return total
