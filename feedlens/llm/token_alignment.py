"""Aligns the tokens of two vocabularies over the same text, and counts which tokens share bytes.

Both tokenizers report character spans.  Those are the coarse cuts; where a character is spread over
several tokens, the bytes that each token stands for give the exact ends.  Neither vocabulary has a
token that runs across a space after a visible character, so texts are cut there and every
distinct part is aligned once.
"""

from __future__ import annotations

import gc
import os
import re
import uuid
from collections.abc import Iterable, Iterator
from hashlib import sha256
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from feedlens.llm.frames import byte_slices
from feedlens.session import checkpoint_dir

#: Parts that a worker remembers before it drops the rare ones, and new parts that it aligns in one step.
REMEMBERED, STEP = 150_000, 1 << 13
#: New parts that are joined again for the tokenizers, which take long over many short texts.
JOINED = 64
#: Text bytes that are cut into parts at once, and parts in a block of texts.
SLICE_BYTES, BLOCK_PARTS = 1 << 19, 1 << 20
#: Blocks that are read at once, and blocks in a task; a block has some megabytes.
READ_BLOCKS, TASK_BLOCKS = 4, 16
#: A space that can be cut at: the character before is visible, and text follows.
_CUT = re.compile(r" (?<=[^\s▁] )(?=.)", re.DOTALL)

_COUNTS = ["n_a", "n_b", "n_groups", "n_links"]


def byte_model(path: str | None = None) -> str:
    """Path of vocabulary A: ``path``, or the byte-level BPE in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model(path: str | None = None) -> str:
    """Path of vocabulary B: ``path``, or the SentencePiece BPE in the folder TOKENIZER_DIR."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def byte_letters() -> dict[str, int]:
    """The letter that a byte-level vocabulary writes for each byte.

    Visible Latin-1 characters stand for themselves; the other bytes take the letters from U+0100 on, in order.
    """
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(visible)]
    return {chr(b): b for b in visible} | {chr(0x100 + k): b for k, b in enumerate(others)}


class PartAligner:
    """Aligns text parts, each with a space in front, and remembers the results.

    For part ``k``: ``counts[k]`` holds its tokens in A and B, groups and links; ``groups[k]`` the ids of
    each group; its links are ``links[ends[k - 1]:ends[k]]``, as A id * 2**32 + B id.
    """

    def __init__(self, model_a: str, model_b: str):
        # Spark runs one task on each core; threads of the tokenizer would only take memory.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.a = Tokenizer.from_file(model_a)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=model_b)
        letters = byte_letters()
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for entry, k in self.a.get_vocab().items():
            self.bytes_a[k] = bytes(letters[c] for c in entry) if all(c in letters for c in entry) else entry.encode()
        self.bytes_b = [bytes([int(self.b.id_to_piece(k)[3:5], 16)]) if self.b.is_byte(k)
                        else self.b.id_to_piece(k).replace("▁", " ").encode() for k in range(self.b.vocab_size())]
        self.sizes = [np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b)]
        # Ids as text, with the sign that follows: inside a group, at its end, and at the end of a part.
        self.names = [np.array([f"{k}{sign}" for sign in signs for k in range(len(table))], dtype=object)
                      for table, signs in ((self.bytes_a, ",|"), (self.bytes_b, (",", ";", ";\n")))]
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.counts = np.zeros((0, 4), dtype=np.int64)
        self.ends = np.zeros(0, dtype=np.int64)
        self.links = np.zeros(0, dtype=np.int64)

    def pairs_of(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All links of some parts, one part after the other, and the number of each part's links."""
        sizes = self.counts[places, 3]
        return self.links[np.repeat(self.ends[places] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())], sizes

    def forget_rare(self, places: np.ndarray) -> None:
        """Once there are many parts, keep only those that stand in ``places`` more than twice."""
        if len(self.known) <= REMEMBERED:
            return
        kept = np.flatnonzero(np.bincount(places, minlength=len(self.known)) > 2)
        parts = list(self.known)
        self.links, sizes = self.pairs_of(kept)
        self.counts, self.ends = self.counts[kept], np.cumsum(sizes)
        self.groups = [self.groups[k] for k in kept.tolist()]
        self.known = {parts[k]: place for place, k in enumerate(kept.tolist())}

    def places(self, parts: list[str]) -> np.ndarray:
        """Number of each part in the memory; new ones are aligned first."""
        new = [part for part in dict.fromkeys(parts) if part not in self.known]
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        # Spans are many small tuples without cycles; a search for cycles would take a third of the time.
        gc.disable()
        for start in range(0, len(new), STEP):
            self._align(new[start:start + STEP])
        gc.enable()
        return np.fromiter(map(self.known.__getitem__, parts), dtype=np.int64, count=len(parts))

    @staticmethod
    def _exact_ends(starts, stops, sizes, first, byte_at):
        """Byte ends of tokens from their character spans and the bytes that they stand for.

        A token's span gives its end, unless the next one starts within its last character or the
        span is empty, as it is for all but the last byte of a character.
        """
        shared = (stops == starts) & ~first
        shared[:-1] |= starts[1:] < stops[:-1]
        shared &= ~np.append(first[1:], True)
        total = np.cumsum(sizes)
        last_sure = np.maximum.accumulate(np.where(shared, -1, np.arange(len(starts))))
        shift = np.where(last_sure >= 0, byte_at[stops[last_sure]] - total[last_sure], 0)
        return total + shift

    def _encoded(self, texts: list[str]) -> tuple[list, list]:
        """Ids and character spans of texts that start with a space, in A and in B."""
        found_a = self.a.encode_batch(texts, add_special_tokens=False)
        # Vocabulary B adds the space itself.
        found_b = self.b.encode([text[1:] for text in texts], return_type="offset_mapping", num_threads=1)
        return [(e.ids, e.offsets) for e in found_a], [(e["ids"], e["offsets"]) for e in found_b]

    def _joined(self, parts: list[str]) -> Iterator[list[str]]:
        """Runs of parts that can be cut again where they are joined: all but the last end in a visible character."""
        start = 0
        for stop, part in enumerate(parts, 1):
            if stop - start == JOINED or stop == len(parts) or part[-1].isspace() or part[-1] == "▁":
                yield parts[start:stop]
                start = stop

    def _align(self, parts: list[str]) -> None:
        runs = list(self._joined(parts))
        texts = [" " + " ".join(run) for run in runs]
        found = self._encoded(texts)
        good = self._same_bytes(texts, *found)
        if not all(good):
            # A part whose bytes change must not spoil those that it was joined with.
            runs = [run for whole, same in zip(runs, good) for run in ([whole] if same else [[part] for part in whole])]
            texts = [" " + " ".join(run) for run in runs]
            found = self._encoded(texts)
            good = self._same_bytes(texts, *found)
        whole = "".join(texts)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        text_start = np.cumsum(lengths) - lengths
        codes = np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        byte_at = np.concatenate(([0], np.cumsum(1 + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000))))
        part_end = byte_at[np.cumsum(np.fromiter(map(len, parts), dtype=np.int64, count=len(parts)) + 1)]
        sides = []
        for side, encoded in enumerate(found):
            counts = np.fromiter((len(ids) for ids, _ in encoded), dtype=np.int64, count=len(encoded))
            flat = np.fromiter(chain.from_iterable(ids for ids, _ in encoded), dtype=np.int64, count=counts.sum())
            span = np.fromiter(chain.from_iterable(chain.from_iterable(spans for _, spans in encoded)),
                               dtype=np.int64, count=2 * len(flat))
            # Vocabulary B counts characters from after the space that it adds.
            base = np.repeat(text_start + side, counts)
            first = np.zeros(len(flat), dtype=bool)
            first[(np.cumsum(counts) - counts)[counts > 0]] = True
            ends = self._exact_ends(span[::2] + base, span[1::2] + base, self.sizes[side][flat], first, byte_at)
            keep = np.repeat(good, counts)
            sides.append((flat[keep], ends[keep]))
        (ids_a, end_a), (ids_b, end_b) = sides
        # Both lists of ends rise, so sorting them together is a merge; an end found twice is a cut.
        ends = np.sort(np.concatenate((end_a, end_b)), kind="stable")
        again = ends[1:] == ends[:-1]
        cuts, overlaps = ends[1:][again], ends[np.append(True, ~again)[:len(ends)]]
        links = (ids_a[np.searchsorted(end_a, overlaps)] << 32) | ids_b[np.searchsorted(end_b, overlaps)]
        per_part = [np.diff(np.searchsorted(x, part_end, side="right"), prepend=0) for x in (end_a, end_b, cuts, overlaps)]
        self.counts = np.concatenate((self.counts, np.stack(per_part, axis=1)))
        self.ends = np.concatenate((self.ends, len(self.links) + np.cumsum(per_part[3])))
        self.links = np.concatenate((self.links, links))
        # Ids in group order, those of A before those of B, as one text with a line for each part.
        group_a, group_b = np.searchsorted(cuts, end_a), np.searchsorted(cuts, end_b)
        sign_b = (cuts[group_b] == end_b).astype(np.int64)
        sign_b[np.cumsum(per_part[1])[per_part[1] > 0] - 1] = 2
        names = np.concatenate((self.names[0][ids_a + (cuts[group_a] == end_a) * len(self.bytes_a)],
                                self.names[1][ids_b + sign_b * len(self.bytes_b)]))
        order = np.argsort(np.concatenate((2 * group_a, 2 * group_b + 1)), kind="stable")
        lines = iter("".join(names[order].tolist()).split("\n"))
        self.groups.extend(next(lines) if found else "" for found in per_part[1].tolist())

    def _same_bytes(self, texts: list[str], found_a: list, found_b: list) -> list[bool]:
        """Whether both vocabularies give back the bytes of each text."""
        return [b"".join(map(self.bytes_a.__getitem__, a)) == text.encode() == b"".join(map(self.bytes_b.__getitem__, b))
                for text, (a, _), (b, _) in zip(texts, found_a, found_b)]


@lru_cache(maxsize=1)
def part_aligner(model_a: str, model_b: str) -> PartAligner:
    """The aligner for these vocabularies; a worker keeps it over its tasks."""
    return PartAligner(model_a, model_b)


def _aligned(batches: Iterable[pa.RecordBatch], model_a: str, model_b: str):
    """For each slice of rows: doc ids, the aligner, part numbers of all texts in order, and parts per text.

    Texts whose bytes one of the vocabularies changes have no parts.
    """
    aligner = part_aligner(model_a, model_b)
    for batch in byte_slices(batches, budget=SLICE_BYTES):
        split = [_CUT.split(text) if text else [] for text in batch.column("text").to_pylist()]
        places = aligner.places(list(chain.from_iterable(split)))
        counts = np.fromiter(map(len, split), dtype=np.int64, count=len(split))
        owner = np.repeat(np.arange(len(split)), counts)
        bad = np.zeros(len(split), dtype=bool)
        bad[owner[aligner.counts[places, 0] == 0]] = True
        yield batch.column("doc_id"), aligner, places[~bad[owner]], np.where(bad, 0, counts)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sums of runs of ``values`` with the given lengths, which may be 0."""
    total = np.concatenate((np.zeros((1, *values.shape[1:]), dtype=np.int64), np.cumsum(values, axis=0)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def _group_texts(aligner: PartAligner, places: np.ndarray, counts: np.ndarray) -> Iterator[str]:
    found = list(map(aligner.groups.__getitem__, places.tolist()))
    stop = 0
    for count in counts.tolist():
        yield "".join(found[stop:stop + count])[:-1]
        stop += count


def aligned_tokens(docs: DataFrame, model_a: str | None = None, model_b: str | None = None) -> DataFrame:
    """Token groups of every text: doc_id, n_a, n_b, n_groups, n_links, groups.

    A group ends wherever tokens of both vocabularies end at the same byte of a space and the text;
    ``groups`` writes it as ``a1,a2|b1;a3|b2,b3``.  A link is a pair of tokens that share a byte.
    Null and empty texts, and those whose bytes a vocabulary changes, have no tokens and empty
    groups.  Every row is handled on its own; other columns are ignored.
    """
    paths = byte_model(model_a), piece_model(model_b)

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for doc_id, aligner, places, counts in _aligned(batches, *paths):
            sums = _sums(aligner.counts[places], counts)
            yield pa.RecordBatch.from_arrays(
                [doc_id, *(pa.array(sums[:, k]) for k in range(4)),
                 pa.array(_group_texts(aligner, places, counts), pa.string())], names=["doc_id", *_COUNTS, "groups"])
            aligner.forget_rare(places)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string")


def aligned_blocks(docs: DataFrame, model_a: str | None = None, model_b: str | None = None) -> DataFrame:
    """Align all texts and store the links in blocks of some megabytes of text, one row each.

    A block lists its texts, its distinct parts with their id pairs, and how often each pair is
    linked in it.  It is written to the shared checkpoint folder, as later steps read it more than once.
    """
    paths = byte_model(model_a), piece_model(model_b)
    text_type = pa.struct([("doc_id", pa.int64()), *((name, pa.int64()) for name in _COUNTS),
                           ("n_parts", pa.int64()), ("groups_sha256", pa.string())])
    pair_type = pa.struct([("a", pa.int32()), ("b", pa.int32()), ("links", pa.int64())])

    def block(number: int, aligner: PartAligner, texts: list[pa.StructArray], places: np.ndarray) -> pa.RecordBatch:
        used, parts, times = np.unique(places, return_inverse=True, return_counts=True)
        links, sizes = aligner.pairs_of(used)
        pairs, part_pairs = np.unique(links, return_inverse=True)
        linked = np.bincount(part_pairs, weights=np.repeat(times, sizes), minlength=len(pairs)).astype(np.int64)
        pairs = pa.StructArray.from_arrays(
            [pa.array((pairs >> 32).astype(np.int32)), pa.array((pairs & 0xFFFFFFFF).astype(np.int32)), pa.array(linked)],
            fields=list(pair_type))
        columns = {"texts": pa.concat_arrays(texts), "parts": pa.array(parts.astype(np.int32)), "pairs": pairs,
                   "part_sizes": pa.array(sizes.astype(np.int32)), "part_pairs": pa.array(part_pairs.astype(np.int32))}
        return pa.RecordBatch.from_arrays(
            [pa.array([number]), *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x) for x in columns.values())],
            names=["block", *columns])

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        texts, found, aligner = [], [], None
        for doc_id, aligner, places, counts in _aligned(batches, *paths):
            sums = _sums(aligner.counts[places], counts)
            digests = [text and sha256(text.encode()).hexdigest() for text in _group_texts(aligner, places, counts)]
            texts.append(pa.StructArray.from_arrays(
                [doc_id, *(pa.array(sums[:, k]) for k in range(4)), pa.array(counts), pa.array(digests, pa.string())],
                fields=list(text_type)))
            found.append(places.astype(np.int32))
            if len(aligner.known) > REMEMBERED or sum(map(len, found)) > BLOCK_PARTS:
                places = np.concatenate(found)
                yield block(number, aligner, texts, places)
                aligner.forget_rare(places)
                texts, found, number = [], [], number + 1
        if texts:
            yield block(number, aligner, texts, np.concatenate(found))

    folder = f"{checkpoint_dir(docs.sparkSession).rstrip('/')}/aligned-{uuid.uuid4().hex}"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        align, "block long, texts array<struct<doc_id: long, n_a: long, n_b: long, n_groups: long, n_links: long, "
               "n_parts: long, groups_sha256: string>>, parts array<int>, pairs array<struct<a: int, b: int, links: long>>, "
               "part_sizes array<int>, part_pairs array<int>"
    ).write.option("parquet.block.row.count.limit", READ_BLOCKS).parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def linked_ids(blocks: DataFrame) -> DataFrame:
    """How often each pair of ids is linked in all texts: a, b, links, best.

    ``best`` marks the pairs with the most links of their B id, ties included: a map from one vocabulary to the other.
    """
    pairs = blocks.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("links").alias("links"))
    # A B id has at most as many pairs as vocabulary A has ids.
    return pairs.withColumn("best", F.col("links") == F.max("links").over(Window.partitionBy("b")))


def alignment_report(docs: DataFrame, model_a: str | None = None, model_b: str | None = None) -> DataFrame:
    """How each text's tokens align, weighed by the links of all texts.

    Columns: doc_id, n_a, n_b, n_groups, n_links as in ``aligned_tokens``; n_best, the links whose id pair is the
    best of its B id; count_sum, the links that each link's pair has in all texts, summed;
    groups_sha256 of the groups ('' without tokens).  Nulls and repeated rows are as there.
    """
    blocks = aligned_blocks(docs, model_a, model_b)
    wanted = blocks.select("block", F.posexplode("pairs").alias("at", "pair")).select("block", "at", "pair.a", "pair.b")
    values = wanted.join(linked_ids(blocks), ["a", "b"]).select(F.col("block").alias("of_block"), "at", "links", "best")

    def weigh(block: pa.Table, values: pa.Table) -> pa.Table:
        block = {name: block.column(name).combine_chunks().flatten() for name in ("texts", "parts", "part_sizes", "part_pairs")}
        weights = np.zeros((len(values), 2), dtype=np.int64)
        at = values.column("at").to_numpy()
        weights[at, 0], weights[at, 1] = values.column("best").to_numpy(), values.column("links").to_numpy()
        parts = _sums(weights[block["part_pairs"].to_numpy()], block["part_sizes"].to_numpy())
        texts = dict(zip([field.name for field in block["texts"].type], block["texts"].flatten()))
        sums = _sums(parts[block["parts"].to_numpy()], texts["n_parts"].to_numpy())
        columns = {name: texts[name] for name in ("doc_id", *_COUNTS)}
        return pa.table(columns | {"n_best": sums[:, 0], "count_sum": sums[:, 1], "groups_sha256": texts["groups_sha256"]})

    # Blocks are large rows: the number of tasks follows theirs, so that a task holds as much for any number of texts.
    tasks = blocks.count() // TASK_BLOCKS + 1
    blocks, values = blocks.drop("pairs").repartition(tasks, "block"), values.repartition(tasks, "of_block")
    return (blocks.groupBy("block").cogroup(values.groupBy("of_block")).applyInArrow(
        weigh, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"))
