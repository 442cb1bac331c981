"""Helpers shared by the corpus operators: tables, samples, lineage cuts, Arrow batches."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import checkpoint_dir

#: Bytes of text that one vectorised step works on.  Intermediate arrays take
#: some 50 times as much, which keeps a Python worker near 100 MB.
SLICE_BYTES = 2 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of the folder ``folder``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most ``max_rows`` rows, chosen by a hash of column ``key``.

    A smaller table is returned whole.  The choice does not depend on how rows are
    partitioned, so a model fitted on the sample is the same in every run.
    """
    total = df.count()
    if total <= max_rows:
        return df
    share = int(0.95 * max_rows / total * (1 << 30))
    return df.where(F.pmod(F.xxhash64(F.lit(7), F.col(key)), F.lit(1 << 30)) < share).limit(max_rows)


def labelled_texts(documents: DataFrame, labels: DataFrame, label: str, fold: tuple[int, int],
                   max_rows: int) -> tuple[list[str], np.ndarray]:
    """A bounded sample of labelled texts outside a held-out fold, with their 0/1 labels.

    ``fold`` is (modulus, remainder): rows whose crc32 of the document id, as text,
    leaves that remainder are never learned from.
    """
    known = (labels.where(F.col(label).isNotNull() & ~in_fold("doc_id", fold))
             .select("doc_id", F.col(label).cast("int").alias("label")))
    known = bounded_sample(known.groupBy("doc_id").agg(F.max("label").alias("label")), "doc_id", max_rows)
    rows = (documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")
            .toArrow().to_pandas().drop_duplicates().sort_values(["doc_id", "text"]))
    return rows["text"].fillna("").tolist(), rows["label"].to_numpy(dtype=np.float64)


def in_fold(column: str, fold: tuple[int, int]):
    """Whether crc32 of ``column`` as text leaves the fold's remainder; null ids never do."""
    modulus, remainder = fold
    return F.coalesce(F.crc32(F.col(column).cast("string").cast("binary")) % modulus == remainder, F.lit(False))


def byte_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                budget: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Split batches into runs of rows whose ``column`` holds at most ``budget`` bytes.

    A longer text forms a slice of its own and stays whole.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends = np.cumsum(sizes.astype(np.int64))
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + budget, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column as one array, and each row's offsets (null: empty)."""
    filled = pc.fill_null(column, "").cast(pa.large_string())
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    values = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    return values[bounds[0]:bounds[-1]], bounds - bounds[0]


def whole_groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup sorted batches so that no run of equal ``key`` values is split.

    The input must be sorted by ``key`` within the partition.  Only the rows of the
    last, possibly unfinished group are held back between batches.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        changes = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        if held and held[-1].column(key)[-1].as_py() != keys[0]:
            yield pa.Table.from_batches(held)
            held = []
        if len(changes):
            yield pa.Table.from_batches([*held, batch.slice(0, changes[-1])])
            held = [batch.slice(changes[-1])]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)
