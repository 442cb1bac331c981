"""Date-keyed tables maintained from logs read as streams.

Every stream runs through ``foreachBatch`` with a checkpoint, so Spark tracks
which input each micro-batch consumed and replays an unfinished batch after a
restart.  Partial aggregates of every date are kept in one of two slots.  A batch

1. merges its own partial aggregates with the stored ones of the dates it touches
   and writes them into the date's other slot;
2. recomputes the result rows of those dates from the merged aggregates, replacing
   their partitions of the result table.

The slot that a batch reads stays as it is until the next batch is done, so a
replayed batch starts from the same aggregates and gives the same ones.  However
many batches arrive, a date has two stored partitions.

Late rows join the aggregates of their own date, however late they arrive.  Exact
distinct counts stay exact: the aggregates keep distinct (date, user) keys, which
is the state exact DAU needs.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import session
from feedlens.sources import sinks, tables


def read_stream(spark: SparkSession, data_dir: str, name: str, declared: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` of ``data_dir`` read as a stream of its files, in arrival order.

    A table stored as a folder streams its files; a table stored as a single file
    streams the data folder filtered to that file name.
    """
    path = tables.table_path(data_dir, name)
    reader = spark.readStream.schema(declared)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not session.is_folder(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def merged(aggregates: DataFrame, measures: Collection[str]) -> DataFrame:
    """Partial aggregates with one row per key; every column but ``measures`` is a key."""
    keys = [c for c in aggregates.columns if c not in measures]
    return aggregates.groupBy(*keys).agg(*[F.sum(m).alias(m) for m in measures]).select(*aggregates.columns)


def date_keyed_writer(location: str, date_col: str, measures: Collection[str],
                      contribute: Callable[[DataFrame], DataFrame],
                      recompute: Callable[[DataFrame], DataFrame],
                      small_result: bool = False):
    """A ``foreachBatch`` function maintaining ``<location>/result`` by ``date_col``.

    ``contribute`` turns a micro-batch into partial aggregates carrying
    ``date_col``, whose columns ``measures`` add up; ``recompute`` turns the merged
    aggregates of some dates into their result rows.  ``small_result`` writes each
    result date from one task (for results of a few hundred rows per date).
    """
    aggregates = f"{location}/aggregates"
    result = f"{location}/result"

    def in_slots(slots: dict) -> Column:
        # Reads partition columns only, so other dates and slots are not scanned.
        place = F.concat_ws("/", F.col(date_col).cast("string"), F.col("slot").cast("string"))
        return place.isin([f"{date}/{slot}" for date, slot in slots.items()])

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = contribute(batch).persist()
        try:
            touched = [r[0] for r in part.select(date_col).distinct().collect()]
            if not touched:
                return
            schema = T.StructType([*part.schema.fields, T.StructField("batch", T.LongType()),
                                   T.StructField("slot", T.IntegerType())])
            current, state = {}, part
            if session.path_exists(spark, aggregates):
                stored = spark.read.schema(schema).parquet(aggregates)
                newest = (stored.where(F.col(date_col).isin(touched) & (F.col("batch") < batch_id))
                          .groupBy(date_col).agg(F.max_by("slot", "batch")).collect())
                current = {date: slot for date, slot in newest}
                state = part.unionByName(stored.where(in_slots(current)).drop("batch", "slot"))
            following = {date: 1 - current.get(date, 1) for date in touched}
            slot = F.col(date_col).isin([date for date, place in following.items() if place]).cast("int")
            (sinks.clustered_for_write(merged(state, measures), date_col)
             .withColumn("batch", F.lit(batch_id).cast("long")).withColumn("slot", slot)
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy(date_col, "slot").parquet(aggregates))
            rows = recompute(spark.read.schema(schema).parquet(aggregates)
                             .where(in_slots(following)).drop("batch", "slot"))
            sinks.replace_partitions(rows, result, date_col, touched, compact=small_result)
        finally:
            part.unpersist()

    return handle


def run_to_end(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler`` and stop."""
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def read_result(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """The maintained result table (no rows before the first batch)."""
    if not session.path_exists(spark, f"{location}/result"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{location}/result")
