"""Incremental landing of newly arrived feed rows into a date-partitioned table.

Each run takes the rows whose ``inserted_at`` is later than the load mark of the
previous run (all rows on the first run) and no later than the newest
``inserted_at`` seen at the start of this run, and lands them in the partition
of their event date -- late rows go to old partitions.

The rows of a run are written under ``batch=<previous mark>`` inside their date
partitions, with dynamic partition overwrite.  The new mark is stored only after
the rows are committed.  A run stopped before storing its mark is simply run
again from the same previous mark: it rewrites exactly its own batch partitions,
so no row is lost or doubled however runs, stops and restarts interleave.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas, session
from feedlens.functions import dates
from feedlens.sources import sinks, tables

#: One row per run: its batch name and the epoch microseconds it landed up to.
MARK_SCHEMA = "batch string, loaded_until_micros bigint"


def _marks(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(MARK_SCHEMA).parquet(location)


def last_mark(spark: SparkSession, location: str):
    """The ``inserted_at`` (epoch microseconds) up to which rows are landed, or None."""
    if not session.path_exists(spark, f"{location}/marks"):
        return None
    return _marks(spark, f"{location}/marks").agg(F.max("loaded_until_micros")).first()[0]


def land_new_rows(spark: SparkSession, feed: DataFrame, location: str) -> int:
    """One landing run; returns the number of batches written (0 or 1)."""
    previous = last_mark(spark, location)
    after = lambda micros: F.col("inserted_at") > F.timestamp_micros(F.lit(micros))
    pending = feed if previous is None else feed.where(after(previous))
    upper = pending.agg(F.max(F.unix_micros("inserted_at"))).first()[0]
    if upper is None:
        return 0
    batch = "initial" if previous is None else str(previous)
    rows = (pending.where(~after(upper))
            .withColumn("event_date", dates.utc_date("time"))
            .withColumn("batch", F.lit(batch)))
    (sinks.clustered_for_write(rows, "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("event_date", "batch").parquet(f"{location}/rows"))
    store_mark(spark, location, batch, upper)
    return 1


def store_mark(spark: SparkSession, location: str, batch: str, upper: int) -> None:
    """Record that rows up to ``upper`` (epoch microseconds) are landed."""
    (spark.createDataFrame([(batch, upper)], MARK_SCHEMA)
     .write.mode("append").parquet(f"{location}/marks"))


def landed_table(spark: SparkSession, location: str) -> DataFrame:
    """The landed feed rows with their ``event_date``."""
    columns = [f.name for f in schemas.FEED_ACTIONS.fields]
    schema = ", ".join([f"{f.name} {f.dataType.simpleString()}" for f in schemas.FEED_ACTIONS.fields]
                       + ["event_date date", "batch string"])
    return spark.read.schema(schema).parquet(f"{location}/rows").select(*columns, "event_date")


def feed_log_incremental_landing(spark: SparkSession, data_dir: str,
                                 output_dir: str | None = None) -> DataFrame:
    """Land every feed row not landed before and return the landed table."""
    location = output_dir or session.default_output_dir(spark, "feed_landing", data_dir)
    land_new_rows(spark, tables.scan_feed(spark, data_dir), location)
    return landed_table(spark, location)
