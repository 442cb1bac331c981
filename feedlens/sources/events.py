"""The clean event table: every feed event once, however often the log delivered it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import schemas, session
from feedlens.functions import dates
from feedlens.sources import sinks, tables

#: Columns that tell one event from another: all but the time of delivery.
EVENT_COLUMNS = [name for name in schemas.FEED_ACTIONS.fieldNames() if name != "inserted_at"]

#: Log rows that one task folds together.  Nearly all are events of their own, so a task remembers about as many.
TASK_ROWS = 500_000


def distinct_events(feed: DataFrame) -> DataFrame:
    """One row per event with its first and last delivery and their number.

    Rows that agree in every column but ``inserted_at`` are deliveries of one event;
    NULL agrees with NULL.  The number of tasks follows the rows of the log, so that the memory of a task does not.
    """
    tasks = feed.count() // TASK_ROWS + 1
    return feed.repartition(tasks, *EVENT_COLUMNS).groupBy(*EVENT_COLUMNS).agg(
        F.min("inserted_at").alias("first_inserted_at"), F.max("inserted_at").alias("last_inserted_at"),
        F.count("*").alias("deliveries"))


def feed_log_deduplicate(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Store the distinct events of the feed log, partitioned by event date, and return them."""
    location = output_dir or session.default_output_dir(spark, "feed_events", data_dir)
    events = distinct_events(tables.scan_feed(spark, data_dir))
    dated = events.withColumn("event_date", dates.utc_date("time"))
    (sinks.clustered_for_write(dated, "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("event_date").parquet(location))
    return spark.read.schema(dated.schema).parquet(location).select(*events.columns)


# Expected-result SQL (DuckDB dialect) over views named after the tables.

FEED_LOG_DEDUPLICATE_SQL = f"""
SELECT {', '.join(EVENT_COLUMNS)}, MIN(inserted_at) AS first_inserted_at,
       MAX(inserted_at) AS last_inserted_at, COUNT(*) AS deliveries
FROM feed_actions GROUP BY {', '.join(EVENT_COLUMNS)}
"""
