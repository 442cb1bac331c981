"""Validated reads of the logs: clean rows and a quarantine with reasons.

Each row is checked against an ordered list of rules and tagged with the first
rule it breaks (``reason`` is NULL for a valid row).  Valid rows go to a clean
table and failing rows, unchanged and with their reason, to a quarantine table,
both partitioned by event date and written in one pass.  Valid plus
quarantined rows are exactly the input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import schemas, session
from feedlens.functions import dates
from feedlens.sources import sinks, tables


def _launched(ts: str) -> Column:
    return F.col(ts) >= F.lit(dates.utc_midnight(dates.LAUNCH_DATE))


def feed_rules() -> list[tuple[str, Column]]:
    """Ordered (reason, failing condition) rules of a feed row."""
    return [
        ("missing_key", F.col("user_id").isNull() | F.col("post_id").isNull()
         | F.col("time").isNull()),
        ("before_launch", ~_launched("time")),
        ("bad_action", F.col("action").isNull() | ~F.col("action").isin("view", "like")),
    ]


def message_rules() -> list[tuple[str, Column]]:
    """Ordered (reason, failing condition) rules of a message row."""
    return [
        ("missing_key", F.col("user_id").isNull() | F.col("time").isNull()),
        ("before_launch", ~_launched("time")),
        ("missing_receiver", F.col("receiver_id").isNull()),
    ]


def with_reason(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """Adds ``reason``: the first rule the row breaks, NULL when it breaks none."""
    reason = F.lit(None).cast("string")
    for name, failing in reversed(rules):
        reason = F.when(failing, F.lit(name)).otherwise(reason)
    return df.withColumn("reason", reason)


def store_split(checked: DataFrame, location: str) -> None:
    """Write every checked row once, into ``status=clean`` or ``status=quarantine``
    under ``location``, each partitioned by event date.

    ``<location>/status=clean`` is the clean table and
    ``<location>/status=quarantine`` the quarantine with reasons.  One scan of
    the log and one write produce both, with nothing cached; the table is
    replaced as a whole, since the validated read covers the whole log.
    """
    rows = (checked
            .withColumn("status", F.when(F.col("reason").isNull(), "clean").otherwise("quarantine"))
            .withColumn("event_date", dates.utc_date("time")))
    (sinks.clustered_for_write(rows, "event_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy("status", "event_date").parquet(location))


def _validated(spark: SparkSession, data_dir: str, name: str, rules, output_dir: str | None,
               job: str) -> DataFrame:
    declared = schemas.TABLES[name]
    raw = spark.read.parquet(tables.table_path(data_dir, name))
    tables.check_schema(raw, declared, name)
    checked = with_reason(raw.select([f.name for f in declared.fields]), rules)
    output_dir = output_dir or session.default_output_dir(spark, job, data_dir)
    store_split(checked, output_dir)
    return read_split(spark, output_dir, declared)


def read_split(spark: SparkSession, location: str, declared) -> DataFrame:
    """Clean and quarantined rows read back as one table with ``reason``."""
    columns = [f.name for f in declared.fields]
    stored = T.StructType(list(declared.fields)).add("reason", "string") \
        .add("status", "string").add("event_date", "date")
    return spark.read.schema(stored).parquet(location).select(*columns, "reason")


def feed_log_read_validated(spark: SparkSession, data_dir: str,
                            output_dir: str | None = None) -> DataFrame:
    """Every feed row once per occurrence with its ``reason``; stores the split."""
    return _validated(spark, data_dir, "feed_actions", feed_rules(), output_dir, "feed_validated")


def message_log_read_validated(spark: SparkSession, data_dir: str,
                               output_dir: str | None = None) -> DataFrame:
    """Every message row once per occurrence with its ``reason``; stores the split."""
    return _validated(spark, data_dir, "message_actions", message_rules(), output_dir,
                      "messages_validated")


_LAUNCH = "TIMESTAMPTZ '2025-12-01 00:00:00+00'"

# Expected-result SQL (DuckDB dialect) over views named after the tables.

FEED_LOG_READ_VALIDATED_SQL = f"""
SELECT *, CASE WHEN user_id IS NULL OR post_id IS NULL OR time IS NULL THEN 'missing_key'
               WHEN time < {_LAUNCH} THEN 'before_launch'
               WHEN action IS NULL OR action NOT IN ('view', 'like') THEN 'bad_action'
          END AS reason
FROM feed_actions
"""

MESSAGE_LOG_READ_VALIDATED_SQL = f"""
SELECT *, CASE WHEN user_id IS NULL OR time IS NULL THEN 'missing_key'
               WHEN time < {_LAUNCH} THEN 'before_launch'
               WHEN receiver_id IS NULL THEN 'missing_receiver'
          END AS reason
FROM message_actions
"""
