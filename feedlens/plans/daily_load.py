"""The daily slice load and its building blocks as jobs over a data directory.

The load writes the nine-column slice table, partitioned by ``event_date``.  A
load replaces exactly the partitions of its dates (Spark's dynamic partition
overwrite), so a rerun, a retry, or a restart after a stop leaves the same
table, and dates outside the load are untouched.  A catch-up over a range is
one Spark job, not one job per day.

Jobs that share an ``output_dir`` maintain one table; they may run at once on different
dates.  Without one, each job keeps a table of its own, so that jobs started at once never
replace each other's dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import schemas, session
from feedlens.functions import dates
from feedlens.operators import activity, slices
from feedlens.sources import sinks, tables

DEFAULT_RUN_DATE = dt.date(2026, 3, 1)
DEFAULT_BACKFILL = (dt.date(2025, 12, 1), dt.date(2026, 2, 28))


def _logs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.scan_feed(spark, data_dir), tables.scan_messages(spark, data_dir)


def user_day_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views and likes per user, day and attribute combination."""
    return activity.user_day_feed(tables.scan_feed(spark, data_dir))


def messages_sent_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages sent and distinct receivers per sender and day."""
    return activity.messages_sent_daily(tables.scan_messages(spark, data_dir))


def messages_received_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages received and distinct senders per receiver and day."""
    return activity.messages_received_daily(tables.scan_messages(spark, data_dir))


def user_day_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sent and received measures per user and day."""
    return activity.user_day_messages(tables.scan_messages(spark, data_dir))


def message_graph_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sender-receiver pairs per day and the share answered the same day."""
    return activity.message_graph_daily(tables.scan_messages(spark, data_dir))


def user_day_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed and message measures per user-day, the merged input of the slices."""
    return activity.user_day_activity(*_logs(spark, data_dir))


def gender_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six measures per day and gender label."""
    return slices.gender_slice(*_logs(spark, data_dir))


def os_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six measures per day and OS label."""
    return slices.os_slice(*_logs(spark, data_dir))


def age_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six measures per day and age label."""
    return slices.age_slice(*_logs(spark, data_dir))


def slice_totals_check(spark: SparkSession, data_dir: str, first: dt.date | None = None,
                       last: dt.date | None = None) -> DataFrame:
    """Per date and measure: the three dimension totals against the log total."""
    return slices.slice_totals_check(*_logs(spark, data_dir), first, last)


def read_slice_table(spark: SparkSession, location: str) -> DataFrame:
    """The slice table at ``location``; an absent or empty table reads as no rows."""
    return spark.read.schema(schemas.DAILY_SLICES).parquet(location).select(*slices.SLICE_COLUMNS)


def ensure_slice_table(spark: SparkSession, location: str) -> None:
    """Create the folder of the slice table if absent; an empty folder is an empty table.

    No write job runs, so loads of different dates may start at the same time.
    """
    session.make_folder(spark, location)


def load_slices(spark: SparkSession, data_dir: str, first: dt.date, last: dt.date,
                location: str) -> DataFrame:
    """Load the slice rows of every date in ``[first, last]`` into the table at
    ``location`` in one job; returns the table's rows for the range.

    Only the partitions of the range are replaced; a range date that now has no
    feed or message rows ends with no rows.
    """
    first, last = dates.as_date(first), dates.as_date(last)
    ensure_slice_table(spark, location)
    rows = slices.daily_slices(*_logs(spark, data_dir), first, last)
    in_scope = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    sinks.replace_partitions(rows, location, "event_date", in_scope, compact=True)
    return (read_slice_table(spark, location)
            .where(F.col("event_date").between(F.lit(first), F.lit(last))))


def daily_slice_load(spark: SparkSession, data_dir: str,
                     run_date: dt.date = DEFAULT_RUN_DATE,
                     output_dir: str | None = None) -> DataFrame:
    """The daily job: load the day before ``run_date`` into the slice table."""
    day = dates.as_date(run_date) - dt.timedelta(days=1)
    location = output_dir or session.default_output_dir(spark, "daily_slice_load", data_dir)
    return load_slices(spark, data_dir, day, day, location)


def daily_slice_backfill(spark: SparkSession, data_dir: str,
                         first: dt.date = DEFAULT_BACKFILL[0],
                         last: dt.date = DEFAULT_BACKFILL[1],
                         output_dir: str | None = None) -> DataFrame:
    """Catch-up load of every day of ``[first, last]``; safe to retry and restart."""
    location = output_dir or session.default_output_dir(spark, "daily_slice_backfill", data_dir)
    return load_slices(spark, data_dir, first, last, location)


def late_rows_slice_reload(spark: SparkSession, data_dir: str, run_date: dt.date = DEFAULT_RUN_DATE,
                           output_dir: str | None = None) -> DataFrame:
    """The correction job: rebuild the stored slices of earlier dates that got late rows.

    A date counts if a row of either log dated on it reached the log on the day before
    ``run_date``.  Its slices are rebuilt from all its rows; other dates stay as they are.
    """
    loaded = dates.as_date(run_date) - dt.timedelta(days=1)
    location = output_dir or session.default_output_dir(spark, "late_rows_slice_reload", data_dir)
    ensure_slice_table(spark, location)
    day = dates.utc_date("time")
    feed, messages = _logs(spark, data_dir)
    late = [log.where(dates.on_day("inserted_at", loaded) & dates.since_launch("time") & (day < F.lit(loaded)))
            .select(day.alias("day")) for log in (feed, messages)]
    touched = sorted(r[0] for r in late[0].union(late[1]).distinct().collect())
    if touched:
        rows = slices.daily_slices(feed.where(day.isin(touched)), messages.where(day.isin(touched)),
                                   touched[0], touched[-1])
        sinks.replace_partitions(rows, location, "event_date", touched, compact=True)
    return read_slice_table(spark, location).where(F.col("event_date").isin(touched))


def slice_load_history(spark: SparkSession, data_dir: str, until: dt.date | None = None,
                       output_dir: str | None = None) -> DataFrame:
    """Append-only history of the slice table: what every daily run knew of the days it loaded.

    The run of a date sees the rows that happened and arrived before it, and appends the slices of every day that
    it sees a new row of, built from all rows seen so far.  Runs up to ``until`` (default: all) that
    are not in the history yet are added in one job, which reads the logs once for all of them.
    """
    location = output_dir or session.default_output_dir(spark, "slice_load_history", data_dir)
    session.make_folder(spark, location)
    day = dates.utc_date("time")
    delay = F.datediff(F.greatest(day, dates.utc_date("inserted_at")), day) + 1
    feed, messages = (log.where(dates.since_launch("time")) for log in _logs(spark, data_dir))
    stored = sinks.stored_partitions(spark, location, "run_date")
    # One row per date and delay, however many rows the logs have.
    loads = feed.select(day.alias("day"), delay.alias("delay")).union(messages.select(day, delay)).distinct().collect()
    runs = {(load.day, load.day + dt.timedelta(days=load.delay)) for load in loads}
    if until is not None:
        runs = {(date, run) for date, run in runs if run <= dates.as_date(until)}
    days = sorted({date for date, run in runs if str(run) not in stored})
    if days:
        last_run = max(run for _, run in runs)
        seen = day.isin(days) & (F.date_add(day, delay) <= F.lit(last_run))
        rows = slices.daily_slices(feed.where(seen), messages.where(seen), days[0], days[-1], delay=delay)
        sinks.append_partitions(rows.withColumn("run_date", F.date_add("event_date", F.col("delay"))).drop("delay"),
                                location, "run_date")
    columns = T.StructType([*schemas.DAILY_SLICES, T.StructField("run_date", T.DateType())])
    return spark.read.schema(columns).parquet(location).select("run_date", *slices.SLICE_COLUMNS)


DAILY_SLICE_LOAD_SQL = (f"SELECT * FROM ({slices.ALL_SLICES_SQL}) "
                        "WHERE event_date = DATE '2026-02-28'")
DAILY_SLICE_BACKFILL_SQL = (f"SELECT * FROM ({slices.ALL_SLICES_SQL}) "
                            "WHERE event_date BETWEEN DATE '2025-12-01' AND DATE '2026-02-28'")
LATE_ROWS_SLICE_RELOAD_SQL = f"""
SELECT * FROM ({slices.ALL_SLICES_SQL})
WHERE event_date IN (
  SELECT CAST(timezone('UTC', time) AS DATE)
  FROM (SELECT time, inserted_at FROM feed_actions UNION ALL SELECT time, inserted_at FROM message_actions)
  WHERE CAST(timezone('UTC', inserted_at) AS DATE) = DATE '2026-02-28')
  AND event_date < DATE '2026-02-28'
"""
