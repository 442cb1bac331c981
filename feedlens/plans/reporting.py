"""Daily KPI report jobs.

Each function reads the logs from ``data_dir`` and returns a DataFrame; the
report job also stores its rows per run date.  Jobs take the run date as a
parameter and never read the clock, so a catch-up run for an old date gives the
same report as the first run for that date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens import session
from feedlens.functions import dates
from feedlens.operators import activity_bitmaps, kpi
from feedlens.sources import sinks, tables


def kpi_daily_all_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs for every event date of the feed log, odd dates included."""
    return kpi.kpi_daily(tables.scan_feed(spark, data_dir))


def kpi_daily_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPIs per event date, OS and source: the breakdown behind the daily report."""
    return kpi.kpi_daily_by_segment(tables.scan_feed(spark, data_dir))


def kpi_yesterday(spark: SparkSession, data_dir: str,
                  run_date: dt.date = kpi.DEFAULT_RUN_DATE) -> DataFrame:
    """One KPI row for the day before the run date."""
    return kpi.kpi_yesterday(tables.scan_feed(spark, data_dir), run_date)


def kpi_last_7_days(spark: SparkSession, data_dir: str,
                    run_date: dt.date = kpi.DEFAULT_RUN_DATE) -> DataFrame:
    """KPIs of the seven days before the run date, the weekly trend chart's data."""
    return kpi.kpi_last_days(tables.scan_feed(spark, data_dir), run_date, 7)


def kpi_report_text(spark: SparkSession, data_dir: str,
                    run_date: dt.date = kpi.DEFAULT_RUN_DATE) -> DataFrame:
    """The report message for yesterday's KPIs."""
    return kpi.kpi_report_text(tables.scan_feed(spark, data_dir), run_date)


def kpi_trend_panels(spark: SparkSession, data_dir: str,
                     run_date: dt.date = kpi.DEFAULT_RUN_DATE) -> DataFrame:
    """The four series of the 7-day chart as ``date, metric, value``."""
    feed = tables.scan_feed(spark, data_dir)
    return kpi.kpi_trend_panels(kpi.kpi_last_days(feed, run_date, 7))


def stickiness_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """DAU, WAU, MAU and DAU/MAU per event date of the feed log."""
    return activity_bitmaps.stickiness_daily(tables.scan_feed(spark, data_dir))


def approx_dau_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based DAU per date with exact views and likes."""
    return kpi.approx_dau_daily(tables.scan_feed(spark, data_dir))


def kpi_daily_report(spark: SparkSession, data_dir: str,
                     run_date: dt.date = kpi.DEFAULT_RUN_DATE,
                     output_dir: str | None = None) -> DataFrame:
    """The daily report job.

    Stores, per run date, the report row (yesterday's KPIs and message text) in
    ``<output_dir>/report`` and the 7-day chart series in ``<output_dir>/trend``;
    both replace an earlier run for the same date.  Returns the stored report row.
    Chat delivery and chart images are left to the consumer of these tables.
    """
    run_date = dates.as_date(run_date)
    output_dir = output_dir or session.default_output_dir(spark, "kpi_daily_report", data_dir)
    feed = tables.scan_feed(spark, data_dir)

    report = (kpi.report_text(kpi.kpi_yesterday(feed, run_date))
              .select(F.lit(run_date).alias("run_date"),
                      F.col("date").alias("report_date"),
                      "dau", "views", "likes", "ctr", "text"))
    trend = (kpi.kpi_trend_panels(kpi.kpi_last_days(feed, run_date, 7))
             .withColumn("run_date", F.lit(run_date)))

    sinks.replace_partitions(report, f"{output_dir}/report", "run_date", [run_date], compact=True)
    sinks.replace_partitions(trend, f"{output_dir}/trend", "run_date", [run_date], compact=True)
    stored = sinks.read_partitioned(spark, f"{output_dir}/report")
    return (stored.where(F.col("run_date") == F.lit(run_date))
            .select("run_date", "report_date", "dau", "views", "likes", "ctr", "text"))


#: Default report text: users of each experiment group per day, and how many of them also wrote messages.
GROUP_ACTIVITY_REPORT = """
WITH feed AS (
  SELECT date_from_unix_date(CAST(floor(unix_micros(time) / 86400000000) AS INT)) AS day, exp_group, user_id,
         count_if(action = 'view') AS views, count_if(action = 'like') AS likes
  FROM IDENTIFIER(:feed_log)
  WHERE time >= :since AND time < :until AND array_contains(:groups, exp_group)
  GROUP BY ALL),
writers AS (
  SELECT DISTINCT date_from_unix_date(CAST(floor(unix_micros(time) / 86400000000) AS INT)) AS day, user_id
  FROM IDENTIFIER(:message_log)
  WHERE time >= :since AND time < :until)
SELECT feed.day, exp_group, count(*) AS users, count(writers.user_id) AS writers, sum(views) AS views, sum(likes) AS likes
FROM feed LEFT JOIN writers ON feed.day = writers.day AND feed.user_id = writers.user_id
GROUP BY feed.day, exp_group
"""


def parameterised_sql_report(spark: SparkSession, data_dir: str, sql: str = GROUP_ACTIVITY_REPORT,
                             first: dt.date = dt.date(2026, 1, 2), last: dt.date = dt.date(2026, 1, 8),
                             groups: tuple[int, ...] = (1, 2), **params) -> DataFrame:
    """Run an analyst's SQL text over the logs, which it names as ``feed_actions`` and ``message_actions``.

    The text may use the parameters ``:feed_log`` and ``:message_log`` (table names, inside ``IDENTIFIER``), ``:since`` and
    ``:until`` (the start of ``first`` and the end of ``last``, UTC), ``:groups`` (an array) and any others given.
    """
    logs = {"feed_actions": tables.scan_feed(spark, data_dir), "message_actions": tables.scan_messages(spark, data_dir)}
    defaults = {"feed_log": "feed_actions", "message_log": "message_actions",
                "since": dates.utc_midnight(first), "until": dates.utc_midnight(last + dt.timedelta(days=1)),
                "groups": F.array(*map(F.lit, groups))}
    return tables.run_query(spark, sql, logs, **{**defaults, **params})


# Expected-result SQL (DuckDB dialect) of the default report, over views named after the tables.
GROUP_ACTIVITY_REPORT_SQL = """
WITH f AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, exp_group, user_id,
                  COUNT(*) FILTER (WHERE action = 'view') AS v, COUNT(*) FILTER (WHERE action = 'like') AS l
           FROM feed_actions WHERE exp_group IN (1, 2) GROUP BY ALL),
w AS (SELECT DISTINCT CAST(timezone('UTC', time) AS DATE) AS day, user_id FROM message_actions)
SELECT day, exp_group, COUNT(*) AS users, COUNT(*) FILTER (WHERE (day, user_id) IN (SELECT (day, user_id) FROM w)) AS writers,
       CAST(SUM(v) AS BIGINT) AS views, CAST(SUM(l) AS BIGINT) AS likes
FROM f WHERE day BETWEEN DATE '2026-01-02' AND DATE '2026-01-08' GROUP BY 1, 2
"""
