"""Distinct users of any period from stored sketches, one per day and service.

A theta sketch keeps a bounded sample of hashed user ids.  Sketches of days can be joined to those of periods
and intersected across services, so questions about a period read a few kilobytes per day instead of
the logs.  Counts are exact up to 2**LOG_ENTRIES users and have a standard error of about 1.6% beyond.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import dates

LOG_ENTRIES = 12
SERVICES = ["feed", "messenger"]


def daily_user_sketches(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``event_date`` and a sketch of the users of each service: active in the feed, or sending messages.

    A service without users on a date has an empty sketch.  Dates before the launch are left out.
    """
    logs = [log.where(dates.since_launch("time")).select(dates.utc_date("time").alias("event_date"), "user_id", F.lit(name).alias("service"))
            for name, log in zip(SERVICES, (feed, messages))]
    return logs[0].unionByName(logs[1]).groupBy("event_date").agg(
        *[F.theta_sketch_agg(F.when(F.col("service") == name, F.col("user_id")), LOG_ENTRIES).alias(name) for name in SERVICES])


def period_users(sketches: DataFrame, period: Column) -> DataFrame:
    """Estimated users of each service, and of both, for every value of ``period``, a column over ``event_date``."""
    joined = sketches.groupBy(period.alias("period")).agg(*[F.theta_union_agg(name, LOG_ENTRIES).alias(name) for name in SERVICES])
    return joined.select("period", *[F.theta_sketch_estimate(name).alias(f"{name}_users") for name in SERVICES],
                         F.theta_sketch_estimate(F.theta_intersection(*SERVICES)).alias("both_users"))


# Expected-result SQL (DuckDB dialect) with exact counts, which the estimates equal while users are few.
PERIOD_USERS_SQL = """
WITH u AS (SELECT CAST(timezone('UTC', time) AS DATE) AS d, user_id, 1 AS f, 0 AS m FROM feed_actions
           UNION ALL SELECT CAST(timezone('UTC', time) AS DATE), user_id, 0, 1 FROM message_actions),
p AS (SELECT 'week' AS grain, CAST(date_trunc('week', d) AS DATE) AS period, * FROM u WHERE d >= DATE '2025-12-01'
      UNION ALL SELECT 'month', CAST(date_trunc('month', d) AS DATE), * FROM u WHERE d >= DATE '2025-12-01'),
x AS (SELECT grain, period, user_id, MAX(f) AS f, MAX(m) AS m FROM p GROUP BY ALL)
SELECT grain, period, CAST(SUM(f) AS BIGINT) AS feed_users, CAST(SUM(m) AS BIGINT) AS messenger_users,
       CAST(SUM(f * m) AS BIGINT) AS both_users FROM x GROUP BY ALL
"""
