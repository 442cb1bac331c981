"""Audience analytics: acquisition, retention, weekly lifecycle and service overlap.

A user is active on a UTC date with any feed row that date (rows before the
launch date, such as the unset clock 1970-01-01, do not count).  A user's first
date is their earliest active date; their acquisition source is the source of
their earliest row by time, ties going to the smallest non-NULL value.

The log is reduced to one row per user first, with the active days as bitmaps, so only
such rows are shuffled; user-days are unpacked from them where a step needs them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions import dates, measures
from feedlens.functions.joins import null_safe_join
from feedlens.operators.activity_bitmaps import day_bit, day_block, day_numbers

CAMPAIGN_DAY = dt.date(2026, 1, 15)
BASELINE_DAY = dt.date(2026, 1, 10)


def _earliest_row() -> Column:
    # Orders by time, then non-NULL sources before NULL, then the source itself
    # (byte order of UTF-8 is code point order).
    return F.struct(F.col("time"), F.col("source").isNull().alias("_no_source"), F.col("source"))


def user_activity(feed: DataFrame) -> DataFrame:
    """One row per user since launch: user_id, acquisition ``source`` and ``days``, the active days as numbers, rising.

    The log is first reduced to a bitmap of days and an earliest time per user, source and block of 64 days, in a hash
    aggregate that works before the shuffle too.  The struct minimum, which Spark evaluates by
    sorting, then runs on those few rows per user.
    """
    blocks = (feed.where(dates.since_launch("time"))
              .select("user_id", "source", "time", F.unix_date(dates.utc_date("time")).alias("day"))
              .groupBy("user_id", "source", day_block("day").alias("block"))
              .agg(F.bit_or(day_bit("day")).alias("feed"), F.min("time").alias("time")))
    users = blocks.groupBy("user_id").agg(F.collect_list(F.struct("block", "feed")).alias("blocks"),
                                          F.min(_earliest_row())["source"].alias("source"))
    # Rows of two sources may share a day.
    return users.select("user_id", "source", F.array_sort(F.array_distinct(day_numbers(F.col("blocks"), ["feed"]))).alias("days"))


def user_days_with_cohort(feed: DataFrame) -> DataFrame:
    """Active user-days with each user's ``first_date`` and acquisition ``source``.

    They are unpacked from one row per user, so they are never shuffled themselves.
    """
    return (user_activity(feed)
            .select("user_id", F.get("days", F.lit(0)).alias("first"), "source", F.explode("days").alias("day"))
            .select("user_id", F.date_from_unix_date("day").alias("event_date"),
                    F.date_from_unix_date("first").alias("first_date"), "source"))


def user_first_seen(feed: DataFrame) -> DataFrame:
    """One row per user: first active date and acquisition source."""
    return user_activity(feed).select("user_id", F.date_from_unix_date(F.get("days", F.lit(0))).alias("first_date"), "source")


def last_active_date(feed: DataFrame) -> Column:
    """The latest active date, as a scalar subquery: one pruned scan and a global
    maximum, without re-deriving the user-days."""
    return feed.where(dates.since_launch("time")).select(F.max(dates.utc_date("time"))).scalar()


def _retention_grid(counts: DataFrame, keys: list[str], cohort_day: str,
                    last_active: Column) -> DataFrame:
    """Cohort sizes (offset 0) expanded to every offset up to the last active date,
    with the active counts joined in and missing offsets as 0."""
    sizes = counts.where(F.col("day_offset") == 0).select(
        *keys, F.col("active_users").alias("cohort_users"))
    grid = sizes.withColumn(
        "day_offset",
        F.explode(F.sequence(F.lit(0), F.datediff(last_active, F.col(cohort_day)))))
    joined = null_safe_join(grid, counts, [*keys, "day_offset"], "left")
    return (joined.withColumn("active_users", measures.zero_if_null("active_users"))
            .withColumn("retention", F.col("active_users") / F.col("cohort_users")))


def cohort_retention(feed: DataFrame) -> DataFrame:
    """Share of each (first date, source) cohort active exactly k days later, for
    k = 0 up to the last active date in the log; offsets without activity are 0."""
    days = user_days_with_cohort(feed)
    last_active = last_active_date(feed)
    counts = (days.groupBy(F.col("first_date").alias("cohort_date"), "source",
                           F.datediff("event_date", "first_date").alias("day_offset"))
              .agg(F.count("*").alias("active_users")))
    return (_retention_grid(counts, ["cohort_date", "source"], "cohort_date", last_active)
            .select("cohort_date", "source", "day_offset", "cohort_users", "active_users",
                    "retention"))


def campaign_retention(feed: DataFrame, campaign_day: dt.date = CAMPAIGN_DAY,
                       baseline_day: dt.date = BASELINE_DAY) -> DataFrame:
    """Retention curves of ad users and organic users first seen on the campaign
    day, against all users first seen on an ordinary baseline day."""
    campaign_day, baseline_day = dates.as_date(campaign_day), dates.as_date(baseline_day)
    days = user_days_with_cohort(feed)
    last_active = last_active_date(feed)
    on_campaign = F.col("first_date") == F.lit(campaign_day)
    cohorts = F.filter(F.array(
        F.when(on_campaign & (F.col("source") == "ads"),
               F.struct(F.lit("ads_campaign").alias("cohort"), F.lit(campaign_day).alias("day"))),
        F.when(on_campaign & (F.col("source") == "organic"),
               F.struct(F.lit("organic_campaign").alias("cohort"),
                        F.lit(campaign_day).alias("day"))),
        F.when(F.col("first_date") == F.lit(baseline_day),
               F.struct(F.lit("baseline").alias("cohort"), F.lit(baseline_day).alias("day"))),
    ), lambda c: c.isNotNull())
    counts = (days.where(F.col("first_date").isin(campaign_day, baseline_day))
              .select("event_date", F.explode(cohorts).alias("_c"))
              .groupBy(F.col("_c.cohort").alias("cohort"), F.col("_c.day").alias("cohort_day"),
                       F.datediff("event_date", F.col("_c.day")).alias("day_offset"))
              .agg(F.count("*").alias("active_users")))
    return (_retention_grid(counts, ["cohort", "cohort_day"], "cohort_day", last_active)
            .select("cohort", "day_offset", "cohort_users", "active_users", "retention"))


def retention_by_campaign(feed: DataFrame, campaigns: DataFrame) -> DataFrame:
    """For every campaign and source: users first seen during its run and their
    next-day and seventh-day retention.

    Campaign runs are expanded to (campaign, date) rows (an open end runs to the
    last active date) and joined to users on their first date, so a user can
    count for several campaigns.
    """
    days = user_days_with_cohort(feed)
    last_active = last_active_date(feed)
    users = (days.groupBy("user_id", "first_date", "source")
             .agg(F.max(F.col("event_date") == F.date_add("first_date", 1)).alias("_d1"),
                  F.max(F.col("event_date") == F.date_add("first_date", 7)).alias("_d7")))
    run_days = campaigns.select(
        "campaign_id",
        F.explode(dates.date_spine(F.col("start_date"),
                                   F.coalesce(F.col("end_date"), last_active)))
        .alias("first_date"))
    return (users.join(run_days, "first_date")
            .groupBy("campaign_id", "source")
            .agg(F.count("*").alias("cohort_users"),
                 F.count_if("_d1").alias("d1_active"),
                 F.count_if("_d7").alias("d7_active"))
            .withColumn("d1_retention", F.col("d1_active") / F.col("cohort_users"))
            .withColumn("d7_retention", F.col("d7_active") / F.col("cohort_users")))


def campaign_retention_by_day(feed: DataFrame, campaigns: DataFrame,
                              horizon: int = 28) -> DataFrame:
    """Retention curve, days 0 to ``horizon``, of every campaign's cohort by source.

    A campaign's cohort is the users first seen during its run (an open end runs
    to the last active date), split by acquisition source.  ``active_users`` at
    day k counts cohort users active on their first date + k; days with no
    active user are 0.  Users and their active days are both partitioned by user,
    so attaching each day to its campaigns needs no further shuffle of the days.
    """
    days = user_days_with_cohort(feed)
    last_active = last_active_date(feed)
    run_days = campaigns.select(
        "campaign_id",
        F.explode(dates.date_spine(F.col("start_date"),
                                   F.coalesce(F.col("end_date"), last_active)))
        .alias("first_date"))
    members = (days.select("user_id", "first_date", "source").distinct()
               .join(run_days, "first_date"))
    offsets = (days.where(F.datediff("event_date", "first_date") <= horizon)
               .select("user_id", F.datediff("event_date", "first_date").alias("day_offset")))
    counts = (members.join(offsets, "user_id")
              .groupBy("campaign_id", "source", "day_offset")
              .agg(F.count("*").alias("active_users")))
    sizes = members.groupBy("campaign_id", "source").agg(F.count("*").alias("cohort_users"))
    grid = sizes.withColumn("day_offset", F.explode(F.sequence(F.lit(0), F.lit(horizon))))
    return (null_safe_join(grid, counts, ["campaign_id", "source", "day_offset"], "left")
            .withColumn("active_users", measures.zero_if_null("active_users"))
            .withColumn("retention", F.col("active_users") / F.col("cohort_users"))
            .select("campaign_id", "source", "day_offset", "cohort_users", "active_users",
                    "retention"))


def service_overlap(feed: DataFrame, messages: DataFrame, grain: str = "day") -> DataFrame:
    """Users of the feed only, the messenger only (sending), or both, per date
    (``grain="day"``) or Monday-start week (``grain="week"``), with their feed
    rows and messages sent in the period."""
    period = dates.utc_date if grain == "day" else dates.utc_week
    name = "event_date" if grain == "day" else "week"
    f = feed.groupBy("user_id", period("time").alias(name)).agg(F.count("*").alias("_feed"))
    m = messages.groupBy("user_id", period("time").alias(name)).agg(F.count("*").alias("_sent"))
    both = f.join(m, ["user_id", name], "full")
    segment = (F.when(F.col("_feed").isNotNull() & F.col("_sent").isNotNull(), "both")
               .when(F.col("_feed").isNotNull(), "feed_only")
               .otherwise("messenger_only"))
    return (both.groupBy(name, segment.alias("segment"))
            .agg(F.count("*").alias("users"),
                 measures.zero_if_null(F.sum("_feed")).alias("feed_actions"),
                 measures.zero_if_null(F.sum("_sent")).alias("messages_sent")))


# Expected-result SQL (DuckDB dialect) over views named after the tables.

_ACTIVE_SQL = """
WITH r AS (SELECT user_id, time, source, CAST(timezone('UTC', time) AS DATE) AS d
           FROM feed_actions WHERE time >= TIMESTAMPTZ '2025-12-01 00:00:00+00'),
fs AS (SELECT user_id, MIN(d) AS first_date,
              (array_agg(source ORDER BY time, source NULLS LAST))[1] AS source
       FROM r GROUP BY user_id),
ud AS (SELECT DISTINCT r.user_id, r.d AS event_date, fs.first_date, fs.source
       FROM r JOIN fs USING (user_id)),
last_day AS (SELECT MAX(event_date) AS last_active FROM ud)
"""

USER_FIRST_SEEN_SQL = _ACTIVE_SQL + "SELECT user_id, first_date, source FROM fs"

COHORT_RETENTION_SQL = _ACTIVE_SQL + """,
counts AS (SELECT first_date AS cohort_date, source,
                  CAST(datediff('day', first_date, event_date) AS INTEGER) AS day_offset,
                  COUNT(*) AS active_users
           FROM ud GROUP BY ALL),
sizes AS (SELECT cohort_date, source, active_users AS cohort_users FROM counts WHERE day_offset = 0),
grid AS (SELECT s.*, CAST(unnest(range(0, datediff('day', s.cohort_date, l.last_active) + 1))
                          AS INTEGER) AS day_offset
         FROM sizes s, last_day l)
SELECT g.cohort_date, g.source, g.day_offset, g.cohort_users,
       COALESCE(c.active_users, 0) AS active_users,
       COALESCE(c.active_users, 0) / g.cohort_users AS retention
FROM grid g LEFT JOIN counts c ON g.cohort_date = c.cohort_date
  AND g.source IS NOT DISTINCT FROM c.source AND g.day_offset = c.day_offset
"""

CAMPAIGN_RETENTION_SQL = _ACTIVE_SQL + """,
members AS (
  SELECT 'ads_campaign' AS cohort, DATE '2026-01-15' AS cohort_day, event_date FROM ud
    WHERE first_date = DATE '2026-01-15' AND source = 'ads'
  UNION ALL SELECT 'organic_campaign', DATE '2026-01-15', event_date FROM ud
    WHERE first_date = DATE '2026-01-15' AND source = 'organic'
  UNION ALL SELECT 'baseline', DATE '2026-01-10', event_date FROM ud
    WHERE first_date = DATE '2026-01-10'),
counts AS (SELECT cohort, cohort_day,
                  CAST(datediff('day', cohort_day, event_date) AS INTEGER) AS day_offset,
                  COUNT(*) AS active_users FROM members GROUP BY ALL),
sizes AS (SELECT cohort, cohort_day, active_users AS cohort_users FROM counts WHERE day_offset = 0),
grid AS (SELECT s.*, CAST(unnest(range(0, datediff('day', s.cohort_day, l.last_active) + 1))
                          AS INTEGER) AS day_offset
         FROM sizes s, last_day l)
SELECT g.cohort, g.day_offset, g.cohort_users, COALESCE(c.active_users, 0) AS active_users,
       COALESCE(c.active_users, 0) / g.cohort_users AS retention
FROM grid g LEFT JOIN counts c USING (cohort, day_offset)
"""

RETENTION_BY_CAMPAIGN_SQL = _ACTIVE_SQL + """,
users AS (SELECT user_id, first_date, source,
                 bool_or(event_date = first_date + 1) AS d1,
                 bool_or(event_date = first_date + 7) AS d7
          FROM ud GROUP BY ALL)
SELECT c.campaign_id, u.source, COUNT(*) AS cohort_users,
       COUNT(*) FILTER (WHERE d1) AS d1_active, COUNT(*) FILTER (WHERE d7) AS d7_active,
       COUNT(*) FILTER (WHERE d1) / COUNT(*) AS d1_retention,
       COUNT(*) FILTER (WHERE d7) / COUNT(*) AS d7_retention
FROM campaigns c, last_day l, users u
WHERE u.first_date BETWEEN c.start_date AND COALESCE(c.end_date, l.last_active)
GROUP BY ALL
"""

CAMPAIGN_RETENTION_BY_DAY_SQL = _ACTIVE_SQL + """,
members AS (SELECT DISTINCT c.campaign_id, u.user_id, u.source, u.first_date
            FROM campaigns c, last_day l,
                 (SELECT DISTINCT user_id, first_date, source FROM ud) u
            WHERE u.first_date BETWEEN c.start_date AND COALESCE(c.end_date, l.last_active)),
sizes AS (SELECT campaign_id, source, COUNT(*) AS cohort_users FROM members GROUP BY ALL),
counts AS (SELECT m.campaign_id, m.source,
                  CAST(datediff('day', m.first_date, ud.event_date) AS INTEGER) AS day_offset,
                  COUNT(*) AS active_users
           FROM members m JOIN ud ON m.user_id = ud.user_id
           WHERE datediff('day', m.first_date, ud.event_date) <= 28 GROUP BY ALL),
grid AS (SELECT s.*, CAST(unnest(range(0, 29)) AS INTEGER) AS day_offset FROM sizes s)
SELECT g.campaign_id, g.source, g.day_offset, g.cohort_users,
       COALESCE(c.active_users, 0) AS active_users,
       COALESCE(c.active_users, 0) / g.cohort_users AS retention
FROM grid g LEFT JOIN counts c ON g.campaign_id = c.campaign_id
  AND g.source IS NOT DISTINCT FROM c.source AND g.day_offset = c.day_offset
"""

WEEKLY_LIFECYCLE_SQL = """
WITH w AS (SELECT DISTINCT user_id,
                  CAST(date_trunc('week', CAST(timezone('UTC', time) AS DATE)) AS DATE) AS week
           FROM feed_actions WHERE time >= TIMESTAMPTZ '2025-12-01 00:00:00+00'),
m AS (SELECT *, MIN(week) OVER (PARTITION BY user_id) AS first_week,
             LEAD(week) OVER (PARTITION BY user_id ORDER BY week) AS next_week FROM w),
b AS (SELECT MIN(week) AS lo, MAX(week) AS hi FROM w),
spine AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 7 DAY)) AS DATE) AS week FROM b),
a AS (SELECT week, COUNT(*) FILTER (WHERE week = first_week) AS new_users,
             COUNT(*) FILTER (WHERE week > first_week) AS old_users FROM m GROUP BY week),
g AS (SELECT CAST(week + 7 AS DATE) AS week, COUNT(*) AS gone_users FROM m
      WHERE next_week IS NULL OR next_week <> week + 7 GROUP BY 1)
SELECT s.week, COALESCE(a.new_users, 0) AS new_users, COALESCE(a.old_users, 0) AS old_users,
       COALESCE(g.gone_users, 0) AS gone_users
FROM spine s LEFT JOIN a USING (week) LEFT JOIN g USING (week)
"""


def _overlap_sql(period_sql: str, name: str) -> str:
    return f"""
WITH f AS (SELECT user_id, {period_sql} AS {name}, COUNT(*) AS fa FROM feed_actions GROUP BY ALL),
m AS (SELECT user_id, {period_sql} AS {name}, COUNT(*) AS ms FROM message_actions GROUP BY ALL),
j AS (SELECT COALESCE(f.{name}, m.{name}) AS {name}, f.fa, m.ms
      FROM f FULL OUTER JOIN m ON f.user_id = m.user_id AND f.{name} = m.{name})
SELECT {name}, CASE WHEN fa IS NOT NULL AND ms IS NOT NULL THEN 'both'
                    WHEN fa IS NOT NULL THEN 'feed_only' ELSE 'messenger_only' END AS segment,
       COUNT(*) AS users, CAST(COALESCE(SUM(fa), 0) AS BIGINT) AS feed_actions,
       CAST(COALESCE(SUM(ms), 0) AS BIGINT) AS messages_sent
FROM j GROUP BY ALL
"""


SERVICE_OVERLAP_SQL = _overlap_sql("CAST(timezone('UTC', time) AS DATE)", "event_date")
SERVICE_OVERLAP_WEEKLY_SQL = _overlap_sql(
    "CAST(date_trunc('week', CAST(timezone('UTC', time) AS DATE)) AS DATE)", "week")
