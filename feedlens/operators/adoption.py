"""Whether feed users who also write messages stay longer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import dates
from feedlens.operators.activity_bitmaps import day_numbers, user_bitmaps
from feedlens.operators.audience import last_active_date, user_activity


def messenger_adoption_retention(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Weekly feed retention by source of users with and without a message in their first seven days.

    Week k of a user starts 7 * k days after their first date.  It counts only if it is over by the last active date.
    Both logs are reduced to one row per user before they are joined.
    """
    writers = user_bitmaps({"sent": messages.where(dates.since_launch("time"))}).select(
        "user_id", day_numbers(F.col("blocks"), ["sent"]).alias("sent"))
    last = F.unix_date(last_active_date(feed))
    first = F.get("days", F.lit(0))
    users = (user_activity(feed).join(writers, "user_id", "left")
             .withColumn("first", first).withColumn("weeks", F.floor((last - F.col("first") - 6) / 7).cast("int"))
             .where(F.col("weeks") >= 1)
             .select("source", F.coalesce(F.exists("sent", lambda d: d.between(F.col("first"), F.col("first") + 6)),
                                          F.lit(False)).alias("writes_messages"),
                     F.transform("days", lambda d: F.floor((d - F.col("first")) / 7).cast("int")).alias("active"),
                     F.explode(F.sequence(F.lit(1), "weeks")).alias("week")))
    return (users.groupBy("source", "writes_messages", "week")
            .agg(F.count("*").alias("users"), F.count_if(F.array_contains("active", F.col("week"))).alias("active_users"))
            .withColumn("retention", F.col("active_users") / F.col("users")))


# Expected-result SQL (DuckDB dialect).

MESSENGER_ADOPTION_RETENTION_SQL = """
WITH f AS (SELECT user_id, time, source, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions
           WHERE CAST(timezone('UTC', time) AS DATE) >= DATE '2025-12-01'),
u AS (SELECT user_id, d AS first, source FROM f
      QUALIFY ROW_NUMBER() OVER (PARTITION BY user_id ORDER BY time, source NULLS LAST) = 1),
w AS (SELECT u.*, EXISTS (SELECT 1 FROM message_actions m WHERE m.user_id = u.user_id
                          AND CAST(timezone('UTC', m.time) AS DATE) BETWEEN first AND first + 6) AS writes_messages FROM u),
k AS (SELECT w.*, CAST(k.range AS INTEGER) AS week FROM w, range(1, 200) k WHERE first + CAST(7 * k.range + 6 AS INTEGER) <= (SELECT MAX(d) FROM f)),
a AS (SELECT DISTINCT user_id, CAST((d - first) // 7 AS INTEGER) AS week FROM f JOIN u USING (user_id))
SELECT source, writes_messages, week, COUNT(*) AS users, COUNT(a.user_id) AS active_users,
       COUNT(a.user_id) / CAST(COUNT(*) AS DOUBLE) AS retention
FROM k LEFT JOIN a USING (user_id, week) GROUP BY 1, 2, 3
"""
