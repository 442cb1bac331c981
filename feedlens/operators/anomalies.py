"""Slots of the day in which activity left its usual range.

Activity is counted in slots of 15 minutes.  What is usual for a slot comes from the same time of day on the
seven days before, so daily rhythm raises no alarm, and one odd day hardly moves the range.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import dates, measures

SLOT_MINUTES = 15
DAYS_BEFORE = 7
#: Width of the usual range beyond the quartiles, in distances between them.
REACH = 3.0
METRICS = ("feed_users", "views", "likes", "ctr", "messages", "senders")


def _slot(minutes: int):
    return F.floor(F.unix_micros("time") / (minutes * 60_000_000)).alias("slot")


def slot_activity(feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date, minutes: int = SLOT_MINUTES) -> DataFrame:
    """One row per slot of ``[first, last]`` with the six metrics; counts are 0 in slots without rows.

    Rows are counted per slot and user first, so that a busy account is one row a slot in the shuffle.
    """
    period = dates.between_dates("time", first, last)
    feed_slots = (feed.where(period).groupBy(_slot(minutes), "user_id")
                  .agg(measures.views().alias("views"), measures.likes().alias("likes")).groupBy("slot")
                  .agg(F.count("*").alias("feed_users"), F.sum("views").alias("views"), F.sum("likes").alias("likes")))
    message_slots = (messages.where(period).groupBy(_slot(minutes), "user_id").agg(F.count("*").alias("messages"))
                     .groupBy("slot").agg(F.sum("messages").alias("messages"), F.count("*").alias("senders")))
    start, end = (int(dates.utc_midnight(day).timestamp()) // (60 * minutes) for day in (first, last + dt.timedelta(days=1)))
    slots = feed.sparkSession.range(start, end).withColumnRenamed("id", "slot")
    return (slots.join(feed_slots, "slot", "left").join(message_slots, "slot", "left").na.fill(0)
            .withColumn("ctr", measures.ratio("likes", "views")))


def unusual_slots(slots: DataFrame, minutes: int = SLOT_MINUTES, days: int = DAYS_BEFORE, reach: float = REACH) -> DataFrame:
    """Slots and metrics outside their usual range: slot_start, metric, value, low, high.

    The range spans the quartiles of the same slot on the ``days`` days before, widened on both sides by ``reach`` times
    their distance.  A slot with a NULL, or with one among the days before, is not judged.
    """
    values = slots.unpivot("slot", [F.col(m).cast("double").alias(m) for m in METRICS], "metric", "value")
    per_day = 24 * 60 // minutes
    before = Window.partitionBy("metric", F.col("slot") % per_day).orderBy("slot").rowsBetween(-days, -1)

    def quantile(q: float):
        place = q * (days - 1)
        low, high = F.get("usual", F.lit(int(place))), F.get("usual", F.lit(min(int(place) + 1, days - 1)))
        return low + (high - low) * (place - int(place))

    judged = (values.withColumn("usual", F.array_sort(F.collect_list("value").over(before)))
              .where((F.size("usual") == days) & F.col("value").isNotNull())
              .withColumn("q1", quantile(0.25)).withColumn("q3", quantile(0.75))
              .withColumn("low", F.col("q1") - reach * (F.col("q3") - F.col("q1")))
              .withColumn("high", F.col("q3") + reach * (F.col("q3") - F.col("q1"))))
    return (judged.where((F.col("value") < F.col("low") - 1e-9) | (F.col("value") > F.col("high") + 1e-9))
            .select(F.timestamp_seconds(F.col("slot") * (minutes * 60)).alias("slot_start"), "metric", "value", "low", "high"))


# Expected-result SQL (DuckDB dialect) for 2025-12-01 to 2026-02-28.

ACTIVITY_ANOMALY_ALERTS_SQL = """
WITH f AS (SELECT epoch_us(time) // 900000000 AS slot, COUNT(DISTINCT user_id) AS feed_users,
                  COUNT(*) FILTER (WHERE action = 'view') AS views, COUNT(*) FILTER (WHERE action = 'like') AS likes
           FROM feed_actions GROUP BY 1),
m AS (SELECT epoch_us(time) // 900000000 AS slot, COUNT(*) AS messages, COUNT(DISTINCT user_id) AS senders
      FROM message_actions GROUP BY 1),
s AS (SELECT range AS slot FROM range(CAST(epoch(TIMESTAMP '2025-12-01') AS BIGINT) // 900, CAST(epoch(TIMESTAMP '2026-03-01') AS BIGINT) // 900)),
w AS (SELECT slot, COALESCE(feed_users, 0) AS feed_users, COALESCE(views, 0) AS views, COALESCE(likes, 0) AS likes,
             CAST(likes AS DOUBLE) / NULLIF(views, 0) AS ctr, COALESCE(messages, 0) AS messages, COALESCE(senders, 0) AS senders
      FROM s LEFT JOIN f USING (slot) LEFT JOIN m USING (slot)),
v AS (SELECT slot, unnest(['feed_users', 'views', 'likes', 'ctr', 'messages', 'senders']) AS metric,
             unnest([CAST(feed_users AS DOUBLE), views, likes, ctr, messages, senders]) AS value FROM w),
r AS (SELECT v.slot, v.metric, v.value, QUANTILE_CONT(b.value, 0.25) AS q1, QUANTILE_CONT(b.value, 0.75) AS q3
      FROM v JOIN v b ON b.metric = v.metric AND b.slot < v.slot AND b.slot >= v.slot - 672 AND (v.slot - b.slot) % 96 = 0
      WHERE v.value IS NOT NULL GROUP BY ALL HAVING COUNT(b.value) = 7)
SELECT to_timestamp(slot * 900) AS slot_start, metric, value, q1 - 3 * (q3 - q1) AS low, q3 + 3 * (q3 - q1) AS high
FROM r WHERE value < q1 - 3 * (q3 - q1) - 1e-9 OR value > q3 + 3 * (q3 - q1) + 1e-9
"""
