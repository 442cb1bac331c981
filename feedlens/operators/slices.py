"""The daily slice table: six measures per day and gender, OS or age label.

All three dimensions are computed in one pass: every user-day is expanded into
one (dimension, label) row per dimension and a single aggregation sums the
measures, with map-side partial sums, so the shuffle carries at most one row per
(date, dimension, label) per task.

``users_sent`` and ``users_received`` add up per-user distinct counts, so a
slice counts sender-receiver pairs per user-day rather than people.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import dates, measures
from feedlens.operators import activity
from feedlens.schemas import SLICE_MEASURES

SLICE_COLUMNS = ["event_date", "dimension", "dimension_value", *SLICE_MEASURES]

#: The dimensions of the slice table, in table order.
DIMENSIONS = ["gender", "os", "age"]


def label(dimension: str) -> Column:
    """Label of a user-day in ``dimension``, from its attributes."""
    if dimension == "gender":
        return measures.gender_label("gender")
    return measures.text_label(dimension)


def _sum_measures() -> list[Column]:
    return [measures.zero_if_null(F.sum(m)).alias(m) for m in SLICE_MEASURES]


def _labelled(user_days: DataFrame, dimensions: list[str], *more: str) -> DataFrame:
    """One row per user-day and dimension with its label, the measures and the columns ``more``."""
    if len(dimensions) == 1:
        d = dimensions[0]
        return user_days.select("event_date", F.lit(d).alias("dimension"),
                                label(d).alias("dimension_value"), *SLICE_MEASURES, *more)
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), label(d).alias("value"))
                      for d in dimensions])
    return (user_days.select("event_date", F.explode(pairs).alias("_d"), *SLICE_MEASURES, *more)
            .select("event_date", F.col("_d.dimension").alias("dimension"),
                    F.col("_d.value").alias("dimension_value"), *SLICE_MEASURES, *more))


def slices_from_activity(user_days: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Slice rows for the given dimensions from :func:`activity.user_day_activity` rows."""
    return (_labelled(user_days, dimensions or DIMENSIONS)
            .groupBy("event_date", "dimension", "dimension_value")
            .agg(*_sum_measures())
            .select(*SLICE_COLUMNS))


def slices_from_changes(changes: DataFrame, dimensions: list[str] | None = None) -> DataFrame:
    """Slice rows with ``delay`` from :func:`activity.user_day_changes` rows: for each delay of a
    date's log rows, the date's slices as known by then."""
    sums = [*SLICE_MEASURES, "present"]
    keys = ["event_date", "dimension", "dimension_value"]
    by_delay = Window.partitionBy(*keys).orderBy("delay")
    so_far = by_delay.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = (_labelled(changes, dimensions or DIMENSIONS, "delay", "present")
             .groupBy(*keys, "delay").agg(*[F.sum(c).alias(c) for c in sums])
             .select(*keys, "delay", F.lead("delay").over(by_delay).alias("until"),
                     F.collect_set("delay").over(Window.partitionBy("event_date")).alias("delays"),
                     *[F.sum(c).over(so_far).alias(c) for c in sums]))
    # A label without new rows keeps its figures.
    held = F.filter("delays", lambda d: (d >= F.col("delay")) & (F.col("until").isNull() | (d < F.col("until"))))
    return known.where("present > 0").select(*SLICE_COLUMNS, F.explode(held).alias("delay"))


def daily_slices(feed: DataFrame, messages: DataFrame, first: dt.date | None = None,
                 last: dt.date | None = None, dimensions: list[str] | None = None,
                 delay: Column | None = None) -> DataFrame:
    """The nine-column slice rows for every date in ``[first, last]`` (default all).

    With ``delay``, the days from its date until a log row is known, there is a set of slices for each
    delay of a date's rows, built from the rows known by then, and a column ``delay``.
    """
    if delay is not None:
        days = dates.between_dates("time", first, last)
        return slices_from_changes(activity.user_day_changes(feed.where(days), messages.where(days), delay), dimensions)
    return slices_from_activity(activity.user_day_activity(feed, messages, first, last),
                                dimensions)


def gender_slice(feed, messages, first=None, last=None) -> DataFrame:
    """Measures per day and gender label (``Man``, ``Woman``, ``Unknown``)."""
    return daily_slices(feed, messages, first, last, ["gender"])


def os_slice(feed, messages, first=None, last=None) -> DataFrame:
    """Measures per day and OS as stored, NULL labelled ``Unknown``."""
    return daily_slices(feed, messages, first, last, ["os"])


def age_slice(feed, messages, first=None, last=None) -> DataFrame:
    """Measures per day and exact age as text, NULL labelled ``Unknown``."""
    return daily_slices(feed, messages, first, last, ["age"])


def log_totals(feed: DataFrame, messages: DataFrame, first: dt.date | None = None,
               last: dt.date | None = None) -> DataFrame:
    """The six measures per date counted straight from the logs, in long form."""
    feed_days = (activity.user_day_feed(feed, first, last).groupBy("event_date")
                 .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes")))
    sent = (activity.messages_sent_daily(messages, first, last).groupBy("event_date")
            .agg(F.sum("messages_sent").alias("messages_sent"),
                 F.sum("users_sent").alias("users_sent")))
    received = (activity.messages_received_daily(messages, first, last).groupBy("event_date")
                .agg(F.sum("messages_received").alias("messages_received"),
                     F.sum("users_received").alias("users_received")))
    wide = (feed_days.join(sent, "event_date", "full").join(received, "event_date", "full")
            .select("event_date", *[measures.zero_if_null(m).alias(m) for m in SLICE_MEASURES]))
    return wide.unpivot("event_date", SLICE_MEASURES, "measure", "log_total")


def slice_totals_check(feed: DataFrame, messages: DataFrame, first: dt.date | None = None,
                       last: dt.date | None = None) -> DataFrame:
    """Per date and measure: each dimension's total, the log total, and whether all agree."""
    per_dimension = (daily_slices(feed, messages, first, last)
                     .groupBy("event_date")
                     .agg(*[F.sum(F.when(F.col("dimension") == d, F.col(m))).alias(f"{d}__{m}")
                            for d in DIMENSIONS for m in SLICE_MEASURES]))
    long = per_dimension.select(
        "event_date",
        F.explode(F.array(*[F.struct(F.lit(m).alias("measure"),
                                     *[measures.zero_if_null(f"{d}__{m}").alias(f"{d}_total")
                                       for d in DIMENSIONS])
                            for m in SLICE_MEASURES])).alias("_m"),
    ).select("event_date", "_m.*")
    checked = long.join(log_totals(feed, messages, first, last), ["event_date", "measure"], "full")
    totals = [measures.zero_if_null(c).alias(c)
              for c in ("gender_total", "os_total", "age_total", "log_total")]
    out = checked.select("event_date", "measure", *totals)
    ok = ((F.col("gender_total") == F.col("log_total"))
          & (F.col("os_total") == F.col("log_total"))
          & (F.col("age_total") == F.col("log_total")))
    return out.withColumn("ok", ok)


def _slice_sql(label_sql: str, dimension: str) -> str:
    return f"""
SELECT event_date, '{dimension}' AS dimension, {label_sql} AS dimension_value,
       CAST(COALESCE(SUM(views), 0) AS BIGINT) AS views,
       CAST(COALESCE(SUM(likes), 0) AS BIGINT) AS likes,
       CAST(COALESCE(SUM(messages_received), 0) AS BIGINT) AS messages_received,
       CAST(COALESCE(SUM(messages_sent), 0) AS BIGINT) AS messages_sent,
       CAST(COALESCE(SUM(users_received), 0) AS BIGINT) AS users_received,
       CAST(COALESCE(SUM(users_sent), 0) AS BIGINT) AS users_sent
FROM ({activity.USER_DAY_ACTIVITY_SQL}) GROUP BY ALL
"""


# Expected-result SQL (DuckDB dialect) over views named after the tables.

GENDER_SLICE_SQL = _slice_sql(
    "CASE gender WHEN 0 THEN 'Man' WHEN 1 THEN 'Woman' ELSE 'Unknown' END", "gender")
OS_SLICE_SQL = _slice_sql("COALESCE(os, 'Unknown')", "os")
AGE_SLICE_SQL = _slice_sql("COALESCE(CAST(age AS VARCHAR), 'Unknown')", "age")
ALL_SLICES_SQL = f"({GENDER_SLICE_SQL}) UNION ALL ({OS_SLICE_SQL}) UNION ALL ({AGE_SLICE_SQL})"
