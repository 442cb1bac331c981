"""Which days each user was active on, as bitmaps, and distinct users of any period from them.

A log is reduced to one row per user: blocks of 64 days with one bit a day.  A user counts in a period
if one of their active days is the first one in it.  So the numbers of users by (active day, the active day
before it) give the distinct users of every period, and that table grows with the days alone.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import dates, measures

BLOCK_DAYS = 64


def day_block(day: str) -> Column:
    """Block that a day number belongs to."""
    return F.floor(F.col(day) / BLOCK_DAYS).cast("int")


def day_bit(day: str) -> Column:
    """Bit of a day number in the bitmap of its block."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod(day, F.lit(BLOCK_DAYS)))


def user_bitmaps(logs: dict[str, DataFrame]) -> DataFrame:
    """One row per user of any log: user_id and ``blocks``, sorted structs of ``block`` and one bitmap per log.

    ``logs`` holds frames with user_id and time under the names of their bitmaps.  Bit k of block n stands for day
    64 * n + k since 1970-01-01.  Bits are joined before the shuffle, so a very busy account costs no more than others.
    """
    day = F.unix_date(dates.utc_date("time"))
    rows = reduce(DataFrame.unionByName, [log.select("user_id", day.alias("day"), F.lit(name).alias("log"))
                                          for name, log in logs.items()])
    blocks = rows.groupBy("user_id", day_block("day").alias("block")).agg(
        *[F.coalesce(F.bit_or(F.when(F.col("log") == name, day_bit("day"))), F.lit(0)).alias(name) for name in logs])
    return blocks.groupBy("user_id").agg(F.sort_array(F.collect_list(F.struct("block", *logs))).alias("blocks"))


def day_numbers(blocks: Column, logs: list[str]) -> Column:
    """Active days in any of ``logs``, rising, as days since 1970-01-01."""
    def days(block: Column) -> Column:
        bits = reduce(Column.bitwiseOR, [block[name] for name in logs])
        return F.transform(F.filter(F.sequence(F.lit(0), F.lit(BLOCK_DAYS - 1)), lambda k: F.getbit(bits, k) == 1),
                           lambda k: block["block"] * BLOCK_DAYS + k)

    return F.flatten(F.transform(blocks, days))


def day_gaps(users: DataFrame, logs: list[str]) -> DataFrame:
    """Number of ``users`` by active ``day`` and the active day ``before`` it (NULL: none), as day numbers."""
    # Both steps read the list, so Spark keeps it as a column of its own.
    listed = users.select(day_numbers(F.col("blocks"), logs).alias("days"))
    pairs = listed.select(F.explode(F.arrays_zip(F.col("days").alias("day"), F.concat(
        F.array(F.lit(None).cast("int")), F.col("days")).alias("before"))).alias("pair")).select("pair.day", "pair.before")
    return pairs.where(F.col("day").isNotNull()).groupBy("day", "before").agg(F.count("*").alias("users"))


def trailing_users(gaps: DataFrame, lengths: dict[str, int]) -> DataFrame:
    """Distinct users of the last ``length`` days up to every date: ``date`` and one column per entry."""
    kinds = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.lit(days).alias("days")) for name, days in lengths.items()]))
    # The day is the first active one of the periods that end from here ...
    start = F.greatest("day", F.coalesce(F.col("before") + F.col("kind.days"), F.col("day")))
    # ... to here.
    end = F.col("day") + F.col("kind.days") - 1
    spread = (gaps.withColumn("kind", kinds).where(start <= end)
              .select("users", "kind.name", F.explode(F.sequence(start, end)).alias("date")))
    return (spread.groupBy(F.date_from_unix_date("date").alias("date"))
            .agg(*[F.coalesce(F.sum(F.when(F.col("name") == name, F.col("users"))), F.lit(0)).alias(name) for name in lengths]))


def stickiness_daily(feed: DataFrame, week_days: int = 7, month_days: int = 30) -> DataFrame:
    """Per event date present: DAU, WAU (``week_days`` ending that day), MAU (``month_days``) and DAU / MAU."""
    gaps = day_gaps(user_bitmaps({"feed": feed}), ["feed"])
    counts = trailing_users(gaps, {"dau": 1, "wau": week_days, "mau": month_days})
    return counts.where("dau > 0").withColumn("dau_mau", measures.ratio("dau", "mau"))


def weekly_lifecycle(feed: DataFrame) -> DataFrame:
    """New, returning and gone users for every Monday-start week from the first to
    the last week with activity (weeks without activity included).

    New users are in their first active week, old users were active in an earlier
    week, gone users were active the week before but not this week.
    """
    gaps = day_gaps(user_bitmaps({"feed": feed.where(dates.since_launch("time"))}), ["feed"])
    week, earlier = (dates.week_start(F.date_from_unix_date(day)) for day in ("day", "before"))
    # A user's first active day of a week tells in which week they were active before it.
    entries = (gaps.select(week.alias("week"), earlier.alias("earlier"), "users")
               .where(F.col("earlier").isNull() | (F.col("earlier") != F.col("week"))).groupBy("week")
               .agg(F.sum(F.when(F.col("earlier").isNull(), F.col("users"))).alias("new_users"),
                    F.sum(F.when(F.col("earlier").isNotNull(), F.col("users"))).alias("old_users"),
                    F.sum(F.when(F.col("earlier") == F.date_sub("week", 7), F.col("users"))).alias("stayed")))
    spine = (entries.agg(F.min("week").alias("first"), F.max("week").alias("last"))
             .select(F.explode(dates.date_spine(F.col("first"), F.col("last"), 7)).alias("week")))
    weeks = spine.join(entries, "week", "left").na.fill(0)
    before = F.lag(F.col("new_users") + F.col("old_users"), 1, 0).over(Window.orderBy("week"))
    return weeks.select("week", "new_users", "old_users", (before - F.col("stayed")).alias("gone_users"))


def range_users(gaps: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct users of every date range within ``[first, last]``: start_date, end_date, users."""
    low, high = (F.unix_date(F.lit(day)) for day in (first, last))
    ranges = (dates_between(gaps.sparkSession, first, last, "start")
              .select("start", F.explode(F.sequence("start", high)).alias("end")))
    # Users whose first active day from ``start`` on is ``end``; up to a later end they add up.
    since = F.greatest(F.coalesce(F.col("before") + 1, low), low)
    found = (gaps.where(F.col("day").between(low, high))
             .select(F.explode(F.sequence(since, "day")).alias("start"), F.col("day").alias("end"), "users")
             .groupBy("start", "end").agg(F.sum("users").alias("users")))
    so_far = Window.partitionBy("start").orderBy("end")
    return ranges.join(found, ["start", "end"], "left").select(
        F.date_from_unix_date("start").alias("start_date"), F.date_from_unix_date("end").alias("end_date"),
        F.coalesce(F.sum("users").over(so_far), F.lit(0)).alias("users"))


def dates_between(spark, first: dt.date, last: dt.date, name: str) -> DataFrame:
    """Day numbers from ``first`` to ``last``, one row each."""
    epoch = dt.date(1970, 1, 1)
    return spark.range((first - epoch).days, (last - epoch).days + 1).select(F.col("id").cast("int").alias(name))


def audience_date_ranges(feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Distinct users of the feed, of the messenger (senders) and of both, for every date range within ``[first, last]``.

    Both logs are read once; users of both are those of either service counted twice.
    """
    users = user_bitmaps({"feed": feed, "messenger": messages}).persist()
    try:
        counts = None
        for name, logs in {"feed_users": ["feed"], "messenger_users": ["messenger"], "either": ["feed", "messenger"]}.items():
            some = range_users(day_gaps(users, logs), first, last).withColumnRenamed("users", name)
            counts = some if counts is None else counts.join(some, ["start_date", "end_date"])
        result = counts.select("start_date", "end_date", "feed_users", "messenger_users",
                               (F.col("feed_users") + F.col("messenger_users") - F.col("either")).alias("both_users"))
        # As many rows as there are ranges, whatever the size of the logs.
        return feed.sparkSession.createDataFrame(result.collect(), result.schema)
    finally:
        users.unpersist()


# Expected-result SQL (DuckDB dialect) over views named after the tables.

AUDIENCE_DATE_RANGES_SQL = """
WITH f AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM feed_actions),
m AS (SELECT DISTINCT user_id, CAST(timezone('UTC', time) AS DATE) AS d FROM message_actions),
s AS (SELECT CAST(unnest(generate_series(DATE '2025-12-01', DATE '2026-02-28', INTERVAL 1 DAY)) AS DATE) AS d),
r AS (SELECT a.d AS start_date, b.d AS end_date FROM s a JOIN s b ON a.d <= b.d),
u AS (SELECT start_date, end_date, user_id, MAX(feed) AS feed, MAX(sent) AS sent
      FROM r JOIN (SELECT user_id, d, 1 AS feed, 0 AS sent FROM f UNION ALL SELECT user_id, d, 0, 1 FROM m) x
        ON x.d BETWEEN start_date AND end_date GROUP BY 1, 2, 3)
SELECT r.start_date, r.end_date, CAST(COALESCE(SUM(feed), 0) AS BIGINT) AS feed_users,
       CAST(COALESCE(SUM(sent), 0) AS BIGINT) AS messenger_users, CAST(COALESCE(SUM(feed * sent), 0) AS BIGINT) AS both_users
FROM r LEFT JOIN u USING (start_date, end_date) GROUP BY 1, 2
"""
