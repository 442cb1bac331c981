"""Per user and day activity: the inputs of the daily slice table.

* :func:`user_day_feed` -- views and likes per (user, date, gender, os, age).
* :func:`messages_sent_daily` / :func:`messages_received_daily` -- message counts
  and distinct partners per sender / receiver and date.
* :func:`user_day_messages` -- both sides joined so that send-only and
  receive-only users keep their ids.
* :func:`user_day_activity` -- feed and message measures merged per user-day.

Both aggregates of the message log end hash-partitioned by (user_id,
event_date), so their full outer join adds no shuffle; the feed side is reduced
to user-days before it meets the message side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import dates, measures

ATTRIBUTES = ["gender", "os", "age"]
MESSAGE_MEASURES = ["messages_sent", "users_sent", "messages_received", "users_received"]


def _in_range(df: DataFrame, first: dt.date | None, last: dt.date | None) -> DataFrame:
    if first is None and last is None:
        return df
    return df.where(dates.between_dates("time", first, last))


def user_day_feed(feed: DataFrame, first: dt.date | None = None,
                  last: dt.date | None = None) -> DataFrame:
    """Views and likes per distinct (user_id, event_date, gender, os, age).

    NULL attributes are values of their own; a user whose OS changes within a
    day has one row per OS.
    """
    return (_in_range(feed, first, last)
            .groupBy("user_id", dates.utc_date("time").alias("event_date"), *ATTRIBUTES)
            .agg(measures.views().alias("views"), measures.likes().alias("likes")))


def messages_sent_daily(messages: DataFrame, first: dt.date | None = None,
                        last: dt.date | None = None) -> DataFrame:
    """Per (sender, date): messages sent and distinct non-null receivers."""
    return (_in_range(messages, first, last)
            .groupBy("user_id", dates.utc_date("time").alias("event_date"))
            .agg(F.count("*").alias("messages_sent"),
                 F.count_distinct("receiver_id").alias("users_sent")))


def messages_received_daily(messages: DataFrame, first: dt.date | None = None,
                            last: dt.date | None = None) -> DataFrame:
    """Per (receiver, date): messages received and distinct senders.

    Rows without a receiver are left out; receivers who never send still appear.
    """
    return (_in_range(messages, first, last)
            .where(F.col("receiver_id").isNotNull())
            .groupBy(F.col("receiver_id").alias("user_id"),
                     dates.utc_date("time").alias("event_date"))
            .agg(F.count("*").alias("messages_received"),
                 F.count_distinct("user_id").alias("users_received")))


def user_day_messages(messages: DataFrame, first: dt.date | None = None,
                      last: dt.date | None = None) -> DataFrame:
    """Sent and received measures per (user, date); the side without messages is NULL.

    The full outer join on both keys keeps the ids of send-only and receive-only
    users (``join(on=[...], how="full")`` coalesces the keys).
    """
    return join_message_sides(messages_sent_daily(messages, first, last),
                              messages_received_daily(messages, first, last))


def join_message_sides(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Full outer join of per-user-day sent and received measures on both keys."""
    return (sent.join(received, ["user_id", "event_date"], "full")
            .select("user_id", "event_date", *MESSAGE_MEASURES))


def message_graph_daily(messages: DataFrame) -> DataFrame:
    """Per date: distinct directed sender-receiver pairs and the share of them
    answered the same day (the receiver also wrote to the sender).

    Each pair is keyed by (lower id, higher id) with its direction, so whether a
    pair goes both ways is an aggregate over that key: no self-join, and a busy
    account's pairs spread over many keys.  Messages without a receiver or to
    oneself are not pairs.
    """
    lo, hi = F.least("user_id", "receiver_id"), F.greatest("user_id", "receiver_id")
    directed = (messages
                .where(F.col("receiver_id").isNotNull() & (F.col("receiver_id") != F.col("user_id")))
                .groupBy(dates.utc_date("time").alias("event_date"), lo.alias("_lo"), hi.alias("_hi"))
                .agg(F.count_distinct(F.col("user_id") == lo).alias("_directions")))
    return (directed.groupBy("event_date")
            .agg(F.sum("_directions").alias("directed_pairs"),
                 F.sum(F.when(F.col("_directions") == 2, 2).otherwise(0)).alias("reciprocated_pairs"))
            .withColumn("reciprocated_share",
                        measures.ratio("reciprocated_pairs", "directed_pairs")))


def _first_attribute_row() -> Window:
    return (Window.partitionBy("user_id", "event_date")
            .orderBy(*[F.col(a).asc_nulls_last() for a in ATTRIBUTES]))


def user_day_activity(feed: DataFrame, messages: DataFrame, first: dt.date | None = None,
                      last: dt.date | None = None) -> DataFrame:
    """Feed and message measures per user-day with the user's attributes.

    A user-day's message measures go to its first feed row by gender, os, age
    (ascending, NULLs last) and are NULL on its other rows, so summing any measure
    over all rows gives its log total even when a user's OS changes within a day.
    A user-day with messages but no feed rows is one row with NULL attributes,
    views and likes.
    """
    return merge_user_days(user_day_feed(feed, first, last),
                           user_day_messages(messages, first, last))


def merge_user_days(feed_days: DataFrame, msg_days: DataFrame) -> DataFrame:
    """Attach per-user-day message measures to the first feed user-day by gender,
    os, age (NULLs last); message-only user-days become rows of their own."""
    feed_days = feed_days.withColumn("_first",
                                     F.row_number().over(_first_attribute_row()) == 1)
    f, m = feed_days.alias("f"), msg_days.alias("m")
    joined = f.join(
        m,
        (F.col("f.user_id") == F.col("m.user_id"))
        & (F.col("f.event_date") == F.col("m.event_date"))
        & F.col("f._first"),
        "full",
    )
    return joined.select(
        F.coalesce("f.user_id", "m.user_id").alias("user_id"),
        F.coalesce("f.event_date", "m.event_date").alias("event_date"),
        *[F.col(f"f.{a}").alias(a) for a in ATTRIBUTES],
        F.col("f.views").alias("views"), F.col("f.likes").alias("likes"),
        *[F.col(f"m.{c}").alias(c) for c in MESSAGE_MEASURES],
    )


def user_day_changes(feed: DataFrame, messages: DataFrame, delay: Column) -> DataFrame:
    """How the rows of :func:`user_day_activity` change as late log rows become known.

    ``delay`` counts the days from its date until a log row is known.  The measures of all changes up to a
    delay, summed by date and attributes, are the sums over all that was known by then; ``present`` sums to 0
    where there was no user-day.  When late rows give a user-day another first feed row by gender, os, age, its
    message measures leave the old attributes and join the new ones.
    """
    day = dates.utc_date("time").alias("event_date")
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    feed_days = (feed.groupBy("user_id", day, *ATTRIBUTES, delay.alias("delay"))
                 .agg(measures.views().alias("views"), measures.likes().alias("likes")))
    # Two users are partners from the first message on that is known.
    by_pair = Window.partitionBy("user_id", "receiver_id", "event_date").orderBy("delay")
    pairs = (messages.groupBy("user_id", "receiver_id", day, delay.alias("delay")).agg(F.count("*").alias("n"))
             .withColumn("partner", F.when(F.row_number().over(by_pair) == 1, one).otherwise(zero)))
    sent = pairs.select("user_id", "event_date", "delay", F.col("n").alias("messages_sent"),
                        F.when(F.col("receiver_id").isNotNull(), F.col("partner")).otherwise(zero).alias("users_sent"),
                        zero.alias("messages_received"), zero.alias("users_received"))
    received = (pairs.where(F.col("receiver_id").isNotNull())
                .select(F.col("receiver_id").alias("user_id"), "event_date", "delay", zero.alias("messages_sent"),
                        zero.alias("users_sent"), F.col("n").alias("messages_received"),
                        F.when(F.col("user_id").isNotNull(), F.col("partner")).otherwise(zero).alias("users_received")))
    message_days = (sent.unionByName(received).groupBy("user_id", "event_date", "delay")
                    .agg(*[F.sum(m).alias(m) for m in MESSAGE_MEASURES]))
    # NULLs come last: false is smaller than true.
    attributes = F.struct(*[c for a in ATTRIBUTES for c in (F.isnull(a).alias(f"no_{a}"), F.col(a).alias(a))])
    known = (feed_days.where(F.col("user_id").isNotNull())
             .select("user_id", "event_date", "delay", attributes.alias("first"))
             .unionByName(message_days, allowMissingColumns=True))
    by_delay = Window.partitionBy("user_id", "event_date").orderBy("delay")
    so_far = by_delay.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = (known.select("event_date", "delay", F.lead("delay").over(by_delay).alias("until"),
                           F.min("first").over(so_far).alias("first"),
                           *[F.sum(m).over(so_far).alias(m) for m in MESSAGE_MEASURES])
              .where("messages_sent IS NOT NULL AND (until IS NULL OR until > delay)"))
    # What is known of a user-day's messages holds until the next change.
    ends = F.array(F.struct(F.col("delay").alias("at"), one.alias("sign")),
                   F.struct(F.col("until").alias("at"), (-one).alias("sign")))
    message_changes = (states.withColumn("end", F.explode(ends)).where("end.at IS NOT NULL")
                       .select("event_date", F.col("end.at").alias("delay"),
                               *[F.col(f"first.{a}").alias(a) for a in ATTRIBUTES],
                               F.col("end.sign").alias("present"), zero.alias("views"), zero.alias("likes"),
                               *[(F.col(m) * F.col("end.sign")).alias(m) for m in MESSAGE_MEASURES]))
    return (feed_days.select("event_date", "delay", *ATTRIBUTES, one.alias("present"), "views", "likes",
                             *[zero.alias(m) for m in MESSAGE_MEASURES])
            .unionByName(message_changes))


_UTC_DATE = "CAST(timezone('UTC', time) AS DATE)"

# Expected-result SQL (DuckDB dialect) over views named after the tables.

USER_DAY_FEED_SQL = f"""
SELECT user_id, {_UTC_DATE} AS event_date, gender, os, age,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes
FROM feed_actions GROUP BY ALL
"""

MESSAGES_SENT_DAILY_SQL = f"""
SELECT user_id, {_UTC_DATE} AS event_date, COUNT(*) AS messages_sent,
       COUNT(DISTINCT receiver_id) AS users_sent
FROM message_actions GROUP BY ALL
"""

MESSAGES_RECEIVED_DAILY_SQL = f"""
SELECT receiver_id AS user_id, {_UTC_DATE} AS event_date, COUNT(*) AS messages_received,
       COUNT(DISTINCT user_id) AS users_received
FROM message_actions WHERE receiver_id IS NOT NULL GROUP BY ALL
"""

USER_DAY_MESSAGES_SQL = f"""
SELECT COALESCE(s.user_id, r.user_id) AS user_id,
       COALESCE(s.event_date, r.event_date) AS event_date,
       s.messages_sent, s.users_sent, r.messages_received, r.users_received
FROM ({MESSAGES_SENT_DAILY_SQL}) s
FULL OUTER JOIN ({MESSAGES_RECEIVED_DAILY_SQL}) r
  ON s.user_id = r.user_id AND s.event_date = r.event_date
"""

MESSAGE_GRAPH_DAILY_SQL = f"""
WITH d AS (SELECT DISTINCT {_UTC_DATE} AS event_date, user_id, receiver_id FROM message_actions
           WHERE receiver_id IS NOT NULL AND receiver_id <> user_id)
SELECT a.event_date, COUNT(*) AS directed_pairs,
       COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM d b WHERE b.event_date = a.event_date
                                       AND b.user_id = a.receiver_id
                                       AND b.receiver_id = a.user_id)) AS reciprocated_pairs,
       CAST(COUNT(*) FILTER (WHERE EXISTS (SELECT 1 FROM d b WHERE b.event_date = a.event_date
                                            AND b.user_id = a.receiver_id
                                            AND b.receiver_id = a.user_id)) AS DOUBLE)
         / COUNT(*) AS reciprocated_share
FROM d a GROUP BY a.event_date
"""

USER_DAY_ACTIVITY_SQL = f"""
WITH f AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, event_date
             ORDER BY gender ASC NULLS LAST, os ASC NULLS LAST, age ASC NULLS LAST) = 1 AS first_row
  FROM ({USER_DAY_FEED_SQL})),
m AS ({USER_DAY_MESSAGES_SQL})
SELECT COALESCE(f.user_id, m.user_id) AS user_id,
       COALESCE(f.event_date, m.event_date) AS event_date,
       f.gender, f.os, f.age, f.views, f.likes,
       m.messages_sent, m.users_sent, m.messages_received, m.users_received
FROM f FULL OUTER JOIN m
  ON f.user_id = m.user_id AND f.event_date = m.event_date AND f.first_row
"""
