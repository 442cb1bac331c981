"""Declared schemas of the logs and of the persisted output tables."""

from __future__ import annotations

from pyspark.sql import types as T

FEED_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("inserted_at", T.TimestampType()),
])

MESSAGE_ACTIONS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("inserted_at", T.TimestampType()),
])

FEED_DUMP_LINES = T.StructType([
    T.StructField("dump_id", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

CAMPAIGNS = T.StructType([
    T.StructField("campaign_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("channel", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("budget", T.DoubleType()),
])

EXPERIMENTS = T.StructType([
    T.StructField("exp_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("start_date", T.DateType()),
    T.StructField("end_date", T.DateType()),
    T.StructField("control_group", T.IntegerType()),
    T.StructField("treatment_group", T.IntegerType()),
])

#: Declared schema of every input table, by table name.
TABLES = {
    "feed_actions": FEED_ACTIONS,
    "message_actions": MESSAGE_ACTIONS,
    "feed_dump_lines": FEED_DUMP_LINES,
    "campaigns": CAMPAIGNS,
    "experiments": EXPERIMENTS,
}

#: The six measures of the daily slice table, in table order.
SLICE_MEASURES = ["views", "likes", "messages_received", "messages_sent",
                  "users_received", "users_sent"]

#: The nine-column daily slice table.  Measures are BIGINT: the narrower INT of
#: older loads overflowed silently on busy days.
DAILY_SLICES = T.StructType(
    [T.StructField("event_date", T.DateType()),
     T.StructField("dimension", T.StringType()),
     T.StructField("dimension_value", T.StringType())]
    + [T.StructField(m, T.LongType()) for m in SLICE_MEASURES]
)
