"""Streaming jobs: KPIs, message counts, the slice table and export parsing.

Each job reads its logs from ``data_dir`` as streams, processes what is
available, and returns the maintained table.  Outputs default to a folder per
job and input under the warehouse, with the stream checkpoint inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens import schemas, session
from feedlens.functions import dates, measures
from feedlens.operators import activity, slices
from feedlens.sources import dumps
from feedlens.streaming.maintained import date_keyed_writer, read_result, read_stream, run_to_end

KPI_SCHEMA = "date date, dau bigint, views bigint, likes bigint, ctr double"
MESSAGE_COUNTS_SCHEMA = ("event_date date, user_id bigint, messages_sent bigint, users_sent bigint, "
                         "messages_received bigint, users_received bigint")


def _locations(spark, job, data_dir, output_dir, checkpoint):
    # The checkpoint lives beside the tables it describes, so the record of
    # consumed input and the rows it produced are created and removed together.
    out = output_dir or session.default_output_dir(spark, job, data_dir)
    return out, checkpoint or f"{out}/_checkpoint"


# Daily KPIs ------------------------------------------------------------------

def _kpi_contribution(batch: DataFrame) -> DataFrame:
    return (batch.groupBy(dates.utc_date("time").alias("date"), "user_id")
            .agg(measures.views().alias("views"), measures.likes().alias("likes")))


def _kpi_result(contributions: DataFrame) -> DataFrame:
    return (contributions.groupBy("date")
            .agg(F.count_distinct("user_id").alias("dau"),
                 F.sum("views").alias("views"), F.sum("likes").alias("likes"))
            .withColumn("ctr", measures.ratio("likes", "views")))


def streaming_kpi_daily(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Daily feed KPIs kept up to date from the feed log read as a stream."""
    out, ckpt = _locations(spark, "streaming_kpi_daily", data_dir, output_dir, checkpoint)
    stream = read_stream(spark, data_dir, "feed_actions", schemas.FEED_ACTIONS)
    run_to_end(stream, date_keyed_writer(out, "date", ("views", "likes"), _kpi_contribution, _kpi_result,
                                         small_result=True), ckpt)
    return read_result(spark, out, KPI_SCHEMA).select("date", "dau", "views", "likes", "ctr")


# Message counts per user and day ---------------------------------------------

def _message_sides(batch: DataFrame) -> DataFrame:
    """Per batch, one row per (date, user, side, partner) with its message count."""
    day = dates.utc_date("time").alias("event_date")
    sent = (batch.groupBy(day, "user_id", F.col("receiver_id").alias("other_id"))
            .agg(F.count("*").alias("n")).withColumn("side", F.lit("sent")))
    received = (batch.where(F.col("receiver_id").isNotNull())
                .groupBy(day, F.col("receiver_id").alias("user_id"),
                         F.col("user_id").alias("other_id"))
                .agg(F.count("*").alias("n")).withColumn("side", F.lit("received")))
    return sent.unionByName(received)


def _message_days(contributions: DataFrame) -> DataFrame:
    sent = (contributions.where(F.col("side") == "sent")
            .groupBy("user_id", "event_date")
            .agg(F.sum("n").alias("messages_sent"), F.count_distinct("other_id").alias("users_sent")))
    received = (contributions.where(F.col("side") == "received")
                .groupBy("user_id", "event_date")
                .agg(F.sum("n").alias("messages_received"),
                     F.count_distinct("other_id").alias("users_received")))
    return activity.join_message_sides(sent, received)


def streaming_message_counts(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                             checkpoint: str | None = None) -> DataFrame:
    """Sent and received counts per user and day, maintained from the message stream."""
    out, ckpt = _locations(spark, "streaming_message_counts", data_dir, output_dir, checkpoint)
    stream = read_stream(spark, data_dir, "message_actions", schemas.MESSAGE_ACTIONS)
    handler = date_keyed_writer(out, "event_date", ("n",), _message_sides, _message_days)
    run_to_end(stream, handler, ckpt)
    return read_result(spark, out, MESSAGE_COUNTS_SCHEMA).select(
        "user_id", "event_date", *activity.MESSAGE_MEASURES)


# Daily slice table -----------------------------------------------------------

def _unified(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Both logs as one stream: feed rows and message rows with a ``kind``."""
    f = feed.select(F.lit("feed").alias("kind"), "user_id",
                    F.lit(None).cast("long").alias("other_id"), "time", "action",
                    "gender", "os", "age")
    m = messages.select(F.lit("message").alias("kind"), "user_id",
                        F.col("receiver_id").alias("other_id"), "time",
                        F.lit(None).cast("string").alias("action"),
                        F.lit(None).cast("int").alias("gender"),
                        F.lit(None).cast("string").alias("os"),
                        F.lit(None).cast("int").alias("age"))
    return f.unionByName(m)


def _slice_contribution(batch: DataFrame) -> DataFrame:
    feed_rows = batch.where(F.col("kind") == "feed")
    feed_days = (activity.user_day_feed(feed_rows)
                 .select("event_date", "user_id", *activity.ATTRIBUTES, "views", "likes",
                         F.lit("feed").alias("side"), F.lit(None).cast("long").alias("other_id"),
                         F.lit(None).cast("long").alias("n")))
    msg_rows = (batch.where(F.col("kind") == "message")
                .select("user_id", F.col("other_id").alias("receiver_id"), "time"))
    sides = _message_sides(msg_rows).select(
        "event_date", "user_id", *[F.lit(None).cast(t).alias(a) for a, t in
                                   (("gender", "int"), ("os", "string"), ("age", "int"))],
        F.lit(None).cast("long").alias("views"), F.lit(None).cast("long").alias("likes"),
        "side", "other_id", "n")
    return feed_days.unionByName(sides)


def _slice_result(contributions: DataFrame) -> DataFrame:
    feed_days = (contributions.where(F.col("side") == "feed")
                 .groupBy("user_id", "event_date", *activity.ATTRIBUTES)
                 .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes")))
    merged = activity.merge_user_days(feed_days, _message_days(contributions))
    return slices.slices_from_activity(merged)


def streaming_daily_slices(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                           checkpoint: str | None = None) -> DataFrame:
    """The nine-column slice table maintained from both logs read as streams.

    The two streams are unioned into one query, so a date touched by either log is
    recomputed by a single writer.
    """
    out, ckpt = _locations(spark, "streaming_daily_slices", data_dir, output_dir, checkpoint)
    stream = _unified(read_stream(spark, data_dir, "feed_actions", schemas.FEED_ACTIONS),
                      read_stream(spark, data_dir, "message_actions", schemas.MESSAGE_ACTIONS))
    run_to_end(stream, date_keyed_writer(out, "event_date", ("views", "likes", "n"), _slice_contribution,
                                         _slice_result, small_result=True), ckpt)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schemas.DAILY_SLICES.fields)
    return read_result(spark, out, schema).select(*slices.SLICE_COLUMNS)


# Export lines ----------------------------------------------------------------

def _dump_writer(location: str):
    """Parse each batch of export lines and store it under its batch id.

    ``<location>/headers`` keeps the headers of all batches.  Lines that arrive before
    their header wait in ``<location>/waiting`` and are parsed in the batch that
    brings it.  Valid rows go to ``<location>/feed_log`` and failing lines to
    ``<location>/quarantine``.  All four are partitioned by batch and written with
    dynamic overwrite, so a replayed batch replaces its own rows.
    """
    def store(rows: DataFrame, name: str, batch_id: int) -> None:
        (rows.withColumn("batch", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{location}/{name}"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            first, last = batch.agg(F.min("dump_id"), F.max("dump_id")).first()
            if first is None:
                return
            store(dumps.headers(batch), "headers", batch_id)
            # The bounds reach the scan, so headers of exports long done are not read.
            known = (spark.read.schema("dump_id bigint, names array<string>, batch bigint")
                     .parquet(f"{location}/headers").where(F.col("dump_id").between(first, last))
                     .groupBy("dump_id").agg(F.min_by("names", "batch").alias("names"),
                                             F.min("batch").alias("since")))
            store(batch.where(F.col("line_no") > 1).join(known, "dump_id", "left_anti"), "waiting", batch_id)
            ready = (spark.read.schema(T.StructType([*batch.schema.fields, T.StructField("batch", T.LongType())]))
                     .parquet(f"{location}/waiting").where(F.col("batch") < batch_id)
                     .join(known.where(F.col("since") == batch_id), "dump_id", "left_semi").drop("batch"))
            parsed = dumps.parse_lines(batch.unionByName(ready), known.select("dump_id", "names")).persist()
            try:
                good, bad = dumps.by_outcome(parsed)
                store(good, "feed_log", batch_id)
                store(bad, "quarantine", batch_id)
            finally:
                parsed.unpersist()
        finally:
            batch.unpersist()

    return handle


def streaming_dump_ingest(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          checkpoint: str | None = None) -> DataFrame:
    """Export lines parsed into typed rows as they arrive, read as a stream."""
    out, ckpt = _locations(spark, "streaming_dump_ingest", data_dir, output_dir, checkpoint)
    stream = read_stream(spark, data_dir, "feed_dump_lines", schemas.FEED_DUMP_LINES)
    run_to_end(stream, _dump_writer(out), ckpt)
    return dumps.stored_dump_rows(spark, out)
