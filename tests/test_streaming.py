"""Streamed tables end equal to their batch counterparts, across batches and restarts."""

from __future__ import annotations

import glob

from pyspark.sql import functions as F

from feedlens.operators import activity, kpi, slices
from feedlens.sources import dumps, tables
from feedlens.streaming import jobs, maintained


def _same(a, b):
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_streams_match_batch(spark, odd_dir, scratch):
    feed, messages = tables.scan_feed(spark, odd_dir), tables.scan_messages(spark, odd_dir)
    _same(jobs.streaming_kpi_daily(spark, odd_dir, f"{scratch}/s_kpi", f"{scratch}/c_kpi"),
          kpi.kpi_daily(feed))
    _same(jobs.streaming_message_counts(spark, odd_dir, f"{scratch}/s_msg", f"{scratch}/c_msg"),
          activity.user_day_messages(messages))
    _same(jobs.streaming_daily_slices(spark, odd_dir, f"{scratch}/s_sl", f"{scratch}/c_sl"),
          slices.daily_slices(feed, messages))
    streamed = jobs.streaming_dump_ingest(spark, odd_dir, f"{scratch}/s_dump", f"{scratch}/c_dump")
    batch = dumps.feed_dump_ingest(spark, odd_dir, f"{scratch}/b_dump")
    _same(streamed, batch)


def test_batches_and_restart(spark, odd_dir, scratch):
    """The log arrives in three files: two processed one per batch, then a restart
    after a third file arrives (with rows for old dates)."""
    src = f"{scratch}/arriving"
    feed = tables.scan_feed(spark, odd_dir)
    messages = tables.scan_messages(spark, odd_dir)
    parts = feed.withColumn("_p", F.pmod(F.xxhash64("user_id", "post_id", "inserted_at"), F.lit(3)))
    mparts = messages.withColumn("_p", F.pmod(F.xxhash64("user_id", "inserted_at"), F.lit(3)))
    for p in range(2):
        parts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(
            f"{src}/feed_actions.parquet")
        mparts.where(F.col("_p") == p).drop("_p").coalesce(1).write.mode("append").parquet(
            f"{src}/message_actions.parquet")
    out, ckpt = f"{scratch}/arriving_out", f"{scratch}/arriving_ckpt"
    first = jobs.streaming_daily_slices(spark, src, out, ckpt)
    so_far = (tables.scan_feed(spark, src), tables.scan_messages(spark, src))
    _same(first, slices.daily_slices(*so_far))
    parts.where(F.col("_p") == 2).drop("_p").coalesce(1).write.mode("append").parquet(
        f"{src}/feed_actions.parquet")
    mparts.where(F.col("_p") == 2).drop("_p").coalesce(1).write.mode("append").parquet(
        f"{src}/message_actions.parquet")
    again = jobs.streaming_daily_slices(spark, src, out, ckpt)
    _same(again, slices.daily_slices(feed, messages))
    # A rerun with nothing new changes nothing.
    _same(jobs.streaming_daily_slices(spark, src, out, ckpt), again)
    stored = [len(glob.glob(f"{day}/slot=*")) for day in glob.glob(f"{out}/aggregates/event_date=*")]
    assert stored and max(stored) <= 2
    kpis = jobs.streaming_kpi_daily(spark, src, f"{scratch}/arriving_kpi", f"{scratch}/arriving_kc")
    _same(kpis, kpi.kpi_daily(feed))


def test_many_batches_and_a_replay_keep_two_stored_partitions_a_date(spark, odd_dir, tmp_path):
    feed = tables.scan_feed(spark, odd_dir)
    handle = maintained.date_keyed_writer(str(tmp_path), "date", ("views", "likes"), jobs._kpi_contribution,
                                          jobs._kpi_result, small_result=True)
    part = F.pmod(F.xxhash64("user_id", "post_id", "inserted_at"), F.lit(4))
    for number in (0, 1, 2, 2, 3, 3):
        handle(feed.where(part == number), number)
    _same(maintained.read_result(spark, str(tmp_path), jobs.KPI_SCHEMA).select("date", "dau", "views", "likes", "ctr"),
          kpi.kpi_daily(feed))
    days = glob.glob(f"{tmp_path}/aggregates/date=*")
    assert days and all(len(glob.glob(f"{day}/slot=*")) <= 2 for day in days)


def test_export_lines_wait_for_their_header(spark, sf001, tmp_path):
    """The first batch has no header at all; the headers come in the second, the rest in the third."""
    lines = tables.scan_dump_lines(spark, sf001)
    handle = jobs._dump_writer(f"{tmp_path}/stream")
    early = F.col("line_no") % 3 == 0
    batches = [lines.where((F.col("line_no") > 1) & early), lines.where(F.col("line_no") == 1),
               lines.where((F.col("line_no") > 1) & ~early)]
    for number, batch in enumerate(batches):
        handle(batch, number)
        handle(batch, number)
    _same(dumps.stored_dump_rows(spark, f"{tmp_path}/stream"), dumps.ingest_dumps(spark, lines, f"{tmp_path}/batch"))
