"""Jobs run again: no row is lost, doubled or stale afterwards."""

import datetime as dt
import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import damped_trend
from feedlens.plans import daily_load, experiment_jobs
from feedlens.sources import dumps, landing, sinks, tables, validate


def _write(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_landing_stops_at_an_unreadable_mark(spark, sf001, tmp_path):
    out = str(tmp_path)
    rows = landing.feed_log_incremental_landing(spark, sf001, out).count()
    # A file that is no Parquet file, made up to stand for a damaged mark.
    with open(os.path.join(out, "marks", "part-broken.parquet"), "wb") as file:
        file.write(b"not parquet at all")
    with pytest.raises(Exception, match="(?i)parquet"):
        landing.feed_log_incremental_landing(spark, sf001, out)
    assert landing.landed_table(spark, out).count() == rows


def test_later_exports_are_added(spark, sf001, tmp_path):
    lines = tables.scan_dump_lines(spark, sf001)
    ids = sorted(r[0] for r in lines.select("dump_id").distinct().collect())
    whole = dumps.ingest_dumps(spark, lines, f"{tmp_path}/whole")
    for some in (ids[:1], ids[1:], ids):
        parts = dumps.ingest_dumps(spark, lines.where(F.col("dump_id").isin(some)), f"{tmp_path}/parts")
    assert parts.exceptAll(whole).isEmpty() and whole.exceptAll(parts).isEmpty()


def test_only_one_carriage_return_is_dropped(spark):
    head = "\t".join(name for name, _ in dumps.DUMP_COLUMNS)
    line = "1\t2\tview\t2026-01-02 03:04:05\t0\t20\tX\tY\tiOS\tads\t3"
    rows = [(1, k, text) for k, text in enumerate([head, line + "\r", line + "\r\r"], start=1)]
    frame = spark.createDataFrame(rows, "dump_id long, line_no int, line string").withColumn(
        "exported_at", F.lit(dt.datetime(2026, 1, 3)))
    assert [r.reason for r in dumps.parse_lines(frame).orderBy("line_no").collect()] == [None, "bad_integer"]


def test_validated_read_of_a_shorter_log(spark, sf001, tmp_path):
    feed = tables.scan_feed(spark, sf001)
    _write(feed, tmp_path / "log", "feed_actions")
    validate.feed_log_read_validated(spark, f"{tmp_path}/log", f"{tmp_path}/out")
    _write(feed.limit(1), tmp_path / "log", "feed_actions")
    spark.catalog.refreshByPath(f"{tmp_path}/log")
    assert validate.feed_log_read_validated(spark, f"{tmp_path}/log", f"{tmp_path}/out").count() == 1


def test_slice_loads_of_different_dates_at_once(spark, sf001, tmp_path):
    first, second = (dt.date(2026, 1, 1), dt.date(2026, 1, 9)), (dt.date(2026, 1, 10), dt.date(2026, 1, 14))
    with ThreadPoolExecutor(2) as pool:
        loads = [pool.submit(daily_load.load_slices, spark, sf001, *dates, f"{tmp_path}/both") for dates in (first, second)]
        for load in loads:
            load.result()
    alone = daily_load.load_slices(spark, sf001, first[0], second[1], f"{tmp_path}/alone")
    both = daily_load.read_slice_table(spark, f"{tmp_path}/both")
    assert both.exceptAll(alone).isEmpty() and alone.exceptAll(both).isEmpty()


def test_experiment_analysis_leaves_no_cache_and_bears_an_empty_group(spark, sf001, tmp_path):
    shutil.copytree(sf001, tmp_path / "log", ignore=lambda folder, names: [n for n in names if not n.startswith("feed_actions")])
    rows = experiment_jobs.ctr_experiment_analysis(spark, f"{tmp_path}/log", b=99).collect()
    assert len(rows) == 7 and all(r.p_value is None and not r.significant for r in rows)
    plan = experiment_jobs.user_ctr(spark, sf001)._jdf.queryExecution().withCachedData().toString()
    experiment_jobs.ctr_experiment_analysis(spark, sf001)
    assert "InMemoryRelation" not in plan
    assert "InMemoryRelation" not in experiment_jobs.user_ctr(spark, sf001)._jdf.queryExecution().withCachedData().toString()


def test_writes_are_laid_out_alike_at_every_size(spark):
    for parts in (1, 64):
        frame = spark.range(100, numPartitions=parts).withColumn("day", F.col("id") % 3)
        plan = sinks.clustered_for_write(frame, "day")._jdf.queryExecution().optimizedPlan().toString()
        assert "RebalancePartitions" in plan


def test_sampled_effect_follows_the_scale_of_the_series():
    rng = np.random.default_rng(1)
    flag = (np.arange(60) % 20 > 14).astype(float)
    series = 300 + 120 * flag + rng.normal(0, 5, 60)
    small = damped_trend.sample_posterior(series, 0.8, flag, 400, 400, seed=2)["beta"].mean()
    large = damped_trend.sample_posterior(series * 1e6, 0.8, flag, 400, 400, seed=2)["beta"].mean()
    assert 100 < small < 140 and abs(large / small / 1e6 - 1) < 0.05
