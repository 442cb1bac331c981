"""Model jobs over many series: scores, selection, tuning, replay, bands and campaign uplift."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import damped_trend, experiments, forecast as fc
from feedlens.plans import daily_load, experiment_jobs
from feedlens.sources import events, tables
from oracle import assert_same

KEYS = ["os", "source"]


def _series(spark, **values):
    """Made-up daily series of one source; the OS named ``none`` stands for a missing one."""
    rows = [(None if os == "none" else os, "ads", dt.date(2025, 12, 1) + dt.timedelta(days=i), int(v), int(45 <= i < 53))
            for os, series in values.items() for i, v in enumerate(series)]
    return spark.createDataFrame(rows, "os string, source string, day date, actions long, unusual_day int")


def test_rolling_scores_by_hand(spark):
    flat, steps = [40] * 51, [10 * (i % 3) for i in range(51)]
    rows = {r.os: r for r in fc.rolling_scores(_series(spark, none=flat, iOS=steps), KEYS).collect()}
    assert rows[None].test_rows == rows["iOS"].test_rows == 90 and rows[None].smape < 0.05
    assert rows["iOS"].rmse == pytest.approx(rows["iOS"].mse ** 0.5)
    # 0, 10, 20 over and over: the mean squared change within 7 days is 200, as each window has two drops.
    windows = [steps[s:s + 7] for s in (0, 7, 14)]
    changes = [(b - a) ** 2 for w in windows for a, b in zip(w, w[1:])]
    assert rows["iOS"].rmsse == pytest.approx((rows["iOS"].mse / (sum(changes) / len(changes))) ** 0.5)


def test_selection_tuning_and_forecasts(spark):
    series = _series(spark, none=[100 + 30 * (45 <= i < 53) for i in range(60)], iOS=range(50, 110))
    chosen = fc.model_selection(series, KEYS, initial=14, step=8).persist()
    rows = chosen.collect()
    for os in (None, "iOS"):
        mine = [r for r in rows if r.os == os]
        best = min(mine, key=lambda r: (r.mape, r.rmse, r.model))
        assert len(mine) == 4 and [r.model for r in mine if r.best] == [best.model]
    ahead = fc.best_model_forecasts(series, chosen, KEYS).collect()
    assert len(ahead) == 60 and {r.os for r in ahead} == {None, "iOS"}
    chosen.unpersist()
    tuned = fc.damping_tuning(series, [0.1, 0.5], step=8, by=KEYS, regressor=True).collect()
    assert len(tuned) == 4 and sum(r.best for r in tuned) == 2


def test_holdout_and_bands(spark):
    series = _series(spark, none=[200 + 80 * (45 <= i < 53) for i in range(90)])
    replay = fc.campaign_holdout(series, KEYS)
    rows = replay.collect()
    assert len(rows) == 42 and all(r.actual == 200 and abs(r.prediction - 200) < 20 for r in rows)
    later = series.withColumn("actions", F.when(F.col("day") >= fc.HOLDOUT_CUTOFF, F.lit(7)).otherwise(F.col("actions")))
    assert ({(r.model, r.day, r.prediction) for r in rows}
            == {(r.model, r.day, r.prediction) for r in fc.campaign_holdout(later, KEYS).collect()})
    for r in fc.sampled_forecasts(_series(spark, none=[50] * 90), KEYS).collect():
        assert r.lower <= r.prediction <= r.upper and abs(r.prediction - 50) < 2.5


def test_campaign_uplift(spark):
    series = _series(spark, none=[10] * 20 + [15] * 5 + [10] * 5).drop("os", "source")
    day = dt.date(2025, 12, 1)
    runs = [(1, day + dt.timedelta(20), day + dt.timedelta(24)), (2, day + dt.timedelta(3), None),
            (3, dt.date(2027, 1, 1), None)]
    got = {r.campaign_id: r for r in fc.campaign_uplift(
        series, spark.createDataFrame(runs, "campaign_id long, start_date date, end_date date")).collect()}
    assert (got[1].run_days, got[1].actual) == (5, 75) and got[1].extra == pytest.approx(25, abs=0.01)
    assert (got[2].run_days, got[2].expected) == (27, None) and (got[3].run_days, got[3].actual) == (0, 0)
    # A short history still goes through the same fit.
    assert damped_trend.fit_map([5.0, 5.0], 0.6).alpha == pytest.approx(0.5, abs=0.01)


def test_bootstrap_histograms_and_tenure(spark, sf001):
    rows = experiment_jobs.bootstrap_ctr_histograms(spark, sf001).collect()
    totals = {}
    for r in rows:
        totals[r.distribution] = totals.get(r.distribution, 0) + r.replicates
    assert len(rows) == 60 and totals == dict.fromkeys(("control", "treatment", "difference"), experiments.REPLICATES)
    tenure = experiment_jobs.experiment_effect_by_tenure(spark, sf001).collect()
    assert sum(r.units_a + r.units_b for r in tenure) == experiment_jobs.user_ctr(spark, sf001).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_events_and_late_rows_match_sql(spark, data_root, folder, tmp_path):
    data_dir = f"{data_root}/{folder}"
    assert_same(events.feed_log_deduplicate(spark, data_dir, f"{tmp_path}/events"), data_dir,
                events.FEED_LOG_DEDUPLICATE_SQL)
    for _ in range(2):
        assert_same(daily_load.late_rows_slice_reload(spark, data_dir, output_dir=f"{tmp_path}/slices"), data_dir,
                    daily_load.LATE_ROWS_SLICE_RELOAD_SQL)


def test_more_tasks_fold_deliveries_of_a_longer_log(spark, sf001, monkeypatch):
    feed = tables.scan_feed(spark, sf001).limit(1000).persist()
    monkeypatch.setattr(events, "TASK_ROWS", 100)
    assert events.distinct_events(feed).rdd.getNumPartitions() == 11
    assert events.distinct_events(feed.limit(250)).rdd.getNumPartitions() == 3
    feed.unpersist()
