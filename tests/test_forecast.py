"""Forecasting: series and splits against expected-result SQL, model laws on built series."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.operators import damped_trend
from feedlens.operators import forecast as fc
from feedlens.operators import series as S
from feedlens.plans import forecast_jobs as jobs
from oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (jobs.daily_action_series, S.DAILY_ACTION_SERIES_SQL),
    (jobs.segment_daily_series, S.SEGMENT_DAILY_SERIES_SQL),
    (jobs.latest_days, S.LATEST_DAYS_SQL),
    (jobs.future_dates_frame, S.FUTURE_DATES_FRAME_SQL),
    (jobs.backtest_splits_expanding, S.BACKTEST_SPLITS_EXPANDING_SQL),
    (jobs.backtest_splits_rolling, S.BACKTEST_SPLITS_ROLLING_SQL),
    (jobs.damped_trend_fixed_forecast, fc.DAMPED_TREND_FIXED_FORECAST_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_fixed_recursion_example():
    fit = damped_trend.fixed([10, 12, 11, 15], 0.5, 0.2, 0.6)
    assert fit.level == pytest.approx(13.0624) and fit.slope == pytest.approx(0.45232)
    assert damped_trend.forecast(fit.level, fit.slope, 0.6, 2) == pytest.approx(
        [13.333792, 13.496627], abs=1e-6)


def _series(spark, values, flags=None, start=dt.date(2025, 12, 1)):
    flags = flags if flags is not None else [0] * len(values)
    rows = [(start + dt.timedelta(days=i), int(v), int(f)) for i, (v, f) in enumerate(zip(values, flags))]
    return spark.createDataFrame(rows, "day date, actions long, unusual_day int")


@pytest.mark.parametrize("n, initial, step, horizon, rolling, splits", [
    (59, 14, 1, 30, False, 16), (59, 7, 7, 30, True, 4), (59, 7, 1, 30, False, 23),
    (30, 14, 1, 30, False, 0), (30, 14, 1, 7, False, 10), (90, 14, 1, 30, False, 47),
    (90, 7, 7, 30, True, 8),
])
def test_split_counts(spark, n, initial, step, horizon, rolling, splits):
    rows = S.split_days(_series(spark, range(n)), initial, step, horizon, rolling).collect()
    assert len({r.split for r in rows}) == splits
    for s in range(splits):
        train = sorted(r.day for r in rows if r.split == s and r.role == "train")
        test = sorted(r.day for r in rows if r.split == s and r.role == "test")
        assert len(test) == horizon and max(train) < min(test)
        assert len(train) == (initial if rolling else initial + s * step)


def test_scores_example(spark):
    tests = spark.createDataFrame([(0, 100.0, 110.0), (0, 200.0, 180.0), (0, 400.0, 400.0)],
                                  "split int, actual double, prediction double")
    train = spark.createDataFrame([(0, dt.date(2026, 1, d), y) for d, y in ((1, 80.0), (2, 100.0), (3, 90.0))],
                                  "split int, day date, y double")
    got = {r.metric: r.value for r in fc.forecast_scores(tests, train).collect()}
    want = {"smape": 0.066834, "mape": 0.066667, "wmape": 0.042857, "mae": 10.0,
            "mse": 166.666667, "rmse": 12.909944, "rmsse": 0.816497}
    assert got == pytest.approx(want, abs=1e-6)


def _damped(pred, theta):
    steps = np.diff(np.asarray(pred, dtype=float))
    for a, b in zip(steps[:-1], steps[1:]):
        assert b == pytest.approx(theta * a, rel=1e-6, abs=1e-9)


def test_forecast_laws(spark):
    rng = np.random.default_rng(3)
    values = np.maximum(0, 500 + np.cumsum(rng.normal(2, 20, 90))).round()
    series = _series(spark, values)
    out = fc.feed_activity_forecast(series).orderBy("day").collect()
    assert len(out) == 30
    assert all(r.lower <= r.prediction <= r.upper for r in out)
    _damped([r.prediction for r in out], 0.6)
    again = fc.feed_activity_forecast(series).orderBy("day").collect()
    assert out == again
    flat = fc.feed_activity_forecast(_series(spark, [42] * 60)).collect()
    assert all(r.prediction == pytest.approx(42) for r in flat)


def test_campaign_coefficient_recovered(spark):
    flags = [1 if 45 <= i < 53 else 0 for i in range(90)]
    values = [300 + 120 * f for f in flags]
    out = fc.campaign_regressor_forecast(_series(spark, values, flags)).orderBy("day").collect()
    assert out[0].beta == pytest.approx(120, rel=0.10)
    assert all(r.prediction == pytest.approx(300, rel=0.05) for r in out)
    _damped([r.prediction for r in out], 0.1)
    comps = fc.forecast_components(_series(spark, values, flags)).collect()
    assert len(comps) == 120
    for r in comps:
        assert r.prediction == pytest.approx(r.trend + r.seasonality + r.regression)
        assert r.seasonality == 0
    assert all(r.regression == 0 for r in comps if r.day >= dt.date(2026, 3, 1))


def test_holdout_ignores_test_days(spark, sf001):
    series = S.daily_series(spark.read.parquet(f"{sf001}/feed_actions.parquet"))
    base = fc.holdout_forecast(series).orderBy("day").collect()
    changed = series.withColumn(
        "actions", F.when(F.col("day") >= dt.date(2026, 2, 8), F.lit(0)).otherwise(F.col("actions")))
    other = fc.holdout_forecast(changed).orderBy("day").collect()
    assert [r.day for r in base] == [dt.date(2026, 2, 8) + dt.timedelta(days=i) for i in range(21)]
    assert [r.prediction for r in base] == pytest.approx([r.prediction for r in other])
    assert [r.actual for r in other] == [0] * 21
    _damped([r.prediction for r in base], 0.6)


def test_segments_are_independent(spark):
    a = [100 + i for i in range(60)]
    rows = ([("iOS", "ads", dt.date(2025, 12, 1) + dt.timedelta(days=i), a[i], 0) for i in range(60)]
            + [(None, "organic", dt.date(2025, 12, 1) + dt.timedelta(days=i), 7, 0) for i in range(60)])
    series = spark.createDataFrame(rows, "os string, source string, day date, actions long, unusual_day int")
    both = {(r.os, r.source, r.day): r.prediction for r in fc.segment_forecasts(series).collect()}
    alone = {(r.os, r.source, r.day): r.prediction
             for r in fc.segment_forecasts(series.where(F.col("source") == "ads")).collect()}
    for k, v in alone.items():
        assert both[k] == pytest.approx(v)
    assert all(v == pytest.approx(7) for (o, s, _), v in both.items() if s == "organic")


def test_damping_tuning_picks_one(spark, sf001):
    rows = jobs.damping_tuning(spark, sf001).collect()
    assert [r.damping for r in rows] == pytest.approx([0.1 * k for k in range(1, 10)])
    best = [r for r in rows if r.best]
    assert len(best) == 1 and best[0].smape == min(r.smape for r in rows)


def test_sampler_chains_agree(spark, sf001):
    summary = jobs.posterior_trace_summary(spark, sf001).collect()
    assert {(r.model, r.chain) for r in summary} == {(m, c) for m in ("plain", "regressor")
                                                     for c in range(1, 5)}
    assert all(r.draws == 1000 and r.rhat < 1.1 for r in summary)


def _series_values(spark, sf001):
    rows = jobs.daily_action_series(spark, sf001).collect()
    return [r.day for r in rows], np.array([r.actions for r in rows], dtype=float)


def test_fixed_backtest_scores_brute_force(spark, sf001):
    days, y = _series_values(spark, sf001)
    n = len(y)
    splits = (n - 14 - 30) // 1 + 1
    actual, predicted, diffs = [], [], []
    for s in range(splits):
        train = y[:14 + s]
        fit = damped_trend.fixed(train, 0.5, 0.2, 0.6)
        predicted.extend(damped_trend.forecast(fit.level, fit.slope, 0.6, 30))
        actual.extend(y[14 + s:44 + s])
        diffs.extend(np.diff(train) ** 2)
    a, p = np.array(actual), np.array(predicted)
    e = a - p
    keep = (a != 0) & (p != 0)
    mse = np.mean(e ** 2)
    want = {"smape": np.mean(2 * np.abs(e[keep]) / (np.abs(a[keep]) + np.abs(p[keep]))),
            "mape": np.mean(np.abs(e[a != 0] / a[a != 0])),
            "wmape": np.abs(e).sum() / np.abs(a).sum(), "mae": np.mean(np.abs(e)), "mse": mse,
            "rmse": np.sqrt(mse), "rmsse": np.sqrt(mse / np.mean(diffs))}
    got = {r.metric: r.value for r in jobs.backtest_scores_fixed(spark, sf001).collect()}
    assert got == pytest.approx(want, rel=1e-9)


def test_actual_vs_forecast_brute_force(spark, sf001):
    days, y = _series_values(spark, sf001)
    fit = damped_trend.fixed(y, 0.5, 0.2, 0.6)
    rows = jobs.actual_vs_forecast(spark, sf001).orderBy("day").collect()
    assert len(rows) == len(y) + 30
    assert rows[0].prediction is None and rows[0].actual == y[0]
    assert [r.prediction for r in rows[1:len(y)]] == pytest.approx(list(fit.fitted[1:]))
    future = damped_trend.forecast(fit.level, fit.slope, 0.6, 30)
    assert [r.prediction for r in rows[len(y):]] == pytest.approx(list(future))
    assert all(r.actual is None for r in rows[len(y):])


def test_model_comparison_and_intervals(spark, sf001):
    scores = jobs.forecast_model_comparison(spark, sf001).collect()
    assert {(r.model, r.metric) for r in scores} == {
        (m, k) for m in fc.COMPARED_MODELS
        for k in ("smape", "mape", "wmape", "mae", "mse", "rmse", "rmsse")}
    assert all(r.value is not None and np.isfinite(r.value) for r in scores)
    bands = jobs.forecast_intervals(spark, sf001).collect()
    assert bands and all(r.lower <= r.prediction <= r.upper for r in bands)
    keys = {(r.os, r.source) for r in jobs.segment_daily_series(spark, sf001).collect()}
    assert {(r.os, r.source) for r in bands} == keys


@pytest.mark.parametrize("flags", [None, (45, 53)])
def test_fits_of_all_prefixes_equal_separate_fits(flags):
    draw = np.random.default_rng(3)
    values = np.concatenate([np.zeros(9), draw.poisson(300, 71) * np.linspace(1, 2, 71)])
    x = None if flags is None else (np.arange(80) >= flags[0]) & (np.arange(80) < flags[1])
    lengths = list(range(7, 51, 3))
    for n, fit in zip(lengths, damped_trend.fit_prefixes(values, 0.6, lengths, x), strict=True):
        alone = damped_trend.fit_map(values[:n], 0.6, None if x is None else x[:n])
        for name in ("alpha", "gamma", "beta", "sigma", "level", "slope"):
            assert getattr(fit, name) == pytest.approx(getattr(alone, name), rel=1e-9, abs=1e-7)


def test_expanding_backtest_of_fitted_models_equals_split_by_split(spark):
    values = [100 + 7 * (i % 5) + i + 40 * (45 <= i < 53) for i in range(60)]
    series = _series(spark, values, [int(45 <= i < 53) for i in range(60)]).withColumn("model", F.explode(F.array(F.lit("map"), F.lit("map_regressor"))))
    tests, train = fc.backtest_predictions(series, None, 20, 4, 10, ["model"], specs=fc.COMPARED_MODELS)
    rows = {(r.model, r.split, r.day): (r.actual, r.prediction) for r in tests.collect()}
    assert len(rows) == 2 * 8 * 10 and train.count() == 2 * sum(range(20, 49, 4))
    x = np.array([45 <= i < 53 for i in range(60)], float)
    for (model, split, day), (actual, prediction) in rows.items():
        spec, n, at = fc.COMPARED_MODELS[model], 20 + 4 * split, (day - dt.date(2025, 12, 1)).days
        fit = damped_trend.fit_map(values[:n], spec.theta, x[:n] if spec.regressor else None)
        ahead = damped_trend.forecast(fit.level, fit.slope, spec.theta, 10, x[n:n + 10], fit.beta)
        assert actual == values[at] and prediction == pytest.approx(ahead[at - n], rel=1e-9)
