"""Forecast jobs over a data directory.

The series is the daily count of feed actions from 2025-12-01 up to the cutoff
2026-03-01, zero-filled, with the campaign period 2026-01-15 to 2026-01-22
flagged; segment jobs build one such series per (os, source).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens import session
from feedlens.operators import forecast as fc
from feedlens.operators import series as S
from feedlens.sources import tables

SEGMENT_KEYS = ["os", "source"]


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_series(tables.scan_feed(spark, data_dir))


def _segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.daily_series(tables.scan_feed(spark, data_dir), SEGMENT_KEYS)


def daily_action_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily feed actions with the campaign flag, in date order."""
    return _series(spark, data_dir).orderBy("day")


def segment_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled daily feed actions per OS and acquisition source."""
    return _segments(spark, data_dir)


def latest_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last ten days of the series."""
    return S.latest_days(_series(spark, data_dir), 10)


def future_dates_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 30 dates after the history with the regressor at 0."""
    return S.future_frame(_series(spark, data_dir))


def backtest_splits_expanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expanding splits: 14 initial training days, step 1, horizon 30."""
    return S.split_days(_series(spark, data_dir), 14, 1, 30, rolling=False)


def backtest_splits_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rolling splits: 7 training days, step 7, horizon 30."""
    return S.split_days(_series(spark, data_dir), 7, 7, 30, rolling=True)


def damped_trend_fixed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day forecast of the fixed-weight damped trend."""
    return fc.damped_trend_fixed_forecast(_series(spark, data_dir))


def actual_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """History, one-step fits and forecast on one date axis."""
    return fc.actual_vs_forecast(_series(spark, data_dir))


def backtest_scores_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error scores of the fixed-weight damped trend over expanding splits."""
    return fc.backtest_scores_fixed(_series(spark, data_dir))


def feed_activity_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """The forecast job: MAP damped trend with a 90% band."""
    return fc.feed_activity_forecast(_series(spark, data_dir))


def campaign_regressor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped trend with the campaign flag as a regressor."""
    return fc.campaign_regressor_forecast(_series(spark, data_dir))


def forecast_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trend, seasonality and regression parts of the campaign-regressor model."""
    return fc.forecast_components(_series(spark, data_dir))


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """90% bands of the 30-day forecasts of every OS and source series."""
    return fc.forecast_intervals(_segments(spark, data_dir), SEGMENT_KEYS)


def segment_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day forecasts of every OS and source series in one job."""
    return fc.segment_forecasts(_segments(spark, data_dir), SEGMENT_KEYS)


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit before 2026-02-08 and forecast the known days after it."""
    return fc.holdout_forecast(_series(spark, data_dir))


def damping_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest SMAPE for every damping value 0.1..0.9 and the best one."""
    return fc.damping_tuning(_series(spark, data_dir))


def forecast_model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest scores of the four models."""
    return fc.forecast_model_comparison(_series(spark, data_dir))


def mcmc_trend_draws(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posterior draws of the sampled models, four chains each."""
    return fc.mcmc_trend_draws(_series(spark, data_dir))


def posterior_trace_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-chain summary of the noise-scale draws, with R-hat."""
    return fc.posterior_trace_summary(fc.mcmc_trend_draws(_series(spark, data_dir)))


def segment_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of the sampled model over rolling windows of every OS and source series."""
    return fc.rolling_scores(_segments(spark, data_dir), SEGMENT_KEYS)


def segment_model_selection(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Backtest four models on every OS and source series and forecast with each series' best.

    The scores go to ``<output_dir>/scores`` and the 30-day forecasts to
    ``<output_dir>/forecasts``; returns the scores.
    """
    out = output_dir or session.default_output_dir(spark, "segment_model_selection", data_dir)
    series = _segments(spark, data_dir).persist()
    try:
        scores = fc.model_selection(series, SEGMENT_KEYS)
        scores.write.mode("overwrite").parquet(f"{out}/scores")
        scores = spark.read.schema(scores.schema).parquet(f"{out}/scores")
        fc.best_model_forecasts(series, scores, SEGMENT_KEYS).write.mode("overwrite").parquet(f"{out}/forecasts")
    finally:
        series.unpersist()
    return scores


def campaign_damping_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best damping of the campaign-flag model for every OS and source series."""
    return fc.damping_tuning(_segments(spark, data_dir), by=SEGMENT_KEYS, regressor=True)


def campaign_holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known days replayed with both campaign-flag models for every OS and source series."""
    return fc.campaign_holdout(_segments(spark, data_dir), SEGMENT_KEYS)


def sampled_segment_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """30-day forecasts with a band from the sampled models for every OS and source series."""
    return fc.sampled_forecasts(_segments(spark, data_dir), SEGMENT_KEYS)


def campaign_activity_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed actions that every campaign's run brought beyond the forecast from before it."""
    return fc.campaign_uplift(_series(spark, data_dir), tables.scan_campaigns(spark, data_dir))
