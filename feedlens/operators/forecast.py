"""Damped-trend forecasting, backtesting and model comparison as Spark jobs.

Spark builds the daily series from the raw log and fans the model work out by
whatever keys a job needs -- series, backtest split, damping value, model,
sampler chain.  Each group (at most one row per day of one series) is fitted in
a Python worker with :mod:`feedlens.operators.damped_trend`; scores and model
selection go back to native aggregates.  Many series are the general case; one
series is a job with no series keys.
"""

from __future__ import annotations

import datetime as dt
import zlib
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions import dates
from feedlens.functions.joins import null_safe_join
from feedlens.operators import damped_trend, series as S

DAMPING = 0.6             # tuned damping of the plain model
REGRESSOR_DAMPING = 0.1   # damping of the campaign-regressor model
SAMPLER_DAMPING = 0.8     # damping of the sampled models
FIXED_WEIGHTS = (0.5, 0.2)
BAND_PATHS = 1000
EARLIER_DAYS = 7          # least history from which a campaign's days are forecast
DAMPING_GRID = [round(0.1 * k, 1) for k in range(1, 10)]
HOLDOUT_CUTOFF = dt.date(2026, 2, 8)
CHAINS = 4


@dataclass(frozen=True)
class ModelSpec:
    """How a group is fitted.

    ``method`` is ``fixed`` (given weights), ``map`` (maximum a posteriori) or
    ``mcmc`` (posterior draws; forecasts are the median over draws).  ``theta``
    None reads the damping from the group's ``damping`` key.  With ``paths`` forecasts
    have a band: of so many simulated paths, or for ``mcmc`` of two paths per draw.
    """
    method: str = "map"
    theta: float | None = DAMPING
    regressor: bool = False
    alpha: float = FIXED_WEIGHTS[0]
    gamma: float = FIXED_WEIGHTS[1]
    paths: int = 0
    seed: int = 0
    warmup: int = 2000
    draws: int = 1000


#: The four compared models: fitted and sampled, with and without the campaign flag.
COMPARED_MODELS = {
    "map": ModelSpec("map", DAMPING),
    "map_regressor": ModelSpec("map", REGRESSOR_DAMPING, regressor=True),
    "mcmc": ModelSpec("mcmc", SAMPLER_DAMPING),
    "mcmc_regressor": ModelSpec("mcmc", SAMPLER_DAMPING, regressor=True),
}

#: Models to choose from for every series. Their many backtest chains start at the fitted model and are short.
SELECTED_MODELS = {
    "dlt_map": ModelSpec("map", DAMPING),
    "dlt_map_reg": ModelSpec("map", REGRESSOR_DAMPING, regressor=True),
    "dlt_mcmc": ModelSpec("mcmc", SAMPLER_DAMPING, warmup=500, draws=500),
    "dlt_mcmc_reg": ModelSpec("mcmc", SAMPLER_DAMPING, regressor=True, warmup=500, draws=500),
}
#: The same models for forecasts that are kept, with chains of full length.
FINAL_MODELS = {name: replace(spec, warmup=2000, draws=1000) for name, spec in SELECTED_MODELS.items()}
METRICS = ["smape", "mape", "wmape", "mae", "mse", "rmse", "rmsse"]

_OUT_FIELDS = [
    T.StructField("day", T.DateType()),
    T.StructField("role", T.StringType()),
    T.StructField("first_row", T.BooleanType()),
    T.StructField("actual", T.DoubleType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("lower", T.DoubleType()),
    T.StructField("upper", T.DoubleType()),
    T.StructField("trend", T.DoubleType()),
    T.StructField("regression", T.DoubleType()),
    T.StructField("alpha", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
    T.StructField("beta", T.DoubleType()),
    T.StructField("sigma", T.DoubleType()),
]


def spread_groups(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Hash-partition ``frame`` by ``keys`` into one partition per available core.

    Model groups are small in bytes but heavy in CPU; adaptive execution would
    coalesce their shuffle into a single task.  An explicit partition count is
    kept as is, and the grouped step that follows reuses this partitioning.
    """
    if not keys:
        return frame
    spark = frame.sparkSession
    parts = max(spark.sparkContext.defaultParallelism,
                int(spark.conf.get("spark.sql.shuffle.partitions")))
    return frame.repartition(parts, *keys)


def _group_seed(seed: int, key: tuple) -> int:
    return (seed + zlib.crc32(repr(tuple(key)).encode("utf-8"))) % (2 ** 32)


def _fit_one(key: tuple, pdf: pd.DataFrame, keys: list[str], spec: ModelSpec) -> pd.DataFrame:
    pdf = pdf.sort_values("day")
    train, target = pdf[pdf["role"] == "train"], pdf[pdf["role"] != "train"]
    if train.empty:
        return pd.DataFrame(columns=keys + [f.name for f in _OUT_FIELDS])
    theta = spec.theta if spec.theta is not None else float(pdf["damping"].iloc[0])
    y = train["y"].to_numpy(float)
    x = train["x"].to_numpy(float) if spec.regressor else None
    xf = target["x"].to_numpy(float) if spec.regressor else np.zeros(len(target))
    horizon = len(target)
    seed = _group_seed(spec.seed, key)
    if spec.method == "fixed":
        fit = damped_trend.fixed(y, spec.alpha, spec.gamma, theta)
    elif spec.method == "map":
        fit = damped_trend.fit_map(y, theta, x)
    else:
        draws = damped_trend.sample_posterior(y, theta, x, spec.warmup, spec.draws, seed)
        med = {k: float(np.median(v)) for k, v in draws.items()}
        fits, level, slope = damped_trend.run(y, med["alpha"], med["gamma"], theta, x, med["beta"])
        fit = damped_trend.Fit(med["alpha"], med["gamma"], theta, med["beta"], med["obs_sigma"],
                               float(level), float(slope), fits)
    lower = upper = np.full(horizon, np.nan)
    if spec.method == "mcmc" and spec.paths and horizon:
        sims = damped_trend.simulate_draws(y, theta, draws, horizon, seed, x, xf)
        lower, pred, upper = np.percentile(sims, (5.0, 50.0, 95.0), axis=0)
    elif spec.method == "mcmc" and horizon:
        pred = np.median(damped_trend.draw_forecasts(y, theta, draws, horizon, x, xf), axis=0)
    else:
        pred = damped_trend.forecast(fit.level, fit.slope, theta, horizon, xf, fit.beta)
        if spec.paths and horizon:
            lower, upper = damped_trend.band(damped_trend.simulate(fit, horizon, spec.paths, seed, xf), pred)
    x_train = x if x is not None else np.zeros(len(y))
    reg_train = fit.beta * x_train
    reg_target = fit.beta * xf
    n_train = len(train)
    out = pd.DataFrame({
        "day": list(train["day"]) + list(target["day"]),
        "role": list(train["role"]) + list(target["role"]),
        "first_row": [True] + [False] * (n_train - 1 + horizon),
        "actual": np.concatenate([y, target["y"].to_numpy(float)]),
        "prediction": np.concatenate([fit.fitted, pred]),
        "lower": np.concatenate([np.full(n_train, np.nan), lower]),
        "upper": np.concatenate([np.full(n_train, np.nan), upper]),
        "trend": np.concatenate([fit.fitted - reg_train, pred - reg_target]),
        "regression": np.concatenate([reg_train, reg_target]),
    })
    for name in ("alpha", "gamma", "beta", "sigma"):
        out[name] = float(getattr(fit, name))
    for name, value in zip(keys, key):
        out[name] = value
    return out[keys + [f.name for f in _OUT_FIELDS]]


def fit_and_forecast(frame: DataFrame, keys: list[str], spec: ModelSpec | None = None,
                     specs: dict[str, ModelSpec] | None = None) -> DataFrame:
    """Fit every ``keys`` group of ``frame`` on its ``train`` rows and forecast its
    other rows (``test`` or ``future``), in date order from the last train row.

    ``frame`` has ``*keys, day, y, x, role``.  With ``specs`` the model is chosen by
    the group's ``model`` key.  Returns per group and day the role, actual,
    prediction (one-step fit on train rows, forecast elsewhere), band, the trend
    and regression parts, and the fitted parameters.
    """
    key_fields = [frame.schema[k] for k in keys]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields] + _OUT_FIELDS)
    model_index = keys.index("model") if specs else None

    def per_group(key, pdf):
        chosen = specs[key[model_index]] if specs else spec
        return _fit_one(key, pdf, keys, chosen)

    grouped = spread_groups(frame, keys).groupBy(*keys) if keys else frame.groupBy()
    return grouped.applyInPandas(per_group, schema)


def _history(series: DataFrame, by: list[str]) -> DataFrame:
    return series.select(*by, "day", F.col("actions").cast("double").alias("y"),
                         F.col("unusual_day").cast("double").alias("x"),
                         F.lit("train").alias("role"))


def with_future(series: DataFrame, by: list[str] | tuple = (),
                periods: int = S.HORIZON) -> DataFrame:
    """History rows (role ``train``) and the ``periods`` future dates (role
    ``future``, regressor 0) of every series."""
    by = list(by)
    future = S.future_frame(series, by, periods).select(
        *by, "day", F.lit(None).cast("double").alias("y"),
        F.col("unusual_day").cast("double").alias("x"), F.lit("future").alias("role"))
    return _history(series, by).unionByName(future)


def forecast_future(series: DataFrame, spec: ModelSpec, by: list[str] | tuple = (),
                    periods: int = S.HORIZON) -> DataFrame:
    """Fit each series on its whole history and forecast ``periods`` days ahead."""
    by = list(by)
    return fit_and_forecast(with_future(series, by, periods), by, spec)


def damped_trend_fixed_forecast(series: DataFrame) -> DataFrame:
    """30-day forecast from the recursion with fixed alpha 0.5, gamma 0.2, theta 0.6."""
    out = forecast_future(series, ModelSpec("fixed", DAMPING))
    return out.where(F.col("role") == "future").select("day", F.col("prediction").alias("forecast"))


def actual_vs_forecast(series: DataFrame) -> DataFrame:
    """History with one-step fits, then the 30-day forecast, on one date axis."""
    out = forecast_future(series, ModelSpec("fixed", DAMPING))
    return out.select(
        "day",
        F.when(F.col("role") == "train", F.col("actual")).cast("long").alias("actual"),
        F.when(~F.col("first_row"), F.col("prediction")).alias("prediction"))


def feed_activity_forecast(series: DataFrame, seed: int = 0) -> DataFrame:
    """MAP damped trend (theta 0.6) with a 90% band from 1000 simulated paths."""
    out = forecast_future(series, ModelSpec("map", DAMPING, paths=BAND_PATHS, seed=seed))
    return out.where(F.col("role") == "future").select("day", "prediction", "lower", "upper")


def campaign_regressor_forecast(series: DataFrame, seed: int = 0) -> DataFrame:
    """MAP damped trend (theta 0.1) with the campaign flag as a linear regressor."""
    spec = ModelSpec("map", REGRESSOR_DAMPING, regressor=True, paths=BAND_PATHS, seed=seed)
    out = forecast_future(series, spec)
    return (out.where(F.col("role") == "future")
            .select("day", "prediction", "lower", "upper", "beta"))


def forecast_components(series: DataFrame) -> DataFrame:
    """Trend, seasonality (none is modelled, so 0), regression and prediction of the
    campaign-regressor model for every history and forecast date."""
    out = forecast_future(series, ModelSpec("map", REGRESSOR_DAMPING, regressor=True))
    return out.select("day", "trend", F.lit(0.0).alias("seasonality"), "regression",
                      (F.col("trend") + F.col("regression")).alias("prediction"))


def forecast_intervals(series: DataFrame, by: list[str] | tuple = (), seed: int = 0) -> DataFrame:
    """5th and 95th percentiles of 1000 simulated paths per series and future day."""
    by = list(by)
    out = forecast_future(series, ModelSpec("map", DAMPING, paths=BAND_PATHS, seed=seed), by)
    return (out.where(F.col("role") == "future")
            .select(*by, "day", "prediction", "lower", "upper"))


def segment_forecasts(series: DataFrame, by: list[str] | tuple = ("os", "source")) -> DataFrame:
    """30-day MAP forecasts of every series in one job, each fitted on its own."""
    by = list(by)
    out = forecast_future(series, ModelSpec("map", DAMPING), by)
    return out.where(F.col("role") == "future").select(*by, "day", "prediction")


def holdout_forecast(series: DataFrame, cutoff: dt.date = HOLDOUT_CUTOFF) -> DataFrame:
    """Refit on days before ``cutoff`` and forecast the known days from it on."""
    rows = _history(series, []).withColumn(
        "role", F.when(F.col("day") < F.lit(cutoff), "train").otherwise("test"))
    test_y = series.select("day", F.col("actions").alias("_actual"))
    out = fit_and_forecast(rows.withColumn("y", F.when(F.col("role") == "train", F.col("y"))),
                           [], ModelSpec("map", DAMPING))
    return (out.where(F.col("role") == "test").join(test_y, "day")
            .select("day", F.col("_actual").alias("actual"), "prediction"))


def _prefix_predictions(series: DataFrame, keys: list[str], specs: dict[str, ModelSpec] | None, spec: ModelSpec | None,
                        initial: int, step: int, horizon: int) -> DataFrame:
    """Test predictions of fitted models over expanding splits, one group per series and model.

    All training windows of a series start at its first row, so they are fitted in shared passes over it.
    """
    fields = [series.schema[k] for k in keys]
    schema = T.StructType([*fields, T.StructField("split", T.IntegerType()), T.StructField("day", T.DateType()),
                           T.StructField("actual", T.DoubleType()), T.StructField("prediction", T.DoubleType())])
    model_index = keys.index("model") if specs else None

    def per_series(key, pdf):
        chosen = specs[key[model_index]] if specs else spec
        theta = chosen.theta if chosen.theta is not None else float(pdf["damping"].iloc[0])
        pdf = pdf.sort_values("day")
        y, x, day = pdf["y"].to_numpy(float), pdf["x"].to_numpy(float), pdf["day"].to_numpy()
        lengths = list(range(initial, len(pdf) - horizon + 1, step))
        fits = damped_trend.fit_prefixes(y, theta, lengths, x if chosen.regressor else None)
        tests = [pd.DataFrame({"split": split, "day": day[n:n + horizon], "actual": y[n:n + horizon],
                               "prediction": damped_trend.forecast(fit.level, fit.slope, theta, horizon, x[n:n + horizon], fit.beta)})
                 for split, (n, fit) in enumerate(zip(lengths, fits))]
        out = pd.concat(tests) if tests else pd.DataFrame(columns=schema.names)
        for name, value in zip(keys, key):
            out[name] = value
        return out[schema.names]

    rows = series.select(*keys, "day", F.col("actions").cast("double").alias("y"), F.col("unusual_day").cast("double").alias("x"))
    grouped = spread_groups(rows, keys).groupBy(*keys) if keys else rows.groupBy()
    return grouped.applyInPandas(per_series, schema)


def backtest_predictions(series: DataFrame, spec: ModelSpec | None, initial: int, step: int,
                         horizon: int, by: list[str] | tuple = (), rolling: bool = False,
                         specs: dict[str, ModelSpec] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fit every backtest split on its training rows and forecast its test rows.

    ``by`` may include ``damping`` or ``model`` keys added to the series rows.  Over expanding
    splits, fitted models share their passes over a series; other splits are fitted one by one, on all cores.
    Returns (test predictions, training rows), both keyed by ``*by, split``.
    """
    by = list(by)
    labelled = S.backtest_splits(series, by, initial, step, horizon, rolling)
    frame = labelled.select(*by, "split", "day", F.col("actions").cast("double").alias("y"),
                            F.col("unusual_day").cast("double").alias("x"), "role")
    train = frame.where(F.col("role") == "train")
    shared = [name for name, one in (specs or {None: spec}).items() if one.method == "map" and not rolling]
    if shared and len(shared) == len(specs or [spec]):
        return _prefix_predictions(series, by, specs, spec, initial, step, horizon), train
    split_rows = frame.where(~F.col("model").isin(shared)) if shared else frame
    # Test actuals are kept apart from the model's input: a split never sees them.
    fit_input = split_rows.withColumn("y", F.when(F.col("role") == "train", F.col("y")))
    preds = fit_and_forecast(fit_input, [*by, "split"], spec, specs)
    actual = split_rows.where(F.col("role") == "test").select(*by, "split", "day", F.col("y").alias("_actual"))
    tests = (null_safe_join(preds.where(F.col("role") == "test").drop("actual"), actual, [*by, "split", "day"], "inner")
             .select(*by, "split", "day", F.col("_actual").alias("actual"), "prediction"))
    if shared:
        tests = tests.unionByName(_prefix_predictions(series.where(F.col("model").isin(shared)), by, specs, spec,
                                                      initial, step, horizon))
    return tests, train


def pooled_scores(tests: DataFrame, train: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """SMAPE, MAPE, WMAPE, MAE, MSE, RMSE and RMSSE pooled over all test rows, one row
    per ``by`` key with its number of ``test_rows``.

    RMSSE scales by the mean squared day-to-day change over the consecutive pairs
    of every training window.
    """
    by = list(by)
    a, p = F.col("actual"), F.col("prediction")
    e = a - p
    errors = tests.groupBy(*by).agg(
        F.count("*").alias("test_rows"), _smape().alias("smape"),
        F.avg(F.when(a != 0, F.abs(e / a))).alias("mape"),
        F.try_divide(F.sum(F.abs(e)), F.sum(F.abs(a))).alias("wmape"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"))
    window = Window.partitionBy(*by, "split").orderBy("day")
    scale = (train.withColumn("_d", F.col("y") - F.lag("y").over(window))
             .groupBy(*by).agg(F.avg(F.col("_d") * F.col("_d")).alias("_scale")))
    if by:
        joined = null_safe_join(errors, scale, by, "left")
    else:
        joined = errors.withColumn("_scale", scale.select("_scale").scalar())
    return (joined.withColumn("rmse", F.sqrt("mse"))
            .withColumn("rmsse", F.sqrt(F.try_divide(F.col("mse"), F.col("_scale"))))
            .select(*by, "test_rows", *METRICS))


def _smape() -> Column:
    a, p = F.col("actual"), F.col("prediction")
    return F.avg(F.when((a != 0) & (p != 0), 2 * F.abs(a - p) / (F.abs(a) + F.abs(p))))


def forecast_scores(tests: DataFrame, train: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """:func:`pooled_scores` in long form: ``*by, metric, value``."""
    by = list(by)
    return pooled_scores(tests, train, by).unpivot(by, METRICS, "metric", "value")


def rolling_scores(series: DataFrame, by: list[str] | tuple = (), initial: int = 7, step: int = 7,
                   horizon: int = S.HORIZON) -> DataFrame:
    """Scores of the sampled model over rolling windows, one row per series."""
    spec = ModelSpec("mcmc", SAMPLER_DAMPING)
    tests, train = backtest_predictions(series, spec, initial, step, horizon, by, rolling=True)
    return pooled_scores(tests, train, by)


def backtest_scores_fixed(series: DataFrame, initial: int = 14, step: int = 1,
                          horizon: int = S.HORIZON) -> DataFrame:
    """Scores of the fixed-weight recursion over expanding splits."""
    tests, train = backtest_predictions(series, ModelSpec("fixed", DAMPING), initial, step,
                                        horizon)
    return forecast_scores(tests, train)


def damping_tuning(series: DataFrame, grid: list[float] = DAMPING_GRID, initial: int = 14,
                   step: int = 1, horizon: int = S.HORIZON, by: list[str] | tuple = (),
                   regressor: bool = False) -> DataFrame:
    """Backtest SMAPE of the MAP model for every series and damping value; ``best`` marks
    each series' lowest (ties to the smaller damping)."""
    by = list(by)
    crossed = series.withColumn("damping", F.explode(F.array(*[F.lit(float(g)) for g in grid])))
    tests, _ = backtest_predictions(crossed, ModelSpec("map", None, regressor), initial, step, horizon,
                                    by=[*by, "damping"])
    scored = tests.groupBy(*by, "damping").agg(_smape().alias("smape"))
    # A window over a series' few score rows avoids a second backtest for a subquery.
    order = Window.partitionBy(*by).orderBy(F.col("smape").asc_nulls_last(), "damping")
    return scored.withColumn("best", F.row_number().over(order) == 1).orderBy(*by, "damping")


def _per_model(rows: DataFrame, models: dict[str, ModelSpec]) -> DataFrame:
    return rows.withColumn("model", F.explode(F.array(*[F.lit(m) for m in models])))


def model_selection(series: DataFrame, by: list[str] | tuple = (), initial: int = 7, step: int = 1,
                    horizon: int = S.HORIZON) -> DataFrame:
    """Backtest errors of every series and model; ``best`` marks the model of the lowest
    MAPE (NULL last, ties to the lower RMSE, then to the name)."""
    by = list(by)
    tests, train = backtest_predictions(_per_model(series, SELECTED_MODELS), None, initial, step, horizon,
                                        [*by, "model"], specs=SELECTED_MODELS)
    order = Window.partitionBy(*by).orderBy(F.col("mape").asc_nulls_last(), "rmse", "model")
    return (pooled_scores(tests, train, [*by, "model"]).select(*by, "model", "test_rows", "mape", "rmse")
            .withColumn("best", F.row_number().over(order) == 1))


def best_model_forecasts(series: DataFrame, selection: DataFrame, by: list[str] | tuple = (),
                         periods: int = S.HORIZON) -> DataFrame:
    """Forecasts of every series by its ``best`` model, fitted on the whole series."""
    by = list(by)
    best = selection.where("best").select(*by, "model")
    rows = null_safe_join(with_future(series, by, periods), best, by, "inner")
    out = fit_and_forecast(rows, [*by, "model"], specs=FINAL_MODELS)
    return out.where(F.col("role") == "future").select(*by, "model", "day", "prediction")


def campaign_holdout(series: DataFrame, by: list[str] | tuple = (),
                     cutoff: dt.date = HOLDOUT_CUTOFF) -> DataFrame:
    """Known days from ``cutoff`` on, predicted by both campaign-flag models from the days before."""
    keys = [*by, "model"]
    models = {name: spec for name, spec in FINAL_MODELS.items() if spec.regressor}
    rows = _per_model(_history(series, list(by)), models).withColumn(
        "role", F.when(F.col("day") < F.lit(cutoff), "train").otherwise("test"))
    out = fit_and_forecast(rows.withColumn("y", F.when(F.col("role") == "train", F.col("y"))), keys, specs=models)
    known = series.select(*by, "day", F.col("actions").alias("_known"))
    return (null_safe_join(out.where(F.col("role") == "test"), known, [*by, "day"], "inner")
            .select(*keys, "day", F.col("_known").alias("actual"), "prediction"))


def sampled_forecasts(series: DataFrame, by: list[str] | tuple = (), periods: int = S.HORIZON,
                      seed: int = 0) -> DataFrame:
    """Forecasts of every series by both sampled models: median, 5th and 95th percentile of
    simulated values, which carry the spread of the draws and the noise."""
    models = {"dlt_mcmc": ModelSpec("mcmc", SAMPLER_DAMPING, paths=1, seed=seed),
              "dlt_mcmc_reg": ModelSpec("mcmc", SAMPLER_DAMPING, regressor=True, paths=1, seed=seed)}
    out = fit_and_forecast(_per_model(with_future(series, by, periods), models), [*by, "model"], specs=models)
    return (out.where(F.col("role") == "future")
            .select(*by, "model", "day", "prediction", "lower", "upper"))


def forecast_model_comparison(series: DataFrame, initial: int = 7, step: int = 1,
                              horizon: int = S.HORIZON,
                              models: dict[str, ModelSpec] | None = None) -> DataFrame:
    """Scores of the fitted and sampled models, with and without the campaign flag,
    over expanding backtests: ``model, metric, value``."""
    models = models or COMPARED_MODELS
    crossed = series.withColumn("model", F.explode(F.array(*[F.lit(m) for m in models])))
    tests, train = backtest_predictions(crossed, None, initial, step, horizon, by=["model"],
                                        specs=models)
    return forecast_scores(tests, train, ["model"])


def campaign_uplift(series: DataFrame, campaigns: DataFrame, seed: int = 0) -> DataFrame:
    """Feed actions of every campaign's run beyond those expected from the days before it.

    The expected actions are the forecasts of the run's days by the model fitted on the
    days before, with a 90% band of their sum.  They are NULL if the series has none of
    the run's days or fewer than ``EARLIER_DAYS`` before them.
    """
    start, end = F.col("start_date"), F.col("end_date")
    # Every campaign meets every day of the series by an ordinary join on the day.
    ends = series.select(F.struct(F.min("day").alias("first"), F.max("day").alias("last"))).scalar()
    days = (campaigns.select("campaign_id", "start_date", "end_date",
                             F.explode(dates.date_spine(ends["first"], ends["last"])).alias("day"))
            .where((F.col("day") < start) | end.isNull() | (F.col("day") <= end))
            .select("campaign_id", "day", (F.col("day") >= start).alias("run")))
    rows = days.join(series.select("day", "actions"), "day")

    def expect(key, pdf):
        pdf = pdf.sort_values("day")
        before, length = pdf.loc[~pdf["run"], "actions"].to_numpy(float), int(pdf["run"].sum())
        row = {"campaign_id": key[0], "run_days": length, "actual": int(pdf.loc[pdf["run"], "actions"].sum()),
               "expected": None, "lower": None, "upper": None}
        if length and len(before) >= EARLIER_DAYS:
            fit = damped_trend.fit_map(before, DAMPING)
            row["expected"] = float(damped_trend.forecast(fit.level, fit.slope, DAMPING, length).sum())
            sums = damped_trend.simulate(fit, length, BAND_PATHS, seed).sum(axis=1)
            row["lower"], row["upper"] = damped_trend.band(sums, row["expected"])
        return pd.DataFrame([row])

    runs = spread_groups(rows, ["campaign_id"]).groupBy("campaign_id").applyInPandas(
        expect, "campaign_id bigint, run_days int, actual bigint, expected double, lower double, upper double")
    return (campaigns.select("campaign_id").join(runs, "campaign_id", "left")
            .select("campaign_id", F.coalesce("run_days", F.lit(0)).alias("run_days"),
                    F.coalesce("actual", F.lit(0).cast("long")).alias("actual"), "expected", "lower", "upper",
                    (F.col("actual") - F.col("expected")).alias("extra")))


def mcmc_trend_draws(series: DataFrame, warmup: int = 2000, draws: int = 1000,
                     chains: int = CHAINS, seed: int = 0, theta: float = SAMPLER_DAMPING,
                     by: list[str] | tuple = ()) -> DataFrame:
    """Posterior draws of the damped trend, without (``plain``) and with
    (``regressor``) the campaign flag, from ``chains`` independent chains each.

    Each series row is copied once per (model, chain), so the chains run as
    separate Spark groups.
    """
    by = list(by)
    runs = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(c).alias("chain"))
                     for m in ("plain", "regressor") for c in range(1, chains + 1)])
    rows = (series.select(*by, "day", F.col("actions").cast("double").alias("y"),
                          F.col("unusual_day").cast("double").alias("x"),
                          F.explode(runs).alias("_run"))
            .select(*by, "_run.model", "_run.chain", "day", "y", "x"))
    keys = [*by, "model", "chain"]
    key_fields = [rows.schema[k] for k in keys]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in key_fields] + [
        T.StructField("draw", T.IntegerType()), T.StructField("alpha", T.DoubleType()),
        T.StructField("gamma", T.DoubleType()), T.StructField("beta", T.DoubleType()),
        T.StructField("obs_sigma", T.DoubleType())])

    def per_chain(key, pdf):
        pdf = pdf.sort_values("day")
        x = pdf["x"].to_numpy(float) if key[len(by)] == "regressor" else None
        out = damped_trend.sample_posterior(pdf["y"].to_numpy(float), theta, x, warmup, draws,
                                            _group_seed(seed, key))
        res = pd.DataFrame({"draw": np.arange(1, draws + 1, dtype="int32"), **out})
        for name, value in zip(keys, key):
            res[name] = value
        return res[[f.name for f in schema.fields]]

    return spread_groups(rows, keys).groupBy(*keys).applyInPandas(per_chain, schema)


def posterior_trace_summary(draws: DataFrame, param: str = "obs_sigma") -> DataFrame:
    """Per model and chain: draws, mean, standard deviation and 5%/95% quantiles of
    ``param``, with the model's potential scale reduction (R-hat) across chains."""
    per_chain = draws.groupBy("model", "chain").agg(
        F.count("*").alias("draws"), F.avg(param).alias("mean"),
        F.stddev_samp(param).alias("sd"),
        F.percentile(param, 0.05).alias("q05"), F.percentile(param, 0.95).alias("q95"))
    n = F.col("_n")
    rhat = (per_chain.groupBy("model")
            .agg(F.avg("draws").alias("_n"), F.var_samp("mean").alias("_between"),
                 F.avg(F.col("sd") * F.col("sd")).alias("_within"))
            .select("model", F.sqrt(F.try_divide(
                (n - 1) / n * F.col("_within") + F.col("_between"), F.col("_within")))
                .alias("rhat")))
    return (per_chain.join(rhat, "model")
            .select(F.lit(param).alias("parameter"), "model", "chain", "draws", "mean", "sd",
                    "q05", "q95", "rhat"))


# Expected-result SQL (DuckDB dialect): the fixed-weight recursion over the daily series.

DAMPED_TREND_FIXED_FORECAST_SQL = f"""
WITH RECURSIVE s AS (
  SELECT actions::DOUBLE AS y, row_number() OVER (ORDER BY day) AS rn
  FROM ({S.DAILY_ACTION_SERIES_SQL})),
r(rn, l, b) AS (
  SELECT rn, y, 0.0::DOUBLE FROM s WHERE rn = 1
  UNION ALL
  SELECT s.rn, 0.5 * s.y + 0.5 * (r.l + 0.6 * r.b),
         0.2 * ((0.5 * s.y + 0.5 * (r.l + 0.6 * r.b)) - r.l) + 0.8 * 0.6 * r.b
  FROM r JOIN s ON s.rn = r.rn + 1),
final AS (SELECT l, b FROM r ORDER BY rn DESC LIMIT 1),
h AS (SELECT unnest(range(1, 31)) AS h)
SELECT CAST(DATE '2026-02-28' + CAST(h.h AS INTEGER) AS DATE) AS day,
       final.l + final.b * 0.6 * (1 - pow(0.6, h.h)) / (1 - 0.6) AS forecast
FROM final, h
"""
