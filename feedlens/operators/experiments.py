"""A/B-test statistics on click-through rate (CTR = likes / views).

The unit of analysis is a user within an experiment group over the test window.
Units are aggregated once from the feed log; every test is then an aggregation
over the units (or over hash buckets of units), and only result rows reach the
driver.  Many experiments or segments are tested in one job by grouping on
their keys.

Tests:

* Welch's t-test on user CTR, on smoothed CTR and on bucket CTR.
* Mann-Whitney on user CTR, on bucket CTR and on each bucket's 0.9 quantile.
  Ranks come from :func:`feedlens.functions.ranks.counts_below`, which never
  sorts a whole group in one task.
* A Poisson bootstrap of each group's pooled CTR.  Units with equal (likes,
  views) share one Poisson(m) draw per replicate, exact in law and seeded per
  bin, so a seed gives the same replicates under any partitioning.
"""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import dates, hashing, measures, ranks, stats

DEFAULT_WINDOW = (dt.date(2026, 1, 2), dt.date(2026, 1, 8))
CONTROL, TREATMENT = 1, 2
SIGNIFICANCE = 0.05
SMOOTHING_ALPHA = 5.0
BUCKETS = 50
QUANTILE = 0.9
REPLICATES = 2000
DEFAULT_SEED = 20260102


def experiment_units(feed: DataFrame, first: dt.date = DEFAULT_WINDOW[0],
                     last: dt.date = DEFAULT_WINDOW[1], a: int = CONTROL, b: int = TREATMENT,
                     by: list[str] | tuple = ()) -> DataFrame:
    """Likes, views and CTR per (group, user) over the window ``[first, last]``.

    Rows of other or NULL groups are left out; a user seen in both groups is two
    units; CTR is NULL for units without views.  ``by`` adds segment keys (a user
    whose segment changes is a unit in each segment).
    """
    rows = feed.where(dates.between_dates("time", first, last)
                      & F.col("exp_group").isin(a, b))
    return (rows.groupBy(*by, "exp_group", "user_id")
            .agg(measures.likes().alias("likes"), measures.views().alias("views"))
            .withColumn("ctr", measures.ratio("likes", "views")))


def group_sizes(units: DataFrame) -> DataFrame:
    """Per group: units, units with a CTR, and summed likes and views."""
    return (units.groupBy("exp_group")
            .agg(F.count("*").alias("units"), F.count("ctr").alias("units_with_ctr"),
                 F.sum("likes").alias("likes"), F.sum("views").alias("views")))


def group_size_problems(sizes: list, a: int = CONTROL, b: int = TREATMENT, threshold: float = 0.001) -> list[str]:
    """What is wrong with the split, from the rows of :func:`group_sizes`: groups without units or
    without any CTR, and sizes that an even split gives with a probability below ``threshold``."""
    rows = {row.exp_group: row for row in sizes}
    problems = [f"group {g} has no {what}" for g in (a, b) for what, count in (
        ("units", rows[g].units if g in rows else 0), ("unit with a CTR", rows[g].units_with_ctr if g in rows else 0)) if not count]
    n_a, n_b = (rows[g].units if g in rows else 0 for g in (a, b))
    if n_a and n_b and math.erfc(math.sqrt((n_a - n_b) ** 2 / (n_a + n_b) / 2)) < threshold:
        problems.append(f"the split is uneven: {n_a} units in group {a}, {n_b} in group {b}")
    return problems


def pooled_ctr(units: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """Per group: total likes over total views (not the mean of user CTRs)."""
    return (units.groupBy(*by, "exp_group")
            .agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
            .withColumn("pooled_ctr", measures.ratio("likes", "views")))


def smoothed_ctr(units: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Adds ``group_ctr`` (the unit's own group's pooled CTR) and
    ``smoothed_ctr = (likes + alpha * group_ctr) / (views + alpha)``.

    The per-group table has one row per group; adaptive execution broadcasts it.
    """
    groups = (pooled_ctr(units).select("exp_group", F.col("pooled_ctr").alias("group_ctr")))
    return (units.join(groups, "exp_group")
            .withColumn("smoothed_ctr",
                        (F.col("likes") + alpha * F.col("group_ctr")) / (F.col("views") + alpha)))


def with_buckets(units: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Adds each unit's stable hash ``bucket``."""
    return units.withColumn("bucket", hashing.user_bucket("user_id", buckets))


def exact_quantile(df: DataFrame, keys: list[str], value: str, q: float = QUANTILE) -> DataFrame:
    """Per key: the non-NULL values sorted ascending, taken at zero-based index
    ``floor(q * n)`` capped at ``n - 1``.  Keys without values are absent."""
    vals = df.where(F.col(value).isNotNull())
    counts = vals.groupBy(*keys, value).agg(F.count("*").alias("_n"))
    sizes = vals.groupBy(*keys).agg(F.count("*").alias("_size"))
    ranked = ranks.counts_below(counts, keys, value, "_n")
    target = F.least(F.floor(F.lit(q) * F.col("_size")), F.col("_size") - 1)
    return (ranked.join(sizes, keys)
            .where((F.col("below") <= target) & (target < F.col("below") + F.col("_n")))
            .select(*keys, F.col(value).alias("quantile")))


def pooled_bucket_ctr(units: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Per (group, bucket): units and pooled bucket CTR."""
    return (with_buckets(units, buckets).groupBy("exp_group", "bucket")
            .agg(F.count("*").alias("units"), F.sum("likes").alias("_likes"),
                 F.sum("views").alias("_views"))
            .select("exp_group", "bucket", "units",
                    measures.ratio("_likes", "_views").alias("bucket_ctr")))


def bucket_ctr(units: DataFrame, buckets: int = BUCKETS, q: float = QUANTILE) -> DataFrame:
    """:func:`pooled_bucket_ctr` with the exact ``q`` quantile of user CTR (``ctr9``)."""
    quantiles = exact_quantile(with_buckets(units, buckets), ["exp_group", "bucket"], "ctr", q)
    return (pooled_bucket_ctr(units, buckets).join(quantiles, ["exp_group", "bucket"], "left")
            .select("exp_group", "bucket", "units", "bucket_ctr",
                    F.col("quantile").alias("ctr9")))


def approx_bucket_quantile(units: DataFrame, buckets: int = BUCKETS, q: float = QUANTILE,
                           accuracy: int = 10000) -> DataFrame:
    """Per (group, bucket): units and a sketch-based ``q`` quantile of user CTR.

    For buckets too large to rank exactly: the rank error is at most
    ``n / accuracy``.
    """
    return (with_buckets(units, buckets).groupBy("exp_group", "bucket")
            .agg(F.count("*").alias("units"),
                 F.percentile_approx("ctr", q, accuracy).alias("ctr9")))


def welch_test(df: DataFrame, value: str, group: str, a, b,
               by: list[str] | tuple = ()) -> DataFrame:
    """Welch's t-test of ``value`` between groups ``a`` and ``b`` (NULL values
    skipped): ``n_a, n_b, t, dof, p_value``, one row per ``by`` key (one row
    overall without keys).  A key without values has n 0 and no test."""
    v, g = F.col(value), F.col(group)
    agg = df.groupBy(*by).agg(
        F.count(F.when(g == a, v)).alias("n_a"),
        F.avg(F.when(g == a, v)).alias("_mean_a"),
        F.var_samp(F.when(g == a, v)).alias("_var_a"),
        F.count(F.when(g == b, v)).alias("n_b"),
        F.avg(F.when(g == b, v)).alias("_mean_b"),
        F.var_samp(F.when(g == b, v)).alias("_var_b"),
    )
    res = stats.welch(F.col("n_a"), F.col("_mean_a"), F.col("_var_a"),
                      F.col("n_b"), F.col("_mean_b"), F.col("_var_b"))
    return agg.select(*by, "n_a", "n_b", res["t"].alias("t"), res["dof"].alias("dof"),
                      res["p_value"].alias("p_value"))


def mann_whitney_test(df: DataFrame, value: str, group: str, a, b,
                      by: list[str] | tuple = (), bounded: bool = False) -> DataFrame:
    """Two-sided Mann-Whitney test of ``value`` between groups ``a`` and ``b``:
    ``n_a, n_b, u, z, p_value`` per ``by`` key.

    Equal values share their mid-rank.  The pooled values are first reduced to
    one row per distinct value with its count in each group, then ranked by
    distributed cumulative counts.  ``bounded`` ranks with a plain window instead,
    for inputs whose size is fixed by parameters, such as hash buckets.
    """
    v, g = F.col(value), F.col(group)
    by = list(by)
    counts = (df.where(v.isNotNull() & g.isin(a, b))
              .groupBy(*by, value)
              .agg(F.count_if(g == a).alias("_na"), F.count("*").alias("_n")))
    rank = ranks.counts_below_small if bounded else ranks.counts_below
    ranked = rank(counts, by, value, "_n")
    mid_rank = F.col("below") + (F.col("_n") + 1) / 2
    agg = ranked.groupBy(*by).agg(
        F.coalesce(F.sum("_na"), F.lit(0)).alias("n_a"),
        F.coalesce(F.sum(F.col("_n") - F.col("_na")), F.lit(0)).alias("n_b"),
        F.sum(F.col("_na") * mid_rank).alias("_rank_sum"),
        F.sum(F.pow(F.col("_n").cast("double"), 3) - F.col("_n")).alias("_ties"),
    )
    res = stats.mann_whitney(F.col("n_a"), F.col("n_b"), F.col("_rank_sum"), F.col("_ties"))
    return agg.select(*by, "n_a", "n_b", res["u"].alias("u"), res["z"].alias("z"),
                      res["p_value"].alias("p_value"))


def auto_bins(values: DataFrame, value: str) -> Column:
    """Bin count from the narrower of the Sturges and Freedman-Diaconis widths.

    Sturges: range / (log2(n) + 1); Freedman-Diaconis: 2 * IQR / n^(1/3), used
    only when the IQR is positive.  Returned as a scalar subquery.
    """
    v = F.col(value)
    n = F.count(v)
    spread = F.max(v) - F.min(v)
    quartiles = F.percentile_approx(v, [0.25, 0.75], 10000)
    sturges = spread / (F.log2(n) + 1)
    fd = 2 * (quartiles[1] - quartiles[0]) / F.pow(n, F.lit(1.0 / 3))
    width = F.when(fd > 0, F.least(sturges, fd)).otherwise(sturges)
    bins = F.when(spread > 0, F.ceil(spread / width)).otherwise(F.lit(1))
    return values.where(v.isNotNull()).select(F.greatest(bins, F.lit(1)).cast("int")).scalar()


def equal_width_histogram(df: DataFrame, value: str, group: str, bins: int | None,
                          count_name: str, groups: DataFrame | None = None) -> DataFrame:
    """Equal-width histogram of ``value`` per ``group`` with edges shared by all groups.

    ``lo`` and ``hi`` are the min and max of all non-NULL values, ``w = (hi - lo) /
    bins``; a value falls in bin ``floor((v - lo) / w) + 1`` capped at ``bins`` (all in
    bin 1 when hi = lo).  Every group of ``groups`` (default: groups of ``df``) gets
    bins 1..``bins``, empty ones with 0; no rows when there is no value.  Without
    ``bins`` the count comes from :func:`auto_bins`.  The edges
    are scalar subqueries, evaluated once, not joined to every row.
    """
    vals = df.where(F.col(value).isNotNull())
    # One subquery for both edges, so the input is aggregated once for them.
    edges = vals.select(F.struct(F.min(value).alias("lo"), F.max(value).alias("hi"))).scalar()
    lo, hi = edges["lo"], edges["hi"]
    nbins = F.lit(bins) if bins is not None else auto_bins(vals, value)
    width = (hi - lo) / nbins
    bin_of = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col(value) - lo) / width) + 1, nbins)).cast("int")
    counts = vals.groupBy(group, bin_of.alias("bin")).agg(F.count("*").alias("_count"))
    groups = groups if groups is not None else df.select(group).distinct()
    grid = (groups.select(group).distinct()
            .withColumn("bin", F.explode(F.sequence(F.lit(1), nbins))))
    return (grid.join(counts, [group, "bin"], "left")
            .where(lo.isNotNull())
            .select(group, "bin",
                    (lo + (F.col("bin") - 1) * width).alias("bin_low"),
                    (lo + F.col("bin") * width).alias("bin_high"),
                    F.coalesce("_count", F.lit(0)).cast("long").alias(count_name)))


def ctr_histogram(units: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of user CTR per group, edges shared by both groups."""
    return equal_width_histogram(units, "ctr", "exp_group", bins, "units")


def bucket_ctr_histogram(buckets: DataFrame, bins: int = 20) -> DataFrame:
    """Histogram of bucket CTR per group; buckets without a CTR drop out."""
    present = buckets.where(F.col("bucket_ctr").isNotNull())
    return equal_width_histogram(present, "bucket_ctr", "exp_group", bins, "buckets")


def poisson_bootstrap(units: DataFrame, replicates: int = REPLICATES,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Per (group, replicate): Poisson-weighted likes and views and their ratio.

    Units with the same (likes, views) are interchangeable, and the sum of m
    independent Poisson(1) weights is Poisson(m).  So units are first counted per
    (group, likes, views) bin, and each bin draws one Poisson(m) weight per
    replicate: the replicates have exactly the law of per-unit weights, at a cost
    proportional to the distinct bins rather than to the units.  Draws are
    seeded by (seed, group, likes, views), so a seed gives the same replicates
    under any partitioning; each task sums its bins per group before the
    shuffle, which then carries at most groups x replicates rows per task.
    """
    # The bins are few bytes but heavy work: an explicit count keeps them on all cores.
    tasks = units.sparkSession.sparkContext.defaultParallelism
    bins = (units.groupBy("exp_group", "likes", "views").agg(F.count("*").alias("units"))
            .repartition(tasks, "exp_group", "likes", "views"))

    def draw(batches):
        sums: dict = {}
        for pdf in batches:
            for group, likes, views, m in pdf[["exp_group", "likes", "views", "units"]].itertuples(
                    index=False, name=None):
                entropy = [seed & 0xFFFFFFFF, int(group) & 0xFFFFFFFF, int(likes), int(views)]
                weights = np.random.default_rng(entropy).poisson(int(m), replicates)
                acc = sums.setdefault(int(group), [np.zeros(replicates, np.int64),
                                                   np.zeros(replicates, np.int64)])
                acc[0] += weights * int(likes)
                acc[1] += weights * int(views)
        for group, (likes_w, views_w) in sums.items():
            yield pd.DataFrame({"exp_group": np.full(replicates, group, np.int32),
                                "replicate": np.arange(1, replicates + 1, dtype=np.int32),
                                "likes_w": likes_w, "views_w": views_w})

    partial = bins.mapInPandas(
        draw, "exp_group int, replicate int, likes_w bigint, views_w bigint")
    return (partial.groupBy("exp_group", "replicate")
            .agg(F.sum("likes_w").alias("likes_w"), F.sum("views_w").alias("views_w"))
            .withColumn("ctr", measures.ratio("likes_w", "views_w")))


def bootstrap_difference(replicates: DataFrame, a: int = CONTROL,
                         b: int = TREATMENT) -> DataFrame:
    """Treatment-minus-control pooled CTR over replicates: count, mean, 2.5% and
    97.5% percentiles (linear interpolation) and the share above zero."""
    per = (replicates.groupBy("replicate")
           .agg(F.max(F.when(F.col("exp_group") == a, F.col("ctr"))).alias("_a"),
                F.max(F.when(F.col("exp_group") == b, F.col("ctr"))).alias("_b"))
           .where(F.col("_a").isNotNull() & F.col("_b").isNotNull())
           .select((F.col("_b") - F.col("_a")).alias("diff")))
    return per.agg(F.count("*").alias("replicates"),
                   F.avg("diff").alias("mean_diff"),
                   F.percentile("diff", 0.025).alias("diff_p025"),
                   F.percentile("diff", 0.975).alias("diff_p975"),
                   F.avg((F.col("diff") > 0).cast("double")).alias("share_positive"))


def bootstrap_histograms(replicates: DataFrame, a: int = CONTROL, b: int = TREATMENT,
                         bins: int = 20) -> DataFrame:
    """Equal-width histograms of the replicates' CTR in ``control`` and ``treatment`` and of
    their ``difference``, each with bins of its own; empty bins are 0."""
    ctr = {g: F.max(F.when(F.col("exp_group") == g, F.col("ctr"))) for g in (a, b)}
    values = (replicates.groupBy("replicate").agg(ctr[a].alias("control"), ctr[b].alias("treatment"))
              .withColumn("difference", F.col("treatment") - F.col("control"))
              .unpivot("replicate", ["control", "treatment", "difference"], "distribution", "value")
              .where(F.col("value").isNotNull()))
    # One row per replicate and distribution, so a window holds as many rows as replicates.
    whole = Window.partitionBy("distribution")
    lo, width = F.col("lo"), F.col("width")
    number = F.when(width == 0, 1).otherwise(F.least(F.floor((F.col("value") - lo) / width) + 1, F.lit(bins)))
    return (values.withColumn("lo", F.min("value").over(whole))
            .withColumn("width", (F.max("value").over(whole) - lo) / bins)
            .withColumn("number", number)
            .groupBy("distribution", "lo", "width")
            .agg(F.array(*[F.count_if(F.col("number") == k) for k in range(1, bins + 1)]).alias("counts"))
            .select("distribution", "lo", "width", F.posexplode("counts").alias("place", "replicates"))
            .select("distribution", (F.col("place") + 1).alias("bin"), (lo + F.col("place") * width).alias("bin_low"),
                    (lo + (F.col("place") + 1) * width).alias("bin_high"), "replicates"))


def effect_by_tenure(units: DataFrame, first_seen: DataFrame, first: dt.date = DEFAULT_WINDOW[0],
                     a: int = CONTROL, b: int = TREATMENT) -> DataFrame:
    """Pooled CTR of both groups, their difference and its Mann-Whitney p-value by the weeks
    between a user's first date and the window's ``first`` day (0: joined within the window)."""
    weeks = F.ceil(F.greatest(F.datediff(F.lit(first), F.col("first_date")), F.lit(0)) / 7).cast("int")
    aged = units.join(first_seen.select("user_id", weeks.alias("tenure_weeks")), "user_id")

    def of(group: int, value: str) -> Column:
        return F.sum(F.when(F.col("exp_group") == group, F.col(value)))

    pooled = aged.groupBy("tenure_weeks").agg(
        F.count_if(F.col("exp_group") == a).alias("units_a"), F.count_if(F.col("exp_group") == b).alias("units_b"),
        measures.ratio(of(a, "likes"), of(a, "views")).alias("ctr_a"),
        measures.ratio(of(b, "likes"), of(b, "views")).alias("ctr_b"))
    tests = mann_whitney_test(aged, "ctr", "exp_group", a, b, ["tenure_weeks"]).select("tenure_weeks", "p_value")
    return (pooled.withColumn("ctr_diff", F.col("ctr_b") - F.col("ctr_a")).join(tests, "tenure_weeks", "left")
            .select("tenure_weeks", "units_a", "units_b", "ctr_a", "ctr_b", "ctr_diff", "p_value"))


def _test_row(name: str, df: DataFrame, statistic: str) -> DataFrame:
    p = F.col("p_value")
    return df.select(F.lit(name).alias("test"), F.col(statistic).cast("double").alias("statistic"),
                     p.cast("double").alias("p_value"),
                     F.coalesce(p < SIGNIFICANCE, F.lit(False)).alias("significant"))


def ctr_experiment_analysis(units: DataFrame, a: int = CONTROL, b: int = TREATMENT,
                            replicates: int = REPLICATES, seed: int = DEFAULT_SEED,
                            alpha: float = SMOOTHING_ALPHA, buckets: int = BUCKETS) -> DataFrame:
    """One row per test of CTR between control ``a`` and treatment ``b``:
    ``test, statistic, p_value, significant``."""
    smoothed = smoothed_ctr(units, alpha)
    bucket_rows = bucket_ctr(units, buckets)
    boot = bootstrap_difference(poisson_bootstrap(units, replicates, seed), a, b)
    boot_row = boot.select(
        F.lit("poisson_bootstrap").alias("test"), F.col("mean_diff").alias("statistic"),
        F.lit(None).cast("double").alias("p_value"),
        F.coalesce((F.col("diff_p025") > 0) | (F.col("diff_p975") < 0), F.lit(False))
        .alias("significant"))
    rows = [
        _test_row("welch_user_ctr", welch_test(units, "ctr", "exp_group", a, b), "t"),
        _test_row("mann_whitney_user_ctr",
                  mann_whitney_test(units, "ctr", "exp_group", a, b), "u"),
        _test_row("welch_smoothed_ctr",
                  welch_test(smoothed, "smoothed_ctr", "exp_group", a, b), "t"),
        boot_row,
        _test_row("welch_bucket_ctr",
                  welch_test(bucket_rows, "bucket_ctr", "exp_group", a, b), "t"),
        _test_row("mann_whitney_bucket_ctr",
                  mann_whitney_test(bucket_rows, "bucket_ctr", "exp_group", a, b,
                                    bounded=True), "u"),
        _test_row("mann_whitney_bucket_ctr9",
                  mann_whitney_test(bucket_rows, "ctr9", "exp_group", a, b, bounded=True), "u"),
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


def experiment_units_all(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Units of every registered experiment: ``exp_id, role, user_id, likes,
    views, ctr`` with role ``a`` (control) or ``b`` (treatment).

    Each experiment's window (an open end meaning the last event date of the log)
    is expanded into (experiment, group, date) rows, and feed rows join them on
    (group, date), so a user can be a unit of several experiments and the join
    key is finer than the handful of groups.
    """
    last_date = feed.select(F.max(dates.utc_date("time"))).scalar()
    roles = F.array(F.struct(F.col("control_group").alias("exp_group"), F.lit("a").alias("role")),
                    F.struct(F.col("treatment_group").alias("exp_group"), F.lit("b").alias("role")))
    exp_days = (experiments
                .select("exp_id", F.explode(roles).alias("_g"),
                        F.explode(dates.date_spine(
                            F.col("start_date"),
                            F.coalesce(F.col("end_date"), last_date))).alias("event_date"))
                .select("exp_id", "_g.exp_group", "_g.role", "event_date"))
    # One row from a small table: the start date reaches the scan as a plain time filter.
    start = experiments.agg(F.min("start_date")).first()[0]
    rows = (feed.where(F.col("exp_group").isNotNull() & dates.between_dates("time", start, None))
            .select("exp_group", dates.utc_date("time").alias("event_date"), "user_id", "action"))
    # The calendar is tiny next to the log, so this join is normally planned as a
    # broadcast: rows outside every window are dropped map-side and the only
    # shuffle is the (partially aggregated) one by experiment, role and user.
    return (rows.join(exp_days, ["exp_group", "event_date"])
            .groupBy("exp_id", "role", "user_id")
            .agg(measures.likes().alias("likes"), measures.views().alias("views"))
            .withColumn("ctr", measures.ratio("likes", "views")))


def all_experiments_analysis(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Every registered experiment tested in one job: pooled CTRs, Welch and
    Mann-Whitney on user CTR, grouped by experiment."""
    units = experiment_units_all(feed, experiments)
    pooled = units.groupBy("exp_id").agg(
        measures.ratio(F.sum(F.when(F.col("role") == "a", F.col("likes"))),
                       F.sum(F.when(F.col("role") == "a", F.col("views")))).alias("pooled_a"),
        measures.ratio(F.sum(F.when(F.col("role") == "b", F.col("likes"))),
                       F.sum(F.when(F.col("role") == "b", F.col("views")))).alias("pooled_b"))
    welch = welch_test(units, "ctr", "role", "a", "b", ["exp_id"]).select(
        "exp_id", "n_a", "n_b", F.col("t").alias("welch_t"), F.col("dof").alias("welch_dof"),
        F.col("p_value").alias("welch_p"))
    mw = mann_whitney_test(units, "ctr", "role", "a", "b", ["exp_id"]).select(
        "exp_id", F.col("u").alias("mw_u"), F.col("z").alias("mw_z"),
        F.col("p_value").alias("mw_p"))
    return (experiments.select("exp_id")
            .join(pooled, "exp_id", "left").join(welch, "exp_id", "left").join(mw, "exp_id", "left")
            .select("exp_id",
                    F.coalesce("n_a", F.lit(0)).cast("long").alias("n_a"),
                    F.coalesce("n_b", F.lit(0)).cast("long").alias("n_b"),
                    "pooled_a", "pooled_b", "welch_t", "welch_dof", "welch_p",
                    "mw_u", "mw_z", "mw_p"))


def ctr_distributions(feed: DataFrame, experiments: DataFrame) -> DataFrame:
    """Histogram of user CTR in both groups of every registered experiment, with bins chosen from its values.

    The number of bins is the larger of log2(n) + 1 and range / (2 * IQR / cube root of n), rounded up, so that it
    shows as much detail as the values support; without an IQR only the first counts.  Both
    groups share their bins, and empty bins have 0 units.  An experiment without any CTR has no rows.
    """
    units = experiment_units_all(feed, experiments).where(F.col("ctr").isNotNull())
    # From here on there is one row per distinct CTR, not per user.
    counts = units.groupBy("exp_id", "ctr").agg(
        F.count("*").alias("_n"), *[F.count_if(F.col("role") == role).alias(role) for role in "ab"])
    ranked = ranks.counts_below(counts, ["exp_id"], "ctr", "_n")
    sizes = ranked.groupBy("exp_id").agg(F.sum("_n").alias("n"), F.min("ctr").alias("lo"), F.max("ctr").alias("hi"),
                                         F.sum("a").alias("n_a"), F.sum("b").alias("n_b"))

    def value_at(place: Column) -> Column:
        return F.max(F.when((F.col("below") <= place) & (place < F.col("below") + F.col("_n")), F.col("ctr")))

    def quartile(q: float) -> Column:
        place = F.lit(q) * (F.col("n") - 1)
        low, high = value_at(F.floor(place)), value_at(F.ceil(place))
        return low + (high - low) * F.max(place - F.floor(place))

    spread = (ranked.join(sizes.select("exp_id", "n"), "exp_id").groupBy("exp_id")
              .agg((quartile(0.75) - quartile(0.25)).alias("iqr")))

    def whole(number: Column) -> Column:
        return F.ceil(number - 1e-9).cast("int")

    by_size = whole(F.log2("n") + 1)
    by_spread = whole((F.col("hi") - F.col("lo")) * F.cbrt("n") / (2 * F.col("iqr")))
    bins = F.when(F.col("hi") == F.col("lo"), 1).when(F.col("iqr") > 0, F.greatest(by_size, by_spread)).otherwise(by_size)
    shapes = sizes.join(spread, "exp_id").withColumn("bins", bins).withColumn("width", (F.col("hi") - F.col("lo")) / F.col("bins"))
    place = F.when(F.col("width") == 0, 1).otherwise(
        F.least(F.floor((F.col("ctr") - F.col("lo")) / F.col("width")) + 1, F.col("bins"))).cast("int")
    found = (ranked.join(shapes.select("exp_id", "lo", "width", "bins"), "exp_id")
             .groupBy("exp_id", place.alias("bin")).agg(F.sum("a").alias("a"), F.sum("b").alias("b")))
    groups = F.array(*[F.struct(F.col(group).alias("exp_group"), F.col(f"n_{role}").alias("size"), F.coalesce(role, F.lit(0)).alias("units"))
                       for role, group in (("a", "control_group"), ("b", "treatment_group"))])
    return (shapes.withColumn("bin", F.explode(F.sequence(F.lit(1), "bins"))).join(found, ["exp_id", "bin"], "left")
            .join(experiments.select("exp_id", "control_group", "treatment_group"), "exp_id")
            .withColumn("group", F.explode(groups)).where(F.col("group.size") > 0)
            .select("exp_id", "group.exp_group", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
                    (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"), "group.units"))


def sample_ratio_check(feed: DataFrame, experiments: DataFrame,
                       threshold: float = 0.001) -> DataFrame:
    """Sample-ratio check of every registered experiment.

    Counts each experiment's units (users with any feed row in its window) in
    control and treatment and tests them against an even split: chi-square with
    one degree of freedom, ``(n_a - n_b)^2 / (n_a + n_b)``, p-value
    ``erfc(sqrt(chi2 / 2))``.  ``mismatch`` flags p below ``threshold``: the
    split itself is broken and the experiment's test results are not to be
    trusted.
    """
    units = experiment_units_all(feed, experiments)
    counts = units.groupBy("exp_id").agg(F.count_if(F.col("role") == "a").alias("n_control"),
                                         F.count_if(F.col("role") == "b").alias("n_treatment"))
    n_a, n_b = F.col("n_control").cast("double"), F.col("n_treatment").cast("double")
    chi2 = F.when(n_a + n_b > 0, (n_a - n_b) * (n_a - n_b) / (n_a + n_b))
    p = stats.erfc(F.sqrt(chi2 / 2))
    return (experiments.select("exp_id", "control_group", "treatment_group")
            .join(counts, "exp_id", "left")
            .select("exp_id", "control_group", "treatment_group",
                    F.coalesce("n_control", F.lit(0)).cast("long").alias("n_control"),
                    F.coalesce("n_treatment", F.lit(0)).cast("long").alias("n_treatment"),
                    chi2.alias("chi2"), F.when(chi2.isNotNull(), p).alias("p_value"))
            .withColumn("mismatch", F.coalesce(F.col("p_value") < threshold, F.lit(False))))


def segment_ctr_ttests(feed: DataFrame, first: dt.date = DEFAULT_WINDOW[0],
                       last: dt.date = DEFAULT_WINDOW[1], a: int = CONTROL,
                       b: int = TREATMENT) -> DataFrame:
    """Welch's test on user CTR within every (os, source) segment (NULL is a value)."""
    units = experiment_units(feed, first, last, a, b, by=["os", "source"])
    return welch_test(units, "ctr", "exp_group", a, b, by=["os", "source"])


# Expected-result SQL (DuckDB dialect) at the default window and groups.

_UNITS_SQL = """
SELECT exp_group, user_id,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions
WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2026-01-02' AND DATE '2026-01-08'
  AND exp_group IN (1, 2)
GROUP BY exp_group, user_id
"""

USER_CTR_SQL = _UNITS_SQL

EXPERIMENT_GROUP_SIZES_SQL = f"""
SELECT exp_group, COUNT(*) AS units, COUNT(ctr) AS units_with_ctr,
       CAST(SUM(likes) AS BIGINT) AS likes, CAST(SUM(views) AS BIGINT) AS views
FROM ({_UNITS_SQL}) GROUP BY exp_group
"""

GROUP_POOLED_CTR_SQL = f"""
SELECT exp_group, CAST(SUM(likes) AS BIGINT) AS likes, CAST(SUM(views) AS BIGINT) AS views,
       CAST(SUM(likes) AS DOUBLE) / NULLIF(SUM(views), 0) AS pooled_ctr
FROM ({_UNITS_SQL}) GROUP BY exp_group
"""

SMOOTHED_USER_CTR_SQL = f"""
SELECT u.exp_group, u.user_id, u.likes, u.views, u.ctr, g.pooled_ctr AS group_ctr,
       (u.likes + 5 * g.pooled_ctr) / (u.views + 5) AS smoothed_ctr
FROM ({_UNITS_SQL}) u JOIN ({GROUP_POOLED_CTR_SQL}) g USING (exp_group)
"""

CTR_HISTOGRAM_SQL = f"""
WITH u AS ({_UNITS_SQL}),
e AS (SELECT MIN(ctr) AS lo, MAX(ctr) AS hi, (MAX(ctr) - MIN(ctr)) / 20 AS w
      FROM u WHERE ctr IS NOT NULL),
b AS (SELECT exp_group,
             CASE WHEN e.hi = e.lo THEN 1
                  ELSE LEAST(CAST(FLOOR((ctr - e.lo) / e.w) AS BIGINT) + 1, 20) END AS bin
      FROM u, e WHERE ctr IS NOT NULL),
g AS (SELECT DISTINCT exp_group FROM u),
grid AS (SELECT exp_group, CAST(bin AS INTEGER) AS bin FROM g, range(1, 21) r(bin))
SELECT grid.exp_group, grid.bin, e.lo + (grid.bin - 1) * e.w AS bin_low,
       e.lo + grid.bin * e.w AS bin_high,
       CAST((SELECT COUNT(*) FROM b WHERE b.exp_group = grid.exp_group AND b.bin = grid.bin)
            AS BIGINT) AS units
FROM grid, e WHERE e.lo IS NOT NULL
"""

CTR_DISTRIBUTIONS_SQL = """
WITH f AS (SELECT *, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions),
v AS (SELECT exp_id, exp_group, user_id,
             CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE) / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0) AS ctr
      FROM experiments JOIN f ON exp_group IN (control_group, treatment_group)
        AND day BETWEEN start_date AND COALESCE(end_date, (SELECT MAX(day) FROM f))
      GROUP BY ALL HAVING ctr IS NOT NULL),
s AS (SELECT exp_id, COUNT(*) AS n, MIN(ctr) AS lo, MAX(ctr) AS hi,
             QUANTILE_CONT(ctr, 0.75) - QUANTILE_CONT(ctr, 0.25) AS iqr FROM v GROUP BY 1),
b AS (SELECT *, CAST(CASE WHEN hi = lo THEN 1 ELSE GREATEST(CEIL(LOG2(n) + 1 - 1e-9),
               CASE WHEN iqr > 0 THEN CEIL((hi - lo) * CBRT(n) / (2 * iqr) - 1e-9) ELSE 0 END) END AS INTEGER) AS bins FROM s),
c AS (SELECT exp_id, exp_group, CAST(CASE WHEN hi = lo THEN 1 ELSE LEAST(FLOOR((ctr - lo) / ((hi - lo) / bins)) + 1, bins) END AS INTEGER) AS bin,
             COUNT(*) AS units FROM v JOIN b USING (exp_id) GROUP BY ALL),
g AS (SELECT exp_id, exp_group, lo, (hi - lo) / bins AS w, CAST(UNNEST(GENERATE_SERIES(1, bins)) AS INTEGER) AS bin
      FROM b JOIN (SELECT DISTINCT exp_id, exp_group FROM v) USING (exp_id))
SELECT exp_id, exp_group, bin, lo + (bin - 1) * w AS bin_low, lo + bin * w AS bin_high, COALESCE(units, 0) AS units
FROM g LEFT JOIN c USING (exp_id, exp_group, bin)
"""
