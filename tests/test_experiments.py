"""A/B statistics: expected-result SQL, brute-force checks and a hand-computed fixture."""

from __future__ import annotations

import datetime as dt
import math
import struct

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import experiments as ex
from feedlens.plans import experiment_jobs as jobs
from oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (jobs.user_ctr, ex.USER_CTR_SQL),
    (jobs.experiment_group_sizes, ex.EXPERIMENT_GROUP_SIZES_SQL),
    (jobs.group_pooled_ctr, ex.GROUP_POOLED_CTR_SQL),
    (jobs.smoothed_user_ctr, ex.SMOOTHED_USER_CTR_SQL),
    (jobs.ctr_histogram, ex.CTR_HISTOGRAM_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_same(job(spark, data_dir), data_dir, sql)


def _xxh64_bucket(user_id: int, buckets: int = 50) -> int:
    return xxhash.xxh64(struct.pack("<q", user_id), seed=0).intdigest() % buckets


def test_bucket_is_unsigned_seed0_xxh64(spark, odd_dir):
    rows = jobs.user_bucket_assignment(spark, odd_dir).collect()
    assert rows
    for r in rows:
        assert r.bucket == _xxh64_bucket(r.user_id)
    small = spark.createDataFrame([(i,) for i in (1, 2, 3, -5, 2 ** 62, -(2 ** 63))], "user_id long")
    got = ex.with_buckets(small).collect()
    assert all(r.bucket == _xxh64_bucket(r.user_id) for r in got)


def _units_pdf(spark, data_dir):
    return jobs.user_ctr(spark, data_dir).toPandas()


def test_bucket_ctr_brute_force(spark, sf001):
    units = _units_pdf(spark, sf001)
    units["bucket"] = [_xxh64_bucket(int(u)) for u in units.user_id]
    got = {(r.exp_group, r.bucket): r for r in jobs.bucket_ctr(spark, sf001).collect()}
    assert len(got) == units.groupby(["exp_group", "bucket"]).ngroups
    for (g, b), part in units.groupby(["exp_group", "bucket"]):
        r = got[(g, b)]
        assert r.units == len(part)
        views = part.views.sum()
        assert r.bucket_ctr == (pytest.approx(part.likes.sum() / views) if views else None)
        vals = np.sort(part.ctr.dropna().to_numpy())
        if len(vals) == 0:
            assert r.ctr9 is None
        else:
            assert r.ctr9 == vals[min(math.floor(0.9 * len(vals)), len(vals) - 1)]


def test_exact_quantile_index_rule(spark):
    df = spark.createDataFrame([(1, float(v)) for v in range(1, 11)] + [(2, None), (3, 5.0)],
                               "k int, v double")
    got = {r.k: r.quantile for r in ex.exact_quantile(df, ["k"], "v", 0.9).collect()}
    assert got == {1: 10.0, 3: 5.0}


def test_approx_quantile_rank_bound(spark, sf001):
    units = _units_pdf(spark, sf001)
    units["bucket"] = [_xxh64_bucket(int(u)) for u in units.user_id]
    for r in jobs.approx_bucket_quantile(spark, sf001).collect():
        vals = np.sort(units[(units.exp_group == r.exp_group) & (units.bucket == r.bucket)]
                       .ctr.dropna().to_numpy())
        if len(vals) == 0:
            assert r.ctr9 is None
            continue
        target = math.floor(0.9 * len(vals))
        ranks_of_value = np.nonzero(vals == r.ctr9)[0]
        assert len(ranks_of_value) > 0
        assert min(abs(ranks_of_value - target)) <= max(1, 0.01 * len(vals))


def _welch_np(a, b):
    va, vb = a.var(ddof=1) / len(a), b.var(ddof=1) / len(b)
    t = (a.mean() - b.mean()) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va ** 2 / (len(a) - 1) + vb ** 2 / (len(b) - 1))
    return t, dof


def _mw_np(a, b):
    pooled = np.concatenate([a, b])
    order = pooled.argsort(kind="mergesort")
    ranks_ = np.empty(len(pooled))
    sorted_vals = pooled[order]
    i = 0
    ties = 0.0
    while i < len(pooled):
        j = i
        while j + 1 < len(pooled) and sorted_vals[j + 1] == sorted_vals[i]:
            j += 1
        ranks_[order[i:j + 1]] = (i + j) / 2 + 1
        k = j - i + 1
        ties += k ** 3 - k
        i = j + 1
    na, nb = len(a), len(b)
    n = na + nb
    u = ranks_[:na].sum() - na * (na + 1) / 2
    sigma = math.sqrt(na * nb / 12 * (n + 1 - ties / (n * (n - 1))))
    z = (abs(u - na * nb / 2) - 0.5) / sigma
    return u, z, min(1.0, math.erfc(z / math.sqrt(2)))


def test_user_ctr_tests_brute_force(spark, sf001):
    units = _units_pdf(spark, sf001)
    a = units[units.exp_group == 1].ctr.dropna().to_numpy()
    b = units[units.exp_group == 2].ctr.dropna().to_numpy()
    w = jobs.welch_ttest_user_ctr(spark, sf001).collect()[0]
    t, dof = _welch_np(a, b)
    assert (w.n_a, w.n_b) == (len(a), len(b))
    assert w.t == pytest.approx(t, rel=1e-9) and w.dof == pytest.approx(dof, rel=1e-9)
    assert 0 <= w.p_value <= 1
    m = jobs.mann_whitney_user_ctr(spark, sf001).collect()[0]
    u, z, p = _mw_np(a, b)
    assert m.u == pytest.approx(u) and m.z == pytest.approx(z) and m.p_value == pytest.approx(p)


def _fixture_units(spark):
    rows = [(1, 1, 1, 4), (1, 2, 2, 4), (1, 3, 3, 4), (1, 4, 1, 5),
            (2, 5, 0, 4), (2, 6, 1, 4), (2, 7, 1, 10), (2, 8, 2, 10), (2, 9, 1, 0)]
    df = spark.createDataFrame(rows, "exp_group int, user_id long, likes long, views long")
    return df.withColumn("ctr", F.try_divide(F.col("likes").cast("double"), F.col("views")))


def test_hand_computed_fixture(spark):
    units = _fixture_units(spark)
    pooled = {r.exp_group: r.pooled_ctr for r in ex.pooled_ctr(units).collect()}
    assert pooled[1] == pytest.approx(7 / 17) and pooled[2] == pytest.approx(5 / 28)
    w = ex.welch_test(units, "ctr", "exp_group", 1, 2).collect()[0]
    assert (w.t, w.dof, w.p_value) == pytest.approx((2.079483, 4.108668, 0.104243), abs=1e-6)
    m = ex.mann_whitney_test(units, "ctr", "exp_group", 1, 2).collect()[0]
    assert (m.u, m.z, m.p_value) == pytest.approx((14, 1.606959, 0.108063), abs=1e-6)
    sm = {r.user_id: r.smoothed_ctr for r in ex.smoothed_ctr(units).collect()}
    assert sm[1] == pytest.approx(0.339869, abs=1e-6)
    assert sm[5] == pytest.approx(0.099206, abs=1e-6)
    assert sm[9] == pytest.approx(0.378571, abs=1e-6)


def test_degenerate_tests_are_null(spark):
    one = spark.createDataFrame([(1, 0.5), (2, 0.5), (2, 0.5)], "exp_group int, ctr double")
    w = ex.welch_test(one, "ctr", "exp_group", 1, 2).collect()[0]
    assert (w.n_a, w.n_b, w.t, w.dof, w.p_value) == (1, 2, None, None, None)
    m = ex.mann_whitney_test(one, "ctr", "exp_group", 1, 2).collect()[0]
    assert (m.u, m.z, m.p_value) == (None, None, None)
    empty = one.where("false")
    m0 = ex.mann_whitney_test(empty, "ctr", "exp_group", 1, 2).collect()[0]
    assert (m0.n_a, m0.n_b, m0.u) == (0, 0, None)


def test_bootstrap_bounds_and_repeatability(spark, sf001):
    units = jobs.user_ctr(spark, sf001)
    reps = ex.poisson_bootstrap(units, 2000, 7).toPandas()
    again = ex.poisson_bootstrap(units.repartition(3, "likes"), 2000, 7).toPandas()
    key = ["exp_group", "replicate"]
    assert reps.sort_values(key).reset_index(drop=True).equals(
        again.sort_values(key).reset_index(drop=True))
    upd = units.toPandas()
    for g, part in reps.groupby("exp_group"):
        base = upd[upd.exp_group == g]
        for col, src in (("likes_w", "likes"), ("views_w", "views")):
            s2 = float((base[src] ** 2).sum())
            assert abs(part[col].mean() - base[src].sum()) <= 4 * math.sqrt(s2 / 2000)
            assert abs(part[col].var(ddof=1) - s2) <= 0.15 * s2
    diff = ex.bootstrap_difference(spark.createDataFrame(reps), 1, 2).collect()[0]
    wide = reps.pivot(index="replicate", columns="exp_group", values="ctr").dropna()
    d = (wide[2] - wide[1]).to_numpy()
    assert diff.replicates == len(d)
    assert diff.mean_diff == pytest.approx(d.mean())
    assert diff.diff_p025 == pytest.approx(np.percentile(d, 2.5))
    assert diff.diff_p975 == pytest.approx(np.percentile(d, 97.5))
    assert diff.share_positive == pytest.approx((d > 0).mean())


def test_analysis_rows(spark, sf001):
    rows = {r.test: r for r in jobs.ctr_experiment_analysis(spark, sf001).collect()}
    assert set(rows) == {"welch_user_ctr", "mann_whitney_user_ctr", "welch_smoothed_ctr",
                         "poisson_bootstrap", "welch_bucket_ctr", "mann_whitney_bucket_ctr",
                         "mann_whitney_bucket_ctr9"}
    w = jobs.welch_ttest_user_ctr(spark, sf001).collect()[0]
    assert rows["welch_user_ctr"].statistic == pytest.approx(w.t)
    assert rows["welch_user_ctr"].significant == (w.p_value < 0.05)
    assert rows["poisson_bootstrap"].p_value is None


def test_all_experiments_match_single(spark, sf001):
    rows = {r.exp_id: r for r in jobs.all_experiments_analysis(spark, sf001).collect()}
    assert set(rows) == {101, 102, 103, 104, 105}
    w = jobs.welch_ttest_user_ctr(spark, sf001).collect()[0]
    m = jobs.mann_whitney_user_ctr(spark, sf001).collect()[0]
    r = rows[101]
    assert (r.n_a, r.n_b) == (w.n_a, w.n_b)
    assert r.welch_t == pytest.approx(w.t) and r.mw_u == pytest.approx(m.u)
    # Experiment 105 runs open-ended from 2026-02-23 with control 4 and treatment 0.
    units = ex.experiment_units(spark.read.parquet(f"{sf001}/feed_actions.parquet"),
                                dt.date(2026, 2, 23), dt.date(2026, 3, 31), 4, 0)
    w105 = ex.welch_test(units, "ctr", "exp_group", 4, 0).collect()[0]
    assert rows[105].welch_t == pytest.approx(w105.t)


def test_segment_ttests_brute_force(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet")
    units = ex.experiment_units(feed, by=["os", "source"]).toPandas()
    got = {(r.os, r.source): r for r in jobs.segment_ctr_ttests(spark, sf001).collect()}
    keys = {(None if o is None else o, s) for o, s in
            zip(units.os.where(units.os.notna(), None), units.source.where(units.source.notna(), None))}
    assert set(got) == keys
    for (o, s), r in got.items():
        part = units[(units.os.isna() if o is None else units.os == o)
                     & (units.source.isna() if s is None else units.source == s)]
        a = part[part.exp_group == 1].ctr.dropna().to_numpy()
        b = part[part.exp_group == 2].ctr.dropna().to_numpy()
        assert (r.n_a, r.n_b) == (len(a), len(b))
        if len(a) >= 2 and len(b) >= 2 and (a.var(ddof=1) / len(a) + b.var(ddof=1) / len(b)) > 0:
            assert r.t == pytest.approx(_welch_np(a, b)[0])
        else:
            assert r.t is None


def test_auto_bins_rule(spark):
    rng = np.random.default_rng(5)
    values = rng.normal(0, 1, 500)
    df = spark.createDataFrame([(1, float(v)) for v in values], "g int, v double")
    rows = ex.equal_width_histogram(df, "v", "g", None, "n").collect()
    n, spread = len(values), values.max() - values.min()
    q1, q3 = np.percentile(values, [25, 75])
    width = min(spread / (math.log2(n) + 1), 2 * (q3 - q1) / n ** (1 / 3))
    assert abs(len(rows) - math.ceil(spread / width)) <= 1
    assert sum(r.n for r in rows) == n


def test_sample_ratio_check_brute_force(spark, sf001):
    feed = spark.read.parquet(f"{sf001}/feed_actions.parquet").toPandas()
    exps = spark.read.parquet(f"{sf001}/experiments.parquet").toPandas()
    feed["day"] = feed["time"].dt.tz_convert("UTC").dt.date if feed["time"].dt.tz is not None \
        else feed["time"].dt.date
    last = feed["day"].max()
    got = {r.exp_id: r for r in jobs.experiment_srm_check(spark, sf001).collect()}
    assert set(got) == set(exps.exp_id)
    for e in exps.itertuples():
        end = e.end_date if e.end_date is not None and e.end_date == e.end_date else last
        window = feed[(feed.day >= e.start_date) & (feed.day <= end)]
        n_a = window[window.exp_group == e.control_group].user_id.nunique()
        n_b = window[window.exp_group == e.treatment_group].user_id.nunique()
        r = got[e.exp_id]
        assert (r.n_control, r.n_treatment) == (n_a, n_b)
        chi2 = (n_a - n_b) ** 2 / (n_a + n_b)
        assert r.chi2 == pytest.approx(chi2)
        assert r.p_value == pytest.approx(math.erfc(math.sqrt(chi2 / 2)))
        assert r.mismatch == (r.p_value < 0.001)


def _bucket_table(units):
    units = units.copy()
    units["bucket"] = [_xxh64_bucket(int(u)) for u in units.user_id]
    rows = []
    for (g, b), part in units.groupby(["exp_group", "bucket"]):
        views = part.views.sum()
        vals = np.sort(part.ctr.dropna().to_numpy())
        ctr9 = vals[min(math.floor(0.9 * len(vals)), len(vals) - 1)] if len(vals) else np.nan
        rows.append((g, b, part.likes.sum() / views if views else np.nan, ctr9))
    return rows


def test_bucket_level_tests_brute_force(spark, sf001):
    table = _bucket_table(_units_pdf(spark, sf001))
    for column, idx in (("bucket_ctr", 2), ("ctr9", 3)):
        a = np.array([r[idx] for r in table if r[0] == 1 and not np.isnan(r[idx])])
        b = np.array([r[idx] for r in table if r[0] == 2 and not np.isnan(r[idx])])
        mw = (jobs.bucket_ctr_mann_whitney if column == "bucket_ctr"
              else jobs.bucket_quantile_mann_whitney)(spark, sf001).collect()[0]
        u, z, p = _mw_np(a, b)
        assert (mw.n_a, mw.n_b) == (len(a), len(b))
        assert mw.u == pytest.approx(u) and mw.z == pytest.approx(z) and mw.p_value == pytest.approx(p)
    a = np.array([r[2] for r in table if r[0] == 1 and not np.isnan(r[2])])
    b = np.array([r[2] for r in table if r[0] == 2 and not np.isnan(r[2])])
    w = jobs.bucket_ctr_ttest(spark, sf001).collect()[0]
    t, dof = _welch_np(a, b)
    assert w.t == pytest.approx(t) and w.dof == pytest.approx(dof)


def test_smoothed_ttest_brute_force(spark, sf001):
    units = _units_pdf(spark, sf001)
    pooled = units.groupby("exp_group")[["likes", "views"]].sum()
    g = units.exp_group.map(pooled.likes / pooled.views)
    smoothed = (units.likes + 5 * g) / (units.views + 5)
    a = smoothed[units.exp_group == 1].dropna().to_numpy()
    b = smoothed[units.exp_group == 2].dropna().to_numpy()
    w = jobs.smoothed_ctr_ttest(spark, sf001).collect()[0]
    t, dof = _welch_np(a, b)
    assert (w.n_a, w.n_b) == (len(a), len(b))
    assert w.t == pytest.approx(t) and w.dof == pytest.approx(dof)


def test_bucket_histogram_brute_force(spark, sf001):
    table = [r for r in _bucket_table(_units_pdf(spark, sf001)) if not np.isnan(r[2])]
    values = np.array([r[2] for r in table])
    lo, hi = values.min(), values.max()
    w = (hi - lo) / 20
    want = {}
    for g, _, v, _ in table:
        k = 1 if hi == lo else min(math.floor((v - lo) / w) + 1, 20)
        want[(g, k)] = want.get((g, k), 0) + 1
    rows = jobs.bucket_ctr_histogram(spark, sf001).collect()
    assert len(rows) == 20 * len({r[0] for r in table})
    for r in rows:
        assert r.buckets == want.get((r.exp_group, r.bin), 0)
        assert r.bin_low == pytest.approx(lo + (r.bin - 1) * w)


def test_bounded_and_distributed_ranks_agree(spark, sf001):
    buckets = jobs.bucket_ctr(spark, sf001)
    for column in ("bucket_ctr", "ctr9"):
        small = ex.mann_whitney_test(buckets, column, "exp_group", 1, 2, bounded=True).first()
        wide = ex.mann_whitney_test(buckets, column, "exp_group", 1, 2).first()
        assert small.asDict() == pytest.approx(wide.asDict())


def test_segments_without_views_keep_their_row(spark):
    at = dt.datetime(2026, 1, 3, 12, tzinfo=dt.timezone.utc)
    feed = spark.createDataFrame([(u, 1, action, at, 0, 30, "c", "x", os, "ads", 1 + u % 2, at) for u, action, os in
                                  [(1, "like", None), (2, "like", None), (3, "view", "iOS"), (4, "view", "iOS")]], schemas.FEED_ACTIONS)
    rows = {r.os: (r.n_a, r.n_b, r.p_value) for r in ex.segment_ctr_ttests(feed).collect()}
    assert rows == {None: (0, 0, None), "iOS": (1, 1, None)}


def test_group_sizes_are_checked(spark, sf001, caplog):
    units = spark.createDataFrame([(1, u, 0, u % 2) for u in range(300)] + [(2, u, 0, 0) for u in range(200)],
                                  "exp_group int, user_id long, likes long, views long")
    sizes = ex.group_sizes(units.withColumn("ctr", F.try_divide("likes", "views"))).collect()
    problems = ex.group_size_problems(sizes)
    assert len(problems) == 2 and "no unit with a CTR" in problems[0] and "uneven" in problems[1]
    assert [p.split()[-1] for p in ex.group_size_problems(sizes[:0])] == ["units", "CTR"] * 2
    jobs.ctr_experiment_analysis(spark, sf001, b=77)
    assert any("group 77 has no units" in message for message in caplog.messages)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_ctr_distributions_match_sql(spark, data_root, which):
    data_dir = f"{data_root}/{which}"
    assert_same(jobs.experiment_ctr_distributions(spark, data_dir), data_dir, ex.CTR_DISTRIBUTIONS_SQL)
