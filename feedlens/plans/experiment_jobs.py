"""A/B analysis jobs over a data directory.

Defaults are those of the feed-ranking experiment: window 2026-01-02 to
2026-01-08, control group 1 against treatment group 2.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import audience, contributions
from feedlens.operators import experiments as ex
from feedlens.sources import tables

WINDOW = ex.DEFAULT_WINDOW
logger = logging.getLogger(__name__)


def _units(spark: SparkSession, data_dir: str, first: dt.date = WINDOW[0],
           last: dt.date = WINDOW[1], a: int = ex.CONTROL, b: int = ex.TREATMENT) -> DataFrame:
    return ex.experiment_units(tables.scan_feed(spark, data_dir), first, last, a, b)


def user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likes, views and CTR per group and user over the experiment window."""
    return _units(spark, data_dir)


def experiment_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size check of the split: units, units with a CTR, likes and views per group."""
    return ex.group_sizes(_units(spark, data_dir))


def group_pooled_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total likes over total views per group."""
    return ex.pooled_ctr(_units(spark, data_dir))


def user_bucket_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stable hash bucket of every experiment unit."""
    return ex.with_buckets(_units(spark, data_dir)).select("exp_group", "user_id", "bucket")


def bucket_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled CTR and exact 0.9 quantile of user CTR per group and bucket."""
    return ex.bucket_ctr(_units(spark, data_dir))


def approx_bucket_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sketch-based 0.9 quantile of user CTR per group and bucket."""
    return ex.approx_bucket_quantile(_units(spark, data_dir))


def smoothed_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed CTR per unit (alpha 5, each group's own pooled CTR)."""
    return ex.smoothed_ctr(_units(spark, data_dir)).select(
        "exp_group", "user_id", "likes", "views", "ctr", "group_ctr", "smoothed_ctr")


def ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histogram of user CTR per group with shared edges."""
    return ex.ctr_histogram(_units(spark, data_dir))


def bucket_ctr_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-bin histogram of bucket CTR per group with shared edges."""
    return ex.bucket_ctr_histogram(ex.pooled_bucket_ctr(_units(spark, data_dir)))


def welch_ttest_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test on user CTR, control against treatment."""
    return ex.welch_test(_units(spark, data_dir), "ctr", "exp_group", ex.CONTROL, ex.TREATMENT)


def mann_whitney_user_ctr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test on user CTR, control against treatment."""
    return ex.mann_whitney_test(_units(spark, data_dir), "ctr", "exp_group",
                                ex.CONTROL, ex.TREATMENT)


def smoothed_ctr_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test on smoothed user CTR."""
    return ex.welch_test(ex.smoothed_ctr(_units(spark, data_dir)), "smoothed_ctr",
                         "exp_group", ex.CONTROL, ex.TREATMENT)


def bucket_ctr_ttest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Welch's t-test on bucket CTR over 50 hash buckets."""
    return ex.welch_test(ex.pooled_bucket_ctr(_units(spark, data_dir)), "bucket_ctr", "exp_group",
                         ex.CONTROL, ex.TREATMENT)


def bucket_ctr_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test on bucket CTR over 50 hash buckets."""
    return ex.mann_whitney_test(ex.pooled_bucket_ctr(_units(spark, data_dir)), "bucket_ctr",
                                "exp_group", ex.CONTROL, ex.TREATMENT, bounded=True)


def bucket_quantile_mann_whitney(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mann-Whitney test on each bucket's exact 0.9 quantile of user CTR."""
    return ex.mann_whitney_test(ex.bucket_ctr(_units(spark, data_dir)), "ctr9",
                                "exp_group", ex.CONTROL, ex.TREATMENT, bounded=True)


def poisson_bootstrap_ctr(spark: SparkSession, data_dir: str,
                          seed: int = ex.DEFAULT_SEED) -> DataFrame:
    """2000 Poisson-bootstrap replicates of each group's pooled CTR."""
    return ex.poisson_bootstrap(_units(spark, data_dir), ex.REPLICATES, seed)


def bootstrap_ctr_difference(spark: SparkSession, data_dir: str,
                             seed: int = ex.DEFAULT_SEED) -> DataFrame:
    """Mean, 95% interval and share above zero of the bootstrap CTR difference."""
    reps = ex.poisson_bootstrap(_units(spark, data_dir), ex.REPLICATES, seed)
    return ex.bootstrap_difference(reps, ex.CONTROL, ex.TREATMENT)


def bootstrap_ctr_histograms(spark: SparkSession, data_dir: str,
                             seed: int = ex.DEFAULT_SEED) -> DataFrame:
    """Histograms of both groups' bootstrap CTR and of their difference."""
    return ex.bootstrap_histograms(ex.poisson_bootstrap(_units(spark, data_dir), ex.REPLICATES, seed))


def experiment_effect_by_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Treatment against control CTR by the weeks since users joined the feed."""
    first_seen = audience.user_first_seen(tables.scan_feed(spark, data_dir))
    return ex.effect_by_tenure(_units(spark, data_dir), first_seen)


def ctr_experiment_analysis(spark: SparkSession, data_dir: str,
                            first: dt.date = WINDOW[0], last: dt.date = WINDOW[1],
                            a: int = ex.CONTROL, b: int = ex.TREATMENT,
                            seed: int = ex.DEFAULT_SEED) -> DataFrame:
    """The A/B analysis job: one row per test with its verdict.

    Units are computed once for the size check and the seven tests and released afterwards, so
    later queries read the log anew.  An empty group or an uneven split is logged as a warning: the
    tests still run, but their results are not to be trusted.  If a group has no units, its tests have null results.
    """
    units = _units(spark, data_dir, first, last, a, b).persist()
    try:
        for problem in ex.group_size_problems(ex.group_sizes(units).collect(), a, b):
            logger.warning("experiment from %s to %s: %s", first, last, problem)
        tests = ex.ctr_experiment_analysis(units, a, b, seed=seed)
        return spark.createDataFrame(tests.collect(), tests.schema)
    finally:
        units.unpersist()


def experiment_post_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each post's part in the CTR difference of the main experiment."""
    return contributions.post_contributions(tables.scan_feed(spark, data_dir))


def all_experiments_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every registered experiment tested in one job."""
    return ex.all_experiments_analysis(tables.scan_feed(spark, data_dir),
                                       tables.scan_experiments(spark, data_dir))


def experiment_ctr_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shape of user CTR in both groups of every registered experiment, in bins chosen from its values."""
    return ex.ctr_distributions(tables.scan_feed(spark, data_dir), tables.scan_experiments(spark, data_dir))


def experiment_srm_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample-ratio check of every registered experiment's split."""
    return ex.sample_ratio_check(tables.scan_feed(spark, data_dir),
                                 tables.scan_experiments(spark, data_dir))


def segment_ctr_ttests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main experiment's Welch test within every OS and source segment."""
    return ex.segment_ctr_ttests(tables.scan_feed(spark, data_dir))
