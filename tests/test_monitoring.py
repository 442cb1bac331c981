"""Activity alerts, post contributions and messenger adoption against expected-result SQL and built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.operators import adoption, anomalies, contributions
from feedlens.plans import audience_jobs, experiment_jobs, monitoring
from oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (monitoring.activity_anomaly_alerts, anomalies.ACTIVITY_ANOMALY_ALERTS_SQL),
    (experiment_jobs.experiment_post_contributions, contributions.POST_CONTRIBUTIONS_SQL),
    (audience_jobs.messenger_adoption_retention, adoption.MESSENGER_ADOPTION_RETENTION_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_effects_of_posts_sum_to_the_difference(spark, sf001):
    total = experiment_jobs.experiment_post_contributions(spark, sf001).agg(F.sum(F.col("mix_effect") + F.col("rate_effect"))).first()[0]
    ctr = {r.exp_group: r.pooled_ctr for r in experiment_jobs.group_pooled_ctr(spark, sf001).collect()}
    assert total == pytest.approx(ctr[2] - ctr[1], abs=1e-9)


def test_one_busy_slot_is_reported(spark):
    start = dt.datetime(2026, 1, 1, 12, tzinfo=dt.timezone.utc)
    log = [(user, start + dt.timedelta(days=day), "view") for day in range(9) for user in range(50 if day == 8 else 5)]
    feed = spark.createDataFrame(log, "user_id long, time timestamp, action string")
    slots = anomalies.slot_activity(feed, feed.limit(0), dt.date(2026, 1, 1), dt.date(2026, 1, 9))
    assert slots.count() == 9 * 96
    found = anomalies.unusual_slots(slots).select(F.unix_seconds("slot_start").alias("at"), "metric", "value", "low", "high").collect()
    at = int((start + dt.timedelta(days=8)).timestamp())
    assert sorted(map(tuple, found)) == [(at, metric, 50.0, 5.0, 5.0) for metric in ("feed_users", "views")]
