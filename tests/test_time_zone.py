"""Results are by UTC date whatever the session time zone."""

from __future__ import annotations

import pytest

from feedlens.plans import audience_jobs, experiment_jobs, reporting
from feedlens.sources import dumps


def _rows(df):
    cols = [c for c, t in df.dtypes if t != "timestamp"]
    return sorted(tuple(str(v) for v in r) for r in df.select(cols).collect())


@pytest.mark.parametrize("job", [reporting.kpi_daily_all_days, reporting.kpi_report_text,
                                 experiment_jobs.user_ctr, audience_jobs.weekly_lifecycle,
                                 audience_jobs.cohort_retention])
def test_same_under_any_session_zone(spark, sf001, job):
    results = []
    for zone in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            results.append(_rows(job(spark, sf001)))
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert results[0] == results[1] == results[2]


def test_export_times_are_utc(spark, odd_dir, scratch):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        shifted = dumps.feed_dump_ingest(spark, odd_dir, f"{scratch}/dumps_la")
        shifted = shifted.selectExpr("dump_id", "line_no", "unix_micros(time) AS t").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = dumps.feed_dump_ingest(spark, odd_dir, f"{scratch}/dumps_utc")
    utc = utc.selectExpr("dump_id", "line_no", "unix_micros(time) AS t").collect()
    assert sorted(shifted) == sorted(utc)
