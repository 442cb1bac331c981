"""KPI queries against their expected-result SQL, plus small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import kpi
from feedlens.plans import reporting
from oracle import assert_same

UTC = dt.timezone.utc


@pytest.mark.parametrize("job, sql", [
    (reporting.kpi_daily_all_days, kpi.KPI_DAILY_ALL_DAYS_SQL),
    (reporting.kpi_yesterday, kpi.KPI_YESTERDAY_SQL),
    (reporting.kpi_last_7_days, kpi.KPI_LAST_7_DAYS_SQL),
    (reporting.kpi_trend_panels, kpi.KPI_TREND_PANELS_SQL),
    (reporting.kpi_report_text, kpi.KPI_REPORT_TEXT_SQL),
    (reporting.stickiness_daily, kpi.STICKINESS_DAILY_SQL),
    (reporting.kpi_daily_by_segment, kpi.KPI_DAILY_BY_SEGMENT_SQL),
    (reporting.parameterised_sql_report, reporting.GROUP_ACTIVITY_REPORT_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_kpi_matches_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_same(job(spark, data_dir), data_dir, sql)


def _feed(spark, rows):
    full = []
    for user, action, ts in rows:
        full.append((user, 1, action, ts, 0, 30, "c", "x", "iOS", "ads", 1, ts))
    return spark.createDataFrame(full, schemas.FEED_ACTIONS)


def test_empty_day_gives_one_row(spark):
    feed = _feed(spark, [(1, "view", dt.datetime(2026, 1, 1, 12, tzinfo=UTC))])
    rows = kpi.kpi_yesterday(feed, dt.date(2026, 1, 5)).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.date, r.dau, r.views, r.likes, r.ctr) == (dt.date(2026, 1, 4), 0, 0, 0, None)
    text = kpi.kpi_report_text(feed, dt.date(2026, 1, 5)).collect()[0].text
    assert text.endswith("CTR n/a")


def test_day_edges_and_spellings(spark):
    d = dt.date(2026, 1, 4)
    feed = _feed(spark, [
        (1, "view", dt.datetime(2026, 1, 4, 0, 0, 0, tzinfo=UTC)),
        (1, "view", dt.datetime(2026, 1, 4, 0, 0, 0, tzinfo=UTC)),        # repeated row counts
        (2, "like", dt.datetime(2026, 1, 4, 23, 59, 59, 999999, tzinfo=UTC)),
        (3, "VIEW", dt.datetime(2026, 1, 4, 10, tzinfo=UTC)),             # not a view
        (4, "like ", dt.datetime(2026, 1, 4, 10, tzinfo=UTC)),            # not a like
        (5, None, dt.datetime(2026, 1, 4, 10, tzinfo=UTC)),
        (6, "view", dt.datetime(2026, 1, 5, 0, 0, 0, tzinfo=UTC)),        # next day
    ])
    r = kpi.kpi_yesterday(feed, d + dt.timedelta(days=1)).collect()[0]
    assert (r.dau, r.views, r.likes) == (5, 2, 1)
    assert r.ctr == pytest.approx(0.5)


@pytest.mark.parametrize("value, text", [(0.125, "0.12"), (0.285, "0.28"),
                                         (0.575, "0.57"), (0.545, "0.55"),
                                         (0.5, "0.5"), (0.0, "0.0")])
def test_ctr_rounding_and_text(spark, value, text):
    df = spark.createDataFrame([(dt.date(2026, 1, 1), 1, 1, 1, value)],
                               "date date, dau long, views long, likes long, ctr double")
    row = kpi.report_text(df).collect()[0]
    assert row.text.endswith("CTR " + text)
    assert row.text == (f"Feed metrics for 2026-01-01: \nDAU: 1 \nViews: 1 \nLikes: 1 \nCTR {text}")


def test_approx_dau_within_bound(spark, sf001):
    exact = {r.date: r.dau for r in reporting.kpi_daily_all_days(spark, sf001).collect()}
    approx = reporting.approx_dau_daily(spark, sf001).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert abs(r.dau_approx - exact[r.date]) <= 0.05 * exact[r.date]


def test_report_job_is_rerunnable(spark, sf001, scratch):
    out = f"{scratch}/report"
    first = reporting.kpi_daily_report(spark, sf001, dt.date(2026, 3, 1), out).collect()
    again = reporting.kpi_daily_report(spark, sf001, dt.date(2026, 3, 1), out).collect()
    other = reporting.kpi_daily_report(spark, sf001, dt.date(2026, 2, 1), out).collect()
    assert first == again and len(first) == 1
    assert other[0].report_date == dt.date(2026, 1, 31)
    stored = spark.read.parquet(f"{out}/report")
    assert stored.count() == 2
    trend = spark.read.parquet(f"{out}/trend").where(F.col("run_date") == dt.date(2026, 3, 1))
    assert trend.count() == 4 * reporting.kpi_last_7_days(spark, sf001).count()


def test_report_row_matches_kpis(spark, sf001, scratch):
    row = reporting.kpi_daily_report(spark, sf001, dt.date(2026, 3, 1), f"{scratch}/report2").first()
    k = reporting.kpi_yesterday(spark, sf001).first()
    text = reporting.kpi_report_text(spark, sf001).first()
    assert (row.report_date, row.dau, row.views, row.likes) == (k.date, k.dau, k.views, k.likes)
    assert row.text == text.text
