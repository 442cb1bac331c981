"""Audience tables against expected-result SQL, plus small hand-built cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.operators import activity_bitmaps, audience, user_sketches
from feedlens.plans import audience_jobs as jobs
from oracle import assert_same

UTC = dt.timezone.utc


@pytest.mark.parametrize("job, sql", [
    (jobs.user_first_seen, audience.USER_FIRST_SEEN_SQL),
    (jobs.cohort_retention, audience.COHORT_RETENTION_SQL),
    (jobs.campaign_retention, audience.CAMPAIGN_RETENTION_SQL),
    (jobs.retention_by_campaign, audience.RETENTION_BY_CAMPAIGN_SQL),
    (jobs.campaign_retention_by_day, audience.CAMPAIGN_RETENTION_BY_DAY_SQL),
    (jobs.weekly_lifecycle, audience.WEEKLY_LIFECYCLE_SQL),
    (jobs.approx_period_users, user_sketches.PERIOD_USERS_SQL),
    (jobs.audience_date_ranges, activity_bitmaps.AUDIENCE_DATE_RANGES_SQL),
    (jobs.service_overlap, audience.SERVICE_OVERLAP_SQL),
    (jobs.service_overlap_weekly, audience.SERVICE_OVERLAP_WEEKLY_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_same(job(spark, data_dir), data_dir, sql)


def _feed(spark, rows):
    full = [(u, 1, "view", ts, 0, 30, "c", "x", "iOS", src, 1, ts) for u, ts, src in rows]
    return spark.createDataFrame(full, schemas.FEED_ACTIONS)


def _at(y, m, d, h=12):
    return dt.datetime(y, m, d, h, tzinfo=UTC)


def test_first_seen_tie_rule_and_unset_clock(spark):
    feed = _feed(spark, [
        (1, dt.datetime(1970, 1, 1, tzinfo=UTC), "organic"),   # unset clock: ignored
        (1, _at(2026, 1, 5), None),
        (1, _at(2026, 1, 5), "organic"),
        (1, _at(2026, 1, 5), "ads"),                            # same time: smallest wins
        (2, _at(2026, 1, 6), None),                             # only NULL at the earliest
        (2, _at(2026, 1, 7), "ads"),
    ])
    got = {r.user_id: (r.first_date, r.source) for r in audience.user_first_seen(feed).collect()}
    assert got == {1: (dt.date(2026, 1, 5), "ads"), 2: (dt.date(2026, 1, 6), None)}


def test_user_who_skips_a_week(spark):
    # Mondays: 2026-01-05, 01-12, 01-19.  User 1 is active in weeks 1 and 3 only.
    feed = _feed(spark, [(1, _at(2026, 1, 5), "ads"), (1, _at(2026, 1, 20), "ads"),
                         (2, _at(2026, 1, 13), "ads")])
    got = {r.week: (r.new_users, r.old_users, r.gone_users)
           for r in activity_bitmaps.weekly_lifecycle(feed).collect()}
    assert got == {dt.date(2026, 1, 5): (1, 0, 0),
                   dt.date(2026, 1, 12): (1, 0, 1),
                   dt.date(2026, 1, 19): (0, 1, 1)}


def test_ad_cohort_of_hundred(spark):
    day = _at(2026, 1, 15)
    rows = [(u, day, "ads") for u in range(100)]
    rows += [(u, _at(2026, 1, 16), "ads") for u in range(4)]
    rows += [(500, _at(2026, 1, 10), "organic"), (500, _at(2026, 1, 11), "organic")]
    got = {(r.cohort, r.day_offset): r for r in audience.campaign_retention(_feed(spark, rows)).collect()}
    assert got[("ads_campaign", 1)].retention == pytest.approx(0.04)
    assert got[("ads_campaign", 0)].retention == 1.0
    assert got[("baseline", 1)].active_users == 1
    assert ("organic_campaign", 0) not in got


def test_user_bitmaps_hold_one_row_a_user(spark):
    # 64 and 65 days after 2025-12-02, and a clock that was never set: three blocks of days.
    days = [dt.datetime(1970, 1, 1), dt.datetime(2025, 12, 2), dt.datetime(2026, 2, 4), dt.datetime(2026, 2, 5, 23, 59)]
    feed = _feed(spark, [(1, day.replace(tzinfo=dt.timezone.utc), "ads") for day in days * 3] + [(2, _at(2026, 1, 5), None)])
    users = activity_bitmaps.user_bitmaps({"feed": feed})
    assert users.count() == 2
    gaps = {(r.before, r.day): r.users for r in activity_bitmaps.day_gaps(users, ["feed"]).collect()}
    numbers = [(day - dt.datetime(1970, 1, 1)).days for day in days]
    assert gaps == {**{pair: 1 for pair in zip([None, *numbers], numbers)}, (None, 20458): 1}
    assert activity_bitmaps.stickiness_daily(feed.limit(0)).count() == activity_bitmaps.weekly_lifecycle(feed.limit(0)).count() == 0


def test_sketches_estimate_many_users(spark):
    log = spark.range(90_000).select((F.col("id") % 60_000).alias("user_id"), F.timestamp_seconds(
        F.lit(1767225600) + F.col("id") % 14 * 86400).alias("time"))
    sketches = user_sketches.daily_user_sketches(log, log.where("user_id < 20000"))
    assert sketches.count() == 14
    row = user_sketches.period_users(sketches, F.lit("all")).first()
    for estimate, exact in ((row.feed_users, 60_000), (row.messenger_users, 20_000), (row.both_users, 20_000)):
        assert estimate == pytest.approx(exact, rel=0.08)


def test_stored_sketches_are_replaced_by_date(spark, sf001, scratch):
    location = f"{scratch}/user_sketches"
    whole = jobs.store_user_sketches(spark, sf001, location).count()
    day = dt.date(2026, 1, 5)
    again = jobs.store_user_sketches(spark, sf001, location, day, day)
    assert again.count() == whole and again.where(F.col("event_date") == F.lit(day)).count() == 1
