"""Daily slice load: building blocks against expected-result SQL, fixtures, idempotent writes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.functions import dates
from feedlens.operators import activity, slices
from feedlens.plans import daily_load
from feedlens.sources import tables
from oracle import assert_same

UTC = dt.timezone.utc


@pytest.mark.parametrize("job, sql", [
    (daily_load.user_day_feed, activity.USER_DAY_FEED_SQL),
    (daily_load.messages_sent_daily, activity.MESSAGES_SENT_DAILY_SQL),
    (daily_load.messages_received_daily, activity.MESSAGES_RECEIVED_DAILY_SQL),
    (daily_load.user_day_messages, activity.USER_DAY_MESSAGES_SQL),
    (daily_load.user_day_activity, activity.USER_DAY_ACTIVITY_SQL),
    (daily_load.message_graph_daily, activity.MESSAGE_GRAPH_DAILY_SQL),
    (daily_load.gender_slice, slices.GENDER_SLICE_SQL),
    (daily_load.os_slice, slices.OS_SLICE_SQL),
    (daily_load.age_slice, slices.AGE_SLICE_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, which):
    data_dir = f"{data_root}/{which}"
    assert_same(job(spark, data_dir), data_dir, sql)


def test_load_and_backfill_match_sql(spark, odd_dir, scratch):
    out = f"{scratch}/slices_odd"
    assert_same(daily_load.daily_slice_backfill(spark, odd_dir, output_dir=out), odd_dir,
                daily_load.DAILY_SLICE_BACKFILL_SQL)
    assert_same(daily_load.daily_slice_load(spark, odd_dir, output_dir=out), odd_dir,
                daily_load.DAILY_SLICE_LOAD_SQL)


def test_totals_check_passes(spark, odd_dir):
    rows = daily_load.slice_totals_check(spark, odd_dir).collect()
    assert rows and all(r.ok for r in rows)
    dates_with_rows = {r.event_date for r in rows}
    assert all(sum(1 for r in rows if r.event_date == d) == 6 for d in dates_with_rows)


DAY = dt.datetime(2026, 1, 10, 12, tzinfo=UTC)


def _fixture(spark, extra_feed=()):
    feed = [(1, 10, "view", DAY, 0, 25, "c", "x", "iOS", "ads", 1, DAY),
            (1, 10, "view", DAY, 0, 25, "c", "x", "iOS", "ads", 1, DAY),
            (1, 10, "like", DAY, 0, 25, "c", "x", "iOS", "ads", 1, DAY),
            (2, 10, "view", DAY, 1, 30, "c", "x", "Android", "ads", 1, DAY),
            *extra_feed]
    msgs = [(1, 2, DAY, DAY), (1, 2, DAY, DAY), (1, 3, DAY, DAY), (3, 1, DAY, DAY),
            (2, 4, DAY, DAY)]
    return (spark.createDataFrame(feed, schemas.FEED_ACTIONS),
            spark.createDataFrame(msgs, schemas.MESSAGE_ACTIONS))


def _by_label(df):
    return {(r.dimension, r.dimension_value): tuple(r[m] for m in schemas.SLICE_MEASURES)
            for r in df.collect()}


def test_small_day(spark):
    got = _by_label(slices.daily_slices(*_fixture(spark)))
    # views, likes, messages_received, messages_sent, users_received, users_sent
    assert got[("gender", "Man")] == (2, 1, 1, 3, 1, 2)
    assert got[("gender", "Woman")] == (1, 0, 2, 1, 1, 1)
    assert got[("gender", "Unknown")] == (0, 0, 2, 1, 2, 1)
    assert got[("os", "iOS")] == (2, 1, 1, 3, 1, 2)
    assert got[("age", "25")] == (2, 1, 1, 3, 1, 2)
    assert got[("age", "Unknown")] == (0, 0, 2, 1, 2, 1)
    assert len(got) == 9


def test_changed_os_does_not_double_messages(spark):
    extra = [(1, 11, "view", DAY, 0, 25, "c", "x", "Android", "ads", 1, DAY)]
    got = _by_label(slices.daily_slices(*_fixture(spark, extra)))
    sent_by_os = sum(v[3] for (d, _), v in got.items() if d == "os")
    assert sent_by_os == 5
    # Android sorts before iOS, so user 1's 3 messages sit on its Android row,
    # next to Android user 2's one message; the iOS row keeps none.
    assert got[("os", "Android")][3] == 4
    assert got[("os", "iOS")][3] == 0


def test_rerun_and_stale_dates(spark, sf001, scratch):
    out = f"{scratch}/slices_rerun"
    first = daily_load.daily_slice_backfill(spark, sf001, dt.date(2026, 1, 1),
                                            dt.date(2026, 1, 3), out).collect()
    again = daily_load.daily_slice_backfill(spark, sf001, dt.date(2026, 1, 1),
                                            dt.date(2026, 1, 3), out).collect()
    assert sorted(first) == sorted(again) and len(first) > 0
    later = daily_load.daily_slice_load(spark, sf001, dt.date(2026, 1, 5), out).collect()
    assert {r.event_date for r in later} == {dt.date(2026, 1, 4)}
    table = daily_load.read_slice_table(spark, out)
    assert table.count() == len(first) + len(later)
    # A load from a log without rows on 2026-01-02 empties that date only.
    empty_dir = f"{scratch}/no_rows_log"
    spark.createDataFrame([], schemas.FEED_ACTIONS).write.parquet(f"{empty_dir}/feed_actions.parquet")
    spark.createDataFrame([], schemas.MESSAGE_ACTIONS).write.parquet(
        f"{empty_dir}/message_actions.parquet")
    daily_load.daily_slice_backfill(spark, empty_dir, dt.date(2026, 1, 2), dt.date(2026, 1, 2), out)
    left = daily_load.read_slice_table(spark, out)
    assert left.where(F.col("event_date") == dt.date(2026, 1, 2)).count() == 0
    assert left.where(F.col("event_date") == dt.date(2026, 1, 1)).count() > 0


def test_message_graph_small(spark):
    # Made-up messages: 1<->2 answered, 1->3 not, 3->3 to oneself, 4->None without receiver.
    msgs = [(1, 2, DAY, DAY), (1, 2, DAY, DAY), (2, 1, DAY, DAY), (1, 3, DAY, DAY),
            (3, 3, DAY, DAY), (4, None, DAY, DAY)]
    df = spark.createDataFrame(msgs, schemas.MESSAGE_ACTIONS)
    r = activity.message_graph_daily(df).first()
    assert (r.directed_pairs, r.reciprocated_pairs) == (3, 2)
    assert r.reciprocated_share == pytest.approx(2 / 3)


def test_slice_history_keeps_what_each_run_knew(spark, sf001, scratch):
    whole, stepwise = f"{scratch}/history_whole", f"{scratch}/history_stepwise"
    history = daily_load.slice_load_history(spark, sf001, output_dir=whole).persist()
    keys = ["run_date", "event_date", "dimension", "dimension_value"]
    assert history.count() == history.select(keys).distinct().count() > 0
    # The last run of every date knows all its rows.
    last = history.groupBy("event_date").agg(F.max("run_date").alias("last_run"))
    dated = history.join(last, "event_date").persist()
    final = dated.where("run_date = last_run").select(*slices.SLICE_COLUMNS)
    assert_same(final, sf001, daily_load.DAILY_SLICE_BACKFILL_SQL)
    # An earlier run knows those that had arrived before it.
    run = dated.where("run_date < last_run AND event_date > '2026-01-01'").first()
    feed, messages = (log.where((F.col("inserted_at") < F.lit(dates.utc_midnight(run.run_date))) & dates.on_day("time", run.event_date))
                      for log in (tables.scan_feed(spark, sf001), tables.scan_messages(spark, sf001)))
    known = history.where((F.col("run_date") == F.lit(run.run_date)) & (F.col("event_date") == F.lit(run.event_date))).drop("run_date")
    expected = slices.daily_slices(feed, messages)
    assert known.count() > 0 and known.exceptAll(expected).count() == expected.exceptAll(known).count() == 0
    # Run after run gives the same table, and a repeated run adds nothing.
    for until in (dt.date(2026, 1, 10), dt.date(2026, 1, 10), None):
        again = daily_load.slice_load_history(spark, sf001, until, stepwise)
    assert again.exceptAll(history).count() == history.exceptAll(again).count() == 0
    history.unpersist()


def test_slice_history_reads_the_logs_once_however_late_rows_are(spark, tmp_path, monkeypatch):
    at = lambda days: DAY + dt.timedelta(days=days)
    # Late rows give user 1 another first feed row, and user 2 a first one at all; user 4 only gets messages.
    feed = [(user, 1, action, DAY, gender, age, "c", "t", os, "ads", 1, at(late))
            for user, action, gender, age, os, late in [
                (1, "view", 1, 30, "iOS", 0), (1, "like", 0, 30, "iOS", 2), (1, None, 0, None, None, 9),
                (2, "view", None, 20, "Android", 4), (3, "view", 2, 0, None, 1), (3, "view", 2, 0, None, 4)]]
    messages = [(1, 2, DAY, at(0)), (1, 2, DAY, at(3)), (2, 4, DAY, at(1)), (2, None, DAY, at(2)), (4, 4, DAY, at(6)), (3, 1, DAY, at(9))]
    feed = spark.createDataFrame(feed, schemas.FEED_ACTIONS)
    messages = spark.createDataFrame(messages, schemas.MESSAGE_ACTIONS)
    feed.write.parquet(f"{tmp_path}/feed_actions.parquet")
    messages.write.parquet(f"{tmp_path}/message_actions.parquet")
    made, plain = [], slices.daily_slices
    monkeypatch.setattr(slices, "daily_slices", lambda *args, **more: made.append(1) or plain(*args, **more))
    history = daily_load.slice_load_history(spark, str(tmp_path), output_dir=f"{tmp_path}/history").collect()
    assert len(made) == 1
    for late in (2, 4, 9):
        known = [log.where(F.col("inserted_at") <= F.lit(at(late))) for log in (feed, messages)]
        run = at(late + 1).date()
        assert sorted(tuple(r)[1:] for r in history if r.run_date == run) == sorted(map(tuple, plain(*known).collect()))
    assert len({r.run_date for r in history}) == 7
