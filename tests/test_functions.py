"""Column helpers: UTC dates, filters, labels and rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from feedlens.functions import dates, measures

UTC = dt.timezone.utc


def test_dates_and_filters(spark):
    times = [dt.datetime(2026, 1, 4, 23, 59, 59, 999999, tzinfo=UTC),
             dt.datetime(2026, 1, 5, 0, 0, 0, tzinfo=UTC),
             dt.datetime(1970, 1, 1, 0, 0, 0, tzinfo=UTC),
             dt.datetime(1969, 12, 31, 23, 0, 0, tzinfo=UTC)]
    df = spark.createDataFrame([(t,) for t in times], "time timestamp")
    rows = df.select(dates.utc_date("time").alias("d"), dates.utc_week("time").alias("w"),
                     dates.on_day("time", "2026-01-05").alias("on"),
                     dates.before_date("time", dt.date(2026, 1, 5)).alias("before"),
                     dates.since_launch("time").alias("launched")).collect()
    assert [r.d for r in rows] == [dt.date(2026, 1, 4), dt.date(2026, 1, 5),
                                   dt.date(1970, 1, 1), dt.date(1969, 12, 31)]
    # 2026-01-05 is a Monday; 2026-01-04 belongs to the week before.
    assert [r.w for r in rows][:2] == [dt.date(2025, 12, 29), dt.date(2026, 1, 5)]
    assert [r.on for r in rows] == [False, True, False, False]
    assert [r.before for r in rows] == [True, False, True, True]
    assert [r.launched for r in rows] == [True, True, False, False]


def test_spine_and_flag(spark):
    one = spark.range(1)
    days = one.select(F.explode(dates.date_spine(F.lit(dt.date(2026, 1, 14)),
                                                 F.lit(dt.date(2026, 1, 23)))).alias("d"))
    flags = {r.d: r.f for r in days.select("d", dates.flag_period("d", "2026-01-15",
                                                                  "2026-01-22").alias("f")).collect()}
    assert len(flags) == 10 and sum(flags.values()) == 8
    assert flags[dt.date(2026, 1, 14)] == 0 and flags[dt.date(2026, 1, 22)] == 1
    empty = one.select(F.size(dates.date_spine(F.lit(dt.date(2026, 1, 2)),
                                               F.lit(dt.date(2026, 1, 1)))).alias("n")).first().n
    assert empty == 0


def test_labels_and_ratio(spark):
    df = spark.createDataFrame([(0, "iOS", 25, 1, 4), (1, None, None, 0, 0), (2, "android", 0, 3, 2),
                                (None, " Android", 7, 1, 3)],
                               "gender int, os string, age int, likes long, views long")
    rows = df.select(measures.gender_label("gender").alias("g"), measures.text_label("os").alias("o"),
                     measures.text_label("age").alias("a"),
                     measures.ratio("likes", "views").alias("r")).collect()
    assert [r.g for r in rows] == ["Man", "Woman", "Unknown", "Unknown"]
    assert [r.o for r in rows] == ["iOS", "Unknown", "android", " Android"]
    assert [r.a for r in rows] == ["25", "Unknown", "0", "7"]
    assert [r.r for r in rows] == [0.25, None, 1.5, 1 / 3]
