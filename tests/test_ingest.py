"""Validated reads, feed export parsing and incremental landing."""

from __future__ import annotations

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from feedlens import schemas
from feedlens.sources import dumps, landing, tables, validate
from oracle import assert_same


@pytest.mark.parametrize("job, sql", [
    (validate.feed_log_read_validated, validate.FEED_LOG_READ_VALIDATED_SQL),
    (validate.message_log_read_validated, validate.MESSAGE_LOG_READ_VALIDATED_SQL),
])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_validated_matches_sql(spark, data_root, scratch, job, sql, which):
    data_dir = f"{data_root}/{which}"
    out = f"{scratch}/validated_{job.__name__}_{which}"
    got = job(spark, data_dir, out)
    assert_same(got, data_dir, sql)
    clean = spark.read.parquet(f"{out}/status=clean")
    quarantined = spark.read.parquet(f"{out}/status=quarantine")
    assert clean.count() + quarantined.count() == got.count()
    assert clean.where(F.col("reason").isNotNull()).count() == 0
    assert quarantined.where(F.col("reason").isNull()).count() == 0
    assert "event_date" in clean.columns


def test_type_change_fails(spark, scratch):
    bad_dir = f"{scratch}/retyped"
    spark.createDataFrame([(1, "x", dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1))],
                          "user_id long, receiver_id string, time timestamp, inserted_at timestamp"
                          ).write.parquet(f"{bad_dir}/message_actions.parquet")
    with pytest.raises(tables.SchemaMismatchError):
        validate.message_log_read_validated(spark, bad_dir, f"{scratch}/retyped_out")


_INT = re.compile(r"^-?[0-9]+$")
_TIME = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$")
_RANGES = {"bigint": 2 ** 63, "int": 2 ** 31}


def _parse_python(rows):
    """An independent line-by-line parser of the export format, for comparison."""
    headers = {}
    for r in rows:
        if r.line_no == 1:
            text = r.line[:-1] if r.line.endswith("\r") else r.line
            headers[r.dump_id] = text.lstrip("\ufeff").split("\t") if text.startswith("\ufeff") \
                else text.split("\t")
    out = {}
    for r in rows:
        if r.line_no == 1 or r.dump_id not in headers:
            continue
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        names, fields = headers[r.dump_id], text.split("\t")
        raw = {c: (fields[names.index(c)] if c in names and len(fields) > names.index(c) else None)
               for c, _ in dumps.DUMP_COLUMNS}
        raw = {c: (None if v == "\\N" else v) for c, v in raw.items()}
        reason = None
        typed = {}
        if len(fields) != len(names):
            reason = "field_count"
        else:
            for c, kind in dumps.DUMP_COLUMNS:
                v = raw[c]
                if kind in _RANGES and v is not None:
                    ok = _INT.match(v) and -_RANGES[kind] <= int(v) < _RANGES[kind]
                    if not ok:
                        reason = reason or "bad_integer"
                    typed[c] = int(v) if ok else None
                elif kind == "timestamp" and v is not None:
                    try:
                        typed[c] = dt.datetime.strptime(v, "%Y-%m-%d %H:%M:%S") if _TIME.match(v) else None
                    except ValueError:
                        typed[c] = None
                else:
                    typed[c] = v
            if reason is None and raw["time"] is not None and typed["time"] is None:
                reason = "bad_time"
            if reason is None and (typed["user_id"] is None or typed["post_id"] is None
                                   or typed["time"] is None):
                reason = "missing_key"
        out[(r.dump_id, r.line_no)] = (reason, None if reason else typed)
    return out


def test_dump_ingest_matches_python_parser(spark, odd_dir, scratch):
    out = f"{scratch}/dumps_odd"
    got = dumps.feed_dump_ingest(spark, odd_dir, out).collect()
    want = _parse_python(spark.read.parquet(f"{odd_dir}/feed_dump_lines.parquet").collect())
    assert len(got) == len(want)
    assert {r.reason for r in got} >= {None, "field_count", "bad_integer", "bad_time"}
    for r in got:
        reason, typed = want[(r.dump_id, r.line_no)]
        assert r.reason == reason, (r, reason)
        if typed:
            for c, _ in dumps.DUMP_COLUMNS:
                value = r[c].replace(tzinfo=None) if c == "time" else r[c]
                assert value == typed[c], (c, r)
    again = dumps.feed_dump_ingest(spark, odd_dir, out).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, got), key=str)


def test_dump_ingest_resumes_by_export(spark, odd_dir, scratch):
    lines = tables.scan_dump_lines(spark, odd_dir)
    first_ids = [r.dump_id for r in lines.select("dump_id").distinct().orderBy("dump_id").limit(3).collect()]
    out = f"{scratch}/dumps_resume"
    dumps.ingest_dumps(spark, lines.where(F.col("dump_id").isin(first_ids)), out)
    full = dumps.ingest_dumps(spark, lines, out).collect()
    direct = dumps.feed_dump_ingest(spark, odd_dir, f"{scratch}/dumps_direct").collect()
    assert sorted(map(tuple, full), key=str) == sorted(map(tuple, direct), key=str)


def test_landing_is_exactly_once(spark, odd_dir, scratch, monkeypatch):
    feed = tables.scan_feed(spark, odd_dir)
    cut = feed.select(F.percentile_approx(F.unix_micros("inserted_at"), 0.5)).first()[0]
    first_part = feed.where(F.unix_micros("inserted_at") <= cut)
    out = f"{scratch}/landing"
    landing.land_new_rows(spark, first_part, out)

    def stop(*args):
        raise RuntimeError("stopped before the mark was stored")

    monkeypatch.setattr(landing, "store_mark", stop)
    with pytest.raises(RuntimeError):
        landing.land_new_rows(spark, feed, out)
    monkeypatch.undo()
    landing.land_new_rows(spark, feed, out)
    assert landing.land_new_rows(spark, feed, out) == 0
    table = landing.landed_table(spark, out)
    cols = [f.name for f in schemas.FEED_ACTIONS.fields]
    assert table.select(*cols).exceptAll(feed).count() == 0
    assert feed.exceptAll(table.select(*cols)).count() == 0
    assert table.where(F.col("event_date") != F.to_date("time")).count() == 0


def test_read_tsv(spark, scratch):
    path = f"{scratch}/tsv_export"
    rows = ["user_id\treceiver_id\ttime\tinserted_at",
            "1\t2\t2026-01-05 10:00:00\t2026-01-05 10:00:05",
            "3\t\\N\t2026-01-06 11:00:00\t2026-01-06 11:00:01"]
    spark.createDataFrame([(r,) for r in rows], "value string").coalesce(1).write.text(path)
    got = tables.read_tsv(spark, path, schemas.MESSAGE_ACTIONS).orderBy("user_id").collect()
    assert [(r.user_id, r.receiver_id) for r in got] == [(1, 2), (3, None)]
    assert got[0].time == dt.datetime(2026, 1, 5, 10, 0, 0)
    bad = f"{scratch}/tsv_bad"
    spark.createDataFrame([(rows[0],), ("x\t2\t2026-01-05 10:00:00\t2026-01-05 10:00:05",)],
                          "value string").coalesce(1).write.text(bad)
    with pytest.raises(Exception):
        tables.read_tsv(spark, bad, schemas.MESSAGE_ACTIONS).collect()


def test_export_waits_for_its_header(spark, odd_dir, scratch):
    lines = tables.scan_dump_lines(spark, odd_dir)
    late = lines.where("line_no = 1").agg(F.min("dump_id")).first()[0]
    out = f"{scratch}/dumps_late_header"
    early = dumps.ingest_dumps(spark, lines.where((F.col("dump_id") != late) | (F.col("line_no") > 1)), out)
    assert early.where(F.col("dump_id") == late).count() == 0 < early.count()
    assert dumps.ingest_dumps(spark, lines, out).where(F.col("dump_id") == late).count() > 0


def test_run_query_binds_parameters(spark, odd_dir):
    feed = tables.scan_feed(spark, odd_dir)
    sql = ("SELECT count(*) AS n FROM feed WHERE exp_group = :g "
           "AND time >= :since")
    got = tables.run_query(spark, sql, {"feed": feed}, g=1,
                           since=dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)).first().n
    want = feed.where((F.col("exp_group") == 1)
                      & (F.col("time") >= F.lit(dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)))).count()
    assert got == want > 0


def test_run_query_leaves_the_views_of_the_session_alone(spark):
    spark.range(3).createOrReplaceTempView("mine")
    assert tables.run_query(spark, "SELECT count(*) AS n FROM mine, other", {"mine": spark.range(5), "other": spark.range(1)}).first().n == 5
    assert spark.table("mine").count() == 3 and not spark.catalog.tableExists("other")
    with pytest.raises(Exception):
        tables.run_query(spark, "SELECT nothing FROM mine", {"mine": spark.range(5)})
    assert spark.table("mine").count() == 3
    spark.catalog.dropTempView("mine")
