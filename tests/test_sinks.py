"""Partition-replacing writes: only a load's dates change, stale dates empty."""

from __future__ import annotations

import datetime as dt

import pytest

from feedlens.sources import sinks

D1, D2, D3 = dt.date(2026, 1, 1), dt.date(2026, 1, 2), dt.date(2026, 1, 3)


def _frame(spark, rows):
    return spark.createDataFrame(rows, "event_date date, k string, n long")


def _table(spark, location):
    return sorted((r.event_date, r.k, r.n) for r in
                  spark.read.schema("k string, n long, event_date date").parquet(location).collect())


@pytest.mark.parametrize("compact", [False, True])
def test_replace_partitions(spark, scratch, compact):
    loc = f"{scratch}/sink_{int(compact)}"
    sinks.replace_partitions(_frame(spark, [(D1, "a", 1), (D2, "b", 2), (D3, "c", 3)]), loc,
                             "event_date", [D1, D2, D3], compact)
    # Reload D1 and D2: D1 changes, D2 has no rows any more, D3 is out of scope.
    sinks.replace_partitions(_frame(spark, [(D1, "a", 10)]), loc, "event_date", [D1, D2],
                             compact)
    assert _table(spark, loc) == [(D1, "a", 10), (D3, "c", 3)]
    # The same load again changes nothing.
    sinks.replace_partitions(_frame(spark, [(D1, "a", 10)]), loc, "event_date", [D1, D2],
                             compact)
    assert _table(spark, loc) == [(D1, "a", 10), (D3, "c", 3)]
