"""Comparison of Spark results with DuckDB expected-result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLE_NAMES = ["feed_actions", "message_actions", "feed_dump_lines", "campaigns", "experiments"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    try:
        if pd.isna(value):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def rows_of(pdf: pd.DataFrame, columns: list[str], date_columns: set[str] = frozenset()) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        row = []
        for name, v in zip(columns, rec):
            v = _norm(v)
            row.append(v[:10] if name in date_columns and isinstance(v, str) else v)
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same(spark_df, data_dir: str, sql: str, tol: float = 1e-6) -> None:
    """The Spark frame and the SQL give the same multiset of rows."""
    got_pdf = spark_df.toPandas()
    columns = list(got_pdf.columns)
    want_pdf = duckdb_frame(data_dir, sql)
    assert list(want_pdf.columns) == columns, (list(want_pdf.columns), columns)
    date_columns = {f.name for f in spark_df.schema.fields if f.dataType.typeName() == "date"}
    got = rows_of(got_pdf, columns, date_columns)
    want = rows_of(want_pdf, columns, date_columns)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= tol * max(1.0, abs(b)), (g, w)
            else:
                assert a == b, (g, w)
