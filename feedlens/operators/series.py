"""Daily action series and backtest splits, built on Spark.

The raw log is aggregated per (series keys, date) on the cluster; series are
then zero-filled over the full date range.  A series has one row per day, so
every later per-series step works on a bounded number of rows however large the
log is.  Backtest splits are computed per row from its position in its series
(each day explodes into the splits it trains or tests in), so no split table
is joined to the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions import dates

SERIES_START = dt.date(2025, 12, 1)
SERIES_CUTOFF = dt.date(2026, 3, 1)
FLAG_PERIOD = (dt.date(2026, 1, 15), dt.date(2026, 1, 22))
HORIZON = 30


def daily_series(feed: DataFrame, by: list[str] | tuple = (), start: dt.date = SERIES_START,
                 cutoff: dt.date = SERIES_CUTOFF,
                 flag: tuple[dt.date, dt.date] = FLAG_PERIOD) -> DataFrame:
    """Count of feed rows with a non-NULL action per series and date in
    ``[start, cutoff)``, zero-filled; ``unusual_day`` flags the campaign period.

    A series (a combination of ``by`` values, NULL being a value) exists if it has a
    row in the range.  Returns ``*by, day, actions, unusual_day``.
    """
    by = list(by)
    last = dates.as_date(cutoff) - dt.timedelta(days=1)
    rows = feed.where(dates.between_dates("time", start, last) & F.col("action").isNotNull())
    counts = rows.groupBy(*by, dates.utc_date("time").alias("day")).agg(
        F.count("*").alias("actions"))
    spine = dates.date_spine(F.lit(dates.as_date(start)), F.lit(last))
    if by:
        keys = counts.select(*by).distinct()
    else:
        keys = feed.sparkSession.range(1).select()
    grid = keys.select(*by, F.explode(spine).alias("day"))
    g, c = grid.alias("g"), counts.alias("c")
    cond = [F.col(f"g.{k}").eqNullSafe(F.col(f"c.{k}")) for k in [*by, "day"]]
    return (g.join(c, cond, "left")
            .select(*[F.col(f"g.{k}") for k in by], F.col("g.day").alias("day"),
                    F.coalesce(F.col("c.actions"), F.lit(0)).cast("long").alias("actions"),
                    dates.flag_period(F.col("g.day"), *flag).alias("unusual_day")))


def latest_days(series: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` latest dates of a single series with their counts, in date order."""
    return (series.orderBy(F.col("day").desc()).limit(n)
            .select("day", "actions").orderBy("day"))


def future_frame(series: DataFrame, by: list[str] | tuple = (), periods: int = HORIZON,
                 fill: dict[str, int] | None = None) -> DataFrame:
    """The ``periods`` dates after each series' last date, regressors set from
    ``fill`` (default ``unusual_day = 0``)."""
    fill = fill if fill is not None else {"unusual_day": 0}
    by = list(by)
    ends = series.groupBy(*by).agg(F.max("day").alias("_last"))
    days = ends.select(*by, F.explode(dates.date_spine(
        F.date_add("_last", 1), F.date_add("_last", periods))).alias("day"))
    return days.select(*by, "day", *[F.lit(v).cast("int").alias(k) for k, v in fill.items()])


def _ceil_div(a: Column, b: int) -> Column:
    return F.ceil(a / F.lit(b)).cast("int")


def _floor_div(a: Column, b: int) -> Column:
    return F.floor(a / F.lit(b)).cast("int")


def _clamped(lo: Column, hi: Column, last: Column) -> Column:
    lo2, hi2 = F.greatest(lo, F.lit(0)), F.least(hi, last)
    return F.when(lo2 <= hi2, F.sequence(lo2, hi2)).otherwise(F.array().cast("array<int>"))


def backtest_splits(series: DataFrame, by: list[str] | tuple = (), initial: int = 14,
                    step: int = 1, horizon: int = HORIZON, rolling: bool = False) -> DataFrame:
    """Label every series row with the splits it trains or tests in.

    With N rows in date order there are ``S = floor((N - initial - horizon) / step) + 1``
    splits (none if negative).  Split ``s`` trains on rows up to ``initial + s*step``
    (from row 1 when expanding, from row ``s*step + 1`` when rolling) and tests
    the next ``horizon`` rows.  Returns the series columns plus ``split``, ``role``
    (``train`` or ``test``) and ``row`` (1-based position).
    """
    by = list(by)
    per_series = Window.partitionBy(*by) if by else Window.partitionBy()
    numbered = (series
                .withColumn("row", F.row_number().over(per_series.orderBy("day")))
                .withColumn("_n", F.count("*").over(per_series)))
    last_split = _floor_div(F.col("_n") - initial - horizon, step)  # S - 1
    i = F.col("row")
    train_lo = _ceil_div(i - initial, step)
    train_hi = _floor_div(i - 1, step) if rolling else last_split
    test_lo = _ceil_div(i - initial - horizon, step)
    test_hi = _floor_div(i - 1 - initial, step)
    train = numbered.select("*", F.lit("train").alias("role"),
                            F.explode(_clamped(train_lo, train_hi, last_split)).alias("split"))
    test = numbered.select("*", F.lit("test").alias("role"),
                           F.explode(_clamped(test_lo, test_hi, last_split)).alias("split"))
    return train.unionByName(test).drop("_n")


def split_days(series: DataFrame, initial: int, step: int, horizon: int,
               rolling: bool) -> DataFrame:
    """``split, day, role`` of every split of a single series, in split and day order."""
    return (backtest_splits(series, [], initial, step, horizon, rolling)
            .select("split", "day", "role").orderBy("split", "day"))


# Expected-result SQL (DuckDB dialect) over views named after the tables.

DAILY_ACTION_SERIES_SQL = """
WITH spine AS (SELECT CAST(unnest(generate_series(DATE '2025-12-01', DATE '2026-02-28',
                                                   INTERVAL 1 DAY)) AS DATE) AS day),
c AS (SELECT CAST(timezone('UTC', time) AS DATE) AS day, COUNT(*) AS actions
      FROM feed_actions WHERE action IS NOT NULL GROUP BY 1)
SELECT s.day, COALESCE(c.actions, 0) AS actions,
       CAST(CASE WHEN s.day BETWEEN DATE '2026-01-15' AND DATE '2026-01-22' THEN 1 ELSE 0 END
            AS INTEGER) AS unusual_day
FROM spine s LEFT JOIN c USING (day)
"""

SEGMENT_DAILY_SERIES_SQL = """
WITH spine AS (SELECT CAST(unnest(generate_series(DATE '2025-12-01', DATE '2026-02-28',
                                                   INTERVAL 1 DAY)) AS DATE) AS day),
r AS (SELECT os, source, CAST(timezone('UTC', time) AS DATE) AS day FROM feed_actions
      WHERE action IS NOT NULL
        AND CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2026-02-28'),
k AS (SELECT DISTINCT os, source FROM r),
c AS (SELECT os, source, day, COUNT(*) AS actions FROM r GROUP BY ALL)
SELECT k.os, k.source, s.day, COALESCE(c.actions, 0) AS actions,
       CAST(CASE WHEN s.day BETWEEN DATE '2026-01-15' AND DATE '2026-01-22' THEN 1 ELSE 0 END
            AS INTEGER) AS unusual_day
FROM k CROSS JOIN spine s LEFT JOIN c
  ON k.os IS NOT DISTINCT FROM c.os AND k.source IS NOT DISTINCT FROM c.source AND s.day = c.day
"""

LATEST_DAYS_SQL = f"""
SELECT day, actions FROM ({DAILY_ACTION_SERIES_SQL}) ORDER BY day DESC LIMIT 10
"""

FUTURE_DATES_FRAME_SQL = """
SELECT CAST(unnest(generate_series(DATE '2026-03-01', DATE '2026-03-30', INTERVAL 1 DAY)) AS DATE)
         AS day, CAST(0 AS INTEGER) AS unusual_day
"""


def _splits_sql(initial: int, step: int, horizon: int, rolling: bool) -> str:
    train_lo = f"s * {step} + 1" if rolling else "1"
    return f"""
WITH y AS (SELECT day, row_number() OVER (ORDER BY day) AS rn, COUNT(*) OVER () AS n
           FROM ({DAILY_ACTION_SERIES_SQL})),
sp AS (SELECT unnest(range(0, CAST(GREATEST(FLOOR(((SELECT MAX(n) FROM y) - {initial} - {horizon})
                                               / {step}) + 1, 0) AS BIGINT))) AS s)
SELECT CAST(sp.s AS INTEGER) AS split, y.day,
       CASE WHEN y.rn <= {initial} + sp.s * {step} THEN 'train' ELSE 'test' END AS role
FROM sp, y
WHERE y.rn >= {train_lo} AND y.rn <= {initial} + sp.s * {step} + {horizon}
"""


BACKTEST_SPLITS_EXPANDING_SQL = _splits_sql(14, 1, 30, rolling=False)
BACKTEST_SPLITS_ROLLING_SQL = _splits_sql(7, 7, 30, rolling=True)
