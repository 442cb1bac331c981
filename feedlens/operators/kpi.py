"""Daily feed KPIs: active users, views, likes and click-through rate.

DAU is an exact distinct count of users with any feed row on a date (Spark plans
it as a two-level aggregate keyed first by (date, user), so the map side
collapses each user's rows before the shuffle).  Views and likes count rows whose
action is exactly ``view`` or ``like``; CTR is likes over views and NULL on a day
without views.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import dates, measures

DEFAULT_RUN_DATE = dt.date(2026, 3, 1)

#: Text of the daily report; ``{ctr}`` is the CTR rounded to 2 decimals or ``n/a``.
REPORT_TEMPLATE = ("Feed metrics for {date}: \nDAU: {dau} \nViews: {views} "
                   "\nLikes: {likes} \nCTR {ctr}")

KPI_COLUMNS = ["date", "dau", "views", "likes", "ctr"]


def _kpi_aggs():
    return [F.count_distinct("user_id").alias("dau"),
            measures.views().alias("views"),
            measures.likes().alias("likes")]


def _with_ctr(df: DataFrame) -> DataFrame:
    return df.withColumn("ctr", measures.ratio("likes", "views"))


def kpi_daily(feed: DataFrame, first: dt.date | None = None,
              last: dt.date | None = None) -> DataFrame:
    """KPIs per UTC event date present in ``feed`` (optionally within a range)."""
    rows = feed.where(dates.between_dates("time", first, last)) if (first or last) else feed
    daily = (rows.groupBy(dates.utc_date("time").alias("date"))
             .agg(*_kpi_aggs()))
    return _with_ctr(daily).select(*KPI_COLUMNS)


def kpi_daily_by_segment(feed: DataFrame) -> DataFrame:
    """KPIs per UTC event date, OS and acquisition source, as stored (null is a value)."""
    daily = (feed.groupBy(dates.utc_date("time").alias("date"), "os", "source")
             .agg(*_kpi_aggs()))
    return _with_ctr(daily).select("date", "os", "source", *KPI_COLUMNS[1:])


def kpi_for_day(feed: DataFrame, day: dt.date) -> DataFrame:
    """Exactly one KPI row for ``day``; a day without rows gives zeros and NULL CTR."""
    day = dates.as_date(day)
    one = feed.where(dates.on_day("time", day)).agg(*_kpi_aggs())
    return _with_ctr(one.withColumn("date", F.lit(day))).select(*KPI_COLUMNS)


def kpi_yesterday(feed: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE) -> DataFrame:
    """KPIs of the day before ``run_date``, always one row."""
    return kpi_for_day(feed, dates.as_date(run_date) - dt.timedelta(days=1))


def kpi_last_days(feed: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE,
                  days: int = 7) -> DataFrame:
    """KPIs for each date from ``run_date - days`` to ``run_date - 1`` that has rows,
    ordered by date.  Days without feed rows are absent."""
    run_date = dates.as_date(run_date)
    first = run_date - dt.timedelta(days=days)
    last = run_date - dt.timedelta(days=1)
    return kpi_daily(feed, first, last).orderBy("date")


def report_text(kpis: DataFrame, template: str = REPORT_TEMPLATE) -> DataFrame:
    """Adds ``ctr2`` (CTR to 2 decimals) and the report ``text`` to KPI rows.

    The rounded CTR is written as the shortest decimal that reads back to the same
    double (``0.5``, ``0.57``), ``n/a`` when there is no CTR.
    """
    ctr2 = measures.round2("ctr")
    pieces = {
        "date": F.date_format("date", "yyyy-MM-dd"),
        "dau": F.col("dau").cast("string"),
        "views": F.col("views").cast("string"),
        "likes": F.col("likes").cast("string"),
        "ctr": F.coalesce(ctr2.cast("string"), F.lit("n/a")),
    }
    # Split the template on its placeholders and concatenate literal and value parts.
    parts: list = []
    rest = template
    while "{" in rest:
        head, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        if head:
            parts.append(F.lit(head))
        parts.append(pieces[name])
    if rest:
        parts.append(F.lit(rest))
    return kpis.withColumn("ctr2", ctr2).withColumn("text", F.concat(*parts))


def kpi_report_text(feed: DataFrame, run_date: dt.date = DEFAULT_RUN_DATE,
                    template: str = REPORT_TEMPLATE) -> DataFrame:
    """The report message for yesterday's KPIs: ``report_date, ctr2, text``."""
    return (report_text(kpi_yesterday(feed, run_date), template)
            .select(F.col("date").alias("report_date"), "ctr2", "text"))


def kpi_trend_panels(kpis: DataFrame) -> DataFrame:
    """The four chart series of KPI rows in long form: ``date, metric, value``."""
    wide = kpis.select("date", *[F.col(m).cast("double").alias(m)
                                 for m in ("dau", "views", "likes", "ctr")])
    return wide.unpivot("date", ["dau", "views", "likes", "ctr"], "metric", "value")


def approx_dau_daily(feed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per event date: HyperLogLog++ estimate of DAU, exact views and likes.

    For logs too large for exact distinct counts: the sketch keeps a few KB per
    date instead of shuffling every (date, user) pair.  With ``relative_sd`` 0.01
    the estimate stays well within 5% of the exact count.
    """
    return (feed.groupBy(dates.utc_date("time").alias("date"))
            .agg(F.approx_count_distinct("user_id", relative_sd).alias("dau_approx"),
                 measures.views().alias("views"),
                 measures.likes().alias("likes")))


# Expected-result SQL (DuckDB dialect) of the KPI queries at their default parameters,
# over views named after the tables.  Tests compare the operators with these.

_UTC_DATE = "CAST(timezone('UTC', time) AS DATE)"

KPI_DAILY_ALL_DAYS_SQL = f"""
SELECT {_UTC_DATE} AS date,
       COUNT(DISTINCT user_id) AS dau,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions GROUP BY 1
"""

KPI_DAILY_BY_SEGMENT_SQL = f"""
SELECT {_UTC_DATE} AS date, os, source,
       COUNT(DISTINCT user_id) AS dau,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions GROUP BY 1, 2, 3
"""

STICKINESS_DAILY_SQL = f"""
WITH ud AS (SELECT DISTINCT user_id, {_UTC_DATE} AS d FROM feed_actions),
dd AS (SELECT DISTINCT d FROM ud)
SELECT dd.d AS date,
       COUNT(DISTINCT CASE WHEN ud.d = dd.d THEN ud.user_id END) AS dau,
       COUNT(DISTINCT CASE WHEN ud.d > dd.d - 7 THEN ud.user_id END) AS wau,
       COUNT(DISTINCT ud.user_id) AS mau,
       CAST(COUNT(DISTINCT CASE WHEN ud.d = dd.d THEN ud.user_id END) AS DOUBLE)
         / COUNT(DISTINCT ud.user_id) AS dau_mau
FROM dd JOIN ud ON ud.d BETWEEN dd.d - 29 AND dd.d GROUP BY dd.d
"""

KPI_YESTERDAY_SQL = f"""
SELECT DATE '2026-02-28' AS date,
       COUNT(DISTINCT user_id) AS dau,
       CAST(COUNT(*) FILTER (WHERE action = 'view') AS BIGINT) AS views,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS BIGINT) AS likes,
       CAST(COUNT(*) FILTER (WHERE action = 'like') AS DOUBLE)
         / NULLIF(COUNT(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions WHERE {_UTC_DATE} = DATE '2026-02-28'
"""

KPI_LAST_7_DAYS_SQL = f"""
SELECT * FROM ({KPI_DAILY_ALL_DAYS_SQL}) k
WHERE date BETWEEN DATE '2026-02-22' AND DATE '2026-02-28' ORDER BY date
"""

KPI_TREND_PANELS_SQL = f"""
SELECT date, metric, value FROM (
  SELECT date, 'dau' AS metric, CAST(dau AS DOUBLE) AS value FROM ({KPI_LAST_7_DAYS_SQL})
  UNION ALL SELECT date, 'views', CAST(views AS DOUBLE) FROM ({KPI_LAST_7_DAYS_SQL})
  UNION ALL SELECT date, 'likes', CAST(likes AS DOUBLE) FROM ({KPI_LAST_7_DAYS_SQL})
  UNION ALL SELECT date, 'ctr', ctr FROM ({KPI_LAST_7_DAYS_SQL}))
"""

KPI_REPORT_TEXT_SQL = f"""
SELECT date AS report_date, ctr2,
       'Feed metrics for ' || strftime(date, '%Y-%m-%d') || ': ' || chr(10)
       || 'DAU: ' || dau || ' ' || chr(10) || 'Views: ' || views || ' ' || chr(10)
       || 'Likes: ' || likes || ' ' || chr(10) || 'CTR '
       || COALESCE(CAST(ctr2 AS VARCHAR), 'n/a') AS text
FROM (SELECT *, round_even(ctr * 100, 0) / 100 AS ctr2 FROM ({KPI_YESTERDAY_SQL}))
"""
