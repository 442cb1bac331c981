"""Which posts make up the difference in CTR between two experiment groups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions import dates, measures
from feedlens.operators.experiments import CONTROL, DEFAULT_WINDOW, TREATMENT


def post_contributions(feed: DataFrame, first: dt.date = DEFAULT_WINDOW[0], last: dt.date = DEFAULT_WINDOW[1],
                       a: int = CONTROL, b: int = TREATMENT) -> DataFrame:
    """Each post's part in the pooled CTR of group ``b`` minus that of ``a``.

    ``mix_effect`` is what the post adds by being shown more or less often, ``rate_effect`` by being liked more
    or less when shown.  A post without views in one of the groups counts under ``mix_effect`` alone.  All effects
    together sum to the difference.  Both are NULL if a group has no views at all.
    """
    rows = feed.where(dates.between_dates("time", first, last) & F.col("exp_group").isin(a, b)
                      & F.col("action").isin("view", "like"))
    posts = rows.groupBy("post_id").agg(*[
        F.count_if((F.col("exp_group") == group) & (F.col("action") == action)).alias(f"{action}s_{name}")
        for name, group in (("a", a), ("b", b)) for action in ("view", "like")])
    totals = posts.select(F.struct(F.sum("views_a").alias("a"), F.sum("views_b").alias("b"))).scalar()
    share_a, share_b = measures.ratio("views_a", totals["a"]), measures.ratio("views_b", totals["b"])
    rate_a, rate_b = measures.ratio("likes_a", "views_a"), measures.ratio("likes_b", "views_b")
    in_both = (F.col("views_a") > 0) & (F.col("views_b") > 0)
    shown = F.when(in_both, (share_b - share_a) * (rate_a + rate_b) / 2).otherwise(
        measures.ratio("likes_b", totals["b"]) - measures.ratio("likes_a", totals["a"]))
    liked = F.when(in_both, (rate_b - rate_a) * (share_a + share_b) / 2).when(
        (totals["a"] > 0) & (totals["b"] > 0), F.lit(0.0))
    return posts.select("post_id", "views_a", "likes_a", "views_b", "likes_b", shown.alias("mix_effect"), liked.alias("rate_effect"))


# Expected-result SQL (DuckDB dialect) at the default window and groups.

POST_CONTRIBUTIONS_SQL = """
WITH p AS (SELECT post_id, COUNT(*) FILTER (WHERE exp_group = 1 AND action = 'view') AS views_a,
                  COUNT(*) FILTER (WHERE exp_group = 1 AND action = 'like') AS likes_a,
                  COUNT(*) FILTER (WHERE exp_group = 2 AND action = 'view') AS views_b,
                  COUNT(*) FILTER (WHERE exp_group = 2 AND action = 'like') AS likes_b
           FROM feed_actions
           WHERE CAST(timezone('UTC', time) AS DATE) BETWEEN DATE '2026-01-02' AND DATE '2026-01-08'
             AND exp_group IN (1, 2) AND action IN ('view', 'like') GROUP BY 1),
t AS (SELECT CAST(NULLIF(SUM(views_a), 0) AS DOUBLE) AS va, CAST(NULLIF(SUM(views_b), 0) AS DOUBLE) AS vb FROM p)
SELECT p.*,
       CASE WHEN views_a > 0 AND views_b > 0 THEN (views_b / vb - views_a / va) * (likes_a / views_a + likes_b / views_b) / 2
            ELSE likes_b / vb - likes_a / va END AS mix_effect,
       CASE WHEN va IS NULL OR vb IS NULL THEN NULL WHEN views_a > 0 AND views_b > 0
            THEN (likes_b / views_b - likes_a / views_a) * (views_a / va + views_b / vb) / 2 ELSE 0.0 END AS rate_effect
FROM p, t
"""
