"""Joins on keys that may be NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Join on ``keys`` with NULL as a value of its own; each key column appears once."""
    lt, rt = left.alias("_l"), right.alias("_r")
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys]
    rest = [c for c in right.columns if c not in keys]
    return lt.join(rt, cond, how).select("_l.*", *[F.col(f"_r.{c}") for c in rest])
