"""Column expressions for the feed measures and their labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def views(action: Column | str = "action") -> Column:
    """Count of rows whose action is exactly ``view`` (case and spaces count)."""
    return F.count_if(_col(action) == "view")


def likes(action: Column | str = "action") -> Column:
    """Count of rows whose action is exactly ``like``."""
    return F.count_if(_col(action) == "like")


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def round2(x: Column | str) -> Column:
    """Round to 2 decimals, ties to even on the binary value (0.575 gives 0.57)."""
    return F.rint(_col(x) * 100) / 100


def gender_label(gender: Column | str = "gender") -> Column:
    """0 is ``Man``, 1 is ``Woman``, anything else (2, NULL) is ``Unknown``."""
    g = _col(gender)
    return F.when(g == 0, "Man").when(g == 1, "Woman").otherwise("Unknown")


def text_label(value: Column | str) -> Column:
    """A value as text, NULL becoming ``Unknown``; numbers read as plain decimals."""
    return F.coalesce(_col(value).cast("string"), F.lit("Unknown"))


def zero_if_null(value: Column | str) -> Column:
    """Missing measures count as 0."""
    return F.coalesce(_col(value), F.lit(0).cast("long"))
