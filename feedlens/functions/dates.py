"""Date helpers that do not depend on the session time zone.

Event times are instants; every report is by UTC calendar date.  Row filters are
written against the raw timestamp (``time >= <UTC midnight>``) so that Parquet
receives them as pushed-down range predicates; the UTC date itself is computed
from epoch microseconds, which is the same under any session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000

#: The app's launch date; earlier event dates (such as the unset clock
#: 1970-01-01) are not real activity.
LAUNCH_DATE = dt.date(2025, 12, 1)


def as_date(value: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``YYYY-MM-DD`` string."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_midnight(day: dt.date | str) -> dt.datetime:
    """The instant a UTC date starts."""
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp column."""
    col = F.col(ts) if isinstance(ts, str) else ts
    days = F.floor(F.unix_micros(col) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_week(ts: Column | str) -> Column:
    """Monday of the UTC week of a timestamp column."""
    return F.date_trunc("week", utc_date(ts)).cast("date")


def week_start(day: Column | str) -> Column:
    """Monday of the week of a date column."""
    col = F.col(day) if isinstance(day, str) else day
    return F.date_trunc("week", col).cast("date")


def between_dates(ts: Column | str, first: dt.date | str | None = None,
                  last: dt.date | str | None = None) -> Column:
    """Rows whose UTC date lies in ``[first, last]``; either end may be open."""
    col = F.col(ts) if isinstance(ts, str) else ts
    cond = F.lit(True)
    if first is not None:
        cond = cond & (col >= F.lit(utc_midnight(first)))
    if last is not None:
        cond = cond & (col < F.lit(utc_midnight(as_date(last) + dt.timedelta(days=1))))
    return cond


def on_day(ts: Column | str, day: dt.date | str) -> Column:
    """Rows whose UTC date is ``day``."""
    return between_dates(ts, day, day)


def before_date(ts: Column | str, cutoff: dt.date | str) -> Column:
    """Rows strictly before the UTC date ``cutoff``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return col < F.lit(utc_midnight(cutoff))


def since_launch(ts: Column | str) -> Column:
    """Rows dated on or after the launch date."""
    return between_dates(ts, LAUNCH_DATE, None)


def flag_period(day: Column | str, first: dt.date | str, last: dt.date | str) -> Column:
    """1 inside the inclusive period ``[first, last]``, else 0."""
    col = F.col(day) if isinstance(day, str) else day
    return F.when(col.between(F.lit(as_date(first)), F.lit(as_date(last))), 1).otherwise(0)


def date_spine(first: Column, last: Column, step_days: int = 1) -> Column:
    """Every date from ``first`` to ``last`` (every ``step_days``) as an array, for
    ``explode``; empty when ``last`` is before ``first``."""
    return F.when(first <= last,
                  F.sequence(first, last, F.expr(f"INTERVAL {step_days} DAY"))
                  ).otherwise(F.array().cast("array<date>"))
