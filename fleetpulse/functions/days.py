"""Column helpers for calendar-day arithmetic, labels and bands.

All of them are built from Spark's own expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DateLike = dt.date | str


def as_date(value: DateLike) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def hour_diff_days(start: Column | str, end: Column | str) -> Column:
    """Whole hours from ``start`` to ``end`` divided by 24, truncated toward zero."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    hours = F.timestamp_diff("HOUR", s.cast("timestamp_ntz"), e.cast("timestamp_ntz"))
    return _trunc_div(hours.cast("bigint"), 24)


def _trunc_div(value: Column, divisor: int) -> Column:
    # Integer division truncated toward zero, NULL in, NULL out.
    return F.when(value.isNull(), F.lit(None).cast("bigint")).otherwise(
        F.signum(value).cast("bigint") * F.floor(F.abs(value) / F.lit(divisor)).cast("bigint")
    )


def shift_days(col: Column | str, n: int) -> Column:
    """The calendar date ``n`` days before ``col`` (a date or a timestamp)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_sub(c.cast("date"), n)


def export_day(col: Column | str = "export_date") -> Column:
    """The day an inventory export describes: its calendar date minus one day."""
    return shift_days(col, 1)


def month_label(col: Column | str) -> Column:
    """Upper-case month, two-digit year and two-digit day, as in ``OCT-20-08``."""
    return F.upper(F.date_format(col, "MMM-yy-dd"))


def iso_date(col: Column | str) -> Column:
    """The date as text, as in ``2020-10-08``."""
    return F.date_format(col, "yyyy-MM-dd")


def month_start(col: Column | str) -> Column:
    return F.trunc(F.col(col) if isinstance(col, str) else col, "month")


def week_start(col: Column | str) -> Column:
    """The Monday on or before the date."""
    return F.date_trunc("week", F.col(col) if isinstance(col, str) else col).cast("date")


def rank_band(ranking: Column | str, split: int = 5, null_label: str | None = None) -> Column:
    """``1-5`` when ``ranking < split``, else ``6-10``; NULL rank gives ``null_label``.

    With the default ``split=5`` rank 5 falls in ``6-10`` (the published banding).
    """
    r = F.col(ranking) if isinstance(ranking, str) else ranking
    band = F.when(r < split, F.lit("1-5")).otherwise(F.lit("6-10"))
    if null_label is None:
        return band
    return F.when(r.isNull(), F.lit(null_label)).otherwise(band)


def age_bucket(age_days: Column | str) -> Column:
    """Backlog age buckets: 1, 2-3, 4-7, 8-14, 15-30 and 31+ days."""
    a = F.col(age_days) if isinstance(age_days, str) else age_days
    return (
        F.when(a <= 1, "1")
        .when(a <= 3, "2-3")
        .when(a <= 7, "4-7")
        .when(a <= 14, "8-14")
        .when(a <= 30, "15-30")
        .otherwise("31+")
    )
