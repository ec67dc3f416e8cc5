"""Case lifecycle: first and last failing day of every outage.

A *case* is a maximal run of consecutive failing days of one asset. The feed has one
row per failing device and day, but a day can be delivered more than once, so an asset
may have several rows on a date. Flags follow the row order of an asset (date, then
load time, then the remaining columns): a row is ``new_case`` when its date is not the
earliest date of the feed (``d0``, whose start is unknown) and the previous row is not
the day before; it is ``closed_case`` when the next row is more than a day later, or
when there is no next row and the date is not the as-of day ``T`` (tomorrow is
unknown). Repeated asset-days therefore count as new cases; the published reports
have always counted them so, and the figures stay comparable over time.

Scale: exact copies are collapsed first with an aggregate that combines map-side, so a
hot group of copies never reaches one task whole. The per-asset window then runs over
distinct rows, whose number per asset is bounded by its days and re-deliveries. Each
distinct row becomes at most three *copy classes* (first copy, middle copies, last
copy) carrying a ``weight``; aggregates weight by it and only the row-level output
expands it back into rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, as_date, hour_diff_days

WEIGHT = "weight"
_COPIES = "_copies"
_PREV = "_prev_date"
_NEXT = "_next_date"
_EXPAND_CHUNK = 1024


def first_date_of(issues: DataFrame) -> Column:
    """The earliest date of ``issues``, as a scalar subquery."""
    return issues.agg(F.min("date")).scalar()


def _date_value(value: DateLike | Column | None, issues: DataFrame) -> Column:
    if value is None:
        return first_date_of(issues)
    if isinstance(value, Column):
        return value
    return F.lit(as_date(value))


def _row_order(columns: list[str], key: str) -> list[Column]:
    rest = [c for c in columns if c not in (key, "date", "loaded_at")]
    ordered = ["date"] + (["loaded_at"] if "loaded_at" in columns else []) + rest
    return [F.col(c).asc_nulls_last() for c in ordered]


def copy_classes(rows: DataFrame, key: str = "asset_id") -> DataFrame:
    """Distinct rows with the dates of their neighbours, split into copy classes.

    Output: the input columns, ``prev_date`` and ``next_date`` (dates of the rows just
    before and after in the asset's order, copies included) and ``weight``, the number
    of input rows the class stands for.
    """
    columns = rows.columns
    distinct = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias(_COPIES))
    w = Window.partitionBy(key).orderBy(*_row_order(columns, key))
    linked = distinct.select(
        *columns,
        F.col(_COPIES),
        F.lag("date").over(w).alias(_PREV),
        F.lead("date").over(w).alias(_NEXT),
    )
    m = F.col(_COPIES)
    d = F.col("date")

    def cls(prev: Column, nxt: Column, weight: Column) -> Column:
        return F.struct(
            prev.alias("prev_date"), nxt.alias("next_date"), weight.cast("bigint").alias(WEIGHT)
        )

    single = cls(F.col(_PREV), F.col(_NEXT), F.lit(1))
    first, last = cls(F.col(_PREV), d, F.lit(1)), cls(d, F.col(_NEXT), F.lit(1))
    # Plain cases rather than a filter over the array: Spark compiles them with the steps around them.
    classes = (
        F.when(m == 1, F.array(single))
        .when(m == 2, F.array(first, last))
        .otherwise(F.array(first, cls(d, d, m - 2), last))
    )
    return linked.select(*columns, F.inline(classes))


def censored_flags(d0: Column, as_of: dt.date) -> tuple[Column, Column]:
    """``new_case`` and ``closed_case`` from ``date``, ``prev_date`` and ``next_date``."""
    date, prev, nxt = F.col("date"), F.col("prev_date"), F.col("next_date")
    t = F.lit(as_of)
    new_case = (
        F.when(date.isNull() | (date == d0), 0)
        .when(prev.isNull() | (F.datediff(date, prev) != 1), 1)
        .otherwise(0)
    )
    closed_case = F.when(
        (nxt.isNull() & (date != t)) | (F.datediff(nxt, date) > 1), 1
    ).otherwise(0)
    return new_case.cast("int"), closed_case.cast("int")


def flag_classes(
    issues: DataFrame,
    as_of: DateLike,
    first_date: DateLike | Column | None = None,
    key: str = "asset_id",
) -> DataFrame:
    """Copy classes of the feed with their case flags and ``weight``.

    ``first_date`` is ``d0``; by default the earliest date of ``issues`` itself. Pass the
    earliest date of the unfiltered feed when ``issues`` has been filtered first.
    """
    d0 = _date_value(first_date, issues)
    new_case, closed_case = censored_flags(d0, as_of_date(as_of))
    classes = copy_classes(issues, key)
    return classes.select(
        *issues.columns, new_case.alias("new_case"), closed_case.alias("closed_case"),
        F.col(WEIGHT),
    )


def expand_weight(df: DataFrame, weight: str = WEIGHT) -> DataFrame:
    """Turn every row of weight ``n`` into ``n`` rows, with arrays of bounded size."""
    w = F.col(weight)
    chunk = F.lit(_EXPAND_CHUNK)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((w - 1) / chunk))))
    size = F.least(chunk.cast("bigint"), w - F.col("_chunk") * chunk)
    return chunks.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).drop(
        "_chunk", "_copy", weight
    )


def case_flags(
    issues: DataFrame,
    as_of: DateLike,
    first_date: DateLike | Column | None = None,
) -> DataFrame:
    """Every feed row with ``new_case`` and ``closed_case``; repeats are kept."""
    return expand_weight(flag_classes(issues, as_of, first_date))


def case_flags_uncensored(issues: DataFrame) -> DataFrame:
    """Trial flags from hour gaps to the neighbouring rows, with no first-day or today rule.

    ``x`` and ``y`` are the whole hours to the previous and next row's date divided by
    24 (so -1 for yesterday and 1 for tomorrow); a row is new unless ``x`` is -1 and
    closed unless ``y`` is 1.
    """
    classes = copy_classes(issues)
    x = hour_diff_days("date", "prev_date")
    y = hour_diff_days("date", "next_date")
    flagged = classes.select(
        *issues.columns,
        F.col("prev_date"),
        x.alias("x"),
        F.when(x.isNull() | (x != -1), 1).otherwise(0).cast("int").alias("new_case"),
        F.col("next_date"),
        y.alias("y"),
        F.when(y.isNull() | (y != 1), 1).otherwise(0).cast("int").alias("closed_case"),
        F.col(WEIGHT),
    )
    return expand_weight(flagged)


def as_of_date(value: DateLike) -> dt.date:
    return as_date(value)


def asset_days(issues: DataFrame, as_of: DateLike | None = None) -> DataFrame:
    """Distinct failing (asset_id, date) with the day's platform and clinic.

    ``day_type`` is the smallest non-null device_type of the day's rows and ``day_cmh``
    the largest non-null cmh_id. Rows after ``as_of`` are left out when it is given.
    """
    rows = issues.filter(F.col("date").isNotNull())
    if as_of is not None:
        rows = rows.filter(F.col("date") <= F.lit(as_date(as_of)))
    return rows.groupBy("asset_id", "date").agg(
        F.min("device_type").alias("day_type"),
        F.max("cmh_id").alias("day_cmh"),
        F.count(F.lit(1)).alias("day_rows"),
    )


def case_runs(
    issues: DataFrame,
    as_of: DateLike,
    first_date: DateLike | Column | None = None,
    max_gap: int = 0,
) -> DataFrame:
    """One row per case of every asset, from its distinct failing dates up to ``as_of``.

    Dates of an asset stay in one case while they are at most ``max_gap + 1`` days
    apart, so ``max_gap=0`` gives runs of consecutive days. Output: asset_id,
    start_date, end_date, length_days, failing_days, is_open (ends on ``as_of``),
    left_censored (starts on ``d0``), start_type (platform on the first day), cmh_id
    (largest clinic id among its rows) and the clinics of its first and last day.
    """
    t = as_of_date(as_of)
    d0 = _date_value(first_date, issues)
    days = asset_days(issues, t)
    w = Window.partitionBy("asset_id").orderBy("date")
    prev = F.lag("date").over(w)
    starts = days.withColumn(
        "_start", F.when(prev.isNull() | (F.datediff("date", prev) > max_gap + 1), 1).otherwise(0)
    )
    numbered = starts.withColumn(
        "_case", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    runs = numbered.groupBy("asset_id", "_case").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        F.count(F.lit(1)).alias("failing_days"),
        F.min_by("day_type", "date").alias("start_type"),
        F.max("day_cmh").alias("cmh_id"),
        F.min_by("day_cmh", "date").alias("first_cmh_id"),
        F.max_by("day_cmh", "date").alias("last_cmh_id"),
    )
    return runs.select(
        "asset_id",
        "start_date",
        "end_date",
        (F.datediff("end_date", "start_date") + 1).cast("int").alias("length_days"),
        F.col("failing_days").cast("int").alias("failing_days"),
        (F.col("end_date") == F.lit(t)).alias("is_open"),
        F.coalesce(F.col("start_date") == d0, F.lit(False)).alias("left_censored"),
        "start_type",
        "cmh_id",
        "first_cmh_id",
        "last_cmh_id",
    )
