"""Approximate measures for long histories: sketches instead of exact distinct sets.

HyperLogLog++ (``approx_count_distinct``) keeps a fixed-size register array per group and
merges map-side, so the hot enterprise clinic costs no more than any other. Quantiles
come from Spark's Greenwald-Khanna summaries (``percentile_approx``), which also merge
map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, as_date
from fleetpulse.operators.episodes import closed_cases

# Relative standard deviation of the distinct-count sketches (1%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile summaries: rank error about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000


def approx_failing_assets_by_day(issues: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct failing devices per day and platform, with exact row counts."""
    return issues.groupBy("date", "device_type").agg(
        F.approx_count_distinct("asset_id", rsd).alias("approx_failing_assets"),
        F.count(F.lit(1)).alias("rows"),
    )


def approx_case_duration_quantiles(
    runs: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Approximate median, 90th and 99th percentile of closed case length per platform."""
    closed = closed_cases(runs)
    q = F.percentile_approx("length_days", list(quantiles), accuracy)
    out = closed.groupBy("device_type").agg(F.count(F.lit(1)).alias("cases"), q.alias("_q"))
    names = [f"p{int(round(x * 100))}_days" for x in quantiles]
    return out.select(
        "device_type", "cases", *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)]
    )


def approx_top_clinics(
    issues: DataFrame, as_of: DateLike, k: int = 20, days: int = 30, rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Heavy-hitter clinics by approximate failing device-days over the last ``days`` days."""
    t = as_date(as_of)
    lo = t - dt.timedelta(days=days - 1)
    rows = issues.filter(F.col("cmh_id").isNotNull() & F.col("date").between(F.lit(lo), F.lit(t)))
    device_day = F.xxhash64("asset_id", "date")
    per_clinic = rows.groupBy("cmh_id").agg(
        F.approx_count_distinct(device_day, rsd).alias("approx_downtime_days")
    )
    return per_clinic.orderBy(F.col("approx_downtime_days").desc(), F.col("cmh_id").asc()).limit(k)


SKETCH_BITS = 14  # a standard error of 0.8%, in at most 16 KB


def failure_sketches(issues: DataFrame) -> DataFrame:
    """One small summary of the failing devices per day and device type, to be merged over any days."""
    return issues.groupBy("device_type", "date").agg(F.hll_sketch_agg("asset_id", F.lit(SKETCH_BITS)).alias("sketch"))


def failing_devices_between(sketches: DataFrame, first: DateLike, last: DateLike) -> DataFrame:
    """About how many different devices failed from ``first`` to ``last``, per device type."""
    days = sketches.filter(F.col("date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    return days.groupBy("device_type").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("failing"))


def failing_devices_trailing(sketches: DataFrame, periods: tuple[int, ...] = (7, 30, 90)) -> DataFrame:
    """About how many different devices failed in the days up to each date, per device type.

    Dates are those with any row; a device type is listed while it has a row in the longest period.
    Only the summaries are read, one row per day and device type.
    """
    dates = sketches.select("date").distinct()
    until = F.sequence("date", F.date_add("date", max(periods) - 1))
    listed = sketches.select("device_type", F.explode(until).alias("date")).distinct().join(dates, "date", "left_semi")
    listed = listed.withColumn("sketch", F.lit(None).cast("binary"))
    each = sketches.select("device_type", "date", "sketch").unionByName(listed).groupBy("device_type", "date").agg(F.max("sketch").alias("sketch"))
    by_day = Window.partitionBy("device_type").orderBy(F.unix_date("date"))
    counts = [
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("sketch").over(by_day.rangeBetween(1 - days, 0))), F.lit(0)).alias(f"failing_{days}d")
        for days in periods
    ]
    return each.select("device_type", "date", *counts)
