"""Analytics over whole outage cases: durations, backlog age, repeat failures.

Cases come from :func:`fleetpulse.operators.lifecycle.case_runs`: one row per run of
consecutive failing days of an asset, up to the as-of day. Per-asset windows here run
over cases, whose number per asset is bounded by its days in the feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, age_bucket, as_date, month_start


def episodes(runs: DataFrame) -> DataFrame:
    """One row per case: asset, first and last day, length, open and left-censored."""
    return runs.select(
        "asset_id", "start_date", "end_date", "length_days", "is_open", "left_censored"
    )


def gap_tolerant_episodes(runs: DataFrame) -> DataFrame:
    """Cases whose days may be separated by short gaps; ``runs`` built with ``max_gap``."""
    return runs.select(
        "asset_id",
        "start_date",
        "end_date",
        F.col("length_days").alias("span_days"),
        "failing_days",
        "is_open",
    )


def closed_cases(runs: DataFrame) -> DataFrame:
    """Cases with a known start and end: not open and not left-censored."""
    return runs.filter(~F.col("is_open") & ~F.col("left_censored")).withColumnRenamed(
        "start_type", "device_type"
    )


def lower_quantile(col: str, q: float) -> Column:
    """Smallest value v with at least a share ``q`` of the values <= v (exact)."""
    return F.expr(f"percentile_disc({q}) WITHIN GROUP (ORDER BY {col})")


def case_duration_stats(runs: DataFrame) -> DataFrame:
    """Count, mean, median, 90th percentile and longest closed case per platform and month."""
    closed = closed_cases(runs).withColumn("close_month", month_start("end_date"))
    return closed.groupBy("device_type", "close_month").agg(
        F.count(F.lit(1)).alias("cases"),
        F.avg("length_days").cast("double").alias("mean_days"),
        lower_quantile("length_days", 0.5).cast("int").alias("median_days"),
        lower_quantile("length_days", 0.9).cast("int").alias("p90_days"),
        F.max("length_days").cast("int").alias("max_days"),
    )


def outage_survival(runs: DataFrame) -> DataFrame:
    """Chance that a case outlasts each length at which one closed, per platform (Kaplan-Meier).

    A case that is still open counts among those at risk up to the length it has reached, and then
    drops out: it neither closed there nor is it known to last longer. Cases that began before the
    data are left out, since their length is unknown. The windows run over one row per platform
    and length, which are as many as the feed has days.
    """
    known = runs.filter(~F.col("left_censored"))
    lengths = known.groupBy(F.col("start_type").alias("device_type"), F.col("length_days").alias("days")).agg(
        F.count("*").alias("cases"), F.count_if(~F.col("is_open")).alias("closed")
    )
    by_length = Window.partitionBy("device_type").orderBy("days")
    from_here = by_length.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    at_risk = lengths.withColumn("at_risk", F.sum("cases").over(from_here))
    lasting = 1 - F.col("closed") / F.col("at_risk")
    survival = F.product(lasting).over(by_length.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return at_risk.withColumn("survival", survival).filter("closed > 0").select("device_type", "days", "at_risk", "closed", "survival")


def clinic_ranking(accounts: DataFrame) -> DataFrame:
    """One ranking per clinic: the largest non-null ranking among its account rows."""
    return accounts.groupBy("cmh_id").agg(F.max("ranking").alias("ranking"))


def open_case_list(
    runs: DataFrame, issues: DataFrame, accounts: DataFrame, as_of: DateLike
) -> DataFrame:
    """Cases still open on the as-of day with their age, platform, clinic and rank."""
    t = as_date(as_of)
    today = issues.filter(F.col("date") == F.lit(t)).groupBy("asset_id").agg(
        F.max("device_type").alias("device_type"), F.max("cmh_id").alias("cmh_id")
    )
    open_runs = runs.filter(F.col("is_open")).select("asset_id", "start_date", "left_censored")
    listed = open_runs.join(today, "asset_id", "left").join(
        clinic_ranking(accounts), "cmh_id", "left"
    )
    return listed.select(
        "asset_id",
        "start_date",
        (F.datediff(F.lit(t), "start_date") + 1).cast("int").alias("age_days"),
        "device_type",
        "cmh_id",
        "ranking",
        "left_censored",
    )


def open_case_aging(open_list: DataFrame) -> DataFrame:
    """Open cases by platform and age bucket, with how many started before the data."""
    return open_list.groupBy("device_type", age_bucket("age_days").alias("age_bucket")).agg(
        F.count(F.lit(1)).alias("open_cases"),
        F.count(F.when(F.col("left_censored"), 1)).alias("left_censored_cases"),
    )


def chronic_assets(
    runs: DataFrame, issues: DataFrame, as_of: DateLike, window: int = 30, min_cases: int = 3
) -> DataFrame:
    """Assets with at least ``min_cases`` cases starting in the last ``window`` days."""
    t = as_date(as_of)
    lo = t - dt.timedelta(days=window - 1)
    recent = runs.filter(F.col("start_date").between(F.lit(lo), F.lit(t)))
    counted = recent.groupBy("asset_id").agg(F.count(F.lit(1)).alias("cases")).filter(
        F.col("cases") >= min_cases
    )
    days = (
        issues.filter(F.col("date") <= F.lit(t))
        .groupBy("asset_id")
        .agg(
            F.count_distinct(F.when(F.col("date") >= F.lit(lo), F.col("date"))).alias(
                "failing_days"
            ),
            F.max("date").alias("last_failure"),
        )
    )
    return counted.join(days, "asset_id", "left").select(
        "asset_id", "cases", "failing_days", "last_failure"
    )


def reopened_cases(runs: DataFrame, within: int = 7) -> DataFrame:
    """Closed cases followed by the asset's next case within ``within`` days of recovery."""
    w = Window.partitionBy("asset_id").orderBy("start_date")
    linked = runs.withColumn("next_start", F.lead("start_date").over(w))
    gap = F.datediff("next_start", "end_date")
    kept = linked.filter(~F.col("is_open") & F.col("next_start").isNotNull() & (gap <= within))
    return kept.select(
        "asset_id", "end_date", "next_start", (gap - 1).cast("int").alias("gap_days")
    )


def time_between_failures(runs: DataFrame) -> DataFrame:
    """Mean days between the starts of consecutive cases, per asset with two or more."""
    per_asset = runs.groupBy("asset_id").agg(
        F.count(F.lit(1)).alias("cases"),
        F.min("start_date").alias("first_start"),
        F.max("start_date").alias("last_start"),
    )
    mean = F.datediff("last_start", "first_start").cast("double") / (F.col("cases") - 1)
    return per_asset.filter(F.col("cases") >= 2).select(
        "asset_id", "cases", "first_start", "last_start", mean.alias("mean_days_between")
    )


def calendar(spark_df: DataFrame, start: DateLike | Column, end: DateLike | Column) -> DataFrame:
    """Every calendar day from ``start`` to ``end`` inclusive, as a one-column frame.

    There are none if ``start`` is after ``end``.
    Its size is the number of days in the span, not the number of rows of any table.
    """
    lo = start if isinstance(start, Column) else F.lit(as_date(start))
    hi = end if isinstance(end, Column) else F.lit(as_date(end))
    return spark_df.sparkSession.range(1).filter(lo <= hi).select(
        F.explode(F.sequence(lo, F.greatest(lo, hi))).alias("date")
    )


PLATFORMS = ("AMP", "LMP")
_NEVER = dt.date(9999, 1, 1)  # first day of a feed without rows


def daily_backlog_calendar(
    issues: DataFrame, first_date: DateLike | None, as_of: DateLike, platforms=PLATFORMS
) -> DataFrame:
    """Failing devices per platform for every calendar day, zero on days without failures.

    ``first_date`` is None for an empty feed, which has no days.
    """
    d0, t = as_date(first_date or _NEVER), as_date(as_of)
    rows = issues.filter(
        F.col("device_type").isin(list(platforms)) & F.col("date").between(F.lit(d0), F.lit(t))
    )
    per_asset = rows.groupBy("device_type", "date", "asset_id").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    counts = per_asset.groupBy("device_type", "date").agg(
        F.count("asset_id").alias("failing_assets"), F.sum("_rows").alias("rows")
    )
    grid = calendar(issues, d0, t).select(
        F.explode(F.array(*[F.lit(p) for p in platforms])).alias("device_type"), "date"
    )
    full = grid.join(counts, ["device_type", "date"], "left")
    return full.select(
        "device_type",
        "date",
        F.coalesce("failing_assets", F.lit(0)).cast("bigint").alias("failing_assets"),
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
    )


def rolling_failure_rate(backlog: DataFrame, first_date: DateLike | None, days: int = 7) -> DataFrame:
    """Moving average of failing devices over the day and the ``days - 1`` before it."""
    w = Window.partitionBy("device_type").orderBy("date").rowsBetween(-(days - 1), 0)
    start = as_date(first_date or _NEVER) + dt.timedelta(days=days - 1)
    avg = F.avg(F.col("failing_assets").cast("double")).over(w)
    return backlog.select("device_type", "date", avg.alias("avg_failing_7d")).filter(
        F.col("date") >= F.lit(start)
    )


def incident_days(
    backlog: DataFrame, first_date: DateLike | None, baseline_days: int = 28, sigmas: float = 3.0
) -> DataFrame:
    """Days whose failing devices exceed the trailing mean by ``sigmas`` population SDs."""
    w = Window.partitionBy("device_type").orderBy("date").rowsBetween(-baseline_days, -1)
    x = F.col("failing_assets").cast("double")
    start = as_date(first_date or _NEVER) + dt.timedelta(days=baseline_days)
    scored = backlog.select(
        "device_type",
        "date",
        "failing_assets",
        F.avg(x).over(w).alias("baseline_mean"),
        F.stddev_pop(x).over(w).alias("baseline_sd"),
    ).filter(F.col("date") >= F.lit(start))
    return scored.filter(
        F.col("failing_assets") > F.col("baseline_mean") + sigmas * F.col("baseline_sd")
    )


def case_rank_migration(runs: DataFrame, accounts: DataFrame) -> DataFrame:
    """Cases whose clinic rank on the last day differs from the rank on the first day.

    A day's clinic is the largest clinic id among its rows; a clinic's rank is the
    largest ranking among its accounts. NULL ranks compare as values, so a case that
    moves to a clinic without an account is listed too.
    """
    ranks = clinic_ranking(accounts)
    first = ranks.select(F.col("cmh_id").alias("first_cmh_id"), F.col("ranking").alias("first_ranking"))
    last = ranks.select(F.col("cmh_id").alias("last_cmh_id"), F.col("ranking").alias("last_ranking"))
    ranked = runs.join(first, "first_cmh_id", "left").join(last, "last_cmh_id", "left")
    return ranked.filter(~F.col("first_ranking").eqNullSafe(F.col("last_ranking"))).select(
        "asset_id", "start_date", "end_date", "first_cmh_id", "last_cmh_id",
        "first_ranking", "last_ranking",
    )
