"""Feed and reference-data checks: what distorts the flags and rates, and where.

Each check names rows that the reports silently drop, double count or mis-rank:
repeated deliveries, late rows, missing days, unknown devices or clinics, registry
tags that collide, and assets whose identifiers disagree over time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.days import export_day
from fleetpulse.operators.episodes import calendar
from fleetpulse.operators.fleet import INSTALLED, PLATFORM_SKU_TYPES

SECONDS_PER_DAY = 86400


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / SECONDS_PER_DAY).cast("int"))


def loaded_before_report(days_after: int = 2) -> Column:
    """Whether a row was loaded before midnight UTC starting ``date + days_after``."""
    cutoff = (F.unix_date(F.col("date")) + days_after).cast("bigint") * SECONDS_PER_DAY
    return F.unix_seconds(F.col("loaded_at")) < cutoff


def duplicate_asset_days(issues: DataFrame) -> DataFrame:
    """Asset-days delivered more than once: rows, distinct loads, distinct and exact repeats."""
    distinct_rows = issues.groupBy(*issues.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_day = distinct_rows.groupBy("asset_id", "date").agg(
        F.sum("_n").alias("rows"),
        F.count_distinct("loaded_at").alias("loads"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )
    return per_day.filter(F.col("rows") > 1).select(
        "asset_id", "date", F.col("rows").cast("bigint").alias("rows"), "loads",
        "distinct_rows", (F.col("rows") - F.col("distinct_rows")).cast("bigint").alias("exact_repeats"),
    )


def late_arrivals(issues: DataFrame) -> DataFrame:
    """Rows per day that arrived after the next day's report would have run."""
    late = ~loaded_before_report(2)
    delay = F.datediff(utc_day("loaded_at"), F.col("date"))
    return issues.groupBy("date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.max(delay).cast("int").alias("max_delay_days"),
    )


def restated_daily_summary(issues: DataFrame) -> DataFrame:
    """Failing devices first reported per type and day against the final count."""
    per_asset = issues.groupBy("device_type", "date", "asset_id").agg(
        F.max(F.when(loaded_before_report(2), 1).otherwise(0)).alias("_first")
    )
    out = per_asset.groupBy("device_type", "date").agg(
        F.count(F.when((F.col("_first") == 1) & F.col("asset_id").isNotNull(), 1)).alias("first_open"),
        F.count("asset_id").alias("final_open"),
    )
    return out.withColumn("restated", F.col("final_open") - F.col("first_open"))


def feed_gap_days(issues: DataFrame, history: DataFrame) -> DataFrame:
    """Days in the feed's span with no failure row or no inventory export describing them."""
    bounds = issues.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    lo, hi = bounds.select("lo").scalar(), bounds.select("hi").scalar()
    days = calendar(issues, lo, hi)
    fed = issues.select("date").distinct().withColumn("_fed", F.lit(True))
    exported = history.groupBy(export_day("export_date").alias("date")).agg(
        F.count_distinct("export_date").alias("exports")
    )
    joined = days.join(fed, "date", "left").join(exported, "date", "left")
    out = joined.select(
        "date",
        F.col("_fed").isNull().alias("feed_missing"),
        F.col("exports").isNull().alias("export_missing"),
        F.coalesce("exports", F.lit(0)).cast("bigint").alias("exports"),
    )
    return out.filter(F.col("feed_missing") | F.col("export_missing"))


def orphan_issue_rows(issues: DataFrame, assets: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per day: rows, rows of unknown devices, of devices not installed, of unknown clinics.

    Rows are first counted per (date, ams_id, cmh_id), combining map-side, so the joins
    see one row per device and day, and rows with NULL ids collapse before any shuffle
    instead of all landing in one join partition.
    """
    counted = issues.groupBy("date", "ams_id", "cmh_id").agg(F.count(F.lit(1)).alias("_n"))
    status = assets.select("ams_id", F.col("status").alias("_status"), F.lit(True).alias("_known"))
    clinics = accounts.select("cmh_id").distinct().withColumn("_account", F.lit(True))
    joined = counted.join(status, "ams_id", "left").join(clinics, "cmh_id", "left")
    known = F.col("_known").isNotNull()
    not_installed = known & (F.col("_status").isNull() | (F.col("_status") != INSTALLED))
    n = F.col("_n")
    return joined.groupBy("date").agg(
        F.sum(n).cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(~known, n)), F.lit(0)).cast("bigint").alias("no_asset"),
        F.coalesce(F.sum(F.when(not_installed, n)), F.lit(0)).cast("bigint").alias("not_installed"),
        F.coalesce(F.sum(F.when(F.col("_account").isNull(), n)), F.lit(0)).cast("bigint").alias(
            "no_account"
        ),
    )


def registry_tag_conflicts(registry: DataFrame) -> DataFrame:
    """Tags that match several registry rows when letter case is ignored."""
    keyed = registry.withColumn("tag_key", F.upper("field_services_tag"))
    out = keyed.groupBy("tag_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("field_services_tag").alias("spellings"),
        F.count_distinct("sku_id").alias("sku_ids"),
    )
    return out.filter(F.col("rows") > 1)


def sku_type_names(registry: DataFrame, sku: DataFrame, sku_type: DataFrame) -> DataFrame:
    """Distinct (tag_key, sku_type) reached from each upper-cased registry tag."""
    types = sku.select(F.col("id").alias("sku_id"), "sku_type_id").join(
        sku_type.select(F.col("id").alias("sku_type_id"), F.col("name").alias("sku_type")), "sku_type_id"
    )
    return (
        registry.select(F.upper("field_services_tag").alias("tag_key"), "sku_id")
        .join(types, "sku_id")
        .select("tag_key", "sku_type")
        .distinct()
    )


def platform_sku_mismatch(
    issues: DataFrame, history: DataFrame, registry: DataFrame, sku: DataFrame, sku_type: DataFrame
) -> DataFrame:
    """Failing devices whose feed platform disagrees with their registered SKU type."""
    devices = (
        issues.filter(F.col("ams_id").isNotNull() & F.col("device_type").isin(*PLATFORM_SKU_TYPES))
        .select("ams_id", "device_type")
        .distinct()
    )
    tags = history.select("ams_id", F.upper("asset_tag").alias("tag_key")).distinct()
    names = sku_type_names(registry, sku, sku_type)
    expected = F.create_map(*[F.lit(x) for kv in PLATFORM_SKU_TYPES.items() for x in kv])
    found = devices.join(tags, "ams_id").join(names, "tag_key")
    return (
        found.filter(F.col("sku_type") != expected[F.col("device_type")])
        .select("ams_id", "device_type", "sku_type")
        .distinct()
    )


def asset_identity_conflicts(issues: DataFrame) -> DataFrame:
    """Assets whose rows disagree on inventory id, platform or clinic over time."""
    variants = issues.groupBy("asset_id", "ams_id", "device_type", "cmh_id").agg(
        F.min("date").alias("_first"), F.max("date").alias("_last")
    )
    per_asset = variants.groupBy("asset_id").agg(
        F.count_distinct("ams_id").alias("ams_ids"),
        F.count_distinct("device_type").alias("device_types"),
        F.count_distinct("cmh_id").alias("cmh_ids"),
        F.min("_first").alias("first_date"),
        F.max("_last").alias("last_date"),
    )
    return per_asset.filter(
        (F.col("ams_ids") > 1) | (F.col("device_types") > 1) | (F.col("cmh_ids") > 1)
    )
