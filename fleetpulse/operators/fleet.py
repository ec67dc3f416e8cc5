"""Fleet rates: failing devices against the installed base, by clinic rank and platform.

The numerator (failing devices) uses the *current* inventory status and any product;
the denominator (installed base) uses the *historical* status of each export and only
waiting-room screens, so a rate can exceed 100; this is the published definition.

Distinct device counts are taken in two steps (one row per group and device with 0/1
indicators, then sums); the first step's partial aggregation collapses repeated rows
map-side. The
SKU, account and registry dimensions are left to the planner, which broadcasts them only
under the broadcast threshold and otherwise shuffles, splitting the hot enterprise clinic
with adaptive skew handling.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, as_date, export_day, month_label, rank_band
from fleetpulse.operators.balances import account_ranks
from fleetpulse.operators.lifecycle import WEIGHT, flag_classes

DEFAULT_SINCE = dt.date(2020, 10, 8)
INSTALLED = "Installed"
WAITING_ROOM_SCREEN = "Waiting Room Screen"
# SKU type names of the two media-player platforms, paired with the feed's device_type.
PLATFORM_SKU_TYPES = {"AMP": "ANDROID_MEDIA_PLAYER", "LMP": "LINUX_MEDIA_PLAYER"}


def _ind(cond: Column) -> Column:
    return F.max(F.when(cond, 1).otherwise(0))


def _count_ind(name: str, key: str) -> Column:
    return F.count(F.when((F.col(name) == 1) & F.col(key).isNotNull(), 1))


def installed_ids(assets: DataFrame, status: str = INSTALLED) -> DataFrame:
    """Inventory ids whose current status is exactly ``status``."""
    return assets.filter(F.col("status") == status).select("ams_id")


def disconnected_by_rank(
    issues: DataFrame, assets: DataFrame, accounts: DataFrame, status: str = INSTALLED
) -> DataFrame:
    """Failing devices with the given current status per day and rank, by platform.

    Each row is tagged with its platform and rank, and a per-(date, rank, device)
    aggregate of idempotent maxima counts every device once; its partial aggregation
    collapses repeated rows map-side, before the only large shuffle.
    """
    rows = issues.select(
        "date",
        "ams_id",
        "cmh_id",
        F.when(F.col("device_type") == "AMP", 1).otherwise(0).alias("_amp"),
        F.when(F.col("device_type") == "LMP", 1).otherwise(0).alias("_lmp"),
    )
    kept = rows.join(installed_ids(assets, status), "ams_id", "left_semi")
    ranked = kept.join(account_ranks(accounts), "cmh_id", "left")
    per_device = ranked.groupBy("date", "ranking", "ams_id").agg(
        F.max("_amp").alias("_amp"), F.max("_lmp").alias("_lmp")
    )
    return per_device.groupBy("date", "ranking").agg(
        F.count("ams_id").alias("total_disconnectd"),
        _count_ind("_amp", "ams_id").alias("num_amp"),
        _count_ind("_lmp", "ams_id").alias("num_lmp"),
    )


def tag_platforms(registry: DataFrame, sku: DataFrame, sku_type: DataFrame) -> DataFrame:
    """Per upper-cased registry tag: whether it reaches a Linux or an Android SKU type."""
    types = sku.select(F.col("id").alias("sku_id"), "sku_type_id").join(
        sku_type.select(F.col("id").alias("sku_type_id"), F.col("name")), "sku_type_id", "left"
    )
    tagged = registry.select(
        F.upper("field_services_tag").alias("tag_key"), "sku_id"
    ).join(types, "sku_id", "left")
    return tagged.groupBy("tag_key").agg(
        _ind(F.col("name") == PLATFORM_SKU_TYPES["LMP"]).alias("_lmp"),
        _ind(F.col("name") == PLATFORM_SKU_TYPES["AMP"]).alias("_amp"),
    )


def installed_base_by_rank(
    history: DataFrame,
    accounts: DataFrame,
    registry: DataFrame,
    sku: DataFrame,
    sku_type: DataFrame,
    product: str = WAITING_ROOM_SCREEN,
    status: str = INSTALLED,
) -> DataFrame:
    """Installed screens per day and rank, split by the platform of their registry SKU.

    The day is the export's calendar date minus one. Tags match the registry ignoring
    case. Devices without a registry or SKU match count in ``total_wrs`` only; repeated
    rows and a day exported twice do not change the counts.
    """
    # Repeated rows need no separate pass: the per-device maxima below are idempotent
    # and their partial aggregation collapses repeats before the shuffle.
    rows = history.filter((F.col("product") == product) & (F.col("status") == status)).select(
        export_day("export_date").alias("date"),
        "ams_id",
        "cmh_id",
        F.upper("asset_tag").alias("tag_key"),
    )
    ranks = account_ranks(accounts).filter(F.col("ranking").isNotNull())
    ranked = rows.join(ranks, "cmh_id", "inner")
    typed = ranked.join(tag_platforms(registry, sku, sku_type), "tag_key", "left")
    per_device = typed.groupBy("date", "ranking", "ams_id").agg(
        F.max(F.coalesce("_lmp", F.lit(0))).alias("_lmp"),
        F.max(F.coalesce("_amp", F.lit(0))).alias("_amp"),
    )
    return per_device.groupBy("date", "ranking").agg(
        F.count("ams_id").alias("total_wrs"),
        _count_ind("_lmp", "ams_id").alias("total_lmp"),
        _count_ind("_amp", "ams_id").alias("total_amp"),
    )


def fleet_coverage(
    installed: DataFrame, disconnected: DataFrame, since: DateLike = DEFAULT_SINCE
) -> DataFrame:
    """Installed base beside the failing counts, from ``since`` on.

    Failing counts are NULL, not 0, when nothing failed at that rank and day.
    """
    s = F.lit(as_date(since))
    base = installed.filter(F.col("date") >= s)
    failing = disconnected.filter(F.col("date") >= s).select(
        "date", "ranking", "total_disconnectd", "num_amp", "num_lmp"
    )
    joined = base.join(failing, ["ranking", "date"], "left")
    return joined.select(
        "date", "ranking", "total_wrs", "total_lmp", "total_amp",
        "total_disconnectd", "num_amp", "num_lmp",
    )


def disconnect_rate_by_band(coverage: DataFrame, split: int = 5) -> DataFrame:
    """Percentage of the installed base failing per day and rank band.

    ``split=5`` puts rank 5 in the band labelled ``6-10``, the published banding;
    ``split=6`` gives bands that match their labels.
    The percentage is NULL when nothing failed and may exceed 100.
    """
    banded = coverage.withColumn("rank_grp", rank_band("ranking", split))
    out = banded.groupBy("date", "rank_grp").agg(
        F.sum("total_disconnectd").cast("bigint").alias("total_disconnectd"),
        F.sum("total_wrs").cast("bigint").alias("total_wrs"),
    )
    percent = F.try_divide(F.col("total_disconnectd").cast("double"), F.col("total_wrs")) * 100.0
    return out.select(
        "date",
        month_label("date").alias("date2"),
        "rank_grp",
        "total_disconnectd",
        "total_wrs",
        percent.alias("percent_"),
    )


def with_daily_total(coverage: DataFrame) -> DataFrame:
    """Attach the day's all-rank failing total (``ttl``) to each coverage row."""
    w = Window.partitionBy("date")
    return coverage.withColumn("ttl", F.sum("total_disconnectd").over(w).cast("bigint"))


_PLATFORMS = ("lmp", "amp")


def daily_rank_metrics(
    issues: DataFrame,
    assets: DataFrame,
    accounts: DataFrame,
    as_of: DateLike,
    first_date: DateLike | Column | None = None,
    since: DateLike | None = None,
    status: str = INSTALLED,
) -> DataFrame:
    """Twelve case measures per day and rank over devices whose current status is installed.

    The rows are joined and filtered first and flagged afterwards, but ``d0`` stays the
    earliest date of the unfiltered feed. With ``since``, only days from ``since`` on are
    reported and only rows from the day before are read, which gives the same flags.
    """
    d0 = issues.agg(F.min("date")).scalar() if first_date is None else first_date
    rows = issues.select("date", "asset_id", "ams_id", "cmh_id", "device_type", "loaded_at")
    if since is not None:
        rows = rows.filter(F.col("date") >= F.lit(as_date(since) - dt.timedelta(days=1)))
    kept = rows.join(installed_ids(assets, status), "ams_id", "inner")
    ranked = kept.join(accounts.select("cmh_id", "ranking"), "cmh_id", "left").drop("cmh_id")
    flags = flag_classes(ranked, as_of, d0)
    if since is not None:
        flags = flags.filter(F.col("date") >= F.lit(as_date(since)))
    w = F.col(WEIGHT)
    new, closed, dtype = F.col("new_case"), F.col("closed_case"), F.col("device_type")
    aggs = [
        _ind(new == 0).alias("_old"),
        F.sum(new * w).alias("_new"),
        F.sum(closed * w).alias("_closed"),
    ]
    for p in _PLATFORMS:
        is_p = dtype == p.upper()
        aggs += [
            _ind(is_p).alias(f"_{p}_any"),
            _ind(is_p & (new == 0)).alias(f"_{p}_old"),
            F.sum(F.when(is_p, new * w)).alias(f"_{p}_new"),
            F.sum(F.when(is_p, closed * w)).alias(f"_{p}_closed"),
        ]
    per_device = flags.groupBy("date", "ranking", "ams_id").agg(*aggs)
    out = [
        F.count("ams_id").alias("total_disconnects"),
        _count_ind("_old", "ams_id").alias("previously_opened_cases"),
        F.sum("_new").cast("bigint").alias("new_cases"),
        F.sum("_closed").cast("bigint").alias("closed_cases"),
    ]
    for p in _PLATFORMS:
        out += [
            _count_ind(f"_{p}_any", "ams_id").alias(f"{p}_total_disconnects"),
            _count_ind(f"_{p}_old", "ams_id").alias(f"{p}_previously_opened_cases"),
            F.sum(f"_{p}_new").cast("bigint").alias(f"{p}_new_cases"),
            F.sum(f"_{p}_closed").cast("bigint").alias(f"{p}_closed_cases"),
        ]
    return per_device.groupBy("date", "ranking").agg(*out)


_TODAY_MEASURES = (
    "total_disconnects",
    "previously_opened_cases",
    "new_cases",
    "lmp_total_disconnects",
    "lmp_new_cases",
    "lmp_previously_opened_cases",
    "amp_total_disconnects",
    "amp_previously_opened_cases",
    "amp_new_cases",
)
_YESTERDAY_MEASURES = ("closed_cases", "lmp_closed_cases", "amp_closed_cases")


def current_snapshot(metrics: DataFrame, as_of: DateLike) -> DataFrame:
    """One row per rank: today's backlog beside yesterday's closures."""
    t = as_date(as_of)
    y = t - dt.timedelta(days=1)
    two_days = metrics.filter(F.col("date").isin(t, y))
    today, yesterday = F.col("date") == F.lit(t), F.col("date") == F.lit(y)
    aggs = [F.sum(F.when(today, F.col(m))).cast("bigint").alias(m) for m in _TODAY_MEASURES]
    aggs += [
        F.sum(F.when(yesterday, F.col(m))).cast("bigint").alias(m) for m in _YESTERDAY_MEASURES
    ]
    return two_days.groupBy("ranking").agg(*aggs).orderBy(F.col("ranking").asc_nulls_last())
