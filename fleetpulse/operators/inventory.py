"""Inventory history: validity intervals, moves, latest state and the installed base.

Each export describes the day before it ran. The history is the largest table, so
every operator first reduces it to distinct device-days with an aggregate that combines
map-side; per-device windows then run over at most one row per device and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, as_date, export_day
from fleetpulse.operators.fleet import INSTALLED

ATTRIBUTES = ("cmh_id", "asset_tag", "product", "status")


def asset_history_intervals(history: DataFrame) -> DataFrame:
    """Compress daily snapshots into validity intervals per device.

    A new interval starts on a device's first day and whenever any attribute differs
    from its previous day with a row (NULLs comparing equal); days without a row do
    not break an interval.
    """
    days = history.select("ams_id", export_day("export_date").alias("day"), *ATTRIBUTES).distinct()
    w = Window.partitionBy("ams_id").orderBy(
        "day", *[F.col(a).asc_nulls_last() for a in ATTRIBUTES]
    )
    changed = F.lit(False)
    for a in ATTRIBUTES:
        changed = changed | ~F.col(a).eqNullSafe(F.lag(a).over(w))
    first = F.lag("day").over(w).isNull()
    starts = days.withColumn("_start", F.when(first | changed, 1).otherwise(0))
    numbered = starts.withColumn(
        "_interval", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    )
    return numbered.groupBy("ams_id", "_interval", *ATTRIBUTES).agg(
        F.min("day").alias("valid_from"),
        F.max("day").alias("valid_to"),
        F.count_distinct("day").alias("days"),
    ).select("ams_id", "valid_from", "valid_to", *ATTRIBUTES, "days")


def asset_moves(history: DataFrame) -> DataFrame:
    """Devices that moved between clinics, with the day of each move."""
    days = (
        history.filter(F.col("cmh_id").isNotNull())
        .select("ams_id", export_day("export_date").alias("day"), "cmh_id")
        .distinct()
    )
    w = Window.partitionBy("ams_id").orderBy("day", "cmh_id")
    linked = days.withColumn("from_cmh_id", F.lag("cmh_id").over(w))
    return linked.filter(
        F.col("from_cmh_id").isNotNull() & (F.col("from_cmh_id") != F.col("cmh_id"))
    ).select(
        "ams_id", F.col("day").alias("move_day"), "from_cmh_id", F.col("cmh_id").alias("to_cmh_id")
    )


def latest_asset_state(history: DataFrame) -> DataFrame:
    """The latest exported record of every device (greatest export_date)."""
    latest = history.groupBy("ams_id").agg(
        F.max(F.struct("export_date", *ATTRIBUTES)).alias("_last")
    )
    return latest.select(
        "ams_id", "_last.export_date", *[F.col(f"_last.{a}").alias(a) for a in ATTRIBUTES]
    )


def status_drift(assets: DataFrame, latest: DataFrame) -> DataFrame:
    """Devices whose current status differs from their latest exported status."""
    joined = assets.select("ams_id", F.col("status").alias("current_status")).join(
        latest.select(
            "ams_id",
            F.col("status").alias("latest_status"),
            F.col("export_date").alias("latest_export_date"),
        ),
        "ams_id",
    )
    return joined.filter(~F.col("current_status").eqNullSafe(F.col("latest_status")))


def installed_device_days(history: DataFrame, status: str = INSTALLED) -> DataFrame:
    """Distinct (ams_id, day) with an export row of the given status; clinic = largest cmh_id."""
    return (
        history.filter(F.col("status") == status)
        .groupBy("ams_id", export_day("export_date").alias("day"))
        .agg(F.max("cmh_id").alias("cmh_id"))
    )


def installed_base_daily(history: DataFrame, status: str = INSTALLED) -> DataFrame:
    """Installed devices and their clinics per day and product.

    Counted in steps that each combine before their shuffle: per device, per clinic, per day. A
    device exported at several clinics on one day counts with the first of them.
    """
    devices = (
        history.filter(F.col("status") == status)
        .groupBy(export_day("export_date").alias("day"), "product", "ams_id")
        .agg(F.collect_set("cmh_id").alias("clinics"))
    )
    placed = devices.select("day", "product", "ams_id", F.posexplode_outer("clinics").alias("place", "cmh_id"))
    counted = F.col("ams_id").isNotNull() & (F.coalesce("place", F.lit(0)) == 0)
    clinics = placed.groupBy("day", "product", "cmh_id").agg(F.count_if(counted).alias("devices"))
    return clinics.groupBy("day", "product").agg(
        F.sum("devices").alias("installed"), F.count("cmh_id").alias("clinics")
    )


def installed_base_changes(history: DataFrame, status: str = INSTALLED) -> DataFrame:
    """Devices entering and leaving the installed base per day and product.

    Each day with an export is compared with the previous day that has one.
    """
    days = history.select(export_day("export_date").alias("day")).distinct()
    w = Window.orderBy("day")
    # One row per export day: bounded by the calendar, not by the data.
    following = days.select(F.col("day").alias("prev_day"), F.lead("day").over(w).alias("day"))
    installed = (
        history.filter(F.col("status") == status)
        .select(export_day("export_date").alias("day"), "product", "ams_id")
        .distinct()
    )
    pairs = F.broadcast(following.filter(F.col("day").isNotNull()))
    before = installed.join(pairs, installed["day"] == pairs["prev_day"]).select(
        pairs["day"].alias("b_day"), F.col("product").alias("b_product"),
        F.col("ams_id").alias("b_ams"),
    )
    now = installed.join(pairs.select("day"), "day", "left_semi").select(
        F.col("day").alias("n_day"), F.col("product").alias("n_product"),
        F.col("ams_id").alias("n_ams"),
    )
    # a device that stays installed but changes its product neither enters nor leaves
    same = (F.col("n_day") == F.col("b_day")) & (F.col("n_ams") == F.col("b_ams"))
    both = now.join(before, same, "full_outer").select(
        F.coalesce("n_day", "b_day").alias("day"),
        F.when(F.col("n_ams").isNotNull(), F.col("n_product")).otherwise(F.col("b_product")).alias(
            "product"
        ),
        F.col("n_ams").isNotNull().alias("_now"),
        F.col("b_ams").isNotNull().alias("_before"),
    )
    out = both.groupBy("day", "product").agg(
        F.count(F.when(F.col("_now") & ~F.col("_before"), 1)).alias("added"),
        F.count(F.when(~F.col("_now") & F.col("_before"), 1)).alias("dropped"),
    )
    return out.filter((F.col("added") > 0) | (F.col("dropped") > 0))


def early_failure_after_install(
    history: DataFrame, issues: DataFrame, status: str = INSTALLED
) -> DataFrame:
    """How soon newly installed devices fail, per month of installation.

    A device is newly installed when its first exported day has another status and a
    later day has ``status``; its install day is that first installed day. Its first
    failure is its earliest failing day on or after the install day. Per install
    month: installs, how many failed within 7 and within 30 days (day 0 is the install
    day), and the median days to the first failure among those that failed.
    """
    days = history.select("ams_id", export_day("export_date").alias("day"), "status")
    per_device = days.groupBy("ams_id").agg(
        F.min("day").alias("_first_day"),
        F.min(F.when(F.col("status") == status, F.col("day"))).alias("install_day"),
    )
    installs = per_device.filter(F.col("install_day") > F.col("_first_day")).select(
        "ams_id", "install_day"
    )
    failures = (
        issues.filter(F.col("ams_id").isNotNull())
        .select("ams_id", F.col("date").alias("failed_on"))
        .join(installs, "ams_id")
        .filter(F.col("failed_on") >= F.col("install_day"))
        .groupBy("ams_id")
        .agg(F.min("failed_on").alias("first_failure"))
    )
    joined = installs.join(failures, "ams_id", "left").withColumn(
        "_days", F.datediff("first_failure", "install_day")
    )
    return joined.groupBy(F.trunc("install_day", "month").alias("install_month")).agg(
        F.count(F.lit(1)).alias("installs"),
        F.count(F.when(F.col("_days") <= 7, 1)).alias("failed_within_7d"),
        F.count(F.when(F.col("_days") <= 30, 1)).alias("failed_within_30d"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY _days)").cast("int").alias(
            "median_days_to_failure"
        ),
    )


def device_overview(
    latest: DataFrame, assets: DataFrame, ranks: DataFrame, tag_types: DataFrame, issues: DataFrame, as_of: DateLike, window: int = 30
) -> DataFrame:
    """One wide row per device of the inventory: place, model, status, and how it has been failing.

    ``latest`` is its last exported record and ``tag_types`` the SKU types of upper-cased tags. The
    failing days of a device are distinct dates up to the report day, newest first: as long as the
    n-th is n - 1 days back, it belongs to the run that is still going on.
    """
    t = F.lit(as_date(as_of))
    days = issues.filter(F.col("ams_id").isNotNull() & (F.col("date") <= t)).select("ams_id", "date").distinct()
    back, place = F.datediff(t, F.col("date")), F.row_number().over(Window.partitionBy("ams_id").orderBy(F.desc("date")))
    failures = days.withColumn("_place", place).groupBy("ams_id").agg(
        F.count_if(back < window).alias("failing_days"), F.max("date").alias("last_failure"),
        F.min(F.when(back == F.col("_place") - 1, F.col("date"))).alias("failing_since"),
    )
    types = tag_types.groupBy("tag_key").agg(F.min("sku_type").alias("sku_type"))
    found = latest.withColumn("tag_key", F.upper("asset_tag")).join(types, "tag_key", "left").join(ranks, "cmh_id", "left")
    found = found.join(assets.select("ams_id", F.col("status").alias("current_status")), "ams_id", "left").join(failures, "ams_id", "left")
    return found.select(
        "ams_id", "asset_tag", "cmh_id", "ranking", "product", "sku_type", F.col("status").alias("exported_status"), "current_status",
        F.coalesce("failing_days", F.lit(0)).alias("failing_days"), "last_failure", "failing_since",
    )
