"""Repair of the raw failure feed: one row per device and day, with its gaps filled.

A device's day may be delivered several times, with fields that disagree or are missing. Each field
is settled for itself by the latest delivery that has it. A clinic that no delivery names is taken
from that day's inventory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.days import export_day

FIELDS = ("ams_id", "cmh_id", "device_type", "issue_code", "hours_offline")


def known_platform(device_type: Column) -> Column:
    """``AMP`` or ``LMP``, whatever the spelling; anything else is NULL."""
    spelled = F.upper(F.trim(device_type))
    return F.when(spelled.isin("AMP", "LMP"), spelled)


def clinics_of_day(issues: DataFrame, history: DataFrame) -> DataFrame:
    """The largest clinic id in the inventory for each device and day whose feed rows lack one.

    The inventory is the largest table: only the days asked for are kept before it is aggregated.
    """
    wanted = issues.filter(F.col("cmh_id").isNull() & F.col("ams_id").isNotNull()).select("ams_id", "date").distinct()
    listed = history.filter(F.col("cmh_id").isNotNull()).select("ams_id", export_day("export_date").alias("date"), "cmh_id")
    return listed.join(wanted, ["ams_id", "date"], "left_semi").groupBy("ams_id", "date").agg(F.max("cmh_id").alias("listed_cmh_id"))


def clean_issue_feed(issues: DataFrame, history: DataFrame) -> DataFrame:
    """One row per asset and date of ``issues``, with the same columns.

    Each field has its latest value that isn't NULL; of several loaded at one time, the largest. A
    missing clinic comes from the inventory of that day. ``loaded_at`` is the latest. Repeated rows
    change nothing, nor does cleaning the result again.
    """
    rows = issues.withColumn("device_type", known_platform(F.col("device_type")))

    def latest(field: str) -> Column:
        return F.max(F.when(F.col(field).isNotNull(), F.struct("loaded_at", F.col(field).alias("value")))).getField("value").alias(field)

    merged = rows.groupBy("asset_id", "date").agg(*map(latest, FIELDS), F.max("loaded_at").alias("loaded_at"))
    filled = merged.join(clinics_of_day(issues, history), ["ams_id", "date"], "left")
    return filled.withColumn("cmh_id", F.coalesce("cmh_id", "listed_cmh_id")).select(*issues.columns)
