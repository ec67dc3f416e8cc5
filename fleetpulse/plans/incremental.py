"""Incremental maintenance of the flagged feed, delivery by delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.days import DateLike
from fleetpulse.plans.context import inputs
from fleetpulse.sources.publish import new_run_dir
from fleetpulse.streaming.flag_store import incremental_case_flags as apply_deliveries


def incremental_case_flags(
    spark: SparkSession, root: str, as_of: DateLike | None = None, target: str | None = None
) -> DataFrame:
    """Apply the feed's deliveries in load order to a stored flagged table and return it."""
    src = inputs(spark, root)
    target = target or new_run_dir(spark, "incremental_case_flags")
    return apply_deliveries(spark, src.issues, target, src.as_of(as_of))
