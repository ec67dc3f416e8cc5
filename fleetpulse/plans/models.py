"""Jobs built on sketches, graphs and models: approximate counts, identity resolution,
next-day failure risk and the backlog forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.days import DateLike
from fleetpulse.operators import approx, episodes, forecast, identity, lifecycle, risk
from fleetpulse.plans.context import inputs
from fleetpulse.session import ensure_checkpoint_dir


def approx_failing_assets_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct failing devices per day and platform."""
    return approx.approx_failing_assets_by_day(inputs(spark, root).issues)


def approx_case_duration_quantiles(
    spark: SparkSession, root: str, as_of: DateLike | None = None
) -> DataFrame:
    """Approximate quantiles of closed case length per platform."""
    src = inputs(spark, root)
    runs = lifecycle.case_runs(src.issues, src.as_of(as_of), src.first_date)
    return approx.approx_case_duration_quantiles(runs)


def approx_top_clinics(
    spark: SparkSession, root: str, as_of: DateLike | None = None, k: int = 20
) -> DataFrame:
    """Approximate heavy-hitter clinics by failing device-days in the last thirty days."""
    src = inputs(spark, root)
    return approx.approx_top_clinics(src.issues, src.as_of(as_of), k)


def asset_identity_components(spark: SparkSession, root: str) -> DataFrame:
    """Resolve asset ids, inventory ids and tags into device entities."""
    ensure_checkpoint_dir(spark)
    src = inputs(spark, root)
    return identity.identity_components(src.issues, src.table("asset_history"))


def next_day_failure_risk(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Risk score of every recently failing asset for the report day."""
    src = inputs(spark, root)
    return risk.next_day_failure_risk(src.issues, src.as_of(as_of))


def backlog_forecast(
    spark: SparkSession, root: str, as_of: DateLike | None = None, horizon: int = 7
) -> DataFrame:
    """Forecast of failing devices per platform for the days after the report day."""
    src = inputs(spark, root)
    t = src.as_of(as_of)
    backlog = episodes.daily_backlog_calendar(src.issues, src.first_date, t)
    return forecast.backlog_forecast(backlog, t, horizon)
