"""Report jobs: case lifecycle, balances, fleet rates, the snapshot and reconciliation.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the input
tables, reads what it needs with the declared schemas and returns a DataFrame.
Report views are also published under their names so that other reports and SQL can
read them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, as_date
from fleetpulse.operators import balances, fleet, lifecycle, reconcile
from fleetpulse.plans.context import inputs
from fleetpulse.sources.publish import new_run_name, publish_view, save_table
from fleetpulse.sources.tables import table_path

# A small sample of clinics for the closed-ticket QC listing.
QC_CLINICS = (100000, 100001, 100002, 100003, 100004)


def _flag_classes(spark: SparkSession, root: str, as_of: DateLike | None, *columns: str):
    """The flagged feed with only the ``columns`` that a report needs, which keeps its shuffles narrow."""
    src = inputs(spark, root)
    t = src.as_of(as_of)
    rows = src.issues.select("date", "asset_id", *columns, "loaded_at")
    return src, t, lifecycle.flag_classes(rows, t, src.first_date)


def case_flags(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Every feed row with its new_case and closed_case flags."""
    src = inputs(spark, root)
    return lifecycle.case_flags(src.issues, src.as_of(as_of), src.first_date)


def case_flags_uncensored(spark: SparkSession, root: str) -> DataFrame:
    """Trial flags from hour gaps, with no first-day or today exception."""
    return lifecycle.case_flags_uncensored(inputs(spark, root).issues)


def daily_case_summary(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Open, new, carried-over and closed cases per device type and day."""
    _, _, classes = _flag_classes(spark, root, as_of, "device_type")
    return publish_view(balances.daily_case_summary(classes), "daily_case_summary")


def case_balance_next_row(
    spark: SparkSession, root: str, as_of: DateLike | None = None
) -> DataFrame:
    """Each day's closures against the next reported day's figures per device type."""
    _, t, classes = _flag_classes(spark, root, as_of, "device_type")
    summary = balances.daily_case_summary(classes)
    return publish_view(balances.case_balance_next_row(summary, t), "case_balance_next_row")


def case_ledger(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Every flagged row posted twice, as a set."""
    _, _, classes = _flag_classes(spark, root, as_of, "ams_id", "cmh_id", "device_type")
    return balances.case_ledger(classes)


def case_rollforward(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Starting balance + new - closed = net cases per device type and day."""
    _, t, classes = _flag_classes(spark, root, as_of, "device_type")
    out = balances.case_rollforward(balances.posted_rows(classes), t)
    return publish_view(out, "case_rollforward")


def asset_clinic_map(spark: SparkSession, root: str) -> DataFrame:
    """One clinic and inventory id per asset over its whole failure history."""
    return balances.asset_clinic_map(inputs(spark, root).issues)


def case_rollforward_by_rank(
    spark: SparkSession, root: str, as_of: DateLike | None = None
) -> DataFrame:
    """The daily roll-forward split by the clinic rank of each asset."""
    src, t, classes = _flag_classes(spark, root, as_of, "device_type")
    # The map needs no flags: one map-side-combined aggregate over the feed.
    clinic_map = balances.asset_clinic_map(src.issues)
    out = balances.case_rollforward_by_rank(
        balances.posted_rows(classes), clinic_map, src.table("clinic_accounts"), t
    )
    return publish_view(out, "case_rollforward_by_rank")


def closing_counts(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Distinct carried-over and closed assets per device type and day."""
    _, _, classes = _flag_classes(spark, root, as_of, "device_type")
    return balances.closing_counts(classes)


def opening_counts(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Distinct carried-over and new assets per device type, dated a day earlier."""
    _, _, classes = _flag_classes(spark, root, as_of, "device_type")
    return balances.opening_counts(classes)


def report_dates(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Every date of the opening or closing counts."""
    return balances.report_dates(inputs(spark, root).issues)


def disconnected_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """Failing installed devices per day and rank, by platform."""
    src = inputs(spark, root)
    return fleet.disconnected_by_rank(
        src.issues, src.table("asset_current"), src.table("clinic_accounts")
    )


def _history_since(src, since: DateLike | None):
    history = src.table("asset_history")
    if since is None:
        return history
    # An export describes the day before it, so day >= since means export day >= since + 1.
    first_export = F.lit(as_date(since)).cast("timestamp_ntz") + F.expr("INTERVAL 1 DAY")
    return history.filter(F.col("export_date") >= first_export)


def installed_base_by_rank(spark: SparkSession, root: str) -> DataFrame:
    """Installed waiting-room screens per day and rank, by media-player platform."""
    src = inputs(spark, root)
    return fleet.installed_base_by_rank(
        src.table("asset_history"), src.table("clinic_accounts"), src.table("tag_registry"),
        src.table("sku_catalog"), src.table("sku_types"),
    )


def _coverage(spark: SparkSession, root: str, since: DateLike) -> DataFrame:
    src = inputs(spark, root)
    s = as_date(since)
    installed = fleet.installed_base_by_rank(
        _history_since(src, s), src.table("clinic_accounts"), src.table("tag_registry"),
        src.table("sku_catalog"), src.table("sku_types"),
    )
    failing = fleet.disconnected_by_rank(
        src.issues.filter(F.col("date") >= F.lit(s)),
        src.table("asset_current"),
        src.table("clinic_accounts"),
    )
    return fleet.fleet_coverage(installed, failing, s)


def fleet_coverage(
    spark: SparkSession, root: str, since: DateLike = fleet.DEFAULT_SINCE
) -> DataFrame:
    """Installed base beside failing counts per day and rank, from ``since`` on."""
    return publish_view(_coverage(spark, root, since), "fleet_coverage")


def disconnect_rate_by_band(
    spark: SparkSession, root: str, since: DateLike = fleet.DEFAULT_SINCE, split: int = 5
) -> DataFrame:
    """Percentage of the installed base failing per day and rank band."""
    out = fleet.disconnect_rate_by_band(_coverage(spark, root, since), split)
    return publish_view(out, "disconnect_rate_by_band")


def with_daily_total(
    spark: SparkSession, root: str, since: DateLike = fleet.DEFAULT_SINCE
) -> DataFrame:
    """Fleet coverage rows with the day's all-rank failing total."""
    return fleet.with_daily_total(_coverage(spark, root, since))


def daily_rank_metrics(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Twelve case measures per day and rank over installed devices."""
    src = inputs(spark, root)
    return fleet.daily_rank_metrics(
        src.issues, src.table("asset_current"), src.table("clinic_accounts"),
        src.as_of(as_of), src.first_date,
    )


def current_snapshot(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """One row per rank with today's backlog and yesterday's closures.

    Only the last three days of the feed are read: flags from yesterday on need the
    day before, and ``d0`` comes from the whole feed.
    """
    src = inputs(spark, root)
    t = src.as_of(as_of)
    metrics = fleet.daily_rank_metrics(
        src.issues, src.table("asset_current"), src.table("clinic_accounts"), t,
        src.first_date, since=t - dt.timedelta(days=1),
    )
    return publish_view(fleet.current_snapshot(metrics, t), "current_snapshot")


def recent_cases(
    spark: SparkSession,
    root: str,
    as_of: DateLike | None = None,
    device_type: str = "LMP",
    days: int = 5,
) -> DataFrame:
    """Failing rows of one platform over the last few days."""
    src = inputs(spark, root)
    return reconcile.recent_cases(src.issues, src.as_of(as_of), device_type, days)


def recent_closed_cases(
    spark: SparkSession,
    root: str,
    as_of: DateLike | None = None,
    device_type: str = "LMP",
    days: int = 5,
) -> DataFrame:
    """Cases of one platform that closed within the last few days."""
    src = inputs(spark, root)
    return reconcile.recent_cases(src.issues, src.as_of(as_of), device_type, days, closed_only=True)


def case_device_audit(
    spark: SparkSession, root: str, cmh_ids: Sequence[int] = QC_CLINICS
) -> DataFrame:
    """QC listing: closed tickets at chosen clinics beside every media player there."""
    src = inputs(spark, root)
    return reconcile.case_device_audit(
        src.table("closed_ticket_import"), src.table("support_cases"),
        src.table("clinic_master"), src.table("device_master"), cmh_ids,
    )


def case_device_audit_failing(
    spark: SparkSession, root: str, cmh_ids: Sequence[int] = QC_CLINICS
) -> DataFrame:
    """The QC listing restricted to media players that appear in the failure feed."""
    src = inputs(spark, root)
    return reconcile.case_device_audit(
        src.table("closed_ticket_import"), src.table("support_cases"),
        src.table("clinic_master"), src.table("device_master"), cmh_ids, issues=src.issues,
    )


def enrich_closed_cases(
    spark: SparkSession, root: str, table: str | None = None, imported: DataFrame | None = None,
    asset_col: str | None = None, case_col: str | None = None,
) -> DataFrame:
    """Store the imported tickets with the clinic and inventory ids of the tagged device.

    The result becomes the new catalog table ``table`` (by default one with a name of its own); if that
    exists already, nothing is written and it is an error. ``imported`` may have any columns, by default
    those of ``closed_ticket_import`` as it is stored; they are kept. The two that hold the tag and
    the case number are recognised by their names unless they are given.
    """
    src = inputs(spark, root)
    if imported is None:
        imported = spark.read.parquet(table_path(root, "closed_ticket_import"))
    out = reconcile.enrich_closed_cases(
        imported, src.table("support_cases"), src.table("asset_history"),
        asset_col or reconcile.header_of(imported.columns, "asset_name"),
        case_col or reconcile.header_of(imported.columns, "case_number"),
    )
    return save_table(out, table or new_run_name("enriched_closed_cases"))


def daily_report_set(
    spark: SparkSession, root: str, as_of: DateLike | None = None
) -> tuple[dict[str, DataFrame], list[DataFrame]]:
    """The seven daily reports for one day, sharing their intermediate results.

    The case flags are computed once for the four balance reports and the coverage
    once for the two rate reports; both are persisted while the reports are written.
    Returns the reports by name and the persisted intermediates (to release after).
    """
    src = inputs(spark, root)
    t = src.as_of(as_of)
    needed = src.issues.select("date", "asset_id", "device_type", "loaded_at")
    classes = lifecycle.flag_classes(needed, t, src.first_date).persist()
    coverage = _coverage(spark, root, fleet.DEFAULT_SINCE).persist()
    summary = balances.daily_case_summary(classes)
    posted = balances.posted_rows(classes)
    metrics = fleet.daily_rank_metrics(
        src.issues, src.table("asset_current"), src.table("clinic_accounts"), t,
        src.first_date, since=t - dt.timedelta(days=1),
    )
    out = {
        "daily_case_summary": summary,
        "case_balance_next_row": balances.case_balance_next_row(summary, t),
        "case_rollforward": balances.case_rollforward(posted, t),
        "case_rollforward_by_rank": balances.case_rollforward_by_rank(
            posted, balances.asset_clinic_map(src.issues), src.table("clinic_accounts"), t
        ),
        "fleet_coverage": coverage,
        "disconnect_rate_by_band": fleet.disconnect_rate_by_band(coverage),
        "current_snapshot": fleet.current_snapshot(metrics, t),
    }
    return out, [classes, coverage]
