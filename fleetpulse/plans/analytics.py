"""Analytics jobs: outage cases, feed quality, inventory history, rates and tickets.

Each job takes ``(spark, root)`` like the report jobs, reads its tables with the
declared schemas and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.days import DateLike
from fleetpulse.operators import (
    balances,
    episodes,
    inventory,
    lifecycle,
    quality,
    rates,
    reconcile,
)
from fleetpulse.plans.context import Inputs, inputs
from fleetpulse.sources.publish import new_run_name, save_table


def _runs(src: Inputs, as_of: DateLike | None, max_gap: int = 0) -> DataFrame:
    return lifecycle.case_runs(src.issues, src.as_of(as_of), src.first_date, max_gap=max_gap)


# Outage cases


def case_episodes(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """One row per outage case with its first and last day."""
    src = inputs(spark, root)
    return episodes.episodes(_runs(src, as_of))


def case_episodes_gap_tolerant(
    spark: SparkSession, root: str, as_of: DateLike | None = None, max_gap: int = 1
) -> DataFrame:
    """Outage cases where a gap of up to ``max_gap`` days does not split a case."""
    src = inputs(spark, root)
    return episodes.gap_tolerant_episodes(_runs(src, as_of, max_gap))


def case_duration_stats(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Time to restore per platform and month of closing."""
    src = inputs(spark, root)
    return episodes.case_duration_stats(_runs(src, as_of))


def outage_survival(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Chance that an outage lasts longer than a number of days, per platform; open cases count."""
    return episodes.outage_survival(_runs(inputs(spark, root), as_of))


def open_case_list(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Work list of cases still open on the report day."""
    src = inputs(spark, root)
    t = src.as_of(as_of)
    return episodes.open_case_list(_runs(src, t), src.issues, src.table("clinic_accounts"), t)


def open_case_aging(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Open cases by platform and age bucket."""
    return episodes.open_case_aging(open_case_list(spark, root, as_of))


def chronic_assets(
    spark: SparkSession, root: str, as_of: DateLike | None = None, window: int = 30,
    min_cases: int = 3,
) -> DataFrame:
    """Assets with repeated cases in the last ``window`` days."""
    src = inputs(spark, root)
    t = src.as_of(as_of)
    return episodes.chronic_assets(_runs(src, t), src.issues, t, window, min_cases)


def reopened_cases(
    spark: SparkSession, root: str, as_of: DateLike | None = None, within: int = 7
) -> DataFrame:
    """Closed cases that came back within ``within`` days of recovery."""
    src = inputs(spark, root)
    return episodes.reopened_cases(_runs(src, as_of), within)


def time_between_failures(
    spark: SparkSession, root: str, as_of: DateLike | None = None
) -> DataFrame:
    """Mean days between consecutive case starts per asset."""
    src = inputs(spark, root)
    return episodes.time_between_failures(_runs(src, as_of))


def daily_backlog_calendar(
    spark: SparkSession, root: str, as_of: DateLike | None = None
) -> DataFrame:
    """Failing devices per platform for every calendar day."""
    src = inputs(spark, root)
    return episodes.daily_backlog_calendar(src.issues, src.first_date, src.as_of(as_of))


def rolling_failure_rate(
    spark: SparkSession, root: str, as_of: DateLike | None = None
) -> DataFrame:
    """Seven-day moving average of failing devices per platform."""
    src = inputs(spark, root)
    backlog = episodes.daily_backlog_calendar(src.issues, src.first_date, src.as_of(as_of))
    return episodes.rolling_failure_rate(backlog, src.first_date)


def incident_days(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Days when a platform's failing devices spiked above its four-week baseline."""
    src = inputs(spark, root)
    backlog = episodes.daily_backlog_calendar(src.issues, src.first_date, src.as_of(as_of))
    return episodes.incident_days(backlog, src.first_date)


def clinic_daily_summary(
    spark: SparkSession, root: str, as_of: DateLike | None = None
) -> DataFrame:
    """Open, new and closed cases per clinic and day."""
    src = inputs(spark, root)
    rows = src.issues.select("date", "asset_id", "cmh_id", "loaded_at")
    classes = lifecycle.flag_classes(rows, src.as_of(as_of), src.first_date)
    return balances.clinic_daily_summary(classes)


# Feed and reference-data quality


def duplicate_asset_days(spark: SparkSession, root: str) -> DataFrame:
    """Asset-days delivered more than once, with their loads and exact repeats."""
    return quality.duplicate_asset_days(inputs(spark, root).issues)


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Rows per day that arrived after the next day's report would have run."""
    return quality.late_arrivals(inputs(spark, root).issues)


def restated_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failing devices first reported per platform and day against the final count."""
    return quality.restated_daily_summary(inputs(spark, root).issues)


def feed_gap_days(spark: SparkSession, root: str) -> DataFrame:
    """Days missing from the failure feed or from the inventory exports."""
    src = inputs(spark, root)
    return quality.feed_gap_days(src.issues, src.table("asset_history"))


def orphan_issue_rows(spark: SparkSession, root: str) -> DataFrame:
    """Failure rows per day of unknown devices, devices not installed or unknown clinics."""
    src = inputs(spark, root)
    return quality.orphan_issue_rows(
        src.issues, src.table("asset_current"), src.table("clinic_accounts")
    )


def registry_tag_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Registry tags that collide when letter case is ignored."""
    return quality.registry_tag_conflicts(inputs(spark, root).table("tag_registry"))


def platform_sku_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Failing devices whose reported platform disagrees with their registered SKU type."""
    src = inputs(spark, root)
    return quality.platform_sku_mismatch(
        src.issues, src.table("asset_history"), src.table("tag_registry"),
        src.table("sku_catalog"), src.table("sku_types"),
    )


def asset_identity_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Assets whose rows disagree on inventory id, platform or clinic over time."""
    return quality.asset_identity_conflicts(inputs(spark, root).issues)


# Inventory history


def asset_history_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Daily inventory snapshots compressed into validity intervals per device."""
    return inventory.asset_history_intervals(inputs(spark, root).table("asset_history"))


def asset_moves(spark: SparkSession, root: str) -> DataFrame:
    """Devices that moved between clinics, with the day of each move."""
    return inventory.asset_moves(inputs(spark, root).table("asset_history"))


def latest_asset_state(spark: SparkSession, root: str) -> DataFrame:
    """The latest exported inventory record of every device."""
    return inventory.latest_asset_state(inputs(spark, root).table("asset_history"))


def status_drift(spark: SparkSession, root: str) -> DataFrame:
    """Devices whose current status differs from their latest exported status."""
    src = inputs(spark, root)
    latest = inventory.latest_asset_state(src.table("asset_history"))
    return inventory.status_drift(src.table("asset_current"), latest)


def installed_base_daily(spark: SparkSession, root: str) -> DataFrame:
    """Installed devices and their clinics per day and product."""
    return inventory.installed_base_daily(inputs(spark, root).table("asset_history"))


def installed_base_changes(spark: SparkSession, root: str) -> DataFrame:
    """Devices entering and leaving the installed base per day and product."""
    return inventory.installed_base_changes(inputs(spark, root).table("asset_history"))


# Rates and trends


def availability_by_rank_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of installed device-days without a failure, per clinic rank and month."""
    src = inputs(spark, root)
    return rates.availability_by_rank_month(
        src.table("asset_history"), src.issues, src.table("clinic_accounts")
    )


def clinic_failure_rate(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Failure rate of each clinic's installed devices over the last thirty days."""
    src = inputs(spark, root)
    return rates.clinic_failure_rate(src.table("asset_history"), src.issues, src.as_of(as_of))


def top_clinics_by_downtime(
    spark: SparkSession, root: str, as_of: DateLike | None = None, k: int = 20
) -> DataFrame:
    """The clinics with the most failing device-days in the last thirty days."""
    src = inputs(spark, root)
    return rates.top_clinics_by_downtime(src.issues, src.as_of(as_of), k)


def weekly_band_trend(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Failing device-days per week and rank band, with the change from the week before."""
    src = inputs(spark, root)
    return rates.weekly_band_trend(src.issues, src.table("clinic_accounts"), src.as_of(as_of))


def failures_by_issue_code(spark: SparkSession, root: str) -> DataFrame:
    """Failing devices, rows and mean hours offline per day and issue code."""
    return rates.failures_by_issue_code(inputs(spark, root).issues)


def sku_failure_rate(spark: SparkSession, root: str) -> DataFrame:
    """Failure rate of installed device-days by SKU type and month."""
    src = inputs(spark, root)
    return rates.sku_failure_rate(
        src.table("asset_history"), src.issues, src.table("tag_registry"),
        src.table("sku_catalog"), src.table("sku_types"),
    )


# Tickets


def _ticket_inputs(src: Inputs, as_of: DateLike | None):
    tickets = reconcile.ticket_keys(src.table("closed_ticket_import"))
    assets = reconcile.ticket_assets(tickets, src.table("asset_history"), src.issues)
    return tickets, assets, _runs(src, as_of)


def ticket_outage_match(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Each imported closed ticket with the outage case of its device that it closed."""
    src = inputs(spark, root)
    return reconcile.ticket_outage_match(*_ticket_inputs(src, as_of))


def tickets_without_outage(
    spark: SparkSession, root: str, as_of: DateLike | None = None
) -> DataFrame:
    """Closed tickets with no matching outage of the tagged device, and why."""
    src = inputs(spark, root)
    return reconcile.tickets_without_outage(*_ticket_inputs(src, as_of))


def time_to_ticket_close(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Days from outage start to ticket completion, per month of completion."""
    return reconcile.time_to_ticket_close(ticket_outage_match(spark, root, as_of))


def outages_without_ticket(
    spark: SparkSession, root: str, as_of: DateLike | None = None
) -> DataFrame:
    """Recent multi-day outages at clinics that opened no ticket around them."""
    src = inputs(spark, root)
    t = src.as_of(as_of)
    return reconcile.outages_without_ticket(_runs(src, t), src.table("support_cases"), t)


def ticket_import_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Case numbers imported more than once or unknown to the ticket system."""
    src = inputs(spark, root)
    return reconcile.ticket_import_duplicates(
        src.table("closed_ticket_import"), src.table("support_cases")
    )


def clinic_ticket_load(spark: SparkSession, root: str) -> DataFrame:
    """Support tickets opened and still unresolved per clinic and week."""
    return reconcile.clinic_ticket_load(inputs(spark, root).table("support_cases"))


def case_rank_migration(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Outage cases whose clinic rank changed between their first and last day."""
    src = inputs(spark, root)
    return episodes.case_rank_migration(_runs(src, as_of), src.table("clinic_accounts"))


def ticket_latency_by_rank(
    spark: SparkSession, root: str, as_of: DateLike | None = None
) -> DataFrame:
    """Days from outage start to ticket completion per clinic rank band."""
    src = inputs(spark, root)
    return reconcile.ticket_latency_by_rank(
        ticket_outage_match(spark, root, as_of), src.table("support_cases"),
        src.table("clinic_accounts"),
    )


def early_failure_after_install(spark: SparkSession, root: str) -> DataFrame:
    """How soon newly installed devices fail, per month of installation."""
    src = inputs(spark, root)
    return inventory.early_failure_after_install(src.table("asset_history"), src.issues)


def repair_durability(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """Share of closed tickets whose device failed again within a month of completion."""
    src = inputs(spark, root)
    t = src.as_of(as_of)
    return reconcile.repair_durability(ticket_outage_match(spark, root, t), src.issues, t)


def ticket_import_rejects(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Store the imported tickets that the enrichment drops, with the reasons, as a table of their own."""
    src = inputs(spark, root)
    rejects = reconcile.ticket_import_rejects(src.table("closed_ticket_import"), src.table("support_cases"), src.table("asset_history"))
    return save_table(rejects, table or new_run_name("ticket_import_rejects"))


def device_overview(spark: SparkSession, root: str, as_of: DateLike | None = None) -> DataFrame:
    """One wide row per device: where it is, what it is, its status, and how it has been failing."""
    src = inputs(spark, root)
    types = quality.sku_type_names(src.table("tag_registry"), src.table("sku_catalog"), src.table("sku_types"))
    return inventory.device_overview(
        inventory.latest_asset_state(src.table("asset_history")), src.table("asset_current"),
        episodes.clinic_ranking(src.table("clinic_accounts")), types, src.issues, src.as_of(as_of),
    )


def site_outages(spark: SparkSession, root: str) -> DataFrame:
    """Outages of whole clinics, where many devices fail together."""
    src = inputs(spark, root)
    return rates.site_outages(src.table("asset_history"), src.issues)
