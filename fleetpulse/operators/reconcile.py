"""Reconciliation of closed tickets with clinics, devices and the failure feed.

The imported closed-ticket list is hand-made: tags come in any letter case, some
tickets name a device of another clinic and some case numbers exist nowhere. The QC
listing pairs each ticket with every media player registered at its clinic; it is
meant for a handful of chosen clinics, whose filter is applied before the joins.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, as_date
from fleetpulse.operators.lifecycle import copy_classes

MEDIA_PLAYER_SUFFIX = "MediaPlayer"


def case_device_audit(
    closed_import: DataFrame,
    cases: DataFrame,
    clinics: DataFrame,
    devices: DataFrame,
    cmh_ids: Sequence[int],
    issues: DataFrame | None = None,
) -> DataFrame:
    """Each imported ticket at the chosen clinics beside every media player there.

    With ``issues``, only media players whose asset appears in the feed are listed.
    """
    chosen = cases.filter(F.col("cmh_id").isin(list(cmh_ids))).select(
        F.col("case_number").alias("_case"), F.col("cmh_id").alias("case_cmh_id")
    )
    tickets = closed_import.join(chosen, closed_import["case_number"] == chosen["_case"])
    clinic = clinics.select(F.col("id").alias("_clinic_id"), F.col("cmh_id").alias("clinic_cmh_id"))
    at_clinic = tickets.join(clinic, tickets["case_cmh_id"] == clinic["clinic_cmh_id"])
    players = devices.filter(F.col("type").endswith(MEDIA_PLAYER_SUFFIX)).select(
        F.col("id").alias("device_id"), "client_id", "asset_id", "type", "clinic_table_id"
    )
    paired = at_clinic.join(players, at_clinic["_clinic_id"] == players["clinic_table_id"])
    if issues is not None:
        # Pairs at the chosen clinics are few; the feed side is reduced to distinct
        # assets map-side before the semi join.
        failing = issues.select("asset_id").distinct()
        paired = paired.join(failing, "asset_id", "left_semi")
    out = paired.select(
        "asset_name", "completed_date", "case_cmh_id", "clinic_cmh_id",
        "device_id", "client_id", "asset_id", "type",
    ).distinct()
    return out.orderBy(
        *[F.col(c).asc_nulls_last() for c in ("asset_name", "completed_date", "case_cmh_id", "clinic_cmh_id")]
    )


def repair_durability(matches: DataFrame, issues: DataFrame, as_of: DateLike) -> DataFrame:
    """How many closed tickets' devices failed again within a week and a month, per month of completion.

    Only tickets with a full month behind them count. Each is joined with its own device's failing
    days, of which there is one a day at most.
    """
    ready = matches.filter(F.col("completed_date") <= F.lit(as_date(as_of) - dt.timedelta(days=30)))
    tickets = ready.select("asset_name", "completed_date", "case_number", "asset_id")
    failing = issues.select("asset_id", "date").distinct()
    after = F.datediff("date", "completed_date")
    again = tickets.join(failing, "asset_id").filter(after.between(1, 30)).groupBy(*tickets.columns).agg(F.min(after).alias("_after"))
    found = tickets.join(again, tickets.columns, "left")
    by_month = found.groupBy(F.trunc("completed_date", "month").alias("month")).agg(
        F.count("*").alias("tickets"), F.count_if(F.col("_after") <= 7).alias("failed_7"), F.count("_after").alias("failed_30")
    )
    return by_month.withColumn("failed_30_share", F.col("failed_30") / F.col("tickets"))


def ticket_import_rejects(closed_import: DataFrame, cases: DataFrame, history: DataFrame) -> DataFrame:
    """The imported tickets that the enrichment drops, each with the first reason that applies.

    For a tag that is only written differently, ``inventory_tag`` has the inventory's spelling.
    Tickets meet at most one row of each lookup, so a tag found at many clinics is no burden.
    """
    def plain(tag: str) -> Column:
        return F.upper(F.trim(F.col(tag)))

    tickets = closed_import.distinct().join(
        cases.select("case_number", "cmh_id", F.lit(True).alias("_case")), "case_number", "left"
    ).withColumn("_tag", plain("asset_name"))
    tags = history.select("cmh_id", "asset_tag").distinct()
    anywhere = tags.select(plain("asset_tag").alias("_tag")).distinct().withColumn("_known", F.lit(True))
    there = tags.groupBy("cmh_id", plain("asset_tag").alias("_tag")).agg(F.min("asset_tag").alias("inventory_tag"))
    dropped = tickets.join(tags.withColumnRenamed("asset_tag", "asset_name"), ["cmh_id", "asset_name"], "left_anti")
    found = dropped.join(anywhere, "_tag", "left").join(there, ["cmh_id", "_tag"], "left")
    reason = (
        F.when(F.col("_case").isNull(), "unknown case").when(F.col("cmh_id").isNull(), "case without clinic")
        .when(F.col("_known").isNull(), "unknown tag").when(F.col("inventory_tag").isNull(), "other clinic").otherwise("spelling")
    )
    return found.select("asset_name", "completed_date", "case_number", reason.alias("reason"), "inventory_tag")


def header_of(columns: Sequence[str], wanted: str) -> str:
    """The column of a hand-made import that is called ``wanted``, or ends so in words of its own.

    Case and the signs between words don't matter: ``case: Case Number`` is a ``case_number``. A column
    of exactly that name is preferred. None or several others are an error.
    """
    words = {c: "_".join(re.findall("[a-z0-9]+", c.lower())) for c in columns}
    exact = [c for c in columns if words[c] == wanted]
    found = exact or [c for c in columns if words[c].endswith("_" + wanted)]
    if len(found) != 1:
        raise ValueError(f"{len(found)} columns of the import look like {wanted!r}: {list(columns)}")
    return found[0]


def enrich_closed_cases(
    closed_import: DataFrame,
    cases: DataFrame,
    history: DataFrame,
    asset_col: str = "asset_name",
    case_col: str = "case_number",
) -> DataFrame:
    """Imported tickets with the clinic and inventory ids of the tagged device.

    The tag must equal the ticket's asset name exactly, at the ticket's clinic, in any
    export; unmatched tickets are dropped. All import columns are kept under their own
    names (``asset_col`` and ``case_col`` say which hold the tag and the case number); none may
    be called like one of the three that are added.
    """
    added = ("cmh_id", "ams_id", "asset_tag")
    if taken := [c for c in closed_import.columns if c.lower() in added]:
        raise ValueError(f"the import has columns named like the added ones: {taken}")
    tickets = closed_import.select(F.struct("*").alias("_row"), F.col(f"`{asset_col}`").alias("asset_tag"), F.col(f"`{case_col}`").alias("_case"))
    tickets = tickets.join(cases.select(F.col("case_number").alias("_case"), "cmh_id"), "_case")
    tags = history.join(tickets.select("cmh_id", "asset_tag").distinct(), ["cmh_id", "asset_tag"], "left_semi")
    matched = tickets.join(tags.select("cmh_id", "asset_tag", "ams_id").distinct(), ["cmh_id", "asset_tag"])
    return matched.select("_row.*", "cmh_id", "ams_id", "asset_tag").distinct()


def recent_cases(
    issues: DataFrame,
    as_of: DateLike,
    device_type: str = "LMP",
    days: int = 5,
    closed_only: bool = False,
) -> DataFrame:
    """Distinct (ams_id, asset_id, cmh_id, date) of one platform in ``[T - days, T]``.

    Flags are taken over the whole feed before the platform filter. Without
    ``closed_only`` they do not change which rows are listed, so none are computed;
    with it, only rows that close a case are kept, and since a row's closing depends
    only on later rows, the feed is read from ``T - days`` on.
    """
    t = as_date(as_of)
    lo = t - dt.timedelta(days=days)
    in_window = F.col("date").between(F.lit(lo), F.lit(t))
    if not closed_only:
        rows = issues.filter((F.col("device_type") == device_type) & in_window)
        return rows.select("ams_id", "asset_id", "cmh_id", "date").distinct()
    recent = issues.filter(F.col("date") >= F.lit(lo)).select(
        "date", "asset_id", "ams_id", "cmh_id", "device_type", *(
            [c for c in ("loaded_at", "issue_code", "hours_offline") if c in issues.columns]
        )
    )
    classes = copy_classes(recent)
    nxt, date = F.col("next_date"), F.col("date")
    closed = (nxt.isNull() & (date != F.lit(t))) | (F.datediff(nxt, date) > 1)
    kept = classes.filter(closed & (F.col("device_type") == device_type) & in_window)
    return kept.select("ams_id", "asset_id", "cmh_id", "date").distinct()


def ticket_keys(closed_import: DataFrame) -> DataFrame:
    """Distinct imported tickets with a completion date and their normalised tag."""
    return (
        closed_import.filter(F.col("completed_date").isNotNull())
        .select("asset_name", "completed_date", "case_number")
        .distinct()
        .withColumn("tag_key", F.upper(F.trim("asset_name")))
    )


def ticket_assets(tickets: DataFrame, history: DataFrame, issues: DataFrame) -> DataFrame:
    """Ticket tags resolved to inventory ids (history) and feed assets (issue rows).

    Output: tag_key, ams_id (NULL when the tag is unknown) and asset_id (NULL when the
    device has no feed rows), one row per distinct combination.
    """
    tag_devices = history.select(
        F.upper(F.trim("asset_tag")).alias("tag_key"), "ams_id"
    ).distinct()
    wanted = tickets.select("tag_key").distinct()
    devices = wanted.join(tag_devices, "tag_key", "left")
    feed_assets = issues.filter(F.col("ams_id").isNotNull()).select("ams_id", "asset_id").distinct()
    return devices.join(feed_assets, "ams_id", "left")


def match_tickets_to_cases(
    tickets: DataFrame, assets: DataFrame, cases: DataFrame, window_days: int = 7
) -> DataFrame:
    """Every (ticket, case) pair where the case of one of its assets ended in
    ``[completed_date - window_days, completed_date]``."""
    known = assets.filter(F.col("asset_id").isNotNull()).select("tag_key", "asset_id").distinct()
    ended = cases.select("asset_id", "start_date", "end_date").join(known, "asset_id")
    # joined on the day too, so that a tag of many devices and tickets doesn't pair them all
    days = F.explode(F.sequence(F.date_sub("completed_date", window_days), F.col("completed_date")))
    return tickets.withColumn("end_date", days).join(ended, ["tag_key", "end_date"])


def ticket_outage_match(
    tickets: DataFrame, assets: DataFrame, cases: DataFrame, window_days: int = 7
) -> DataFrame:
    """Each ticket with the case it closed: latest fitting end date, then smallest asset."""
    fitting = match_tickets_to_cases(tickets, assets, cases, window_days)
    # A ticket's fitting cases are few: cases of its devices ending in a one-week window.
    w = Window.partitionBy("asset_name", "completed_date", "case_number").orderBy(
        F.col("end_date").desc(), F.col("asset_id").asc()
    )
    ranked = fitting.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1)
    return ranked.select(
        "asset_name", "completed_date", "case_number", "asset_id", "start_date", "end_date",
        F.datediff("completed_date", "end_date").cast("int").alias("days_to_close"),
    )


def tickets_without_outage(
    tickets: DataFrame, assets: DataFrame, cases: DataFrame, window_days: int = 7
) -> DataFrame:
    """Tickets with no fitting case, and why: unknown tag, no failures, no case in window."""
    fitting = match_tickets_to_cases(tickets, assets, cases, window_days).select(
        "asset_name", "completed_date", "case_number"
    ).distinct()
    per_tag = assets.groupBy("tag_key").agg(
        F.count("ams_id").alias("_devices"), F.count("asset_id").alias("_assets")
    )
    unmatched = tickets.join(fitting, ["asset_name", "completed_date", "case_number"], "left_anti")
    explained = unmatched.join(per_tag, "tag_key", "left")
    reason = (
        F.when(F.coalesce(F.col("_devices"), F.lit(0)) == 0, "unknown tag")
        .when(F.coalesce(F.col("_assets"), F.lit(0)) == 0, "no failures")
        .otherwise("no case in window")
    )
    return explained.select("asset_name", "completed_date", "case_number", reason.alias("reason"))


def outages_without_ticket(
    cases: DataFrame, support_cases: DataFrame, as_of: DateLike, days: int = 30,
    min_length: int = 2, grace_days: int = 3,
) -> DataFrame:
    """Recent closed multi-day outages whose clinic opened no ticket around them.

    A case is covered when its clinic has a ticket created between its start and
    ``grace_days`` after its end. Rather than pairing every case with every ticket of
    its clinic (the enterprise clinic has many of both), each case is expanded to the
    days it covers and semi-joined with the distinct (clinic, day) pairs on which
    tickets were created, so every case-day meets at most one row.
    """
    t = as_date(as_of)
    lo, hi = t - dt.timedelta(days=days - 1), t - dt.timedelta(days=1)
    recent = cases.filter(
        ~F.col("is_open")
        & (F.col("length_days") >= min_length)
        & F.col("end_date").between(F.lit(lo), F.lit(hi))
        & F.col("cmh_id").isNotNull()
    ).select("asset_id", "start_date", "end_date", "cmh_id")
    case_days = recent.select(
        "asset_id", "start_date", "cmh_id",
        F.explode(F.sequence("start_date", F.date_add("end_date", grace_days))).alias("day"),
    )
    ticket_days = support_cases.select("cmh_id", F.col("created_date").alias("day")).distinct()
    covered = case_days.join(ticket_days, ["cmh_id", "day"], "left_semi").select(
        "asset_id", "start_date"
    ).distinct()
    return recent.join(covered, ["asset_id", "start_date"], "left_anti")


def time_to_ticket_close(matches: DataFrame) -> DataFrame:
    """Days from outage start to ticket completion, per month of completion."""
    days = F.datediff("completed_date", "start_date")
    rows = matches.select(F.trunc("completed_date", "month").alias("month"), days.alias("days"))
    return rows.groupBy("month").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("days").cast("double").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )


def ticket_import_duplicates(closed_import: DataFrame, support_cases: DataFrame) -> DataFrame:
    """Case numbers imported more than once, or unknown to the ticket system."""
    per_case = closed_import.groupBy("case_number").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("asset_name").alias("asset_names"),
        F.count_distinct("completed_date").alias("completion_dates"),
    )
    known = support_cases.select("case_number").distinct().withColumn("_known", F.lit(True))
    joined = per_case.join(known, "case_number", "left").withColumn(
        "known", F.col("_known").isNotNull()
    )
    return joined.filter((F.col("rows") > 1) | ~F.col("known")).select(
        "case_number", "rows", "asset_names", "completion_dates", "known"
    )


def clinic_ticket_load(support_cases: DataFrame) -> DataFrame:
    """Tickets opened and still unresolved per clinic and week (weeks start on Monday)."""
    week = F.date_trunc("week", F.col("created_date")).cast("date")
    return support_cases.groupBy("cmh_id", week.alias("week")).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(~F.col("status").eqNullSafe(F.lit("Closed")), 1)).alias("unresolved"),
    )


def ticket_latency_by_rank(
    matches: DataFrame, support_cases: DataFrame, accounts: DataFrame, split: int = 5
) -> DataFrame:
    """Days from outage start to ticket completion per clinic rank band of the ticket.

    The ticket's clinic comes from its case; the band is ``1-5`` below ``split``,
    ``6-10`` otherwise and ``none`` without a rank.
    """
    clinic = support_cases.select("case_number", "cmh_id")
    ranks = accounts.groupBy("cmh_id").agg(F.max("ranking").alias("ranking"))
    rows = matches.join(clinic, "case_number", "left").join(ranks, "cmh_id", "left")
    band = (
        F.when(F.col("ranking").isNull(), "none")
        .when(F.col("ranking") < split, "1-5")
        .otherwise("6-10")
    )
    days = F.datediff("completed_date", "start_date")
    return rows.select(band.alias("rank_band"), days.alias("days")).groupBy("rank_band").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.avg("days").cast("double").alias("mean_days"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY days)").cast("int").alias("median_days"),
        F.max("days").cast("int").alias("max_days"),
    )
