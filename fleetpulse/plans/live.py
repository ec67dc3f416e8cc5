"""Report views that follow the clock and the tables.

A view made from a DataFrame keeps the files and the day it was made with. These views are stored
as SQL text instead, which Spark resolves anew whenever a view is read: a session left open
reports on the current day (UTC) and sees rows added since. The day itself is a view,
``report_day``; replacing it moves all reports to another day.

A failing row that was delivered ``copies`` times is kept once. Only its first copy can carry on the
day before; all others count as new cases, as in the stored reports.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.sources.publish import drop_view
from fleetpulse.sources.tables import column_names, table_path

TABLES = (
    "screen_issue_daily", "asset_current", "asset_history", "clinic_accounts", "tag_registry", "sku_catalog", "sku_types",
)

# Views that the reports are made of; each reads those before it.
SHARED = {
    "report_day": "SELECT to_date(to_utc_timestamp(current_timestamp(), current_timezone())) AS day",
    "live_account_ranks": "SELECT DISTINCT cmh_id, ranking FROM live_clinic_accounts",
    "live_flags": """
        SELECT asset_id, device_type, date, date = first_day OR coalesce(datediff(date, before) = 1, false) AS carried,
               if(date = first_day, 0, copies - if(datediff(date, before) = 1, 1, 0)) AS opened,
               if(coalesce(datediff(after, date) > 1, date != (SELECT day FROM report_day)), 1, 0) AS closed
        FROM (SELECT *, lag(date) OVER by_asset AS before, lead(date) OVER by_asset AS after,
                     (SELECT min(date) FROM live_screen_issue_daily) AS first_day
              FROM (SELECT asset_id, device_type, date, loaded_at, count(*) AS copies FROM live_screen_issue_daily GROUP BY ALL)
              WINDOW by_asset AS (PARTITION BY asset_id ORDER BY date, loaded_at, device_type NULLS LAST))
    """,
    # every failing day is on the books that evening, and what carried on was there the evening before
    "live_postings": """
        SELECT device_type, day, asset_id, bool_or(held) AS held, bool_or(posted.opened) AS opened, bool_or(posted.closed) AS closed
        FROM live_flags LATERAL VIEW inline(array(
            named_struct('day', date, 'held', true, 'opened', false, 'closed', closed = 1),
            named_struct('day', date_sub(date, 1), 'held', carried, 'opened', opened > 0, 'closed', false))) posted AS day, held, opened, closed
        WHERE day != (SELECT day FROM report_day)
        GROUP BY device_type, day, asset_id
    """,
    "live_installed": """
        SELECT date, ranking, count(*) AS total_wrs, count_if(linux) AS total_lmp, count_if(android) AS total_amp
        FROM (SELECT date_sub(CAST(export_date AS DATE), 1) AS date, ranking, ams_id,
                     coalesce(bool_or(linux), false) AS linux, coalesce(bool_or(android), false) AS android
              FROM live_asset_history JOIN live_account_ranks USING (cmh_id)
              LEFT JOIN (SELECT upper(field_services_tag) AS tag, bool_or(name = 'LINUX_MEDIA_PLAYER') AS linux,
                                bool_or(name = 'ANDROID_MEDIA_PLAYER') AS android
                         FROM live_tag_registry JOIN live_sku_catalog AS sku ON sku_id = sku.id
                         JOIN live_sku_types AS type ON sku_type_id = type.id GROUP BY ALL) ON upper(asset_tag) = tag
              WHERE product = 'Waiting Room Screen' AND status = 'Installed' AND ranking IS NOT NULL
              GROUP BY ALL)
        GROUP BY date, ranking
    """,
    "live_failing": """
        SELECT date, ranking, count(*) AS total_disconnectd, count_if(amp) AS num_amp, count_if(lmp) AS num_lmp
        FROM (SELECT date, ranking, ams_id, coalesce(bool_or(device_type = 'AMP'), false) AS amp,
                     coalesce(bool_or(device_type = 'LMP'), false) AS lmp
              FROM live_screen_issue_daily
              LEFT SEMI JOIN (SELECT ams_id FROM live_asset_current WHERE status = 'Installed') USING (ams_id)
              LEFT JOIN live_account_ranks USING (cmh_id)
              GROUP BY date, ranking, ams_id)
        GROUP BY date, ranking
    """,
    # flags of installed devices, for today and yesterday only; the day before them is read for the flags
    "live_recent_flags": """
        SELECT *, date = first_day OR coalesce(datediff(date, before) = 1, false) AS carried,
               if(date = first_day, 0, copies - if(datediff(date, before) = 1, 1, 0)) AS opened,
               if(coalesce(datediff(after, date) > 1, date != (SELECT day FROM report_day)), 1, 0) AS closed
        FROM (SELECT *, lag(date) OVER by_asset AS before, lead(date) OVER by_asset AS after,
                     (SELECT min(date) FROM live_screen_issue_daily) AS first_day
              FROM (SELECT asset_id, ams_id, device_type, date, loaded_at, ranking, count(*) AS copies
                    FROM live_screen_issue_daily JOIN live_asset_current AS device USING (ams_id)
                    LEFT JOIN live_clinic_accounts USING (cmh_id)
                    WHERE device.status = 'Installed' AND date >= date_sub((SELECT day FROM report_day), 2)
                    GROUP BY ALL)
              WINDOW by_asset AS (PARTITION BY asset_id ORDER BY date, loaded_at, ams_id, device_type NULLS LAST, ranking NULLS LAST))
        WHERE date BETWEEN date_sub((SELECT day FROM report_day), 1) AND (SELECT day FROM report_day)
    """,
}

_BALANCE = """
    count_if(held) AS starting_balance, count_if(opened) AS new_cases, count_if(closed) AS closed_cases,
    count_if(held) + count_if(opened) - count_if(closed) AS net_cases
"""


def _snapshot_measures() -> str:
    """Today's measures, then yesterday's closures, of all platforms and of each."""
    today, yesterday = "date = (SELECT day FROM report_day)", "date != (SELECT day FROM report_day)"
    sql = {}
    for prefix, rows in (("", "true"), ("lmp_", "device_type = 'LMP'"), ("amp_", "device_type = 'AMP'")):
        # a day without any row of the rank has no counts; one without rows of the platform has zeros
        there = f"count_if({today}) > 0"
        sql[f"{prefix}total_disconnects"] = f"if({there}, count(DISTINCT if({today} AND {rows}, ams_id, NULL)), NULL)"
        sql[f"{prefix}previously_opened_cases"] = f"if({there}, count(DISTINCT if({today} AND {rows} AND carried, ams_id, NULL)), NULL)"
        sql[f"{prefix}new_cases"] = f"sum(if({today} AND {rows}, opened, NULL))"
        sql[f"{prefix}closed_cases"] = f"CAST(sum(if({yesterday} AND {rows}, closed, NULL)) AS BIGINT)"
    order = column_order("current_snapshot")[1:]
    return ", ".join(f"{sql[name]} AS {name}" for name in order)


def column_order(report: str) -> tuple[str, ...]:
    """Columns of the reports whose order can't be read off their query."""
    return {
        "current_snapshot": (
            "ranking", "total_disconnects", "previously_opened_cases", "new_cases", "lmp_total_disconnects", "lmp_new_cases",
            "lmp_previously_opened_cases", "amp_total_disconnects", "amp_previously_opened_cases", "amp_new_cases",
            "closed_cases", "lmp_closed_cases", "amp_closed_cases",
        ),
    }[report]


REPORTS = {
    "daily_case_summary": """
        SELECT device_type, date, count(*) AS open_cases, sum(opened) AS new_cases,
               count_if(carried) AS previously_opened_cases, sum(closed) AS closed_cases
        FROM (SELECT device_type, date, asset_id, bool_or(carried) AS carried, sum(opened) AS opened, sum(closed) AS closed
              FROM live_flags GROUP BY device_type, date, asset_id)
        GROUP BY device_type, date
    """,
    "case_balance_next_row": """
        SELECT device_type, date, following.new_cases, following.previously_opened_cases AS starting_balance, closed_cases,
               following.open_cases - closed_cases AS net_cases
        FROM (SELECT device_type, date, closed_cases, lead(struct(open_cases, new_cases, previously_opened_cases))
                     OVER (PARTITION BY device_type ORDER BY date) AS following
              FROM daily_case_summary)
        WHERE date != (SELECT day FROM report_day)
        ORDER BY device_type NULLS LAST, date DESC
    """,
    "case_rollforward": f"""
        SELECT device_type, day AS date, {_BALANCE}
        FROM live_postings GROUP BY device_type, day ORDER BY device_type NULLS LAST, date DESC
    """,
    "case_rollforward_by_rank": f"""
        SELECT device_type, day AS date, CAST(ranking AS STRING) AS clinic_ranking, {_BALANCE}
        FROM live_postings
        LEFT JOIN (SELECT asset_id, max(cmh_id) AS cmh_id FROM live_screen_issue_daily GROUP BY asset_id) USING (asset_id)
        LEFT JOIN live_account_ranks USING (cmh_id)
        GROUP BY device_type, day, ranking ORDER BY date DESC, device_type NULLS LAST
    """,
    "fleet_coverage": """
        SELECT date, ranking, total_wrs, total_lmp, total_amp, total_disconnectd, num_amp, num_lmp
        FROM live_installed LEFT JOIN live_failing USING (date, ranking) WHERE date >= DATE '2020-10-08'
    """,
    "disconnect_rate_by_band": """
        SELECT date, upper(date_format(date, 'MMM-yy-dd')) AS date2, if(ranking < 5, '1-5', '6-10') AS rank_grp,
               sum(total_disconnectd) AS total_disconnectd, sum(total_wrs) AS total_wrs,
               100 * try_divide(CAST(sum(total_disconnectd) AS DOUBLE), sum(total_wrs)) AS percent_
        FROM fleet_coverage GROUP BY ALL
    """,
    "current_snapshot": f"SELECT ranking, {_snapshot_measures()} FROM live_recent_flags GROUP BY ranking ORDER BY ranking NULLS LAST",
}


def publish_live_views(spark: SparkSession, root: str) -> None:
    """Create or replace the report views and those that they read. Nothing is computed or stored."""
    for name in TABLES:
        path = table_path(root, name).replace("`", "``")
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW live_{name} AS SELECT {', '.join(column_names(name))} FROM parquet.`{path}`")
    for name, query in (SHARED | REPORTS).items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")


def withdraw_live_views(spark: SparkSession) -> list[str]:
    """Drop the report views and return the names of those that were there."""
    return [name for name in REPORTS if drop_view(spark, name)]


def live_report_views(spark: SparkSession, root: str) -> DataFrame:
    """Publish the seven report views; one row for each, with the number of rows it has when read."""
    publish_live_views(spark, root)
    counts = [spark.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("report"), "row_count") for name in REPORTS]
    return functools.reduce(DataFrame.unionByName, counts)
