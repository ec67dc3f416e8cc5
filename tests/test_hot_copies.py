"""A storm of exact copies: flags and counts stay exact, and no step expands the
copies inside one array or one window partition."""

import datetime as dt

import duckdb
import pandas as pd

from fleetpulse.operators import balances, lifecycle
from fleetpulse.sources.tables import column_names, schema_of

T = dt.date(2024, 3, 10)
COPIES = 3000  # more than one expansion chunk


def rows():
    out = []
    base = dt.datetime(2024, 3, 2, 5, 0)
    for d in (1, 2, 3, 6, 7, 10):
        out.append((dt.date(2024, 3, d), "hot", 1, 99001, "LMP", "NO_SIGNAL", 5, base + dt.timedelta(days=d)))
    # The same delivery of one device-day, repeated.
    out += [(dt.date(2024, 3, 3), "hot", 1, 99001, "LMP", "NO_SIGNAL", 5, base)] * COPIES
    for d in (2, 3, 4):
        out.append((dt.date(2024, 3, d), "cold", 2, 5, "AMP", None, None, base))
    return out


def oracle_flags(data):
    frame = pd.DataFrame(data, columns=column_names("screen_issue_daily"))
    con = duckdb.connect()
    con.register("feed", frame)
    return con.execute(f"""
        WITH linked AS (
            SELECT *, lag(date) OVER w AS p, lead(date) OVER w AS n FROM feed
            WINDOW w AS (PARTITION BY asset_id ORDER BY date, loaded_at, ams_id, cmh_id,
                         device_type, issue_code, hours_offline)
        ), d0 AS (SELECT min(date) AS d0 FROM feed)
        SELECT asset_id, CAST(date AS DATE) AS date,
               sum(CASE WHEN date = d0 THEN 0 WHEN p IS NULL OR date - p <> 1 THEN 1 ELSE 0 END) AS new_cases,
               sum(CASE WHEN (n IS NULL AND date <> DATE '{T}') OR n - date > 1 THEN 1 ELSE 0 END) AS closed_cases,
               count(*) AS n
        FROM linked, d0 GROUP BY 1, 2 ORDER BY 1, 2
    """).fetchall()


def test_copy_storm_matches_row_by_row_flags(spark):
    data = rows()
    feed = spark.createDataFrame(data, schema_of("screen_issue_daily"))
    flags = lifecycle.case_flags(feed, T)
    got = sorted(
        (r.asset_id, r.date, r.new_cases, r.closed_cases, r.n)
        for r in flags.groupBy("asset_id", "date").agg(
            {"new_case": "sum", "closed_case": "sum", "*": "count"}
        ).withColumnsRenamed({"sum(new_case)": "new_cases", "sum(closed_case)": "closed_cases", "count(1)": "n"}).collect()
    )
    want = sorted((a, d, int(x), int(y), int(n)) for a, d, x, y, n in oracle_flags(data))
    assert got == want
    assert flags.count() == len(data)

    classes = lifecycle.flag_classes(feed, T)
    assert classes.count() <= 3 * len(set(data))
    summary = {(r.device_type, r.date): r for r in balances.daily_case_summary(classes).collect()}
    hot = summary[("LMP", dt.date(2024, 3, 3))]
    assert hot.open_cases == 1
    assert hot.new_cases == COPIES
