"""Golden rows: the hand-built October fleet and its known outputs, and one change at a
time to it with the result each change must have."""

import pytest

from golden import AS_OF, ASSETS, day, issue_rows, write_tables
from fleetpulse.plans import reports

T = AS_OF


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden")))


def _variant(spark, tmp_path, **changes):
    return write_tables(spark, str(tmp_path / "variant"), **changes)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


NEW = {("A2", 11), ("A3", 9), ("A4", 12), ("A5", 10), ("A6", 11)}
CLOSED = {("A1", 10), ("A2", 8), ("A3", 11), ("A5", 11)}


def test_case_flags(spark, root):
    flags = reports.case_flags(spark, root, as_of=T).collect()
    new = {(r.asset_id, r.date.day) for r in flags if r.new_case == 1}
    closed = {(r.asset_id, r.date.day) for r in flags if r.closed_case == 1}
    assert new == NEW
    assert closed == CLOSED
    assert len(flags) == 14


SUMMARY = {
    ("AMP", 8): (1, 0, 1, 0), ("AMP", 9): (1, 0, 1, 0), ("AMP", 10): (2, 1, 1, 1),
    ("AMP", 11): (1, 0, 1, 1), ("AMP", 12): (1, 1, 0, 0),
    ("LMP", 8): (1, 0, 1, 1), ("LMP", 9): (1, 1, 0, 0), ("LMP", 10): (1, 0, 1, 0),
    ("LMP", 11): (3, 2, 1, 1), ("LMP", 12): (2, 0, 2, 0),
}
NEXT_ROW = {
    ("AMP", 8): (0, 1, 0, 1), ("AMP", 9): (1, 1, 0, 2), ("AMP", 10): (0, 1, 1, 0),
    ("AMP", 11): (1, 0, 1, 0),
    ("LMP", 8): (1, 0, 1, 0), ("LMP", 9): (0, 1, 0, 1), ("LMP", 10): (2, 1, 0, 3),
    ("LMP", 11): (0, 2, 1, 1),
}
ROLLFORWARD = {
    ("AMP", 7): (1, 0, 0, 1), ("AMP", 8): (1, 0, 0, 1), ("AMP", 9): (1, 1, 0, 2),
    ("AMP", 10): (2, 0, 1, 1), ("AMP", 11): (1, 1, 1, 1),
    ("LMP", 7): (1, 0, 0, 1), ("LMP", 8): (1, 1, 1, 1), ("LMP", 9): (1, 0, 0, 1),
    ("LMP", 10): (1, 2, 0, 3), ("LMP", 11): (3, 0, 1, 2),
}


def _keyed(df, measures):
    return {(r.device_type, r.date.day): tuple(r[m] for m in measures) for r in df.collect()}


def test_daily_case_summary(spark, root):
    out = reports.daily_case_summary(spark, root, as_of=T)
    assert _keyed(out, ["open_cases", "new_cases", "previously_opened_cases", "closed_cases"]) == SUMMARY


def test_case_balance_next_row(spark, root):
    out = reports.case_balance_next_row(spark, root, as_of=T)
    got = _keyed(out, ["new_cases", "starting_balance", "closed_cases", "net_cases"])
    assert got == NEXT_ROW
    order = [(r.device_type, r.date.day) for r in out.collect()]
    assert order == sorted(order, key=lambda k: (k[0], -k[1]))


def test_case_rollforward(spark, root):
    out = reports.case_rollforward(spark, root, as_of=T)
    assert _keyed(out, ["starting_balance", "new_cases", "closed_cases", "net_cases"]) == ROLLFORWARD


def test_case_ledger_and_report_dates(spark, root):
    ledger = rows(reports.case_ledger(spark, root, as_of=T).na.fill("-"), "asset_id", "date", "new_case", "closed_case")
    days = {a: [day(d) for d in failing] for a, *_, failing in ASSETS}
    # each failing day stands on its own day and on the day before, where it may open a case
    wanted = {(a, d, 0, int((a, d.day) in CLOSED)) for a, failing in days.items() for d in failing}
    wanted |= {(a, day(d.day - 1), int((a, d.day) in NEW), 0) for a, failing in days.items() for d in failing}
    assert ledger == sorted(wanted)
    assert len(ledger) == 21
    dates = sorted(r.date.day for r in reports.report_dates(spark, root, as_of=T).collect())
    assert dates == [7, 8, 9, 10, 11, 12]


def test_opening_and_closing_counts(spark, root):
    closing = reports.closing_counts(spark, root, as_of=T)
    assert _keyed(closing, ["starting_balance_2", "closed_cases"]) == {
        k: (v[2], v[3]) for k, v in SUMMARY.items()
    }
    opening = reports.opening_counts(spark, root, as_of=T)
    assert _keyed(opening, ["starting_balance", "new_cases"]) == {
        (k[0], k[1] - 1): (v[2], v[1]) for k, v in SUMMARY.items()
    }


BY_RANK = {
    ("AMP", "4"): {7: (1, 0, 0, 1), 8: (1, 0, 0, 1), 9: (1, 0, 0, 1), 10: (1, 0, 1, 0)},
    ("AMP", "5"): {11: (0, 1, 0, 1)},
    ("AMP", "9"): {9: (0, 1, 0, 1), 10: (1, 0, 0, 1), 11: (1, 0, 1, 0)},
    ("LMP", "4"): {7: (1, 0, 0, 1), 8: (1, 0, 1, 0), 10: (0, 1, 0, 1), 11: (1, 0, 0, 1)},
    ("LMP", "5"): {8: (0, 1, 0, 1), 9: (1, 0, 0, 1), 10: (1, 0, 0, 1), 11: (1, 0, 1, 0)},
    ("LMP", None): {10: (0, 1, 0, 1), 11: (1, 0, 0, 1)},
}


def test_case_rollforward_by_rank(spark, root):
    out = reports.case_rollforward_by_rank(spark, root, as_of=T).collect()
    got = {}
    for r in out:
        got.setdefault((r.device_type, r.clinic_ranking), {})[r.date.day] = (
            r.starting_balance, r.new_cases, r.closed_cases, r.net_cases
        )
    assert got == BY_RANK
    assert len(out) == 18


def test_fleet_coverage_and_rates(spark, root):
    cov = reports.fleet_coverage(spark, root)
    got = rows(cov, "date", "ranking", "total_wrs", "total_lmp", "total_amp",
               "total_disconnectd", "num_amp", "num_lmp")
    assert got == [
        (day(10), 4, 2, 1, 1, 1, 1, 0),
        (day(10), 5, 2, 1, 0, 1, 0, 1),
        (day(10), 9, 1, 0, 1, None, None, None),
        (day(11), 4, 2, 1, 1, 1, 0, 1),
        (day(11), 5, 2, 1, 0, 1, 0, 1),
    ]
    band = rows(reports.disconnect_rate_by_band(spark, root), "date", "date2", "rank_grp",
                "total_disconnectd", "total_wrs", "percent_")
    assert [b[:5] for b in band] == [
        (day(10), "OCT-20-10", "1-5", 1, 2), (day(10), "OCT-20-10", "6-10", 1, 3),
        (day(11), "OCT-20-11", "1-5", 1, 2), (day(11), "OCT-20-11", "6-10", 1, 2),
    ]
    assert [round(b[5], 4) for b in band] == [50.0, 33.3333, 50.0, 50.0]
    totals = {r.date.day: r.ttl for r in reports.with_daily_total(spark, root).collect()}
    assert totals == {10: 2, 11: 2}


def test_installed_base_has_rank_rows_on_the_seventh(spark, root):
    base = reports.installed_base_by_rank(spark, root).collect()
    assert sorted(r.ranking for r in base if r.date == day(7)) == [4, 5, 9]


def test_current_snapshot(spark, root):
    out = reports.current_snapshot(spark, root, as_of=T).collect()
    got = [tuple(r) for r in out]
    assert got == [
        (4, 1, 1, 0, 1, 0, 1, 0, 0, None, 0, 0, None),
        (5, 1, 0, 1, 0, None, 0, 1, 0, 1, 1, 1, None),
        (None, 1, 1, 0, 1, 0, 1, 0, 0, None, 0, 0, None),
    ]


def test_case_device_audit(spark, root):
    out = reports.case_device_audit(spark, root, cmh_ids=[10, 20]).collect()
    # Sorted by the ticket columns; devices of one ticket come in any order.
    assert [r.asset_name for r in out] == ["T1", "T1", "t3"]
    assert sorted((r.asset_name, r.device_id) for r in out) == [("T1", 1), ("T1", 2), ("t3", 3)]
    failing = reports.case_device_audit_failing(spark, root, cmh_ids=[10, 20]).collect()
    assert sorted((r.asset_name, r.device_id) for r in failing) == [("T1", 1), ("T1", 2), ("t3", 3)]


def test_enrich_closed_cases(spark, root):
    out = reports.enrich_closed_cases(spark, root, table="golden_closed")
    assert [tuple(r) for r in out.collect()] == [("T1", day(10), "C1", 10, 1, "T1")]
    with pytest.raises(FileExistsError):
        reports.enrich_closed_cases(spark, root, table="golden_closed")
    assert spark.newSession().table("golden_closed").count() == 1


def test_recent_cases(spark, root):
    lmp = rows(reports.recent_cases(spark, root, as_of=T), "asset_id", "date")
    assert len(lmp) == 8
    closed = rows(reports.recent_closed_cases(spark, root, as_of=T), "asset_id", "date")
    assert closed == [("A2", day(8)), ("A3", day(11))]


def test_case_flags_uncensored(spark, root):
    flags = reports.case_flags_uncensored(spark, root).collect()
    new = {(r.asset_id, r.date.day) for r in flags if r.new_case == 1}
    closed = {(r.asset_id, r.date.day) for r in flags if r.closed_case == 1}
    assert new == {("A1", 8), ("A2", 8), ("A2", 11), ("A3", 9), ("A4", 12), ("A5", 10), ("A6", 11)}
    assert closed == {("A1", 10), ("A2", 8), ("A3", 11), ("A5", 11), ("A2", 12), ("A4", 12), ("A6", 12)}


# One change at a time


def test_missing_today_closes_everything(spark, tmp_path):
    issues = [r for r in issue_rows() if r[0] != day(12)]
    root = _variant(spark, tmp_path, issues=issues)
    flags = reports.case_flags(spark, root, as_of=T).collect()
    closed = {(r.asset_id, r.date.day) for r in flags if r.closed_case == 1}
    assert ("A2", 11) in closed and ("A6", 11) in closed
    snap = reports.current_snapshot(spark, root, as_of=T).collect()
    assert all(all(v is None for v in tuple(r)[1:10]) for r in snap)


def test_repeated_asset_day_counts_as_new(spark, tmp_path):
    issues = issue_rows() + [r for r in issue_rows() if r[1] == "A1" and r[0] == day(9)]
    root = _variant(spark, tmp_path, issues=issues)
    got = _keyed(reports.daily_case_summary(spark, root, as_of=T),
                 ["open_cases", "new_cases", "previously_opened_cases", "closed_cases"])
    assert got[("AMP", 9)] == (1, 1, 1, 0)
    assert reports.case_flags(spark, root, as_of=T).count() == 15


def test_next_row_without_successor_is_null(spark, tmp_path):
    root = _variant(spark, tmp_path, issues=issue_rows([a for a in ASSETS if a[0] != "A4"]))
    got = _keyed(reports.case_balance_next_row(spark, root, as_of=T),
                 ["new_cases", "starting_balance", "closed_cases", "net_cases"])
    assert got[("AMP", 11)] == (None, None, 1, None)


def test_next_row_may_skip_days(spark, tmp_path):
    root = _variant(spark, tmp_path, issues=issue_rows([a for a in ASSETS if a[0] != "A5"]))
    got = _keyed(reports.case_balance_next_row(spark, root, as_of=T),
                 ["new_cases", "starting_balance", "closed_cases", "net_cases"])
    assert got[("AMP", 10)] == (1, 0, 1, 0)


def test_moved_asset_takes_its_largest_clinic(spark, tmp_path):
    issues = [
        (r[0], r[1], r[2], 30 if (r[1] == "A3" and r[0] == day(9)) else r[3], *r[4:])
        for r in issue_rows()
    ]
    root = _variant(spark, tmp_path, issues=issues)
    out = reports.case_rollforward_by_rank(spark, root, as_of=T).collect()
    lmp_ranks = {r.clinic_ranking for r in out if r.device_type == "LMP" and r.date.day == 9}
    assert lmp_ranks == {"9"}


def test_rank_metrics_count_inventory_ids(spark, tmp_path):
    changed = [a if a[0] != "A6" else ("A6", 2, 10, "LMP", a[4]) for a in ASSETS]
    root = _variant(spark, tmp_path, issues=issue_rows(changed))
    metrics = reports.daily_rank_metrics(spark, root, as_of=T).collect()
    row = next(r for r in metrics if r.ranking == 4 and r.date == day(11))
    assert (row.total_disconnects, row.new_cases) == (1, 2)


def test_platform_switch_counts_in_both_balances(spark, tmp_path):
    issues = [
        (*r[:4], "LMP" if (r[1] == "A1" and r[0] >= day(9)) else r[4], *r[5:]) for r in issue_rows()
    ]
    root = _variant(spark, tmp_path, issues=issues)
    got = _keyed(reports.case_rollforward(spark, root, as_of=T), ["starting_balance"])
    assert got[("AMP", 8)] == (1,) and got[("LMP", 8)] == (2,)


def test_first_date_comes_from_the_whole_feed(spark, tmp_path):
    status = {i: ("Removed" if i in (1, 2, 5) else "Installed") for i in range(1, 7)}
    root = _variant(spark, tmp_path, assets_status=status)
    metrics = reports.daily_rank_metrics(spark, root, as_of=T).collect()
    row = next(r for r in metrics if r.ranking == 5 and r.date == day(9))
    assert row.new_cases == 1


def test_recent_window_is_inclusive(spark, tmp_path):
    extra = [
        (day(d), "A9", 9, 20, "LMP", "NO_SIGNAL", 12, issue_rows()[0][7]) for d in (6, 7)
    ]
    root = _variant(spark, tmp_path, issues=issue_rows() + extra)
    dates = {r.date.day for r in reports.recent_cases(spark, root, as_of=T).collect() if r.asset_id == "A9"}
    assert dates == {7}


def test_empty_feed(spark, tmp_path):
    root = _variant(spark, tmp_path, issues=[])
    assert reports.case_flags(spark, root, as_of=T).count() == 0
    assert reports.daily_case_summary(spark, root, as_of=T).count() == 0
    assert reports.case_rollforward(spark, root, as_of=T).count() == 0
    assert reports.current_snapshot(spark, root, as_of=T).count() == 0
    cov = reports.fleet_coverage(spark, root).collect()
    assert cov and all(r.total_disconnectd is None for r in cov)


def test_band_split_is_a_parameter(spark, root):
    default = {(r.date.day, r.rank_grp): r.total_wrs for r in reports.disconnect_rate_by_band(spark, root).collect()}
    labelled = {(r.date.day, r.rank_grp): r.total_wrs
                for r in reports.disconnect_rate_by_band(spark, root, split=6).collect()}
    # Rank 5 (two screens each day) moves from the 6-10 band to the 1-5 band.
    assert default[(10, "1-5")] == 2 and labelled[(10, "1-5")] == 4
    assert default[(10, "6-10")] == 3 and labelled[(10, "6-10")] == 1
