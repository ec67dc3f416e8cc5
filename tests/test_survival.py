"""How long outages last, against a curve worked out by hand."""

import datetime as dt

import pytest

from golden import write_tables
from fleetpulse.plans import analytics

D0 = dt.date(2020, 10, 1)


def outages(cases, kind="AMP"):
    """One device for each (first day, length)."""
    return [
        (D0 + dt.timedelta(days=first + n), f"{kind}{i}", i, 10, kind, None, 1, dt.datetime(2020, 12, 1))
        for i, (first, length) in enumerate(cases) for n in range(length)
    ]


def curve(spark, folder, rows, as_of):
    root = write_tables(spark, str(folder), issues=rows)
    found = analytics.outage_survival(spark, root, as_of=D0 + dt.timedelta(days=as_of)).collect()
    return {(r.device_type, r.days): (r.at_risk, r.closed, pytest.approx(r.survival)) for r in found}


def test_open_cases_leave_the_curve_where_they_stand(spark, tmp_path):
    # closed after 1, 1, 2 and 4 days; open after 2 and 3 days on day 20; one began before the data
    cases = [(5, 1), (7, 1), (9, 2), (11, 4), (19, 2), (18, 3), (0, 9)]
    rows = outages(cases)
    wanted = {("AMP", 1): (6, 2, 4 / 6), ("AMP", 2): (4, 1, 4 / 6 * 3 / 4), ("AMP", 4): (1, 1, 0.0)}
    assert curve(spark, tmp_path / "a", rows, 20) == wanted
    assert curve(spark, tmp_path / "b", rows + rows[:9], 20) == wanted


def test_without_open_cases_it_is_the_share_that_lasts_longer(spark, tmp_path):
    lengths = [1, 1, 1, 2, 3, 3, 7, 7, 9, 12]
    rows = outages([(1, n) for n in lengths]) + outages([(0, 1), (2, 5)], None)
    found = curve(spark, tmp_path / "c", rows, 40)
    for n in set(lengths):
        share = sum(x > n for x in lengths) / len(lengths)
        assert found[("AMP", n)] == (sum(x >= n for x in lengths), lengths.count(n), share)
    assert found[(None, 5)] == (1, 1, 0.0)
    assert curve(spark, tmp_path / "d", [], 40) == {}
