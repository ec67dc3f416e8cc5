"""Laws that hold on any clean history (unique asset-days, stable attributes, nothing
after the report day), checked on random histories."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetpulse.operators import balances, fleet, lifecycle
from fleetpulse.sources.tables import schema_of

T = dt.date(2024, 3, 20)
START = dt.date(2024, 3, 1)

histories = st.lists(
    st.tuples(
        st.sampled_from(["a1", "a2", "a3", "a4", "a5", "a6"]),
        st.frozensets(st.integers(min_value=0, max_value=19), min_size=1, max_size=12),
    ),
    min_size=1,
    max_size=6,
    unique_by=lambda t: t[0],
)


def feed(spark, history):
    rows = []
    for i, (asset, days) in enumerate(history):
        for d in sorted(days):
            date = START + dt.timedelta(days=d)
            loaded = dt.datetime.combine(date, dt.time(6)) + dt.timedelta(days=1)
            rows.append((date, asset, 100 + i, 10 + i % 3, "AMP" if i % 2 else "LMP", None, 3, loaded))
    return spark.createDataFrame(rows, schema_of("screen_issue_daily"))


SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(history=histories)
def test_open_is_new_plus_carried(spark, history):
    classes = lifecycle.flag_classes(feed(spark, history), T)
    for r in balances.daily_case_summary(classes).collect():
        assert r.open_cases == r.new_cases + r.previously_opened_cases


@SETTINGS
@given(history=histories)
def test_net_equals_next_day_open(spark, history):
    classes = lifecycle.flag_classes(feed(spark, history), T)
    opened = {
        (r.device_type, r.date): r.open_cases
        for r in balances.daily_case_summary(classes).collect()
    }
    roll = balances.case_rollforward(balances.posted_rows(classes), T).collect()
    for r in roll:
        assert r.net_cases == opened.get((r.device_type, r.date + dt.timedelta(days=1)), 0)


@SETTINGS
@given(history=histories)
def test_ranks_add_up_to_the_rollforward(spark, history):
    classes = lifecycle.flag_classes(feed(spark, history), T)
    accounts = spark.createDataFrame([(10, 1, "x"), (11, 2, "y")], schema_of("clinic_accounts"))
    posted = balances.posted_rows(classes)
    total = {
        (r.device_type, r.date): (r.starting_balance, r.new_cases, r.closed_cases, r.net_cases)
        for r in balances.case_rollforward(posted, T).collect()
    }
    by_rank = balances.case_rollforward_by_rank(
        posted, balances.asset_clinic_map(classes), accounts, T
    ).collect()
    summed = {}
    for r in by_rank:
        key = (r.device_type, r.date)
        prev = summed.get(key, (0, 0, 0, 0))
        summed[key] = tuple(a + b for a, b in zip(prev, (r.starting_balance, r.new_cases, r.closed_cases, r.net_cases)))
    assert summed == total


@SETTINGS
@given(history=histories, since=st.integers(min_value=1, max_value=19))
def test_bounded_read_gives_the_same_flags(spark, history, since):
    issues = feed(spark, history)
    assets = spark.createDataFrame(
        [(100 + i, "Installed", None) for i in range(6)], schema_of("asset_current")
    )
    accounts = spark.createDataFrame([(10, 1, "x"), (11, 2, "y")], schema_of("clinic_accounts"))
    lo = START + dt.timedelta(days=since)
    d0 = issues.agg({"date": "min"}).first()[0]
    full = fleet.daily_rank_metrics(issues, assets, accounts, T, d0)
    bounded = fleet.daily_rank_metrics(issues, assets, accounts, T, d0, since=lo)
    assert sorted(map(tuple, full.filter(full.date >= lo).collect()), key=str) == sorted(
        map(tuple, bounded.collect()), key=str
    )


@SETTINGS
@given(history=histories)
def test_next_row_balance_matches_rollforward_on_consecutive_days(spark, history):
    classes = lifecycle.flag_classes(feed(spark, history), T)
    summary = balances.daily_case_summary(classes)
    dates = {(r.device_type, r.date) for r in summary.collect()}
    roll = {
        (r.device_type, r.date): r.net_cases
        for r in balances.case_rollforward(balances.posted_rows(classes), T).collect()
    }
    for r in balances.case_balance_next_row(summary, T).collect():
        if (r.device_type, r.date + dt.timedelta(days=1)) in dates:
            assert r.net_cases == roll[(r.device_type, r.date)] - r.closed_cases
