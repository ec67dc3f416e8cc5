"""Corrected, late and empty deliveries leave the stored tables equal to what was delivered."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fleetpulse.operators import episodes, lifecycle
from fleetpulse.sources.tables import schema_of
from fleetpulse.streaming.flag_store import FLAG_COLUMNS, FlagStore, incremental_case_flags

DAY = dt.date(2020, 10, 12)


def feed(spark, days, asset="A1", loaded=dt.datetime(2020, 10, 20, 6)):
    """A made-up feed: one asset failing on the given days of October."""
    rows = [(dt.date(2020, 10, d), asset, 1, 10, "AMP", None, 5, loaded) for d in days]
    return spark.createDataFrame(rows, schema_of("screen_issue_daily"))


def test_late_rows_of_an_applied_load_day(spark, scratch_dir):
    target = os.path.join(scratch_dir, "flags")
    first = feed(spark, [9, 10])
    whole = first.unionByName(feed(spark, [10, 11, 12], "A2"))
    incremental_case_flags(spark, first, target, DAY)
    for _ in range(2):
        stored = incremental_case_flags(spark, whole, target, DAY)
        expected = lifecycle.case_flags(whole, DAY, dt.date(2020, 10, 9)).select(*FLAG_COLUMNS)
        assert sorted(map(str, stored.collect())) == sorted(map(str, expected.collect()))


def test_rows_of_a_batch_that_stopped_wait_for_its_next_run(spark, scratch_dir, monkeypatch):
    store = FlagStore(spark, os.path.join(scratch_dir, "flags"), DAY)
    stopped, other = feed(spark, [9, 10]), feed(spark, [10, 11], "A2")
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(store, "_reflag", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        store.apply(stopped, "first")
    store.apply(other, "second")
    assert {r.asset_id for r in store.flags().collect()} == {"A2"}
    store.apply(stopped, "first")
    expected = lifecycle.case_flags(stopped.unionByName(other), DAY, dt.date(2020, 10, 9)).select(*FLAG_COLUMNS)
    assert sorted(map(str, store.flags().collect())) == sorted(map(str, expected.collect()))


def test_backlog_of_an_empty_feed(spark):
    backlog = episodes.daily_backlog_calendar(feed(spark, []), None, DAY)
    assert backlog.count() == episodes.rolling_failure_rate(backlog, None).count() == episodes.incident_days(backlog, None).count() == 0
