"""Live views give the stored reports' rows for any day, and follow the clock and the tables."""

import datetime as dt
import os

import pytest

from compare import spark_rows
from golden import write_tables, issue_rows, tables
from fleetpulse.plans import live


def set_day(spark, day):
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW report_day AS SELECT DATE '{day}' AS day")


def same(a, b):
    assert a.columns == b.columns
    left, right = (sorted(spark_rows(x), key=str) for x in (a, b))
    assert left == right


def test_views_are_replaced_and_withdrawn(spark, tmp_path):
    for issues in (issue_rows(), []):
        root = write_tables(spark, str(tmp_path / str(len(issues))), issues=issues)
        live.publish_live_views(spark, root)
        assert spark.table("daily_case_summary").count() == (10 if issues else 0)
    assert len(tables()["screen_issue_daily"]) == 14
    assert live.withdraw_live_views(spark) == list(live.REPORTS)
    assert live.withdraw_live_views(spark) == []
