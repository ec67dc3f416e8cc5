"""Physical plans: one window for the flags, no Python in the plans, filters reaching
the Parquet scan."""

import os
import re

import pytest

from fleetpulse.operators import  risk
from fleetpulse.plans import analytics, reports
from fleetpulse.sources.tables import schema_of


def plan_of(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.001")


def test_flags_use_one_window(spark, root):
    text = plan_of(reports.case_flags(spark, root))
    windows = [line for line in text.splitlines() if line.lstrip(" +-:").startswith("Window ")]
    assert len(windows) == 1
    assert "lag(" in windows[0] and "lead(" in windows[0]


@pytest.mark.parametrize(
    "job",
    [reports.daily_case_summary, reports.case_rollforward_by_rank, reports.current_snapshot,
     reports.fleet_coverage, analytics.case_episodes, analytics.sku_failure_rate],
)
def test_no_python_in_report_plans(spark, root, job):
    text = plan_of(job(spark, root))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_snapshot_reads_only_recent_days(spark, root):
    text = plan_of(reports.current_snapshot(spark, root))
    assert "GreaterThanOrEqual(date,2024-04-27)" in text


def test_recent_cases_push_platform_and_dates(spark, root):
    text = plan_of(reports.recent_cases(spark, root))
    assert "EqualTo(device_type,LMP)" in text
    assert "GreaterThanOrEqual(date,2024-04-24)" in text


def test_scans_read_only_needed_columns(spark, root):
    text = plan_of(reports.daily_case_summary(spark, root))
    assert "ReadSchema: struct<date:date,asset_id:string,device_type:string,loaded_at:timestamp>" in text
    text = plan_of(reports.current_snapshot(spark, root))
    assert "hours_offline" not in text and "issue_code" not in text
    text = plan_of(reports.disconnected_by_rank(spark, root))
    assert "ReadSchema: struct<date:date,ams_id:bigint,cmh_id:bigint,device_type:string>" in text


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _tables(spark):
    history = spark.createDataFrame([], schema_of("asset_history"))
    return history, spark.createDataFrame([], schema_of("screen_issue_daily"))


def test_risk_features_need_no_daily_grid(spark):
    plan = _plan(risk.risk_features(_tables(spark)[1], "2024-04-29"))
    assert plan.count("Window") <= 2  # only runs older than the period are put in order
