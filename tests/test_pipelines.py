"""Stored jobs: reruns and resumed runs store everything once; bad input is refused."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from golden import write_tables
from fleetpulse.plans import reports
from fleetpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("golden_pipes")))


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_imports_with_other_headers_are_kept(spark, root):
    raw = read_table(spark, root, "closed_ticket_import").select(
        F.col("asset_name").alias("asset name"), F.col("completed_date").alias("completed date"),
        F.col("case_number").alias("case: case number"), F.lit("made up").alias("note.of visit"),
    )
    stored = reports.enrich_closed_cases(spark, root, table="closed_v2", imported=raw)
    assert stored.columns == ["asset name", "completed date", "case: case number", "note.of visit", "cmh_id", "ams_id", "asset_tag"]
    assert [r["asset name"] for r in stored.collect()] == ["T1"]
    assert spark.sql("SELECT `case: case number` FROM closed_v2").first()[0] == "C1"
    with pytest.raises(ValueError, match="case_number"):
        reports.enrich_closed_cases(spark, root, imported=raw.drop("case: case number"))
    with pytest.raises(ValueError, match="asset_tag"):
        reports.enrich_closed_cases(spark, root, imported=raw.withColumn("asset_tag", F.lit("")))


def feed_row(asset, d, loaded, ams=None, cmh=None, kind=None, code=None, hours=None):
    return (dt.date(2020, 10, d), asset, ams, cmh, kind, code, hours, dt.datetime(2020, 10, loaded))
