"""Report views, declared schemas and stored tables."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.types import StructType

from fleetpulse.sources.publish import drop_view, publish_view, read_view, save_table
from fleetpulse.sources.tables import (
    SchemaMismatch,
    check_schema,
    column_names,
    read_checked,
    read_table,
    schema_of,
)


def test_views_publish_read_and_drop(spark):
    df = spark.createDataFrame([(1, "a")], "n int, s string")
    published = publish_view(df, "fleetpulse_probe")
    assert read_view(spark, "fleetpulse_probe").collect() == published.collect()
    assert drop_view(spark, "fleetpulse_probe") is True
    # Dropping a view that is not there is not an error.
    assert drop_view(spark, "fleetpulse_probe") is False


def test_declared_schemas(spark, data_root):
    assert column_names("screen_issue_daily") == schema_of("screen_issue_daily").fieldNames()
    feed = read_table(spark, os.path.join(data_root, "sf0.001"), "screen_issue_daily")
    check_schema(feed.schema, schema_of("screen_issue_daily"))
    declared = schema_of("sku_types")
    with pytest.raises(SchemaMismatch, match="missing"):
        check_schema(StructType.fromDDL("id BIGINT"), declared)
    with pytest.raises(SchemaMismatch, match="undeclared"):
        check_schema(StructType.fromDDL("id BIGINT, name STRING, extra INT"), declared)
    with pytest.raises(SchemaMismatch, match="declared bigint"):
        check_schema(StructType.fromDDL("id INT, name STRING"), declared)


def test_saved_table_refuses_to_overwrite(spark):
    df = spark.createDataFrame([(1, "a")], "n int, `a b: c` string")
    assert save_table(df, "stored_once").columns == ["n", "a b: c"]
    with pytest.raises(FileExistsError):
        save_table(df.union(df), "stored_once")
    assert spark.newSession().table("stored_once").count() == 1
    with pytest.raises(AnalysisException):  # any other fault is reported as it is
        save_table(df, "no_such_database.stored")


def test_every_delivered_file_is_checked(spark, scratch_dir):
    feed = spark.createDataFrame([], schema_of("screen_issue_daily"))
    feed.write.parquet(os.path.join(scratch_dir, "feed"))
    assert read_checked(spark, os.path.join(scratch_dir, "feed"), "screen_issue_daily").count() == 0
    feed.drop("issue_code").write.mode("append").parquet(os.path.join(scratch_dir, "feed"))
    with pytest.raises(SchemaMismatch, match="missing column 'issue_code'"):
        read_checked(spark, os.path.join(scratch_dir, "feed"), "screen_issue_daily")
