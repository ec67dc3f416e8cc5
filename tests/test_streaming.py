"""Incremental and streaming maintenance ends with the same rows as the batch jobs,
also when rows arrive late and after a restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from golden import AS_OF, issue_rows
from fleetpulse.operators import balances, lifecycle
from fleetpulse.streaming import feeds
from fleetpulse.streaming.flag_store import FlagStore, incremental_case_flags
from fleetpulse.sources.tables import schema_of


def late_feed():
    """The golden feed, with two rows delivered days late and one delivered twice."""
    rows = []
    for r in issue_rows():
        loaded = r[7]
        if r[1] == "A3" and r[0].day == 10:
            loaded = dt.datetime(2020, 10, 14, 8)
        if r[1] == "A1" and r[0].day == 8:
            loaded = dt.datetime(2020, 10, 13, 9)
        rows.append((*r[:7], loaded))
    rows.append(rows[0])
    return rows


def same_rows(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_flags_with_late_rows_and_restart(spark, scratch_dir):
    feed = spark.createDataFrame(late_feed(), schema_of("screen_issue_daily"))
    expected = lifecycle.case_flags(feed, AS_OF)
    target = os.path.join(scratch_dir, "flags")
    early = feed.filter(F.col("loaded_at") < F.lit(dt.datetime(2020, 10, 12)))
    incremental_case_flags(spark, early, target, AS_OF)
    # Restart over the whole feed: done deliveries are skipped, the rest applied.
    assert same_rows(incremental_case_flags(spark, feed, target, AS_OF), expected)
    # Reprocessing a delivery changes nothing.
    store = FlagStore(spark, target, AS_OF)
    day = feed.filter(F.to_date("loaded_at") == F.lit(dt.date(2020, 10, 14)))
    store.apply(day, "2020-10-14")
    assert same_rows(store.flags(), expected)


def _deliver(spark, folder, rows):
    df = spark.createDataFrame(rows, schema_of("screen_issue_daily"))
    days = sorted({r[7].date() for r in rows})
    for i, d in enumerate(days):
        df.filter(F.to_date("loaded_at") == F.lit(d)).coalesce(1).write.parquet(f"{folder}/{i:03d}-{d}")
    return days


def test_stream_revises_flags_and_resumes(spark, scratch_dir):
    rows = late_feed()
    source = os.path.join(scratch_dir, "incoming")
    cut = dt.datetime(2020, 10, 13, 12)
    _deliver(spark, source, [r for r in rows if r[7] < cut])
    target = os.path.join(scratch_dir, "stream")
    feeds.streaming_case_flags(spark, source, target, AS_OF, files_per_trigger=2)
    # More deliveries arrive; the stream resumes from its checkpoint.
    later = os.path.join(source, "later")
    _deliver(spark, later, [r for r in rows if r[7] >= cut])
    got = feeds.streaming_case_flags(spark, source, target, AS_OF, files_per_trigger=2)
    feed = spark.createDataFrame(rows, schema_of("screen_issue_daily"))
    assert same_rows(got, lifecycle.case_flags(feed, AS_OF))


def test_stream_summary_and_backlog(spark, scratch_dir):
    rows = late_feed()
    source = os.path.join(scratch_dir, "incoming")
    _deliver(spark, source, rows)
    feed = spark.createDataFrame(rows, schema_of("screen_issue_daily"))
    summary = feeds.streaming_daily_case_summary(
        spark, source, os.path.join(scratch_dir, "summary"), AS_OF, files_per_trigger=3
    )
    assert same_rows(summary, balances.daily_case_summary(lifecycle.flag_classes(feed, AS_OF)))
    backlog = feeds.streaming_open_backlog(spark, source, os.path.join(scratch_dir, "backlog"), 3)
    expected = feed.groupBy("device_type", "date").agg(
        F.count_distinct("asset_id").alias("failing_assets"), F.max("loaded_at").alias("last_loaded_at")
    )
    assert same_rows(backlog, expected)


def test_stream_keeps_few_files_per_day(spark, scratch_dir):
    """However many tasks compute a batch, each day's flags and summary stay in one small file."""
    source, target = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "summary")
    _deliver(spark, source, late_feed())
    feeds.streaming_daily_case_summary(spark, source, target, AS_OF, files_per_trigger=3)
    for table in ("flags", "summary"):
        for day, _, names in os.walk(os.path.join(target, "store", table)):
            assert len([n for n in names if n.endswith(".parquet")]) <= 1, day


def test_stream_keeps_one_feed_file_per_day_and_batch(spark, scratch_dir):
    """A day whose rows come in several delivery files is stored in one file, not in one for each of them."""
    source, target = os.path.join(scratch_dir, "incoming"), os.path.join(scratch_dir, "summary")
    _deliver(spark, source, late_feed())
    feeds.streaming_daily_case_summary(spark, source, target, AS_OF)
    found = {
        day: len([n for n in names if n.endswith(".parquet")])
        for day, _, names in os.walk(os.path.join(target, "store", "feed")) if "batch=" in day
    }
    assert found and set(found.values()) == {1}, found
