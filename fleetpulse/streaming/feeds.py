"""Structured Streaming jobs over delivered failure files.

The feed arrives as Parquet files in a folder, one or more per delivery, in load
order. ``readStream`` picks them up oldest first; every micro-batch is applied with
``foreachBatch`` to a store whose writes are idempotent per batch id, and the stream's
checkpoint records which batches are complete. A stopped stream restarted with the same
checkpoint re-runs at most the unfinished batch, with the same files, so nothing is
lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike
from fleetpulse.sources.publish import path_exists
from fleetpulse.sources.stored import overwrite_partitions
from fleetpulse.sources.tables import schema_of
from fleetpulse.streaming.flag_store import FlagStore


def read_feed_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    """The delivered feed as a stream, with its declared schema."""
    reader = spark.readStream.schema(schema_of("screen_issue_daily")).option(
        "recursiveFileLookup", "true"
    )
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def run_batches(stream: DataFrame, apply, checkpoint: str, name: str, mode: str = "append") -> None:
    """Apply every micro-batch of what has been delivered so far, then stop."""
    query = (
        stream.writeStream.queryName(name)
        .outputMode(mode)
        .foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_case_flags(
    spark: SparkSession,
    source: str,
    target: str,
    as_of: DateLike,
    files_per_trigger: int | None = None,
    keep_summary: bool = False,
) -> FlagStore:
    """Keep case flags current while delivery files stream in; returns the store.

    A late row re-flags the days around it, so flags already emitted are revised.
    """
    store = FlagStore(spark, f"{target}/store", as_of, keep_summary=keep_summary)
    stream = read_feed_stream(spark, source, files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch, f"b{batch_id:010d}")

    run_batches(stream, apply, f"{target}/_checkpoint", "case_flags")
    return store


def streaming_case_flags(
    spark: SparkSession, source: str, target: str, as_of: DateLike, **kwargs
) -> DataFrame:
    """Case flags of every streamed row, revised as late rows arrive."""
    return stream_case_flags(spark, source, target, as_of, **kwargs).flags()


def streaming_daily_case_summary(
    spark: SparkSession, source: str, target: str, as_of: DateLike, **kwargs
) -> DataFrame:
    """Keep the daily case summary current while delivery files stream in."""
    store = stream_case_flags(spark, source, target, as_of, keep_summary=True, **kwargs)
    return store.daily_summary()


def streaming_open_backlog(
    spark: SparkSession, source: str, target: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Failing devices per platform and day from the streamed feed.

    Each batch stores its (device_type, date, asset_id, loaded_at) rows partitioned by
    date, then recomputes only the days it touched: distinct assets and the latest load
    time per platform. Repeats and re-sent rows do not change the distinct count.
    """
    rows_path, backlog_path = f"{target}/rows", f"{target}/backlog"
    stream = read_feed_stream(spark, source, files_per_trigger)

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("date", "device_type", "asset_id", "loaded_at").withColumn(
            "batch", F.lit(batch_id)
        )
        # The days a batch touches: a handful, bounded by the calendar.
        days = [r[0] for r in rows.select("date").distinct().collect()]
        if not days:
            return
        overwrite_partitions(rows, rows_path, ["date", "batch"])
        folders = [f"{rows_path}/date={d.isoformat()}" for d in days if d is not None]
        if not folders:
            return
        # Only the touched days' folders are listed, so the cost does not grow with the history.
        stored = spark.read.option("basePath", rows_path).schema(
            "device_type STRING, asset_id STRING, loaded_at TIMESTAMP, date DATE, batch BIGINT"
        ).parquet(*folders)
        touched = stored.filter(F.col("batch") <= batch_id)
        per_asset = touched.groupBy("device_type", "date", "asset_id").agg(
            F.max("loaded_at").alias("_last")
        )
        backlog = per_asset.groupBy("device_type", "date").agg(
            F.count("asset_id").alias("failing_assets"), F.max("_last").alias("last_loaded_at")
        )
        overwrite_partitions(backlog, backlog_path, ["date"])

    run_batches(stream, apply, f"{target}/_checkpoint", "open_backlog")
    if not path_exists(spark, backlog_path):
        return spark.createDataFrame(
            [], "device_type STRING, date DATE, failing_assets BIGINT, last_loaded_at TIMESTAMP"
        )
    return spark.read.parquet(backlog_path).select(
        "device_type", F.col("date").cast("date").alias("date"), "failing_assets", "last_loaded_at"
    )
