"""Alerts for devices that fail several days in a row, raised while the feed streams in.

Of every outage only its first and last day, clinic and alert time are stored, however long it lasts. A new
failing day starts an outage, lengthens one or joins two; a day that is known already changes nothing but the
clinic. Each micro-batch reads the stored outages around its days and stores those it touched under its own
number, so a batch that runs again after a stop replaces what it had written. Outages only ever grow: what
was stored of one before lies within what is stored of it later.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, as_date
from fleetpulse.sources.publish import path_exists
from fleetpulse.sources.stored import replace_folder
from fleetpulse.streaming.feeds import read_feed_stream, run_batches

OUTAGE = "asset_id string, start date, end date, cmh_id bigint, alerted_at timestamp"


def join_outages(parts: DataFrame, min_days: int) -> DataFrame:
    """The outages that ``parts`` (stretches of failing days) make up where they meet or overlap.

    An alert that a part has stays. Otherwise all parts are single days that became ``known`` at some time, and
    the alert is raised as soon as ``min_days`` consecutive ones are. ``touched`` tells whether any part is.
    """
    parts = parts.groupBy("asset_id", "start", "end").agg(
        F.max("cmh_id").alias("cmh_id"), F.min("alerted_at").alias("alerted_at"), F.min("known").alias("known"), F.max("touched").alias("touched")
    )
    order = Window.partitionBy("asset_id").orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("_first", F.when(F.datediff("start", before) <= 1, 0).otherwise(1))
    parts = parts.withColumn("_outage", F.sum("_first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    days = Window.partitionBy("asset_id", "_outage").orderBy("start", "end").rowsBetween(1 - min_days, 0)
    parts = parts.withColumn("_shown", F.when(F.count("known").over(days) == min_days, F.max("known").over(days)))
    return parts.groupBy("asset_id", "_outage").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.max("cmh_id").alias("cmh_id"),
        F.coalesce(F.min("alerted_at"), F.min("_shown")).alias("alerted_at"), F.max("touched").alias("touched"),
    ).drop("_outage")


def _stored_parts(outages: DataFrame) -> DataFrame:
    """Stored outages as parts; those without an alert, which are short, day by day."""
    quiet = F.col("alerted_at").isNull()
    day = F.explode(F.when(quiet, F.sequence("start", "end")).otherwise(F.array("start")))
    return outages.withColumns({"_day": day, "touched": F.lit(False)}).select(
        "asset_id", F.col("_day").alias("start"), F.when(quiet, F.col("_day")).otherwise(F.col("end")).alias("end"), "cmh_id", "alerted_at",
        F.when(quiet, F.timestamp_micros(F.lit(0))).alias("known"), "touched",
    )


def stream_outage_alerts(
    spark: SparkSession, source: str, target: str, as_of: DateLike, min_days: int = 3, files_per_trigger: int | None = None
) -> None:
    """Read the deliveries that have come since the last call and store the changed outages."""
    feed = read_feed_stream(spark, source, files_per_trigger).filter(F.col("asset_id").isNotNull() & (F.col("date") <= F.lit(as_date(as_of))))

    def store(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("date"), F.max("date")).first()
        if first is None:
            return
        parts = batch.select(
            "asset_id", F.col("date").alias("start"), F.col("date").alias("end"), "cmh_id", F.lit(None).cast("timestamp").alias("alerted_at"),
            F.col("loaded_at").alias("known"), F.lit(True).alias("touched"),
        )
        if path_exists(spark, f"{target}/outages"):
            day = dt.timedelta(days=1)
            near = (F.col("end") >= F.lit(first - day)) & (F.col("start") <= F.lit(last + day))
            earlier = stored_outages(spark, target).filter((F.col("batch") < batch_id) & near)
            parts = parts.unionByName(_stored_parts(earlier))
        replace_folder(join_outages(parts, min_days).filter("touched").drop("touched"), f"{target}/outages/batch={batch_id}")

    run_batches(feed, store, f"{target}/_checkpoint", "outage_alerts")


def stored_outages(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(f"{OUTAGE}, batch bigint").parquet(f"{target}/outages")


def outage_alerts(spark: SparkSession, target: str, as_of: DateLike) -> DataFrame:
    """All alerts as they stand: one row per outage that lasted long enough."""
    columns = ["asset_id", "start_date", "end_date", "is_open", "cmh_id", "alerted_at"]
    if not path_exists(spark, f"{target}/outages"):
        return spark.createDataFrame([], "asset_id string, start_date date, end_date date, is_open boolean, cmh_id bigint, alerted_at timestamp")
    found = join_outages(_stored_parts(stored_outages(spark, target).filter("alerted_at IS NOT NULL")), 1)
    return found.select(
        "asset_id", F.col("start").alias("start_date"), F.col("end").alias("end_date"),
        (F.col("end") == F.lit(as_date(as_of))).alias("is_open"), "cmh_id", "alerted_at",
    ).select(*columns)


def streaming_outage_alerts(
    spark: SparkSession, source: str, target: str, as_of: DateLike, min_days: int = 3, files_per_trigger: int | None = None
) -> DataFrame:
    """One alert per outage of at least ``min_days`` days, with the time at which the feed first showed them."""
    stream_outage_alerts(spark, source, target, as_of, min_days, files_per_trigger)
    return outage_alerts(spark, target, as_of)
