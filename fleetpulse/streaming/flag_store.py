"""A stored, incrementally maintained copy of the feed with its case flags.

A row's flags depend only on whether its neighbours in the asset's order are the day
before or the day after. So a row arriving for day ``D`` can change flags only on days
``D - 1``, ``D`` and ``D + 1``, and computing the flags of those days needs only the
rows of ``D - 2`` to ``D + 2`` (plus rows after the as-of day, which decide whether a
row on the as-of day is closed). The store keeps the feed and the flags partitioned by
date, and applying a batch:

1. notes that the batch has begun and writes its rows under its own key, replacing any earlier attempt of the
   same batch (so reprocessing a batch, or restarting after a stop, stores it once);
2. re-flags the days the batch can affect, reading only the days around them; when the
   batch moves the feed's first date ``d0`` earlier, the days around the old and the
   new ``d0`` are re-flagged too;
3. replaces those date partitions of the flagged table (and, when asked, of the daily
   case summary, which depends only on each day's own flags);
4. records the batch as done, with its earliest date and a digest of its rows, in a
   marker file.

After every batch the flagged table equals the case flags of all rows stored so far,
and the work per batch is proportional to the days it touches, not to the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.functions.days import DateLike, as_date
from fleetpulse.operators import balances, lifecycle
from fleetpulse.operators.quality import utc_day
from fleetpulse.sources.publish import list_children, path_exists, write_marker
from fleetpulse.sources.stored import done_keys, overwrite_partitions, safe_key
from fleetpulse.sources.tables import column_names, schema_of

FEED_COLUMNS = tuple(column_names("screen_issue_daily"))
FLAG_COLUMNS = (*FEED_COLUMNS, "new_case", "closed_case")
SUMMARY_COLUMNS = (
    "device_type", "date", "open_cases", "new_cases", "previously_opened_cases", "closed_cases"
)
NO_DATE = "__HIVE_DEFAULT_PARTITION__"
_SEP = "@"
_DAY = dt.timedelta(days=1)


def _around(days: set[dt.date], reach: int) -> set[dt.date]:
    return {d + k * _DAY for d in days for k in range(-reach, reach + 1)}


def flag_schema() -> StructType:
    return schema_of("screen_issue_daily").add("new_case", "integer").add("closed_case", "integer")


class FlagStore:
    def __init__(
        self, spark: SparkSession, target: str, as_of: DateLike, keep_summary: bool = False
    ) -> None:
        self.spark = spark
        self.target = target.rstrip("/")
        self.as_of = as_date(as_of)
        self.keep_summary = keep_summary

    @property
    def feed_path(self) -> str:
        return f"{self.target}/feed"

    @property
    def flags_path(self) -> str:
        return f"{self.target}/flags"

    @property
    def summary_path(self) -> str:
        return f"{self.target}/summary"

    @property
    def marks_path(self) -> str:
        return f"{self.target}/_batches"

    @property
    def begun_path(self) -> str:
        return f"{self.target}/_begun"

    def _marks(self) -> list[tuple[str, str, str]]:
        """Key, first date and digest of every batch applied; a key can have several digests."""
        names = done_keys(self.spark, self.marks_path)
        return [tuple((name + 2 * _SEP).split(_SEP)[:3]) for name in names]

    def done_batches(self) -> set[str]:
        return {key for key, _, _ in self._marks()}

    def done_digests(self) -> set[tuple[str, str]]:
        return {(key, digest) for key, _, digest in self._marks()}

    def first_date(self) -> dt.date | None:
        dates = [as_date(first) for _, first, _ in self._marks() if first]
        return min(dates) if dates else None

    def _mark(self, key: str, first: dt.date | None, digest: str) -> None:
        note = first.isoformat() if first is not None else ""
        write_marker(self.spark, f"{self.marks_path}/{key}{_SEP}{note}{_SEP}{digest}")

    def apply(self, batch: DataFrame, key: str, days: set | None = None, digest: str = "") -> None:
        """Apply one delivery batch (idempotent for the same key and rows).

        ``days`` are the batch's distinct dates when the caller knows them already. A batch
        that has grown since is applied again as a whole; ``digest`` tells its states apart.
        """
        key = safe_key(key)
        rows = batch.select(*FEED_COLUMNS)
        if days is None:
            # The days a delivery covers: a handful, bounded by the calendar.
            days = {r[0] for r in rows.select("date").distinct().collect()}
        if not days:
            self._mark(key, None, digest)
            return
        write_marker(self.spark, f"{self.begun_path}/{key}")
        # One file per day as a rule: among many tiny files, a few tasks would read nearly all of the rows later.
        stored = rows.withColumn("batch", F.lit(key)).hint("rebalance", "date")
        overwrite_partitions(stored, self.feed_path, ["date", "batch"])
        dated = {d for d in days if d is not None}
        before = self.first_date()
        d0 = min([d for d in (before, *dated) if d is not None], default=None)
        affected = _around(dated, 1)
        if before is not None and d0 != before:
            affected |= _around({before, d0}, 1)
        if any(d > self.as_of for d in dated):
            affected.add(self.as_of)  # its cases can close now, however far ahead the new days are
        unfinished = done_keys(self.spark, self.begun_path) - self.done_batches() - {key}
        self._reflag(affected, d0, None in days, unfinished)
        self._mark(key, min(dated) if dated else None, digest)

    def _stored_rows(self, days: set[dt.date], undated: bool, unfinished: set[str]) -> DataFrame:
        """Stored rows of the given days (and of days after the as-of day).

        Only those date folders are listed, so the cost does not grow with the history.
        """
        folders = [f"{self.feed_path}/date={d.isoformat()}" for d in sorted(days)]
        later = [
            f"{self.feed_path}/{name}"
            for name in list_children(self.spark, self.feed_path)
            if name.startswith("date=") and name[5:] > self.as_of.isoformat()
            and name[5:] != NO_DATE
        ]
        if undated:
            later.append(f"{self.feed_path}/date={NO_DATE}")
        paths = [p for p in folders + later if path_exists(self.spark, p)]
        schema = schema_of("screen_issue_daily").add("batch", "string")
        if not paths:
            return self.spark.createDataFrame([], schema).drop("batch")
        stored = self.spark.read.schema(schema).option("basePath", self.feed_path).parquet(*paths)
        # Batches that stopped part way, one as a rule; they are stored whole when applied again.
        return stored.filter(~F.col("batch").isin(sorted(unfinished))).drop("batch")

    def _reflag(self, affected: set[dt.date], d0, undated: bool, unfinished: set[str]) -> None:
        rows = self._stored_rows(_around(affected, 1), undated, unfinished)
        classes = lifecycle.flag_classes(rows, self.as_of, d0)
        keep = F.col("date").isin(sorted(affected))
        if undated:
            keep = keep | F.col("date").isNull()
        # each date's rows go to few tasks, so that it gets few files
        flags = lifecycle.expand_weight(classes.filter(keep)).hint("rebalance", "date")
        overwrite_partitions(flags, self.flags_path, ["date"])
        if self.keep_summary:
            overwrite_partitions(balances.daily_case_summary(self._stored_flags(affected, undated)), self.summary_path, ["date"])

    def _stored_flags(self, days: set[dt.date], undated: bool) -> DataFrame:
        """The flagged rows of the given days, read from their folders alone."""
        names = [d.isoformat() for d in sorted(days)] + ([NO_DATE] if undated else [])
        paths = [p for p in (f"{self.flags_path}/date={name}" for name in names) if path_exists(self.spark, p)]
        if not paths:
            return self.spark.createDataFrame([], flag_schema())
        return self.spark.read.schema(flag_schema()).option("basePath", self.flags_path).parquet(*paths)

    def flags(self) -> DataFrame:
        """The flagged rows of every stored batch."""
        if not path_exists(self.spark, self.flags_path):
            return self.spark.createDataFrame([], flag_schema())
        return self.spark.read.schema(flag_schema()).parquet(self.flags_path).select(*FLAG_COLUMNS)

    def daily_summary(self) -> DataFrame:
        """The daily case summary of every stored batch."""
        schema = (
            "device_type STRING, open_cases BIGINT, new_cases BIGINT, "
            "previously_opened_cases BIGINT, closed_cases BIGINT, date DATE"
        )
        if not path_exists(self.spark, self.summary_path):
            return self.spark.createDataFrame([], schema).select(*SUMMARY_COLUMNS)
        return self.spark.read.schema(schema).parquet(self.summary_path).select(*SUMMARY_COLUMNS)


def incremental_case_flags(
    spark: SparkSession, feed: DataFrame, target: str, as_of: DateLike
) -> DataFrame:
    """Maintain a stored flagged table by applying the feed's deliveries in order.

    A delivery is the set of rows loaded on one UTC day. Deliveries already applied with the
    same rows are skipped, so a restarted run continues where it stopped, and one that got
    further rows since is applied again. The others are first staged by delivery in one
    pass, so each batch reads only its own rows.
    """
    store = FlagStore(spark, target, as_of)
    staged_path = f"{store.target}/_incoming"
    keyed = feed.select(
        *FEED_COLUMNS, F.coalesce(utc_day("loaded_at").cast("string"), F.lit("undated")).alias("delivery")
    )
    # Each delivery's key, the few dates it covers and a digest: metadata, not data.
    plan = keyed.groupBy("delivery").agg(
        F.collect_set("date").alias("days"),
        F.max(F.col("date").isNull()).alias("undated"),
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*FEED_COLUMNS).cast("decimal(38,0)")).alias("hashes"),
    )
    done = store.done_digests()
    pending = []
    for row in plan.collect():
        digest = f"{row['n']}_{row['hashes']}"
        if (safe_key(row["delivery"]), digest) not in done:
            pending.append((row["delivery"], set(row["days"]) | ({None} if row["undated"] else set()), digest))
    if not pending:
        return store.flags()
    waiting = keyed.filter(F.col("delivery").isin([key for key, _, _ in pending])) if done else keyed
    overwrite_partitions(waiting.hint("rebalance", "delivery"), staged_path, ["delivery"])
    staged = spark.read.schema(schema_of("screen_issue_daily").add("delivery", "string")).parquet(
        staged_path
    )
    for key, days, digest in sorted(pending, key=lambda p: p[0]):
        batch = staged.filter(F.col("delivery") == key).drop("delivery")
        store.apply(batch, key, days, digest)
    return store.flags()
