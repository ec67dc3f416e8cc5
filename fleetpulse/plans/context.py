"""What every job needs: the tables under one root and the report day.

The report day ``as_of`` is explicit so that a report can be reproduced. A job takes
it as an argument; otherwise it comes from the session setting ``fleetpulse.as_of``
(``today`` means the current UTC date); otherwise it is the newest failing day in the
feed, so that a rerun over the same snapshot gives the same report.

The setting ``fleetpulse.feed`` names the folder of a stored feed that jobs read in place of the
raw one, such as the repaired feed.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, as_date
from fleetpulse.sources.tables import column_names, read_table, schema_of

AS_OF_KEY = "fleetpulse.as_of"
FEED_KEY = "fleetpulse.feed"
FEED = "screen_issue_daily"


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    """A failure feed stored in a folder of its own, with the declared columns in their order."""
    return spark.read.schema(schema_of(FEED)).parquet(folder).select(*column_names(FEED))


@dataclass
class Inputs:
    spark: SparkSession
    root: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)
    _bounds: tuple[dt.date | None, dt.date | None] | None = None

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            stored = self.spark.conf.get(FEED_KEY, None) if name == FEED else None
            self._cache[name] = read_feed(self.spark, stored) if stored else read_table(self.spark, self.root, name)
        return self._cache[name]

    @property
    def issues(self) -> DataFrame:
        return self.table(FEED)

    def feed_bounds(self) -> tuple[dt.date | None, dt.date | None]:
        """Earliest and newest date of the whole feed (one scan of its date column)."""
        if self._bounds is None:
            row = self.issues.agg(F.min("date"), F.max("date")).first()
            self._bounds = (row[0], row[1])
        return self._bounds

    @property
    def first_date(self) -> dt.date | None:
        return self.feed_bounds()[0]

    def as_of(self, value: DateLike | None = None) -> dt.date:
        if value is not None:
            return as_date(value)
        configured = self.spark.conf.get(AS_OF_KEY, None)
        if configured:
            if configured.strip().lower() == "today":
                return dt.datetime.now(dt.timezone.utc).date()
            return as_date(configured)
        newest = self.feed_bounds()[1]
        if newest is None:
            return dt.datetime.now(dt.timezone.utc).date()
        return newest


def inputs(spark: SparkSession, root: str) -> Inputs:
    """The tables under ``root``, read lazily with their declared schemas."""
    return Inputs(spark, root)
