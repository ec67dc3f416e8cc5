"""Next-day failure risk: a logistic model over each asset's recent failure history.

For a scoring day ``L`` the candidates are assets with a failing day in ``[L - 60, L - 1]``
and the features use only days before ``L``: whether it failed the day before, how many
of the last 3, 7, 30 and 60 days failed, the days since its last failure and the length
of the run ending yesterday. The label is whether it fails on ``L``. The model is trained
on the days before the as-of day and scores the as-of day, so nothing on or after it is
used for training or features.

Features come from the list of an asset's recent failing days, so the feature table grows linearly with the number of such assets;
training is Spark ML's distributed logistic regression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, as_date

LOOKBACK_DAYS = 60
TRAINING_DAYS = 28
FEATURES = (
    "failed_yesterday",
    "days_3",
    "days_7",
    "days_30",
    "days_60",
    "days_since_last",
    "run_length",
)


def _failing_days(issues: DataFrame, lo: dt.date, before: dt.date) -> DataFrame:
    return (
        issues.filter((F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(before)))
        .select("asset_id", F.col("date").alias("day"), F.lit(1).alias("failed"))
        .distinct()
    )


def _run_before(issues: DataFrame, start: dt.date) -> DataFrame:
    """How many days in a row, up to the one before ``start``, each asset had been failing."""
    earlier = issues.filter(F.col("date") < F.lit(start)).select("asset_id", "date")
    # only a run that reaches the day before needs its asset's history
    failing = earlier.filter(F.col("date") == F.lit(start - dt.timedelta(days=1))).select("asset_id").distinct()
    days = earlier.join(failing, "asset_id", "left_semi").distinct()
    back = F.row_number().over(Window.partitionBy("asset_id").orderBy(F.desc("date")))
    unbroken = days.withColumn("back", back).filter(F.datediff(F.lit(start), "date") == F.col("back"))
    return unbroken.groupBy("asset_id").agg(F.max("back").alias("earlier"))


def risk_features(
    issues: DataFrame, as_of: DateLike, training_days: int = TRAINING_DAYS,
    lookback: int = LOOKBACK_DAYS,
) -> DataFrame:
    """Features and labels per (asset, scoring day) for the as-of day and the days before.

    Scoring days run from ``as_of - training_days`` to ``as_of``; rows on or after the
    as-of day are never read, and the as-of day's label is left NULL. Each asset that
    failed in the period has one short list of its failing days (at most
    ``training_days + lookback``), from which the features of every scoring day are read, so
    nothing is sorted. Only the length of a run looks further back, to the run's first day.
    """
    t = as_date(as_of)
    first = t - dt.timedelta(days=training_days)
    start = first - dt.timedelta(days=lookback)
    failing = _failing_days(issues, start, t)
    # One sorted list of failing days per asset, counted from the period's first day
    listed = failing.groupBy("asset_id").agg(F.sort_array(F.collect_set(F.datediff("day", F.lit(start)))).alias("_days"))
    scored = (
        listed.join(_run_before(issues, start), "asset_id", "left")
        .withColumn("_at", F.explode(F.sequence(F.lit(lookback), F.lit(lookback + training_days))))
        .withColumn("_before", F.filter("_days", lambda day: day < F.col("_at")))
        .filter(F.size("_before") > 0)
    )
    last = F.element_at("_before", -1)

    def failed_in(days_back: int):
        return F.size(F.filter("_before", lambda day: day >= F.col("_at") - days_back))

    yesterday = (last == F.col("_at") - 1).cast("int")
    # days in a row lie as far apart as their places in the list
    run = F.size(F.filter("_before", lambda day, i: day - i == last - F.size("_before") + 1))
    # A run that already goes on when the period starts is counted from its own first day.
    run_length = F.when(yesterday == 1, run + F.when(run == F.col("_at"), F.coalesce("earlier", F.lit(0))).otherwise(0)).otherwise(0)
    featured = scored.select(
        "asset_id",
        F.date_add(F.lit(start), F.col("_at")).alias("score_day"),
        yesterday.cast("double").alias("failed_yesterday"),
        failed_in(3).cast("double").alias("days_3"),
        failed_in(7).cast("double").alias("days_7"),
        failed_in(30).cast("double").alias("days_30"),
        failed_in(lookback).cast("double").alias("days_60"),
        (F.col("_at") - last).cast("double").alias("days_since_last"),
        run_length.cast("double").alias("run_length"),
        F.when(F.col("_at") < lookback + training_days, F.array_contains("_days", F.col("_at")).cast("double")).alias("label"),
    )
    return featured.filter("days_60 > 0")


def next_day_failure_risk(issues: DataFrame, as_of: DateLike) -> DataFrame:
    """Score every asset seen in the last 60 days for failing on the as-of day."""
    t = as_date(as_of)
    table = risk_features(issues, t)
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    train = assembler.transform(table.filter(F.col("score_day") < F.lit(t)))
    model = LogisticRegression(maxIter=50, regParam=0.001, labelCol="label").fit(train)
    scored = model.transform(assembler.transform(table.filter(F.col("score_day") == F.lit(t))))
    return scored.select(
        "asset_id", vector_to_array("probability")[1].cast("double").alias("score")
    )
