"""Backlog forecast: open cases per platform for the coming days.

The daily backlog (distinct failing devices per platform and calendar day) is fitted
with a least-squares line over its whole history, computed from six sums per platform in
one aggregate, plus a day-of-week effect taken as the mean residual of each weekday. A
day's weight halves with every ``half_life`` days of age. The forecast for the next
``horizon`` days is the line plus the weekday effect, with a band of two residual standard
deviations. Everything is an aggregate over the calendar,
whose size is the number of days, not of rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.functions.days import DateLike, as_date


def backlog_forecast(
    backlog: DataFrame, as_of: DateLike, horizon: int = 7, half_life: float = 28.0
) -> DataFrame:
    """Forecast of failing devices per platform for the ``horizon`` days after ``as_of``.

    ``backlog`` has one row per (device_type, date) with ``failing_assets``, as from
    :func:`fleetpulse.operators.episodes.daily_backlog_calendar`.
    """
    t = as_date(as_of)
    age = F.datediff(F.lit(t), "date")
    history = backlog.filter(F.col("date") <= F.lit(t)).select(
        "device_type",
        F.datediff("date", F.lit(t)).cast("double").alias("x"),
        F.dayofweek("date").alias("dow"),
        F.col("failing_assets").cast("double").alias("y"),
        F.pow(F.lit(0.5), age / F.lit(half_life)).alias("w"),
    )
    fit = history.groupBy("device_type").agg(
        F.sum("w").alias("n"),
        F.sum(F.col("w") * F.col("x")).alias("sx"),
        F.sum(F.col("w") * F.col("y")).alias("sy"),
        F.sum(F.col("w") * F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("w") * F.col("x") * F.col("y")).alias("sxy"),
    )
    denom = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.coalesce(F.try_divide(F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy"), denom), F.lit(0.0))
    line = fit.select(
        "device_type",
        slope.alias("slope"),
        ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("intercept"),
    )
    residuals = history.join(line, "device_type").withColumn(
        "r", F.col("y") - (F.col("intercept") + F.col("slope") * F.col("x"))
    )
    weekday = residuals.groupBy("device_type", "dow").agg(
        F.try_divide(F.sum(F.col("w") * F.col("r")), F.sum("w")).alias("effect")
    )
    left = F.col("r") - F.col("effect")  # averages to zero on each weekday
    spread = residuals.join(weekday, ["device_type", "dow"]).groupBy("device_type").agg(
        F.coalesce(F.sqrt(F.try_divide(F.sum(F.col("w") * left * left), F.sum("w"))), F.lit(0.0)).alias("sd")
    )
    first, last = t + dt.timedelta(days=1), t + dt.timedelta(days=horizon)
    grid = line.withColumn("date", F.explode(F.sequence(F.lit(first), F.lit(last))))
    x = F.datediff("date", F.lit(t)).cast("double")
    out = (
        grid.withColumn("dow", F.dayofweek("date"))
        .join(weekday, ["device_type", "dow"], "left")
        .join(spread, "device_type", "left")
        .withColumn(
            "forecast",
            F.greatest(
                F.lit(0.0),
                F.col("intercept") + F.col("slope") * x + F.coalesce("effect", F.lit(0.0)),
            ),
        )
    )
    return out.select(
        "device_type",
        "date",
        F.datediff("date", F.lit(t)).alias("horizon_days"),
        F.col("forecast").alias("forecast_open_cases"),
        F.greatest(F.lit(0.0), F.col("forecast") - 2 * F.col("sd")).alias("lower"),
        (F.col("forecast") + 2 * F.col("sd")).alias("upper"),
    )
