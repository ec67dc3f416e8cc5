"""Approximate jobs stay within their stated error of the exact answers."""

import os

import pandas as pd
from pyspark.sql import functions as F

from fleetpulse.plans import analytics, models


def test_failing_assets_within_five_percent(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    approx = models.approx_failing_assets_by_day(spark, root).toPandas()
    issues = spark.read.parquet(os.path.join(root, "screen_issue_daily.parquet"))
    exact = issues.groupBy("date", "device_type").agg(
        F.count_distinct("asset_id").alias("exact"), F.count(F.lit(1)).alias("n")
    ).toPandas()
    both = approx.merge(exact, on=["date", "device_type"], how="outer", indicator=True)
    assert (both["_merge"] == "both").all()
    assert (both["rows"] == both["n"]).all()
    assert ((both["approx_failing_assets"] - both["exact"]).abs() <= 0.05 * both["exact"]).all()


def _closed_lengths(spark, root):
    episodes = analytics.case_episodes(spark, root).toPandas()
    stats_input = spark.read.parquet(os.path.join(root, "screen_issue_daily.parquet"))
    first_type = (
        stats_input.groupBy("asset_id", "date").agg(F.min("device_type").alias("device_type")).toPandas()
    )
    closed = episodes[~episodes.is_open & ~episodes.left_censored]
    merged = closed.merge(first_type, left_on=["asset_id", "start_date"], right_on=["asset_id", "date"])
    return merged


def test_duration_quantiles_within_one_percent_of_rank(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    lengths = _closed_lengths(spark, root)
    approx = models.approx_case_duration_quantiles(spark, root).toPandas()
    for _, row in approx.iterrows():
        same = lengths["device_type"].isna() if pd.isna(row.device_type) else (
            lengths["device_type"] == row.device_type
        )
        values = lengths[same]["length_days"]
        assert len(values) == row.cases
        for q, col in ((0.5, "p50_days"), (0.9, "p90_days"), (0.99, "p99_days")):
            v = row[col]
            assert (values < v).mean() <= q + 0.01
            assert (values <= v).mean() >= q - 0.01


def test_top_clinics_cover_the_heavy_hitters(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    exact = analytics.top_clinics_by_downtime(spark, root, k=10**6).toPandas()
    approx = models.approx_top_clinics(spark, root).toPandas()
    assert len(approx) <= 20
    exact_by_clinic = dict(zip(exact.cmh_id, exact.downtime_days))
    twentieth = sorted(exact.downtime_days, reverse=True)[19]
    heavy = {c for c, d in exact_by_clinic.items() if d >= 1.1 * twentieth}
    assert heavy <= set(approx.cmh_id)
    for c, est in zip(approx.cmh_id, approx.approx_downtime_days):
        assert abs(est - exact_by_clinic[c]) <= 0.05 * exact_by_clinic[c]
