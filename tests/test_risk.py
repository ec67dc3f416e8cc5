"""Next-day risk scores rank the assets that fail on the report day first."""

import datetime as dt
import os

import numpy as np
from pyspark.sql import functions as F

from fleetpulse.operators import risk
from fleetpulse.sources.tables import read_table

T = dt.date(2024, 4, 29)


def auc(scores, labels):
    pos = scores[labels == 1]
    neg = scores[labels == 0]
    greater = (pos[:, None] > neg[None, :]).mean()
    ties = (pos[:, None] == neg[None, :]).mean()
    return greater + 0.5 * ties


def test_auc_and_no_look_ahead(spark, data_root):
    issues = read_table(spark, os.path.join(data_root, "sf0.01"), "screen_issue_daily")
    scored = risk.next_day_failure_risk(issues, T).toPandas()
    failing = {r[0] for r in issues.filter(F.col("date") == F.lit(T)).select("asset_id").collect()}
    labels = scored.asset_id.isin(failing).astype(int).to_numpy()
    assert scored.asset_id.is_unique
    assert scored.score.between(0, 1).all()
    assert auc(scored.score.to_numpy(), labels) >= 0.80

    recent = issues.filter(F.col("date").between(F.lit(T - dt.timedelta(days=60)), F.lit(T - dt.timedelta(days=1))))
    assert set(scored.asset_id) == {r[0] for r in recent.select("asset_id").distinct().collect()}

    blind = risk.next_day_failure_risk(issues.filter(F.col("date") < F.lit(T)), T).toPandas()
    merged = scored.merge(blind, on="asset_id")
    assert len(merged) == len(scored)
    assert np.allclose(merged.score_x, merged.score_y, atol=1e-6)


def test_long_runs_are_counted_from_their_first_day(spark):
    rows = [(name, T - dt.timedelta(days=k)) for name, n in (("a", 200), ("b", 95), ("c", 5)) for k in range(1, n + 1)]
    rows += [("c", T - dt.timedelta(days=k)) for k in range(89, 120)]
    table = risk.risk_features(spark.createDataFrame(rows, "asset_id string, date date"), T)
    found = {r.asset_id: r.run_length for r in table.filter(F.col("score_day") == F.lit(T)).collect()}
    assert found == {"a": 200, "b": 95, "c": 5}
