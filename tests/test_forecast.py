"""The backlog forecast continues a clean trend exactly and tracks the real backlog."""

import datetime as dt
import os

import pytest

from fleetpulse.operators import episodes, forecast
from fleetpulse.sources.tables import read_table

T = dt.date(2024, 4, 29)


def test_linear_trend_is_continued(spark):
    rows = [("AMP", T - dt.timedelta(days=k), 40 + 2 * (60 - k)) for k in range(60)]
    rows += [("LMP", T - dt.timedelta(days=k), 25) for k in range(60)]
    backlog = spark.createDataFrame(rows, "device_type string, date date, failing_assets bigint")
    out = {(r.device_type, r.horizon_days): r for r in forecast.backlog_forecast(backlog, T).collect()}
    assert len(out) == 14
    for h in range(1, 8):
        assert out[("AMP", h)].forecast_open_cases == pytest.approx(40 + 2 * (60 + h), abs=1e-6)
        assert out[("LMP", h)].forecast_open_cases == pytest.approx(25, abs=1e-6)
        assert out[("AMP", h)].date == T + dt.timedelta(days=h)
        assert out[("AMP", h)].lower <= out[("AMP", h)].forecast_open_cases <= out[("AMP", h)].upper


def test_older_history_counts(spark):
    rows = [(name, T - dt.timedelta(days=k), 20 if k < 56 else old) for name, old in (("AMP", 20), ("LMP", 90)) for k in range(200)]
    backlog = spark.createDataFrame(rows, "device_type string, date date, failing_assets bigint")
    out = {(r.device_type, r.horizon_days): r.forecast_open_cases for r in forecast.backlog_forecast(backlog, T).collect()}
    assert out[("AMP", 1)] == pytest.approx(20, abs=1e-6)
    assert abs(out[("LMP", 1)] - 20) > 1


def test_held_out_week(spark, data_root):
    issues = read_table(spark, os.path.join(data_root, "sf0.1"), "screen_issue_daily")
    d0 = dt.date(2024, 1, 1)
    cut = T - dt.timedelta(days=7)
    backlog = episodes.daily_backlog_calendar(issues, d0, T)
    predicted = forecast.backlog_forecast(backlog.filter(backlog.date <= cut), cut).collect()
    actual = {(r.device_type, r.date): r.failing_assets for r in backlog.collect()}
    errors = [abs(p.forecast_open_cases - actual[(p.device_type, p.date)]) for p in predicted]
    levels = [actual[(p.device_type, p.date)] for p in predicted]
    assert len(errors) == 14
    # Within a quarter of the level on average over the held-out week.
    assert sum(errors) / sum(levels) < 0.25
