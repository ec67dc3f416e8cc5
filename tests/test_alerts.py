"""Outage alerts from a stream, with late rows, repeats and a restart, on made-up deliveries."""

import datetime as dt
import os

from fleetpulse.sources.tables import schema_of
from fleetpulse.streaming import alerts

D0 = dt.date(2020, 10, 1)


def deliver(spark, source, number, rows):
    """Rows are (asset, day, clinic, hour of loading)."""
    made = [(D0 + dt.timedelta(days=day), a, 1, cmh, "AMP", None, 1, dt.datetime(2020, 11, number, hour)) for a, day, cmh, hour in rows]
    spark.createDataFrame(made, schema_of("screen_issue_daily")).coalesce(1).write.parquet(os.path.join(source, f"{number:02d}"))


def found(df):
    return {
        (r.asset_id, (r.start_date - D0).days): ((r.end_date - D0).days, r.is_open, r.cmh_id, (r.alerted_at.day, r.alerted_at.hour))
        for r in df.collect()
    }


def test_alerts_are_raised_corrected_and_resumed(spark, tmp_path):
    source, target, today = str(tmp_path / "in"), str(tmp_path / "out"), D0 + dt.timedelta(days=9)
    deliver(spark, source, 1, [("A", 0, None, 5), ("A", 1, 10, 6), ("A", 1, 10, 6), ("B", 0, 1, 5), ("B", 1, 1, 5), ("B", 12, 1, 5)])
    deliver(spark, source, 2, [("A", 2, 7, 8), ("A", 2, 7, 9), ("A", 4, 30, 9), ("B", 3, 2, 1)])
    assert found(alerts.streaming_outage_alerts(spark, source, target, today, files_per_trigger=1)) == {("A", 0): (2, False, 10, (2, 8))}

    # a late row joins two outages of B; those of A are joined too and keep the earlier alert
    deliver(spark, source, 3, [("A", 5, 1, 1), ("A", 6, 1, 2), ("B", 2, None, 4)])
    deliver(spark, source, 4, [("A", 3, 1, 1), ("A", 7, 1, 1), ("A", 8, 1, 1), ("A", 9, 1, 1), ("B", 0, 9, 4)])
    wanted = {("A", 0): (9, True, 30, (2, 8)), ("B", 0): (3, False, 9, (3, 4))}
    assert found(alerts.streaming_outage_alerts(spark, source, target, today, files_per_trigger=1)) == wanted
    assert found(alerts.streaming_outage_alerts(spark, source, target, today)) == wanted
    assert len([f for f in os.listdir(f"{target}/outages") if f.startswith("batch=")]) >= 4


def test_no_deliveries_no_alerts(spark, tmp_path):
    os.makedirs(tmp_path / "in")
    assert alerts.streaming_outage_alerts(spark, str(tmp_path / "in"), str(tmp_path / "out"), D0).count() == 0


def test_a_batch_stores_only_the_outages_it_touches(spark, tmp_path):
    source, target, today = str(tmp_path / "in"), str(tmp_path / "out"), D0 + dt.timedelta(days=30)
    deliver(spark, source, 1, [("A", day, 1, 5) for day in (0, 1, 2, 8, 9)])
    deliver(spark, source, 2, [("A", 10, 2, 7), ("A", 20, 2, 7)])
    assert found(alerts.streaming_outage_alerts(spark, source, target, today, files_per_trigger=1)) == {
        ("A", 0): (2, False, 1, (1, 5)), ("A", 8): (10, False, 2, (2, 7)),
    }
    latest = alerts.stored_outages(spark, target).filter("batch = 1").collect()
    assert sorted((r.start - D0).days for r in latest) == [8, 20]
