"""Devices and clinics of the installed base, counted in steps."""

import datetime as dt

from fleetpulse.operators import inventory


def test_devices_at_several_clinics_count_once(spark):
    export = dt.date(2024, 3, 2)
    rows = [
        ("a", "c1", "P", "Installed"), ("a", "c2", "P", "Installed"), ("a", "c1", "P", "Installed"),
        ("b", "c1", "P", "Installed"), ("d", None, "P", "Installed"), (None, "c3", "P", "Installed"),
        ("a", "c1", None, "Installed"), ("e", "c4", "P", "Removed"),
    ]
    history = spark.createDataFrame(
        [(export, *row) for row in rows], "export_date date, ams_id string, cmh_id string, product string, status string"
    )
    found = {(r["product"], r.installed, r.clinics) for r in inventory.installed_base_daily(history).collect()}
    assert found == {("P", 3, 3), (None, 1, 1)}
