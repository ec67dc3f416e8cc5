"""Hand-worked rows for rules that are easy to misread."""

import datetime as dt

from fleetpulse.operators.episodes import calendar
from fleetpulse.operators.inventory import installed_base_changes

DAY = dt.date(2024, 1, 1)


def test_product_change_is_no_change_of_the_base(spark):
    rows = [(dt.datetime(2024, 1, 2, 2), 1, "Tablet", "Installed"), (dt.datetime(2024, 1, 3, 2), 1, "Wallboard", "Installed"),
            (dt.datetime(2024, 1, 3, 2), 2, "Tablet", "Installed")]
    history = spark.createDataFrame(rows, "export_date timestamp_ntz, ams_id long, product string, status string")
    assert [tuple(r) for r in installed_base_changes(history).collect()] == [(dt.date(2024, 1, 2), "Tablet", 1, 0)]


def test_calendar_is_empty_when_it_ends_before_it_starts(spark):
    assert calendar(spark.range(1), DAY, DAY - dt.timedelta(days=2)).count() == 0
