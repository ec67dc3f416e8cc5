"""A small, hand-built fleet in October 2020 with known flags and balances.

Six failing assets over five days; the report day is the 12th and the feed starts on
the 8th. Each asset exercises one situation: open before the data, closed and reopened,
closed yesterday, new today, since removed, at a clinic without an account.
"""

from __future__ import annotations

import datetime as dt
import os

from fleetpulse.sources.tables import schema_of, table_path

AS_OF = dt.date(2020, 10, 12)


def day(n: int) -> dt.date:
    return dt.date(2020, 10, n)


# asset_id, ams_id, cmh_id, device_type, failing days of October
ASSETS = [
    ("A1", 1, 10, "AMP", (8, 9, 10)),
    ("A2", 2, 10, "LMP", (8, 11, 12)),
    ("A3", 3, 20, "LMP", (9, 10, 11)),
    ("A4", 4, 20, "AMP", (12,)),
    ("A5", 5, 30, "AMP", (10, 11)),
    ("A6", 6, 40, "LMP", (11, 12)),
]


def issue_rows(assets=ASSETS):
    rows = []
    for asset_id, ams_id, cmh_id, device_type, days in assets:
        for d in days:
            loaded = dt.datetime(2020, 10, d, 6, 0) + dt.timedelta(days=1)
            rows.append((day(d), asset_id, ams_id, cmh_id, device_type, "NO_SIGNAL", 12, loaded))
    return rows


def history_rows(removed_on_12th=(5,)):
    clinic = {1: 10, 2: 10, 3: 20, 4: 20, 5: 30, 6: 40, 7: 10}
    rows = []
    for d in (8, 11, 12):
        exported = dt.datetime(2020, 10, d, 2, 0)
        for device in range(1, 8):
            product = "Tablet" if device == 7 else "Waiting Room Screen"
            status = "Removed" if (d == 12 and device in removed_on_12th) else "Installed"
            rows.append((exported, device, clinic[device], f"T{device}", product, status))
    return rows


def tables(issues=None, assets_status=None, history=None):
    status = assets_status or {i: ("Removed" if i == 5 else "Installed") for i in range(1, 7)}
    now = dt.datetime(2020, 10, 13)
    return {
        "screen_issue_daily": issue_rows() if issues is None else issues,
        "asset_current": [(i, s, now) for i, s in status.items()],
        "asset_history": history_rows() if history is None else history,
        "clinic_accounts": [(10, 4, "North"), (20, 5, "South"), (30, 9, "East")],
        "tag_registry": [("t1", 1), ("t2", 2), ("t3", 2), ("t5", 1), ("t6", 2)],
        "sku_catalog": [(1, 1, "S1"), (2, 2, "S2")],
        "sku_types": [(1, "ANDROID_MEDIA_PLAYER"), (2, "LINUX_MEDIA_PLAYER")],
        "closed_ticket_import": [("T1", day(10), "C1"), ("t3", day(11), "C2"), ("T5", day(11), "C9")],
        "support_cases": [("C1", 10, day(9), "Closed", "screen dark"),
                          ("C2", 20, day(10), "Closed", "no picture")],
        "clinic_master": [(100, 10, "UTC"), (200, 20, "UTC")],
        "device_master": [
            (1, "K1", "A1", "AndroidMediaPlayer", 100),
            (2, "K2", "A2", "LinuxMediaPlayer", 100),
            (3, "K3", "A3", "LinuxMediaPlayer", 200),
            (7, "K7", "A7", "Tablet", 100),
        ],
    }


def write_tables(spark, folder: str, **changes) -> str:
    os.makedirs(folder, exist_ok=True)
    for name, rows in tables(**changes).items():
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.mode("overwrite").parquet(
            table_path(folder, name)
        )
    return folder
