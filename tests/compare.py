"""Compare a Spark result with DuckDB reference SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "screen_issue_daily", "asset_current", "asset_history", "clinic_accounts", "tag_registry",
    "sku_catalog", "sku_types", "support_cases", "closed_ticket_import", "clinic_master",
    "device_master",
)


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duckdb_result(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    rows = cur.fetchall()
    frame = pd.DataFrame({c: pd.Series([r[i] for r in rows], dtype=object) for i, c in enumerate(columns)})
    return frame[columns] if columns else frame


def _norm_value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if hasattr(v, "isoformat") and hasattr(v, "hour") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "isoformat") and hasattr(v, "hour"):
        return v
    if hasattr(v, "isoformat"):
        return v
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.astype(object).itertuples(index=False, name=None):
        out.append(tuple(_norm_value(x) for x in rec))
    return out


def _key(row: tuple):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(sdf) -> list[tuple]:
    out = []
    for r in sdf.collect():
        out.append(tuple(_norm_value(x) for x in r))
    return out


def compare(sdf, expected: pd.DataFrame, check_columns: bool = True) -> tuple[bool, str]:
    if check_columns and list(sdf.columns) != list(expected.columns):
        return False, f"columns differ: {sdf.columns} vs {list(expected.columns)}"
    got = sorted(spark_rows(sdf), key=_key)
    want = sorted(rows_of(expected), key=_key)
    if len(got) != len(want):
        return False, f"row counts differ: {len(got)} vs {len(want)}"
    for g, w in zip(got, want):
        if not _rows_equal(g, w):
            return False, f"first difference: {g} vs {w}"
    return True, f"{len(got)} rows equal"


def _rows_equal(a: tuple, b: tuple) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if x is None or y is None:
            if not (x is None and y is None):
                return False
        elif isinstance(x, float) or isinstance(y, float):
            if not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif hasattr(x, "date") and hasattr(y, "date") and not (hasattr(x, "hour") == hasattr(y, "hour")):
            return False
        elif x != y:
            return False
    return True
