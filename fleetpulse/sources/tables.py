"""Declared schemas of the input tables and readers for them.

Every job reads its inputs through :func:`read_table`, which applies the declared
schema instead of inferring one, so that column pruning and filter pushdown reach the
Parquet scan. A column that a file lacks reads as NULL; loads of delivered files go through
:func:`read_checked`, which refuses files with other columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas, as Spark DDL.
SCHEMAS: dict[str, str] = {
    "screen_issue_daily": (
        "date DATE, asset_id STRING, ams_id BIGINT, cmh_id BIGINT, device_type STRING, "
        "issue_code STRING, hours_offline INT, loaded_at TIMESTAMP"
    ),
    "asset_current": "ams_id BIGINT, status STRING, updated_at TIMESTAMP",
    "asset_history": (
        "export_date TIMESTAMP_NTZ, ams_id BIGINT, cmh_id BIGINT, asset_tag STRING, "
        "product STRING, status STRING"
    ),
    "clinic_accounts": "cmh_id BIGINT, ranking INT, account_name STRING",
    "tag_registry": "field_services_tag STRING, sku_id BIGINT",
    "sku_catalog": "id BIGINT, sku_type_id BIGINT, sku_code STRING",
    "sku_types": "id BIGINT, name STRING",
    "support_cases": (
        "case_number STRING, cmh_id BIGINT, created_date DATE, status STRING, subject STRING"
    ),
    "closed_ticket_import": "asset_name STRING, completed_date DATE, case_number STRING",
    "clinic_master": "id BIGINT, cmh_id BIGINT, time_zone STRING",
    "device_master": (
        "id BIGINT, client_id STRING, asset_id STRING, type STRING, clinic_table_id BIGINT"
    ),
}


class SchemaMismatch(ValueError):
    """Raised when stored data does not carry the declared schema."""


def column_names(name: str) -> list[str]:
    """Column names of a declared schema, in order (needs no Spark session)."""
    return [part.strip().split()[0] for part in SCHEMAS[name].split(",")]


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table under ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


def _normalised(schema: StructType) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema.fields}


def check_schema(actual: StructType, declared: StructType, what: str = "input") -> None:
    """Fail when ``actual`` lacks a declared column, retypes one or adds one."""
    got, want = _normalised(actual), _normalised(declared)
    problems = []
    for column, dtype in want.items():
        if column not in got:
            problems.append(f"missing column {column!r}")
        elif got[column] != dtype:
            problems.append(f"column {column!r} is {got[column]}, declared {dtype}")
    for column in got:
        if column not in want:
            problems.append(f"undeclared column {column!r}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_checked(spark: SparkSession, paths: list[str] | str, name: str) -> DataFrame:
    """Read files that must carry the declared schema of ``name`` exactly.

    Every file is checked by itself, from its Parquet footer (no data is read): a column that any
    file lacks, adds, renames or retypes raises :class:`SchemaMismatch` before any row is loaded.
    """
    paths = [paths] if isinstance(paths, str) else paths
    declared = schema_of(name)
    delivered = spark.read.schema(declared).parquet(*paths)
    for file in sorted(delivered.inputFiles()):
        check_schema(spark.read.parquet(file).schema, declared, what=file)
    return delivered
