"""Report views and stored tables.

A report is published as a temporary view so that other reports and ad hoc SQL can
read it by name; a result that must outlive the session is saved as a table of the catalog.
Jobs that store files of their own do so under an output root taken from the session
(``fleetpulse.output.dir``, else the SQL warehouse folder), which must be shared storage on a
cluster.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException

OUTPUT_DIR_KEY = "fleetpulse.output.dir"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Create or replace the report view ``name`` and return a DataFrame reading it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Read one published report from another."""
    return spark.table(name)


def drop_view(spark: SparkSession, name: str) -> bool:
    """Withdraw a report view; dropping a view that does not exist is not an error."""
    return bool(spark.catalog.dropTempView(name))


def output_root(spark: SparkSession) -> str:
    root = spark.conf.get(OUTPUT_DIR_KEY, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def new_run_name(job: str) -> str:
    """A name for the results of one run of ``job`` that no other run has."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{job}_{stamp}_{uuid.uuid4().hex[:8]}".lower()


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the output root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{output_root(spark)}/{job}/run-{stamp}-{uuid.uuid4().hex[:8]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system for the path's scheme."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file at ``path`` (used as a commit marker)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Store ``df`` as the new catalog table ``name``; nothing is written if it already exists.

    Column names are kept as they are, spaces and colons included. Any session that shares the
    catalog can read the table by its name. Returns a DataFrame reading it.
    """
    writer = df.write.format("parquet").mode("errorifexists")
    try:
        (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(name)
    except AnalysisException as exc:
        if "ALREADY_EXISTS" not in (exc.getCondition() or ""):
            raise
        raise FileExistsError(f"stored table already exists: {name}") from exc
    return df.sparkSession.table(name)
