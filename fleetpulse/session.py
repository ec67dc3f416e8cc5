"""Spark session settings the reports rely on.

Dates are compared as calendar days in UTC, ANSI mode is on so that bad casts fail
loudly, and adaptive execution re-plans joins and shuffles at run time: it turns a
sort-merge join into a broadcast only when the measured side is under the broadcast
threshold, splits skewed join partitions (one enterprise clinic holds about a tenth of
all rows) and coalesces small shuffle partitions.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from fleetpulse.sources.publish import output_root

SESSION_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "fleetpulse",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session with the report settings applied.

    ``checkpoint_dir`` is used only when the session has no ``spark.checkpoint.dir``;
    on a cluster that setting names the shared folder and is left as it is.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in conf.items():
        if spark.conf.isModifiable(key) or not key.startswith("spark."):
            spark.conf.set(key, value)
    ensure_checkpoint_dir(spark, checkpoint_dir)
    return spark


def ensure_checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Point ``SparkContext`` at the session's checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``; ``fallback`` is set only where
    that setting is absent (tests, a laptop). Without either, a folder under the
    output root is used, which on a cluster is shared storage.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    target = configured or fallback or f"{output_root(spark)}/_checkpoints"
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()
