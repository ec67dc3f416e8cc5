"""Bounded samples of labelled documents for the classifiers of this package."""

from __future__ import annotations

import ctypes
import gc
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of a key, as text, leaves the remainder ``fold``."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(
    documents: DataFrame, labels: DataFrame, key: str, label: str, per_class: int, text: str = "text"
) -> tuple[pa.Table, dict]:
    """At most ``per_class`` documents of each label value, with whole texts, and all class counts.

    The choice follows a hash of the key, so it is the same for any partitioning. Only keys
    and labels are ranked; the chosen keys (a bounded number) then select the texts. Rows
    without a key, label or text are left out. Returns columns ``text`` and ``label``.
    """
    slim = labels.filter(F.col(key).isNotNull() & F.col(label).isNotNull()).select(
        F.col(key).alias("_key"), F.col(label).alias("label")
    )
    counts = {row["label"]: row["n"] for row in slim.groupBy("label").agg(F.count("*").alias("n")).collect()}
    nearest = [
        slim.filter(F.col("label") == F.lit(value)).orderBy(F.xxhash64("_key"), "_key").limit(per_class) for value in sorted(counts)
    ]
    if not nearest:
        return pa.table({"text": pa.array([], pa.string()), "label": pa.array([], pa.int32())}), counts
    chosen = reduce(DataFrame.unionAll, nearest)
    rows = (
        documents.filter(F.col(text).isNotNull())
        .select(F.col(key).alias("_key"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "_key")
        .select("_key", "text", "label")
        .toArrow()
    )
    return rows.sort_by([("_key", "ascending")]).select(["text", "label"]), counts


def release_memory() -> None:
    """Give the memory of data that is no longer used back to the system.

    Spark's driver lives on long after a model has been fitted, and would hold on to it.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim is not None:
        trim(0)
