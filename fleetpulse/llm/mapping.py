"""Apply a model or a numpy function to whole texts, slice by slice."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetpulse.llm.textbytes import Texts, slices


def add_text_columns(
    documents: DataFrame, text: str, keep: Sequence[Column | str], added: str,
    compute: Callable[[Any, Texts], list[pa.Array]], shared: Any = None, lower: bool = False, beside: dict[str, str] | None = None,
) -> DataFrame:
    """The columns ``keep`` and those of the DDL ``added``, one row for each input row.

    ``compute`` gets ``shared`` (sent to each executor once) and a slice of texts, and returns
    the added columns. ``beside`` names further input columns that it reads from
    ``texts.rows``, as {name there: column}; they are not returned.
    """
    beside = {"_text": text, **(beside or {})}
    source = documents.select(*keep, *(F.col(column).alias(name) for name, column in beside.items()))
    kept = source.drop(*beside)
    schema = StructType([*kept.schema.fields, *StructType.fromDDL(added).fields])
    sent, number, names = documents.sparkSession.sparkContext.broadcast(shared), len(kept.columns), schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches, "_text", lower=lower):
            yield pa.RecordBatch.from_arrays([*texts.rows.columns[:number], *compute(sent.value, texts)], names=names)

    return source.mapInArrow(run, schema)
