"""Passages of running text that occur in more than one place, by the minima of sliding windows.

Every run of ``gram`` words has a hash. The smallest hash in each window of neighbouring runs is
the window's signature: equal passages have equal windows and so share a signature, wherever they
begin or end within a line or paragraph. Neighbouring windows mostly have the same one, so a text
has few. Only signatures and their places are shuffled, never text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.mapping import add_text_columns
from fleetpulse.llm.paragraphs import spaced_text
from fleetpulse.llm.substrings import smallest_in_reach
from fleetpulse.llm.textbytes import VISIBLE, Texts, run_hashes, spans, words

MARKS = "array<struct<signature:bigint,start:int>>"


def _marks(shape: tuple[int, int], texts: Texts) -> list[pa.Array]:
    """The signatures of each text's windows, with the first word of the run that each comes from."""
    gram, reach = shape
    found = words(texts, VISIBLE)
    runs = np.maximum(found.counts - gram + 1, 0)
    bounds = np.concatenate(([0], np.cumsum(runs)))
    first = spans(found.bounds[:-1], runs)
    hashes = run_hashes(found.hashes, first, gram)
    low = (np.uint64(1) << np.uint64(len(first).bit_length())) - np.uint64(1)
    ranked = (hashes & ~low) | np.arange(len(first), dtype=np.uint64)
    chosen = [np.zeros(0, np.uint64)]
    if (runs >= reach).any():
        chosen.append(smallest_in_reach(ranked, reach)[spans(bounds[:-1], np.maximum(runs - reach + 1, 0))])
    short = np.flatnonzero((runs > 0) & (runs < reach))  # one window, narrower than the others
    if len(short):
        size = runs[short]
        chosen.append(np.minimum.reduceat(ranked[spans(bounds[short], size)], np.cumsum(size) - size))
    place = np.unique(np.concatenate(chosen) & low).astype(np.int64)
    start = first[place] - found.bounds[np.searchsorted(bounds, place, side="right") - 1]
    marks = pa.StructArray.from_arrays([pa.array(hashes[place].view(np.int64)), pa.array(start.astype(np.int32))], names=["signature", "start"])
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(place, bounds), pa.int32()), marks)]


def repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text", length: int = 40, gram: int = 25) -> DataFrame:
    """Passages that occur in several places, in one document or more: one row for each place.

    Every passage of at least ``length`` words is found, and shorter ones by chance, but none of fewer
    than ``gram``. Words are runs without white space, regardless of the case of ASCII letters.

    Columns: the document's ``key``, ``start`` (the passage's first word, from 0), ``n_words``,
    ``kept_in`` and ``kept_start`` (the first place where it occurs, by key) and ``removed``, true
    for all places but that one. Both ends may lie up to ``length - gram`` words further out. A
    repeated row is a copy, and all its passages are listed again.
    """
    reach = length - gram + 1
    source = documents.select(F.col(key).alias("_key"), spaced_text(text).alias("_text"))
    row = F.xxhash64("_key", "_text").alias("_row")
    marks = add_text_columns(source, "_text", ["_key", row], f"_marks {MARKS}", _marks, (gram, reach)).select("_key", "_row", F.inline("_marks"))
    place = F.struct("_key", "_row", "start")
    same = Window.partitionBy("signature").orderBy("_key", "_row", "start")
    met = marks.withColumns({"kept": F.first(place).over(same), "_before": F.lag("start").over(same), "_after": F.lead("start").over(same)})
    found = met.filter("_before IS NOT NULL OR _after IS NOT NULL").groupBy("_key", "_row", "start").agg(F.count("*").alias("copies"), F.first("kept").alias("kept"))
    found = found.withColumn("removed", place != F.col("kept"))

    along = Window.partitionBy("_key", "_row").orderBy("start")
    goes_on = (F.col("start") - F.lag("start").over(along) <= reach) & (F.col("removed") == F.lag("removed").over(along))
    numbered = found.withColumn("_new", F.when(goes_on, 0).otherwise(1)).withColumn("_passage", F.sum("_new").over(along))
    passages = numbered.groupBy("_key", "_row", "_passage").agg(
        F.min("start").alias("start"), (F.max("start") + gram - F.min("start")).alias("n_words"), F.max("copies").alias("copies"),
        F.min_by("kept", "start").alias("kept"), F.first("removed").alias("removed"),
    )
    each = passages.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("bigint"), "copies")))
    return each.select(
        F.col("_key").alias(key), "start", "n_words", F.col("kept._key").alias("kept_in"), F.col("kept.start").alias("kept_start"),
        (F.col("removed") | (F.col("_copy") > 1)).alias("removed"),
    )
