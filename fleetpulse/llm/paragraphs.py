"""Near-duplicate paragraphs across documents, by MinHash banding.

Each paragraph's word n-grams are reduced to a few minima under different hash functions. Bands
of consecutive minima are its signatures; their number is chosen so that similar paragraphs
almost surely share one. Paragraphs that share a band are joined and compared by their exact
Jaccard similarity, and connected components of the links decide which one of each group stays.
"""

from __future__ import annotations

from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.jaccard import Sets, similar_documents
from fleetpulse.llm.textbytes import mix

WIDEST = 100
#: Thai, Lao, Burmese, Khmer, Japanese and Chinese characters, which are words of their own here.
UNSPACED = "([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff])"

#: The lines of each block of ``text`` between blank lines, joined where they were cut at a fixed width.
#: A line was cut if the next word had no room left in the widest line of its block.
PARAGRAPHS = rf"""
flatten(transform(
  transform(
    transform(split(text, '\n\s*\n'), block -> split(block, '
')),
    lines -> named_struct('lines', lines, 'widest', array_max(transform(lines, line -> length(line))))),
  block -> transform(array(named_struct('lines', block.lines, 'cut', transform(
      slice(block.lines, 2, size(block.lines)),
      (line, i) -> length(block.lines[i]) + 1 + length(substring_index(ltrim(line), ' ', 1)) > block.widest), 'widest', block.widest)),
    wrapped -> if(
      wrapped.widest <= {WIDEST} and size(filter(wrapped.cut, c -> c)) >= 2 and 2 * size(filter(wrapped.cut, c -> c)) >= size(wrapped.cut),
      split(array_join(transform(wrapped.lines, (line, i) -> concat(line, if(coalesce(get(wrapped.cut, i), false), ' ', '
'))), ''), '
'),
      wrapped.lines))[0]))
"""


def tune_bands(similarity: float, recall: float = 0.999, unlike: float = 0.2, most_false: float = 0.4) -> tuple[int, int]:
    """The fewest bands, and rows in each, that find pairs at ``similarity`` with at least
    ``recall`` while pairs as ``unlike`` as given meet in at most ``most_false`` of cases."""
    for bands in range(1, 200):
        for rows in range(1, 12):
            found, false = (1 - (1 - s**rows) ** bands for s in (similarity, unlike))
            if found >= recall and false <= most_false:
                return bands, rows
    raise ValueError("no number of bands up to 200 meets both limits")


def band_signatures(sets: Sets, bands: int, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    texts = np.flatnonzero(sets.sizes)
    starts = sets.bounds[:-1][texts]
    values = []
    for band in range(bands):
        joint = np.full(len(texts), np.uint64(band + 1))
        for row in range(rows if len(texts) else 0):
            salt = mix(np.array([band * rows + row + 1], dtype=np.uint64))[0]
            joint = mix(joint + np.minimum.reduceat(mix(sets.features ^ salt), starts))
        values.append(joint)
    return np.concatenate(values), np.tile(2 * texts, bands), np.ones(2 * len(sets.sizes), dtype=np.int64)


def spaced_text(text: str) -> Column:
    """The text with spaces around each character that is a word of its own."""
    return F.when(F.octet_length(F.col(text)) == F.length(text), F.col(text)).otherwise(F.regexp_replace(F.col(text), F.lit(UNSPACED), F.lit(" $1 ")))


def paragraphs_of(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``paragraph`` (numbered from 0) and ``line`` for every paragraph that isn't blank.

    All of it is column expressions, so that a task has no Python process besides the one that compares.
    """
    lines = documents.select(F.col(key).alias("key"), spaced_text(text).alias("text")).select("key", F.posexplode(F.expr(PARAGRAPHS)).alias("paragraph", "line"))
    return lines.filter(F.trim("line") != "")


def repeated_paragraphs(documents: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75, width: int = 5) -> DataFrame:
    """All paragraphs that are similar to another: one row each.

    Columns: the document's ``key``, ``paragraph`` (its number, from 0), ``n_shingles``, the
    first paragraph of its group (``kept_in`` and ``kept_paragraph``, by key and number) and
    ``removed``, true for all but that one. Paragraphs are lines, or several that were cut at a
    fixed width; one of fewer than ``width`` words is a single n-gram. Blank lines and null texts
    have none. Repeated rows repeat their paragraphs.
    """
    lines = paragraphs_of(documents, key, text).select(F.struct("key", "paragraph").alias("place"), F.col("line").alias("_line"))
    bands, rows = tune_bands(percent / 100)
    found = similar_documents(lines, "place", "_line", width, percent, sign=partial(band_signatures, bands=bands, rows=rows))
    groups = found.groupBy("component_id").agg(F.count("*").alias("n")).filter("n > 1").select("component_id")
    return found.join(groups, "component_id").select(
        F.col("place.key").alias(key), "place.paragraph", "n_shingles", F.col("component_id.key").alias("kept_in"),
        F.col("component_id.paragraph").alias("kept_paragraph"), (F.col("place") != F.col("component_id")).alias("removed"),
    )
