"""Find benchmark passages in training documents with suffix arrays over words.

The benchmark's words are hashed in tasks and stored in blocks of bounded size, which Spark
copies to each executor as files. Each slice of documents becomes one array of word codes with
the order of its suffixes, sorted once. Every suffix of every benchmark item is looked up in it
by bisection, block after block. Matches of consecutive suffixes on one diagonal are one longer
verbatim match, whose item and place are returned. Documents are never shuffled, and neither
table passes through the memory of the driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.mapping import add_text_columns
from fleetpulse.llm.suffixes import prefix_range, suffix_order
from fleetpulse.llm.textbytes import ALPHANUMERIC, Texts, owners, slices, spans, words
from fleetpulse.session import ensure_checkpoint_dir
from fleetpulse.sources.publish import list_children

CODE_BITS = 40
BLOCK_BYTES = 4 << 20
BLOCK = "items array<string>, counts array<bigint>, hashes binary"
MATCH = "struct<item:string,item_word:bigint,word:bigint,words:bigint>"


def _share_blocks(benchmark: DataFrame, item: str, text: str, block_bytes: int) -> list[str]:
    """Store the hashed words of all items, one block to a file; the names of the files on the executors."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, limit=block_bytes):
            found = words(part, ALPHANUMERIC)
            row = {"items": part.rows.column("item").to_pylist(), "counts": found.counts.tolist(), "hashes": found.hashes.tobytes()}
            yield pa.RecordBatch.from_pylist(
                [row], pa.schema([("items", pa.list_(pa.string())), ("counts", pa.list_(pa.int64())), ("hashes", pa.binary())])
            )

    spark = benchmark.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/benchmark-{uuid.uuid4().hex}"
    rows = benchmark.select(F.coalesce(F.col(item).cast("string"), F.lit("")).alias("item"), F.col(text).alias("text"))
    # a benchmark in many small files would give as many small blocks
    together = rows.filter("text is not null").hint("rebalance")
    together.mapInArrow(hashed, BLOCK).write.option("maxRecordsPerFile", 1).parquet(folder)
    names = sorted(name for name in list_children(spark, folder) if name.endswith(".parquet"))
    for name in names:
        spark.sparkContext.addFile(f"{folder}/{name}")
    return names


@dataclass
class Windows:
    """The suffixes of some benchmark items, cut to ``width`` words; ``lengths`` is less for short items."""

    items: np.ndarray
    hashes: np.ndarray
    lengths: np.ndarray
    item: np.ndarray
    word: np.ndarray


@lru_cache(maxsize=2)
def _windows(name: str, width: int) -> Windows:
    stored = pq.read_table(SparkFiles.get(name)).to_pylist()
    items, counts, data = (stored[0]["items"], stored[0]["counts"], stored[0]["hashes"]) if stored else ([], [], b"")
    counts = np.array(counts, dtype=np.int64)
    sizes = np.minimum(counts, width)
    made = np.where(sizes > 0, counts - sizes + 1, 0)
    owner = np.repeat(np.arange(len(counts)), made)
    place = spans(np.zeros(len(counts), np.int64), made)
    padded = np.concatenate((np.frombuffer(data, np.uint64), np.zeros(width, np.uint64)))
    start = (np.cumsum(counts) - counts)[owner] + place
    return Windows(np.array(items, dtype=object), padded[start[:, None] + np.arange(width)], sizes[owner], owner, place)


def _search(shared: tuple[list[str], int], texts: Texts) -> list[pa.Array]:
    names, width = shared
    found = words(texts, ALPHANUMERIC)
    # a code of 0 between texts keeps matches within them
    first = found.bounds + np.arange(len(texts) + 1)
    hashes = np.zeros(len(found.hashes) + len(texts), dtype=np.uint64)
    hashes[np.arange(len(found.hashes)) + owners(found.bounds)] = found.hashes
    order, _ = suffix_order(hashes >> np.uint64(64 - CODE_BITS), CODE_BITS, width)
    parts = [_matches(_windows(name, width), hashes, order, first) for name in names]
    text = np.concatenate([np.zeros(0, np.int64), *(part[0] for part in parts)])
    matches = pa.concat_arrays([_match_array([], *[np.zeros(0, np.int64)] * 3), *(part[1] for part in parts)])
    by_text = np.argsort(text, kind="stable")
    offsets = np.searchsorted(text[by_text], np.arange(len(texts) + 1))
    return [pa.array(found.counts), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), matches.take(pa.array(by_text)))]


def _match_array(items: np.ndarray | list[str], item_word: np.ndarray, word: np.ndarray, length: np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(items, pa.string()), pa.array(item_word), pa.array(word), pa.array(length)], names=["item", "item_word", "word", "words"]
    )


def _matches(block: Windows, hashes: np.ndarray, order: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, pa.StructArray]:
    """All matches of a block in one slice of documents, with the text of each."""
    cut, width = np.uint64(64 - CODE_BITS), block.hashes.shape[1]
    low, high = prefix_range(hashes >> cut, order, block.hashes >> cut, block.lengths)
    window = np.repeat(np.arange(len(low)), high - low)
    at = order[spans(low, high - low)]
    padded = np.concatenate((hashes, np.zeros(width, np.uint64)))
    steps = np.arange(width)
    equal = (padded[at[:, None] + steps] == block.hashes[window]) | (steps >= block.lengths[window][:, None])
    window, at = window[equal.all(axis=1)], at[equal.all(axis=1)]

    text = np.searchsorted(first, at, side="right") - 1
    word, item, item_word = at - first[text], block.item[window], block.word[window]
    run = np.lexsort((word, word - item_word, item, text))
    text, word, item, item_word, length = (x[run] for x in (text, word, item, item_word, block.lengths[window]))
    new = np.ones(len(run), dtype=bool)
    new[1:] = (text[1:] != text[:-1]) | (item[1:] != item[:-1]) | (word[1:] != word[:-1] + 1) | (item_word[1:] != item_word[:-1] + 1)
    last = np.append(np.flatnonzero(new)[1:], len(run))[: new.sum()] - 1
    return text[new], _match_array(block.items[item[new]], item_word[new], word[new], word[last] + length[last] - word[new])


def benchmark_matches(
    documents: DataFrame, benchmark: DataFrame, keep: list[Column | str], text: str = "text", item: str = "item_id",
    width: int = 10, block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """The columns ``keep`` with ``n_words`` and ``matches`` for every document.

    A match is a verbatim run of at least ``width`` words of an item (of all its words, if it
    has fewer), as long as it goes on: ``item``, ``item_word`` and ``word`` (where it starts in
    the item and in the document, from 0) and ``words``. Words are runs of letters, digits and
    characters beyond ASCII, without regard to the case of ASCII letters. Null and empty texts
    have no words and no matches; repeated documents are searched separately; an item without
    an id goes by the empty name. Matches are sorted by item and place.
    """
    names = _share_blocks(benchmark, item, text, block_bytes)
    source = documents.select(*keep, F.col(text).alias("_search"))
    found = add_text_columns(
        source, "_search", [F.col(f"`{c}`") for c in source.columns[:-1]], f"n_words bigint, matches array<{MATCH}>", _search, (names, width)
    )
    return found.withColumn("matches", F.array_sort("matches"))


def words_hit(matches: Column) -> Column:
    """The number of document words inside any match; words in several matches count once."""
    by_place = F.array_sort(F.transform(matches, lambda m: F.struct(m["word"].alias("first"), (m["word"] + m["words"]).alias("last"))))
    start = F.struct(F.lit(0).cast("bigint").alias("upto"), F.lit(0).cast("bigint").alias("hit"))

    def add(state: Column, m: Column) -> Column:
        new = F.greatest(m["last"] - F.greatest(m["first"], state["upto"]), F.lit(0))
        return F.struct(F.greatest(state["upto"], m["last"]).alias("upto"), (state["hit"] + new).alias("hit"))

    return F.aggregate(by_place, start, add, lambda state: state["hit"])


def matched_items(matches: Column) -> Column:
    """The distinct items of the matches, sorted as strings."""
    return F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["item"])))


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", width: int = 10) -> DataFrame:
    """The documents, with all their columns, that share no ``width`` words with the benchmark."""
    whole = benchmark_matches(documents, benchmark, [F.struct("*").alias("_row")], text, item, width)
    return whole.filter(F.size("matches") == 0).select("_row.*")
