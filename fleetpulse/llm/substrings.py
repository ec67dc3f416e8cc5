"""Remove every long byte string that occurs more than once in a corpus, with suffix arrays.

All windows of ``length`` bytes that are equal must meet in one shard. The smallest hash among
a window's k-grams depends on its content alone and stays the same over runs of neighbouring
windows, so it names the shard of such a run (its *anchor*). Runs whose anchor occurs once
can't repeat and are dropped by a count. The text under the others goes to their shards, where
the suffixes are put in order (Larsson and Sadakane) to ``length`` bytes. Kasai's common prefixes then
tell which neighbours in that order start with equal windows.

An anchor in very many places is spread over several shards. These are merged afterwards: each
kind of window that a shard holds is looked up by bisection among those of the other shards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetpulse.llm.mapping import add_text_columns
from fleetpulse.llm.suffixes import common_prefixes, suffix_order
from fleetpulse.llm.textbytes import Hasher, Texts, slices, spans

GRAM = 32
SHARD_BYTES = 1_500_000
PLACES_PER_SHARD = 2_000
ROW = ["_a", "_b"]


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The minimum of each ``reach`` consecutive values, from running minima of blocks."""
    n = len(values) - reach + 1
    blocks = np.full(-(-len(values) // reach) * reach, np.iinfo(np.uint64).max, dtype=np.uint64)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, reach)
    ahead = np.minimum.accumulate(blocks, axis=1).reshape(-1)
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n], ahead[reach - 1 : reach - 1 + n])


def _anchored(length: int, texts: Texts) -> list[pa.Array]:
    """Runs of windows with one anchor: anchor, first and last window, and 2 if one may hold repeats."""
    kind = pa.struct([("anchor", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("places", pa.int32())])
    windows = np.maximum(texts.ends - texts.starts - length + 1, 0)
    if not windows.any():
        return [pa.array([[]] * len(texts), pa.list_(kind))]
    grams = len(texts.data) - GRAM + 1
    at = np.arange(grams)
    hashes = Hasher(texts.data).of(at, at + GRAM)
    bits = np.uint64(int(grams).bit_length())
    low = (np.uint64(1) << bits) - np.uint64(1)
    least = smallest_in_reach((hashes & ~low) | at.astype(np.uint64), length - GRAM + 1) & low
    window = spans(texts.starts, windows)
    leftmost = least[window].astype(np.int64)
    anchor, text = hashes[leftmost], np.repeat(np.arange(len(texts)), windows)
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(window)) - 1
    origin = texts.starts[text[first]]
    runs = pa.StructArray.from_arrays(
        [pa.array(anchor[first].view(np.int64)), pa.array((window[first] - origin).astype(np.int32)),
         pa.array((window[last] - origin).astype(np.int32)), pa.array(np.where(leftmost[first] != leftmost[last], 2, 1).astype(np.int32))],
        fields=list(kind),
    )
    return [pa.ListArray.from_arrays(pa.array(np.searchsorted(text[first], np.arange(len(texts) + 1)), pa.int32()), runs)]


def _contexts(length: int, texts: Texts) -> list[pa.Array]:
    """The bytes under each wanted run of windows."""
    wanted = texts.rows.column("_runs")
    runs, counts = wanted.flatten(), np.diff(wanted.offsets.to_numpy())
    first, last = (runs.field(n).to_numpy().astype(np.int64) for n in ("first", "last"))
    start = np.repeat(texts.starts, counts) + first
    size = last - first + length
    data = texts.data[spans(start, size)]
    ends = np.concatenate(([0], np.cumsum(size))).astype(np.int32)
    parts = pa.Array.from_buffers(pa.binary(), len(size), [None, pa.py_buffer(ends), pa.py_buffer(data)])
    fields = [*(runs.field(n) for n in ("anchor", "shard", "shards", "first")), parts]
    names = ["anchor", "shard", "shards", "first", "bytes"]
    return [pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()), pa.StructArray.from_arrays(fields, names=names))]


FOUND = "_a bigint, _b int, start bigint, end bigint, half1 bigint, half2 bigint, alone boolean"


def _repeats_in_shards(length: int, rows: pa.Table) -> pa.RecordBatch:
    """Spans of repeated windows; for spread anchors also one row for each kind of window.

    Equal parts enter the suffix array once and count as often as they came.
    """
    shard, shards = rows["shard"].to_numpy(), rows["shards"].to_numpy()
    number: dict[tuple, int] = {}
    part = np.fromiter((number.setdefault(x, len(number)) for x in zip(shard.tolist(), rows["bytes"].to_pylist(), strict=True)), np.int64, len(rows))
    copies = np.bincount(part)
    sample = np.empty(len(copies), dtype=np.int64)
    sample[part[::-1]] = np.arange(len(part))[::-1]
    texts = [x for _, x in number]
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    starts = np.cumsum(sizes) - sizes
    padded = np.concatenate((data, np.zeros(4, np.uint8))).astype(np.uint64)
    codes = np.zeros(len(data), dtype=np.uint64)
    for step in range(5):
        codes = codes << np.uint64(8) | padded[step : step + len(data)]
    order, _ = suffix_order(codes, 40, length, start_depth=5)
    window = np.empty(len(data), dtype=np.int64)  # equal windows have equal numbers
    window[order] = np.cumsum(common_prefixes(data, order, starts, sizes, length) < length)

    windows = sizes - length + 1
    at, owner = spans(starts, windows), np.repeat(np.arange(len(sizes)), windows)
    # equal windows have one anchor, but two of its shards may be sorted together
    key = _numbered(window[at], shard[sample][owner]) if shard.any() else window[at]
    kind, counts = _kinds(key, copies[owner])
    repeated = counts[kind] > 1
    offset = at - starts[owner]
    hit = np.flatnonzero(repeated)
    new = np.ones(len(hit), dtype=bool)
    new[1:] = (hit[1:] != hit[:-1] + 1) | (owner[hit[1:]] != owner[hit[:-1]])
    head = hit[new]
    tail = hit[np.append(np.flatnonzero(new)[1:], len(hit))[: len(head)] - 1]
    by_part = np.argsort(part, kind="stable")
    first_row = np.cumsum(copies) - copies
    row = by_part[spans(first_row[owner[head]], copies[owner[head]])]  # every copy has the spans of its part
    head, tail = (np.repeat(offset[x], copies[owner[head]]) for x in (head, tail))

    spread = np.flatnonzero((shards[sample] > 1)[owner])
    one = np.full(len(counts), -1)
    one[kind[spread]] = spread
    one = one[one >= 0]
    hasher = Hasher(data) if len(one) else None
    halves = [hasher.of(at[one] + a, at[one] + b).view(np.int64) for a, b in ((0, length // 2), (length // 2, length))] if hasher else [one, one]
    none = np.arange(len(row) + len(one)) < len(row)
    row = np.concatenate((row, sample[owner[one]]))
    place = rows["first"].to_numpy().astype(np.int64)[row]
    blank = np.zeros(len(head), np.int64)
    return pa.RecordBatch.from_arrays([
        rows["_a"].combine_chunks().take(pa.array(row)), rows["_b"].combine_chunks().take(pa.array(row)),
        pa.array(place + np.concatenate((head, offset[one]))), pa.array(place + np.concatenate((tail, offset[one])) + length),
        *(pa.array(np.concatenate((blank, h)), mask=none) for h in halves),
        pa.array(np.concatenate((blank > 0, ~repeated[one])), mask=none),
    ], names=["_a", "_b", "start", "end", "half1", "half2", "alone"])


def _numbered(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Consecutive numbers for the distinct pairs of two keys."""
    order = np.lexsort((second, first))
    new = np.ones(len(order), dtype=np.int64)
    new[1:] = (first[order][1:] != first[order][:-1]) | (second[order][1:] != second[order][:-1])
    out = np.empty(len(order), dtype=np.int64)
    out[order] = np.cumsum(new) - 1
    return out


def _kinds(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each small key among the distinct ones, and the weight of each of those."""
    total = np.bincount(keys, weights)
    there = total > 0
    return (np.cumsum(there) - 1)[keys], total[there].astype(np.int64)


def _sort_shards(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            anchor, shard = batch.column("anchor").to_numpy(), batch.column("shard").to_numpy()
            cuts = np.flatnonzero((anchor[1:] != anchor[:-1]) | (shard[1:] != shard[:-1])) + 1
            if held and batch.num_rows:
                last = held[-1].slice(held[-1].num_rows - 1)
                if (last["anchor"][0].as_py(), last["shard"][0].as_py()) != (anchor[0], shard[0]):
                    cuts = np.concatenate(([0], cuts))
            done = 0
            for cut in cuts.tolist():
                filled = batch.column("bytes").slice(done, cut - done)
                if size + filled.nbytes >= SHARD_BYTES or cut == cuts[-1] and size + batch.nbytes >= SHARD_BYTES:
                    held.append(batch.slice(done, cut - done))
                    if sum(h.num_rows for h in held):
                        yield _repeats_in_shards(length, pa.Table.from_batches(held))
                    held, size, done = [], 0, cut
            held.append(batch.slice(done))
            size += held[-1].nbytes
        if sum(h.num_rows for h in held):
            yield _repeats_in_shards(length, pa.Table.from_batches(held))

    return run


def _merge_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows that are alone in their shard but occur in another, found by bisection.

    Rows come in the order of ``half1``. Those without are spans that need no merging.
    """
    held = None
    for batch in batches:
        rows = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
        if not rows.num_rows:
            continue
        first = rows["half1"].fill_null(0).to_numpy()
        other = np.flatnonzero(first != first[-1])  # the last value may go on in the next batch
        ready = int(other[-1]) + 1 if len(other) else 0
        yield from _merged(rows.slice(0, ready))
        held = rows.slice(ready)
    if held is not None:
        yield from _merged(held)


def _merged(rows: pa.Table) -> list[pa.RecordBatch]:
    if not rows.num_rows:
        return []
    first, second = (rows[name].fill_null(0).to_numpy() for name in ("half1", "half2"))
    both = first * np.int64(-7046029254386353131) ^ second
    places = np.sort(both)
    count = np.searchsorted(places, both, side="right") - np.searchsorted(places, both, side="left")
    alone = rows["alone"].fill_null(False).to_numpy()
    found = rows.filter(pa.array(rows["half1"].is_null().to_numpy() | (count > 1) & alone))
    return found.select(["_a", "_b", "start", "end"]).to_batches()


PART = "struct<anchor:bigint,shard:int,shards:int,first:int,bytes:binary>"


def _cut_out(text: str, length: int):
    """The bytes under the wanted runs of each row's text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with_text = (
            pa.RecordBatch.from_arrays([b["_a"], b["_b"], b["_runs"], b["_row"].flatten()[b["_row"].type.get_field_index(text)]], names=[*ROW, "_runs", "_text"])
            for b in batches
        )
        for texts in slices(with_text, "_text"):
            yield pa.RecordBatch.from_arrays([texts.rows["_a"], texts.rows["_b"], *_contexts(length, texts)], names=[*ROW, "_parts"])

    return run


def _with_covered(documents: DataFrame, text: str, length: int, places_per_shard: int) -> DataFrame:
    """``_row``, the whole input row, and ``spans``: see ``repeated_spans``.

    Texts are dealt out by row once; both joins below use the same exchange, so they must read the
    same columns of ``own``.
    """
    own = documents.select(F.struct("*").alias("_row")).withColumns({"_a": F.xxhash64("_row"), "_b": F.hash("_row")})
    run = "struct<anchor:bigint,first:int,last:int,places:int>"
    runs = add_text_columns(own.withColumn("_text", F.col("_row").getField(text)), "_text", ROW, f"_runs array<{run}>", _anchored, length).select(*ROW, F.inline("_runs"))
    shared = runs.groupBy("anchor").agg(F.sum("places").alias("places")).filter("places > 1")
    shards = F.ceil(F.col("places") / places_per_shard).cast("int")
    wanted = (
        runs.drop("places").join(shared.select("anchor", shards.alias("shards")), "anchor")
        .withColumn("shard", F.pmod(F.col("_b"), F.col("shards")))
        .groupBy(*ROW).agg(F.collect_set(F.struct("anchor", "shard", "shards", "first", "last")).alias("_runs"))  # once for repeated rows
    )
    contexts = own.join(wanted, ROW).mapInArrow(_cut_out(text, length), f"_a bigint, _b int, _parts array<{PART}>").select(*ROW, F.inline("_parts"))
    found = contexts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard").mapInArrow(_sort_shards(length), FOUND)
    met = found.repartition(F.coalesce("half1", F.xxhash64(*ROW))).sortWithinPartitions("half1")
    covered = met.mapInArrow(_merge_shards, "_a bigint, _b int, start bigint, end bigint")
    covered = covered.groupBy(*ROW).agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return own.join(covered, ROW, "left").select("_row", "spans")


def repeated_spans(documents: DataFrame, text: str = "text", length: int = 200, places_per_shard: int = PLACES_PER_SHARD) -> DataFrame:
    """All columns of the documents with ``spans``: the byte ranges that repeats cover.

    A byte is covered if it lies in a string of ``length`` bytes that also starts anywhere
    else, in the same document or another; overlaps count. ``spans`` may overlap and is null
    for a document without repeats. Null and short texts have none. A repeated row is a copy
    like any other, so both lose their text if it is long enough.
    """
    return _with_covered(documents, text, length, places_per_shard).select("_row.*", "spans")


def _kept(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """For each byte whether it stays (line breaks between texts do), and the starts of removed runs."""
    covered = texts.rows.column("_spans")
    counts = np.diff(covered.offsets.to_numpy())
    flat = covered.flatten()
    origin = np.repeat(texts.starts, counts)
    edge = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.add.at(edge, origin + flat.field("start").to_numpy(), 1)
    np.add.at(edge, origin + flat.field("end").to_numpy(), -1)
    gone = np.cumsum(edge[:-1]) > 0
    return ~gone, np.flatnonzero(gone & ~np.concatenate(([False], gone[:-1])))


def _measure(_: None, texts: Texts) -> list[pa.Array]:
    keep, heads = _kept(texts)
    sizes = texts.ends - texts.starts
    upto = np.concatenate(([0], np.cumsum(keep)))
    left = upto[texts.ends] - upto[texts.starts]
    data = texts.data[keep].tobytes()
    sums = [hashlib.sha256(data[a : a + n]).hexdigest() for a, n in zip(upto[texts.starts].tolist(), left.tolist(), strict=True)]
    number = np.diff(np.searchsorted(heads, np.append(texts.starts, len(texts.data))))
    return [pa.array(sizes), pa.array(sizes - left), pa.array(number), pa.array(sums)]


def _cut(_: None, texts: Texts) -> list[pa.Array]:
    keep, _heads = _kept(texts)
    upto = np.concatenate(([0], np.cumsum(keep)))
    data = texts.data[keep].tobytes()
    bounds = zip(upto[texts.starts].tolist(), upto[texts.ends].tolist(), strict=True)
    return [pa.array([data[a:b].decode("utf-8", "ignore") for a, b in bounds], pa.string())]


def _with_spans(found: DataFrame) -> dict[str, Column]:
    return {"_spans": F.coalesce("spans", F.array().cast("array<struct<start:bigint,end:bigint>>"))}


def removal_report(found: DataFrame, keep: list[Column | str], text: str = "text") -> DataFrame:
    """For documents with ``spans``: ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs)
    and ``kept_sha256`` of the remaining bytes."""
    added = "n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string"
    return add_text_columns(found.withColumns(_with_spans(found)), text, keep, added, _measure, beside={"_spans": "_spans"})


def remove_repeats(documents: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """The documents without their repeated strings; those left without text go.

    Columns are as before. Where a removed string begins or ends within a character, the rest
    of that character goes too. Texts that were empty or null before stay as they are.
    """
    found = _with_covered(documents, text, length, PLACES_PER_SHARD).withColumn("_text", F.col("_row").getField(text))
    touched = found.withColumns(_with_spans(found))
    cut = add_text_columns(touched, "_text", ["_row", F.col("spans").isNotNull().alias("_touched")], "_left string", _cut, beside={"_spans": "_spans"})
    kept = cut.filter(~F.col("_touched") | (F.trim("_left") != ""))
    left = F.when(F.col("_touched"), F.col("_left")).otherwise(F.col("_row").getField(text))
    return kept.select(*(left.alias(c) if c == text else F.col("_row").getField(c).alias(c) for c in documents.columns))
