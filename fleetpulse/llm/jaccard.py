"""Exact Jaccard similarity join of documents by PartEnum signatures.

Documents are sets of word n-grams. Sets of similar size fall into one band or two neighbouring
ones. Within a band the n-grams are dealt to a fixed number of partitions by their hash. Two
sets that are similar enough differ in so few n-grams that at least one partition holds the
same, non-empty part of both: that part's hash is their common signature. The rare sets that
lie in too few partitions to be sure of it share one more signature.

The same count says how many signatures two similar sets share at least. Pairs that share fewer
are no candidates, which keeps sets apart that only have a passage in common. Signatures of many
sets are not expanded into pairs; they link their holders to one of them, and only where a set
holds enough of them to have a partner by these alone. Groups of candidates are solved exactly: from each set a
search visits all similar ones not yet reached, found through their rarest n-grams. Equal sets
are one node throughout, so copies cost nothing however many there are.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.mapping import add_text_columns
from fleetpulse.llm.textbytes import VISIBLE, Texts, mix, ordered, owners, shingles, slices, spans, words
from fleetpulse.operators.components import connected_components
from fleetpulse.session import ensure_checkpoint_dir

FEATURE_BITS = 48
SETS_PER_TASK = 1_500
RARE = 8  # signatures of up to so many sets are counted pair by pair


class Sets:
    """The distinct n-grams of each text in a slice, as sorted 48-bit hashes."""

    def __init__(self, texts: Texts, width: int):
        hashes, bounds = shingles(words(texts, VISIBLE), width)
        keys = owners(bounds).astype(np.uint64) << np.uint64(FEATURE_BITS) | hashes >> np.uint64(64 - FEATURE_BITS)
        keys.sort()
        keys = keys[np.concatenate(([True], keys[1:] != keys[:-1]))] if len(keys) else keys
        self.owner = (keys >> np.uint64(FEATURE_BITS)).astype(np.int64)
        self.features = keys & np.uint64((1 << FEATURE_BITS) - 1)
        self.sizes = np.bincount(self.owner, minlength=len(texts))
        self.bounds = np.concatenate(([0], np.cumsum(self.sizes)))
        total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(self.features + np.uint64(1)))))
        self.node = mix(total[self.bounds[1:]] - total[self.bounds[:-1]] + self.sizes.astype(np.uint64)).view(np.int64) & ~1


Signer = Callable[[Sets], tuple[np.ndarray, np.ndarray, np.ndarray]]


def size_bands(percent: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last size of each band; a partner's size is in the same band or the next to it."""
    first, last = [1], []
    while first[-1] < 1 << 40:
        last.append(first[-1] * 100 // percent)
        first.append(last[-1] + 1)
    return np.array(first[:-1]), np.array(last)


def signatures(sets: Sets, percent: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signatures, what each belongs to, and how many of its signatures a similar set shares.

    Text i has its signatures for its own band under 2i and those for the next band under
    2i + 1.
    """
    _, last = size_bands(percent)
    texts = np.flatnonzero(sets.sizes)
    sizes = sets.sizes[texts]
    own = np.searchsorted(last, sizes)
    values, found = [], []
    least = np.ones(2 * len(sets.sizes), dtype=np.int64)
    mixed = mix(sets.features + np.uint64(7))
    number = np.zeros(len(sets.sizes), dtype=np.int64)
    number[texts] = np.arange(len(texts))
    owner = number[sets.owner]
    for side, band in enumerate((own, own + 1)):
        most = last[band]
        # of two sets of a and b elements, (a + b)(100 - p) / (100 + p) differ at most
        partner = np.minimum(most, sizes * 100 // percent)
        differ = (sizes + partner) * (100 - percent) // (100 + percent)
        widest = 2 * most * (100 - percent) // (100 + percent)
        parts = np.where(widest == 0, 1, np.ceil(1.5 * widest).astype(np.int64) + 3)
        offset = np.cumsum(parts) - parts
        cell = offset[owner] + (sets.features % parts[owner].astype(np.uint64)).astype(np.int64)
        content = np.zeros(int(parts.sum()), dtype=np.uint64)
        np.add.at(content, cell, mixed)
        full = np.bincount(cell, minlength=len(content)) > 0
        text = np.repeat(np.arange(len(texts)), parts)
        place = np.arange(len(content)) - offset[text]
        name = mix(band.astype(np.uint64) + np.uint64(1))
        certain = (np.add.reduceat(full.astype(np.int64), offset) if len(offset) else offset) - differ
        sure = certain > 0
        least[2 * texts + side] = np.maximum(certain, 1)
        values += [mix(content[full] + name[text[full]] * (place[full].astype(np.uint64) * np.uint64(2) + np.uint64(1))), name[~sure]]
        found += [2 * texts[text[full]] + side, 2 * texts[~sure] + side]
    return np.concatenate(values), np.concatenate(found), least


def _deal(width: int, sign: Signer, least_size: int, buckets: int):
    """For each slice of texts and bucket of signatures one row: nodes, signatures of each, and those."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in slices(batches, "_text"):
            sets = Sets(texts, width)
            _, once = np.unique(sets.node, return_index=True)
            once = once[sets.sizes[once] >= least_size]
            value, text, least = sign(sets)
            keep = np.isin(text >> 1, once)
            value, text = value[keep], text[keep]
            bucket = (value >> np.uint64(32)) % np.uint64(buckets)
            order = ordered(bucket, text, int(buckets).bit_length(), int(len(least)).bit_length())
            bucket, text = bucket[order], text[order]
            low = value[order].astype(np.uint32)
            cuts = np.searchsorted(bucket, np.arange(buckets + 1, dtype=np.uint64))
            rows = []
            for b in np.flatnonzero(np.diff(cuts)).tolist():
                own = text[cuts[b] : cuts[b + 1]]
                heads = np.flatnonzero(np.concatenate(([True], own[1:] != own[:-1])))
                counts = np.diff(np.append(heads, len(own))).astype(np.uint32)
                rows.append((b, (sets.node[own[heads] >> 1] ^ (own[heads] & 1)).tobytes(), least[own[heads]].astype(np.uint32).tobytes(), counts.tobytes(), low[cuts[b] : cuts[b + 1]].tobytes()))
            if rows:
                bucket, *others = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(bucket, pa.int32()), *(pa.array(x, pa.binary()) for x in others)], names=["bucket", "nodes", "least", "counts", "signatures"]
                )

    return run


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What nodes share, bucket by bucket: see ``_meet_in_bucket``."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for bucket, own in groupby(rows, key=itemgetter(0)):
        yield from _meet_in_bucket(bucket, own)


def _meet_in_bucket(bucket: int, rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Pairs of sides with the number of rare signatures they share, and the holders of frequent ones.

    A side is a node whose last bit tells for which of its bands it signed. A pair has its second
    side in ``other``; in a holder's row that is null, and ``number`` counts all holders.
    """
    nodes, leasts, values = [], [], []
    for _, node, least, counts, value in rows:
        counts = np.frombuffer(counts, np.uint32)
        values.append(np.frombuffer(value, np.uint32))
        nodes.append(np.repeat(np.frombuffer(node, np.int64), counts))
        leasts.append(np.repeat(np.frombuffer(least, np.uint32), counts))
    node, least = np.concatenate(nodes), np.concatenate(leasts)
    key = np.uint64(bucket << 32) | np.concatenate(values)
    del nodes, leasts, values
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    order = order[np.append(same, False) | np.concatenate(([False], same))]
    order = order[np.lexsort((node[order], key[order]))]  # few are left
    key, node, least = key[order], node[order], least[order].astype(np.int64)
    new = np.ones(len(key), dtype=bool)
    new[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    key, node, least = key[new], node[new], least[new]
    holders = np.diff(np.append(np.flatnonzero(np.concatenate(([True], key[1:] != key[:-1]))), len(key))) if len(key) else np.zeros(0, np.int64)
    holders = np.repeat(holders, holders)

    often = holders > RARE
    signature = key[often].astype(np.int64)
    yield from _met(node[often], None, signature, holders[often], least[often])
    key, node, least = key[~often], node[~often], least[~often]
    first, second = [], []
    for step in range(1, RARE):
        pair = np.flatnonzero(key[step:] == key[:-step])
        first.append(pair)
        second.append(pair + step)
    first, second = np.concatenate(first), np.concatenate(second)
    order = np.lexsort((node[second], node[first]))
    first, second = first[order], second[order]
    new = np.ones(len(first), dtype=bool)
    new[1:] = (node[first[1:]] != node[first[:-1]]) | (node[second[1:]] != node[second[:-1]])
    number = np.diff(np.append(np.flatnonzero(new), len(first)))
    first, second = first[new], second[new]
    yield from _met(node[first], node[second], None, number, np.maximum(least[first], least[second]))


def _met(side: np.ndarray, other: np.ndarray | None, signature: np.ndarray | None, number: np.ndarray, least: np.ndarray) -> list[pa.RecordBatch]:
    columns = [pa.nulls(len(side), pa.int64()) if x is None else pa.array(x.astype(np.int64)) for x in (side, other, signature, number, least)]
    return pa.table(columns, names=["side", "other", "signature", "number", "least"]).to_batches(max_chunksize=50_000)


def _candidates(met: DataFrame) -> DataFrame:
    """Edges ``(src, dst)`` that connect all nodes which share enough signatures to be similar.

    ``least`` is the number that a similar pair shares at least. Pairs with a rare signature in
    common are counted one by one; frequent signatures can only add as many as both sides hold.
    All other pairs must share that many frequent ones, hence also one that remains after each
    side has left out its ``least - 1`` most frequent. Its holders are linked to one of them.
    """
    holders = met.filter("other is null")
    held = holders.groupBy("side").agg(F.count("*").alias("held"), F.max("least").alias("needed"))
    pairs = met.filter("other is not null").groupBy("side", "other").agg(F.sum("number").alias("number"), F.max("least").alias("least"))
    pairs = pairs.join(held.select("side", "held"), "side", "left").join(held.select(F.col("side").alias("other"), F.col("held").alias("others")), "other", "left")
    near = pairs.filter("number + least(coalesce(held, 0), coalesce(others, 0)) >= least")

    most_frequent = Window.partitionBy("side").orderBy(F.desc("number"), F.desc("signature"))
    kept = (
        holders.join(held.filter("held >= needed").select("side"), "side", "left_semi")
        .withColumn("place", F.row_number().over(most_frequent)).filter("place >= least").select("signature", F.expr("side & ~1L").alias("dst"))
    )
    stars = kept.join(kept.groupBy("signature").agg(F.min("dst").alias("src")), "signature")
    return near.select(F.expr("side & ~1L").alias("src"), F.expr("other & ~1L").alias("dst")).unionByName(stars.select("src", "dst"))


def similar_links(features: np.ndarray, sizes: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect exactly the sets connected by similarity (a spanning forest).

    A set is compared with those not yet reached that share one of its rarest elements; of two
    similar sets, both have a common element among these.
    """
    number = np.unique(features, return_inverse=True)[1]
    frequency = np.bincount(number)
    rank = np.empty(len(frequency), dtype=np.int64)
    rank[np.argsort(frequency, kind="stable")] = np.arange(len(frequency))
    owner, code = np.repeat(np.arange(len(sizes)), sizes), rank[number]
    code = code[np.lexsort((code, owner))]
    starts = np.cumsum(sizes) - sizes
    reach = sizes - -(-sizes * percent // 100) + 1
    rare = code[spans(starts, reach)]
    holder = np.repeat(np.arange(len(sizes)), reach)
    order = np.argsort(rare, kind="stable")
    holder = holder[order]
    first = np.searchsorted(rare[order], np.arange(len(frequency) + 1))
    waiting, mark, links = np.ones(len(sizes), dtype=bool), np.zeros(len(frequency), dtype=bool), []
    alone = np.diff(first) < 2
    for root in range(len(sizes)):
        if not waiting[root]:
            continue
        waiting[root] = False
        frontier = [root]
        while frontier:
            one = frontier.pop()
            own = code[starts[one] : starts[one] + sizes[one]]
            head = own[: reach[one]]
            head = head[~alone[head]]
            if not len(head):
                continue
            near = holder[spans(first[head], first[head + 1] - first[head])]
            near = near[waiting[near]]
            if not len(near):
                continue
            near = np.unique(near)
            near = near[(100 * sizes[near] >= percent * sizes[one]) & (percent * sizes[near] <= 100 * sizes[one])]
            if not len(near):
                continue
            mark[own] = True
            common = np.add.reduceat(mark[code[spans(starts[near], sizes[near])]].astype(np.int64), np.cumsum(sizes[near]) - sizes[near])
            mark[own] = False
            hit = near[100 * common >= percent * (sizes[near] + sizes[one] - common)]
            waiting[hit] = False
            links += [(one, int(x)) for x in hit]
            frontier += hit.tolist()
    return links


def _without_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows of the same group and node as the row before: copies of a whole input row."""
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        group, node = (batch.column(name).to_numpy() for name in ("group", "node"))
        new = np.ones(len(group), dtype=bool)
        new[0] = (group[0], node[0]) != last
        new[1:] = (group[1:] != group[:-1]) | (node[1:] != node[:-1])
        last = group[-1], node[-1]
        yield batch.filter(pa.array(new))


def _solve(width: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def solved() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            parts = [Sets(t, width) for t in slices(table.combine_chunks().to_batches(), "_text")]
            features, sizes = (np.concatenate([getattr(p, n) for p in parts]) for n in ("features", "sizes"))
            node = table["node"].to_numpy()
            links = np.array(similar_links(features, sizes, percent), dtype=np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(node[links[:, 0]]), pa.array(node[links[:, 1]])], names=["src", "dst"])

        for batch in _without_repeats(batches):
            group = batch.column("group").to_numpy()
            cuts = np.flatnonzero(group[1:] != group[:-1]) + 1
            if held and batch.num_rows and held[-1].column("group")[-1].as_py() != group[0]:
                cuts = np.concatenate(([0], cuts))
            done = 0
            for cut in cuts.tolist():  # several small groups are solved together
                if sum(h.num_rows for h in held) + cut - done >= 500 or cut == cuts[-1] and sum(h.nbytes for h in held) > 4 << 20:
                    held.append(batch.slice(done, cut - done))
                    if sum(h.num_rows for h in held):
                        yield solved()
                    held, done = [], cut
            if done < batch.num_rows:
                held.append(batch.slice(done))
        if held:
            yield solved()

    return run


def similar_documents(
    documents: DataFrame, key: str = "doc_id", text: str = "text", width: int = 5, percent: int = 75, sets_per_task: int = SETS_PER_TASK,
    sign: Signer | None = None, least_size: int = 1,
) -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id`` for every document.

    Documents are linked if at least ``percent`` hundredths of their joint word n-grams are
    common to both; a component is named by its smallest key. Words are runs without ASCII white
    space, regardless of the case of ASCII letters. A text of fewer than ``width`` words is one
    n-gram; a null text or one without words has none and stays alone. Repeated rows are copies.
    Sets of fewer than ``least_size`` n-grams stay alone too. Another way to ``sign`` the sets may
    find fewer candidates; whatever it finds is compared exactly.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    source = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = source.select("_text").mapInArrow(
        _deal(width, sign or partial(signatures, percent=percent), least_size, buckets), "bucket int, nodes binary, least binary, counts binary, signatures binary"
    )
    met = dealt.repartition(buckets, "bucket").sortWithinPartitions("bucket").mapInArrow(
        _meet, "side bigint, other bigint, signature bigint, number bigint, least bigint"
    ).checkpoint()
    groups = connected_components(_candidates(met)).checkpoint()

    def describe(_: None, texts: Texts) -> list[pa.Array]:
        sets = Sets(texts, width)
        return [pa.array(sets.sizes), pa.array(sets.node, mask=sets.sizes < least_size)]

    # two hashes of a whole row, 96 bits together, find its text again
    row = [F.xxhash64("_key", "_text").alias("_row"), F.hash("_key", "_text").alias("_check")]
    described = add_text_columns(source, "_text", ["_key", *row], "n_shingles bigint, node bigint", describe).checkpoint()
    nodes = described.filter("node is not null").groupBy("node").agg(F.min("_key").alias("_least"), F.min(F.struct("_row", "_check")).alias("_one"))
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / sets_per_task).cast("int").alias("blocks"))
    # only one text of each set travels; the sets of a larger group meet in pairs of blocks
    chosen = groups.join(blocks, "component").join(nodes, "node").select("_one.*", "node", "component", "blocks")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    placed = source.select("_text", *row).join(chosen, ["_row", "_check"]).withColumn("_own", own).withColumn("_other", other)
    placed = placed.select("node", "_text", F.xxhash64("component", F.least("_own", "_other"), F.greatest("_own", "_other")).alias("group"))
    links = placed.repartition("group").sortWithinPartitions("group", "node").mapInArrow(_solve(width, percent), "src bigint, dst bigint")
    linked = connected_components(links)

    named = nodes.select("node", "_least").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = named.groupBy("component").agg(F.min("_least").alias("component_id"))
    names = named.join(least, "component").select("node", "component_id")
    return described.join(names, "node", "left").select(F.col("_key").alias(key), "n_shingles", F.coalesce("component_id", "_key").alias("component_id"))


def keep_one_of_each(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents, with all their columns, less all but one row of each group of similar ones.

    The row with the smallest key stays, one without a key only if no other has one. Of a repeated
    row one instance stays.
    """
    row = F.col("_row")
    # two hashes of a whole row tell apart rows that share a key, or have none
    marked = documents.select(F.struct("*").alias("_row")).withColumns({"_a": F.xxhash64("_row"), "_b": F.hash("_row")})
    place = F.struct(row.getField(key).isNull().alias("last"), row.getField(key).alias("key"), "_a", "_b")
    found = similar_documents(marked.select(place.alias("_place"), row.getField(text).alias("_text")), "_place", "_text")
    other = (F.col("_place") != F.col("component_id")).alias("other")
    extra = found.groupBy("_place._a", "_place._b", other).agg(F.count("*").alias("n")).filter("other or n > 1").checkpoint()
    once = marked.join(extra.filter("not other"), ["_a", "_b"], "left_semi").dropDuplicates(["_a", "_b"])
    return marked.join(extra, ["_a", "_b"], "left_anti").unionByName(once).select("_row.*")
