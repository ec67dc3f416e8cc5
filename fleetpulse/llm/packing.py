"""Pack token pieces into as few fixed-length sequences as possible.

Every partition packs its pieces by best-fit decreasing. Lower bounds from dual-feasible
functions tell how many sequences any packing needs. While all partitions together use more
than the bound for all pieces, those with gaps give up the pieces in their unfilled
sequences; these are dealt to fewer partitions and packed again. Nearly all sequences are
full after the first pass, so each later pass moves little.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetpulse.session import ensure_checkpoint_dir

PIECES_PER_TASK = 200_000


def least_sequences(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> int:
    """The largest lower bound of two families of dual-feasible functions.

    A dual-feasible function maps lengths so that whatever fits into one sequence still does;
    the mapped total over the capacity is then a lower bound. The first family rounds large
    pieces up to a whole sequence and drops small ones; the second rounds to multiples of 1/k.
    """
    lengths, counts = np.asarray(lengths, dtype=np.int64), np.asarray(counts, dtype=np.int64)
    if not counts.sum():
        return 0
    total = int((lengths * counts).sum())
    best = -(-total // capacity)
    for small in np.unique(np.minimum(lengths, capacity - lengths + 1)):
        if 0 < small <= capacity // 2:
            mapped = np.where(lengths > capacity - small, capacity, np.where(lengths < small, 0, lengths))
            best = max(best, -(-int((mapped * counts).sum()) // capacity))
    for k in range(1, 21):
        exact = lengths * (k + 1) % capacity == 0
        mapped = np.where(exact, lengths * k, lengths * (k + 1) // capacity * capacity)  # in units of 1 / k
        best = max(best, -(-int((mapped * counts).sum()) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and how far each sequence is filled.

    ``lengths`` must be in falling order. An integer with one bit for each free space that
    some sequence has finds the fullest sequence with room.
    """
    rooms: list[list[int]] = [[] for _ in range(capacity + 1)]
    spaces, free = 0, []
    sequence, offset = [], []
    for length in lengths.tolist():
        fitting = spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = rooms[space].pop()
            if not rooms[space]:
                spaces ^= 1 << space
        else:
            space, chosen = capacity, len(free)
            free.append(capacity)
        sequence.append(chosen)
        offset.append(capacity - space)
        free[chosen] = left = space - length
        if left:
            rooms[left].append(chosen)
            spaces |= 1 << left
    return np.array(sequence, np.int64), np.array(offset, np.int64), capacity - np.array(free, np.int64)


def _pack(pieces: DataFrame, tasks: int, capacity: int, turn: int) -> DataFrame:
    """Pack each partition on its own; ``_filled`` is how far a piece's sequence is filled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = list(batches)
        if not tables:
            return
        rows = pa.Table.from_batches(tables)
        lengths = rows["length"].to_numpy()
        order = np.lexsort((rows["_key"].to_numpy(), -lengths))
        sequence, offset, filled = best_fit_decreasing(lengths[order], capacity)
        names, counts = np.unique(lengths, return_counts=True)
        certified = len(filled) == least_sequences(names, counts, capacity)
        first = (turn << 56) | (TaskContext.get().partitionId() << 28)
        out = pa.table([
            rows["_key"].take(pa.array(order)), rows["length"].take(pa.array(order)), pa.array(first + sequence),
            pa.array(offset), pa.array(filled[sequence]), pa.array(np.full(len(order), certified)),
        ], names=["_key", "length", "sequence_id", "offset", "_filled", "certified"])
        yield from out.to_batches(max_chunksize=50_000)

    dealt = pieces.select("_key", "length").repartition(tasks, "_key")
    return dealt.mapInArrow(run, "_key bigint, length bigint, sequence_id bigint, offset bigint, _filled bigint, certified boolean")


def pack_pieces(pieces: DataFrame, capacity: int = 4096, pieces_per_task: int = PIECES_PER_TASK) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` from 1 to ``capacity``.

    Each piece gets a place of its own, repeated rows too; places in a sequence follow each
    other without gaps from 0. ``certified`` tells that the partition which packed the piece
    used no more sequences than its lower bound. An empty table gives an empty one.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.withColumn("_key", F.monotonically_increasing_id()).checkpoint()  # fixes the keys
    by_length = pieces.groupBy("length").agg(F.count("*").alias("n")).toPandas()  # at most ``capacity`` rows
    bound = least_sequences(by_length["length"], by_length["n"], capacity)
    tasks = max(1, math.ceil(int(by_length["n"].sum()) / pieces_per_task))
    placed, settled, turn = _pack(pieces, tasks, capacity, 0).checkpoint(), None, 0
    while True:
        used = placed.agg(F.count_distinct("sequence_id")).first()[0] + (settled.agg(F.count_distinct("sequence_id")).first()[0] if settled else 0)
        open_pieces = placed.filter(F.col("_filled") < capacity)
        moving = open_pieces.agg(F.count("*").alias("n"), F.count_distinct("sequence_id").alias("sequences")).first()
        if used <= bound or tasks == 1 or not moving["n"]:
            break
        fewer = max(tasks // 2, math.ceil(moving["n"] / pieces_per_task))
        if fewer >= tasks:
            break  # the open pieces would not fit into fewer tasks
        full = placed.filter(F.col("_filled") == capacity)
        turn, tasks = turn + 1, fewer
        again = _pack(open_pieces, tasks, capacity, turn).checkpoint()
        if again.agg(F.count_distinct("sequence_id")).first()[0] > moving["sequences"]:
            continue
        settled = full if settled is None else settled.unionByName(full)
        placed = again
    places = placed if settled is None else placed.unionByName(settled)
    return pieces.join(places.drop("length", "_filled"), "_key").drop("_key")


def packed_sequences(places: DataFrame) -> DataFrame:
    """The token ids of each sequence, from placed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))  # at most one sequence's ids
    return places.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda x: x["ids"])).alias("ids"))
