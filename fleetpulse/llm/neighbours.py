"""Exact top-k search by inner product, as a join over Voronoi cells.

Queries are grouped by their nearest pivot. For every group a few numbers are kept: how far its
queries lie from the pivot, and the score that each of them is sure to reach, known from a
sample of the data. By these bounds a data vector is sent only to the groups where it could be
among the best. The queries of a crowded group are split, and each group's data is cut into slices of
bounded size. These are solved on their own, and the best of all slices are ranked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetpulse.llm.textbytes import spans

QUERIES_PER_GROUP = 512
QUERIES_PER_TASK = 4_096
VECTORS_PER_SLICE = 20_000
SAMPLE = 2_048


def usable_vectors(vectors: DataFrame, key: str, vector: str, scale: float) -> DataFrame:
    """``id`` and ``v``: each component times ``scale``, rounded down. Vectors that are null, empty
    or hold a null or non-finite component are left out."""
    whole = F.col(vector).cast("array<double>")
    finite = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = vectors.filter(F.col(key).isNotNull() & F.coalesce(finite & (F.size(whole) > 0), F.lit(False)))
    return usable.select(F.col(key).alias("id"), F.transform(whole, lambda x: F.floor(x * scale).cast("double")).alias("v"))


def _matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled up with zeros."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    bounds = column.offsets.to_numpy()
    sizes = np.diff(bounds)
    flat = column.flatten().to_numpy()
    if len(sizes) and (sizes == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(sizes), width))
    for i, row in enumerate(np.split(flat, np.cumsum(sizes)[:-1]) if len(sizes) else []):
        out[i, : len(row)] = row
    return out


def best(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its best ``k`` others; ties go to smaller ids."""
    for first in range(0, len(queries), 64):
        scores = queries[first : first + 64] @ data.T
        for query, row in zip(query_ids[first : first + 64], scores, strict=True):
            row[ids == query] = -np.inf
            least = np.partition(row, -k)[-k] if len(row) > k else -np.inf
            near = np.flatnonzero((row >= least) & (row > -np.inf))
            near = near[np.lexsort((ids[near], -row[near]))][:k]
            yield int(query), ids[near], row[near]


def nearest_neighbours(vectors: DataFrame, is_query: Column, key: str = "vec_id", vector: str = "embedding", k: int = 5, scale: float = 256.0) -> DataFrame:
    """``query_id``, ``rank`` (from 1), the neighbour's id under ``key`` and ``score``.

    Queries are the rows for which ``is_query`` holds; every other row is a candidate. Queries
    have fewer than ``k`` rows if there are fewer candidates, and none if there is none. Ids
    must be unique; equal scores are ranked by id.
    """
    spark = vectors.sparkSession
    data = usable_vectors(vectors, key, vector, scale)
    queries = usable_vectors(vectors.filter(is_query), key, vector, scale)
    total, width = data.agg(F.count("*"), F.max(F.size("v"))).first()
    width, groups = width or 1, max(1, min(256, math.ceil(queries.count() / QUERIES_PER_GROUP)))
    sample = data.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow()
    seen, seen_ids = _matrix(sample["v"], width), sample["id"].to_numpy()
    pivots = seen[:groups]
    sent = spark.sparkContext.broadcast((seen, seen_ids, pivots))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, seen_ids, pivots = sent.value
        for batch in batches:
            own, ids = _matrix(batch.column("v"), width), batch.column("id").to_numpy()
            apart = (own**2).sum(axis=1)[:, None] - 2 * own @ pivots.T + (pivots**2).sum(axis=1)
            cell = apart.argmin(axis=1)
            sure = np.array([s[k - 1] if len(s) >= k else -np.inf for _, _, s in best(own, ids, seen, seen_ids, k)], dtype=np.float64)
            away = np.sqrt(np.maximum(apart[np.arange(len(own)), cell], 0))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("v"), pa.array(cell), pa.array(away), pa.array(sure)], names=["id", "v", "cell", "away", "sure"])

    placed = queries.mapInArrow(place, "id bigint, v array<double>, cell bigint, away double, sure double")
    summary = placed.groupBy("cell").agg(F.max("away").alias("away"), F.min("sure").alias("sure"), F.count("*").alias("queries"))
    cells = {r["cell"]: (r["away"], r["sure"], r["queries"]) for r in summary.collect()}  # one row for each pivot
    away, sure, held = (np.array([cells.get(c, (0.0, np.inf, 0))[i] for c in range(len(pivots))]) for i in range(3))
    parts = np.maximum(-(-held // QUERIES_PER_TASK), 1)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pivots = sent.value[2]
        for batch in batches:
            own = _matrix(batch.column("v"), width)
            # q.x = p.x + (q - p).x, and the last term is at most |q - p| |x|
            most = own @ pivots.T + np.sqrt((own**2).sum(axis=1))[:, None] * away
            row, cell = np.nonzero(most + 1e-9 * np.abs(most) + 1e-6 >= sure)  # allows for rounding
            part = spans(np.zeros(len(cell), dtype=np.int64), parts[cell])
            row, cell = np.repeat(row, parts[cell]), np.repeat(cell, parts[cell])
            for first in range(0, len(row), 10_000):
                some = slice(first, first + 10_000)
                sent_rows = batch.take(pa.array(row[some]))
                yield pa.RecordBatch.from_arrays([*sent_rows.columns, pa.array(cell[some]), pa.array(part[some])], names=["id", "v", "cell", "part"])

    slices = max(1, math.ceil(total / VECTORS_PER_SLICE))
    candidates = data.mapInArrow(send, "id bigint, v array<double>, cell bigint, part bigint").withColumn("slice", F.pmod(F.xxhash64("id"), F.lit(slices)))
    part = F.pmod(F.xxhash64("id"), F.element_at(F.lit(parts.tolist() or [1]), F.col("cell").cast("int") + 1)).alias("part")
    blocks = placed.select("id", "v", "cell", part, F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(slices - 1).cast("bigint"))).alias("slice"))

    def solve(own: pa.Table, near: pa.Table) -> pa.Table:
        found = []
        if own.num_rows and near.num_rows:
            found = list(best(_matrix(own["v"], width), own["id"].to_numpy(), _matrix(near["v"], width), near["id"].to_numpy(), k))
        ids = np.concatenate([np.zeros(0, np.int64), *(i for _, i, _ in found)])
        scores = np.concatenate([np.zeros(0), *(s for _, _, s in found)])
        query = np.repeat(np.array([q for q, _, _ in found], np.int64), [len(i) for _, i, _ in found])
        return pa.table([pa.array(query), pa.array(ids), pa.array(scores.astype(np.int64))], names=["query_id", "id", "score"])

    solved = blocks.groupBy("cell", "part", "slice").cogroup(candidates.groupBy("cell", "part", "slice")).applyInArrow(solve, "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")  # k rows of each slice
    return solved.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(key), "score")
