"""Nearest vectors against all inner products, with ties, negative scores and crowded cells."""

import random

import pytest

from fleetpulse.llm import neighbours


def best_by_hand(rows, k=5):
    found = {}
    for query, q in rows:
        if query % 3 == 0:
            scores = sorted((-sum(a * b for a, b in zip(q, v)), key) for key, v in rows if key != query)
            found[query] = [(key, -score) for score, key in scores[:k]]
    return found


@pytest.mark.parametrize("spread, shift", [(3, 0), (50, 0), (20, -400), (20, 400)])
def test_same_neighbours_as_by_hand(spark, monkeypatch, spread, shift):
    monkeypatch.setattr(neighbours, "QUERIES_PER_GROUP", 12)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 10)
    monkeypatch.setattr(neighbours, "VECTORS_PER_SLICE", 70)
    monkeypatch.setattr(neighbours, "SAMPLE", 40)
    chance = random.Random(spread + shift)
    rows = [(i, [float(chance.randint(-spread, spread) + (shift if j == 0 and i % 7 else 0)) for j in range(4)]) for i in range(240)]
    rows += [(1000 + i, rows[5][1]) for i in range(30)]  # equal vectors
    rows += [(3000, [-20_000.0, 0.0, 0.0, 0.0])]  # all its scores may be far below zero
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(4)
    found = {}
    for r in neighbours.nearest_neighbours(vectors, vectors.vec_id % 3 == 0, scale=1.0).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    assert found == best_by_hand(rows)
