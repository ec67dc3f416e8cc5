"""Source mixes: seats against the highest quotients one by one, targets, limits and reruns."""

import random

import pytest

from fleetpulse.llm import mixing


def seats_by_hand(votes, seats):
    won = [0] * len(votes)
    for _ in range(seats):
        best = max(range(len(votes)), key=lambda i: (votes[i] / (2 * won[i] + 1), -i))
        won[best] += 1
    return won


def test_seats_follow_the_highest_quotients(spark):
    chance, rows, wanted = random.Random(3), [], {}
    for group in range(25):
        votes = [chance.choice([0, 1, 5, 5, 70, 900, 12_345]) for _ in range(chance.randint(1, 12))]
        seats = chance.randint(0, 60) if sum(votes) else 0
        wanted |= {(group, i): n for i, n in enumerate(seats_by_hand(votes, seats))}
        rows += [(group, i, v, seats) for i, v in enumerate(votes)]
    parties = spark.createDataFrame(rows, "area int, name int, votes long, seats long")
    found = mixing.apportion(parties, "name", "votes", "seats", "won", within=["area"])
    assert {(r["area"], r["name"]): r["won"] for r in found.collect()} == wanted


def targets_by_hand(sizes, weights, most):
    target, free = {}, dict(weights)
    while True:
        left = sum(sizes.values()) - sum(target.values())
        shares = {s: left * w / sum(free.values()) for s, w in free.items()}
        over = [s for s in shares if shares[s] > most * sizes[s]]
        if not over:
            return target | shares
        for s in over:
            target[s] = most * sizes[s]
            del free[s]


def corpus():
    chance = random.Random(1)
    rows = [(i, "big", " ".join(["w"] * chance.randint(0, 400))) for i in range(2_500)]
    for source, documents in (("é", 60), ("a", 60), ("Z", 60), (None, 60), ("tiny", 4)):
        rows += [(10_000 + len(rows), source, "a b\nc  d e " * chance.randint(0, 90)) for _ in range(documents)]
    return rows + [(20_000, None, None), (20_001, "empty", ""), (20_001, "empty", None)]


@pytest.fixture(scope="module")
def mix(spark):
    documents = spark.createDataFrame(corpus(), "doc_id long, source string, text string").repartition(5)
    weights = mixing.repeating_weights(documents)
    return documents, weights, mixing.mix_sources(documents, weights).toPandas()


def test_mix_keeps_to_its_targets(mix):
    _, weights, found = mix
    words = {}
    for _, source, text in corpus():
        words[source] = words.get(source, 0) + len((text or "").split())
    names = sorted((s for s in words if s is not None), key=lambda s: s.encode()) + [None]
    wanted = {s: i % 3 + 1 for i, s in enumerate(names)}
    assert {r["source"]: r["weight"] for r in weights.collect()} == wanted
    targets = targets_by_hand(words, wanted, 3)
    source = {key: s for key, s, _ in corpus()}
    assert len(found) == len(corpus())
    assert (found["taken"] >= 0).all() and (found["taken"] <= 3 * found["size"]).all()
    for name, own in found.groupby(found["doc_id"].map(source), dropna=False):
        name = name if isinstance(name, str) else None
        assert own["size"].sum() == own["source_size"].iloc[0] == words[name]
        assert own["target"].iloc[0] == pytest.approx(targets[name])
        shards = len(own) // mixing.DOCUMENTS_PER_SHARD + 1
        assert abs(own["taken"].sum() - targets[name]) <= 3 * mixing.BLOCK_WORDS * shards


def test_same_seed_same_mix(mix):
    documents, weights, found = mix
    again = mixing.mix_sources(documents.repartition(2), weights).toPandas()
    other = mixing.mix_sources(documents, weights, seed=1).toPandas()
    taken = [f.sort_values(["doc_id", "size"])["taken"].tolist() for f in (found, again, other)]
    assert taken[0] == taken[1] != taken[2]


def test_no_documents_and_no_words(spark):
    for rows in ([], [(1, "a", None), (2, None, " ")]):
        documents = spark.createDataFrame(rows, "doc_id long, source string, text string")
        found = mixing.mix_sources(documents, mixing.repeating_weights(documents)).collect()
        assert [(r["taken"], r["target"]) for r in found] == [(0, 0.0)] * len(rows)
