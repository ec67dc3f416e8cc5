"""Text operators against brute force, on small texts made up for the tests."""

import hashlib
import random
import textwrap
from collections import Counter

import numpy as np
import pytest

from fleetpulse.llm import decontamination, jaccard, neighbours, packing, paragraphs, substrings, warc

RANDOM = random.Random(3)
WORDS = ["".join(RANDOM.choices("abcdeé", k=RANDOM.randint(2, 7))) for _ in range(400)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


PASSAGE = prose(60)
TEXTS = [prose(80), None, "", "one two", PASSAGE, prose(30) + "\n" + PASSAGE + "\n" + prose(30), prose(40) + "\n" + PASSAGE, "x " * 500]
TEXTS += [TEXTS[0], TEXTS[0] + " more", "one two"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "n") for i, t in enumerate(TEXTS)], "doc_id long, text string, node string")


@pytest.mark.parametrize("places", [2, 2000])
def test_repeated_strings(spark, docs, places):
    found = substrings.removal_report(substrings.repeated_spans(docs.drop("node"), places_per_shard=places), ["doc_id"])
    data = [(t or "").encode() for t in TEXTS]
    seen = Counter(b[i : i + 200] for b in data for i in range(len(b) - 199))
    for row in found.collect():
        own = data[row.doc_id]
        gone = {j for i in range(len(own) - 199) if seen[own[i : i + 200]] > 1 for j in range(i, i + 200)}
        left = bytes(x for i, x in enumerate(own) if i not in gone)
        assert (row.n_removed, row.kept_sha256) == (len(gone), hashlib.sha256(left).hexdigest())


def test_jaccard_groups(spark, docs):
    found = {r.doc_id: r.component_id for r in jaccard.similar_documents(docs).collect()}
    assert found == {0: 0, 1: 1, 2: 2, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 0, 9: 0, 10: 3}


def test_jaccard_groups_with_repeated_rows_and_keys(spark):
    near = TEXTS[0] + " more"
    rows = [(1, TEXTS[0]), (1, TEXTS[0]), (1, PASSAGE), (2, near), (2, near), (3, PASSAGE + " end"), (None, near), (None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    for sets_per_task in (1, 1500):
        found = jaccard.similar_documents(documents, sets_per_task=sets_per_task).collect()
        # key 1 names both groups, since it has a text in each
        assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 1), (1, 1), (1, 1), (1, 1), (2, 1), (2, 1), (3, 1)]


def test_paragraphs(spark, docs):
    found = {(r.doc_id, r.paragraph): r.removed for r in paragraphs.repeated_paragraphs(docs).collect()}
    assert found == {(4, 0): False, (5, 1): True, (6, 1): True, (0, 0): False, (8, 0): True, (9, 0): True, (3, 0): False, (10, 0): True}


def test_short_wrapped_and_unspaced_paragraphs(spark):
    long, notice, chinese = prose(120), "All rights reserved", "".join(chr(0x4E00 + RANDOM.randrange(5000)) for _ in range(80))
    texts = [
        notice + "\n" + prose(50), prose(50) + "\n" + notice,
        "\n".join(textwrap.wrap(long, 80)) + "\n\n" + prose(9), prose(9) + "\n\n" + "\n".join(textwrap.wrap(long, 61)),
        chinese, chinese[:40] + "\u4e00" + chinese[41:],
    ]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph): r.kept_in for r in found} == {(0, 0): 0, (1, 1): 0, (2, 0): 2, (3, 1): 2, (4, 0): 4, (5, 0): 4}


def test_benchmark_matches(spark, docs):
    items = spark.createDataFrame([("p", " ".join(PASSAGE.split()[5:30]).replace("a", "A")), ("s", "Two"), ("n", None)], "item_id string, text string")
    whole = decontamination.benchmark_matches(docs, items, ["doc_id"]).collect()
    blocks = decontamination.benchmark_matches(docs, items, ["doc_id"], block_bytes=1).collect()
    for rows in (whole, blocks):
        found = {r.doc_id: sorted((m.item, m.word, m.words) for m in r.matches) for r in rows if r.matches}
        assert found == {3: [("s", 1, 1)], 10: [("s", 1, 1)], 4: [("p", 5, 25)], 5: [("p", 35, 25)], 6: [("p", 45, 25)]}


def test_packing_exchanges_until_certified(spark):
    pieces = spark.createDataFrame([(i, 1 + i * 37 % 90) for i in range(400)], "doc_id long, length long")
    placed = packing.pack_pieces(pieces, capacity=100, pieces_per_task=60).toPandas()
    assert len(placed) == 400
    rows = placed.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id").length.cumsum() - rows.length == rows.offset).all()
    assert placed.groupby("sequence_id").length.sum().max() <= 100
    together = packing.best_fit_decreasing(-np.sort(-placed.length.to_numpy()), 100)[2]
    counts = placed.length.value_counts()
    least = packing.least_sequences(counts.index, counts.values, 100)
    assert least <= len(together)
    # each of the 7 tasks of the first pass may leave one sequence partly filled
    assert least <= placed.sequence_id.nunique() <= len(together) + 7


def test_neighbours_with_unusable_vectors(spark):
    rows = [(0, [1.0, 0.0]), (1, [2.0, 0.0]), (2, [2.0, 5.0]), (3, None), (4, [float("nan"), 1.0]), (5, [0.5, None])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.vec_id == 0, scale=1.0).collect()
    assert sorted(tuple(r) for r in found) == [(0, 1, 1, 2), (0, 2, 2, 2)]


def test_archive_round_trip(spark, tmp_path):
    big = "é" * 600
    rows = [(1, "http://a.example/x", big), (2, "http://a.example/x", big), (3, None, None), (4, "https://b.example", "small"), (5, "https://b.example", "small")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    files = warc.write_index(warc.write_archives(pages, str(tmp_path)), str(tmp_path))
    found = warc.read_records(warc.find_captures(pages, str(tmp_path), files), str(tmp_path)).collect()
    assert sorted((r.page_id, r.payload_bytes, r.refers_to) for r in found) == [(1, 1200, 2), (2, 1200, None), (3, 0, None), (4, 5, None), (5, 5, None)]
    one = warc.find_captures(pages.filter("page_id = 4"), str(tmp_path), files).collect()
    assert sorted(r.page_id for r in one) == [4, 5]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert jaccard.similar_documents(none).count() == 0
    assert substrings.remove_repeats(none).count() == 0
    assert paragraphs.repeated_paragraphs(none).count() == 0


def test_benchmark_words_against_plain_search(spark):
    few = ["ab", "Cd", "é", "7"]
    texts = [" ".join(RANDOM.choices(few, k=RANDOM.randint(0, 60))) for _ in range(40)] + [None, "--", "AB"]
    passages = [" ".join(RANDOM.choices(few, k=RANDOM.randint(0, 9))) for _ in range(30)] + [None, "ab", ";"]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(f"i{n}", p) for n, p in enumerate(passages)], "item_id string, text string")
    split = [[w.lower() for w in (t or "").split() if w.isalnum()] for t in texts]
    items = [[w.lower() for w in (p or "").split() if w.isalnum()] for p in passages]
    for block_bytes in (1, 40, 1 << 20):
        found = decontamination.benchmark_matches(documents, benchmark, ["doc_id"], width=5, block_bytes=block_bytes)
        matches = found.matches
        rows = found.select("doc_id", "n_words", decontamination.words_hit(matches).alias("hit"), decontamination.matched_items(matches).alias("items")).collect()
        assert len(rows) == len(texts)
        for row in rows:
            own, hit, named = split[row.doc_id], set(), set()
            for number, item in enumerate(items):
                size = min(5, len(item))
                windows = [item[i : i + size] for i in range(len(item) - size + 1)] if item else []
                for at in range(len(own)):
                    if own[at : at + size] in windows:
                        hit.update(range(at, at + size))
                        named.add(f"i{number}")
            assert (row.n_words, row.hit, row["items"]) == (len(own), len(hit), sorted(named))


def test_empty_benchmark_leaves_all_documents(spark, docs):
    none = spark.createDataFrame([], "item_id string, text string")
    assert decontamination.remove_contaminated(docs, none).count() == len(TEXTS)
    assert decontamination.remove_contaminated(docs.limit(0), none).columns == docs.columns
