"""Repeated passages against a plain search, on texts made up for the tests."""

import random

from fleetpulse.llm import passages

RANDOM = random.Random(5)
WORDS = ["".join(RANDOM.choices("abcdeé", k=RANDOM.randint(3, 8))) for _ in range(2000)]


def prose(n):
    return " ".join(RANDOM.choices(WORDS, k=n))


def places(spark, rows, **options):
    return passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"), **options).collect()


def test_passages_within_lines_are_found_and_short_common_lines_are_not(spark):
    passage, notice = prose(52), prose(18)
    texts = [
        f"{prose(70)} {passage} {prose(33)}\n{notice}", f"{notice}\n{prose(11)} {passage.replace("a", "A")} {prose(90)}",
        f"{prose(60)}\n{notice}\n{prose(60)}", notice, None, "",
    ]
    found = {r.doc_id: r for r in places(spark, list(enumerate(texts)))}
    assert sorted(found) == [0, 1]
    assert (found[0].removed, found[1].removed, found[1].kept_in) == (False, True, 0)
    for row, start in ((found[0], 70), (found[1], 29)):
        assert start <= row.start and row.start + row.n_words <= start + 52
    assert found[1].start - 29 == found[1].kept_start - 70


def test_every_long_passage_is_found(spark):
    """Wherever 40 words occur twice, some of them are listed; nothing is listed that occurs once."""
    pool = [prose(RANDOM.randint(20, 80)) for _ in range(12)]
    texts = [" ".join(x for _ in range(3) for x in (prose(RANDOM.randint(1, 40)), RANDOM.choice(pool))) for _ in range(30)]
    words = [t.split() for t in texts]

    def runs(n):
        seen = {}
        for doc, own in enumerate(words):
            for i in range(len(own) - n + 1):
                seen.setdefault(tuple(own[i : i + n]), []).append((doc, i))
        return {place for same in seen.values() if len(same) > 1 for place in same}

    covered = {(r.doc_id, i) for r in places(spark, list(enumerate(texts))) for i in range(r.start, r.start + r.n_words)}
    assert all(any((doc, i + k) in covered for k in range(40)) for doc, i in runs(40))
    assert covered <= {(doc, i + k) for doc, i in runs(25) for k in range(25)}


def test_repeated_rows_and_missing_keys(spark):
    one, other = prose(60), prose(60)
    found = places(spark, [(1, one), (1, one), (None, other), (2, other), (3, prose(60))])
    assert sorted((r.doc_id or 0, r.removed) for r in found) == [(0, False), (1, False), (1, True), (2, True)]
