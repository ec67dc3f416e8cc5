"""Repeated phrases against a search of every period at every word."""

import random

import pytest

from fleetpulse.llm.runs import collapse_runs, longest_run


def runs_by_hand(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                own = words[start : start + length]
                if not any(own[d:] == own[:-d] for d in range(1, period)):
                    found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def texts_with_runs():
    chance = random.Random(5)
    made = [None, "", " \n\t ", "one", "a a a a a", "a a a a a a", "a  a\na\ta a a b", "ü é ü é ü é ü é x", "A a A a A a A a"]
    for letters in (1, 2, 3, 5):
        made += [" ".join(chance.choice("abcde"[:letters]) for _ in range(chance.randint(1, 90))) for _ in range(60)]
    for period in (1, 2, 3, 5, 8, 13, 31, 64, 100):
        phrase = [chance.choice("abcdefgh") for _ in range(period)]
        repeated = (phrase * 9)[: chance.randint(4 * period - 1, 8 * period + 3)]
        made.append("\n".join(["x", "y", *repeated, "z", *repeated]))
    return made


def test_same_runs_as_by_hand(spark):
    texts = texts_with_runs() + ["a b a b a b a b"] * 3
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    found = {row["id"]: row for row in collapse_runs(rows, ["id"]).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        words = (text or "").split()
        runs = runs_by_hand(words)
        dropped = {word for start, length, period in runs for word in range(start + period, start + length)}
        assert [tuple(run) for run in found[number]["runs"]] == runs, text
        assert found[number]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert found[number]["n_words"] == len(words)


def test_long_text_and_clashing_columns(spark):
    text = " ".join(["start", *(["la"] * 200_000), "end", *map(str, range(300_000))])
    rows = spark.createDataFrame([(1, text, "kept")], "runs int, text string, n_words string")
    row = collapse_runs(rows.withColumnRenamed("runs", "id"), ["id"]).select("id", "n_words", longest_run("runs").alias("best"), "collapsed").first()
    assert (row["n_words"], row["best"]["start"], row["best"]["length"], row["best"]["period"]) == (500_002, 1, 200_000, 1)
    assert row["collapsed"].startswith("start la end 0 1 2 ")


def test_no_documents(spark):
    assert collapse_runs(spark.createDataFrame([], "id int, text string"), ["id"]).count() == 0


@pytest.mark.parametrize("runs, best", [([], None), ([(5, 8, 2), (1, 8, 2), (0, 6, 1)], (1, 8, 2))])
def test_longest_run(spark, runs, best):
    rows = spark.createDataFrame([(runs,)], "runs array<struct<start:bigint,length:bigint,period:bigint>>")
    found = rows.select(longest_run("runs").alias("best")).first()["best"]
    assert (found and (found["start"], found["length"], found["period"])) == best
