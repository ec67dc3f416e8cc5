"""The corpus stages keep one instance of every text, however often its row was delivered."""

import random

import corpus_pipeline
from fleetpulse.llm import jaccard

RANDOM = random.Random(11)


def prose(n):
    """Made-up words."""
    return " ".join(f"w{RANDOM.randrange(10**6)}" for _ in range(n))


TWICE, COPIED, NO_KEY, SAME_KEY, ALONE = (prose(90) for _ in range(5))
ROWS = [
    (1, TWICE), (1, TWICE),
    (2, COPIED), (None, COPIED), (3, COPIED + " end"),
    (None, NO_KEY), (None, NO_KEY), (None, NO_KEY + " end"),
    (3, SAME_KEY), (4, ALONE), (5, None),
]
LEFT = sorted([TWICE, COPIED, SAME_KEY, ALONE])


def test_one_row_of_each_group(spark):
    documents = spark.createDataFrame(ROWS, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in jaccard.keep_one_of_each(documents).collect()]
    without_key = [t for k, t in kept if k is None]
    assert len(without_key) == 1 and without_key[0] in (NO_KEY, NO_KEY + " end")
    assert sorted((k, t or "") for k, t in kept if k) == sorted([(1, TWICE), (2, COPIED), (3, SAME_KEY), (4, ALONE), (5, "")])


def test_repeated_rows_survive_all_text_stages(spark, tmp_path):
    root = str(tmp_path)
    spark.createDataFrame([("b", prose(20))], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    documents = spark.createDataFrame(ROWS, "doc_id long, text string")
    for name, stage in corpus_pipeline.STAGES:
        if name in ("near copies", "repeated text", "benchmark"):
            documents = stage(spark, documents, root)
    left = [r.text for r in documents.collect() if r.text]
    assert len(left) == 5
    assert set(LEFT) <= set(left)
