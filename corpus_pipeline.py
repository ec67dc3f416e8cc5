"""Prepare a corpus for training: judge, deduplicate, decontaminate and pack its documents.

Each stage takes (spark, docs, root) and returns a DataFrame, which is stored before the next
stage reads it. ``root`` holds the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontamination, jaccard, packing, quality, substrings, tokens
from fleetpulse.llm.queries import read_corpus
from fleetpulse.session import ensure_checkpoint_dir


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely bad than good."""
    model = quality.train_quality_model(docs, read_corpus(spark, root, "labels"))
    scored = quality.score_quality(docs, model, keep=[F.struct("*").alias("_row")])
    return scored.filter("quality >= 0.5").select("_row.*")


def drop_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard.keep_one_of_each(docs)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 200 bytes and more that occur elsewhere."""
    return substrings.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    return decontamination.remove_contaminated(docs, read_corpus(spark, root, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Place the documents' tokens in sequences of 4096; the tokenizer lies in TOKENIZER_DIR."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_pieces(tokens.token_pieces(docs, tokenizer_file, keep=["doc_id"], with_ids=True))


STAGES = [
    ("quality", keep_good),
    ("near copies", drop_similar),
    ("repeated text", drop_repeated_text),
    ("benchmark", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Run all stages over ``documents`` and return the last one's stored result."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_corpus(spark, root, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
