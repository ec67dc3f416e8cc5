"""Jobs over the corpus tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.llm import decontamination, jaccard, langid, mixing, neighbours, packing, paragraphs, passages, quality, substrings, tokens, warc
from fleetpulse.llm.labelled import in_fold
from fleetpulse.session import ensure_checkpoint_dir


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document; a third of the labels is held out for measuring."""
    documents, held_out = read_corpus(spark, root, "documents"), in_fold(F.col("doc_id"), 3, 1)
    model = quality.train_quality_model(documents, read_corpus(spark, root, "labels").filter(~held_out))
    scored = quality.score_quality(documents, model, keep=["doc_id"])
    return scored.select(
        "doc_id", held_out.alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"), "bad_lines",
    )


def languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a third of the known languages is held out for measuring."""
    documents, held_out = read_corpus(spark, root, "documents"), in_fold(F.col("doc_id"), 3, 1)
    model = langid.train_language_model(documents.filter(~held_out))
    scored = langid.identify_language(documents, model, keep=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def packed_documents(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Place every document's tokens in sequences of 4096; one row for each piece."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokens.token_pieces(read_corpus(spark, root, "documents"), tokenizer_file, keep=["doc_id"])
    return packing.pack_pieces(pieces)


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats benchmark items word for word."""
    found = decontamination.benchmark_matches(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"), ["doc_id"])
    items, hit = decontamination.matched_items(F.col("matches")), decontamination.words_hit(F.col("matches"))
    return found.select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (hit > 0).alias("contaminated"), "matches",
    )


def repeated_text(spark: SparkSession, root: str) -> DataFrame:
    """What each document loses when strings of 200 bytes that occur elsewhere are removed."""
    found = substrings.repeated_spans(read_corpus(spark, root, "documents").select("doc_id", "text"))
    return substrings.removal_report(found, ["doc_id"])


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their 5-word shingles."""
    return jaccard.similar_documents(read_corpus(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best partners by inner product for every fiftieth vector."""
    return neighbours.nearest_neighbours(read_corpus(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, index the captures, and read every page back through the index."""
    pages = read_corpus(spark, root, "pages")
    folder = f"{ensure_checkpoint_dir(spark)}/archive-{uuid.uuid4().hex}"
    files = warc.write_index(warc.write_archives(pages, folder), folder)
    found = warc.read_records(warc.find_captures(pages.select("url"), folder, files), folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def repeated_paragraphs(spark: SparkSession, root: str) -> DataFrame:
    """Paragraphs that nearly repeat another one, with the one that stays."""
    return paragraphs.repeated_paragraphs(read_corpus(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 40 words and more that occur elsewhere too, with the place where each one stays."""
    return passages.repeated_passages(read_corpus(spark, root, "documents"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """A mix of all documents in which sources weigh 1, 2 and 3 in turn."""
    documents = read_corpus(spark, root, "documents")
    return mixing.mix_sources(documents, mixing.repeating_weights(documents))
