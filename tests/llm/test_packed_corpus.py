"""The packed corpus carries the token ids of its sequences."""

from tokenizers import Tokenizer, models, normalizers, pre_tokenizers

import corpus_pipeline
from fleetpulse.llm import packing


def test_sequences_hold_all_ids(spark, tmp_path, monkeypatch):
    tokenizer = Tokenizer(models.WordLevel({"?": 0, "end": 1, "red": 2, "blue": 3}, unk_token="?"))
    tokenizer.normalizer, tokenizer.pre_tokenizer = normalizers.Lowercase(), pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "word_bpe_49k.json"))
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    documents = spark.createDataFrame([(1, "red blue red")], "doc_id long, text string")
    packed = packing.packed_sequences(corpus_pipeline.pack(spark, documents, "")).collect()
    assert [r.ids for r in packed] == [[2, 3, 2, 1]]
