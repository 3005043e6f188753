"""Token counts against the library's own encoding of whole texts. All texts are made up."""

import random

import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from aerolag.llm import token_counts as tc


@pytest.fixture(scope="module")
def model():
    return tc.model_content(tc.MODEL_FILE)


def odd_texts():
    rng = random.Random(3)
    alphabet = ["a", "e", "th", "er", " ", "  ", "\n", "\t", "▁", "é", "日本", "🙂", "<s>", "0", "\x00", " ", "．"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(60))) for _ in range(400)]
    long = ["".join(rng.choices("abcdefghij日本語xyz\n", k=40_000)), "a" * 30_000, " " * 9_000, "word " * 20_000, "▁" * 500 + "x "]
    return [*texts, *long, "", " ", "  ", " a", "a ", texts[0], None]


def test_counts_equal_whole_encoding(model):
    texts = odd_texts()
    whole = SentencePieceProcessor(model_proto=model)
    expected = [len(whole.encode(t)) if t else 0 for t in texts]
    assert tc.TokenCounter(model).count(texts) == expected
    assert tc.TokenCounter(model, long_word=8).count(texts) == expected


def test_words_met_before_keep_their_count(model, monkeypatch):
    monkeypatch.setattr(tc, "REMEMBERED_CHARS", 50)
    counter, fresh = tc.TokenCounter(model), tc.TokenCounter(model)
    texts = odd_texts()[:50]
    assert [counter.count([t])[0] for t in texts] == fresh.count(texts)


def test_column_keeps_every_row(spark, model):
    rows = [(i % 3, t, "x") for i, t in enumerate(odd_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = docs.select("text", tc.token_counts(model, F.col("text")).alias("n")).collect()
    whole = SentencePieceProcessor(model_proto=model)
    assert len(found) == len(rows)
    assert all(r.n == (len(whole.encode(r.text)) if r.text else 0) for r in found)
    assert docs.limit(0).select(tc.token_counts(model, F.col("text"))).count() == 0


def test_documents_report(spark, tmp_path, model):
    rows = [(1, "é " * 3_000), (2, None), (3, ""), (3, "a b")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(map(tuple, tc.documents_with_token_counts(spark, str(tmp_path)).collect()))
    tokens = len(SentencePieceProcessor(model_proto=model).encode(rows[0][1]))
    assert found == [(1, 9_000, tokens, tokens > 4_096), (2, 0, 0, False), (3, 0, 0, False), (3, 3, 2, False)]
