"""Every stage of the corpus pipeline on documents made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from aerolag.llm.piece_encoder import plain_tokenizer, tokenizer_json
from aerolag.llm.staging import staged

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"
SYLLABLES = {"xx": "ka to mi ra su ne", "yy": "ble str ing ough th er"}  # two invented languages


def words(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang].split()) for _ in range(3)) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(12)
    out = [(i, words(rng, ["xx", "yy"][i % 2], 80), ["xx", "yy"][i % 2], f"s{i % 3}") for i in range(150)]
    out += [(200, out[4][1] + " kato", "xx", "s0"), (201, None, "xx", None), (202, "", None, "s1"), (203, "щука " * 50, None, "s1")]
    passage = words(rng, "xx", 100)
    out += [(210 + i, f"{words(rng, 'xx', 60)} {passage} {words(rng, 'xx', 60)}", "xx", "s2") for i in range(3)]
    return [(*r, len(r[1] or "")) for r in out]


@pytest.fixture(scope="module")
def stages(spark, rows):
    docs, results = spark.createDataFrame(rows, COLUMNS), {}
    for name, stage in pipeline.STAGES:
        docs = results[name] = staged(stage(spark, docs, ""), name)
    return results


def ids(df):
    return sorted(r["doc_id"] for r in df.select("doc_id").collect())


def test_only_known_languages_stay(stages, rows):
    assert ids(stages["language"]) == [r[0] for r in rows if r[0] not in (201, 202, 203)]


def test_one_of_near_copies_stays(stages):
    assert ids(stages["near_copies"]) == [i for i in ids(stages["language"]) if i != 200]


def test_repeated_passages_go_and_documents_stay(stages, rows):
    before = {r[0]: r[1] for r in rows}
    after = {r["doc_id"]: r for r in stages["repeated_passages"].collect()}
    assert sorted(after) == ids(stages["near_copies"])
    for i, r in after.items():
        assert r["n_chars"] == len(r["text"])
        assert len(r["text"]) < len(before[i]) - 400 if 210 <= i < 213 else r["text"] == before[i]


def test_stages_return_the_columns_of_documents(stages):
    assert all(df.columns == [c.split()[0] for c in COLUMNS.split(", ")] for name, df in stages.items() if name != "tokens")


def test_tokens_keep_the_order_of_the_mix(spark, stages):
    mixed = pipeline.mix_to_weights(spark, stages["repeated_passages"], "").select("doc_id").collect()
    tokens = stages["tokens"].orderBy("position").collect()
    assert [r["doc_id"] for r in tokens] == [r["doc_id"] for r in mixed]
    own = plain_tokenizer(tokenizer_json(pipeline.TOKENIZER_FILE))
    texts = {r["doc_id"]: r["text"] for r in stages["mix"].collect()}
    for r in tokens[:20]:
        expected = own.encode(texts[r["doc_id"]], add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == expected and r["n_tokens"] == len(expected)
        assert r["decoded"] == own.decode(expected, skip_special_tokens=False)


def test_run_takes_a_folder_through_all_stages(spark, rows, stages, tmp_path):
    spark.createDataFrame(rows, COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))
    assert ids(pipeline.run(spark, str(tmp_path))) == ids(stages["tokens"])


def test_an_empty_table_runs_through(spark, rows, tmp_path):
    spark.createDataFrame(rows, COLUMNS).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert pipeline.run(spark, str(tmp_path)).agg(F.count("*")).first()[0] == 0
