"""Text operators against brute force, round trips and held-out rows.

All texts below are made up for the tests, odd and damaged ones included.
"""

import random
import re
import tracemalloc
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerolag.llm import language, mixing, quality, repeated_text, shingle_join, token_merge, token_store
from aerolag.llm.components import connected_components
from aerolag.llm.piece_encoder import plain_tokenizer, tokenizer_json
from aerolag.llm.range_coder import decode_blocks, encode_blocks

DOCS = "doc_id long, text string, lang string, source string"


def sentence(rng, n, words="the of river stone light over under green small water tree house"):
    return " ".join(rng.choice(words.split()) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [sentence(rng, rng.randrange(20, 300)) for _ in range(30)]
    near = [" ".join("changed" if i % 60 == 7 else w for i, w in enumerate(t.split())) for t in base[:12]]
    shared = sentence(rng, 90)
    with_passage = [f"{sentence(rng, 40)} {shared} {sentence(rng, 40)}" for _ in range(5)]
    odd = [None, "", " \t\n", "one", "one", "ONE", "a b c d", "The " * 700, "é" * 900, "x" * 5000, base[0], base[0].upper()]
    return base + near + with_passage + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else ({tuple(words)} if words else set())


@pytest.mark.parametrize("hot_shingle", [shingle_join.HOT_SHINGLE, 2])
def test_similar_documents_equal_brute_force(docs, texts, monkeypatch, hot_shingle):
    monkeypatch.setattr(shingle_join, "HOT_SHINGLE", hot_shingle)
    sets, smallest = [shingles(t) for t in texts], list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    smallest[i] = min(smallest[i], smallest[j])
    found = {r.doc_id: r for r in shingle_join.similar_documents(docs).collect()}
    assert [found[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    assert [found[i].component_id for i in range(len(texts))] == smallest


def test_a_large_group_of_loosely_similar_texts_stays_whole(spark):
    """Each text is near some of the group only, so that one meeting can't join them all."""
    rng = random.Random(21)
    words = sentence(rng, 120).split()
    rows = []
    for i in range(160):
        own = list(words)
        for at in rng.sample(range(120), 2 + i % 3):
            own[at] = f"other{rng.randrange(10**6)}"
        rows.append((i, " ".join(own), None, None))
    sets, smallest = [shingles(r[1]) for r in rows], list(range(len(rows)))
    near = [[j for j, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b)] for a in sets]
    changed = True
    while changed:
        before = list(smallest)
        smallest = [min(smallest[j] for j in own) for own in near]
        changed = before != smallest
    assert min(map(len, near)) < 80  # most pairs of the group aren't linked
    found = {r.doc_id: r.component_id for r in shingle_join.similar_documents(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[i] for i in range(len(rows))] == smallest


def test_similar_documents_of_an_empty_table(docs):
    assert shingle_join.similar_documents(docs.limit(0)).collect() == []


def test_missing_and_shared_ids_cost_no_text(spark):
    rng = random.Random(12)
    a, b, c, d, e = (sentence(rng, 60) for _ in range(5))
    near = lambda text: f"{text} changed"
    high = 2**60 + 1
    rows = [(None, a), (None, near(a)), (None, b), (7, c), (7, d), (9, near(d)), (None, near(c)), (high, e), (high, e)]
    docs = spark.createDataFrame([(i, t, "xx", None) for i, t in rows], DOCS)
    found = sorted((r.doc_id or 0, r.component_id or 0) for r in shingle_join.similar_documents(docs).collect())
    assert found == [(0, 0)] * 3 + [(0, 7), (7, 7), (7, 7), (9, 7), (high, high), (high, high)]
    kept = [(r.doc_id, r.text) for r in corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()]
    assert len(kept) == 5 and {(None, b), (7, c), (7, d), (high, e)} < set(kept)
    assert {(None, a), (None, near(a))} & set(kept)


def test_repeats_removed_equal_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    length, seen = repeated_text.LENGTH, {}
    for t in data:
        for p in range(len(t) - length + 1):
            seen[t[p : p + length]] = seen.get(t[p : p + length], 0) + 1
    found = {r.doc_id: r.cleaned for r in repeated_text.without_repeats(docs).collect()}
    for i, t in enumerate(data):
        gone = np.zeros(len(t), dtype=bool)
        for p in range(len(t) - length + 1):
            if seen[t[p : p + length]] > 1:
                gone[p : p + length] = True
        assert bytes(found[i].kept) == np.frombuffer(t, np.uint8)[~gone].tobytes()
        assert (found[i].n_bytes, found[i].n_removed) == (len(t), gone.sum())
        assert found[i].n_spans == (np.diff(np.concatenate([[0], gone.astype(int)])) == 1).sum()


def test_a_run_is_sorted_once_for_all_copies_of_its_text(spark):
    text = sentence(random.Random(6), 120).encode()
    copies = spark.createDataFrame([(1, text)] * 20, "text_key long, text binary")
    windows = len(text) - repeated_text.LENGTH + 1
    run = spark.createDataFrame([(1, 5, 0, 0, 0, windows, True)], "text_key long, name long, i int, j int, start int, n int, wanted boolean")
    assert repeated_text._sorted_spans(copies, run).collect() == []  # no other run to repeat


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(5, 5)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 10 for i in range(10, 41)} | {i: 100 for i in range(100, 130)}


def test_range_coder_round_trip_and_checksum():
    rng = np.random.default_rng(2)
    blocks = [rng.integers(0, high, n).astype(np.uint32) for high, n in ((5, 700), (2**32, 300), (50_000, 1), (3, 0), (60_000, 2048))]
    coded = encode_blocks(blocks)
    assert all(np.array_equal(a, b) for a, b in zip(blocks, decode_blocks(coded, [len(b) for b in blocks])))
    damaged = coded[0][:20] + bytes([coded[0][20] ^ 1]) + coded[0][21:]
    with pytest.raises(ValueError, match="checksum"):
        decode_blocks([damaged], [700])


def test_token_files_return_what_the_tokenizer_gives(spark, docs, texts, tmp_path):
    content = tokenizer_json(token_store.TOKENIZER_FILE)
    extra = docs.limit(3).union(spark.createDataFrame([(900, "a  <|endoftext|>  b\n\n c", None, None)], DOCS))
    both = docs.union(extra)
    token_store.write_token_files(both, str(tmp_path / "tokens"), content)
    found = token_store.read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    rows = sorted(both.select("doc_id", "text").collect(), key=lambda r: (r.doc_id, r.text or ""))
    own, start = plain_tokenizer(content), 0
    for row, result in zip(rows, found, strict=True):
        ids = [*own.encode(row.text or "", add_special_tokens=False).ids, token_store.END_ID]
        assert (result.doc_id, result.start) == (row.doc_id, start)
        assert bytes(result.ids) == np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_long_runs_encode_like_the_tokenizer():
    own = plain_tokenizer(tokenizer_json(token_merge.TOKENIZER_FILE))
    rng = random.Random(9)
    for alphabet in ("ab", "it's'll", "日本語中文", "a1é!", "😀👍a", "<|endoftext|>ab"):
        for leaf in (7, 60):
            text = "".join(rng.choice(alphabet) for _ in range(1500)) + "<|endoftext|>" + alphabet * 20
            assert token_merge.encode_long_run(own, text, leaf) == own.encode(text, add_special_tokens=False).ids


def test_texts_encode_and_decode_like_the_tokenizer(docs):
    content = tokenizer_json(token_merge.TOKENIZER_FILE)
    own = plain_tokenizer(content)
    for row in token_merge.decode_ids(token_merge.encode_texts(docs, content, F.col("text")), content).collect():
        ids = own.encode(row.text or "", add_special_tokens=False).ids
        assert bytes(row.ids) == np.array(ids, "<u4").tobytes()
        assert row.decoded == own.decode(ids, skip_special_tokens=False)


def test_mix_meets_targets_and_never_exceeds_repeats(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randrange(0, 60), None, (None, "b", "a", "a", "a", "c")[i % 6]) for i in range(3000)]
    rows += rows[:2]  # repeated rows queue one by one
    docs = spark.createDataFrame(rows, DOCS)
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")))
    result = mixed.selectExpr("row.source", "size", "source_size", "target", "copies").toPandas()
    assert len(result) == len(rows) and result.copies.max() <= 3
    result["taken"] = result["size"] * result.copies
    by = result.groupby(result.source.fillna("~")).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert by.target.sum() == pytest.approx(result["size"].sum())
    assert ((by.taken - by.target).abs() <= 0.01 * by.target + 60).all()
    # Weights 5, 2, 1, 5 for a, b, c and null, where b and null reach three times their size or less.
    assert (by.target <= 3 * by.source_size + 1e-6).all() and by.target["a"] > by.target["b"] > by.target["c"]
    assert mixing.mixed_rows(mixed).count() == result.copies.sum()
    assert mixing.mix_sources(docs.limit(0), F.lit(1)).count() == 0


def test_language_models_tell_languages_apart_and_reject(spark):
    rng = random.Random(3)
    syllables = {"xx": "ka to mi ra su", "yy": "ble str ing ough th"}  # two invented languages
    make = lambda lang: " ".join("".join(rng.choice(syllables[lang].split()) for _ in range(3)) for _ in range(30))
    rows = [(i, make(lang), lang, None) for i in range(200) for lang in [("xx", "yy")[i % 2]]]
    odd = [(900, None, "xx", None), (901, "", None, None), (902, "12 ?!", "yy", None), (903, "щука жёлудь " * 40, None, None)]
    found = {r.doc_id: r for r in language.with_languages(spark.createDataFrame(rows + odd, DOCS)).collect()}
    held = [r for r in rows if zlib.crc32(str(r[0]).encode()) % 3 == 1]
    assert held and all(found[r[0]].language.lang_pred == r[2] and not found[r[0]].language.rejected for r in held)
    assert [found[i].language.lang_pred for i in (900, 901, 902)] == ["und"] * 3
    assert all(found[i].language.rejected for i in (900, 901, 902, 903))


@pytest.mark.parametrize("words", [12, 40, 400])
def test_a_language_that_was_not_learned_is_rejected_at_any_length(words):
    rng = random.Random(6)
    # Three invented languages with the same alphabet; the last one isn't learned.
    syllables = {"xx": "ka to mi ra su ne lo", "yy": "ble str ing ough th er an", "zz": "pu gix wom ved zaj hif quk"}
    make = lambda lang, n: " ".join("".join(rng.choice(syllables[lang].split()) for _ in range(2)) for _ in range(n))
    models = [language.learn_language([make(lang, rng.randint(5, 200)) for _ in range(120)]) for lang in ("xx", "yy")]
    scorer = language._Costs(language.LanguageIdentifier(["xx", "yy"], models, language.ORDER))
    rejected = {lang: language._identified(scorer, [make(lang, words) for _ in range(100)]).rejected for lang in syllables}
    assert rejected["zz"].all() and not rejected["xx"].any() and not rejected["yy"].any()


@pytest.mark.parametrize("together", [token_merge.TOGETHER_BYTES, 100])
def test_encoding_and_decoding_together_keeps_rows_in_place(docs, texts, monkeypatch, together):
    monkeypatch.setattr(token_merge, "TOGETHER_BYTES", together)
    content = tokenizer_json(token_merge.TOKENIZER_FILE)
    own = plain_tokenizer(content)
    both = docs.select("doc_id", token_merge.encoded_and_decoded(content, F.col("text")).alias("both"))
    for r in both.collect():
        ids = own.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.both.ids, "<u4").tolist() == ids
        assert r.both.decoded == own.decode(ids, skip_special_tokens=False)


def test_one_long_text_leaves_room_for_all_others(monkeypatch):
    monkeypatch.setattr(language, "CHARS_PER_LANGUAGE", 20_000)
    rng = random.Random(9)
    usual = [sentence(rng, 30) for _ in range(100)]
    learned = language.learn_language
    assert learned([*usual, "a", "aa", "ab " * 20_000]).mean < 1.2 * learned(usual).mean


def test_learning_a_language_takes_little_memory():
    codes = np.frombuffer(("the cat sat on a mat " * 50_000).encode("utf-32-le"), np.uint32)
    tracemalloc.start()
    language.fit_model(codes, np.arange(0, len(codes), 2_000))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 64 * len(codes)


def test_shortened_texts_fill_the_room():
    texts = ["a" * 10, "", "b" * 5000, "c" * 300, "d" * 90]
    assert language.shortened(texts, 5400) == texts
    assert [len(t) for t in language.shortened(texts, 500)] == [10, 0, 200, 200, 90]


def test_quality_ranks_held_out_documents(spark):
    rng = random.Random(8)
    good, bad = lambda: sentence(rng, 60), lambda: " ".join(w.upper() + "!!" for w in sentence(rng, 60).split())
    rows = [(i, (bad if i % 4 == 0 else good)(), None, None) for i in range(400)]
    docs = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(200)] + [(3, None)], "doc_id long, quality int")
    ranker = quality.learn_quality(docs, labels)
    scored = quality.score_quality(docs.union(spark.createDataFrame([(999, None, None, None)], DOCS)), ranker, F.col("text")).collect()
    assert all((r.score >= quality.CUT_SCORE) == (r.doc_id % 4 != 0) for r in scored if 200 <= r.doc_id < 400)
    assert all(0 <= r.score <= 1 for r in scored)
    unlearned = quality.learn_quality(docs, labels.limit(0))
    assert set(unlearned.score(np.zeros((2, quality.N_FEATURES)))) == {0.5}


def test_quality_learns_from_every_labelled_document(spark):
    shape = "quality int, position long, features array<double>"
    good = spark.createDataFrame([(1, i, [float(i)]) for i in range(1, 38)], shape)
    bad = spark.createDataFrame([(0, i, [-float(i)]) for i in range(1, 6)], shape)
    for sides in ((good, bad, 37, 5), (bad, good, 5, 37)):
        pairs = quality.preference_pairs(*sides).collect()
        assert len(pairs) == 37 * quality.PARTNERS
        assert {r.good_x[0] for r in pairs} == {r.features[0] for r in sides[0].collect()}
        assert {r.bad_x[0] for r in pairs} == {r.features[0] for r in sides[1].collect()}


def _rows_shuffled(plan) -> int:
    """Rows that all shuffles of an executed physical plan have written."""
    children = plan.children()
    own = plan.metrics().apply("shuffleRecordsWritten").value() if plan.nodeName() == "Exchange" else 0
    return own + sum(_rows_shuffled(children.apply(i)) for i in range(children.size()))


@pytest.mark.parametrize("n_few", [5, 36, 100])
def test_quality_pairs_are_made_without_moving_each_of_them(spark, n_few):
    shape = "position long, features array<double>"
    many = spark.createDataFrame([(i, [float(i)]) for i in range(1, 301)], shape)
    few = spark.createDataFrame([(i, [-float(i)]) for i in range(1, n_few + 1)], shape)
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        pairs = quality.preference_pairs(many, few, 300, n_few)
        found = sorted((r.good_x[0], -r.bad_x[0]) for r in pairs.collect())
        moved = _rows_shuffled(pairs._jdf.queryExecution().executedPlan())
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    step = max(n_few // quality.PARTNERS, 1)
    assert found == sorted((i, (i + m * step) % n_few + 1) for i in range(1, 301) for m in range(quality.PARTNERS))
    assert 0 < moved <= 2 * 300 + n_few
