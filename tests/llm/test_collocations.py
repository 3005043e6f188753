"""Phrase mining against counting all phrases on the driver. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from aerolag.llm import collocations as co


def counted_plainly(rows, longest=3, least=10, covered=50, top=2000):
    counts, sizes = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = (text or "").translate({c: c + 32 for c in range(65, 91)})
        for piece in re.split("[.,;:!?\n-\r]", lower):
            words = re.findall("[^ \t]+", piece)
            sizes[lang] += len(words)
            for size in range(1, longest + 1):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    phrases = {p: n for p, n in counts.items() if len(p) > 2 and n >= least}
    parts = {(p[0], *p[i : i + m]): 0 for p in phrases for m in range(2, len(p) - 1) for i in range(1, len(p) - m + 1)}
    for p, n in phrases.items():
        for m in range(2, len(p) - 1):
            for i in range(1, len(p) - m + 1):
                parts[(p[0], *p[i : i + m])] = max(parts[(p[0], *p[i : i + m])], n)
    out = {}
    for p, a in phrases.items():
        if 100 * parts.get(p, 0) >= covered * a and p in parts:
            continue
        cuts = [(counts[p[: k + 1]], counts[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1)]
        l, r = min(cuts, key=lambda c: 1_000_000 * a * a // (c[0] * c[1]))
        out.setdefault(p[0], []).append((-(1_000_000 * a * a // (l * r)), -a, " ".join(p[1:]).encode(), l, r))
    return {(lang, i + 1, q[2].decode(), -q[1], q[3], q[4], sizes[lang], -q[0]) for lang, found in out.items() for i, q in enumerate(sorted(found)[:top])}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(7)
    words = ["New", "york", "city", "the", "of", "a", "é", "日本", "x" * 300, "ZÉ", " ", "\x00", "b"]
    joints = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "!", "\r\n"]
    texts = ["".join(rng.choice(words) + rng.choice(joints) for _ in range(rng.randrange(80))) for _ in range(400)]
    return [(t, rng.choice(["en", "en", "en", "de", None, ""])) for t in texts] + [(texts[0], "en")] * 40 + [(None, "en"), ("", "fr"), (". ,", None)]


@pytest.mark.parametrize("step,together", [(1 << 20, 1 << 20), (50, 300)])
def test_phrases_equal_plain_counts(spark, rows, monkeypatch, step, together):
    monkeypatch.setattr(co, "STEP_BYTES", step)
    monkeypatch.setattr(co, "TOGETHER", together)
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, key int")
    found = {tuple(r) for r in co.mine_collocations(docs, F.col("text"), F.col("lang")).collect()}
    assert found == counted_plainly(rows)


def test_longer_phrases_and_few_results(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string")
    found = {tuple(r) for r in co.mine_collocations(docs, F.col("text"), F.col("lang"), longest=4, least=6, covered=80, top=7).collect()}
    assert found == counted_plainly(rows, 4, 6, 80, 7)


def test_no_phrases(spark):
    docs = spark.createDataFrame([("a b", "en"), (None, None)], "text string, lang string")
    assert co.mine_collocations(docs, F.col("text"), F.col("lang")).count() == 0
    assert co.mine_collocations(docs.limit(0), F.col("text"), F.col("lang")).count() == 0


def test_scores_beyond_64_bits(spark):
    phrases = spark.createDataFrame([([1, 2], 3 * 10**12)], "words array<long>, a long")
    known = spark.createDataFrame([([1], 4 * 10**12), ([2], 3 * 10**12)], "words array<long>, n long")
    assert co._scored(phrases, known).first().score == 750_000


def test_quicksort_counts_equal_suffixes():
    rng = np.random.default_rng(1)
    words, weights = rng.integers(0, 5, (3, 5_000)).astype(np.uint64), rng.integers(1, 4, 5_000)
    found, n = co.frequent_runs(words, weights, 90)
    expected = Counter()
    for w, weight in zip(words.T.tolist(), weights.tolist()):
        expected[tuple(w)] += weight
    assert {tuple(w): c for w, c in zip(words[:, found].T.tolist(), n.tolist())} == {w: c for w, c in expected.items() if c >= 90}
