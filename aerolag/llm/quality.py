"""Rank documents by quality with a Bradley-Terry model learned from preference pairs.

A document labelled good is preferred to one labelled bad. The model scores a document
by a weighted sum of surface features, and the weights minimise the logistic loss on the
feature differences of such pairs. The cut between good and bad is the quantile of the
scores that matches the labelled share of bad documents. Every labelled document counts
in the pairs, the scales of the features and the cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.operators.positions import in_random_order
from aerolag.session import broadcast_if_small, written_once
from aerolag.sources.tables import read_table

# Pairs that each document of the more frequent label is in; those of the other label are in more.
PARTNERS = 12
# Score that the cut between bad and good documents gets.
CUT_SCORE = 0.3

LOWER, UPPER, DIGIT, SPACE, LINE, STOP, SHOUT, BAR, SYMBOL, OTHER = range(10)


def _byte_classes() -> np.ndarray:
    classes = np.full(256, OTHER, dtype=np.uint8)
    for kind, members in (
        (SYMBOL, bytes(range(33, 48)) + b":;<=>?@[\\]^_`{}~"),
        (LOWER, bytes(range(97, 123))),
        (UPPER, bytes(range(65, 91))),
        (DIGIT, b"0123456789"),
        (SPACE, b" \t"),
        (LINE, b"\r\n"),
        (STOP, b".,;:'\"-()"),
        (SHOUT, b"!?"),
        (BAR, b"|"),
    ):
        classes[list(members)] = kind
    return classes


BYTE_CLASS = _byte_classes()
N_FEATURES = 15


def text_features(text: str | None) -> np.ndarray:
    """Surface features of one whole text; an empty or null text gives zeros.

    Shares of byte classes among all that is not blank, the share of capitals among
    letters, length, word length, and how much words repeat, also right after another.
    """
    out = np.zeros(N_FEATURES)
    words = text.split() if text else []
    if not words:
        return out
    counts = np.bincount(BYTE_CLASS[np.frombuffer(text.encode("utf-8", "replace"), np.uint8)], minlength=10)
    solid = counts.sum() - counts[SPACE] - counts[LINE]
    out[:8] = counts[[UPPER, DIGIT, STOP, SHOUT, BAR, SYMBOL, OTHER, LINE]] / max(solid, 1)
    out[8] = counts[UPPER] / max(counts[UPPER] + counts[LOWER], 1)
    out[9] = np.log1p(len(words)) / 10
    out[10] = min(solid / len(words), 50) / 10
    out[11] = len(set(words)) / len(words) ** 0.9
    repeats = sum(map(str.__eq__, words, words[1:])) / len(words)
    # Square roots make a small share of junk in a long text count.
    out[12:15] = np.sqrt([repeats, out[4], out[3] + out[5]])
    return out


@dataclass(frozen=True)
class PairwiseRanker:
    """Weights on standardised features, and the raw score of the cut."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    cut: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return ((features - self.mean) / self.scale) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; the cut gets ``CUT_SCORE``."""
        z = self.raw(features) - self.cut + np.log(CUT_SCORE / (1 - CUT_SCORE))
        return 1 / (1 + np.exp(-np.clip(z, -500, 500)))


def preference_pairs(good: DataFrame, bad: DataFrame, n_good: int, n_bad: int) -> DataFrame:
    """Pairs of ``good_x`` and ``bad_x`` in which every document of both labels takes part.

    Both sides are numbered from 1 in random order by ``position``. Each document of the
    longer side meets ``PARTNERS`` documents, so that pairs grow with the documents alone.

    The partners of a document lie ``step`` places apart. Documents of the shorter side that do
    are brought together first, and a document of the longer side meets its partners at one or
    two such groups, so features are moved once or twice and not once for every pair.
    """
    (many, n_many, few, n_few) = (good, n_good, bad, n_bad) if n_good >= n_bad else (bad, n_bad, good, n_good)
    step = max(n_few // PARTNERS, 1)
    places = F.transform(F.sequence(F.lit(0), F.lit(PARTNERS - 1)), lambda i: F.pmod(F.col("position") + i * step, F.lit(n_few)))
    dealt = many.select("position", F.col("features").alias("x"), places.alias("places"))
    dealt = dealt.withColumn("group", F.explode(F.array_distinct(F.transform("places", lambda p: p % step))))
    place = F.col("position") - 1
    groups = few.groupBy((place % step).alias("group")).agg(F.array_sort(F.collect_list(F.struct(place.alias("place"), F.col("features").alias("y")))).alias("members"))
    met = dealt.join(groups, "group").withColumn("met", F.explode(F.filter("places", lambda p: p % step == F.col("group"))))
    pairs = met.select("position", "x", F.get("members", F.floor(F.col("met") / step).cast("int"))["y"].alias("y"))
    sides = ("x", "y") if n_good >= n_bad else ("y", "x")
    return pairs.select("position", F.col(sides[0]).alias("good_x"), F.col(sides[1]).alias("bad_x"))


def fit_ranker(known: DataFrame, seed: int = 11) -> PairwiseRanker:
    """Bradley-Terry fit on pairs of one good and one bad document of ``known``.

    ``known`` has ``quality``, 1 or 0, and ``features``. Without good or without bad
    documents there are no pairs: all weights are 0 and every score is 0.5.
    """
    places = range(N_FEATURES)
    sizes = {r["quality"]: r["n"] for r in known.groupBy("quality").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(sizes) < 2:
        return PairwiseRanker(np.zeros(N_FEATURES), np.ones(N_FEATURES), np.zeros(N_FEATURES), float(np.log(CUT_SCORE / (1 - CUT_SCORE))))
    x = [F.get("features", F.lit(i)) for i in places]
    shape = known.agg(*[F.avg(v) for v in x], *[F.stddev_pop(v) for v in x]).first()
    mean, scale = np.array(shape[:N_FEATURES]), np.maximum(shape[N_FEATURES:], 1e-6)

    good, bad = (in_random_order(known.where(F.col("quality") == q), F.xxhash64("features", F.lit(seed)), f"quality-{q}") for q in (1, 0))
    # Every other pair is turned round, so that both outcomes occur.
    outcome = F.pmod("position", F.lit(2)).cast("double")
    gaps = [(F.get("good_x", F.lit(i)) - F.get("bad_x", F.lit(i))) * (2 * outcome - 1) / float(scale[i]) for i in places]
    pairs = preference_pairs(good, bad, sizes[1], sizes[0]).select(array_to_vector(F.array(*gaps)).alias("gap"), outcome.alias("outcome"))
    fit = LogisticRegression(featuresCol="gap", labelCol="outcome", fitIntercept=False, standardization=False, regParam=1e-3)
    weights = fit.fit(pairs).coefficients.toArray()

    raw = sum((v - float(mean[i])) / float(scale[i]) * float(weights[i]) for i, v in enumerate(x))
    ranked = in_random_order(known.select(raw.alias("raw")), F.col("raw"), "quality-scores")
    cut = ranked.where(F.col("position").isin(sizes[0], sizes[0] + 1)).agg(F.avg("raw")).first()[0]
    return PairwiseRanker(mean, scale, weights, float(cut))


def with_features(docs: DataFrame, text_col: str) -> DataFrame:
    """Add ``features``, computed from whole texts."""

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(t) for t in texts], dtype=object)

    return docs.withColumn("features", features(F.col(text_col)))


def learn_quality(docs: DataFrame, labels: DataFrame, seed: int = 11) -> PairwiseRanker:
    """Fit on all labelled documents, whose features are computed once.

    ``docs`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id`` and ``quality``, where
    1 is good, 0 is bad and anything else is ignored.
    """
    labelled = broadcast_if_small(labels.where("quality in (0, 1)").select("doc_id", "quality"))
    known = with_features(docs.select("doc_id", "text").join(labelled, "doc_id"), "text")
    return fit_ranker(written_once(known.select("quality", "features"), "labelled-features"), seed)


def score_quality(docs: DataFrame, ranker: PairwiseRanker, text: Column) -> DataFrame:
    """All rows and columns of ``docs`` with ``score`` (replacing a column of that name).

    Every text gets a score: null and empty texts that of a text without features.
    """

    @F.pandas_udf("double")
    def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            features = np.array([text_features(t) for t in texts]).reshape(-1, N_FEATURES)
            yield pd.Series(ranker.score(features))

    return docs.withColumn("score", scored(text))


def documents_scored_for_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out from learning."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    ranker = learn_quality(docs, labels.where(~held_out))
    scored = score_quality(docs, ranker, F.col("text"))
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= CUT_SCORE).cast("int").alias("predicted"))
