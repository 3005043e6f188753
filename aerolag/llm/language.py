"""Language identification with interpolated Kneser-Ney character language models.

One model per language gives every character a probability from the characters before
it. A text belongs to the language whose model needs the fewest bits per character. Each
model also knows what its own texts cost; a text that costs far more is rejected.

Texts are read as lower-case letters, with every run of anything else as one blank, so
that digits, markup and punctuation say nothing about a language.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolag.sources.tables import read_table

ORDER = 5
# Labelled texts per language that the models are learned from, and characters read of
# them in all: the bounds of the models' size.
TEXTS_PER_LANGUAGE = 1_500
CHARS_PER_LANGUAGE = 3_000_000
# What pieces of these sizes cost is measured on texts of a language that its model hasn't read. A text
# is rejected when it costs more than pieces of its length do, counted from their median: by REJECT_BEYOND
# times what the costliest twentieth costs more, and by LEAST_EXCESS per character in any case.
PIECE_SIZES = (3, 6, 12, 25, 50, 100, 200, 400, 800)
PIECES = 1_000
REJECT_BEYOND = 5.0
LEAST_EXCESS = 0.75
UNDETERMINED = "und"

BLANK = 1
_MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def letter_codes() -> np.ndarray:
    """Code of each character below 0x10000: the lower-case letter, or a blank."""
    table = np.full(0x10000, BLANK, dtype=np.uint32)
    for c in range(0x10000):
        if chr(c).isalpha():
            low = chr(c).lower()
            table[c] = ord(low) if len(low) == 1 else c
    return table


def as_codes(texts: Iterable[str | None], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of codes, and where each text starts in it.

    Every text starts with a blank, and blanks never follow each other. Letters beyond
    0x10000 keep their own code.
    """
    parts = [np.frombuffer((" " + (t or "")).encode("utf-32-le", "replace"), np.uint32) for t in texts]
    lengths = np.array([len(p) for p in parts], dtype=np.int64)
    chars = np.concatenate(parts) if parts else np.zeros(0, np.uint32)
    codes = np.where(chars < 0x10000, table[np.minimum(chars, 0xFFFF)], chars)
    first = np.zeros(len(codes), dtype=bool)
    starts = np.cumsum(lengths) - lengths
    first[starts] = True
    kept = (codes != BLANK) | first
    kept[1:] |= codes[:-1] != BLANK
    upto = np.concatenate([[0], np.cumsum(kept)])
    return codes[kept], upto[starts]


def gram_hashes(codes: np.ndarray, starts: np.ndarray, order: int) -> list[np.ndarray]:
    """For n = 1 to ``order``: the hash of the n codes that end at each position.

    Where a text has fewer codes before a position, the hash covers what there is.
    """
    mixed, inside = _mixed_codes(codes, starts, order)
    hashes = [mixed]
    for n in range(1, order):
        hashes.append(_longer(hashes[-1], mixed, inside, n))
    return hashes


def _mixed_codes(codes: np.ndarray, starts: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each code alone, and how many codes its text has before it, ``order`` at most."""
    mixed = codes.astype(np.uint64)
    mixed += np.uint64(1)
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(29)
    inside = np.full(len(codes), order, dtype=np.uint8)
    for n in reversed(range(order)):
        at = starts + n
        inside[at[at < np.append(starts[1:], len(codes))]] = n
    return mixed, inside


def _longer(hashes: np.ndarray, mixed: np.ndarray, inside: np.ndarray, n: int) -> np.ndarray:
    """Hashes of ``n`` + 1 codes: those of the last ``n``, mixed with the code before them."""
    longer = np.zeros_like(mixed)
    longer[n:] = mixed[:-n]
    _mix_in(longer, hashes, n)
    short = inside < n
    longer[short] = hashes[short]
    return longer


def _mix_in(before: np.ndarray, hashes: np.ndarray, n: int) -> None:
    before += np.uint64(n)
    before ^= hashes
    before *= _STEP
    before ^= before >> np.uint64(32)


def _hashes_at(at: np.ndarray, mixed: np.ndarray, inside: np.ndarray, order: int) -> list[np.ndarray]:
    """``gram_hashes`` at some places only."""
    hashes = [mixed[at]]
    for n in range(1, order):
        longer = mixed[np.maximum(at - n, 0)]
        _mix_in(longer, hashes[-1], n)
        hashes.append(np.where(inside[at] >= n, longer, hashes[-1]))
    return hashes


def _distinct(hashes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Different ``wanted`` hashes in rising order, the first place of each, and how often it occurs.

    They are sorted in eight ranges, one after the other, to need less memory.
    """
    ranges = (hashes >> np.uint64(61)).astype(np.uint8)
    found = []
    for r in range(8):
        at = np.flatnonzero((ranges == r) & wanted)
        values, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
        found.append((values, at[first], counts))
    values, first, counts = map(np.concatenate, zip(*found))
    return values, first, counts


@dataclass
class CharacterModel:
    """Log probabilities of the seen n-grams and back-off weights of their contexts, for
    each length in an array sorted by hash."""

    grams: list[np.ndarray]
    gram_logs: list[np.ndarray]
    contexts: list[np.ndarray]
    context_logs: list[np.ndarray]
    unseen_log: float
    # What the language's own texts cost per character, and the most that a text may cost by its letters.
    mean: float = 0.0
    letters: np.ndarray | None = None
    limits: np.ndarray | None = None

    def logs(self, hashes: list[np.ndarray], context_hashes: list[np.ndarray]) -> np.ndarray:
        """Log probability of the last code of each n-gram, given the codes before it."""
        out = np.full(len(hashes[0]), self.unseen_log)
        for n in range(len(self.grams)):
            if n:
                out += _looked_up(self.contexts[n], self.context_logs[n], context_hashes[n], 0.0)
            out = _looked_up(self.grams[n], self.gram_logs[n], hashes[n], out)
        return out


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise) -> np.ndarray:
    if not len(keys):
        return np.broadcast_to(otherwise, wanted.shape).copy()
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


def fit_model(codes: np.ndarray, starts: np.ndarray, order: int = ORDER) -> CharacterModel:
    """Interpolated Kneser-Ney estimates with one discount per n-gram length.

    The longest n-grams count how often they occur; shorter ones count the different
    characters seen before them.
    """
    mixed, inside = _mixed_codes(codes, starts, order)
    hashes = mixed
    model = CharacterModel([], [], [], [], float(-np.log(max(len(np.unique(codes)), 1) + 1)))
    for n in range(order):
        if n < order - 1:  # one occurrence of each longer n-gram that ends like this one
            longer = _longer(hashes, mixed, inside, n + 1)
            _, at, _ = _distinct(longer, np.True_)
            at = np.sort(at[inside[at] >= n])
            grams, first, counts = np.unique(hashes[at], return_index=True, return_counts=True)
            at, hashes = at[first], longer
        else:
            grams, at, counts = _distinct(hashes, inside >= n)
        before = _contexts(at, _hashes_at(np.maximum(at - 1, 0), mixed, inside, max(n, 1)))
        known, inverse, kinds = np.unique(before[n], return_inverse=True, return_counts=True)
        total = np.bincount(inverse, counts, len(known))
        once, twice = (counts == 1).sum(), (counts == 2).sum()
        discount = once / (once + 2 * twice) if once and twice else 0.5
        rest = np.log(discount * kinds / total) if len(known) else np.zeros(0)
        lower = np.full(len(grams), model.unseen_log)
        if n:
            lower = model.logs(_hashes_at(at, mixed, inside, n), before[:n])
        share = np.maximum(counts - discount, 0) / total[inverse] if len(grams) else np.zeros(0)
        model.gram_logs.append(np.log(share + np.exp(rest[inverse] + lower)) if len(grams) else share)
        model.grams.append(grams)
        model.contexts.append(known)
        model.context_logs.append(rest)
        if n == 0 and len(rest):
            model.unseen_log += float(rest[0])
    return model


def _contexts(at: np.ndarray, before: list[np.ndarray]) -> list[np.ndarray]:
    """Hash of the codes before the last one, for each n-gram length, given the hashes one place before ``at``."""
    none = np.zeros(len(at), dtype=np.uint64)
    return [none, *(np.where(at > 0, hashes, none) for hashes in before)]


@dataclass
class LanguageIdentifier:
    """One model per language, in the order of ``languages``."""

    languages: list[str]
    models: list[CharacterModel]
    order: int = ORDER


class _Costs:
    """Scores texts, remembering the costs of n-grams it has met.

    Natural text repeats its n-grams, so most characters need one look into a table
    instead of a search per language and length. The table has a fixed size; n-grams
    that share a place replace each other.
    """

    BITS = 20

    def __init__(self, identifier: LanguageIdentifier):
        self.identifier = identifier
        self.table = letter_codes()
        self.keys = np.zeros(1 << self.BITS, dtype=np.uint64)
        self.values = np.zeros((1 << self.BITS, len(identifier.models)), dtype=np.float32)

    def per_character(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean cost in nats per character for each text and language; letters per text."""
        languages = len(self.identifier.models)
        costs, letters = np.zeros((len(texts), languages)), np.zeros(len(texts), dtype=np.int64)
        codes, starts = as_codes(texts, self.table)
        if not len(codes):
            return costs, letters
        hashes = gram_hashes(codes, starts, self.identifier.order)
        longest = hashes[-1]
        place = (longest >> np.uint64(64 - self.BITS)).astype(np.int64)
        missed = np.flatnonzero(self.keys[place] != longest)
        values = self.values[place]
        if len(missed):
            new, at, inverse = np.unique(longest[missed], return_index=True, return_inverse=True)
            at = missed[at]
            grams, contexts = [h[at] for h in hashes], _contexts(at, [h[np.maximum(at - 1, 0)] for h in hashes[:-1]])
            found = np.stack([-m.logs(grams, contexts) for m in self.identifier.models], 1)
            values[missed] = found[inverse]
            self.keys[place[at]] = new
            self.values[place[at]] = found
            # Of n-grams with one place the last stays; its value must be the last as well.
            self.values[place[at]] = found[np.searchsorted(new, self.keys[place[at]])]
        lengths = np.diff(np.append(starts, len(codes)))
        costs = np.add.reduceat(values, starts, axis=0, dtype=np.float64) / lengths[:, None]
        letters = np.add.reduceat((codes != BLANK).astype(np.int64), starts)
        return costs, letters


def shortened(texts: list[str], chars: int, seed: int = 5) -> list[str]:
    """All texts, with at most ``chars`` characters in all, or one each if that is more.

    When they have more, the longest ones give a piece from a random place, all of one
    length, so that no text keeps another from being read.
    """
    sizes = np.sort([len(t) for t in texts])
    # What each text could have if all shorter ones were read in full.
    shares = (chars - (np.cumsum(sizes) - sizes)) // np.arange(len(sizes), 0, -1)
    cut = np.flatnonzero(sizes > shares)
    if not len(cut):
        return texts
    piece, rng = max(int(shares[cut[0]]), 1), np.random.default_rng(seed)
    starts = [int(rng.integers(0, max(len(t) - piece, 0) + 1)) for t in texts]
    return [t[at : at + piece] for t, at in zip(texts, starts)]


def learn_language(texts: list[str], order: int = ORDER) -> CharacterModel | None:
    """Fit a model on the texts of one language; None if they hold no letter.

    Three quarters of the texts give the model, the rest shows what its own texts cost.
    """
    texts, table = sorted(texts), letter_codes()
    held = texts[::4] if len(texts) >= 8 else texts
    rest = [t for i, t in enumerate(texts) if i % 4] if len(texts) >= 8 else texts
    model = fit_model(*as_codes(shortened(rest, CHARS_PER_LANGUAGE), table), order)
    scorer = _Costs(LanguageIdentifier([""], [model], order))
    own = []
    for at in _groups(pd.Series(held)):
        costs, letters = scorer.per_character(held[at])
        own.append(costs[letters > 0, 0])
    own = np.concatenate(own)
    if not len(own):
        return None
    model.mean = float(np.median(own))
    model.letters, model.limits = _limits(scorer, [t for t in held if any(map(str.isalpha, t))])
    return model


def _limits(scorer: _Costs, held: list[str], seed: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Letters of a text, rising, and the cost per character beyond which such a text is rejected."""
    rng, found = np.random.default_rng(seed), {}
    for size in PIECE_SIZES:
        long_enough = [t for t in held if len(t) >= size] or (held if size == PIECE_SIZES[0] else [])
        if not long_enough:
            break
        picked = [long_enough[i] for i in rng.integers(0, len(long_enough), PIECES)]
        starts = [int(rng.integers(0, max(len(t) - size, 0) + 1)) for t in picked]
        costs, letters = scorer.per_character([t[at : at + size] for t, at in zip(picked, starts)])
        own = costs[letters > 0, 0]
        if len(own):
            middle, high = np.quantile(own, [0.5, 0.95])
            found[float(np.median(letters[letters > 0]))] = middle + max(REJECT_BEYOND * (high - middle), LEAST_EXCESS)
    return np.array(sorted(found)), np.array([found[n] for n in sorted(found)])


def learn_languages(examples: DataFrame, order: int = ORDER) -> LanguageIdentifier:
    """Fit one model per value of ``lang`` on ``text``, both non-null, each in a task of its own.

    Only finished models come back: about 2 MB for each language.
    """

    def learned(rows: pd.DataFrame) -> pd.DataFrame:
        model = learn_language(rows.text.tolist(), order)
        return pd.DataFrame({"lang": rows.lang.iloc[:1], "model": [pickle.dumps(vars(model)) if model else None]})

    found = examples.select("lang", "text").groupBy("lang").applyInPandas(learned, "lang string, model binary").where("model is not null").collect()
    found.sort(key=lambda r: r["lang"])
    return LanguageIdentifier([r["lang"] for r in found], [CharacterModel(**pickle.loads(r["model"])) for r in found], order)


def identify_languages(docs: DataFrame, identifier: LanguageIdentifier, text: Column) -> DataFrame:
    """All rows of ``docs`` with a struct ``language`` of ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the share of the best language when costs are weighed against each
    other, from 0 to 1. Null texts and texts without a letter get ``und``, score 0, and
    are rejected, as is every text where no language has been learned. Ties go to the
    language that comes first by name.
    """
    @F.pandas_udf("lang_pred string, score double, rejected boolean")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _Costs(identifier) if identifier.models else None
        for texts in batches:
            found = [_identified(scorer, texts.iloc[at].tolist()) for at in _groups(texts)] if len(texts) else []
            yield pd.concat(found, ignore_index=True) if found else _identified(None, [])

    return docs.withColumn("language", identified(text))


def _groups(texts: pd.Series, chars: int = 1_000_000) -> list[slice]:
    """Runs of texts of about ``chars`` characters, to bound the memory of a step."""
    sizes = np.cumsum([len(t) if t else 0 for t in texts]) // chars
    bounds = [0, *(np.flatnonzero(np.diff(sizes)) + 1), len(texts)]
    return [slice(a, b) for a, b in zip(bounds, bounds[1:])]


def _identified(scorer: _Costs | None, texts: list[str | None]) -> pd.DataFrame:
    if scorer is None or not texts:
        return pd.DataFrame({"lang_pred": [UNDETERMINED] * len(texts), "score": [0.0] * len(texts), "rejected": [True] * len(texts)})
    costs, letters = scorer.per_character(texts)
    models = scorer.identifier.models
    best, rows = costs.argmin(1), np.arange(len(texts))
    # Evidence grows with the text, up to where any doubt is gone.
    weighed = np.exp(-(costs - costs.min(1, keepdims=True)) * np.minimum(letters, 200)[:, None])
    limits = np.stack([np.interp(np.log(np.maximum(letters, 1)), np.log(m.letters), m.limits) for m in models], 1)
    none = letters == 0
    return pd.DataFrame(
        {
            "lang_pred": np.where(none, UNDETERMINED, np.array(scorer.identifier.languages, dtype=object)[best]),
            "score": np.where(none, 0.0, weighed[rows, best] / weighed.sum(1)),
            "rejected": none | (costs[rows, best] > limits[rows, best]),
        }
    )


def labelled_sample(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE, seed: int = 5) -> DataFrame:
    """At most about ``texts_per_language`` texts of each ``lang``, drawn by hashed id."""
    labelled = docs.where("text is not null and lang is not null")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.lit(float(texts_per_language)) / F.col("n")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1_000_003)) / F.lit(1_000_003.0)
    return labelled.join(F.broadcast(counts), "lang").where(draw < share).select("lang", F.substring("text", 1, CHARS_PER_LANGUAGE).alias("text"))


def held_out_third(doc_id: Column) -> Column:
    """Whether a document is kept from learning, so that accuracy can be measured on it."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def with_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that aren't held out, then identify all of them."""
    identifier = learn_languages(labelled_sample(docs.where(~held_out_third(F.col("doc_id"))).select("doc_id", "text", "lang")))
    return identify_languages(docs, identifier, F.col("text"))


def documents_with_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return with_languages(docs).select("doc_id", held_out_third(F.col("doc_id")).alias("held_out"), "language.lang_pred", "language.score", "language.rejected")
