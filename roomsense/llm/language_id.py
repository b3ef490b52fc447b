"""Language identification: a linear-chain conditional random field labels every word of a text.

A word's scores come from hashed features of its letters (three-byte sequences, which at a word's
edge also see the space), its affixes and the word itself; learned transitions tie neighbouring
words together, so a text that switches between languages is labelled part by part. The marginal
probabilities of the forward-backward pass, summed over the words, give the text's language.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roomsense.llm.words import slices, text_bytes, word_bounds, words

UNKNOWN = "und"
FEATURE_BITS = 16
TEXTS_PER_LANGUAGE = 250
CHAIN = 48

_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[[9, 10, 11, 12, 13]] = 32


def _hashed(*parts: np.ndarray) -> np.ndarray:
    """Feature numbers of byte tuples or word hashes."""
    x = np.zeros(len(parts[0]), dtype=np.uint32)
    for part in parts:
        x = (x ^ part) * np.uint32(0x9E3779B1)
        x ^= x >> np.uint32(15)
    return (x >> np.uint32(32 - FEATURE_BITS)).astype(np.int64)


@dataclass
class Features:
    """Features of the words of several texts; ``letters`` holds those of word ``i`` from ``starts[i]`` on."""

    first: np.ndarray
    letters: np.ndarray
    starts: np.ndarray
    whole: np.ndarray

    def scores(self, weights: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros((0, weights.shape[1]), dtype=weights.dtype)
        return np.add.reduceat(weights[self.letters], self.starts) + weights[self.whole].sum(axis=0)


def word_features(column: pa.Array) -> Features:
    """Features of every word of every text of a column."""
    data, offsets = text_bytes(column)
    starts, ends, first = word_bounds(data, offsets)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Features(first, none, none, none.reshape(3, 0))
    padded = np.full(len(data) + 4, 32, dtype=np.uint32)
    padded[2:-2] = _LOWER[data]
    cuts = np.unique(offsets[(offsets > 0) & (offsets < len(data))])
    before, after = padded[1:-3].copy(), padded[3:-1].copy()
    before[cuts] = 32
    after[cuts - 1] = 32
    sizes = ends - starts
    bounds = np.cumsum(sizes) - sizes
    inside = np.arange(sizes.sum()) + np.repeat(starts - bounds, sizes)
    letters = _hashed(before[inside], padded[2:-2][inside], after[inside])
    at = lambda i: np.where((i >= starts) & (i < ends), padded[2:-2][np.clip(i, 0, len(data) - 1)], 32).astype(np.uint32)
    mark = lambda k: np.full(len(starts), k, dtype=np.uint32)
    prefix = _hashed(mark(1001), at(starts), at(starts + 1), at(starts + 2), at(starts + 3))
    suffix = _hashed(mark(1002), at(ends - 4), at(ends - 3), at(ends - 2), at(ends - 1))
    lexicon = _hashed(mark(1003), (words(column).hashes >> np.uint64(32)).astype(np.uint32))
    return Features(first, letters, bounds, np.stack([prefix, suffix, lexicon]))


def marginals(scores: np.ndarray, first: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains at once: word marginals and summed transition expectations.

    ``scores`` are the log scores of all words, ``first[i]:first[i + 1]`` those of chain ``i``. All
    chains advance together, longest first, so a step costs as much as there are chains that long.
    """
    counts = np.diff(first)
    order = np.argsort(-counts, kind="stable")
    heads, counts = first[:-1][order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    alive = np.searchsorted(-counts, -np.arange(longest), side="left")
    seen = np.exp(scores - scores.max(axis=1, keepdims=True)) if len(scores) else scores
    move = np.exp(transitions)
    ahead = np.empty_like(seen)
    state = None
    for t in range(longest):
        at = heads[: alive[t]] + t
        state = seen[at] if state is None else (state[: alive[t]] @ move) * seen[at]
        state /= state.sum(axis=1, keepdims=True)
        ahead[at] = state
    out, expected = ahead.copy(), np.zeros_like(move)
    behind = np.zeros((0, seen.shape[1]), dtype=seen.dtype)
    for t in range(longest - 1, 0, -1):
        at = heads[: alive[t]] + t
        behind = np.concatenate([behind, np.ones((alive[t] - len(behind), seen.shape[1]), seen.dtype)]) * seen[at]
        both = ahead[at - 1].T @ (behind / ((ahead[at - 1] @ move) * behind).sum(axis=1, keepdims=True))
        expected += both * move
        behind = behind @ move.T
        behind /= behind.sum(axis=1, keepdims=True)
        out[at - 1] *= behind
    out /= out.sum(axis=1, keepdims=True)
    return out, expected


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Marginals of every word of every text, and the number of the first word of each."""
        scores, first = [np.zeros((0, len(self.languages)), np.float32)], [np.zeros(1, np.int64)]
        for part in slices(iter([pa.RecordBatch.from_arrays([column], ["text"])]), "text"):
            found = word_features(part.column("text"))
            scores.append(found.scores(self.weights))
            first.append(first[-1][-1] + found.first[1:])
        first = np.concatenate(first)
        return marginals(np.concatenate(scores), first, self.transitions)[0], first


def train(texts: list[str], labels: list[str], epochs: int = 3, rate: float = 0.15, seed: int = 7) -> LanguageModel:
    """Fit by stochastic gradient steps on chains spliced from passages of different languages.

    The passages are consecutive words of the given texts; splicing them teaches the transitions
    how often a text stays in its language.
    """
    names = tuple(sorted(set(labels)))
    rng = np.random.default_rng(seed)
    found = word_features(pa.array(texts, pa.string()))
    of_word = np.repeat([names.index(x) for x in labels], np.diff(found.first))
    cuts = np.unique(np.concatenate([found.first, np.arange(0, len(of_word), 16)]))[:-1]
    passages = np.split(np.arange(len(of_word)), cuts[1:])
    sizes = np.diff(np.append(found.starts, len(found.letters)))
    weights = np.zeros((1 << FEATURE_BITS, len(names)), dtype=np.float32)
    squares = np.full(len(weights), 1e-3, dtype=np.float32)
    transitions = np.zeros((len(names), len(names)), dtype=np.float32)
    for _ in range(epochs if len(of_word) else 0):
        mixed = np.concatenate([passages[i] for i in rng.permutation(len(passages))])
        for chosen in np.array_split(mixed, max(1, len(mixed) // 8192)):
            count, bounds = sizes[chosen], np.cumsum(sizes[chosen]) - sizes[chosen]
            letters = found.letters[np.arange(count.sum()) + np.repeat(found.starts[chosen] - bounds, count)]
            part = Features(np.append(np.arange(0, len(chosen), CHAIN), len(chosen)), letters, bounds, found.whole[:, chosen])
            likely, expected = marginals(part.scores(weights), part.first, transitions)
            truth = np.eye(len(names), dtype=np.float32)[of_word[chosen]]
            error = (truth - likely) / len(chosen)
            numbers = np.concatenate([letters, part.whole.ravel()])
            errors = np.concatenate([np.repeat(error, count, axis=0), np.tile(error, (len(part.whole), 1))])
            step = np.stack([np.bincount(numbers, errors[:, k], len(weights)) for k in range(len(names))], axis=1)
            squares += (step * step).sum(axis=1)
            weights += (rate * step / np.sqrt(squares)[:, None]).astype(np.float32)
            inner = np.setdiff1d(np.arange(1, len(chosen)), part.first)
            actual = np.zeros_like(transitions)
            np.add.at(actual, (of_word[chosen][inner - 1], of_word[chosen][inner]), 1)
            transitions += rate * 10 * (actual - expected) / len(chosen)
    return LanguageModel(names, weights, transitions)


def fit_languages(docs: DataFrame, text: str = "text", key: str = "doc_id", lang: str = "lang", per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on up to ``per_language`` whole texts of each language, chosen by a hash of their key."""
    chance = F.xxhash64(F.col(key))
    ranked = docs.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(F.col(key), F.col(lang), chance.alias("chance"))
    place = F.row_number().over(Window.partitionBy(lang).orderBy("chance", key))
    chosen = ranked.select(key, place.alias("place")).where(F.col("place") <= per_language).select(key).distinct()
    rows = docs.where(F.col(lang).isNotNull()).select(key, lang, text).join(F.broadcast(chosen), key).orderBy(key).collect()
    return train([r[2] or "" for r in rows], [r[1] for r in rows])


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key, lang_pred, score`` of every row: the language with the largest share of the words and that share.

    A text that is null or has no letter is ``und`` with score 0, and so is every text if the model
    knows no language. Other columns are ignored.
    """

    def run(column: pa.Array) -> pa.Array:
        labels, shares = [None] * len(column), np.zeros(len(column))
        if model.languages and len(column):
            likely, first = model.label(column)
            total = np.diff(np.concatenate([np.zeros((1, len(model.languages))), np.cumsum(likely, axis=0, dtype=np.float64)])[first], axis=0)
            best = total.argmax(axis=1)
            labels = np.array(model.languages, dtype=object)[best]
            shares = total[np.arange(len(best)), best] / np.maximum(np.diff(first), 1)
        return pa.StructArray.from_arrays([pa.array(labels, pa.string()), pa.array(np.clip(shares, 0, 1))], ["lang", "share"])

    spoken = F.col(text).rlike(r"\p{L}") & F.lit(bool(model.languages))
    found = docs.select(key, F.coalesce(spoken, F.lit(False)).alias("spoken"), F.arrow_udf(run, "lang string, share double")(text).alias("found"))
    return found.select(
        key,
        F.when(F.col("spoken"), F.col("found.lang")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(F.col("spoken"), F.col("found.share")).otherwise(0.0).alias("score"),
    )
