"""Languages of code-switched text, word by word, by a linear-chain conditional random field.

A word's score for each language sums the weights of its prefixes, suffixes, letter
n-grams and, as a lexicon entry, the whole word. Learned transitions tie neighbouring
words together, and the forward-backward algorithm gives every word's probabilities. A
document's language is the one that holds the largest share of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spreadlens.llm.samples import balanced_sample, remainder, within_bytes

UNKNOWN = "und"
BUCKETS = 1 << 17
#: Documents of each language that the model is fitted on.
SAMPLE = 300
#: Texts that are split at once, and words that are labelled at once.
TEXTS_AT_ONCE, WORDS_AT_ONCE = 500, 400_000
RESULT = "struct<lang: string, score: double, shares: map<string, double>>"


@dataclass
class Model:
    """Feature weights by hash bucket and transition scores between languages."""

    languages: list[str]
    weights: np.ndarray
    moves: np.ndarray


def features(word: str) -> list[int]:
    """Hash buckets of a lower-cased word's affixes, n-grams and lexicon entry; none without letters."""
    letters = word if word.isalpha() else "".join(filter(str.isalpha, word))
    if not letters:
        return []
    w = f"<{letters}>".encode()
    grams = [w, w[:4], w[:5], w[-4:], w[-5:], *(w[i : i + 3] for i in range(len(w) - 2))]
    return [crc32(g) % BUCKETS for g in grams]


def fit(texts: list[str], labels: list[str], length: int = 48, epochs: int = 3, rate: float = 0.3, seed: int = 7) -> Model:
    """A model from texts of one main language each.

    The texts are cut into spans of 4 to 24 words, and spans of all languages are joined at
    random to code-switched lines, from which both weights and transitions are learned.
    """
    languages, rng = sorted(set(labels)), np.random.default_rng(seed)
    spans, known, table = [], {}, []
    for text, label in zip(texts, labels):
        words, at = text.lower().split(), 0
        while at < len(words):
            step = int(rng.integers(4, 25))
            ids = []
            for word in words[at : at + step]:
                if word not in known:
                    known[word] = len(table)
                    table.append(np.array(features(word) + [BUCKETS]))
                ids.append(known[word])
            spans.append((ids, languages.index(label)))
            at += step
    rng.shuffle(spans)
    words = np.array([w for ids, _ in spans for w in ids], int)
    gold = np.array([y for ids, y in spans for _ in ids], int)
    n, k = len(words) // length, len(languages)
    model = Model(languages, np.zeros((BUCKETS + 1, k), np.float32), np.zeros((k, k)))  # the last row stays 0
    squares, eye = np.full(model.weights.shape, 1e-3, np.float32), np.eye(k)
    words, gold = words[: n * length].reshape(n, length), gold[: n * length].reshape(n, length)
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(n), max(1, n // 64)) if n else ():
            ids = [table[w] for w in words[rows].T.ravel()]
            flat, sizes = np.concatenate(ids), np.fromiter(map(len, ids), int, len(ids))
            scores = np.add.reduceat(model.weights[flat], np.cumsum(sizes) - sizes)
            emit, y = np.exp(scores - scores.max(1, keepdims=True)).reshape(length, len(rows), k), gold[rows].T
            move, ahead, back = np.exp(model.moves), np.empty_like(emit), np.ones_like(emit)
            for t in range(length):
                a = emit[t] * (ahead[t - 1] @ move if t else 1.0)
                ahead[t] = a / a.sum(1, keepdims=True)
            for t in reversed(range(length - 1)):
                b = (back[t + 1] * emit[t + 1]) @ move.T
                back[t] = b / b.sum(1, keepdims=True)
            chance = ahead * back
            slope = eye[y] - chance / chance.sum(2, keepdims=True)
            both = ahead[:-1, :, :, None] * move * (emit[1:] * back[1:])[:, :, None, :]
            both /= both.sum((2, 3), keepdims=True)
            seen = np.zeros((k, k))
            np.add.at(seen, (y[:-1], y[1:]), 1.0)
            model.moves += 2.0 * (seen - both.sum((0, 1))) / y[1:].size
            each = np.repeat(slope.reshape(-1, k) / len(rows), sizes, axis=0)
            change = np.column_stack([np.bincount(flat, c, BUCKETS + 1) for c in each.T]).astype(np.float32)
            change[-1] = 0
            squares += change**2
            model.weights += rate * change / np.sqrt(squares)
    return model


class Labeller:
    """Applies a model to texts; remembers the scores of words it has met."""

    def __init__(self, model: Model, remember: int = 300_000):
        self.model, self.move, self.remember = model, np.exp(model.moves).astype(np.float32), remember
        self.known: dict[str, int] = {}
        self.scores: list[np.ndarray] = []

    def _learn(self, words: list[str]) -> None:
        """Scores of new words, with a last column that is 1 where the word has letters."""
        ids = [features(w) + [BUCKETS] for w in words]
        sizes = np.fromiter(map(len, ids), int, len(ids))
        flat = np.fromiter((i for x in ids for i in x), int, int(sizes.sum()))
        sums = np.add.reduceat(self.model.weights[flat], np.cumsum(sizes) - sizes)
        emit = np.exp(np.maximum(sums - sums.max(1, keepdims=True), -30))
        start = len(self.known)
        self.known.update(zip(words, range(start, start + len(words))))
        self.scores.append(np.column_stack([emit, sizes > 1]).astype(np.float32))

    def shares(self, texts: list[str]) -> np.ndarray:
        """Each text's expected number of words in every language; words without letters do not count."""
        if len(self.known) > self.remember:
            self.known, self.scores = {}, []
        split = [t.lower().split() for t in texts]
        new = list({w for words in split for w in words}.difference(self.known))
        if new:
            self._learn(new)
        total = np.zeros((len(texts), len(self.model.languages)))
        order, at = sorted(range(len(texts)), key=lambda i: -len(split[i])), 0
        if self.scores:
            self.scores = [np.concatenate(self.scores)]
        while at < len(order) and split[order[at]]:
            end, words = at, 0
            while end < len(order) and (end == at or words + len(split[order[end]]) <= WORDS_AT_ONCE):
                words, end = words + len(split[order[end]]), end + 1
            total[order[at:end]] = self._forward_backward([split[i] for i in order[at:end] if split[i]], end - at)
            at = end
        return total

    def _forward_backward(self, lines: list[list[str]], n: int) -> np.ndarray:
        """Lines are ordered from long to short, so those with a t-th word always come first."""
        sizes = np.fromiter(map(len, lines), int, len(lines))
        rows = np.fromiter((self.known[w] for words in lines for w in words), int, int(sizes.sum()))
        scores = self.scores[0][rows]
        emit, counts = scores[:, :-1], scores[:, -1:]
        start, ahead = np.cumsum(sizes) - sizes, np.empty_like(emit)
        active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
        a = np.ones((len(lines), emit.shape[1]), np.float32)
        for t, k in enumerate(active):
            at = start[:k] + t
            a = (a[:k] @ self.move if t else a) * emit[at]
            a /= a.sum(1, keepdims=True)
            ahead[at] = a
        total, b = np.zeros((n, emit.shape[1])), np.ones((len(lines), emit.shape[1]), np.float32)
        for t in reversed(range(len(active))):
            k = active[t]
            at = start[:k] + t
            chance = ahead[at] * b[:k]
            total[:k] += counts[at] * chance / chance.sum(1, keepdims=True)
            b[:k] = (b[:k] * emit[at]) @ self.move.T
            b[:k] /= b[:k].sum(1, keepdims=True)
        return total


_kept: dict[str, Labeller] = {}


def _labeller(name: str, model: Model) -> Labeller:
    """The labeller of the model called ``name``, kept with its words while the Python worker lives."""
    if name not in _kept:
        _kept.clear()
        _kept[name] = Labeller(model)
    return _kept[name]


def train(docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang", each: int = SAMPLE) -> Model:
    """A model from a bounded sample of ``docs``: about ``each`` whole texts of every non-null language."""
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    got = sorted(within_bytes(balanced_sample(rows, "lang", "key", each).select("text", "lang")))
    return fit([r[0] for r in got], [r[1] for r in got])


def language(text: str | Column, model: Model) -> Column:
    """A struct of the main language, its share of the words (0 to 1), and the shares of all languages.

    Texts that are null or have no letter get ``und`` and 0, as do all where the model knows no language.
    """
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("shares", pa.map_(pa.string(), pa.float64()))])
    name = uuid4().hex

    def shares(texts: pa.Array) -> Iterator[np.ndarray]:
        labeller = _labeller(name, model)
        for at in range(0, len(texts), TEXTS_AT_ONCE):
            some = [t or "" for t in texts.slice(at, TEXTS_AT_ONCE).to_pylist()]
            yield from labeller.shares(some) if model.languages else np.zeros((len(some), 0))

    def of(texts: pa.Array) -> pa.Array:
        out = []
        for row in shares(texts):
            if not row.sum():
                out.append({"lang": UNKNOWN, "score": 0.0, "shares": []})
                continue
            share = np.minimum(row / row.sum(), 1.0).tolist()
            best = max(range(len(share)), key=share.__getitem__)
            out.append({"lang": model.languages[best], "score": share[best], "shares": [*zip(model.languages, share)]})
        return pa.array(out, kind)

    return arrow_udf(of, RESULT).asNondeterministic()(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's predicted language, learned from four fifths of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(True))
    model = train(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language("text", model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.shares")
