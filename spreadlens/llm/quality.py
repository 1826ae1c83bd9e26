"""Text quality by a factorisation machine over words, structure and length.

Every word occurrence and every structure statistic is a feature with a weight and a
short vector; each pair of features adds the product of their vectors. As the sum over
all pairs equals half of (the squared sum minus the sum of squares), a text is scored in
time linear in its words.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spreadlens.llm.remembered import Remembered
from spreadlens.llm.samples import labelled_texts, remainder

BUCKETS, FACTORS = 1 << 15, 6
#: Labelled documents of each class that the model is fitted on.
SAMPLE = 3000
THRESHOLD = 0.3
#: Bytes to count, by what they tell about a text's structure.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!?", b"#$%&*+<=>@^_{|}~\\", b".,;:", b"\n"]
_OTHER = [bytes(b for b in range(256) if b not in group) for group in CLASSES]


def structure(raw: bytes, n_words: int) -> list[float]:
    """Shares of byte classes, word and line lengths, repeated lines and the text's size, each of order one."""
    n, lines = max(1, len(raw)), raw.split(b"\n")
    shares = [min(2.0, 10 * len(raw.translate(None, other)) / n) for other in _OTHER]
    repeated = 1 - len(set(lines)) / len(lines)
    return [1.0, *shares, min(3.0, n / max(1, n_words) / 8), np.log1p(n_words / len(lines)) / 4, repeated, np.log1p(n) / 10]


N_STATS = len(structure(b"", 0))


@lru_cache(1)
def buckets() -> Remembered:
    """The bucket of each word, remembered while the Python worker lives."""
    return Remembered(lambda word: crc32(word) % BUCKETS, 700_000)


@dataclass
class Texts:
    """Features of some texts: buckets of all words in a row, words in each text, and structure statistics."""

    words: np.ndarray
    sizes: np.ndarray
    stats: np.ndarray


def read(texts: list[str | None], known: Remembered) -> Texts:
    """Features of texts; ``known`` gives the bucket of each lower-cased word. An empty text has one blank word."""
    places, sizes, stats = [], [], []
    for text in texts:
        raw = (text or "").encode()
        words = raw.lower().split() or [b""]
        places.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
        sizes.append(len(words))
        stats.append(structure(raw, len(words)))
    return Texts(np.concatenate([*places, np.zeros(0, np.int32)]), np.array(sizes, int), np.array(stats).reshape(-1, N_STATS))


@dataclass
class Model:
    """For each word bucket, then each statistic: a weight in column 0 and a vector in the others."""

    words: np.ndarray
    stats: np.ndarray

    def forward(self, x: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the logistic function, and each text's sum of vectors."""
        rows, n = self.words[x.words], x.sizes[:, None]
        starts = np.cumsum(x.sizes) - x.sizes
        sums = np.add.reduceat(rows, starts) / n + x.stats @ self.stats
        squares = np.add.reduceat(rows[:, 1:] ** 2, starts) / n**2 + x.stats**2 @ self.stats[:, 1:] ** 2
        return sums[:, 0] + 0.5 * (sums[:, 1:] ** 2 - squares).sum(1), sums[:, 1:]

    def scores(self, x: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-self.forward(x)[0].clip(-30, 30))) if len(x.sizes) else np.zeros(0)


def fit(texts: list[str], labels: list[int], epochs: int = 12, rate: float = 0.1, decay: float = 1e-4, seed: int = 3) -> Model:
    """A model of the chance that the label is 1; both classes count alike, however many texts they have."""
    rng, known = np.random.default_rng(seed), buckets()
    model = Model(rng.normal(0, 0.05, (BUCKETS, FACTORS + 1)), rng.normal(0, 0.05, (N_STATS, FACTORS + 1)))
    model.words[:, 0] = model.stats[:, 0] = 0
    slopes = [np.full(model.words.shape, 1e-6), np.full(model.stats.shape, 1e-6)]
    y = np.array(labels, float)
    weight = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) if len(y) else y
    each = [read([t], known) for t in texts]
    for _ in range(epochs):
        for rows in np.array_split(rng.permutation(len(texts)), len(texts) // 128 + 1) if texts else ():
            x = Texts(*(np.concatenate([getattr(each[i], f) for i in rows]) for f in ("words", "sizes", "stats")))
            out, total = model.forward(x)
            miss = weight[rows] * (1 / (1 + np.exp(-out.clip(-30, 30))) - y[rows]) / len(rows)
            share = np.repeat(miss / x.sizes, x.sizes)
            own = np.column_stack([share, share[:, None] * (np.repeat(total, x.sizes, 0) - model.words[x.words, 1:] / np.repeat(x.sizes, x.sizes)[:, None])])
            words = np.column_stack([np.bincount(x.words, c, BUCKETS) for c in own.T])
            stats = np.column_stack([x.stats.T @ miss, x.stats.T @ (miss[:, None] * total) - (x.stats**2).T @ miss[:, None] * model.stats[:, 1:]])
            for part, change, squares in zip((model.words, model.stats), (words, stats), slopes):
                squares += change**2
                part -= rate * (change / np.sqrt(squares)) + decay * part
    return model


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", each: int = SAMPLE) -> Model:
    """A model from a bounded sample: about ``each`` whole texts of each label 0 and 1."""
    got = sorted(labelled_texts(docs, labels, key, text, label, each))
    return fit([r[0] for r in got], [r[1] for r in got])


def quality(text: str | Column, model: Model) -> Column:
    """Each text's chance, from 0 to 1, of being good; null texts are scored as empty ones."""

    def of(texts: pa.Array) -> pa.Array:
        known, out = buckets(), []
        for at in range(0, len(texts), 500):
            out.append(model.scores(read(texts.slice(at, 500).to_pylist(), known)))
        return pa.array(np.concatenate([*out, np.zeros(0)]))

    return arrow_udf(of, "double").asNondeterministic()(text)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and class, learned from labels of four fifths of the documents."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(remainder("doc_id", 5) == 0, F.lit(True))
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out)
    scored = docs.select("doc_id", held_out.alias("held_out"), quality("text", train(docs, labels)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
