"""Remove word passages that occur more than once in the corpus.

Word positions in a difference cover of a period have this property: wherever a passage
of at least the window's length occurs twice, some offset within one period is a cover
position in both places. So only short anchors at cover positions are hashed and looked
up over the whole corpus. Around anchors that occur again, whole windows are hashed and
looked up in the same way, and the words that they cover are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from spreadlens.llm.remembered import Remembered
from spreadlens.session import cut_lineage

WINDOW = 35
#: Every difference modulo the period is one of two cover positions.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
ANCHOR = WINDOW - PERIOD + 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _packed(text: Column) -> Column:
    """Texts compressed for their way through a shuffle."""

    def pack(texts: pa.Array) -> pa.Array:
        packer = zstandard.ZstdCompressor()
        return pa.array((packer.compress((text.as_py() or "").encode()) for text in texts), pa.binary())

    return arrow_udf(pack, "binary").asNondeterministic()(text)


def _words(text: str | bytes | None) -> list[bytes]:
    """The words of a text, or of a compressed one."""
    return (zstandard.decompress(text) if isinstance(text, bytes) else (text or "").encode()).split()


class Hasher:
    """Hashes of word windows, each from two running sums."""

    def __init__(self, remember: int = 500_000):
        self.words = Remembered(xxh64_intdigest, remember)
        self.up, self.down = np.ones(1, np.uint64), np.ones(1, np.uint64)

    def windows(self, words: list[bytes], length: int) -> np.ndarray:
        """A 64-bit hash of the ``length`` words from every position on."""
        n = len(words)
        if n < length:
            return np.zeros(0, np.int64)
        if n > len(self.up):
            self.up, self.down = (np.cumprod(np.append(np.uint64(1), np.full(2 * n, b, np.uint64)), dtype=np.uint64) for b in (_BASE, _INVERSE))
        sums = np.cumsum(np.fromiter(map(self.words.__getitem__, words), np.uint64, n) * self.up[:n], dtype=np.uint64)
        sums = np.append(np.uint64(0), sums)
        mixed = (sums[length:] - sums[:-length]) * self.down[: n - length + 1]
        return ((mixed ^ (mixed >> np.uint64(29))) * np.uint64(_BASE)).view(np.int64)


def _known_here(hashes: np.ndarray, rows: np.ndarray, places: np.ndarray) -> pa.RecordBatch:
    """Of each hash in this part of the input one row that asks for others; the rest are known to repeat."""
    order = np.argsort(hashes, kind="stable")
    same = np.append(False, hashes[order][1:] == hashes[order][:-1])[: len(order)]
    first, more = np.empty(len(order), bool), np.empty(len(order), bool)
    first[order], more[order] = ~same, np.append(same[1:], False)[: len(order)]
    # Rows that only pass on what is known here go anywhere, so that a frequent hash doesn't fill one task.
    key = np.where(first, hashes, hashes + (rows ^ places) * 2 + 1)
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (key, rows, places.astype(np.int32), first, ~first | more)], ["hash", "row", "at", "asks", "again"])


def _hashed(docs: DataFrame, length: int, places) -> DataFrame:
    """(row, at) of the windows at ``places(words, marked)`` whose words occur at another place of the corpus."""

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, found, held = Hasher(), [], 0
        for batch in batches:
            for row, text, marked in zip(*(c.to_pylist() for c in batch.columns)):
                words = _words(text)
                hashes = hasher.windows(words, length)
                at = places(len(hashes), marked)
                found.append((hashes[at], np.full(len(at), row, np.int64), at))
                held += len(at)
                if held > 4_000_000:
                    yield _known_here(*map(np.concatenate, zip(*found)))
                    found, held = [], 0
        if held:
            yield _known_here(*map(np.concatenate, zip(*found)))

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[c.to_numpy(zero_copy_only=False) for c in b.columns] for b in batches if b.num_rows]
        if parts:
            key, row, at, asks, again = map(np.concatenate, zip(*parts))
            _, group, size = np.unique(key[asks], return_inverse=True, return_counts=True)
            again = again.copy()
            again[asks] |= size[group] > 1
            yield pa.RecordBatch.from_arrays([pa.array(row[again]), pa.array(at[again])], ["row", "at"])

    asked = docs.mapInArrow(emit, "hash long, row long, at int, asks boolean, again boolean")
    return asked.repartition("hash").mapInArrow(meet, "row long, at int")


def _cover(n: int, _) -> np.ndarray:
    at = np.arange(n)
    return at[np.isin(at % PERIOD, COVER)]


def _around(n: int, marked: list[int] | None) -> np.ndarray:
    """Starts of the windows in which one of the first anchors is marked."""
    near = np.zeros(n + WINDOW + 1, np.int64)
    for anchor in marked or ():
        near[max(0, anchor - PERIOD + 1)] += 1
        near[anchor + 1] -= 1
    return np.flatnonzero(np.cumsum(near)[:n])


def repeated_windows(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, marked) with the starts of all windows of 35 words that occur again; ``row`` identifies id and text."""
    row = F.xxhash64(doc, text).alias("row")
    rows = docs.select(row, F.col(text).alias("text"))
    anchors = _hashed(rows.withColumn("marked", F.lit(None).cast("array<int>")), ANCHOR, _cover)
    marked = cut_lineage(anchors.groupBy("row").agg(F.collect_set("at").alias("marked")))
    windows = _hashed(docs.select(row, _packed(F.col(text)).alias("text")).join(marked, "row").select("row", "text", "marked"), WINDOW, _around)
    return cut_lineage(windows.groupBy("row").agg(F.collect_set("at").alias("marked")))


def dedup_passages(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each text's words, joined by one space, without repeated passages.

    Every copy of a passage goes, the first one too. Texts are judged as they came in. A null text has no words.
    """
    marked = repeated_windows(docs, doc, text)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, starts in zip(*(c.to_pylist() for c in batch.columns[1:])):
                words = _words(text)
                n = len(words)
                if starts:
                    edge = np.zeros(n + 1, np.int64)
                    edge[starts] += 1
                    edge[np.array(starts) + WINDOW] -= 1
                    words = [w for w, gone in zip(words, np.cumsum(edge).tolist()) if not gone]
                out.append((n, n - len(words), b" ".join(words).decode()))
            n, removed, kept = zip(*out) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    rows = docs.select(F.col(doc).alias("doc_id"), _packed(F.col(text)).alias("text"), F.xxhash64(doc, text).alias("row")).join(marked, "row", "left")
    kind = docs.schema[doc].dataType.simpleString()
    return rows.select("doc_id", "text", "marked").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")


def unique_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words, of removed words, and a digest of the kept text."""
    kept = dedup_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
