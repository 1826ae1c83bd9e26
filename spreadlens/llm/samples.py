"""Bounded, repeatable samples of labelled rows to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text that a sample may hold; texts beyond are left out of it.
SAMPLE_BYTES = 256 << 20


def remainder(key: str, folds: int) -> Column:
    """crc32 of the key as text, modulo ``folds``; null for a null key."""
    return F.crc32(F.col(key).cast("string")) % folds


def _chosen(key: str, share: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < share * (1 << 30)


def _shares(rows: DataFrame, label: str, each: int) -> dict:
    """The part of every label's rows that makes about ``each`` rows, at most all."""
    return {value: min(1.0, each / n) for value, n in rows.groupBy(label).count().where(F.col(label).isNotNull()).collect()}


def balanced_sample(rows: DataFrame, label: str, key: str, each: int) -> DataFrame:
    """About ``each`` rows of every label, or all it has, chosen by a hash of ``key``."""
    share = F.lit(0.0)
    for value, part in _shares(rows, label, each).items():
        share = F.when(F.col(label) == F.lit(value), F.lit(part)).otherwise(share)
    return rows.where(_chosen(key, share))


def within_bytes(rows: DataFrame, most: int = SAMPLE_BYTES) -> list[tuple]:
    """Rows whose first column is a text, read one after another; a text that no longer fits in ``most`` bytes is left out."""
    kept = []
    for text, *others in rows.toLocalIterator():
        size = len((text or "").encode())
        if size <= most:
            most -= size
            kept.append((text or "", *others))
    return kept


def labelled_texts(docs: DataFrame, labels: DataFrame, key: str, text: str, label: str, each: int) -> list[tuple[str, int, float]]:
    """(text, label, rows it stands for) of about ``each`` documents of each label 0 and 1.

    Only the keys of the sample, about ``2 * each``, go to the documents, so no text is shuffled.
    """
    marked = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).distinct()
    shares = _shares(marked, "label", each)
    sample = marked.where(_chosen("key", F.when(F.col("label") == 1, shares.get(1, 0.0)).otherwise(shares.get(0, 0.0))))
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(sample), "key").select("text", "label")
    return [(t, y, 1 / shares[y]) for t, y in within_bytes(rows)]
