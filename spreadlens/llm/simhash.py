"""Near-duplicate documents by SimHash fingerprints within a small bit distance.

Fingerprints are grouped by blocks of bits: two that differ in at most r of 64 bits
agree on two of r + 2 blocks, so they meet in one of the groups. Within a group the
fingerprints are stored as vertical bit planes, one long integer for each bit, and the
distances of all rows to their k-th neighbour are counted at once by bitwise adders.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from xxhash import xxh64_intdigest

from spreadlens.llm.components import components
from spreadlens.session import cut_lineage

BITS = 64
SHINGLE = 3
MAX_DISTANCE = 2
#: Fingerprints of one group that are compared in one piece; larger groups are split into pairs of pieces.
PIECE = 2048


def _fingerprint(text: str | None, size: int) -> int:
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(min(size, len(words))))))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(42)), "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: str | Column, size: int = SHINGLE) -> Column:
    """The 64-bit SimHash of a text's word shingles, A-Z lower-cased; 0 for null or wordless texts."""

    def of(texts: pa.Array) -> pa.Array:
        return pa.array([_fingerprint(t, size) for t in texts.to_pylist()], pa.int64())

    return arrow_udf(of, "long").asNondeterministic()(text)


def within(planes: list[int], shift: int, valid: int, distance: int) -> int:
    """Of the rows marked in ``valid``, those whose ``shift``-th next row differs in at most ``distance`` bits.

    The planes go in groups of three through a full adder, whose sum and carry are added to
    bitwise counters. Rows that exceed the distance leave; the rest is skipped once none is left.
    """
    counter = [0] * (distance.bit_length() + 1)

    def add(bits: int, k: int) -> int:
        while bits and k < len(counter):
            counter[k], bits, k = counter[k] ^ bits, counter[k] & bits, k + 1
        return bits

    for i in range(0, len(planes), 3):
        x, y, z = ((p ^ (p >> shift)) & valid for p in (planes[i : i + 3] + [0, 0])[:3])
        valid &= ~(add(x ^ y ^ z, 0) | add((x & y) | (z & (x ^ y)), 1))
        over, same = 0, valid
        for k in reversed(range(len(counter))):
            if distance >> k & 1:
                same &= counter[k]
            else:
                over |= same & counter[k]
                same &= ~counter[k]
        valid &= ~over
        if not valid:
            break
    return valid


def _marked(bits: int, n: int) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bits.to_bytes(n // 8 + 1, "little"), np.uint8), bitorder="little"))


def _links(keys: np.ndarray, prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what is near within each run of equal keys; at most one for each row."""
    n = len(prints)
    bits = np.unpackbits(prints.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    columns = [c for c in bits.T if c.any() and not c.all()]
    planes = [int.from_bytes(np.packbits(c, bitorder="little").tobytes(), "little") for c in columns]
    root, run_end = np.arange(n), np.searchsorted(keys, keys, side="right")
    shift = 1
    while (left := np.arange(n) + shift < run_end).any():
        valid = int.from_bytes(np.packbits(left, bitorder="little").tobytes(), "little")
        near = _marked(within(planes, shift, valid, distance), n)
        for i in near[root[near] != root[near + shift]]:
            a, b = sorted((root[i], root[i + shift]))
            if a != b:
                low, high = np.searchsorted(keys, keys[i]), run_end[i]
                root[low:high][root[low:high] == b] = a
        shift += 1
    joined = np.flatnonzero(root != np.arange(n))
    return prints[joined], prints[root[joined]]


def near_links(prints: DataFrame, column: str = "fingerprint", distance: int = MAX_DISTANCE, piece: int = PIECE) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of distinct fingerprints within ``distance`` bits.

    A group of more than ``piece`` fingerprints is dealt out as pairs of pieces, so that
    no task holds a whole large group and every pair still meets.
    """
    blocks = distance + 2
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    fields = [F.shiftrightunsigned(F.col(column), lo).bitwiseAND((1 << hi - lo) - 1) for lo, hi in zip(edges, edges[1:])]
    keys = [F.xxhash64(F.lit(i), fields[a], fields[b]) for i, (a, b) in enumerate(combinations(range(blocks), 2))]
    rows = prints.select(F.col(column).alias("fp"), F.explode(F.array(*keys)).alias("key"))
    large = rows.groupBy("key").count().where(F.col("count") > piece)
    pieces = F.ceil(F.coalesce("count", F.lit(1)) / piece).cast("int")
    own = F.pmod(F.xxhash64("fp"), F.col("pieces")).cast("int")
    dealt = (
        rows.join(large, "key", "left").select("fp", "key", pieces.alias("pieces")).withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
        .select("fp", F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other")).alias("key"))
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in [*batches, None]:
            if batch is not None:
                rest = pa.concat_batches([rest, batch]) if rest else batch
            if rest is None or not rest.num_rows:
                continue
            key, fp = (rest.column(i).to_numpy() for i in (0, 1))
            done = len(key) if batch is None else int(np.searchsorted(key, key[-1]))  # the last group may go on
            _, first, size = np.unique(key[:done], return_index=True, return_counts=True)
            for part in (size > 1) & (size <= 64), size > 64:  # long groups apart, as they take many rounds
                at = np.repeat(part, size).nonzero()[0]
                a, b = _links(key[at], fp[at], distance) if len(at) else (fp[:0], fp[:0])
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
            rest = rest.slice(done)

    return dealt.repartition("key").sortWithinPartitions("key").select("key", "fp").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, doc: str = "doc_id", text: str = "text", size: int = SHINGLE, distance: int = MAX_DISTANCE) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: documents linked by fingerprints within ``distance`` bits.

    ``component_id`` is the smallest document id reachable. Equal texts share a fingerprint, so
    groups of copies count once in the search. Rows without words have fingerprint 0 and are linked
    like any other; rows that repeat an id stay as they are; null ids never name a group of others.
    """
    prints = cut_lineage(docs.select(F.col(doc).alias("doc_id"), fingerprint(text, size).alias("fingerprint")))
    distinct = cut_lineage(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")))
    roots = components(near_links(distinct, distance=distance), "a", "b")
    placed = distinct.join(roots, distinct.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    names = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = cut_lineage(placed.join(names, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's fingerprint in hex and the smallest document id among its near-duplicates."""
    found = near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
