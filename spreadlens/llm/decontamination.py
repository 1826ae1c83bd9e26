"""Find passages of benchmark questions and answers inside training documents.

Both sides are lower-cased (A-Z) and read as words of ASCII letters, digits and
non-ASCII characters. Every run of ten consecutive item words is a pattern of
one Aho-Corasick automaton, which reads each document once; an item of fewer
words is one pattern. Hits are mapped back to character offsets of the original.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spreadlens.session import cut_lineage

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
FOLD = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
RESULT = "struct<n_words: int, hits: array<int>, items: array<string>, spans: array<struct<start: int, end: int>>>"
ARROW_RESULT = pa.struct([
    ("n_words", pa.int32()),
    ("hits", pa.list_(pa.int32())),
    ("items", pa.list_(pa.string())),
    ("spans", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
])


def _pattern(words: list[bytes]) -> str:
    return f" {b' '.join(words).decode('latin-1')} "


def _pattern_blocks(benchmark: DataFrame, item: str, text: str, length: int, block: int) -> Iterator[dict]:
    """Patterns with the items they come from, at most about ``block`` of them at a time."""
    found: dict[str, tuple[int, set]] = {}
    for row in benchmark.select(F.col(item).cast("string"), text).toLocalIterator():
        words = (row[1] or "").encode().translate(FOLD).split()
        for i in range(max(1, len(words) - length + 1) if words else 0):
            part = words[i : i + length]
            found.setdefault(_pattern(part), (len(part), set()))[1].add(row[0])
        if len(found) >= block:
            yield found
            found = {}
    if found:
        yield found


def _original_spans(raw: bytes, hits: np.ndarray) -> list[dict]:
    """Character offsets in the original text of each run of neighbouring hit words."""
    places = [m.span() for m in re.finditer(rb"[^ ]+", raw.translate(FOLD))]
    runs = np.split(hits, np.flatnonzero(np.diff(hits) > 1) + 1)
    return [{"start": len(raw[: places[r[0]][0]].decode()), "end": len(raw[: places[r[-1]][1]].decode())} for r in runs]


def _scan(automaton: ahocorasick.Automaton, text: str | None, before: dict | None) -> dict:
    raw = (text or "").encode()
    words = raw.translate(FOLD).split()
    hits, items = set(before["hits"] if before else ()), set(before["items"] if before else ())
    line = _pattern(words)
    ends = None
    for end, (length, sources) in automaton.iter(line):
        if ends is None:
            ends = np.flatnonzero(np.frombuffer(line.encode("latin-1"), np.uint8) == 32)
        last = int(np.searchsorted(ends, end))
        hits.update(range(last - length, last))
        items |= sources
    spans = _original_spans(raw, np.array(sorted(hits))) if hits else []
    return {"n_words": len(words), "hits": sorted(hits), "items": sorted(items - {None}), "spans": spans}


def _scanner(patterns: dict):
    """A column function of (text, result so far) that adds the hits of one automaton over ``patterns``."""

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for words, found in patterns.items():
            automaton.add_word(words, found)
        automaton.add_word("\0", (0, set()))  # never in a folded text; an automaton needs a word
        automaton.make_automaton()
        for texts, before in batches:
            yield pa.array([_scan(automaton, *x) for x in zip(texts.to_pylist(), before.to_pylist())], ARROW_RESULT)

    return arrow_udf(scan, RESULT).asNondeterministic()


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id", item_text: str = "text",
    length: int = 10, block: int = 50_000, into: str = "contamination",
) -> DataFrame:
    """``docs`` with a struct column ``into``: word count, hit word positions, items found, spans of the original.

    The automaton that tasks hold never has more than about ``block`` patterns; a larger
    benchmark is taken in blocks, each read over the documents in turn, with equal results.
    Null or wordless texts have no hits; items without an id hit words but are not listed.
    A column already named ``into`` is replaced.
    """
    out, scanned = docs.withColumn(into, F.lit(None).cast(RESULT)), False
    for patterns in _pattern_blocks(benchmark, item, item_text, length, block):
        before = cut_lineage(out) if scanned else out  # so that no task ever holds two automatons
        out, scanned = before.withColumn(into, _scanner(patterns)(F.col(text), F.col(into))), True
    return out if scanned else out.withColumn(into, _scanner({})(F.col(text), F.col(into)))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many lie in benchmark passages, and a digest of the items found."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    found = find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.size("contamination.hits").cast("long")
    return found.select(
        "doc_id",
        F.col("contamination.n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("contamination.items"), ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )
