"""From crawled documents to packed training sequences, one written stage after another."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlens.llm.decontamination import find_contamination
from spreadlens.llm.language_id import UNKNOWN, language, train
from spreadlens.llm.line_dedup import dedup_lines
from spreadlens.llm.packing import pack_documents
from spreadlens.llm.simhash import near_duplicates
from spreadlens.session import cut_lineage


def _free(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose language can be told; where it was missing, ``lang`` gets it.

    If no document names its language, there is none to learn: all texts with a letter stay, without a ``lang``.
    """
    model = train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = _free(docs, "found")
    named = docs.withColumn(found, language("text", model)).where(F.col(found)["lang"] != UNKNOWN)
    return named.withColumn("lang", F.coalesce("lang", F.col(found)["lang"])).drop(found)


def distinct_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line."""
    return dedup_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group of near-duplicates: that with the smallest id, or any if none has an id.

    Rows are told apart by a key of their own, as ids can be missing or repeated.
    """
    key = _free(docs, "row")
    keyed = cut_lineage(docs.withColumn(key, F.monotonically_increasing_id()))
    groups = near_duplicates(keyed, doc=key).select(F.col("doc_id").alias(key), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.col(key).alias("key"))
    first = keyed.select(key, order.alias("place")).join(groups, key).groupBy("component_id").agg(F.min("place").alias("place"))
    return keyed.join(first.select(F.col("place.key").alias(key)), key, "left_semi").select(docs.columns)


#: Benchmark items of fewer words occur by chance, so they don't tell against a document.
SHORTEST_ITEM = 5


def unseen_by_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark's items of ``SHORTEST_ITEM`` words or more."""
    found = _free(docs, "found")
    items = spark.read.parquet(f"{data_dir}/benchmark.parquet").where(F.size(F.split(F.trim("text"), r"\s+")) >= SHORTEST_ITEM)
    scanned = find_contamination(docs, items, into=found)
    return scanned.where(F.size(F.col(found)["hits"]) == 0).drop(found)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token pieces of the documents and their places in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("known_language", known_language),
    ("distinct_lines", distinct_lines),
    ("distinct_documents", distinct_documents),
    ("unseen_by_benchmarks", unseen_by_benchmarks),
    ("packed", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each is written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, data_dir))
    return docs
