"""Remove lines that repeat an earlier line of the corpus, up to one edited word.

Lines are compared as lower-cased words, and of equal lines the first stays. Two lines within one inserted, deleted or
replaced word agree on one whole half, so only lines that share a half with another
line go on. Each of those emits its deletion neighbourhood, the line without each of
its words, as hashed keys; lines that meet on a key are verified word by word, and every
line that has an earlier neighbour goes. All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spreadlens.session import cut_lineage

#: In shorter lines one word makes another heading, list mark or closing, so they go only if all words are equal.
MIN_WORDS = 5


def _words(line: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(line), r"\s+", " ")), " ")


def _halves(words: Column) -> Column:
    """Hashes of the first and the last words, for half of a line as long, one shorter or one longer."""
    n = F.size(words)
    sizes = [F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")]
    first = [F.xxhash64(F.lit("first"), size, F.slice(words, 1, size)) for size in sizes]
    last = [F.xxhash64(F.lit("last"), size, F.slice(words, n - size + 1, size)) for size in sizes]
    return F.array_distinct(F.array(*first, *last))


def _neighbour_keys(lines: DataFrame) -> DataFrame:
    """(key, whole, line) of ``lines`` (line, words): the keys that a line may share with a neighbour.

    Two lines with one replaced word share the key of that place and the rest of the words.
    A line with one more word shares, without it, the key of the other as a whole. A key is the
    exclusive or of hashes of words and their places, so one pass over a line gives all its keys.
    """
    here, moved = F.xxhash64("word", "at"), F.xxhash64("word", F.col("at") - 1)
    line = Window.partitionBy("line")
    before = line.orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    so_far = line.orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    words = lines.select("line", F.posexplode("words").alias("at", "word"))
    rest = F.coalesce(F.bit_xor(here).over(before), F.lit(0)).bitwiseXOR(F.bit_xor(moved).over(line)).bitwiseXOR(F.bit_xor(moved).over(so_far))
    keys = words.select("line", "at", rest.alias("rest"), F.bit_xor(here).over(line).alias("all"))
    shared = F.array(
        F.struct(F.xxhash64("rest", "at").alias("key"), F.lit(False).alias("whole")),
        F.struct(F.col("rest").alias("key"), F.lit(False).alias("whole")),
        F.when(F.col("at") == 0, F.struct(F.col("all").alias("key"), F.lit(True).alias("whole"))),
    )
    return keys.select("line", F.inline(F.filter(shared, lambda x: x.isNotNull())))


def one_edit(a: Column, b: Column) -> Column:
    """Whether two different word arrays differ by one inserted, deleted or replaced word."""
    at = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), F.lit(False)).cast("int")
    rest_a, rest_b = F.slice(a, at, F.size(a)), F.slice(b, at, F.size(b))
    next_a, next_b = F.slice(a, at + 1, F.size(a)), F.slice(b, at + 1, F.size(b))
    return (next_a == next_b) | (next_a == rest_b) | (rest_a == next_b)


def _edited(firsts: DataFrame, docs: DataFrame) -> DataFrame:
    """(hash) of the distinct lines that have an earlier neighbour."""
    halves = cut_lineage(firsts.select("hash", F.explode("halves").alias("half")))
    shared = cut_lineage(halves.groupBy("half").count().where("count > 1").select("half"))
    candidates = firsts.join(halves.join(shared, "half", "left_semi").select("hash").distinct(), "hash", "left_semi")
    places = candidates.groupBy("first.row").agg(F.collect_list(F.struct("first", "hash")).alias("lines"))
    found = docs.join(places, "row").select(F.split("text", "\n").alias("text"), F.inline("lines"))
    lines = cut_lineage(
        found.select(F.struct("first", "hash").alias("line"), _words(F.col("text")[F.col("first.at")]).alias("words")).dropDuplicates(["line"])
    )
    keys = cut_lineage(_neighbour_keys(lines))
    earliest = cut_lineage(
        keys.groupBy("key").agg(
            F.min(F.when(F.col("whole"), F.col("line"))).alias("as_whole"), F.min(F.when(~F.col("whole"), F.col("line"))).alias("as_rest"), F.count("*").alias("n")
        ).where("n > 1").drop("n")
    )
    meets = keys.join(earliest, "key").select("line", F.inline(F.array(
        F.struct(F.col("as_rest").alias("other")), F.struct(F.when(~F.col("whole"), F.col("as_whole")).alias("other")),
    ))).where("other < line").distinct()
    others = lines.select(F.col("line").alias("other"), F.col("words").alias("other_words"))
    return meets.join(lines, "line").join(others, "other").where(one_edit(F.col("words"), F.col("other_words"))).select("line.hash").distinct()


def dedup_lines(docs: DataFrame, doc: str = "doc_id", text: str = "text", min_words: int = MIN_WORDS, removed: str | None = None) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one; ``removed`` names a column for their number.

    The earliest line, by document id and place, stays; a line goes if any earlier line of the
    input equals it or is one word away. Lines of fewer than ``min_words`` words
    go only if they equal an earlier one, and blank lines stay. A document
    that loses all its lines keeps an empty text, and a null text stays null. Rows that are equal
    in id and text count as one document and keep the same lines.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("own"), F.xxhash64(doc, text).alias("row"))
    texts = docs.select(F.xxhash64(doc, text).alias("row"), F.col(doc).alias("doc"), F.col(text).alias("text"))
    lines = texts.select("doc", "row", F.posexplode(F.split("text", "\n")).alias("at", "line")).select("doc", "row", "at", _words(F.col("line")).alias("words"))
    lines = cut_lineage(
        lines.where(F.col("words")[0] != "")
        .select(F.struct("doc", "row", "at").alias("place"), F.xxhash64("words").alias("hash"), F.when(F.size("words") >= min_words, _halves(F.col("words"))).alias("halves"))
    )
    firsts = cut_lineage(lines.groupBy("hash").agg(F.min("place").alias("first"), F.first("halves").alias("halves")))
    edited = _edited(firsts.where("halves is not null"), texts.select("row", "text")).withColumn("edited", F.lit(True))
    stays = cut_lineage(firsts.join(edited, "hash", "left").select("hash", F.when(F.col("edited").isNull(), F.col("first")).alias("first")))
    gone = lines.join(stays, "hash").where(~F.col("place").eqNullSafe(F.col("first")))
    gone = gone.groupBy("place.row").agg(F.collect_set("place.at").alias("gone"))
    kept = F.filter(F.split(F.col("own")[text], "\n"), lambda line, at: ~F.array_contains("gone", at))
    new = F.when(F.col("gone").isNull(), F.col("own")[text]).otherwise(F.array_join(kept, "\n"))
    count = [F.coalesce(F.size("gone"), F.lit(0)).alias(removed)] if removed else []
    return keyed.join(gone, "row", "left").select(*[new.alias(c) if c == text else F.col("own")[c].alias(c) for c in docs.columns if c != removed], *count)


def distinct_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without repeated lines, and how many were removed."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return dedup_lines(docs, removed="n_removed")
