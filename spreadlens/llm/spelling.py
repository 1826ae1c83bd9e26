"""Group spelling variants: words that differ by one letter, under their most frequent form.

All beginnings of the words are the nodes of a trie, and all endings those of a trie of the
reversed words. Both are numbered. A word with one letter skipped is then a pair of integers,
the node before the gap and the node after it, and a word with room for one more letter is a
pair too. Words that meet on a pair are exactly one letter apart, so no word is ever compared
with another. Of the words on a pair only their number and the most frequent ones are kept.

Spark expects exploded words to be as small as the words themselves and might send them all
through the driver to every worker, so each join here asks for a merge of sorted parts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.session import cut_lineage

MIN_LENGTH, MIN_COUNT = 6, 5
#: How many times as frequent as a variant its form is at least.
FACTOR = 5
#: Keeps A-Z in lower case, a-z and U+00C0 to U+00FF, and turns every other Latin-1 character into a space.
LETTERS = bytes(b if b >= 0xC0 or chr(b).isalpha() and b < 128 else 32 for b in range(256)).translate(bytes(range(256)).lower())
#: Distinct words that a task counts before it passes them on.
HELD = 200_000


def runs(text: str | None) -> list[bytes]:
    """The runs of Latin letters in a text, A-Z in lower case, as Latin-1; a null text has none."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, text: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """(word, n): runs of Latin letters with A-Z lower-cased, of at least ``min_length`` letters and ``min_count`` occurrences. A null text has none."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[bytes] = Counter()

        def counted() -> pa.RecordBatch:
            long = [w for w in words if len(w) >= min_length]
            return pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in long], pa.string()), pa.array([words[w] for w in long], pa.int64())], ["word", "n"])

        for batch in batches:
            for value in batch.column(0):
                words.update(runs(value.as_py()))
                if len(words) > HELD:
                    yield counted()
                    words.clear()
        yield counted()

    counts = docs.select(text).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def _numbered(words: DataFrame, part: Column, name: str) -> DataFrame:
    """(node, name): every distinct string that ``part`` lists for a word, with a number of its own."""
    return cut_lineage(words.select(F.explode(part).alias("node")).distinct().withColumn(name, F.monotonically_increasing_id()))


def _pairs(words: DataFrame) -> DataFrame:
    """(word, n, before, after, skips, first) of every gap in every word.

    A gap that ``skips`` has a letter of the word in it, else it lies between two letters.
    Skipping any letter of a run of equal ones leaves the same rest, so only the ``first`` counts there.
    """
    word, size = F.col("word"), F.length("word")
    upto = F.transform(F.sequence(F.lit(0), size), lambda i: F.substring(word, F.lit(1), i))
    since = F.transform(F.sequence(F.lit(0), size), lambda i: F.substring(word, i + 1, size))
    fronts, backs = _numbered(words, upto, "before"), _numbered(words, since, "after")
    heads = words.select("word", "n", F.posexplode(upto).alias("at", "node")).join(fronts.hint("merge"), "node").select("word", "n", "at", "before")
    tails = words.select("word", F.posexplode(since).alias("at", "node")).join(backs.hint("merge"), "node").select("word", "at", "after")
    nodes = heads.groupBy("word", "n").agg(F.array_sort(F.collect_list(F.struct("at", "before"))).alias("before")).join(
        tails.groupBy("word").agg(F.array_sort(F.collect_list(F.struct("at", "after"))).alias("after")).hint("merge"), "word"
    )
    between = F.transform("before", lambda b, i: F.struct(b["before"].alias("before"), F.col("after")[i]["after"].alias("after"), F.lit(False).alias("skips"), F.lit(True).alias("first")))
    skipped = F.transform(F.slice("before", 1, size), lambda b, i: F.struct(
        b["before"].alias("before"), F.col("after")[i + 1]["after"].alias("after"), F.lit(True).alias("skips"),
        ((i == 0) | (F.substring(word, i + 1, F.lit(1)) != F.substring(word, i, F.lit(1)))).alias("first"),
    ))
    return cut_lineage(nodes.select("word", "n", F.inline(F.concat(between, skipped))))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, n_near, best, best_n) of distinct ``words`` (word, n) that have a word one letter away.

    ``n_near`` counts the words that one inserted, deleted or replaced letter makes of it, and ``best`` is the most
    frequent of them, of equal ones the first in code-point order.
    """
    pairs = _pairs(words)
    rank = F.struct((-F.col("n")).alias("n"), "word")
    on = pairs.groupBy("before", "after").agg(
        F.count_if("skips").alias("skipping"), F.min(F.when(F.col("skips"), rank)).alias("top"), F.min(F.when(F.col("skips") & F.col("first"), rank)).alias("longer"),
        F.count_if(F.col("skips") & F.col("first")).alias("n_longer"), F.min(F.when(~F.col("skips"), rank)).alias("shorter"), F.count("*").alias("rows"),
    ).where("rows > 1").drop("rows")
    met = cut_lineage(pairs.join(on.hint("merge"), ["before", "after"]))
    # The top word of a pair has the second one as its best neighbour there.
    tops = met.where(F.col("skips") & (F.col("word") != F.col("top.word"))).groupBy("before", "after").agg(F.min(rank).alias("second"))
    met = met.join(tops.hint("merge"), ["before", "after"], "left")
    replaced = F.when(F.col("word") == F.col("top.word"), F.col("second")).otherwise(F.col("top"))
    best = F.when(~F.col("skips"), F.col("longer")).when(F.col("first"), F.least(replaced, "shorter")).otherwise(replaced)
    near = F.when(~F.col("skips"), F.col("n_longer")).otherwise(F.col("skipping") - 1 + F.when(F.col("first") & F.col("shorter").isNotNull(), 1).otherwise(0))
    found = met.groupBy("word", "n").agg(F.sum(near).alias("n_near"), F.min(best).alias("best")).where("n_near > 0")
    return found.select("word", "n", "n_near", F.col("best.word").alias("best"), (-F.col("best.n")).alias("best_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of each chain of ``forms`` (word, form); every round doubles the way that each word has gone."""
    chains = cut_lineage(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = chains.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = cut_lineage(chains.join(ahead.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if moved.where("moved").isEmpty():
            return moved.select("word", "root")
        chains = moved.drop("moved")


def group_variants(words: DataFrame, factor: int = FACTOR) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of distinct ``words`` (word, n).

    A word's form is its most frequent near word, if that is at least ``factor`` times as frequent,
    and its root the last word that forms lead to, or the word itself. Forms are ever more
    frequent, so they never lead back. An empty table gives an empty result; null and empty words have no neighbours.
    """
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    words = cut_lineage(words.select("word", "n").repartition(parts, "word"))  # each word becomes some twenty pairs
    near = cut_lineage(near_words(words.where("word != ''")))
    forms = near.where(F.col("best_n") >= factor * F.col("n")).select("word", F.col("best").alias("form"), F.col("best_n").alias("form_n"))
    known = near.select("word", "n_near").join(forms.hint("merge"), "word", "left").join(_roots(forms).hint("merge"), "word", "left")
    return words.join(known.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
