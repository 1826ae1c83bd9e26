"""Success metrics: RSA, bounds, normalization, AVG_M and the success cut-off.

Bounds are one aggregate over all five metrics (partial + final phase) and
reach the scoring rows as a one-row broadcast. The exact success cut-off is a
distributed order statistic: values are put in ranges, each range reports its
size, and the range that holds the wanted rank is divided again until it is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.functions.scores import engagement, ratio
from spreadlens.functions.text import terms
from spreadlens.session import cut_lineage
from spreadlens.settings import COMPOSITE_WEIGHTS, METRICS, NORMALIZED, SUCCESS_QUANTILE


def rsa_expr() -> Column:
    """RSA = E / visibility_value, a visibility <= 0 or null counting as 1."""
    e = engagement(F.col("retweet_count"), F.col("reply_count"), F.col("quote_count"))
    return ratio(e, F.col("visibility_value"))


def ratio_success_absolute(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", rsa_expr().alias("rsa"))


def scored_metrics(posts: DataFrame, measures: DataFrame) -> DataFrame:
    """Stored posts with rsa, md and pd (0 where no cascade lies below)."""
    m = measures.select(F.col("id").alias("post_id"), "md", "pd")
    return posts.join(m, "post_id", "left").select(
        *[F.col(c) for c in posts.columns if c not in ("rsa", "md", "pd")],
        rsa_expr().alias("rsa"),
        F.coalesce("md", F.lit(0.0)).alias("md"),
        F.coalesce("pd", F.lit(0).cast("long")).alias("pd"),
    )


def metric_bounds(scored: DataFrame, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """(metric, min_value, max_value, n) for each metric, over rows that have it."""
    aggs = []
    for m in metrics:
        x = F.col(m).cast("double")
        aggs += [F.min(x).alias(f"{m}__min"), F.max(x).alias(f"{m}__max"), F.count(x).alias(f"{m}__n")]
    wide = scored.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(m).alias("metric"),
                F.col(f"{m}__min").alias("min_value"),
                F.col(f"{m}__max").alias("max_value"),
                F.col(f"{m}__n").alias("n"),
            )
            for m in metrics
        ]
    )
    return wide.select(F.inline(rows))


def _wide_bounds(bounds: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """The bounds table as one row with ``<m>__min`` / ``<m>__max`` columns."""
    return bounds.groupBy().agg(
        *[
            agg
            for m in metrics
            for agg in (
                F.max(F.when(F.col("metric") == m, F.col("min_value"))).alias(f"{m}__min"),
                F.max(F.when(F.col("metric") == m, F.col("max_value"))).alias(f"{m}__max"),
            )
        ]
    )


def min_max_scale(x: Column, lo: Column, hi: Column) -> Column:
    """(x - min) / (max - min); a constant column gives 0; null stays null."""
    return F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(0.0)).otherwise(
        (x.cast("double") - lo) / (hi - lo)
    )


def with_bounds(df: DataFrame, bounds: DataFrame, metrics: tuple[str, ...]) -> DataFrame:
    """Attach one row of bounds to every row: a broadcast of a single row."""
    return df.crossJoin(F.broadcast(_wide_bounds(bounds, metrics)))


def metric_normalize(scored: DataFrame, bounds: DataFrame | None = None) -> DataFrame:
    """The five metrics min-max scaled, as ``*_normalized`` columns added to ``scored``."""
    if bounds is None:
        bounds = metric_bounds(scored)
    joined = with_bounds(scored, bounds, METRICS)
    cols = [F.col(c) for c in scored.columns]
    norm = [
        min_max_scale(F.col(m), F.col(f"{m}__min"), F.col(f"{m}__max")).alias(NORMALIZED[m]) for m in METRICS
    ]
    return joined.select(*cols, *norm)


def composite_expr(weights: dict[str, float] = COMPOSITE_WEIGHTS) -> Column:
    """Weighted mean of the normalized metrics a row has; null when it has none."""
    num = None
    den = None
    for c, w in weights.items():
        x = F.col(c)
        term = F.coalesce(x * F.lit(w), F.lit(0.0))
        wt = F.when(x.isNotNull(), F.lit(w)).otherwise(F.lit(0.0))
        num = term if num is None else num + term
        den = wt if den is None else den + wt
    return F.when(den > 0, num / den)


def composite_score(normalized: DataFrame) -> DataFrame:
    return normalized.withColumn("avg_m", composite_expr())


def score_posts(posts: DataFrame, measures: DataFrame) -> DataFrame:
    """rsa, md, pd, the five normalized metrics and avg_m for every stored post."""
    return composite_score(metric_normalize(scored_metrics(posts, measures)))


# ---------------------------------------------------------------- success cut-off

def exact_quantile(values: DataFrame, col: str, q: float = SUCCESS_QUANTILE, at_once: int = 100_000) -> tuple[float | None, int]:
    """Smallest value v with at least ``q`` of the non-null values <= v, and n.

    Distinct values are counted (partial aggregation) and put in ranges, and the totals of the ranges
    (one row each) tell which one holds the wanted rank. That range is divided again until it has
    at most ``at_once`` distinct values, so no task orders a number of values that grows with the data.
    """
    vals = values.select(F.col(col).cast("double").alias("v")).where(F.col("v").isNotNull())
    left = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    parts = max(2, int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    n, rank, below = None, None, 0
    while True:
        ranged = cut_lineage(left.repartitionByRange(parts, "v").withColumn("part", F.spark_partition_id()))
        ranges = ranged.groupBy("part").agg(F.sum("c").alias("c"), F.count("*").alias("distinct")).orderBy("part").collect()
        if n is None:
            n = int(sum(r["c"] for r in ranges))
            rank = max(1, math.ceil(q * n - 1e-9))
        if n == 0:
            return None, 0
        for found in ranges:
            if below + found["c"] >= rank:
                break
            below += found["c"]
        left = ranged.where(F.col("part") == found["part"]).select("v", "c")
        if found["distinct"] <= at_once:
            break
    so_far = F.sum("c").over(Window.orderBy("v").rowsBetween(Window.unboundedPreceding, 0)) + F.lit(below)
    return float(left.withColumn("so_far", so_far).where(F.col("so_far") >= rank).agg(F.min("v")).first()[0]), n


def success_label(scored: DataFrame, threshold: float | None = None, q: float = SUCCESS_QUANTILE) -> DataFrame:
    """label = 1 when avg_m >= threshold (default: the exact ``q`` quantile), else 0."""
    if threshold is None:
        threshold, _ = exact_quantile(scored, "avg_m", q)
    t = F.lit(threshold).cast("double") if threshold is not None else F.lit(None).cast("double")
    return scored.select("post_id", F.when(F.col("avg_m").isNull(), None).otherwise((F.col("avg_m") >= t).cast("int")).alias("label"))


def success_threshold_approx(scored: DataFrame, q: float = SUCCESS_QUANTILE, accuracy: int = 100000) -> DataFrame:
    """Approximate ``q`` quantile of avg_m (a value of the data) and the exact count."""
    x = F.col("avg_m").cast("double")
    return scored.agg(F.percentile_approx(x, q, accuracy).alias("threshold"), F.count(x).alias("n"))


def author_reach(scored: DataFrame) -> DataFrame:
    """Per author: stored posts, total and best visibility, total PD and best AVG_M.

    One aggregate by author with a partial phase, so an author with a great
    many posts is combined map-side.
    """
    return scored.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("visibility_value").alias("total_visibility"),
        F.max("visibility_value").alias("best_visibility"),
        F.sum("pd").alias("total_pd"),
        F.max("avg_m").alias("best_avg_m"),
    )


def author_cascades(scored: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per author: cascades rooted at their posts (roots with something below) and the largest PD.

    ``vertices`` are the graph's vertices with their root flag. Authors
    without such a cascade are left out. One semi join with the root ids and
    one aggregate by author with a partial phase.
    """
    roots = vertices.where("root").select(F.col("id").alias("post_id"))
    rooted = scored.where(F.col("pd") > 0).join(roots, "post_id", "left_semi")
    return rooted.groupBy(F.col("user.id").alias("user_id")).agg(
        F.count(F.lit(1)).alias("cascades"), F.max("pd").alias("largest_pd"), F.max("md").alias("largest_md")
    )


def language_reach(scored: DataFrame) -> DataFrame:
    """Per language (null kept as its own group): posts, total visibility and mean AVG_M."""
    return scored.groupBy("lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.sum("visibility_value").alias("total_visibility"),
        F.avg("avg_m").alias("mean_avg_m"),
    )


def hashtag_reach(scored: DataFrame) -> DataFrame:
    """Per hashtag text (as written): posts carrying it, their total visibility and best AVG_M.

    A post counts once per distinct tag it carries. The explode runs where the
    posts are read; the aggregate by tag has a partial phase, so a tag on a
    great many posts is combined map-side.
    """
    tags = F.array_distinct(F.transform(F.col("hashtags"), lambda h: h["text"]))
    return (
        scored.select(F.explode(tags).alias("hashtag"), "visibility_value", "avg_m")
        .where(F.col("hashtag").isNotNull())
        .groupBy("hashtag")
        .agg(
            F.count(F.lit(1)).alias("posts"),
            F.sum("visibility_value").alias("total_visibility"),
            F.max("avg_m").alias("best_avg_m"),
        )
    )


def word_success(scored: DataFrame, labels: DataFrame) -> DataFrame:
    """(word, posts, successful, mean_avg_m): which words go with success.

    Words are those of :func:`~spreadlens.functions.text.terms` in lower case, and count once per post. ``labels`` has the
    columns of :func:`success_label`. Sums are built up where posts are read, so a frequent word is no burden.
    """
    words = F.array_distinct(F.transform(terms(F.col("text"), F.col("is_reply")), lambda t: F.lower(t)))
    used = scored.join(labels, "post_id").select(F.explode(words).alias("word"), "label", "avg_m")
    return used.groupBy("word").agg(
        F.count(F.lit(1)).alias("posts"), F.count_if(F.col("label") == 1).alias("successful"), F.avg("avg_m").alias("mean_avg_m")
    )


def mention_reach(scored: DataFrame) -> DataFrame:
    """Per mentioned account id: posts mentioning it (once each) and their total visibility."""
    ids = F.array_distinct(F.transform(F.col("mentions"), lambda m: m["id"]))
    return (
        scored.select(F.explode(ids).alias("mentioned_id"), "visibility_value")
        .where(F.col("mentioned_id").isNotNull())
        .groupBy("mentioned_id")
        .agg(F.count(F.lit(1)).alias("posts"), F.sum("visibility_value").alias("total_visibility"))
    )
