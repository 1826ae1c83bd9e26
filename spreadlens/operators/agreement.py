"""How far metrics agree: rank correlations over all posts.

Ranks need an order over all values. Values are first counted, so ties shrink to one row, then
put in ranges; each range sums its own counts in order and adds the totals of the ranges before
it. No task orders more than one range, and only one row for each range and metric reaches the driver.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.session import cut_lineage
from spreadlens.settings import METRICS


def _counted_below(counts: DataFrame, columns: list[str]) -> DataFrame:
    """``counts`` (metric, value, and ``columns`` of counts) with each column's sum over all smaller values as ``<column>__below``."""
    parts = int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(counts.repartitionByRange(parts, "metric", "value").withColumn("part", F.spark_partition_id()))
    totals = ranged.groupBy("metric", "part").agg(*[F.sum(c).alias(c) for c in columns]).orderBy("metric", "part").collect()
    sums, before = {}, []
    for row in totals:
        own = sums.get(row["metric"], [0] * len(columns))
        before.append((row["metric"], row["part"], *own))
        sums[row["metric"]] = [a + row[c] for a, c in zip(own, columns)]
    schema = ", ".join(["metric string", "part int", *[f"{c}__before long" for c in columns]])
    offsets = counts.sparkSession.createDataFrame(before, schema)
    smaller = Window.partitionBy("metric", "part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    below = {f"{c}__below": F.coalesce(F.sum(c).over(smaller), F.lit(0)) + F.col(f"{c}__before") for c in columns}
    return ranged.join(F.broadcast(offsets), ["metric", "part"]).withColumns(below).select(*counts.columns, *below)


def rank_agreement(rows: DataFrame, metrics: tuple[str, ...] = METRICS) -> DataFrame:
    """(metric_a, metric_b, posts, correlation): Spearman's rank correlation of each pair of columns, in the given order.

    A pair is compared over the rows that have both values, and equal values share the mean of
    their ranks there. The correlation is null for fewer than two rows or if either side is constant.
    """
    values = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])
    has = [F.col(m).isNotNull().cast("long").alias(f"n_{m}") for m in metrics]
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), *metrics)
    long = cut_lineage(numbered.select("row", *has, F.inline(values)).where("value is not null"))
    counted = [f"n_{m}" for m in metrics]
    counts = long.groupBy("metric", "value").agg(*[F.sum(c).alias(c) for c in counted])
    below = _counted_below(counts, counted)
    ranks = below.select("metric", "value", F.array(*[F.col(f"{c}__below") + (F.col(c) + 1) / 2 for c in counted]).alias("ranks"))
    ranked = long.select("row", "metric", "value").join(ranks, ["metric", "value"])
    wide = ranked.groupBy("row").agg(*[F.max(F.when(F.col("metric") == m, F.col("ranks"))).alias(m) for m in metrics])
    pairs = []
    for (i, a), (j, b) in combinations(enumerate(metrics), 2):
        x, y = F.when(F.col(b).isNotNull(), F.col(a)[j]), F.when(F.col(a).isNotNull(), F.col(b)[i])
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
        pairs.append(F.struct(
            F.lit(a).alias("metric_a"), F.lit(b).alias("metric_b"), F.count_if(x.isNotNull() & y.isNotNull()).alias("posts"),
            F.when(varies, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.covar_pop(x, y) / (F.stddev_pop(x) * F.stddev_pop(y))))).alias("correlation"),
        ))
    return wide.agg(F.array(*pairs).alias("pairs")).select(F.inline("pairs"))
