"""Scores of predictions, computed exactly and in parallel.

Regression scores are one aggregate over the rows. Classification areas are
built from per-score class counts: the distinct scores are range-partitioned
and running totals come from a window per partition plus the totals of
earlier partitions, so no task sees more than one range of scores and no
binning is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.session import cut_lineage


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, mse, rmse, mae, r2 over rows where label and prediction are set.

    A single pass: errors are summed beside the variance of the labels. Labels
    that are all equal leave R^2 null.
    """
    rows = pred.select(F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p")).where(
        F.col("y").isNotNull() & F.col("p").isNotNull()
    )
    err = F.col("p") - F.col("y")
    agg = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(err * err).alias("sse"),
        F.sum(F.abs(err)).alias("sae"),
        F.var_pop("y").alias("variance"),
        (F.min("y") == F.max("y")).alias("constant"),
    )
    n = F.col("n").cast("double")
    mse = F.when(F.col("n") > 0, F.col("sse") / n)
    return agg.select(
        F.col("n").cast("long").alias("n"),
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        F.when(F.col("n") > 0, F.col("sae") / n).alias("mae"),
        F.when(~F.col("constant"), 1 - F.try_divide("sse", F.col("variance") * n)).alias("r2"),
    )


def running_totals(df: DataFrame, key: str, cols: list[str], descending: bool = False) -> DataFrame:
    """``df`` (one row per distinct ``key``) with inclusive running sums ``cum_<c>``.

    Range partitioning orders the keys across partitions; a window per
    partition gives local sums; partition totals (one row each) give offsets.
    """
    spark = df.sparkSession
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    order = F.col(key).desc() if descending else F.col(key).asc()
    ranged = cut_lineage(df.repartitionByRange(parts, order).withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.select("*", *[F.sum(c).over(w).alias(f"_loc_{c}") for c in cols])
    totals = ranged.groupBy("_pid").agg(*[F.sum(c).alias(f"_tot_{c}") for c in cols])
    wt = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", *[F.coalesce(F.sum(f"_tot_{c}").over(wt), F.lit(0)).alias(f"_off_{c}") for c in cols])
    joined = local.join(F.broadcast(offsets), "_pid")
    return joined.select(
        *[F.col(c) for c in df.columns], *[(F.col(f"_loc_{c}") + F.col(f"_off_{c}")).alias(f"cum_{c}") for c in cols]
    )


def classification_metrics(pred: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """One row: n, positives, area under ROC (ties count half) and under PR (trapezoids)."""
    rows = pred.select(F.col(label).cast("double").alias("y"), F.col(score).cast("double").alias("s")).where(
        F.col("y").isNotNull() & F.col("s").isNotNull()
    )
    per = rows.groupBy("s").agg(
        F.count_if(F.col("y") == 1).cast("long").alias("pos"), F.count_if(F.col("y") != 1).cast("long").alias("neg")
    )
    cum = running_totals(per, "s", ["pos", "neg"], descending=True)
    totals = per.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    x = cum.crossJoin(F.broadcast(totals))
    tp, fp = F.col("cum_pos"), F.col("cum_neg")
    tp0, fp0 = tp - F.col("pos"), fp - F.col("neg")
    # ROC: a positive at score s beats every negative below s and half of those tied.
    neg_below = F.col("N") - fp
    roc_part = F.col("pos") * (neg_below + 0.5 * F.col("neg"))
    recall = F.try_divide(tp, F.col("P"))
    precision = tp / (tp + fp)
    prev_recall = F.try_divide(tp0, F.col("P"))
    prev_precision = F.when(tp0 + fp0 > 0, tp0 / (tp0 + fp0)).otherwise(precision)
    pr_part = (recall - prev_recall) * (precision + prev_precision) / 2
    agg = x.agg(
        F.first("P").alias("P"),
        F.first("N").alias("N"),
        F.sum(roc_part).alias("roc"),
        F.sum(pr_part).alias("pr"),
    )
    empty_totals = totals.select(F.col("P"), F.col("N"))
    joined = empty_totals.join(agg.drop("P", "N"), how="cross")
    P, N = F.coalesce(F.col("P"), F.lit(0)), F.coalesce(F.col("N"), F.lit(0))
    return joined.select(
        (P + N).cast("long").alias("n"),
        P.cast("long").alias("positives"),
        F.when((P > 0) & (N > 0), F.col("roc") / (P.cast("double") * N)).alias("area_under_roc"),
        F.when(P > 0, F.col("pr")).alias("area_under_pr"),
    )
