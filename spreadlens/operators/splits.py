"""Reproducible splits decided by post id and seed alone.

Each post gets a uniform number in [0, 1) from a hash of (seed, post_id):
the split depends on nothing else, so repartitioning, reordering or adding
other rows never moves a post. md5 is used because other engines have it too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.settings import SPLIT_SEED


def uniform(key: Column, seed: int = SPLIT_SEED, salt: str = "") -> Column:
    """A number in [0, 1) from the first 52 bits of md5(seed:salt:key)."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(salt), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 13), 16, 10).cast("decimal(20,0)").cast("double")
    return bits / F.lit(float(1 << 52))


def split_random(rows: DataFrame, seed: int = SPLIT_SEED, shares: tuple[float, float] = (0.6, 0.2)) -> DataFrame:
    """``rows`` with ``split`` = train / validation / test (default 60 / 20 / 20)."""
    u = uniform(F.col("post_id"), seed)
    a, b = shares
    part = F.when(u < a, "train").when(u < a + b, "validation").otherwise("test")
    return rows.withColumn("split", part)


def split_stratified(rows: DataFrame, seed: int = SPLIT_SEED, train: float = 0.6) -> DataFrame:
    """Per class: train with probability ``train``, else validation or test with equal chance.

    Rows with a null label are left out. The draw does not depend on the class
    size, so every class gets the same shares in expectation.
    """
    u = uniform(F.col("post_id"), seed)
    v = uniform(F.col("post_id"), seed, "rest")
    part = F.when(u < train, "train").when(v < 0.5, "validation").otherwise("test")
    return rows.where(F.col("label").isNotNull()).withColumn("split", part)


def split_audit(split_rows: DataFrame) -> DataFrame:
    """(split, label, n) per part and for the union of the parts ('all').

    Each row is counted under its part and under 'all' in one aggregate.
    """
    tagged = split_rows.select(F.explode(F.array(F.col("split"), F.lit("all"))).alias("split"), "label")
    return tagged.groupBy("split", "label").agg(F.count(F.lit(1)).alias("n"))
