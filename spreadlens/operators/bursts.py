"""Bursts of activity around posts: runs of interactions without a long break.

All interactions with a post inside one bucket of time as long as the break belong to the same
burst. So each post and bucket is one row, summed up before the shuffle, and only these rows
are put in order. A viral post costs as many of them as it had busy buckets, not interactions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.operators.accounts import distinct_interactions
from spreadlens.session import cut_lineage

BREAK_SECONDS = 1800


def activity_bursts(interactions: DataFrame, seconds: int = BREAK_SECONDS) -> DataFrame:
    """(target_id, started_at, ended_at, interactions, accounts): one row per burst around a post.

    An interaction less than ``seconds`` after the one before belongs to the same burst. Copies of
    an interaction count once, and accounts once per burst. Rows without a target or time are left out.
    """
    bucket = F.floor(F.unix_micros("created_at") / (seconds * 1_000_000))
    acts = distinct_interactions(interactions).where("target_id is not null and created_at is not null")
    by_account = acts.groupBy("target_id", bucket.alias("bucket"), "user_id").agg(
        F.min("created_at").alias("first"), F.max("created_at").alias("last"), F.count("*").alias("n")
    )
    by_account = cut_lineage(by_account)
    buckets = by_account.groupBy("target_id", "bucket").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("n").alias("n"))
    order = Window.partitionBy("target_id").orderBy("bucket")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(order))
    begins = F.when(F.coalesce(pause >= seconds * 1_000_000, F.lit(True)), F.col("first"))
    placed = cut_lineage(buckets.withColumn("begins", begins).withColumn("started_at", F.last("begins", ignorenulls=True).over(order)))
    burst = ["target_id", "started_at"]
    sizes = placed.groupBy(*burst).agg(F.max("last").alias("ended_at"), F.sum("n").alias("interactions"))
    users = by_account.select("target_id", "bucket", "user_id").join(placed.select(*burst, "bucket"), ["target_id", "bucket"])
    users = users.select(*burst, "user_id").distinct().groupBy(*burst).agg(F.count("user_id").alias("accounts"))
    return sizes.join(users, burst).select(*burst, "ended_at", "interactions", "accounts")
