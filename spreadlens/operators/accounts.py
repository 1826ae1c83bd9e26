"""Accounts: their influence, their audience when they acted, and whether they act in concert.

Rows of recorded interactions that are equal in post and type are copies of one
interaction and count once. Stored tables are written before a join on a key that one
viral post or busy account may dominate, so that both sides are shuffled
right below the join and adaptive execution can split a large partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.operators.cascade import edge_weight
from spreadlens.session import cut_lineage

#: The share of an account's influence that comes from others; the rest is the same for all.
DAMPING = 0.85
#: Steps of the influence iteration that one job takes before their change is looked at.
STEPS = 6


def distinct_interactions(interactions: DataFrame) -> DataFrame:
    """Recorded interactions without copies."""
    return interactions.dropDuplicates(["post_id", "type"])


# ---------------------------------------------------------------- influence

def account_links(interactions: DataFrame, posts: DataFrame) -> DataFrame:
    """(source, target, w): the summed weight with which an account spreads, quotes and answers another's stored posts."""
    authors = posts.select(F.col("post_id").alias("target_id"), F.col("user.id").alias("target")).where("target is not null")
    acts = distinct_interactions(interactions).where("user_id is not null")
    acts = acts.groupBy(F.col("user_id").alias("source"), "target_id").agg(F.sum(edge_weight(F.col("type"))).alias("w"))
    pairs = cut_lineage(acts).join(authors, "target_id").where("source != target")
    return pairs.groupBy("source", "target").agg(F.sum("w").alias("w")).where("w > 0")


def account_influence(interactions: DataFrame, posts: DataFrame, tolerance: float = 2e-5) -> DataFrame:
    """(user_id, influence, spreaders): each account's rank in the network of who spreads whom.

    An account passes most of its influence on to those it spreads, by weight; accounts that spread
    nobody pass it to all. Influence adds up to 1. That spreading to all only scales the result,
    so the iteration solves ``x = 1 + DAMPING * (x passed on by links)`` and scales it at the end.
    Only accounts that both spread and are spread change from step to step; all others are
    settled beforehand. The iteration ends when ``STEPS`` steps change no value by more than ``tolerance`` of itself.
    """
    links = cut_lineage(account_links(interactions, posts))
    out = links.groupBy("source").agg(F.sum("w").alias("all"))
    shares = cut_lineage(links.join(out, "source").select("source", "target", (DAMPING * F.col("w") / F.col("all")).alias("share")))
    spread = shares.select(F.col("target").alias("source")).distinct()
    moving = cut_lineage(shares.join(spread, "source", "left_semi"))
    settled = shares.join(spread, "source", "left_anti").select(F.col("target").alias("id"), F.col("share").alias("x"))
    base = settled.unionByName(shares.select(F.col("target").alias("id")).distinct().withColumn("x", F.lit(1.0)))
    base = cut_lineage(base.groupBy("id").agg(F.sum("x").alias("x")))

    before = base
    while True:
        x = before
        for _ in range(STEPS):
            passed = moving.join(x.withColumnRenamed("id", "source"), "source").select(F.col("target").alias("id"), (F.col("x") * F.col("share")).alias("x"))
            x = base.unionByName(passed).groupBy("id").agg(F.sum("x").alias("x"))
        x = cut_lineage(x)
        change = x.join(before.withColumnRenamed("x", "was"), "id").agg(F.max(F.abs(F.col("x") - F.col("was")) / F.col("x"))).first()[0]
        before = x
        if (change or 0.0) <= tolerance:
            break

    accounts = interactions.select("user_id").unionByName(posts.select(F.col("user.id").alias("user_id"))).where("user_id is not null").distinct()
    spreaders = links.groupBy(F.col("target").alias("user_id")).agg(F.count("*").alias("spreaders"))
    ranked = accounts.join(before.withColumnRenamed("id", "user_id"), "user_id", "left").join(spreaders, "user_id", "left")
    ranked = cut_lineage(ranked.select("user_id", F.coalesce("x", F.lit(1.0)).alias("x"), F.coalesce("spreaders", F.lit(0)).cast("long").alias("spreaders")))
    total = ranked.agg(F.sum("x")).first()[0] or 1.0
    return ranked.select("user_id", (F.col("x") / total).alias("influence"), "spreaders")


# ---------------------------------------------------------------- audience of spreaders

def follower_sightings(posts: DataFrame, chain: DataFrame) -> DataFrame:
    """(user_id, seen_at, followers): follower counts seen in stored posts and in the statuses of captured lines.

    ``chain`` has the columns of ``chain_unnest``. Of several counts seen at one time the largest stays.
    """
    stored = posts.select(F.col("user.id").alias("user_id"), F.col("created_at").alias("seen_at"), F.col("user.followers_count").alias("followers"))
    captured = chain.select("user_id", F.timestamp_millis("arrival_ms").alias("seen_at"), "followers")
    seen = stored.unionByName(captured).dropna()
    return seen.groupBy("user_id", "seen_at").agg(F.max("followers").alias("followers"))


def spreader_followers(interactions: DataFrame, sightings: DataFrame) -> DataFrame:
    """Each interaction with its account's ``followers`` as last seen by then, and when (``seen_at``); null if never seen before.

    Time is cut into hours. The latest sighting before an hour comes from one small row for each
    account and hour, so the ordered search within an account never covers more than one hour of its rows.
    """
    acts = distinct_interactions(interactions).select("post_id", "type", "target_id", "user_id", "created_at")
    seen = F.struct("seen_at", "followers")
    both = cut_lineage(
        acts.select("user_id", F.col("created_at").alias("at"), F.struct("post_id", "type", "target_id").alias("act"), F.lit(None).cast(sightings.select(seen).schema[0].dataType).alias("seen"))
        .unionByName(sightings.select("user_id", F.col("seen_at").alias("at"), seen.alias("seen")), allowMissingColumns=True)
        .withColumn("hour", F.date_trunc("hour", "at"))
    )
    hours = both.groupBy("user_id", "hour").agg(F.max("seen").alias("seen"))
    earlier = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.select("user_id", "hour", F.col("hour").alias("at"), F.max("seen").over(earlier).alias("seen")).where("seen is not null")
    so_far = Window.partitionBy("user_id", "hour").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = both.unionByName(carried, allowMissingColumns=True).withColumn("latest", F.max("seen").over(so_far)).where("act is not null")
    return found.select("act.post_id", "act.type", "act.target_id", "user_id", F.col("at").alias("created_at"), "latest.followers", "latest.seen_at")


# ---------------------------------------------------------------- accounts in concert

def _near_in_time(rows: DataFrame, others: DataFrame, keys: list[str], seconds: int) -> DataFrame:
    """Pairs of rows, equal in ``keys``, of which the other (``then``, ``other``) comes at most ``seconds`` after the first (``at``, ``user_id``)."""
    bucket = F.floor(F.unix_micros("at") / (seconds * 1_000_000))
    first = rows.withColumn("bucket", bucket)
    later = others.withColumn("bucket", F.explode(F.array(bucket, bucket - 1))).withColumnsRenamed({"at": "then", "user_id": "other"})
    apart = F.unix_micros("then") - F.unix_micros("at")
    return first.join(later, [*keys, "bucket"]).where((F.col("user_id") != F.col("other")) & apart.between(0, seconds * 1_000_000))


def coordinated_accounts(interactions: DataFrame, seconds: int = 60) -> DataFrame:
    """(user_a, user_b, posts): pairs of accounts that retweeted two or more of the same posts within ``seconds`` of each other.

    Two accounts with two posts in common also share one that is not the most retweeted post of
    either. So candidates are looked for without each account's most retweeted post, which keeps the
    viral posts, and every account with a single post, out of the search. All posts of the candidates are then compared.
    """
    acts = interactions.where("type = 'RT'").select("user_id", "target_id", F.col("created_at").alias("at")).dropna().distinct()
    acts = cut_lineage(acts)
    retweets = acts.groupBy("target_id").agg(F.count("*").alias("n"))
    posts = cut_lineage(acts.select("user_id", "target_id").distinct()).join(retweets, "target_id")
    last = posts.groupBy("user_id").agg(F.max(F.struct("n", "target_id")).alias("last"))
    rare = cut_lineage(acts.join(last, "user_id").where("target_id != last.target_id").drop("last"))
    met = _near_in_time(rare, rare, ["target_id"], seconds)
    pair = [F.least("user_id", "other").alias("user_a"), F.greatest("user_id", "other").alias("user_b")]
    candidates = cut_lineage(met.select(*pair).distinct())
    of_a = candidates.join(acts.withColumnRenamed("user_id", "user_a"), "user_a")
    of_b = acts.select(F.col("user_id").alias("user_b"), "target_id", F.col("at").alias("then"))
    both = cut_lineage(of_a).join(of_b, ["user_b", "target_id"])
    near = F.abs(F.unix_micros("then") - F.unix_micros("at")) <= seconds * 1_000_000
    together = both.where(near).select("user_a", "user_b", "target_id").distinct()
    return together.groupBy("user_a", "user_b").agg(F.count("*").alias("posts")).where("posts > 1")

