"""Keyed lookups and keyed updates of stored tables, as set joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.session import cut_lineage

# Fields a patch may change; integer fields take the result truncated toward zero.
PATCHABLE = {
    "retweet_count": "long",
    "quote_count": "long",
    "favorite_count": "long",
    "visibility_value": "double",
    "visibility_count_rt": "long",
    "visibility_count_quote": "long",
    "visibility_count_reply": "long",
}


def post_lookup(posts: DataFrame, keys: DataFrame, key: str = "post_id") -> DataFrame:
    """Stored rows whose id is among ``keys`` (repeated keys return rows once).

    Keys are deduplicated map-side first, so a key requested millions of times
    reaches the semi join once.
    """
    wanted = keys.select(F.col(key).alias("post_id")).distinct()
    return posts.join(wanted, "post_id", "left_semi").select(
        "post_id", F.col("user.id").alias("user_id"), "is_quote", "is_reply", "visibility_value"
    )


def history_lookup(
    history: DataFrame,
    target_id: int | None = None,
    user_id: int | None = None,
    type_: str | None = None,
    post_id: int | None = None,
) -> DataFrame:
    """Recorded interactions with the given target (or source post), user and type.

    Omitted arguments do not filter; repeated rows stay repeated.
    """
    cond = F.lit(True)
    if target_id is not None:
        cond = cond & (F.col("target_id") == F.lit(target_id))
    if post_id is not None:
        cond = cond & (F.col("post_id") == F.lit(post_id))
    if user_id is not None:
        cond = cond & (F.col("user_id") == F.lit(user_id))
    if type_ is not None:
        cond = cond & (F.col("type") == F.lit(type_))
    return history.where(cond).select("post_id", "target_id", "user_id", "type", "created_at")


def busiest_target(history: DataFrame) -> int | None:
    """The target with the most recorded rows, smallest id on ties (one aggregate, one top-1)."""
    row = (
        history.groupBy("target_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("target_id").asc())
        .first()
    )
    return None if row is None else row["target_id"]


def patch_effects(patches: DataFrame) -> DataFrame:
    """Per (post, field): the last set (if any) and the sum of increments after it.

    Patches are ordered by ``patch_id``. Only valid patches count: a
    patchable field (exact match), op 'set' or 'inc', a non-null amount. The
    fold is an aggregate: the last set by ``max_by``, then a second aggregate
    of the increments issued after it, both with partial phases, so a post
    patched millions of times does not land in one task as a list.
    """
    valid = patches.where(
        F.col("field").isin(list(PATCHABLE)) & F.col("op").isin("set", "inc") & F.col("amount").isNotNull()
    )
    last_set = cut_lineage(
        valid.where(F.col("op") == "set")
        .groupBy("post_id", "field")
        .agg(F.max("patch_id").alias("set_id"), F.max_by("amount", "patch_id").alias("set_value"))
    )
    keys = ["post_id", "field"]
    incs = valid.where(F.col("op") == "inc").select("post_id", "field", "patch_id", "amount")
    # The last sets are written first, so a shuffle lies right below both sides and a hot (post, field) can be split.
    inc_after = (
        incs.join(last_set.select(*keys, "set_id"), keys, "left")
        .where(F.col("set_id").isNull() | (F.col("patch_id") > F.col("set_id")))
        .groupBy(*keys)
        .agg(F.sum("amount").alias("inc_after"))
    )
    both = last_set.select(*keys, "set_value", F.lit(None).cast("double").alias("inc_after")).unionByName(
        inc_after.select(*keys, F.lit(None).cast("double").alias("set_value"), "inc_after")
    )
    return both.groupBy(*keys).agg(F.max("set_value").alias("set_value"), F.max("inc_after").alias("inc_after"))


def keyed_update(posts: DataFrame, patches: DataFrame) -> DataFrame:
    """Stored posts with the patches applied; unknown posts and fields are ignored.

    Effects are pivoted to one row per post (one aggregate over the small
    effect table) and left-joined, so untouched posts pass through unchanged.
    """
    eff = patch_effects(patches)
    wide = eff.groupBy("post_id").agg(
        *[
            agg
            for f in PATCHABLE
            for agg in (
                F.max(F.when(F.col("field") == f, F.lit(True))).alias(f"{f}__hit"),
                F.max(F.when(F.col("field") == f, F.col("set_value"))).alias(f"{f}__set"),
                F.max(F.when(F.col("field") == f, F.col("inc_after"))).alias(f"{f}__inc"),
            )
        ]
    )
    joined = posts.join(wide, "post_id", "left")
    out = []
    for c in posts.columns:
        if c in PATCHABLE:
            base = F.coalesce(F.col(f"{c}__set"), F.col(c).cast("double"))
            new = base + F.coalesce(F.col(f"{c}__inc"), F.lit(0.0))
            typed = new.cast("long") if PATCHABLE[c] == "long" else new
            out.append(F.when(F.col(f"{c}__hit").isNull(), F.col(c)).otherwise(typed).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)
