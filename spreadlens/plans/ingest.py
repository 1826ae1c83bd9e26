"""Ingest jobs: capture lines to posts, interactions and the cascade graph.

``batch_state`` runs the per-line work (clean, parse, unnest) and the two
state aggregates; ``capture_ingest`` folds that state into fresh tables;
``incremental_ingest`` folds it into stored tables and writes new snapshots.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.operators import cascade, folding
from spreadlens.operators.observations import observations
from spreadlens.session import cut_lineage, spread, write_table
from spreadlens.sources.capture import capture_clean, raw_load


@dataclass
class BatchState:
    """What one batch of capture lines contributes, before folding."""

    envelopes: DataFrame
    rejects: DataFrame
    observations: DataFrame
    posts: DataFrame
    retweets: DataFrame


def batch_state(lines: DataFrame) -> BatchState:
    """Parse and unnest ``lines`` once, then aggregate both states from that pass.

    The compact observations and both states are checkpointed: the fold reads
    each state several times, and none of those reads re-parses the input.
    """
    kept = spread(capture_clean(lines))
    envelopes, rejects = raw_load(kept)
    obs = observations(envelopes)
    compact = cut_lineage(folding.compact_observations(obs))
    return BatchState(
        envelopes=envelopes,
        rejects=rejects,
        observations=compact,
        posts=cut_lineage(folding.post_state(compact)),
        retweets=cut_lineage(folding.retweet_state(compact)),
    )


INGEST_COLUMNS = [
    "post_id",
    "created_at",
    "user_id",
    "is_quote",
    "quote_to",
    "is_reply",
    "reply_to",
    "retweet_count",
    "reply_count",
    "quote_count",
    "favorite_count",
    "visibility_value",
    "visibility_count_rt",
    "visibility_count_quote",
    "visibility_count_reply",
    "rs",
]


def ingest_view(posts: DataFrame) -> DataFrame:
    """The ingest columns of a posts table (``user_id`` from the author struct)."""
    return posts.withColumn("user_id", F.col("user.id")).select(*INGEST_COLUMNS)


def ingest_posts(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posts and interactions of a batch of capture lines, without writing anything."""
    st = batch_state(lines)
    return folding.fold(st.posts, st.retweets)


def captured_audience(lines: DataFrame) -> DataFrame:
    """The potential audience of every post in a batch of capture lines; only what decides it is kept of each line."""
    obs = observations(raw_load(spread(capture_clean(lines)))[0])
    return folding.visibility(cut_lineage(folding.compact_observations(obs, folding.AUDIENCE_FIELDS)))


def capture_ingest(lines: DataFrame, out: str) -> dict[str, DataFrame]:
    """Batch job: capture lines to posts, interactions, rejects, edges and vertices.

    Each table is written under ``out`` and returned read back, so later
    steps start from the written files instead of recomputing the lineage.
    """
    st = batch_state(lines)
    rejects = write_table(st.rejects, f"{out}/rejects")
    posts_df, interactions_df = folding.fold(st.posts, st.retweets)
    posts = write_table(posts_df, f"{out}/posts")
    interactions = write_table(interactions_df, f"{out}/interactions")
    edges = write_table(cascade.cascade_edges(interactions), f"{out}/edges")
    vertices = write_table(cascade.cascade_vertices(posts, edges), f"{out}/vertices")
    return {"posts": posts, "interactions": interactions, "edges": edges, "vertices": vertices, "rejects": rejects}


def top_audience_posts(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` posts with the largest visibility, ties by id; a top-k, no global sort."""
    from spreadlens.operators.ranking import top_k

    return top_k(posts, "visibility_value", k, extra=["visibility_count_rt"]).select(
        "rank", "post_id", F.col("value").alias("visibility_value"), "visibility_count_rt"
    )


def incremental_ingest(
    lines: DataFrame,
    stored_posts: DataFrame,
    stored_history: DataFrame,
    out: str,
) -> tuple[DataFrame, DataFrame]:
    """Fold a capture batch into stored posts and interactions; write new snapshots.

    The new snapshots go to fresh folders under ``out``; the prior tables are
    only read, so they stay intact until the new ones are complete. Replaying
    the same batch onto the result changes nothing.
    """
    st = batch_state(lines)
    st.rejects.write.parquet(f"{out}/rejects")
    posts_df, interactions_df = folding.fold(st.posts, st.retweets, stored_posts, stored_history)
    posts = write_table(posts_df, f"{out}/posts")
    interactions = write_table(interactions_df, f"{out}/interactions")
    return posts, interactions


INCREMENTAL_COLUMNS = [
    "post_id",
    "retweet_count",
    "reply_count",
    "quote_count",
    "favorite_count",
    "visibility_value",
    "visibility_count_rt",
    "visibility_count_quote",
    "visibility_count_reply",
    "rs",
]
