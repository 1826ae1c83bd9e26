"""Fold observations into posts, retweets, interactions, visibility and RS.

Everything order-dependent is decided by ``seq = (arrival_ms nulls last,
envelope_id, position)``, never by scan order, so results do not depend on
partitioning, batching or replays.

The fold keeps *mergeable state*:

* per post: the first observation (``min_by`` on seq) and, for each of the
  retweet, favorite and quote counters, the earliest observation reaching its
  maximum (a ``min`` over ``(counter is null, -counter, seq, rs)``);
* per (target, retweeting user): the first retweet.

Each is an aggregate with a partial (map-side) phase, so a post observed in a
third of all lines is combined inside every task before the shuffle. Merging
two states is a union followed by the same aggregate, which is what makes
batch, incremental and streaming ingest agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.functions.scores import engagement, ratio
from spreadlens.operators.observations import flattened_posts
from spreadlens.session import cut_lineage
from spreadlens.settings import INTERACTION_WEIGHTS

LONG_MIN = -(2**63)

_COUNTERS = ("retweet_count", "favorite_count", "quote_count")

# Fields fixed by a post's first observation.
FIRST_FIELDS = [
    "created_at",
    "text",
    "lang",
    "user",
    "user_id",
    "followers",
    "is_quote",
    "quote_to",
    "is_reply",
    "reply_to",
    "is_long",
    "reply_count",
    "characters",
    "terms_count",
    "hashtags",
    "mentions",
    "symbols",
    "media",
    "urls",
    "coordinates",
]


def seq(arrival_ms: Column, envelope_id: Column, position: Column) -> Column:
    """Observation order: arrival time (nulls last), envelope id, position."""
    return F.struct(
        arrival_ms.isNull().alias("late"),
        arrival_ms.alias("arrival_ms"),
        envelope_id.alias("envelope_id"),
        position.cast("int").alias("position"),
    )


def stored_seq() -> Column:
    """A seq that precedes every observation: the stored row counts as first."""
    return F.struct(
        F.lit(False).alias("late"),
        F.lit(LONG_MIN).cast("long").alias("arrival_ms"),
        F.lit(LONG_MIN).cast("long").alias("envelope_id"),
        F.lit(-1).alias("position"),
    )


def _best(counter: Column, seq_col: Column, rs: Column) -> Column:
    """Sort key of the earliest observation reaching a counter's maximum."""
    return F.struct(
        counter.isNull().alias("missing"),
        (-counter).alias("neg"),
        seq_col.alias("seq"),
        rs.alias("rs"),
    )


def compact_observations(obs: DataFrame, fields: list[str] = FIRST_FIELDS) -> DataFrame:
    """Every observation reduced to the ``fields`` the fold reads, in one projection.

    Post fields (text and entities already taken from the extended part when
    truncated) are filled for quote and normal observations; retweet rows keep
    only what the retweet state needs. One projection over one parse feeds
    both states, so the input is parsed once.
    """
    flat = flattened_posts(obs, keep_retweets=True)
    is_rt = F.col("role") == "RT"

    def post_only(c: str) -> Column:
        return F.when(~is_rt, F.col(c)).alias(c)

    return flat.select(
        "role",
        "target_id",
        seq(F.col("arrival_ms"), F.col("envelope_id"), F.col("position")).alias("seq"),
        F.col("post_id").alias("status_id"),
        F.col("user.id").alias("user_id"),
        F.col("user.followers_count").alias("followers"),
        "created_at",
        *[post_only(c) for c in fields if c not in ("user_id", "followers", "created_at")],
        *[post_only(c) for c in ("retweet_count", "quote_count", "favorite_count")],
        F.when(
            ~is_rt,
            ratio(
                engagement(F.col("retweet_count"), F.col("reply_count"), F.col("quote_count")),
                F.col("user.followers_count"),
            ),
        ).alias("rs_obs"),
    )


def _post_state_aggs(first: Column, first_seq: Column, bests: dict[str, Column]) -> list[Column]:
    return [
        F.min_by(first, first_seq).alias("first"),
        F.min(first_seq).alias("first_seq"),
        *[F.min(bests[c]).alias(f"best_{c}") for c in _COUNTERS],
    ]


def post_state(compact: DataFrame) -> DataFrame:
    """Mergeable per-post state: first observation and per-counter best observation."""
    rows = compact.where(F.col("role") != "RT").withColumnRenamed("status_id", "post_id")
    first = F.struct(*[F.col(c) for c in FIRST_FIELDS])
    bests = {c: _best(F.col(c), F.col("seq"), F.col("rs_obs")) for c in _COUNTERS}
    return rows.groupBy("post_id").agg(*_post_state_aggs(first, F.col("seq"), bests))


def merge_post_state(a: DataFrame, b: DataFrame) -> DataFrame:
    """Combine two post states as if their observations had been folded together."""
    both = a.unionByName(b)
    bests = {c: F.col(f"best_{c}") for c in _COUNTERS}
    return both.groupBy("post_id").agg(*_post_state_aggs(F.col("first"), F.col("first_seq"), bests))


def retweet_state(compact: DataFrame) -> DataFrame:
    """Mergeable first retweet per (target, retweeting user)."""
    rts = compact.where((F.col("role") == "RT") & F.col("user_id").isNotNull() & F.col("target_id").isNotNull())
    first = F.struct(
        F.col("status_id").alias("retweet_id"),
        F.col("followers").alias("followers"),
        F.col("created_at").alias("created_at"),
        F.col("seq.arrival_ms").alias("arrival_ms"),
    )
    return (
        rts.select("target_id", "user_id", "seq", first.alias("first"))
        .groupBy("target_id", "user_id")
        .agg(F.min_by("first", "seq").alias("first"), F.min("seq").alias("first_seq"))
    )


def merge_retweet_state(a: DataFrame, b: DataFrame) -> DataFrame:
    return (
        a.unionByName(b)
        .groupBy("target_id", "user_id")
        .agg(F.min_by("first", "first_seq").alias("first"), F.min("first_seq").alias("first_seq"))
    )


# ---------------------------------------------------------------- per-post views of the state

def post_dedup(state: DataFrame) -> DataFrame:
    """One row per post with the columns its first observation fixes."""
    return state.select(
        "post_id",
        "first.created_at",
        "first.text",
        "first.lang",
        "first.user_id",
        "first.followers",
        "first.is_quote",
        "first.quote_to",
        "first.is_reply",
        "first.reply_to",
        "first.reply_count",
        "first.characters",
        "first.terms_count",
        F.col("first_seq.arrival_ms").alias("first_seq_arrival"),
    )


def _max_of(best: Column) -> Column:
    return F.when(~best["missing"], -best["neg"])


def counter_merge(state: DataFrame) -> DataFrame:
    """Counters merged over all observations; reply_count from the first one."""
    return state.select(
        "post_id",
        _max_of(F.col("best_retweet_count")).alias("retweet_count"),
        F.col("first.reply_count").alias("reply_count"),
        _max_of(F.col("best_quote_count")).alias("quote_count"),
        _max_of(F.col("best_favorite_count")).alias("favorite_count"),
    )


def _chosen_rs(*bests: Column) -> Column:
    """RS of the latest of the per-counter chosen observations."""
    return F.greatest(*[F.struct(b["seq"].alias("seq"), b["rs"].alias("rs")) for b in bests])["rs"]


def ratio_success(state: DataFrame) -> DataFrame:
    """RS per post, from the observation that last raised a counter (else the first)."""
    return state.select(
        "post_id", _chosen_rs(*[F.col(f"best_{c}") for c in _COUNTERS]).alias("rs")
    )


def retweet_dedup(rt_state: DataFrame) -> DataFrame:
    return rt_state.select(
        "target_id",
        "user_id",
        "first.retweet_id",
        "first.followers",
        "first.created_at",
        "first.arrival_ms",
    )


# ---------------------------------------------------------------- interactions and credits

def interaction_rows(rt_first: DataFrame, posts_first: DataFrame) -> DataFrame:
    """Interaction rows: RT per first retweet, QT per quote, RP per reply.

    ``rt_first`` has the columns of :func:`retweet_dedup`; ``posts_first`` those
    of :func:`post_dedup`.
    """
    rt = rt_first.select(
        F.col("retweet_id").alias("post_id"), "target_id", "user_id", F.lit("RT").alias("type"), "created_at"
    )
    qt = posts_first.where(F.col("is_quote")).select(
        "post_id", F.col("quote_to").alias("target_id"), "user_id", F.lit("QT").alias("type"), "created_at"
    )
    rp = posts_first.where(F.col("is_reply")).select(
        "post_id", F.col("reply_to").alias("target_id"), "user_id", F.lit("RP").alias("type"), "created_at"
    )
    return rt.unionByName(qt).unionByName(rp)


def _credit(target: Column, value: Column, rt: int, qt: int, rp: int) -> Column:
    return F.struct(
        target.alias("target_id"),
        value.cast("double").alias("value"),
        F.lit(rt).cast("long").alias("n_rt"),
        F.lit(qt).cast("long").alias("n_quote"),
        F.lit(rp).cast("long").alias("n_reply"),
    )


def credits(rt_first: DataFrame, new_posts: DataFrame, known: DataFrame) -> DataFrame:
    """Visibility credits per target, summed.

    ``rt_first``: first retweets to credit (target_id, followers).
    ``new_posts``: posts whose quote / reply interactions are new, with
    ``post_id, followers, is_quote, quote_to, is_reply, reply_to, first_seq``.
    ``known``: every post that may receive credit, ``post_id, first_seq``.

    A quote credits its target with the quoter's followers; a reply that comes
    with a quote of another post credits the replied post with half of them,
    but only if that post was first seen before the quoting one. A plain reply
    credits nothing. Credits to unknown posts are dropped. The sum by target
    has a partial phase, so a hot target is combined map-side.
    """
    w_rt, w_qt, w_rp = (INTERACTION_WEIGHTS[k] for k in ("RT", "QT", "RP"))
    f = F.coalesce(F.col("followers"), F.lit(0))
    rt_rows = rt_first.select(F.inline(F.array(_credit(F.col("target_id"), f * w_rt, 1, 0, 0))))

    quotes = new_posts.where(F.coalesce(F.col("is_quote"), F.lit(False)))
    same = F.coalesce(F.col("is_reply") & (F.col("reply_to") == F.col("quote_to")), F.lit(False))
    # Quote credit; quoting and replying to the same post credits the larger weight once.
    quote_rows = quotes.select(
        F.inline(
            F.array(
                F.when(same, _credit(F.col("quote_to"), f * max(w_qt, w_rp), 0, 1, 1)).otherwise(
                    _credit(F.col("quote_to"), f * w_qt, 0, 1, 0)
                )
            )
        )
    )
    # Reply credit of a quote that answers another post: needs the replied post seen first.
    reply_side = quotes.where(F.col("is_reply") & ~same).select(
        F.col("reply_to").alias("target_id"), (f * w_rp).alias("value"), F.col("first_seq").alias("src_seq")
    )
    known_seq = known.select(F.col("post_id").alias("target_id"), F.col("first_seq").alias("tgt_seq"))
    reply_rows = (
        reply_side.join(known_seq, "target_id")
        .where(F.col("tgt_seq") < F.col("src_seq"))
        .select(F.inline(F.array(_credit(F.col("target_id"), F.col("value"), 0, 0, 1))))
    )
    all_rows = rt_rows.unionByName(quote_rows).unionByName(reply_rows)
    summed = all_rows.groupBy("target_id").agg(
        F.sum("value").alias("credit"),
        F.sum("n_rt").alias("n_rt"),
        F.sum("n_quote").alias("n_quote"),
        F.sum("n_reply").alias("n_reply"),
    )
    return summed.join(known.select(F.col("post_id").alias("target_id")), "target_id", "left_semi")


# ---------------------------------------------------------------- folding state into stored tables

def fold(
    post_st: DataFrame,
    rt_st: DataFrame,
    stored_posts: DataFrame | None = None,
    stored_history: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Fold observation state into stored posts and interactions.

    Returns ``(posts, interactions)``. Posts not stored enter from their first
    observation, with visibility starting at the author's followers. A stored
    post keeps its descriptive fields and reply count; its retweet, quote and
    favorite counts become the greatest of stored and observed values, and RS
    is recomputed treating the stored row as the first observation. Credits
    count only new interactions: first retweets of (target, user) pairs that
    have no stored RT row, and quotes / replies of posts not stored. They add
    to the stored visibility and counts.

    With no stored tables this is the batch ingest of the observations.
    """
    from spreadlens.schemas import INTERACTIONS, POSTS

    if stored_posts is None:
        new_st = post_st
        rt_new = retweet_dedup(rt_st)
        known = post_st.select("post_id", "first_seq")
    else:
        stored_ids = stored_posts.select("post_id")
        new_st = cut_lineage(post_st.join(stored_ids, "post_id", "left_anti"))
        rt_new = retweet_dedup(rt_st)
        if stored_history is not None:
            stored_rt = stored_history.where(F.col("type") == "RT").select("target_id", "user_id").distinct()
            rt_new = rt_new.join(stored_rt, ["target_id", "user_id"], "left_anti")
        known = stored_ids.select("post_id", stored_seq().alias("first_seq")).unionByName(
            new_st.select("post_id", "first_seq")
        )
    rt_new = cut_lineage(rt_new)
    new_first = new_st.select("post_id", "first_seq", *[F.col(f"first.{c}").alias(c) for c in FIRST_FIELDS])
    cr = cut_lineage(credits(rt_new, new_first, known).withColumnRenamed("target_id", "post_id"))

    # New posts: everything from the state.
    bests = [F.col(f"best_{c}") for c in _COUNTERS]
    new_posts = new_st.join(cr, "post_id", "left").select(
        "post_id",
        "first.created_at",
        "first.text",
        "first.lang",
        "first.is_quote",
        "first.is_reply",
        "first.is_long",
        "first.quote_to",
        "first.reply_to",
        "first.characters",
        "first.terms_count",
        "first.hashtags",
        "first.mentions",
        "first.symbols",
        "first.media",
        "first.urls",
        _max_of(F.col("best_retweet_count")).alias("retweet_count"),
        F.col("first.reply_count").alias("reply_count"),
        _max_of(F.col("best_quote_count")).alias("quote_count"),
        _max_of(F.col("best_favorite_count")).alias("favorite_count"),
        "first.coordinates",
        "first.user",
        (F.coalesce(F.col("first.followers").cast("double"), F.lit(0.0)) + F.coalesce("credit", F.lit(0.0))).alias(
            "visibility_value"
        ),
        F.coalesce("n_rt", F.lit(0)).alias("visibility_count_rt"),
        F.coalesce("n_quote", F.lit(0)).alias("visibility_count_quote"),
        F.coalesce("n_reply", F.lit(0)).alias("visibility_count_reply"),
        _chosen_rs(*bests).alias("rs"),
    )

    new_cols = new_posts.select(*[f.name for f in POSTS.fields])
    if stored_posts is None:
        posts = new_cols
    else:
        # Stored posts: merge counters and credits onto the stored row.
        sp = stored_posts.alias("p")
        st = post_st.select("post_id", *[f"best_{c}" for c in _COUNTERS])
        merged = sp.join(st, "post_id", "left").join(cr, "post_id", "left")
        combined = {}
        for c in _COUNTERS:
            stored_best = _best(F.col(f"p.{c}"), stored_seq(), F.col("p.rs"))
            combined[c] = F.least(stored_best, F.col(f"best_{c}"))
        updated = {
            c: F.greatest(F.col(f"p.{c}"), _max_of(F.col(f"best_{c}"))) for c in _COUNTERS
        }
        has_obs = F.col("best_retweet_count").isNotNull()
        overrides = {
            **updated,
            "rs": F.when(has_obs, _chosen_rs(*combined.values())).otherwise(F.col("p.rs")),
            "visibility_value": F.col("p.visibility_value") + F.coalesce("credit", F.lit(0.0)),
            "visibility_count_rt": F.col("p.visibility_count_rt") + F.coalesce("n_rt", F.lit(0)),
            "visibility_count_quote": F.col("p.visibility_count_quote") + F.coalesce("n_quote", F.lit(0)),
            "visibility_count_reply": F.col("p.visibility_count_reply") + F.coalesce("n_reply", F.lit(0)),
        }
        old_posts = merged.select(
            *[overrides.get(f.name, F.col(f"p.{f.name}")).alias(f.name) for f in POSTS.fields]
        )
        posts = old_posts.unionByName(new_cols)

    new_interactions = interaction_rows(rt_new, new_first)
    if stored_history is None:
        return posts, new_interactions
    interactions = stored_history.select(*[f.name for f in INTERACTIONS.fields]).unionByName(new_interactions)
    return posts, interactions


#: What decides the potential audience of captured posts; texts and entities don't.
AUDIENCE_FIELDS = ["followers", "is_quote", "quote_to", "is_reply", "reply_to"]


def visibility(compact: DataFrame) -> DataFrame:
    """The potential audience of every captured post, from observations that have the ``AUDIENCE_FIELDS``."""
    posts = compact.where("role != 'RT'").groupBy(F.col("status_id").alias("post_id"))
    first = cut_lineage(posts.agg(F.min_by(F.struct(*AUDIENCE_FIELDS), "seq").alias("first"), F.min("seq").alias("first_seq")).select("post_id", "first_seq", "first.*"))
    given = credits(retweet_dedup(retweet_state(compact)), first, first.select("post_id", "first_seq")).withColumnRenamed("target_id", "post_id")
    counts = {"visibility_count_rt": "n_rt", "visibility_count_quote": "n_quote", "visibility_count_reply": "n_reply"}
    own = F.coalesce(F.col("followers").cast("double"), F.lit(0.0)) + F.coalesce("credit", F.lit(0.0))
    return first.join(given, "post_id", "left").select("post_id", own.alias("visibility_value"), *[F.coalesce(n, F.lit(0)).cast("long").alias(c) for c, n in counts.items()])
