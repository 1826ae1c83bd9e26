"""Envelopes to observations: the statuses each delivered line carries.

An envelope that retweets yields a retweet observation and continues inside
the retweeted status (its own quoted status is ignored). A status counts as a
quote only when it embeds the quoted status *and* says ``is_quote_status``;
then the quoted status follows. The last status is the *normal* one. Each
observation gets ``position`` counted from the innermost status (0) outward.

All of this is column arithmetic on one row, followed by one ``inline``: no
shuffle, and each line is handled where it was read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.functions.text import token_count
from spreadlens.functions.timeparts import daypart_flag, parse_status_time
from spreadlens.settings import DAYPARTS

_OBS_FIELDS = [
    "id",
    "created_at",
    "text",
    "lang",
    "truncated",
    "display_text_range",
    "in_reply_to_status_id",
    "is_quote_status",
    "retweet_count",
    "reply_count",
    "quote_count",
    "favorite_count",
    "coordinates",
    "user",
    "entities",
    "extended_tweet",
]


def _obs(status: Column) -> Column:
    """The level-independent fields of one status, as a struct."""
    return F.struct(*[status[f].alias(f) for f in _OBS_FIELDS])


def _base(env: Column) -> Column:
    """The status the chain continues from: the retweeted one, else the envelope itself.

    Without its arrival time and retweeted status the envelope has exactly the
    type of a retweeted status, so one struct column serves both cases.
    """
    return F.when(env["retweeted_status"].isNotNull(), env["retweeted_status"]).otherwise(
        env.dropFields("timestamp_ms", "retweeted_status")
    )


def _quote_levels(envelopes: DataFrame) -> int:
    """Levels of quoted statuses that the envelopes' type holds in full."""
    status, levels = envelopes.schema["env"].dataType["quoted_status"].dataType, 0
    while "quoted_status" in status.names:
        status, levels = status["quoted_status"].dataType, levels + 1
    return levels


def _chain(env: Column, quote_levels: int) -> Column:
    """Array of emitted chain elements, outermost first."""
    rt = env["retweeted_status"].isNotNull()
    levels = [_base(env)]
    for _ in range(quote_levels):
        levels.append(levels[-1]["quoted_status"])

    elements = [
        F.struct(
            _obs(env).alias("s"),
            F.lit("RT").alias("role"),
            env["retweeted_status"]["id"].alias("target_id"),
            rt.alias("emitted"),
        )
    ]
    emitted = F.lit(True)
    for status in levels:
        quoted = status["quoted_status"]
        goes_on = quoted.isNotNull() & F.coalesce(status["is_quote_status"], F.lit(False))
        elements.append(
            F.struct(
                _obs(status).alias("s"),
                F.when(goes_on, F.lit("quote")).otherwise(F.lit("normal")).alias("role"),
                F.when(goes_on, quoted["id"]).alias("target_id"),
                emitted.alias("emitted"),
            )
        )
        emitted = emitted & goes_on
    return F.filter(F.array(*elements), lambda e: e["emitted"])


def observations(envelopes: DataFrame) -> DataFrame:
    """One row per status observed in each accepted line, with the full status.

    Columns: the line key, ``envelope_id``, ``arrival_ms``, ``position``,
    ``role`` (RT, quote, normal), ``target_id`` and the struct ``s`` holding
    the status fields.
    """
    # Innermost status first, so the generator's index is the position.
    chain = F.reverse(_chain(F.col("env"), _quote_levels(envelopes)))
    exploded = envelopes.select(
        "file_name", "line_no", "envelope_id", "arrival_ms", F.posexplode(chain).alias("position", "_e")
    )
    return exploded.select(
        "file_name",
        "line_no",
        "envelope_id",
        "arrival_ms",
        F.col("position").cast("int").alias("position"),
        F.col("_e.role").alias("role"),
        F.col("_e.target_id").alias("target_id"),
        F.col("_e.s").alias("s"),
    )


def chain_unnest(envelopes: DataFrame) -> DataFrame:
    """The observed chain of each accepted line as flat rows."""
    obs = observations(envelopes)
    return obs.select(
        "file_name",
        "line_no",
        "envelope_id",
        "arrival_ms",
        "position",
        "role",
        F.col("s.id").alias("status_id"),
        F.col("s.user.id").alias("user_id"),
        F.col("s.user.followers_count").alias("followers"),
        "target_id",
        F.col("s.in_reply_to_status_id").alias("reply_to"),
        F.col("s.retweet_count").alias("retweet_count"),
        F.col("s.reply_count").alias("reply_count"),
        F.col("s.quote_count").alias("quote_count"),
        F.col("s.favorite_count").alias("favorite_count"),
    )


def _display_end(r: Column) -> Column:
    return F.when(F.size(r) >= 2, F.element_at(r, 2))


def flattened_posts(obs: DataFrame, keep_retweets: bool = False) -> DataFrame:
    """Non-retweet observations as first-pass post rows, with all stored fields.

    Text and entities come from the extended part when the status was
    truncated. ``characters`` is the end of the display range (plus the end of
    the extended range when truncated), -1 when a needed range is missing;
    ``terms_count`` counts every whitespace-separated token.
    """
    s = F.col("s")
    truncated = F.coalesce(s["truncated"], F.lit(False))
    ext = s["extended_tweet"]
    text = F.when(truncated, ext["full_text"]).otherwise(s["text"])
    ents = F.when(truncated, ext["entities"]).otherwise(s["entities"])
    end = _display_end(s["display_text_range"])
    ext_end = _display_end(ext["display_text_range"])
    characters = F.coalesce(F.when(truncated, end + ext_end).otherwise(end), F.lit(-1)).cast("int")
    rows = obs if keep_retweets else obs.where(F.col("role") != "RT")
    return rows.select(
        "file_name",
        "line_no",
        "envelope_id",
        "arrival_ms",
        "position",
        "role",
        "target_id",
        F.col("s.id").alias("post_id"),
        parse_status_time(s["created_at"]).alias("created_at"),
        text.alias("text"),
        s["lang"].alias("lang"),
        truncated.alias("is_long"),
        (F.col("role") == "quote").alias("is_quote"),
        F.col("target_id").alias("quote_to"),
        s["in_reply_to_status_id"].isNotNull().alias("is_reply"),
        s["in_reply_to_status_id"].alias("reply_to"),
        characters.alias("characters"),
        token_count(text).alias("terms_count"),
        ents["hashtags"].alias("hashtags"),
        ents["user_mentions"].alias("mentions"),
        ents["symbols"].alias("symbols"),
        ents["media"].alias("media"),
        ents["urls"].alias("urls"),
        s["retweet_count"].alias("retweet_count"),
        s["reply_count"].alias("reply_count"),
        s["quote_count"].alias("quote_count"),
        s["favorite_count"].alias("favorite_count"),
        s["coordinates"].alias("coordinates"),
        s["user"].alias("user"),
    )


def post_flatten(obs: DataFrame) -> DataFrame:
    """First-pass post rows in the compact form: flags, lengths and entity sizes."""
    return flattened_posts(obs).select(
        "file_name",
        "line_no",
        "position",
        "post_id",
        "text",
        "is_long",
        "is_quote",
        "quote_to",
        "is_reply",
        "reply_to",
        "characters",
        "terms_count",
        F.size("hashtags").cast("int").alias("n_hashtags"),
        F.size("mentions").cast("int").alias("n_mentions"),
        F.size("urls").cast("int").alias("n_urls"),
        F.size("media").cast("int").alias("n_media"),
    )


# ---------------------------------------------------------------- envelope kinds

def _kind_flags(env: Column) -> dict[str, Column]:
    retweet = env["retweeted_status"].isNotNull()
    quote = env["quoted_status"].isNotNull()
    reply = env["in_reply_to_status_id"].isNotNull()
    original = ~retweet & ~quote
    return {"retweet": retweet, "quote": quote, "reply": reply, "original": original, "plain": original & ~reply}


def post_classify(envelopes: DataFrame) -> DataFrame:
    """Three independent flags per accepted line: retweet, quote, reply."""
    k = _kind_flags(F.col("env"))
    return envelopes.select(
        "file_name",
        "line_no",
        "envelope_id",
        k["retweet"].alias("is_retweet"),
        k["quote"].alias("is_quote"),
        k["reply"].alias("is_reply"),
    )


def filter_by_kind(envelopes: DataFrame, kinds: tuple[str, ...] = ("retweet", "quote", "reply", "original", "plain")) -> DataFrame:
    """One row per (kind, accepted line) the line satisfies.

    The kinds are tested on top-level fields; a line appears under each kind
    it meets. Built as one pass with an array of matching kinds, then exploded.
    """
    k = _kind_flags(F.col("env"))
    matching = F.filter(
        F.array(*[F.when(k[name], F.lit(name)) for name in kinds]), lambda x: x.isNotNull()
    )
    return envelopes.select(F.explode(matching).alias("kind"), "file_name", "line_no", "envelope_id")


def corpus_census(envelopes: DataFrame) -> DataFrame:
    """Counts of accepted envelopes, in total and by kind, in one aggregate."""
    k = _kind_flags(F.col("env"))
    return envelopes.agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if(k["retweet"]).alias("retweets"),
        F.count_if(k["quote"]).alias("quotes"),
        F.count_if(k["original"]).alias("originals"),
        F.count_if(k["reply"]).alias("replies"),
    )


def hourly_volume(envelopes: DataFrame) -> DataFrame:
    """Accepted envelopes by kind for each UTC hour in which they arrived; a null hour holds those without a time."""
    hour = F.timestamp_seconds(F.floor(F.col("arrival_ms") / 3_600_000) * 3600)
    k = _kind_flags(F.col("env"))
    return envelopes.groupBy(hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("envelopes"),
        F.count_if(k["retweet"]).alias("retweets"),
        F.count_if(k["quote"]).alias("quotes"),
        F.count_if(k["original"]).alias("originals"),
        F.count_if(k["reply"]).alias("replies"),
    )


def volume_breakdown(envelopes: DataFrame) -> DataFrame:
    """Accepted envelopes by language, kind and part of day, with all subtotals and the grand total.

    ``by_lang``, ``by_kind`` and ``by_daypart`` tell which of the three a row keeps apart: a null
    language is an unknown one where ``by_lang`` is true, and all languages where it is false.
    An envelope has the first kind that it meets of retweet, quote and reply, else it is an original.
    """
    k = _kind_flags(F.col("env"))
    kind = F.when(k["retweet"], "retweet").when(k["quote"], "quote").when(k["reply"], "reply").otherwise("original")
    part = F.coalesce(*[F.when(daypart_flag(F.col("created_at"), p) == 1, F.lit(p)) for p in DAYPARTS])
    rows = envelopes.select(F.col("env.lang").alias("lang"), kind.alias("kind"), part.alias("daypart"))
    kept = [(F.grouping(c) == 0).alias(f"by_{c}") for c in rows.columns]
    return rows.cube(*rows.columns).agg(*kept, F.count("*").alias("envelopes")).select("by_lang", "by_kind", "by_daypart", *rows.columns, "envelopes")


def origin_resolve(envelopes: DataFrame, stored_posts: DataFrame) -> DataFrame:
    """The origin behind each envelope and whether it is already stored.

    Steps into the retweeted status when present, then follows quoted statuses
    while present (``is_quote_status`` is not consulted). ``in_stored`` comes
    from a left join against the stored post ids (a shuffle on the origin id;
    no broadcast, since the stored table grows with the data).
    """
    env = F.col("env")
    status = _base(env)
    cur = status["id"]
    hops = F.when(env["retweeted_status"].isNotNull(), F.lit(1)).otherwise(F.lit(0))
    for _ in range(_quote_levels(envelopes) + 1):
        quoted = status["quoted_status"]
        present = quoted.isNotNull()
        cur = F.when(present, quoted["id"]).otherwise(cur)
        hops = hops + F.when(present, 1).otherwise(0)
        status = quoted
    resolved = envelopes.select("file_name", "line_no", "envelope_id", cur.alias("origin_id"), hops.cast("int").alias("hops"))
    stored_ids = stored_posts.select(F.col("post_id").alias("origin_id")).withColumn("in_stored", F.lit(True))
    return resolved.join(stored_ids, "origin_id", "left").select(
        "file_name", "line_no", "envelope_id", "origin_id", "hops", F.coalesce("in_stored", F.lit(False)).alias("in_stored")
    )
