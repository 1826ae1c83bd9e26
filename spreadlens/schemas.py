"""Fixed schemas of capture lines, status envelopes and stored tables.

Statuses nest: a retweet carries the retweeted status, a quote the quoted
status, and a retweet of a quote both. The recursive type is unrolled to a
set number of quote levels; below the last level only the quoted id is kept,
so deeper chains are still detected.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, B, I, D = T.LongType(), T.StringType(), T.BooleanType(), T.IntegerType(), T.DoubleType()


def _f(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


INDICES = T.ArrayType(I)

HASHTAG = T.StructType([_f("text", S), _f("indices", INDICES)])
MENTION = T.StructType([_f("id", L), _f("screen_name", S), _f("name", S), _f("indices", INDICES)])
URL = T.StructType([_f("url", S), _f("expanded_url", S), _f("display_url", S), _f("indices", INDICES)])
MEDIA = T.StructType([_f("id", L), _f("type", S), _f("url", S), _f("media_url", S), _f("indices", INDICES)])

ENTITIES = T.StructType(
    [
        _f("hashtags", T.ArrayType(HASHTAG)),
        _f("symbols", T.ArrayType(HASHTAG)),
        _f("user_mentions", T.ArrayType(MENTION)),
        _f("urls", T.ArrayType(URL)),
        _f("media", T.ArrayType(MEDIA)),
    ]
)

COORDINATES = T.StructType([_f("type", S), _f("coordinates", T.ArrayType(D))])

USER = T.StructType(
    [
        _f("id", L),
        _f("screen_name", S),
        _f("verified", B),
        _f("followers_count", L),
        _f("friends_count", L),
        _f("listed_count", L),
        _f("statuses_count", L),
        _f("geo_enabled", B),
        _f("location", S),
        _f("lang", S),
        _f("created_at", S),
    ]
)

EXTENDED = T.StructType([_f("full_text", S), _f("display_text_range", INDICES), _f("entities", ENTITIES)])

_STATUS_FIELDS = [
    _f("id", L),
    _f("created_at", S),
    _f("text", S),
    _f("lang", S),
    _f("truncated", B),
    _f("display_text_range", INDICES),
    _f("in_reply_to_status_id", L),
    _f("is_quote_status", B),
    _f("quoted_status_id", L),
    _f("retweet_count", L),
    _f("reply_count", L),
    _f("quote_count", L),
    _f("favorite_count", L),
    _f("coordinates", COORDINATES),
    _f("user", USER),
    _f("entities", ENTITIES),
    _f("extended_tweet", EXTENDED),
]

# The status fields every observation carries, whatever its nesting level.
STATUS_FIELD_NAMES = [f.name for f in _STATUS_FIELDS]


def status_type(quote_levels: int) -> T.StructType:
    """A status with ``quote_levels`` levels of embedded quoted statuses."""
    inner = status_type(quote_levels - 1) if quote_levels > 0 else T.StructType([_f("id", L)])
    return T.StructType(list(_STATUS_FIELDS) + [_f("quoted_status", inner)])


def envelope_type(quote_levels: int) -> T.StructType:
    """A delivered status: a status plus its arrival time and retweeted status."""
    return T.StructType(
        list(status_type(quote_levels).fields)
        + [_f("timestamp_ms", S), _f("retweeted_status", status_type(quote_levels))]
    )


CAPTURE_LINES = T.StructType([_f("file_name", S), _f("line_no", L), _f("line", S)])

POSTS = T.StructType(
    [
        _f("post_id", L),
        _f("created_at", T.TimestampType()),
        _f("text", S),
        _f("lang", S),
        _f("is_quote", B),
        _f("is_reply", B),
        _f("is_long", B),
        _f("quote_to", L),
        _f("reply_to", L),
        _f("characters", I),
        _f("terms_count", I),
        _f("hashtags", T.ArrayType(HASHTAG)),
        _f("mentions", T.ArrayType(MENTION)),
        _f("symbols", T.ArrayType(HASHTAG)),
        _f("media", T.ArrayType(MEDIA)),
        _f("urls", T.ArrayType(URL)),
        _f("retweet_count", L),
        _f("reply_count", L),
        _f("quote_count", L),
        _f("favorite_count", L),
        _f("coordinates", COORDINATES),
        _f("user", USER),
        _f("visibility_value", D),
        _f("visibility_count_rt", L),
        _f("visibility_count_quote", L),
        _f("visibility_count_reply", L),
        _f("rs", D),
    ]
)

INTERACTIONS = T.StructType(
    [_f("post_id", L), _f("target_id", L), _f("user_id", L), _f("type", S), _f("created_at", T.TimestampType())]
)

EDGES = T.StructType([_f("child_id", L), _f("parent_id", L), _f("link_type", S)])
