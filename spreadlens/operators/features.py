"""Model features of stored posts: recounted text lengths, flags, dayparts, scaling.

All features are built-in column expressions (no Python UDF), so a whole
feature row is computed inside one codegen stage. Scaling bounds come from
one aggregate and reach the rows as a one-row broadcast; the bounds used are
returned so that a model can be applied later with the same scaling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.functions.scores import flag, non_empty
from spreadlens.functions.text import character_count, term_count
from spreadlens.functions.timeparts import (
    daypart_flag,
    utc_day_of_year,
    utc_minute_of_day,
    utc_month,
    utc_weekday,
)
from spreadlens.operators.metrics import metric_bounds, min_max_scale, with_bounds
from spreadlens.settings import DAYPARTS, FEATURE_COLUMNS, RAW_FEATURE_COLUMNS


def text_characters(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", character_count(F.col("text"), F.col("is_reply")).alias("characters"))


def text_terms(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", term_count(F.col("text"), F.col("is_reply")).alias("terms"))


def presence_columns() -> dict:
    return {
        "verified": flag(F.col("user.verified")),
        "rp": flag(F.col("is_reply")),
        "qt": flag(F.col("is_quote")),
        "has_url": non_empty(F.col("urls")),
        "has_hashtags": non_empty(F.col("hashtags")),
        "has_mentions": non_empty(F.col("mentions")),
        "has_media": non_empty(F.col("media")),
        "has_coordinates": flag(F.col("coordinates").isNotNull()),
    }


def presence_flags(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", *[c.alias(n) for n, c in presence_columns().items()])


def daypart_flags(posts: DataFrame) -> DataFrame:
    return posts.select("post_id", *[daypart_flag(F.col("created_at"), p).alias(p) for p in DAYPARTS])


def calendar_features(posts: DataFrame) -> DataFrame:
    ts = F.col("created_at")
    return posts.select(
        "post_id",
        utc_minute_of_day(ts).alias("minute_of_day"),
        utc_weekday(ts).alias("weekday"),
        utc_month(ts).alias("month"),
        utc_day_of_year(ts).alias("day_of_year"),
    )


SCALED = {"characters": "characters_scaled", "terms": "terms_scaled", "followers": "followers_scaled"}


def scale_inputs(posts: DataFrame) -> DataFrame:
    """The three unscaled inputs: recounted characters and terms, and followers."""
    return posts.select(
        "post_id",
        character_count(F.col("text"), F.col("is_reply")).cast("double").alias("characters"),
        term_count(F.col("text"), F.col("is_reply")).cast("double").alias("terms"),
        F.col("user.followers_count").cast("double").alias("followers"),
    )


def feature_bounds(posts: DataFrame) -> DataFrame:
    """Bounds of characters, terms and followers over all posts (nulls skipped)."""
    return metric_bounds(scale_inputs(posts), tuple(SCALED))


def feature_scale(posts: DataFrame, bounds: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(scaled, bounds)``: characters, terms and followers min-max scaled.

    Pass ``bounds`` (for example those saved with a model) to scale new rows
    the same way; by default they are taken over ``posts``.
    """
    inputs = scale_inputs(posts)
    if bounds is None:
        bounds = feature_bounds(posts)
    joined = with_bounds(inputs, bounds, tuple(SCALED))
    scaled = joined.select(
        "post_id",
        *[min_max_scale(F.col(c), F.col(f"{c}__min"), F.col(f"{c}__max")).alias(n) for c, n in SCALED.items()],
    )
    return scaled, bounds


def feature_rows(posts: DataFrame, bounds: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """``(features, bounds)``: the 13 model inputs per post, as doubles in fixed order.

    One pass: the scaled inputs are computed in the same projection as the
    flags, after a one-row broadcast of the bounds.
    """
    if bounds is None:
        bounds = feature_bounds(posts)
    p = presence_columns()
    base = posts.select(
        "post_id",
        character_count(F.col("text"), F.col("is_reply")).cast("double").alias("characters"),
        term_count(F.col("text"), F.col("is_reply")).cast("double").alias("terms"),
        F.col("user.followers_count").cast("double").alias("followers"),
        *[p[n].alias(n) for n in ("verified", "has_url", "has_hashtags", "has_mentions", "rp", "qt")],
        *[daypart_flag(F.col("created_at"), d).alias(d) for d in DAYPARTS],
    )
    joined = with_bounds(base, bounds, tuple(SCALED))
    cols = {
        n: min_max_scale(F.col(c), F.col(f"{c}__min"), F.col(f"{c}__max")) for c, n in SCALED.items()
    }
    out = joined.select(
        "post_id",
        *[(cols[c] if c in cols else F.col(c).cast("double")).alias(c) for c in FEATURE_COLUMNS],
    )
    return out, bounds


def feature_vector_raw(posts: DataFrame, with_coordinates: bool = True) -> DataFrame:
    """The unscaled ten-feature variant (nine without has_coordinates)."""
    p = presence_columns()
    cols = {
        "characters": F.greatest(F.col("characters"), F.lit(0)).cast("double"),
        "followers": F.col("user.followers_count").cast("double"),
        "minute_of_day": utc_minute_of_day(F.col("created_at")).cast("double"),
        **{k: v.cast("double") for k, v in p.items()},
    }
    names = [c for c in RAW_FEATURE_COLUMNS if with_coordinates or c != "has_coordinates"]
    return posts.select("post_id", *[cols[c].alias(c) for c in names])


def regression_label(scored: DataFrame, target: str = "pd_normalized") -> DataFrame:
    """(post_id, label) for one normalized metric or avg_m; null or negative labels dropped."""
    return scored.select("post_id", F.col(target).cast("double").alias("label")).where(F.col("label") >= 0)
