"""Engagement and ratio expressions shared by the success metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from spreadlens.settings import REPLY_ENGAGEMENT_WEIGHT


def engagement(retweets: Column, replies: Column, quotes: Column) -> Column:
    """E = retweets + 0.5 * replies + quotes (favorites are not used)."""
    return retweets.cast("double") + F.lit(REPLY_ENGAGEMENT_WEIGHT) * replies.cast("double") + quotes.cast("double")


def positive_or_one(x: Column) -> Column:
    """The denominator rule: a value <= 0 or null counts as 1."""
    return F.when(x.isNull() | (x <= 0), F.lit(1.0)).otherwise(x.cast("double"))


def ratio(numerator: Column, denominator: Column) -> Column:
    return numerator / positive_or_one(denominator)


def flag(condition: Column) -> Column:
    """Boolean to 0/1 int, null gives 0."""
    return F.coalesce(condition.cast("int"), F.lit(0))


def non_empty(arr: Column) -> Column:
    """1 when the array is present and non-empty, else 0."""
    return F.coalesce((F.size(arr) > 0).cast("int"), F.lit(0))
