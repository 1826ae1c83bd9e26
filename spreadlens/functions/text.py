"""Length and word counts of post text, as regular-expression column expressions.

Characters: for a reply, the first word, the following " @name" words and one
space are removed first (the first word goes even without "@"). Every link,
``https?://`` up to the next plain space (it may start mid-word), is removed
and costs one more character. Counts are Unicode code points, floored at 0.

Terms: tokens are maximal runs of characters that are neither Unicode
White_Space nor U+001C..U+001F (Python's ``str.split``). A reply's leading run
of tokens starting with "@" is skipped; tokens starting with "http://" or
"https://" are not counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPLY_PREFIX = r"(?s)^.[^ ]*(?: @[^ ]*)* ?"
LINK = r"https?://[^ ]*"
TOKEN = r"[^\p{IsWhite_Space}\x{1c}-\x{1f}]+"


def character_count(text: Column, is_reply: Column) -> Column:
    """Length of ``text`` without links and, for replies, without leading mentions."""
    body = F.when(is_reply, F.regexp_replace(text, F.lit(REPLY_PREFIX), F.lit(""))).otherwise(text)
    stripped = F.length(F.regexp_replace(body, F.lit(LINK), F.lit("")))
    links = F.regexp_count(body, F.lit(LINK))
    return F.when(text.isNotNull(), F.greatest(stripped - links, F.lit(0))).cast("int")


def tokens(text: Column) -> Column:
    """Whitespace-separated tokens of ``text`` (Python ``split()`` semantics)."""
    return F.regexp_extract_all(text, F.lit(TOKEN), F.lit(0))


def token_count(text: Column) -> Column:
    """Number of whitespace-separated tokens of ``text``."""
    return F.size(tokens(text)).cast("int")


def terms(text: Column, is_reply: Column) -> Column:
    """The words of ``text`` without links and, for replies, without leading mentions."""
    toks = tokens(text)
    # Index (1-based) of the first token not starting with "@"; 0 when there is none.
    first_plain = F.array_position(F.transform(toks, lambda t: t.startswith("@")), F.lit(False))
    skip = F.when(is_reply, F.when(first_plain == 0, F.size(toks)).otherwise(first_plain - 1)).otherwise(0)
    kept = F.slice(toks, skip + 1, F.greatest(F.size(toks) - skip, F.lit(0)))
    return F.filter(kept, lambda t: ~(t.startswith("http://") | t.startswith("https://")))


def term_count(text: Column, is_reply: Column) -> Column:
    """Number of :func:`terms`; null for a null text."""
    return F.when(text.isNull(), F.lit(None)).otherwise(F.size(terms(text, is_reply))).cast("int")
