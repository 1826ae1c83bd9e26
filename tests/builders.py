"""Builders of made-up capture lines for tests.

Every status, user and text here is invented for the tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession

BASE = datetime(2026, 10, 8, 12, 0, 0, tzinfo=timezone.utc)


def status_time(t: datetime) -> str:
    return t.strftime("%a %b %d %H:%M:%S +0000 %Y")


def user(uid: int, followers: int | None, verified: bool = False) -> dict:
    return {
        "id": uid,
        "screen_name": f"user{uid}",
        "verified": verified,
        "followers_count": followers,
        "friends_count": 1,
        "listed_count": 0,
        "statuses_count": 10,
        "geo_enabled": False,
        "location": None,
        "lang": "en",
        "created_at": "Mon Jan 01 00:00:00 +0000 2024",
    }


def status(
    sid: int,
    author: dict,
    counters: tuple[int, int, int, int] = (0, 0, 0, 0),
    text: str = "made up text",
    reply_to: int | None = None,
    quoted: dict | None = None,
    retweeted: dict | None = None,
    minute: int | None = None,
    truncated: bool = False,
) -> dict:
    rt, rp, qt, fav = counters
    t = BASE + timedelta(minutes=sid if minute is None else minute)
    s = {
        "created_at": status_time(t),
        "id": sid,
        "id_str": str(sid),
        "text": text,
        "truncated": truncated,
        "lang": "en",
        "display_text_range": [0, len(text)],
        "entities": {"hashtags": [], "symbols": [], "user_mentions": [], "urls": []},
        "in_reply_to_status_id": reply_to,
        "is_quote_status": quoted is not None,
        "coordinates": None,
        "user": author,
        "retweet_count": rt,
        "reply_count": rp,
        "quote_count": qt,
        "favorite_count": fav,
    }
    if quoted is not None:
        s["quoted_status"] = quoted
        s["quoted_status_id"] = quoted["id"]
    if retweeted is not None:
        s["retweeted_status"] = retweeted
    return s


def envelope(s: dict, arrival_ms: int | None) -> str:
    e = dict(s)
    if arrival_ms is not None:
        e["timestamp_ms"] = str(arrival_ms)
    return json.dumps(e, ensure_ascii=False)


def lines_frame(spark: SparkSession, lines: list[str], file_name: str = "collector-00/stream.2026-10-08_12") -> DataFrame:
    rows = [(file_name, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def ingest_case() -> list[str]:
    """The nine-envelope case: originals, retweets, quotes, replies and a lost target."""
    A, B, C, D, E, Fu = (user(100 + i, f) for i, f in enumerate((100, 10, 20, 40, 0, 8)))

    def p1(c=(0, 0, 0, 0)):
        return status(1, A, c)

    out = []
    out.append(status(1, A))
    out.append(status(2, B, retweeted=p1((1, 2, 0, 5))))
    out.append(status(3, B, retweeted=p1((2, 2, 0, 5))))
    out.append(status(4, C, quoted=p1((1, 4, 1, 5))))
    out.append(status(5, D, reply_to=1))
    out.append(status(6, Fu, reply_to=1, quoted=p1((2, 6, 1, 5))))
    out.append(status(7, D, reply_to=5, quoted=status(4, C)))
    out.append(status(8, E, reply_to=99))
    out.append(status(9, E, (3, 0, 0, 0)))
    return [envelope(s, 1_000_000 + 1000 * s["id"]) for s in out]
