import os

import pytest

from spreadlens.operators import folding
from spreadlens.plans.ingest import batch_state, incremental_ingest, ingest_posts
from tests.builders import envelope, ingest_case, lines_frame, status, user

COLS = ["post_id", "retweet_count", "reply_count", "quote_count", "favorite_count", "visibility_value",
        "visibility_count_rt", "visibility_count_quote", "visibility_count_reply", "rs"]


def _rows(df):
    return {r["post_id"]: tuple(r[c] for c in COLS) for r in df.select(*COLS).collect()}


def _stored(spark):
    """Stored state made by ingesting the first half of the case."""
    lines = ingest_case()
    posts, inter = ingest_posts(lines_frame(spark, lines[:4]))
    return posts, inter, lines


def test_replay_changes_nothing(spark, scratch):
    posts, inter, lines = _stored(spark)
    batch = lines_frame(spark, lines[4:])
    p1, i1 = incremental_ingest(batch, posts, inter, f"{scratch}/one")
    p2, i2 = incremental_ingest(batch, p1, i1, f"{scratch}/two")
    assert _rows(p1) == _rows(p2)
    assert sorted(map(tuple, i1.collect())) == sorted(map(tuple, i2.collect()))


def test_incremental_equals_one_batch(spark, scratch):
    posts, inter, lines = _stored(spark)
    p1, i1 = incremental_ingest(lines_frame(spark, lines[4:]), posts, inter, f"{scratch}/inc")
    full, full_inter = ingest_posts(lines_frame(spark, lines))
    assert _rows(p1) == _rows(full)
    assert i1.count() == full_inter.count()


def test_stored_counters_raise_rs(spark, scratch):
    a = user(1, 50)
    base, inter = ingest_posts(lines_frame(spark, [envelope(status(10, a, (1, 0, 0, 0)), 1000)]))
    raised = envelope(status(11, user(2, 5), retweeted=status(10, a, (4, 2, 0, 0))), 2000)
    p, _ = incremental_ingest(lines_frame(spark, [raised]), base, inter, f"{scratch}/r")
    r = p.where("post_id = 10").first()
    assert r["retweet_count"] == 4 and r["rs"] == (4 + 0.5 * 2) / 50
    assert r["visibility_value"] == 55 and r["visibility_count_rt"] == 1
    lower = envelope(status(12, user(3, 5), retweeted=status(10, a, (2, 9, 0, 0))), 3000)
    p2, _ = incremental_ingest(lines_frame(spark, [lower]), p, _, f"{scratch}/r2")
    r2 = p2.where("post_id = 10").first()
    assert r2["rs"] == r["rs"] and r2["retweet_count"] == 4


def test_merged_states_equal_one_state(spark):
    lines = ingest_case()
    a = batch_state(lines_frame(spark, lines[:5]))
    b = batch_state(lines_frame(spark, lines[5:] + lines[:2]))
    whole = batch_state(lines_frame(spark, lines))
    merged = folding.merge_post_state(a.posts, b.posts)
    p1, _ = folding.fold(merged, folding.merge_retweet_state(a.retweets, b.retweets))
    p2, _ = folding.fold(whole.posts, whole.retweets)
    assert _rows(p1) == _rows(p2)
