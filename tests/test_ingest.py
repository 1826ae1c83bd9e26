import pytest
from pyspark.sql import functions as F

from spreadlens.operators import cascade, folding, metrics
from spreadlens.plans.ingest import batch_state, ingest_posts
from spreadlens.sources.capture import capture_clean, raw_load
from tests.builders import envelope, ingest_case, lines_frame, status, user


def _posts(spark, lines):
    posts, inter = ingest_posts(lines_frame(spark, lines))
    return {r["post_id"]: r for r in posts.collect()}, inter


def test_visibility_credits_and_counts(spark):
    posts, inter = _posts(spark, ingest_case())
    assert sorted(posts) == [1, 4, 5, 6, 7, 8, 9]
    expect = {1: (138, 1, 2, 1), 4: (60, 0, 1, 0), 5: (60, 0, 0, 1), 6: (8, 0, 0, 0), 7: (40, 0, 0, 0), 8: (0, 0, 0, 0), 9: (0, 0, 0, 0)}
    for pid, (v, rt, qt, rp) in expect.items():
        r = posts[pid]
        assert (r["visibility_value"], r["visibility_count_rt"], r["visibility_count_quote"], r["visibility_count_reply"]) == (v, rt, qt, rp), pid
    assert inter.count() == 8


def test_counters_and_ratio_success(spark):
    posts, _ = _posts(spark, ingest_case())
    p1 = posts[1]
    assert (p1["retweet_count"], p1["reply_count"], p1["quote_count"], p1["favorite_count"]) == (2, 0, 1, 5)
    assert p1["rs"] == pytest.approx(0.04)
    assert posts[9]["rs"] == pytest.approx(3.0)
    assert posts[4]["rs"] == 0


def test_edges_and_scores(spark):
    posts, inter = ingest_posts(lines_frame(spark, ingest_case()))
    edges = cascade.cascade_edges(inter)
    got = {(r["child_id"], r["parent_id"]): r["link_type"] for r in edges.collect()}
    assert got == {(2, 1): "RT", (4, 1): "QT", (5, 1): "RP", (6, 1): "RP", (7, 4): "QT", (7, 5): "RP", (8, 99): "RP"}
    verts = {r["id"]: r for r in cascade.cascade_vertices(posts, edges).collect()}
    assert sorted(i for i, r in verts.items() if r["root"]) == [1, 9, 99]
    assert [r["post_id"] for r in cascade.isolated_roots(posts, edges).collect()] == [9]
    scored = {r["post_id"]: r for r in metrics.score_posts(posts, cascade.discussion_measures(edges)).collect()}
    expect = {1: (3 / 138, 3.75, 6, 0.550132), 4: (0, 1, 1, 0.138011), 5: (0, 0.5, 1, 0.107708), 6: (0, 0, 0, 0.005270),
              7: (0, 0, 0, 0.026350), 8: (0, 0, 0, 0), 9: (3, 0, 0, 0.454545)}
    for pid, (rsa, md, pd, avg) in expect.items():
        r = scored[pid]
        assert r["rsa"] == pytest.approx(rsa)
        assert r["md"] == md and r["pd"] == pd
        assert r["avg_m"] == pytest.approx(avg, abs=1e-6), pid


def test_order_and_duplicates_do_not_matter(spark):
    lines = ingest_case()
    base, _ = _posts(spark, lines)
    shuffled = list(reversed(lines)) + lines[:4]
    again, _ = _posts(spark, shuffled)
    assert base == again
    split = lines_frame(spark, lines[:5], "a").unionByName(lines_frame(spark, lines[5:], "b")).repartition(5)
    posts, _ = ingest_posts(split)
    assert {r["post_id"]: r for r in posts.collect()} == base


def test_quote_first_seen_without_target_stays_plain(spark):
    a, b = user(1, 10), user(2, 20)
    orig = status(10, a)
    q_bare = status(11, b, text="quoting")
    q_bare["is_quote_status"] = True
    q_bare["quoted_status_id"] = 10
    q_full = status(11, b, text="quoting", quoted=orig)
    lines = [envelope(orig, 1000), envelope(q_bare, 2000), envelope(status(12, a, retweeted=q_full), 3000)]
    posts, inter = _posts(spark, lines)
    assert posts[11]["is_quote"] is False
    assert posts[10]["visibility_count_quote"] == 0
    assert {(r["type"], r["post_id"]) for r in inter.collect()} == {("RT", 12)}


def test_reply_credit_needs_target_seen_first(spark):
    a, b, c = user(1, 10), user(2, 20), user(3, 40)
    first = status(10, a)
    later = status(11, b)
    quote_reply = status(12, c, reply_to=11, quoted=first)
    # 11 arrives only after the quote-reply: its reply credit is lost, the edge stays.
    lines = [envelope(first, 1000), envelope(quote_reply, 2000), envelope(later, 3000)]
    posts, inter = _posts(spark, lines)
    assert posts[11]["visibility_value"] == 20
    assert posts[11]["visibility_count_reply"] == 0
    assert posts[10]["visibility_value"] == 10 + 40
    assert ("RP", 12, 11) in {(r["type"], r["post_id"], r["target_id"]) for r in inter.collect()}


def test_rejects_and_accepts(spark):
    good = envelope(status(1, user(1, 5)), 1000)
    lines = [
        "2026-10-08 12:00:00,000 INFO client started",
        "",
        " " + good,
        good[: len(good) // 2],
        '{"limit":{"track":3}}',
        '{"delete":{"status":{"id":5}}}',
        '{"id":"abc","text":"made up"}',
        good,
        good,
    ]
    kept = capture_clean(lines_frame(spark, lines))
    assert kept.count() == 6
    acc, rej = raw_load(kept)
    assert acc.count() == 2
    reasons = sorted(r["reason"] for r in rej.collect())
    assert reasons == ["malformed_json", "missing_id", "missing_id", "non_integer_id"]


def test_retweet_dedup_first_wins(spark):
    a, b = user(1, 10), user(2, 20)
    p = status(10, a)
    lines = [envelope(p, 1000), envelope(status(12, b, retweeted=p), 3000), envelope(status(11, b, retweeted=p), 2000)]
    st = batch_state(lines_frame(spark, lines))
    rows = folding.retweet_dedup(st.retweets).collect()
    assert [(r["target_id"], r["user_id"], r["retweet_id"]) for r in rows] == [(10, 2, 11)]


def test_chain_positions_for_retweet_of_quote(spark):
    from spreadlens.operators.observations import chain_unnest

    a, b, c = user(1, 10), user(2, 20), user(3, 30)
    inner = status(10, a)
    q = status(11, b, quoted=inner)
    rt = status(12, c, retweeted=q, quoted=inner)
    acc, _ = raw_load(capture_clean(lines_frame(spark, [envelope(rt, 5)])))
    rows = sorted((r["position"], r["role"], r["status_id"], r["target_id"]) for r in chain_unnest(acc).collect())
    assert rows == [(0, "normal", 10, None), (1, "quote", 11, 10), (2, "RT", 12, 11)]


def test_census_law(spark):
    a, b = user(1, 10), user(2, 20)
    inner = status(10, a)
    q = status(11, b, quoted=inner)
    lines = [envelope(inner, 1), envelope(q, 2), envelope(status(12, b, retweeted=q, quoted=inner), 3), envelope(status(13, a, reply_to=10), 4)]
    from spreadlens.operators.observations import corpus_census

    acc, _ = raw_load(capture_clean(lines_frame(spark, lines)))
    r = corpus_census(acc).first()
    assert (r["envelopes"], r["retweets"], r["quotes"], r["originals"], r["replies"]) == (4, 1, 2, 2, 1)
    assert r["originals"] + acc.where(F.col("is_retweet") | F.col("has_quote")).count() == r["envelopes"]
