"""Jobs on accounts against brute-force versions on random interactions made up for these tests."""

import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from spreadlens.operators.accounts import account_influence, coordinated_accounts, follower_sightings, spreader_followers

START = datetime(2026, 10, 1, tzinfo=timezone.utc)
INTERACTIONS = "post_id long, target_id long, user_id long, type string, created_at timestamp"
POSTS = "post_id long, created_at timestamp, user struct<id: long, followers_count: long>"


def at(seconds):
    return START + timedelta(seconds=seconds)


def made_up(rng, n, users=12, posts=9, span=4000):
    """Interactions of which a third aim at post 0; some rows are repeated."""
    rows = [(100 + i, rng.choice([0, *range(posts)][: rng.choice([1, posts + 1, posts + 1])]), rng.randrange(users), rng.choice(["RT", "RT", "QT", "RP"]), at(rng.randrange(span))) for i in range(n)]
    return rows + rows[:5]


@pytest.mark.parametrize("seed", [1, 2])
def test_influence_solves_the_dense_equations(spark, seed):
    rng = random.Random(seed)
    rows = made_up(rng, 60) + [(900, 5000, 3, "RT", at(1)), (901, 1, None, "RT", at(1))]
    posts = [(p, at(0), (rng.choice([None, *range(14)]), 1)) for p in range(9)] + [(50, at(0), None)]
    ids = sorted({r[2] for r in rows if r[2] is not None} | {p[2][0] for p in posts if p[2] and p[2][0] is not None})
    author, n, weight = {p[0]: p[2] and p[2][0] for p in posts}, len(ids), {"RT": 1, "QT": 1, "RP": 0.5}
    w = np.zeros((n, n))
    for _, target, user, kind, _ in {r[0] + (r[3] == "RP") * 10**6: r for r in rows}.values():
        other = author.get(target)
        if user is not None and other is not None and other != user:
            w[ids.index(user), ids.index(other)] += weight[kind]
    total = w.sum(1, keepdims=True)
    passed = np.where(total > 0, w / np.maximum(total, 1e-9), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * passed.T, np.full(n, 0.15 / n))
    got = {r.user_id: r for r in account_influence(spark.createDataFrame(rows, INTERACTIONS), spark.createDataFrame(posts, POSTS)).collect()}
    assert sorted(got) == ids and sum(r.influence for r in got.values()) == pytest.approx(1)
    assert [got[i].influence for i in ids] == pytest.approx(want, rel=1e-4)
    assert [got[i].spreaders for i in ids] == (w > 0).sum(0).tolist()


def test_influence_without_links(spark):
    posts = spark.createDataFrame([(1, at(0), (7, 1)), (2, at(0), (8, 1))], POSTS)
    none = spark.createDataFrame([], INTERACTIONS)
    assert {tuple(r) for r in account_influence(none, posts).collect()} == {(7, 0.5, 0), (8, 0.5, 0)}
    assert account_influence(none, posts.limit(0)).count() == 0


def test_followers_as_last_seen(spark):
    rng = random.Random(3)
    rows = made_up(rng, 200, users=4, span=40_000)
    posts = [(p, at(rng.randrange(40_000)), (rng.randrange(4), rng.choice([None, 0, 5, 9]))) for p in range(40)]
    chain = [(rng.randrange(3), rng.choice([None, 1, 2, 30]), int(at(rng.randrange(40_000)).timestamp() * 1000)) for _ in range(60)]
    chain += [(0, 7, chain[0][2]), (0, 8, chain[0][2]), (1, 3, None), (None, 3, 5), (2, 44, int(rows[0][4].timestamp() * 1000))]
    seen = defaultdict(list)
    for _, time, (user, count) in posts:
        seen[user].append((time, count))
    for user, count, ms in chain:
        if ms is not None:
            seen[user].append((datetime.fromtimestamp(ms / 1000, timezone.utc), count))
    want = {}
    for post, target, user, kind, time in rows:
        earlier = [(t, n) for t, n in seen[user] if t <= time and n is not None]
        want[post, kind] = (target, user, time, *(max(earlier)[::-1] if earlier else (None, None)))
    sightings = follower_sightings(spark.createDataFrame(posts, POSTS), spark.createDataFrame(chain, "user_id long, followers long, arrival_ms long"))
    got = spreader_followers(spark.createDataFrame(rows, INTERACTIONS), sightings).collect()

    def utc(t):
        return t and t.astimezone(timezone.utc)

    assert len(got) == len(want)
    assert {(r.post_id, r.type): (r.target_id, r.user_id, utc(r.created_at), r.followers, utc(r.seen_at)) for r in got} == want


@pytest.mark.parametrize("seed", range(3))
def test_accounts_in_concert_equal_all_pairs(spark, seed):
    rng = random.Random(seed)
    rows = made_up(rng, 150, users=10, span=900)
    rows += [(700 + i, i % 2, 20 + i // 2, "RT", at(5000 + 60 * (i // 2))) for i in range(6)]  # exactly a minute apart
    acts = {(r[2], r[1], r[4]) for r in rows if r[3] == "RT"}
    common = defaultdict(set)
    for a, p, t in acts:
        for b, q, u in acts:
            if a < b and p == q and abs((t - u).total_seconds()) <= 60:
                common[a, b].add(p)
    want = {(a, b, len(posts)) for (a, b), posts in common.items() if len(posts) > 1}
    assert (20, 21, 2) in want and (20, 22, 2) not in want
    got = coordinated_accounts(spark.createDataFrame(rows, INTERACTIONS)).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)
