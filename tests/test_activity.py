"""Bursts, hashtag windows and cascade momentum against brute-force versions; all rows are made up for these tests."""

import json
import random
from collections import defaultdict
from datetime import timedelta

import pytest

from spreadlens.operators.bursts import activity_bursts
from spreadlens.operators.cascade import cascade_momentum
from tests.builders import BASE, status, user
from tests.test_accounts import INTERACTIONS, at


def plain_bursts(rows):
    by_post, bursts = defaultdict(list), set()
    for post, target, account, kind, time in {(r[0], r[3]): r for r in rows}.values():
        by_post[target].append((time, account))
    for target, acts in by_post.items():
        run = []
        for act in [*sorted(acts), None]:
            if run and (act is None or act[0] - run[-1][0] >= timedelta(minutes=30)):
                bursts.add((target, run[0][0].timestamp(), run[-1][0].timestamp(), len(run), len({a for _, a in run})))
                run = []
            run.append(act)
    return bursts


def found(df):
    return {(r.target_id, r.started_at.timestamp(), r.ended_at.timestamp(), r.interactions, r.accounts) for r in df.collect()}


def tagged(sid, minute, delay_s, *tags, retweeted=None, truncated=False):
    s = status(sid, user(1, 5), minute=minute, retweeted=retweeted, truncated=truncated)
    where = s.setdefault("extended_tweet", {"entities": {}})["entities"] if truncated else s["entities"]
    where["hashtags"] = [{"text": t, "indices": [0, 1]} for t in tags]
    created = BASE + timedelta(minutes=minute)
    return s | ({} if delay_s is None else {"timestamp_ms": str(int(created.timestamp() * 1000) + delay_s * 1000)})


@pytest.mark.parametrize("seed", range(2))
def test_momentum_equals_counting_every_hour(spark, seed):
    rng = random.Random(seed)
    links = sorted({(c, rng.choice([0, 1, 2, *range(c)][: rng.choice([3, c + 3])])) for c in range(3, 60) for _ in range(2)})
    acts = [(c, 0, 1, "RT", at(rng.randrange(40_000))) for c in range(3, 60) if c % 7] + [(5, 0, 1, "QT", at(3))]
    parents, hour = defaultdict(set), {}
    for c, p in links:
        parents[c].add(p)
    for post, _, _, _, time in acts:
        hour[post] = min(hour.get(post, 10**9), int((time - at(0)).total_seconds()) // 3600)

    def roots(v):
        return set().union(*(roots(p) if parents[p] else {p} for p in parents[v]))

    counts = defaultdict(lambda: defaultdict(int))
    for c in sorted(parents):
        for root in roots(c) if c in hour else ():
            counts[root][hour[c]] += 1
    want = {}
    for root, n in counts.items():
        span = range(min(n), max(n) + 1)
        n = dict(n)
        peak = max(span, key=lambda h: (sum(n.get(h - k, 0) for k in range(3)), -h))
        rise = max(span, key=lambda h: (n.get(h, 0) - n.get(h - 1, 0), -h))
        want[root] = (sum(n.values()), peak, sum(n.get(peak - k, 0) for k in range(3)), rise, n.get(rise, 0) - n.get(rise - 1, 0))
    table = spark.createDataFrame([(c, p, "RT") for c, p in links], "child_id long, parent_id long, link_type string")
    got = cascade_momentum(table, spark.createDataFrame(acts, INTERACTIONS)).collect()

    def since(t):
        return (t.timestamp() - at(0).timestamp()) / 3600

    assert {r.root_id: (r.statuses, since(r.peak_hour), r.peak_statuses, since(r.rise_hour), r.rise) for r in got} == want
