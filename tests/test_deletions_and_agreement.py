"""Deletion notices, volume subtotals and rank agreement; statuses and deletions are made up for these tests."""

import json
import random
from collections import Counter
from itertools import combinations, product

import pandas as pd
import pytest

from spreadlens.operators.agreement import rank_agreement
from spreadlens.operators.observations import volume_breakdown
from spreadlens.sources.capture import capture_clean, quote_levels_in, raw_load
from tests.builders import envelope, lines_frame, status, user


def notice(sid):
    return json.dumps({"delete": {"status": {"id": sid, "id_str": str(sid), "user_id": 3}, "timestamp_ms": "1"}})


@pytest.mark.parametrize("keys", [40, 1200])
def test_a_broken_line_does_not_change_the_schema(spark, keys):
    a = user(1, 5)
    chain = status(1, a)
    for sid in range(2, 6):
        chain = status(sid, a, quoted=chain)
    kept = capture_clean(lines_frame(spark, [envelope(chain, 1), '{"id": 7, ' + '"quoted_status": {' * keys]))
    accepted, rejects = raw_load(kept)
    assert quote_levels_in(kept) == 4
    assert accepted.count() == 1 and [r.reason for r in rejects.collect()] == ["malformed_json"]
    assert accepted.select("env.quoted_status.quoted_status.quoted_status.quoted_status.id").first()[0] == 1


def test_volume_with_all_subtotals(spark):
    a, rng = user(1, 5), random.Random(2)
    made = []
    for sid in range(60):
        s = status(sid, a, minute=rng.randrange(1440), reply_to=rng.choice([None, 1]), quoted=rng.choice([None, status(900, a)]), retweeted=rng.choice([None, status(901, a)]))
        made.append(s | {"lang": rng.choice(["en", "EN", None])})
    envelopes = raw_load(capture_clean(lines_frame(spark, [envelope(s, 1) for s in made])))[0]
    want = Counter()
    for s in made:
        hour = int(s["created_at"][11:13])
        kind = "retweet" if "retweeted_status" in s else "quote" if "quoted_status" in s else "reply" if s["in_reply_to_status_id"] else "original"
        part = next((p for p, (lo, hi) in {"morning": (7, 12), "midday": (13, 15), "afternoon": (16, 20), "night": (21, 23)}.items() if lo <= hour <= hi), None)
        for keep in product([True, False], repeat=3):
            want[keep + tuple(v if k else None for k, v in zip(keep, (s["lang"], kind, part)))] += 1
    got = volume_breakdown(envelopes).collect()
    assert {tuple(r)[:6]: r.envelopes for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("seed", range(2))
def test_agreement_equals_ranks_of_all_rows(spark, seed):
    rng = random.Random(seed)
    rows = [(rng.choice([None, 0.0, 0.0, rng.random()]), rng.choice([None, rng.randrange(5)]), rng.random() * 1e6, 3.0, None) for _ in range(200)]
    columns = ["a", "b", "c", "same", "none"]
    frame = pd.DataFrame(rows, columns=columns, dtype=float)
    got = rank_agreement(spark.createDataFrame(rows, "a double, b long, c double, same double, none double"), tuple(columns)).collect()
    assert [(r.metric_a, r.metric_b) for r in got] == [*combinations(columns, 2)]
    for r in got:
        both = frame[[r.metric_a, r.metric_b]].dropna()
        want = both.rank().corr().iloc[0, 1] if len(both) else None
        assert r.posts == len(both) and r.correlation == (None if want is None or want != want else pytest.approx(want))
