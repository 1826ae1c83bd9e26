"""Laws of the fold on made-up random captures: order, duplicates and batching do not matter."""

import random

from spreadlens.operators import folding
from spreadlens.plans.ingest import batch_state, ingest_posts
from tests.builders import envelope, lines_frame, status, user

COLS = ["post_id", "retweet_count", "reply_count", "quote_count", "favorite_count", "visibility_value",
        "visibility_count_rt", "visibility_count_quote", "visibility_count_reply", "rs", "is_quote", "is_reply"]


def _random_capture(seed: int, n: int = 40) -> list[str]:
    rnd = random.Random(seed)
    users = [user(1000 + i, rnd.choice([None, 0, 3, 50, 700])) for i in range(8)]
    seen = []
    lines = []
    for sid in range(1, n + 1):
        u = rnd.choice(users)
        counters = tuple(rnd.randint(0, 5) for _ in range(4))
        kind = rnd.random()
        if not seen or kind < 0.3:
            s = status(sid, u, counters, reply_to=rnd.choice([None, None, 999_000 + sid]))
        elif kind < 0.6:
            target = rnd.choice(seen)
            s = status(sid, u, retweeted=status(target["id"], target["user"], counters))
        elif kind < 0.85:
            target = rnd.choice(seen)
            reply = rnd.choice([None, target["id"], rnd.choice(seen)["id"], 10_000 + sid])
            s = status(sid, u, counters, reply_to=reply, quoted=status(target["id"], target["user"], counters))
        else:
            s = status(sid, u, counters, reply_to=rnd.choice(seen)["id"])
        if "retweeted_status" not in s:
            seen.append(s)
        arrival = None if rnd.random() < 0.05 else 1000 * sid + rnd.randint(-1500, 1500)
        lines.append(envelope(s, arrival))
    return lines


def _rows(df):
    return {r["post_id"]: tuple(r[c] for c in COLS) for r in df.select(*COLS).collect()}


def test_order_duplicates_and_batches(spark):
    for seed in (1, 2, 3):
        lines = _random_capture(seed)
        base, _ = ingest_posts(lines_frame(spark, lines))
        want = _rows(base)
        rnd = random.Random(seed)
        shuffled = lines[:] + rnd.sample(lines, 10)
        rnd.shuffle(shuffled)
        again, _ = ingest_posts(lines_frame(spark, shuffled).repartition(3))
        assert _rows(again) == want
        cut = rnd.randint(5, len(lines) - 5)
        a = batch_state(lines_frame(spark, shuffled[:cut], "a"))
        b = batch_state(lines_frame(spark, shuffled[cut:], "b"))
        merged, _ = folding.fold(folding.merge_post_state(a.posts, b.posts), folding.merge_retweet_state(a.retweets, b.retweets))
        assert _rows(merged) == want
        for r in base.collect():
            if r["user"]["followers_count"] is not None and r["user"]["followers_count"] >= 0:
                assert r["visibility_value"] >= r["user"]["followers_count"]
