"""Refreshing all scores with a new capture, words of success and hashtag audiences, on made-up statuses."""

import json
import random

import pytest
from spreadlens.operators.metrics import word_success
from tests.builders import  status, user


def test_words_of_success(spark):
    rows = [
        (1, "Été #Win win https://x.y/Z", False, 0.9, 1), (2, "@you @me ÉTÉ win", True, None, 0), (3, "win été", None, 0.5, None),
        (4, None, False, 0.1, 0), (5, "", False, 0.1, 0), (6, "@only", True, 0.1, 0),
    ]
    scored = spark.createDataFrame([r[:4] for r in rows], "post_id long, text string, is_reply boolean, avg_m double")
    labels = spark.createDataFrame([(r[0], r[4]) for r in rows], "post_id long, label int")
    got = {r.word: (r.posts, r.successful, r.mean_avg_m) for r in word_success(scored, labels).collect()}
    assert got == {"été": (3, 1, pytest.approx(0.7)), "#win": (1, 1, 0.9), "win": (3, 1, pytest.approx(0.7))}


def tagged(sid, uid, *tags, **kw):
    s = status(sid, user(uid, 5), **kw)
    s["entities"]["hashtags"] = [{"text": t, "indices": [0, 1]} for t in tags]
    return json.dumps(s | {"timestamp_ms": str(sid)})
