"""Single steps on hand-made rows: envelope kinds, truncated posts, lookups, scans, labels and feature rows."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from spreadlens.operators import features, lookups, observations
from spreadlens.schemas import INTERACTIONS, POSTS
from spreadlens.settings import FEATURE_COLUMNS, RAW_FEATURE_COLUMNS
from spreadlens.sources import tables
from spreadlens.sources.capture import capture_clean, raw_load
from tests.builders import envelope, lines_frame, status, user


def envelopes(spark, *statuses):
    return raw_load(capture_clean(lines_frame(spark, [envelope(s, 1) for s in statuses])))[0]


def test_kinds_of_envelopes(spark):
    a = user(1, 5)
    inner = status(90, a)
    made = [
        status(1, a), status(2, a, reply_to=9), status(3, a, quoted=inner), status(4, a, retweeted=inner), status(5, a, reply_to=9, quoted=inner),
        status(6, a, retweeted=status(91, a, quoted=inner)),
    ]
    rows = envelopes(spark, *made)
    flags = {r.envelope_id: (r.is_retweet, r.is_quote, r.is_reply) for r in observations.post_classify(rows).collect()}
    assert flags == {1: (False,) * 3, 2: (False, False, True), 3: (False, True, False), 4: (True, False, False), 5: (False, True, True), 6: (True, False, False)}
    kinds = {}
    for r in observations.filter_by_kind(rows).collect():
        kinds.setdefault(r.kind, set()).add(r.envelope_id)
    assert kinds == {"retweet": {4, 6}, "quote": {3, 5}, "reply": {2, 5}, "original": {1, 2}, "plain": {1}}
    assert {r.envelope_id for r in observations.filter_by_kind(rows, ("plain",)).collect()} == {1}


def test_truncated_posts_take_their_extended_part(spark):
    a = user(1, 5)
    long = status(1, a, text="cut off ...", truncated=True)
    tag = {"text": "made", "indices": [0, 5]}
    long["extended_tweet"] = {"full_text": "the whole text of it", "display_text_range": [0, 20], "entities": {"hashtags": [tag, tag], "user_mentions": [], "urls": None}}
    missing = status(2, a, truncated=True)
    unranged = status(3, a) | {"display_text_range": None}
    rows = {r.post_id: r for r in observations.post_flatten(observations.observations(envelopes(spark, long, missing, unranged))).collect()}
    assert (rows[1].text, rows[1].is_long, rows[1].characters, rows[1].terms_count, rows[1].n_hashtags) == ("the whole text of it", True, 11 + 20, 5, 2)
    assert rows[2].text is None and rows[2].characters == -1
    assert rows[3].characters == -1 and rows[3].text == "made up text" and rows[3].terms_count == 3


def at(day, hour=0):
    return datetime(2026, 10, day, hour, tzinfo=timezone.utc)


def posts(spark, rows, columns):
    """Stored posts with the given columns; all others are null."""
    empty = spark.createDataFrame([], POSTS)
    return empty.unionByName(spark.createDataFrame(rows, columns), allowMissingColumns=True)


def test_lookups(spark):
    stored = posts(spark, [(1, True, 2.0), (2, None, None)], "post_id long, is_quote boolean, visibility_value double")
    keys = spark.createDataFrame([(1,), (1,), (3,), (None,)], "post_id long")
    assert [tuple(r) for r in lookups.post_lookup(stored, keys).collect()] == [(1, None, True, None, 2.0)]
    acts = [(1, 7, 5, "RT", None), (2, 7, 6, "QT", None), (2, 7, 6, "QT", None), (3, 8, 5, "RT", None)]
    history = spark.createDataFrame(acts, INTERACTIONS)
    assert lookups.busiest_target(history) == 7 and lookups.busiest_target(history.limit(0)) is None
    found = [lookups.history_lookup(history, **k).count() for k in ({"target_id": 7}, {"target_id": 7, "user_id": 6}, {"type_": "RT"}, {"post_id": 3}, {"user_id": 9}, {})]
    assert found == [3, 2, 2, 1, 0, 4]


def test_scans_keep_the_start_of_a_range_but_not_its_end(spark):
    stored = posts(spark, [(1, "en", at(3)), (2, "en", at(6)), (3, "EN", at(4)), (4, "en", None), (5, "en", at(5, 23)), (6, None, at(4))], "post_id long, lang string, created_at timestamp")
    kept = tables.table_scan(stored, tables.posts_in_window("en", "2026-10-03T00:00:00Z", "2026-10-06T00:00:00Z"), ["post_id"])
    assert sorted(r[0] for r in kept.collect()) == [1, 5] and kept.columns == ["post_id"]
    assert tables.table_scan(stored).count() == 6


def test_labels_leave_out_what_has_no_metric(spark):
    scored = spark.createDataFrame([(1, 0.0), (2, None), (3, -0.5), (4, 1.0)], "post_id long, md_normalized double")
    assert {tuple(r) for r in features.regression_label(scored, "md_normalized").collect()} == {(1, 0.0), (4, 1.0)}


def test_feature_rows_in_their_fixed_order(spark):
    rows = [
        (1, "four words and more", False, False, at(5, 8), (100, True), [("u",)], [("t",)], None),
        (2, "@a hi", True, True, at(5, 22), (300, False), [], None, [(1,)]),
        (3, None, None, None, at(5, 3), None, None, [], None),
    ]
    columns = (
        "post_id long, text string, is_reply boolean, is_quote boolean, created_at timestamp, user struct<followers_count: long, verified: boolean>, "
        "urls array<struct<url: string>>, hashtags array<struct<text: string>>, mentions array<struct<id: long>>"
    )
    table = spark.createDataFrame(rows, columns).withColumns({"media": F.lit(None).cast("array<int>"), "coordinates": F.lit(None).cast("string"), "characters": F.lit(-1)})
    made, bounds = features.feature_rows(table)
    assert made.columns == ["post_id", *FEATURE_COLUMNS]
    got = {r.post_id: r.asDict() for r in made.collect()}
    assert [got[i]["characters_scaled"] for i in (1, 2, 3)] == [1.0, 0.0, None]
    assert [got[i]["terms_scaled"] for i in (1, 2, 3)] == [1.0, 0.0, None]
    assert [got[i]["followers_scaled"] for i in (1, 2, 3)] == [0.0, 1.0, None]
    flags = {name: [got[i][name] for i in (1, 2, 3)] for name in ("verified", "has_url", "has_hashtags", "has_mentions", "rp", "qt", "morning", "night")}
    assert flags == {
        "verified": [1, 0, 0], "has_url": [1, 0, 0], "has_hashtags": [1, 0, 0], "has_mentions": [0, 1, 0], "rp": [0, 1, 0], "qt": [0, 1, 0], "morning": [1, 0, 0], "night": [0, 1, 0],
    }
    again, _ = features.feature_rows(table.where("post_id = 2"), bounds)
    assert again.first().asDict() == got[2]
    raw = features.feature_vector_raw(table)
    assert raw.columns == ["post_id", *RAW_FEATURE_COLUMNS] and raw.where("post_id = 1").first().minute_of_day == 480
    assert {r.characters for r in raw.collect()} == {0.0}
