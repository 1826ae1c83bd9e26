"""Deep quote chains, lines with more than one object, and scores of one-sided rows (all made up for the tests)."""

import json

import pytest

from builders import lines_frame
from spreadlens.models.evaluation import classification_metrics, regression_metrics
from spreadlens.operators.observations import observations, origin_resolve
from spreadlens.sources.capture import raw_load


def test_a_chain_of_six_statuses_is_whole(spark):
    status = {"id": 1, "text": "first"}
    for i in range(2, 7):
        status = {"id": i, "text": "quotes", "is_quote_status": True, "quoted_status": status}
    envelopes, _ = raw_load(lines_frame(spark, [json.dumps(status), json.dumps({"id": 50})]))
    rows = observations(envelopes).where("envelope_id = 6").orderBy("position").collect()
    assert [(r.position, r.s.id, r.role) for r in rows] == [(0, 1, "normal")] + [(i, i + 1, "quote") for i in range(1, 6)]
    stored = spark.createDataFrame([(1,)], "post_id long")
    got = {r.envelope_id: (r.origin_id, r.hops, r.in_stored) for r in origin_resolve(envelopes, stored).collect()}
    assert got == {6: (1, 5, True), 50: (50, 0, False)}


def test_a_line_must_be_one_object(spark):
    lines = ['{"id": 1} trailing', '{"id": 2}{"id": 3}', '{"id": 4},{"id": 5}', '{"id": 6}}', '{"id": 7} ', '{"id": 8, "text": 5}']
    accepted, rejects = raw_load(lines_frame(spark, lines))
    assert {r.envelope_id for r in accepted.collect()} == {7, 8}
    assert {r.reason for r in rejects.collect()} == {"malformed_json"} and rejects.count() == 4


def test_equal_labels_have_no_r2(spark):
    rows = spark.createDataFrame([(0.1, 0.1 * i) for i in range(10)], "label double, prediction double")
    assert regression_metrics(rows).first().r2 is None
    half = spark.createDataFrame([(0.0, 0.0), (1.0, 1.0), (2.0, 1.0)], "label double, prediction double")
    assert regression_metrics(half).first().r2 == pytest.approx(0.5)


@pytest.mark.parametrize("label", [0.0, 1.0])
def test_one_class_has_no_roc_area(spark, label):
    row = classification_metrics(spark.createDataFrame([(label, 0.2), (label, 0.7)], "label double, probability double")).first()
    assert (row.n, row.positives, row.area_under_roc, row.area_under_pr) == (2, 2 * int(label), None, label or None)
