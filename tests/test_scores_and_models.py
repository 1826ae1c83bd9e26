import math
import random

import pytest
from pyspark.sql import functions as F

from spreadlens.models import evaluation, training
from spreadlens.operators import lookups, metrics, splits
from spreadlens.plans import modeling
from spreadlens.sources import tables


def _brute_auc(rows):
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y != 1]
    if not pos or not neg:
        return None
    tot = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return tot / (len(pos) * len(neg))


def _brute_pr(rows):
    P = sum(1 for y, _ in rows if y == 1)
    pts = []
    for t in sorted({s for _, s in rows}, reverse=True):
        tp = sum(1 for y, s in rows if s >= t and y == 1)
        fp = sum(1 for y, s in rows if s >= t and y != 1)
        pts.append((tp / P, tp / (tp + fp)))
    area, prev = 0.0, (0.0, pts[0][1])
    for r, p in pts:
        area += (r - prev[0]) * (p + prev[1]) / 2
        prev = (r, p)
    return area


def test_classification_metrics_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), round(rnd.random(), 1)) for _ in range(200)] + [(None, 0.5), (1, None)]
    df = spark.createDataFrame(rows, "label int, probability double")
    got = evaluation.classification_metrics(df).first()
    clean = [(y, s) for y, s in rows if y is not None and s is not None]
    assert got["n"] == len(clean)
    assert got["positives"] == sum(1 for y, _ in clean if y == 1)
    assert got["area_under_roc"] == pytest.approx(_brute_auc(clean))
    assert got["area_under_pr"] == pytest.approx(_brute_pr(clean))


def test_classification_metrics_against_spark(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator
    from pyspark.ml.linalg import Vectors

    rnd = random.Random(5)
    rows = [(float(rnd.randint(0, 1)), rnd.random()) for _ in range(300)]
    df = spark.createDataFrame(rows, "label double, probability double")
    got = evaluation.classification_metrics(df).first()
    vec = spark.createDataFrame([(y, Vectors.dense([1 - s, s])) for y, s in rows], ["label", "rawPrediction"])
    ev = BinaryClassificationEvaluator(numBins=0)
    assert got["area_under_roc"] == pytest.approx(ev.evaluate(vec, {ev.metricName: "areaUnderROC"}))
    assert got["area_under_pr"] == pytest.approx(ev.evaluate(vec, {ev.metricName: "areaUnderPR"}))


def test_single_class_has_no_roc(spark):
    df = spark.createDataFrame([(1, 0.3), (1, 0.9)], "label int, probability double")
    got = evaluation.classification_metrics(df).first()
    assert got["area_under_roc"] is None and got["positives"] == 2


def test_regression_metrics(spark):
    df = spark.createDataFrame([(0.0, -0.9), (0.0, -0.1), (1.0, 1.9), (1.0, 1.1), (None, 3.0)], "label double, prediction double")
    got = evaluation.regression_metrics(df).first()
    errs = [0.9, 0.1, 0.9, 0.1]
    assert got["n"] == 4
    assert got["mse"] == pytest.approx(sum(e * e for e in errs) / 4)
    assert got["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errs) / 4))
    assert got["mae"] == pytest.approx(0.5)
    assert got["r2"] == pytest.approx(1 - sum(e * e for e in errs) / 1.0)


def test_model_summary_four_points(spark):
    lines = spark.createDataFrame([("0 1:1",), ("0 1:2",), ("1 1:3",), ("1 1:4",)], "line string")
    pts = tables.libsvm_points(lines, n_features=1)
    terms, _ = modeling.model_summary(pts, n_features=1)
    got = {r["term"]: r["value"] for r in terms.collect()}
    assert got["f1"] == pytest.approx(0.4)
    assert got["intercept"] == pytest.approx(-0.5)
    assert got["rmse"] == pytest.approx(math.sqrt(0.05))
    assert got["r2"] == pytest.approx(0.8)


def test_libsvm_points(spark):
    lines = spark.createDataFrame([("1 2:0.5 13:3",), ("0",), ("0",)], "line string")
    rows = tables.libsvm_points(lines).collect()
    assert len(rows) == 3
    assert rows[0]["label"] == 1.0 and rows[0]["f2"] == 0.5 and rows[0]["f13"] == 3.0 and rows[0]["f1"] == 0.0


def test_exact_quantile_matches_definition(spark):
    rnd = random.Random(11)
    vals = [rnd.choice([0.1, 0.2, 0.2, 0.3, 0.5, 0.7, 0.9, None]) for _ in range(500)] + [rnd.random() for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in vals], "avg_m double")
    got, n = metrics.exact_quantile(df, "avg_m", 0.8)
    clean = sorted(v for v in vals if v is not None)
    assert n == len(clean)
    want = min(v for v in clean if sum(1 for x in clean if x <= v) >= 0.8 * len(clean))
    assert got == want


def test_success_threshold_approx_law(spark):
    rnd = random.Random(2)
    vals = [rnd.random() for _ in range(2000)]
    df = spark.createDataFrame([(v,) for v in vals], "avg_m double")
    r = metrics.success_threshold_approx(df).first()
    below = sum(1 for v in vals if v < r["threshold"])
    assert abs(below - 0.8 * len(vals)) <= 0.01 * len(vals) + 1
    assert r["n"] == 2000


def test_keyed_update_brute_force(spark):
    rnd = random.Random(1)
    posts = spark.createDataFrame(
        [(i, 10, 20, 30, 1.5, 1, 2, 3) for i in range(5)],
        "post_id bigint, retweet_count bigint, quote_count bigint, favorite_count bigint, visibility_value double, visibility_count_rt bigint, visibility_count_quote bigint, visibility_count_reply bigint",
    )
    fields = ["retweet_count", "visibility_value", "Retweet_count", "quote_count ", "favorite_count"]
    patches = [(pid, rnd.randint(0, 6), rnd.choice(fields), rnd.choice(["set", "inc", "add"]), rnd.choice([None, 2.5, -1.0, 7.0])) for pid in range(60)]
    pdf = spark.createDataFrame(patches, "patch_id bigint, post_id bigint, field string, op string, amount double")
    got = {r["post_id"]: r.asDict() for r in lookups.keyed_update(posts, pdf).collect()}
    state = {i: {"retweet_count": 10.0, "quote_count": 20.0, "favorite_count": 30.0, "visibility_value": 1.5} for i in range(5)}
    for _pid, post, f, op, amt in sorted(patches):
        if post not in state or f not in state[post] or amt is None or op not in ("set", "inc"):
            continue
        state[post][f] = amt if op == "set" else state[post][f] + amt
    for i in range(5):
        for f, v in state[i].items():
            want = v if f == "visibility_value" else int(v)
            assert got[i][f] == want, (i, f)
    batched = lookups.keyed_update(lookups.keyed_update(posts, pdf.where("patch_id < 30")), pdf.where("patch_id >= 30"))
    assert {r["post_id"]: r.asDict() for r in batched.collect()} == got


def test_splits_are_stable_and_complete(spark):
    rows = spark.range(0, 5000).withColumnRenamed("id", "post_id")
    a = {r["post_id"]: r["split"] for r in splits.split_random(rows).collect()}
    b = {r["post_id"]: r["split"] for r in splits.split_random(rows.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    n = len(a)
    for part, p in (("train", 0.6), ("validation", 0.2), ("test", 0.2)):
        share = sum(1 for v in a.values() if v == part) / n
        assert abs(share - p) <= 3 * math.sqrt(p * (1 - p) / n)


def test_stratified_split_and_audit(spark):
    # 65 rows: 21 of class 1 and 44 of class 0, as in the original check.
    rows = [(i, 1 if i < 21 else 0) for i in range(65)] + [(100, None)]
    df = spark.createDataFrame(rows, "post_id bigint, label int")
    parts = splits.split_stratified(df)
    assert parts.count() == 65
    audit = {(r["split"], r["label"]): r["n"] for r in splits.split_audit(parts).collect()}
    assert audit[("all", 1)] == 21 and audit[("all", 0)] == 44
    for label in (0, 1):
        assert sum(audit.get((s, label), 0) for s in ("train", "validation", "test")) == audit[("all", label)]


def test_planted_signal_is_recovered(spark):
    rnd = random.Random(8)
    cols = training.FEATURE_COLUMNS
    rows = []
    for i in range(600):
        x = [rnd.random() for _ in cols]
        rows.append((i, *x, 0.7 * x[0] + 0.2 * x[1] + rnd.gauss(0, 0.02)))
    schema = "post_id bigint, " + ", ".join(f"{c} double" for c in cols) + ", label double"
    df = splits.split_random(spark.createDataFrame(rows, schema))
    train, valid, test = (df.where(F.col("split") == s).drop("split") for s in ("train", "validation", "test"))
    grid = [{"elasticNetParam": 0.0, "regParam": 0.0, "tol": 1e-6}, {"elasticNetParam": 1.0, "regParam": 1.0, "tol": 1e-6}]
    res = training.train_family("linear", train, valid, grid)
    assert res.chosen.index == 0
    pred = training.predictions(res.chosen.model, test, classifier=False)
    rmse = evaluation.regression_metrics(pred).first()["rmse"]
    mean = train.agg(F.avg("label")).first()[0]
    base = evaluation.regression_metrics(test.withColumn("prediction", F.lit(mean))).first()["rmse"]
    assert rmse <= 0.5 * base


def test_saved_model_predicts_the_same(spark, scratch):
    rnd = random.Random(6)
    cols = training.FEATURE_COLUMNS
    rows = [(i, *[rnd.random() for _ in cols], float(rnd.randint(0, 1))) for i in range(200)]
    schema = "post_id bigint, " + ", ".join(f"{c} double" for c in cols) + ", label double"
    df = spark.createDataFrame(rows, schema)
    model = training.pipeline("logistic", {}).fit(df)
    training.save(model, f"{scratch}/m")
    again = training.load(f"{scratch}/m")
    a = {r["post_id"]: r["probability"] for r in training.predictions(model, df, True).collect()}
    b = {r["post_id"]: r["probability"] for r in training.predictions(again, df, True).collect()}
    assert a == b
