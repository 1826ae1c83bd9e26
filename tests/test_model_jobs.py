"""Every model job once, on the smallest tables and with one or two settings for each family."""

import os

import pytest
from pyspark.sql import SparkSession

from spreadlens import catalog
from spreadlens.models import training
from spreadlens.plans import modeling


@pytest.fixture
def tables(data_root, tmp_path, monkeypatch):
    """A folder of its own, so that no model saved by another test is found."""
    monkeypatch.setattr(training, "family_grid", lambda family: [{}])
    for name in ("capture_lines", "stored_posts", "stored_history", "cascade_links"):
        os.symlink(os.path.join(data_root, "sf0.001", f"{name}.parquet"), tmp_path / f"{name}.parquet")
    return str(tmp_path)


def test_models_are_trained_once_and_loaded_in_another_session(spark, tables):
    board = catalog.model_training_run(spark, tables).collect()
    targets = {r.target for r in board}
    assert len(targets) == 7 and len(board) == 21
    assert all(sum(r.chosen for r in board if r.target == t) <= 1 for t in targets)
    other = SparkSession.newSession(spark)
    loaded = catalog.load_or_train(other, tables).collect()
    assert {r.action for r in loaded if r.target != modeling.SUCCESS} == {"loaded"} and len(loaded) == 21
    compared = catalog.model_compare(other, tables).collect()
    assert {r.target for r in compared} == targets
    best = [r for r in compared if r.best and r.metric == "rmse"]
    assert len(best) == 6 and all(r.value <= min(x.value for x in compared if (x.target, x.metric) == (r.target, "rmse") and x.family != "mean") for r in best)
    assert catalog.batch_predict(other, tables).where("prediction is null").count() == 0

    new = {r.post_id: r for r in catalog.new_post_forecast(spark, tables).collect()}
    stored = {r.post_id for r in spark.read.parquet(f"{tables}/stored_posts.parquet").collect()}
    captured = {r.post_id for r in catalog.post_dedup(spark, tables).collect()}
    assert set(new) == captured - stored and new
    assert {r.post_id: r for r in catalog.new_post_forecast(other, tables).collect()} == new


@pytest.mark.parametrize("family", ["glm", "forest", "naive_bayes", "svc"])
def test_each_family_predicts_its_test_rows(spark, tables, family):
    rows = getattr(catalog, f"train_{family}")(spark, tables).collect()
    assert rows and all(r.prediction is not None for r in rows)
    if family in training.CLASSIFICATION_FAMILIES:
        assert {r.prediction for r in rows} <= {0, 1} and all(r.label in (0, 1) for r in rows)


def test_folds_choose_the_smallest_error(spark, tables):
    rows = catalog.kfold_select(spark, tables).collect()
    assert [r.mean_mse for r in rows if r.chosen] == [min(r.mean_mse for r in rows)]
