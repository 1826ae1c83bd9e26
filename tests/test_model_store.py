import os
import threading

from pyspark.sql import functions as F

from spreadlens.models import training
from spreadlens.plans import modeling
from spreadlens.session import cut_lineage
from spreadlens.settings import FEATURE_COLUMNS


def test_posts_stored_after_training_are_scored_by_the_saved_model(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(training, "family_grid", lambda family: [{}])
    posts, links = (spark.read.parquet(os.path.join(data_root, "sf0.001", f"{t}.parquet")) for t in ("stored_posts", "cascade_links"))
    scored = cut_lineage(modeling.scored_posts(posts, links))

    def predict(rows, run):
        store = modeling.ModelStore(spark, "posts", lambda: rows, str(tmp_path))
        board = store.ensure(("pd_normalized",))
        found = modeling.model_scoring_run(store.current(), board, store.models, str(tmp_path / run)).collect()
        return store.root, {r.post_id: r.prediction for r in found}

    trained, before = predict(scored.where(F.col("post_id") % 7 != 0), "first")
    loaded, after = predict(scored, "second")
    assert loaded == trained
    assert 0 < len(before) < len(after) == posts.count()
    assert all(after[post] == prediction for post, prediction in before.items())


def test_a_table_of_one_partition_trains_several_targets_at_once(spark, tmp_path, monkeypatch):
    both = threading.Barrier(2, timeout=60)

    def search(family, train, valid):
        both.wait()  # passes only while the other target is searched too
        return training.SearchResult(family, [], None, None)

    monkeypatch.setattr(training, "train_family", search)
    targets = ("pd_normalized", "avg_m")
    table = spark.range(1).select(F.col("id").alias("post_id"), *[F.lit(0.0).alias(c) for c in (*FEATURE_COLUMNS, *targets)], F.lit("train").alias("split")).coalesce(1)
    board = modeling.model_training_run(table, str(tmp_path), targets).collect()
    assert {r.target for r in board} == set(targets) and len(board) == 6
