"""Model jobs: build the model table, search each family, choose, save, score.

The model table is built once per job (features, labels and split part per
post) and persisted; every search reads it. Models are Spark ML pipelines
(vector assembly + estimator) saved under ``<models>/<target>/<family>``.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.models import training as tr
from spreadlens.models.evaluation import classification_metrics, regression_metrics
from spreadlens.operators import cascade, features, metrics, splits
from spreadlens.plans.ingest import batch_state
from spreadlens.session import child_folders, path_exists, write_table
from spreadlens.settings import FEATURE_COLUMNS, REGRESSION_TARGETS

SUCCESS = "success_label"


def scored_posts(posts: DataFrame, links: DataFrame) -> DataFrame:
    return metrics.score_posts(posts, cascade.discussion_measures(links))


def model_table(scored: DataFrame, out: str) -> DataFrame:
    """Features, every label and the split part per post, written once.

    Columns: post_id, the 13 features, the six regression targets, the
    success label and ``split``. Feature bounds are written beside it.
    """
    feats, bounds = features.feature_rows(scored)
    bounds = write_table(bounds, f"{out}/feature_bounds")
    feats, _ = features.feature_rows(scored, bounds)
    labels = scored.select("post_id", *[F.col(t).cast("double").alias(t) for t in REGRESSION_TARGETS])
    success = metrics.success_label(scored).withColumnRenamed("label", SUCCESS)
    table = splits.split_random(feats.join(labels, "post_id").join(success, "post_id"))
    return tr.persisted(write_table(table, f"{out}/model_table"))


def target_rows(table: DataFrame, target: str) -> DataFrame:
    """Rows of the model table with ``label`` = the target; null or negative labels dropped."""
    label = F.col(target).cast("double")
    return table.select("post_id", *FEATURE_COLUMNS, label.alias("label"), "split").where(F.col("label") >= 0).select(
        "post_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS], "label", "split"
    )


def parts(rows: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    return tuple(rows.where(F.col("split") == s).drop("split") for s in ("train", "validation", "test"))


def family_of_target(target: str) -> tuple[str, ...]:
    return tr.CLASSIFICATION_FAMILIES if target == SUCCESS else tr.REGRESSION_FAMILIES


def train_one(table: DataFrame, family: str, target: str, out: str, grid: list[dict] | None = None) -> DataFrame:
    """Search one family for one target; save the kept model and the candidate table.

    Returns the kept model's predictions on the test part.
    """
    train, valid, test = parts(target_rows(table, target))
    res = tr.train_family(family, train, valid, grid)
    spark = table.sparkSession
    tr.leaderboard(spark, res.candidates, res.chosen, res.baseline).write.parquet(
        f"{out}/candidates/{target}/{family}"
    )
    if res.chosen is None:
        raise RuntimeError(f"every {family} candidate failed for {target}")
    tr.save(res.chosen.model, f"{out}/models/{target}/{family}")
    return tr.predictions(res.chosen.model, test, family in tr.CLASSIFICATION_FAMILIES)


def holdout_select(table: DataFrame, family: str = "linear", target: str = "pd_normalized") -> DataFrame:
    """Candidate table of one family's grid, scored on the validation part."""
    train, valid, _ = parts(target_rows(table, target))
    res = tr.train_family(family, train, valid)
    return tr.leaderboard(table.sparkSession, res.candidates, res.chosen, res.baseline)


def _score(model, rows: DataFrame, classifier: bool) -> dict:
    return tr.evaluate(model, rows, classifier)


def _for_each_target(table: DataFrame, targets: tuple[str, ...], run: Callable[[str], object]) -> list:
    """What ``run`` returns for each target; several run at once where the table has too few partitions to keep all cores busy."""
    cores = table.sparkSession.sparkContext.defaultParallelism
    with ThreadPoolExecutor(max_workers=max(1, min(len(targets), cores // max(1, table.rdd.getNumPartitions())))) as pool:
        return list(pool.map(run, targets))


def model_training_run(table: DataFrame, out: str, targets: tuple[str, ...] = REGRESSION_TARGETS + (SUCCESS,)) -> DataFrame:
    """Every family for every target: validation and test scores, one chosen per target.

    Scores are RMSE for regressions (lower wins) and area under ROC for the
    success classifiers (higher wins); the first family in order wins ties and
    failed families are never chosen. Models go to ``out/models/<target>/<family>``
    and each target's leaderboard rows to ``out/leaderboard/target=<target>``.
    """
    spark = table.sparkSession

    def run(target: str) -> None:
        classifier = target == SUCCESS
        train, valid, test = parts(target_rows(table, target))
        entries = []
        key = "area_under_roc" if classifier else "rmse"
        for family in family_of_target(target):
            path = f"{out}/models/{target}/{family}"
            if tr.saved(path):  # saved without a leaderboard
                model = tr.load(path)
                entries.append((family, *(_score(model, rows, classifier).get(key) for rows in (valid, test))))
                continue
            res = tr.train_family(family, train, valid)
            if res.chosen is None:
                entries.append((family, None, None))
                continue
            tr.save(res.chosen.model, path)
            entries.append((family, res.chosen.extra.get(key), _score(res.chosen.model, test, classifier).get(key)))
        best = None
        for i, (_f, v, _t) in enumerate(entries):
            if v is None:
                continue
            if best is None or (v > entries[best][1] if classifier else v < entries[best][1]):
                best = i
        rows = [(f, v, t, i == best) for i, (f, v, t) in enumerate(entries)]
        spark.createDataFrame(rows, BOARD_SCHEMA).write.parquet(f"{out}/leaderboard/target={target}")

    _for_each_target(table, targets, run)
    return read_board(spark, out, targets)


BOARD_SCHEMA = "family string, validation_score double, test_score double, chosen boolean"


def read_board(spark, out: str, targets: tuple[str, ...]) -> DataFrame:
    """The leaderboard rows of ``targets``: target, family, scores, chosen."""
    board = spark.read.schema(BOARD_SCHEMA + ", target string").parquet(f"{out}/leaderboard")
    return board.where(F.col("target").isin(list(targets))).select(
        "target", "family", "validation_score", "test_score", "chosen"
    )


class ModelStore:
    """Saved models, leaderboards and model table of one input folder.

    Kept under ``<folder>/model-store-<key of the input folder>``, where ``folder`` is
    by default the one named in ``spark.checkpoint.dir``, so later sessions find it, in versions ``v-<time>-<id>``. Jobs that only need trained models
    use the latest version (train once, load many times); training makes a new
    version, and nothing already saved is ever replaced or removed.
    """

    def __init__(self, spark, data_key: str, scored: Callable[[], DataFrame], folder: str | None = None):
        import hashlib

        from spreadlens.session import shared_folder

        self.spark = spark
        key = hashlib.sha1(data_key.encode()).hexdigest()[:16]
        self.base = f"{folder or shared_folder(spark)}/model-store-{key}"
        self._scored = scored
        self._root = None
        self._table = None

    def _latest(self) -> str | None:
        for name in reversed(child_folders(self.spark, self.base)):
            if name.startswith("v-") and path_exists(self.spark, f"{self.base}/{name}/model_table/_SUCCESS"):
                return f"{self.base}/{name}"
        return None

    def _new_version(self) -> None:
        import time
        import uuid

        self._root = f"{self.base}/v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._table = model_table(self._scored(), self._root)

    @property
    def root(self) -> str:
        if self._root is None:
            latest = self._latest()
            if latest is None:
                self._new_version()
            else:
                self._root = latest
        return self._root

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    def table(self) -> DataFrame:
        root = self.root
        if self._table is None:
            self._table = tr.persisted(self.spark.read.parquet(f"{root}/model_table"))
        return self._table

    def current(self) -> DataFrame:
        """Features and regression targets of every post stored now, scaled with the bounds saved at training."""
        scored = self._scored()
        rows, _ = features.feature_rows(scored, self.spark.read.parquet(f"{self.root}/feature_bounds"))
        return rows.join(scored.select("post_id", *REGRESSION_TARGETS), "post_id")

    def train(self, targets: tuple[str, ...] = REGRESSION_TARGETS + (SUCCESS,)) -> DataFrame:
        """Train every family for ``targets`` into a new version."""
        self._new_version()
        return model_training_run(self._table, self._root, targets)

    def ensure(self, targets: tuple[str, ...] = REGRESSION_TARGETS + (SUCCESS,)) -> DataFrame:
        """Leaderboard of ``targets``, training only the targets not trained yet."""
        root = self.root
        missing = tuple(t for t in targets if not path_exists(self.spark, f"{root}/leaderboard/target={t}/_SUCCESS"))
        if missing:
            model_training_run(self.table(), root, missing)
        return read_board(self.spark, root, targets)


def chosen_family(board: DataFrame, target: str) -> str:
    row = board.where((F.col("target") == target) & F.col("chosen")).select("family").first()
    if row is None:
        raise RuntimeError(f"no chosen model for {target}")
    return row["family"]


def model_scoring_run(table: DataFrame, board: DataFrame, models: str, out: str, target: str = "pd_normalized") -> DataFrame:
    """Predict ``target`` for every post with the chosen saved model, reloaded."""
    family = chosen_family(board, target)
    model = tr.load(f"{models}/{target}/{family}")
    rows = table.select(
        "post_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS],
        F.when(F.col(target) >= 0, F.col(target).cast("double")).alias("label"),
    )
    pred = model.transform(rows).select("post_id", "label", F.col("prediction").cast("double").alias("prediction"))
    return write_table(pred, f"{out}/predictions")


def forecast_new_posts(store: ModelStore, lines: DataFrame, stored_posts: DataFrame, out: str, target: str = "pd_normalized") -> DataFrame:
    """(post_id, created_at, prediction): the success to expect of newly captured posts, by the chosen saved model.

    Features come from a post's first observation and are scaled with the bounds saved with the model, so
    a prediction doesn't depend on what else was captured. A model is trained only if none is saved.
    Rejected lines and the predictions are written under ``out``.
    """
    board = store.ensure((target,))
    batch = batch_state(lines)
    batch.rejects.write.parquet(f"{out}/rejects")
    posts = batch.posts.select("post_id", "first.*").join(stored_posts.select("post_id"), "post_id", "left_anti")
    rows, _ = features.feature_rows(posts, store.spark.read.parquet(f"{store.root}/feature_bounds"))
    rows = rows.select("post_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in FEATURE_COLUMNS])
    found = tr.load(f"{store.models}/{target}/{chosen_family(board, target)}").transform(rows.join(posts.select("post_id", "created_at"), "post_id"))
    return write_table(found.select("post_id", "created_at", F.col("prediction").cast("double").alias("prediction")), f"{out}/predictions")


def load_or_train(table: DataFrame, models: str, targets: tuple[str, ...] = REGRESSION_TARGETS + (SUCCESS,)) -> DataFrame:
    """For each (family, target): load the saved model or train, test and save one."""

    def run(target: str) -> list[tuple]:
        classifier, rows = target == SUCCESS, []
        train, valid, test = parts(target_rows(table, target))
        for family in family_of_target(target):
            path = f"{models}/{target}/{family}"
            if tr.saved(path):
                model, action = tr.load(path), "loaded"
            else:
                res = tr.train_family(family, train, valid)
                if res.chosen is None:
                    raise RuntimeError(f"training {family} for {target} failed: {res.candidates[0].error}")
                model, action = res.chosen.model, "trained"
                tr.save(model, path)
            key = "area_under_roc" if classifier else "rmse"
            rows.append((family, target, action, _score(model, test, classifier).get(key)))
        return rows

    rows = [row for found in _for_each_target(table, targets, run) for row in found]
    return table.sparkSession.createDataFrame(rows, "family string, target string, action string, test_score double")


def model_compare(table: DataFrame, models: str, targets: tuple[str, ...] = REGRESSION_TARGETS + (SUCCESS,)) -> DataFrame:
    """Validation scores of every saved family per target, best per metric in its direction."""
    lower = {"mse", "rmse", "mae"}

    def run(target: str) -> list[tuple]:
        classifier, rows = target == SUCCESS, []
        train, valid, _ = parts(target_rows(table, target))
        entries = []
        for family in family_of_target(target):
            path = f"{models}/{target}/{family}"
            scores = _score(tr.load(path), valid, classifier) if tr.saved(path) else {}
            entries.append((family, scores))
        if not classifier:
            mean = train.agg(F.avg("label")).first()[0]
            base = regression_metrics(valid.withColumn("prediction", F.lit(mean).cast("double"))).first().asDict()
            entries.append(("mean", base))
        names = ["area_under_roc", "area_under_pr"] if classifier else ["mse", "rmse", "mae", "r2"]
        for m in names:
            best = None
            for i, (family, scores) in enumerate(entries):
                v = scores.get(m)
                if family == "mean" or v is None or v != v:
                    continue
                if best is None or (v < entries[best][1][m] if m in lower else v > entries[best][1][m]):
                    best = i
            rows += [(target, f, m, s.get(m), i == best) for i, (f, s) in enumerate(entries)]
        return rows

    rows = [row for found in _for_each_target(table, targets, run) for row in found]
    return table.sparkSession.createDataFrame(rows, "target string, family string, metric string, value double, best boolean")


def batch_predict(model, rows: DataFrame, classifier: bool, validate: bool = False):
    """Predictions for ``rows``; with ``validate`` also the score row for them."""
    pred = model.transform(rows)
    if classifier:
        pred = tr.class_score(pred).select(
            "post_id", F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction"),
            F.col("score").alias("probability"),
        )
        scores = classification_metrics(pred, "label", "probability") if validate else None
    else:
        pred = pred.select(
            "post_id", F.col("label").cast("double").alias("label"), F.col("prediction").cast("double").alias("prediction"),
            F.lit(None).cast("double").alias("probability"),
        )
        scores = regression_metrics(pred) if validate else None
    return (pred, scores) if validate else pred


def model_summary(points: DataFrame, n_features: int = 13) -> tuple[DataFrame, DataFrame]:
    """Unpenalized least squares on (label, f1..fn): coefficients and fit statistics.

    Returns ``(terms, history)``: terms are ``intercept``, ``f1``..``fn``,
    ``rmse``, ``r2`` and ``n``; history holds the objective per iteration.
    """
    cols = [f"f{i}" for i in range(1, n_features + 1)]
    data = VectorAssembler(inputCols=cols, outputCol="features").transform(points)
    lr = LinearRegression(regParam=0.0, elasticNetParam=0.0, standardization=False, solver="normal", fitIntercept=True)
    model = lr.fit(data)
    s = model.summary
    spark = points.sparkSession
    terms = [("intercept", float(model.intercept))] + [(c, float(v)) for c, v in zip(cols, model.coefficients.toArray())]
    terms += [("rmse", float(s.rootMeanSquaredError)), ("r2", float(s.r2)), ("n", float(s.numInstances))]
    hist = [(i, float(v)) for i, v in enumerate(s.objectiveHistory)]
    return (
        spark.createDataFrame(terms, "term string, value double"),
        spark.createDataFrame(hist, "iteration int, objective double"),
    )
