"""Model families, parameter searches, hold-out selection and persistence.

Every fit is a Spark ML job over the distributed training rows, which are
persisted once per search. Candidates of a grid are independent, so they are
submitted from a small pool of driver threads (as Spark's own tuning classes
do); the loop is over parameter settings, never over data. Scores come from
the one-pass scorers in :mod:`spreadlens.models.evaluation`.
"""

from __future__ import annotations

import itertools
import json
import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml import Model, Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, NaiveBayes
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlens.models.evaluation import classification_metrics, regression_metrics
from spreadlens.session import child_folders, path_exists
from spreadlens.settings import (
    FEATURE_COLUMNS,
    FOREST_GRID,
    GLM_GRID,
    KFOLD_GRID,
    LINEAR_GRID,
    MAX_ITER,
    SPLIT_SEED,
    Grid,
)

REGRESSION_FAMILIES = ("linear", "glm", "forest")
CLASSIFICATION_FAMILIES = ("naive_bayes", "svc", "logistic")
FAMILY_ORDER = REGRESSION_FAMILIES + CLASSIFICATION_FAMILIES

# Concurrent candidate fits submitted from the driver.
FIT_THREADS = 8


def grid_points(grid: Grid) -> list[dict]:
    """All parameter settings of ``grid``, first axis slowest."""
    names = [n for n, _ in grid.axes]
    return [dict(zip(names, values)) for values in itertools.product(*[v for _, v in grid.axes])]


def _stage(family: str, params: dict):
    p = dict(params)
    if family == "linear":
        return LinearRegression(maxIter=MAX_ITER, **p)
    if family == "glm":
        fam, link = p.pop("family_link", ("gaussian", "identity"))
        return GeneralizedLinearRegression(maxIter=MAX_ITER, family=fam, link=link, **p)
    if family == "forest":
        return RandomForestRegressor(seed=SPLIT_SEED, **p)
    if family == "naive_bayes":
        return NaiveBayes(modelType="multinomial", **p)
    if family == "svc":
        return LinearSVC(**p)
    if family == "logistic":
        return LogisticRegression(**p)
    raise ValueError(f"unknown family {family}")


def pipeline(family: str, params: dict, columns: tuple[str, ...] = FEATURE_COLUMNS) -> Pipeline:
    """Vector assembly plus the family's estimator, saved and loaded as one unit."""
    return Pipeline(stages=[VectorAssembler(inputCols=list(columns), outputCol="features"), _stage(family, params)])


def class_score(pred: DataFrame) -> DataFrame:
    """``pred`` with ``score`` = probability of class 1, or the raw margin where there is none."""
    if "probability" in pred.columns:
        return pred.withColumn("score", vector_to_array("probability")[1])
    return pred.withColumn("score", vector_to_array("rawPrediction")[1])


@dataclass
class Candidate:
    index: int
    params: dict
    model: PipelineModel | None = None
    score: float | None = None
    error: str | None = None
    extra: dict = field(default_factory=dict)


def _params_text(params: dict) -> str:
    return json.dumps({k: list(v) if isinstance(v, tuple) else v for k, v in params.items()}, sort_keys=True)


def evaluate(model: Model, rows: DataFrame, classifier: bool) -> dict:
    pred = model.transform(rows)
    if classifier:
        return classification_metrics(class_score(pred), "label", "score").first().asDict()
    return regression_metrics(pred).first().asDict()


def search(
    family: str,
    grid: list[dict],
    train: DataFrame,
    valid: DataFrame,
    columns: tuple[str, ...] = FEATURE_COLUMNS,
    threads: int = FIT_THREADS,
) -> list[Candidate]:
    """Fit every candidate on ``train`` and score it on ``valid``.

    Regressions are scored by validation MSE (lower wins), classifiers by area
    under ROC (higher wins). A failing candidate keeps its error and no score.
    Feature vectors are assembled once for all candidates, and each kept model
    assembles its own again.
    """
    classifier = family in CLASSIFICATION_FAMILIES
    assembler = VectorAssembler(inputCols=list(columns), outputCol="features")
    train, valid = (persisted(assembler.transform(rows).select("features", "label")) for rows in (train, valid))

    def run(i: int, params: dict) -> Candidate:
        cand = Candidate(i, params)
        try:
            model = _stage(family, params).fit(train)
            cand.model = PipelineModel([assembler, model])
            scores = evaluate(model, valid, classifier)
            cand.score = scores["area_under_roc"] if classifier else scores["mse"]
            cand.extra = scores
        except Exception as exc:  # a failed fit is recorded, never chosen
            cand.model, cand.score, cand.error = None, None, f"{type(exc).__name__}: {exc}"
        return cand

    with ThreadPoolExecutor(max_workers=max(1, threads)) as pool:
        found = list(pool.map(lambda ip: run(*ip), enumerate(grid)))
    train.unpersist()
    valid.unpersist()
    return found


def choose(cands: list[Candidate], higher_is_better: bool) -> Candidate | None:
    """Best scored candidate; the earliest wins ties; failed ones never win."""
    best = None
    for c in cands:
        if c.score is None or c.score != c.score:
            continue
        if best is None or (c.score > best.score if higher_is_better else c.score < best.score):
            best = c
    return best


def leaderboard(spark, cands: list[Candidate], chosen: Candidate | None, baseline: float | None = None) -> DataFrame:
    """(candidate, params, score, chosen) rows; candidate -1 is the mean-only baseline."""
    rows = [(c.index, _params_text(c.params) if c.error is None else _params_text(c.params) + " failed: " + c.error,
             c.score, chosen is not None and c.index == chosen.index) for c in cands]
    if baseline is not None:
        rows.append((-1, '{"baseline": "training mean"}', baseline, False))
    return spark.createDataFrame(rows, "candidate int, params string, score double, chosen boolean")


def mean_baseline_mse(train: DataFrame, valid: DataFrame) -> float | None:
    """Validation MSE of predicting the training mean."""
    mean = train.agg(F.avg("label")).first()[0]
    if mean is None:
        return None
    return regression_metrics(valid.withColumn("prediction", F.lit(float(mean)))).first()["mse"]


def family_grid(family: str) -> list[dict]:
    if family == "linear":
        return grid_points(LINEAR_GRID)
    if family == "glm":
        return grid_points(GLM_GRID)
    if family == "forest":
        return grid_points(FOREST_GRID)
    return [{}]


@dataclass
class SearchResult:
    family: str
    candidates: list[Candidate]
    chosen: Candidate | None
    baseline: float | None


def train_family(
    family: str,
    train: DataFrame,
    valid: DataFrame,
    grid: list[dict] | None = None,
    columns: tuple[str, ...] = FEATURE_COLUMNS,
) -> SearchResult:
    """Search the family's grid (a single default fit for the classifiers)."""
    grid = family_grid(family) if grid is None else grid
    cands = search(family, grid, train, valid, columns)
    classifier = family in CLASSIFICATION_FAMILIES
    chosen = choose(cands, higher_is_better=classifier)
    baseline = None if classifier else mean_baseline_mse(train, valid)
    return SearchResult(family, cands, chosen, baseline)


def persisted(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def predictions(model: PipelineModel, rows: DataFrame, classifier: bool) -> DataFrame:
    """post_id, label, prediction (and probability for classifiers) for ``rows``."""
    pred = model.transform(rows)
    if classifier:
        pred = class_score(pred)
        return pred.select(
            "post_id",
            F.col("label").cast("int").alias("label"),
            F.col("prediction").cast("int").alias("prediction"),
            F.col("score").alias("probability"),
        )
    return pred.select("post_id", "label", F.col("prediction").cast("double").alias("prediction"))


def save(model: PipelineModel, path: str) -> None:
    """Save ``model`` in a folder of its own under ``path``, and then mark it as whole."""
    folder = f"{path}/{uuid.uuid4().hex}"
    model.write().save(f"{folder}/model")
    SparkSession.active().range(0).write.parquet(f"{folder}/whole")


def saved(path: str) -> str | None:
    """The folder of a model that was saved whole under ``path``, if any; one whose saving was stopped doesn't count."""
    spark = SparkSession.active()
    whole = [f for f in child_folders(spark, path) if path_exists(spark, f"{path}/{f}/whole/_SUCCESS")]
    return f"{path}/{whole[0]}/model" if whole else None


def load(path: str) -> PipelineModel:
    """The model saved under ``path``."""
    found = saved(path)
    if found is None:
        raise FileNotFoundError(f"no whole model under {path}")
    return PipelineModel.load(found)


# ---------------------------------------------------------------- k-fold search

def fold_of(key, k: int = 3, seed: int = SPLIT_SEED):
    from spreadlens.operators.splits import uniform

    return F.floor(uniform(key, seed, "fold") * k).cast("int")


def kfold_select(rows: DataFrame, k: int = 3, grid: list[dict] | None = None, columns: tuple[str, ...] = FEATURE_COLUMNS):
    """Mean validation MSE of each linear candidate over ``k`` folds by post id.

    Returns ``(table, chosen_params)``; the table has candidate, params,
    mean_mse, chosen.
    """
    grid = grid_points(KFOLD_GRID) if grid is None else grid
    data = persisted(rows.withColumn("fold", fold_of(F.col("post_id"), k)))
    sums = [0.0] * len(grid)
    failed = [False] * len(grid)
    for f in range(k):
        train, valid = data.where(F.col("fold") != f), data.where(F.col("fold") == f)
        for c in search("linear", grid, train, valid, columns):
            if c.score is None:
                failed[c.index] = True
            else:
                sums[c.index] += c.score
    spark = rows.sparkSession
    means = [None if failed[i] else sums[i] / k for i in range(len(grid))]
    best = None
    for i, m in enumerate(means):
        if m is not None and (best is None or m < means[best]):
            best = i
    table = spark.createDataFrame(
        [(i, _params_text(grid[i]), means[i], i == best) for i in range(len(grid))],
        "candidate int, params string, mean_mse double, chosen boolean",
    )
    data.unpersist()
    return table, (grid[best] if best is not None else None)
