"""Classifiers for the fraud label, fitted as ``pyspark.ml`` pipelines.

A workflow is the recipe (assembler and scaler fitted on training rows) plus
one model family. Fitting returns a single ``PipelineModel`` that prepares
and scores raw clean rows, so a saved workflow scores new rows exactly as it
did when saved. Samplers run only while fitting and are not part of it.

Families and their settings (bounds come from the search space):
  logistic_regression  penalty, mixture        elastic-net logistic regression
  random_forest        mtry, trees, min_n      p1 is the share of trees that vote for fraud
  decision_tree        tree_depth, min_n, cost_complexity   pruned at its weakest links
  boosted_trees        mtry, trees, tree_depth, learn_rate, min_n, loss_reduction
  neural_network       hidden_units, penalty, epochs
  polynomial_svm       cost, degree, scale_factor      linear in the kernel's features, with a
                       logistic (Platt) calibration of its margin
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.operators.features import dropped_predictors
from rarewatch.plans.fold_rows import single_fit_rows
from rarewatch.plans.predictors import ScoringModel
from rarewatch.plans.side_by_side import fit_models
from rarewatch.sources.schemas import PREDICTORS

FEATURES = "features"
LABEL = "class_label"

DEFAULTS = {
    "naive_bayes": {"smoothness": 1.0, "laplace": 0.0},
    "logistic_regression": {"penalty": 1e-4, "mixture": 0.5},
    "random_forest": {"mtry": 5, "trees": 500, "min_n": 10},
    "decision_tree": {"tree_depth": 8, "min_n": 10, "cost_complexity": 1e-4},
    "boosted_trees": {"mtry": 29, "trees": 50, "tree_depth": 3, "learn_rate": 0.1, "min_n": 5, "loss_reduction": 1e-10},
    "neural_network": {"hidden_units": 5, "penalty": 0.0, "epochs": 100},
    "polynomial_svm": {"cost": 1.0, "degree": 2, "scale_factor": 0.1},
}


class ArrayFit(Estimator):
    """A pipeline stage that fits one of the families of ``side_by_side`` on prepared ``features``."""

    def __init__(self, algorithm: str, params: dict, seed: int):
        super().__init__()
        self.algorithm, self.settings, self.seed = algorithm, params, seed

    def _fit(self, dataset: DataFrame) -> ScoringModel:
        laid = single_fit_rows(dataset, vector_to_array(FEATURES), F.col(LABEL))
        return ScoringModel(fit_models(laid, [(self.algorithm, self.settings)], self.seed)[0][0])


def settings(algorithm: str, params: dict | None = None) -> dict:
    merged = dict(DEFAULTS[algorithm])
    merged.update(params or {})
    return merged


def _mtry(value, n_features: int) -> str:
    return str(int(max(1, min(n_features, round(value)))))


def model_stages(algorithm: str, params: dict | None, n_features: int, n_train: int, seed: int = 1) -> list:
    """Unfitted ``pyspark.ml`` stages of one family reading ``features`` and ``class_label``."""
    p = settings(algorithm, params)
    common = {"featuresCol": FEATURES, "labelCol": LABEL}
    if algorithm == "logistic_regression":
        return [
            LogisticRegression(
                regParam=float(p["penalty"]), elasticNetParam=float(p["mixture"]), maxIter=100,
                standardization=False, **common,
            )
        ]
    if algorithm in ("random_forest", "decision_tree", "neural_network", "polynomial_svm", "naive_bayes"):
        return [ArrayFit(algorithm, p, seed)]
    if algorithm == "boosted_trees":
        return [
            GBTClassifier(
                maxIter=int(round(p["trees"])), maxDepth=int(round(p["tree_depth"])), stepSize=float(p["learn_rate"]),
                minInstancesPerNode=int(round(p["min_n"])), minInfoGain=float(p["loss_reduction"]),
                featureSubsetStrategy="all" if round(p["mtry"]) >= n_features else _mtry(p["mtry"], n_features),
                seed=seed, **common,
            )
        ]
    raise ValueError(f"unknown algorithm {algorithm!r}")


def recipe_stages(kept: Sequence[str]) -> list:
    return [
        VectorAssembler(inputCols=list(kept), outputCol="_raw_features"),
        StandardScaler(inputCol="_raw_features", outputCol=FEATURES, withMean=True, withStd=True),
    ]


def with_label(rows: DataFrame) -> DataFrame:
    """Rows with a double label, placed by txn_id: hash-partitioned and sorted,
    so seeded learners (bootstrap samples, feature subsets) see the same rows in
    the same order on every run, however the input was partitioned."""
    labelled = rows.withColumn(LABEL, F.col("class").cast("double"))
    if "txn_id" in rows.columns:
        n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
        labelled = labelled.repartition(n, "txn_id").sortWithinPartitions("txn_id")
    return labelled


def kept_predictors(train: DataFrame, cols: Sequence[str] = PREDICTORS) -> list[str]:
    dropped = set(dropped_predictors(train, cols))
    return [c for c in cols if c not in dropped]


def fit_workflow(
    train: DataFrame, algorithm: str, params: dict | None = None, seed: int = 1, cols: Sequence[str] = PREDICTORS,
    keep_all: bool = False,
) -> PipelineModel:
    """Fit recipe and model together on training rows of the clean table; near-constant
    predictors are left out unless ``keep_all``."""
    kept = list(cols) if keep_all else kept_predictors(train, cols)
    n_train = train.count()
    stages = recipe_stages(kept) + model_stages(algorithm, params, len(kept), n_train, seed)
    return Pipeline(stages=stages).fit(with_label(train))


def fit_on_prepared(
    prepared: DataFrame, recipe: PipelineModel, algorithm: str, params: dict | None = None, seed: int = 1
) -> PipelineModel:
    """Fit model stages on rows already carrying the recipe's ``features`` (for
    example oversampled rows) and join them to the fitted recipe."""
    n_features = len(recipe.stages[0].getInputCols())
    n_train = prepared.count()
    fitted = Pipeline(stages=model_stages(algorithm, params, n_features, n_train, seed)).fit(with_label(prepared))
    return PipelineModel(stages=list(recipe.stages) + list(fitted.stages))


def probability_of_fraud(model: Transformer, rows: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Rows with p1 (probability of class 1) and prediction = p1 > threshold."""
    scored = model.transform(rows)
    p1 = vector_to_array(F.col("probability"))[1]
    keep = [c for c in rows.columns]
    return scored.select(*keep, p1.alias("p1")).withColumn("prediction", (F.col("p1") > threshold).cast("int"))


def assemble_prepared(recipe: PipelineModel, prepared: DataFrame) -> DataFrame:
    """The ``features`` vector of rows whose predictors are already scaled
    (for example resampled rows), in the recipe's column order."""
    kept = list(recipe.stages[0].getInputCols())
    return VectorAssembler(inputCols=kept, outputCol=FEATURES).transform(prepared)
