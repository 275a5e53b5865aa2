"""Recipes composed from steps, in any order.

A step is fitted on the training rows that the step before it gave. Some steps learn how to prepare
rows (which predictors to keep, how to scale them) and leave a stage that prepares new rows the same
way. Others change the training rows themselves (samplers, Tomek links); they leave no stage, so rows
to be scored are never resampled. ``fit`` joins the stages and a model into one ``PipelineModel``.

Prepared predictors have columns of their own, so a row's amount keeps its units beside them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.operators import features, rebalancing
from rarewatch.plans import models
from rarewatch.sources.schemas import PREDICTORS

# (training rows, predictors) -> (training rows, predictors, stage for rows to score or None)
Fitted = tuple[DataFrame, list[str], Transformer | None]
Step = Callable[[DataFrame, list[str]], Fitted]
_PREFIX = "prepared_"


def drop_near_constant(rows: DataFrame, predictors: list[str]) -> Fitted:
    """Leave out predictors with almost no variance."""
    dropped = set(features.dropped_predictors(rows, predictors))
    return rows, [c for c in predictors if c not in dropped], None


def normalize(rows: DataFrame, predictors: list[str]) -> Fitted:
    """Centre and scale by the training rows' mean and standard deviation; constant predictors become 0."""
    found = rows.agg(*[f(c).alias(f"{k}_{c}") for c in predictors for k, f in (("m", F.avg), ("s", F.stddev_samp))]).first()
    scaled = [f"(`{c}` - {found[f'm_{c}']!r}D) / {found[f's_{c}'] or 1.0!r}D AS `{c}`" for c in predictors]
    names = ", ".join(f"`{c}`" for c in predictors)
    stage = SQLTransformer(statement=f"SELECT * EXCEPT ({names}), {', '.join(scaled)} FROM __THIS__")
    return stage.transform(rows), predictors, stage


def select_by_roc(top_share: float = 0.7) -> Step:
    """Keep the predictors that tell the classes apart best on their own."""

    def step(rows: DataFrame, predictors: list[str]) -> Fitted:
        kept = {r["variable"] for r in features.roc_feature_select(rows, predictors, top_share).filter("kept").collect()}
        return rows, [c for c in predictors if c in kept], None

    return step


def oversample(sampler: Callable[..., DataFrame], over_ratio: float, seed: int) -> Step:
    """Add a sampler's synthetic fraud rows to the training rows."""

    def step(rows: DataFrame, predictors: list[str]) -> Fitted:
        made = sampler(rows, predictors, 5, over_ratio, seed).select(F.col("synthetic_id").alias("txn_id"), "class", *predictors)
        return materialize(rows.select("txn_id", "class", *predictors).unionByName(made), "oversampled"), predictors, None

    return step


def bootstrap(over_ratio: float, seed: int) -> Step:
    """Replace the training rows by a balanced smoothed bootstrap of them."""

    def step(rows: DataFrame, predictors: list[str]) -> Fitted:
        made = rebalancing.rose(rows, predictors, over_ratio, seed).select(F.col("synthetic_id").alias("txn_id"), "class", *predictors)
        return materialize(made, "bootstrapped"), predictors, None

    return step


def remove_tomek_links(rows: DataFrame, predictors: list[str]) -> Fitted:
    """Take out the genuine row of each pair of opposite nearest neighbours."""
    removed = rebalancing.tomek_removals(rows, predictors)
    return materialize(rows.join(removed, "txn_id", "left_anti"), "without-links"), predictors, None


def _sampled(over_ratio: float) -> dict[str, Step]:
    return {
        "smote": oversample(rebalancing.smote, over_ratio, 123),
        "adasyn": oversample(rebalancing.adasyn, over_ratio, 135),
        "rose": bootstrap(over_ratio, 245),
    }


RECIPES: dict[str, list[Step]] = {
    "basic": [drop_near_constant],
    **{name: [step, drop_near_constant] for name, step in _sampled(0.5).items()},
    "roc": [select_by_roc()],
    **{f"roc_{name}": [step, select_by_roc(), drop_near_constant] for name, step in _sampled(1.0).items()},
    "rec_1800": [drop_near_constant, normalize],
    "rec_3600": [drop_near_constant, normalize, oversample(rebalancing.borderline_smote, 0.5, 135), remove_tomek_links],
}


def prepare(steps: Sequence[Step], train: DataFrame, predictors: Sequence[str] = PREDICTORS) -> tuple[DataFrame, list[str], list[Transformer]]:
    """Fit steps in order on training rows (txn_id, class and predictors): the rows to train on, the
    predictors that are left, and the stages that prepare other rows, which end in ``features``."""
    copied = ", ".join(f"CAST(`{c}` AS DOUBLE) AS `{_PREFIX}{c}`" for c in predictors)
    stages: list[Transformer] = [SQLTransformer(statement=f"SELECT *, {copied} FROM __THIS__")]
    names = [_PREFIX + c for c in predictors]
    rows = stages[0].transform(train).select("txn_id", "class", *names)
    for step in steps:
        rows, names, stage = step(rows, names)
        stages += [stage] if stage else []
    stages.append(VectorAssembler(inputCols=names, outputCol=models.FEATURES))
    return rows, [n.removeprefix(_PREFIX) for n in names], stages


def fit(steps: Sequence[Step], train: DataFrame, algorithm: str, params: dict | None = None, seed: int = 1) -> tuple[PipelineModel, DataFrame, list[str]]:
    """A recipe and model fitted together, the rows that the model was trained on, and its predictors."""
    rows, predictors, stages = prepare(steps, train)
    rows = materialize(rows, "recipe-rows")
    unfitted = models.model_stages(algorithm, params, len(predictors), rows.count(), seed)
    fitted = Pipeline(stages=unfitted).fit(models.with_label(stages[-1].transform(rows)))
    return PipelineModel(stages=[*stages, *fitted.stages]), rows, predictors
