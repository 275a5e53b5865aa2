"""Stacked ensemble: a logistic regression on base models' out-of-fold scores.

Base models are fitted side by side for all folds, so every training row gets scores from models that
never saw it. The second level is fitted on those scores. The stack joins it to the base models fitted
on all training rows, and is stored and applied as one model.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarewatch.plans import models
from rarewatch.plans.fold_rows import fold_rows, held_out_scores, single_fit_rows
from rarewatch.plans.gradient_fits import fit_linear
from rarewatch.plans.predictors import ScoringModel, stack
from rarewatch.plans.side_by_side import fit_models
from rarewatch.sources.schemas import PREDICTORS

BASE = ("logistic_regression", "decision_tree", "random_forest", "boosted_trees")


def fit_stack(train: DataFrame, base: dict[str, dict] | None = None, seed: int = 1) -> PipelineModel:
    """Fit the stack on training rows with ``fold``; ``base`` gives families and settings (defaults of ``BASE`` if none)."""
    chosen = [(a, models.settings(a, p)) for a, p in (base or dict.fromkeys(BASE)).items()]
    laid = fold_rows(train, PREDICTORS)
    fits = fit_models(laid, chosen, seed)
    level_two = single_fit_rows(held_out_scores(laid, fits), F.col("scores"), F.col("class"))
    top = fit_linear(level_two, [{"penalty": 1e-4, "mixture": 0.0}])[0][0]
    whole = stack([f[0] for f in fits], top["weights"], top["bias"])
    return PipelineModel([ScoringModel(whole, list(PREDICTORS))])
