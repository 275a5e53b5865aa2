"""Fits of many models of several families at once, and their scores in one scan."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.plans import gradient_fits, tree_fits
from rarewatch.plans.fold_rows import FoldRows
from rarewatch.plans.kernel_bayes import fit_kernel_bayes
from rarewatch.plans.predictors import Model, as_matrix, predict

TREES = ("random_forest", "boosted_trees", "decision_tree")


def fit_models(laid: FoldRows, models: list[tuple[str, dict]], seed: int = 1) -> list[list[Model]]:
    """For each (algorithm, settings), its fits of all rows and without each fold.

    Families run side by side: trees are grown in blocks, linear and neural models share scans."""
    families = {
        "linear": ([i for i, (a, _) in enumerate(models) if a == "logistic_regression"], lambda m: gradient_fits.fit_linear(laid, [p for _, p in m])),
        "neural": ([i for i, (a, _) in enumerate(models) if a == "neural_network"], lambda m: gradient_fits.fit_neural(laid, [p for _, p in m], seed)),
        "svm": ([i for i, (a, _) in enumerate(models) if a == "polynomial_svm"], lambda m: gradient_fits.fit_polynomial_svm(laid, [p for _, p in m])),
        "bayes": ([i for i, (a, _) in enumerate(models) if a == "naive_bayes"], lambda m: fit_kernel_bayes(laid, [p for _, p in m])),
        "trees": ([i for i, (a, _) in enumerate(models) if a in TREES], lambda m: tree_fits.fit_trees(laid, m, seed)),
    }
    known = sum((places for places, _ in families.values()), [])
    if len(known) < len(models):
        raise ValueError(f"unknown algorithm among {sorted({a for a, _ in models})}")
    out: list = [None] * len(models)
    with ThreadPoolExecutor(len(families)) as pool:
        jobs = [(places, pool.submit(fit, [models[i] for i in places])) for places, fit in families.values() if places]
        for places, job in jobs:
            for i, fits in zip(places, job.result()):
                out[i] = fits
    return out


def score_arrays(rows: DataFrame, x: Column, models: dict[str, Model], keep: Sequence[str] = ("txn_id", "class", "amount")) -> DataFrame:
    """Long scores (``keep``, model_id, p1) of rows whose predictors are the array ``x``; every row is
    read once for all models."""
    names = list(models)

    @F.pandas_udf("array<double>")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            x = as_matrix(batch)
            yield pd.Series(list(np.column_stack([predict(models[n], x) for n in names])))

    scored = rows.select(*keep, F.posexplode(scores(x)).alias("i", "p1"))
    return scored.select(*keep, F.element_at(F.array(*[F.lit(n) for n in names]), F.col("i") + 1).alias("model_id"), "p1")


def score_rows(rows: DataFrame, columns: list[str], models: dict[str, Model], keep: Sequence[str] = ("txn_id", "class", "amount")) -> DataFrame:
    """``score_arrays`` of predictors in columns of their own."""
    return score_arrays(rows, F.array(*[F.col(c).cast("double") for c in columns]), models, keep)
