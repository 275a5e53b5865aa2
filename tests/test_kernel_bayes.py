"""Kernel naive Bayes against the sums over all pairs of values."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from rarewatch.plans.fold_rows import fold_rows, single_fit_rows
from rarewatch.plans.kernel_bayes import fit_kernel_bayes
from rarewatch.plans.predictors import predict


def by_all_pairs(x, y, new, smoothness, columns):
    odds = np.full(len(new), np.log(y.sum() / (1 - y).sum()))
    for c, sign in ((0, -1), (1, 1)):
        for j in columns:
            v = x[y == c, j]
            quarters = np.quantile(v, [0.25, 0.75])
            h = 0.9 * (min(v.std(ddof=1), (quarters[1] - quarters[0]) / 1.34) or v.std(ddof=1)) * len(v) ** -0.2 * smoothness
            terms = -0.5 * ((new[:, j, None] - v) / h) ** 2
            odds += sign * (np.logaddexp.reduce(terms, axis=1) - np.log(len(v) * h))
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500)))


def test_densities_equal_sums_over_all_pairs(spark):
    draw = np.random.default_rng(5)
    y = (draw.random(600) < 0.2).astype(int)
    # Normal, heavy-tailed with far outliers, few distinct values, constant within class 1.
    x = np.column_stack([draw.normal(y, 1), draw.standard_cauchy(600) * (1 + y), draw.integers(0, 4, 600), np.where(y == 1, 2.0, draw.random(600))])
    rows = spark.createDataFrame([(i, int(c), [float(v) for v in r]) for i, (c, r) in enumerate(zip(y, x))], "txn_id long, class int, v array<double>")
    allowed = {0.5: 2e-4, 1.0: 1e-5, 1.5: 1e-5}  # by smoothness
    fits = fit_kernel_bayes(single_fit_rows(rows, F.col("v"), F.col("class")), [{"smoothness": s} for s in allowed])
    new = np.concatenate([x, x * 1.01 + 0.003, draw.normal(0, 5, (200, 4))])
    for (smoothness, error), (model,) in zip(allowed.items(), fits):
        assert list(model["columns"]) == [0, 1, 2]
        assert predict(model, new) == pytest.approx(by_all_pairs(x, y, new, smoothness, [0, 1, 2]), abs=error)
    missing = np.where([True, False, False, False], np.nan, new[:5])
    assert np.isfinite(predict(model, missing)).all()
