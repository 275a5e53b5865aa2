"""Naive Bayes on Gaussian kernel densities of each predictor within each class.

Sums over all pairs of training and scored values would grow with the square of the rows. Instead, each
predictor's training values are added up in cells, a fraction of a bandwidth wide: their count and the
powers of their distances from the cell's centre. From these sums follow the density at every centre and
its slope, between which scored values are interpolated. Fits and scores then each take one scan, and a
model's size depends on how far the values spread, hardly on how many there are.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.operators.profiling import exact_quantiles
from rarewatch.plans.fold_rows import FoldRows
from rarewatch.plans.predictors import Model

_CELLS = 8  # per bandwidth
_POWERS = 12
_REACH = 20.0  # bandwidths from a value within which it counts
_TABLE_SCHEMA = "i int, class int, setting int, fit int, at array<double>, log array<double>, slope array<double>"


def _in_fit(fit: int) -> Column:
    return F.getbit("fits", F.lit(fit)) == 1


def _bandwidths(long: DataFrame, n_fits: int, n_columns: int) -> tuple[np.ndarray, np.ndarray]:
    """Silverman's bandwidth by fit, predictor and class, not a number where values don't vary, and the number of values.

    Quartiles are exact for the fit of all rows; those of the folds' fits, which only compare settings, are sketched."""
    aggregates = []
    for fit in range(n_fits):
        value = F.when(_in_fit(fit), F.col("value"))
        quartiles = F.percentile_approx(value, [0.25, 0.75], 10_000) if fit else F.lit(None).cast("array<double>")
        aggregates.append(F.struct(F.count(value).alias("n"), F.stddev_samp(value).alias("sd"), quartiles.alias("q")))
    exact = exact_quantiles(long.filter(_in_fit(0)), [0.25, 0.75], ("i", "class")).collect()
    quartile = {(r["i"], r["class"], r["_pi"]): r["q"] for r in exact}
    width, count = np.full((n_fits, n_columns, 2), np.nan), np.zeros((n_fits, n_columns, 2))
    for r in long.groupBy("i", "class").agg(F.array(*aggregates).alias("fits")).collect():
        i, c = r["i"], r["class"]
        for fit, (n, sd, q) in enumerate(r["fits"]):
            count[fit, i, c] = n
            if n >= 2 and sd:
                q = q or [quartile[i, c, 0], quartile[i, c, 1]]
                width[fit, i, c] = 0.9 * (min(sd, (q[1] - q[0]) / 1.34) or sd) * n**-0.2
    return width, count


def _table(cell: np.ndarray, sums: np.ndarray, step: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cells near values, the log of the kernel sum at their centres, and its slope per bandwidth.

    ``sums`` has a row of powers for each of the sorted cells; ``step`` is a cell's width in bandwidths."""
    reach = math.ceil(_REACH / step)
    u = np.arange(-reach, reach + 1) * step
    hermite = [np.ones_like(u), u]
    for p in range(1, _POWERS):
        hermite.append(u * hermite[p] - p * hermite[p - 1])
    bell = np.exp(-0.5 * u * u)
    scale = [step**p / math.factorial(p) for p in range(_POWERS)]
    out = []
    # Stretches of cells too far apart to touch each other.
    for part in np.split(np.arange(len(cell)), np.flatnonzero(np.diff(cell) > 2 * reach) + 1):
        first = cell[part[0]]
        dense = np.zeros((_POWERS, int(cell[part[-1]] - first) + 1))
        dense[:, (cell[part] - first).astype(int)] = sums[part].T
        total = sum(np.convolve(dense[p], bell * hermite[p] * scale[p]) for p in range(_POWERS))
        slope = -sum(np.convolve(dense[p], bell * hermite[p + 1] * scale[p]) for p in range(_POWERS))
        # Farther out than sixteen bandwidths, densities are continued from the last cell.
        near = np.flatnonzero(total > math.exp(-128))
        out.append((first - reach + near, np.log(total[near]), slope[near] / total[near]))
    at, log, slope = (np.concatenate(x) for x in zip(*out))
    return at, log, slope


def _summed(laid: FoldRows) -> tuple[DataFrame, np.ndarray, np.ndarray, np.ndarray]:
    """Sums by cell, which serve every smoothness, with bandwidths, counts and the width of cells."""
    values = laid.rows.select("txn_id", F.col("class").cast("int").alias("class"), "fits", F.posexplode("x").alias("i", "value"))
    long = values.filter("value IS NOT NULL AND NOT isnan(value)")
    width, count = _bandwidths(long, laid.n_fits, len(laid.columns))
    cell_width = width[0] / _CELLS
    cell_width = np.where(np.isfinite(cell_width), cell_width, 1.0)
    widths = F.array(*[F.lit(float(w)) for w in cell_width.ravel()])
    place = F.col("value") / F.element_at(widths, F.col("i") * 2 + F.col("class") + 1)
    placed = long.withColumn("place", place).withColumn("cell", F.round("place")).withColumn("off", F.col("place") - F.col("cell"))
    powers = [F.sum(F.pow("off", F.lit(p))).alias(f"p{p}") for p in range(_POWERS)]
    return materialize(placed.groupBy("i", "class", "cell", "fits").agg(*powers), "kernel-cells"), width, count, cell_width


def fit_kernel_bayes(laid: FoldRows, settings: list[dict]) -> list[list[Model]]:
    """A model for each setting and fold. ``smoothness`` multiplies the bandwidths; ``laplace`` only concerns
    categories, of which there are none. Predictors that the recipe drops, or that don't vary within one of
    the classes, are left out of both classes."""
    if "kernel-cells" not in laid.shared:
        laid.shared["kernel-cells"] = _summed(laid)
    cells, width, count, cell_width = laid.shared["kernel-cells"]
    smooth = [float(s.get("smoothness", 1.0)) for s in settings]
    used = np.isfinite(width).all(axis=2) & laid.scales.kept
    names = [f"p{p}" for p in range(_POWERS)]

    def tabulate(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        i, c = int(key[0]), int(key[1])
        out = []
        for fit in np.flatnonzero(used[:, i]):
            mine = rows[(rows["fits"].to_numpy() >> fit) & 1 == 1].groupby("cell", sort=True)[names].sum()
            for s, factor in enumerate(smooth):
                h = width[fit, i, c] * factor
                at, log, slope = _table(mine.index.to_numpy(), mine.to_numpy(), cell_width[i, c] / h)
                out.append((i, c, s, int(fit), at, log - math.log(count[fit, i, c] * h * math.sqrt(2 * math.pi)), slope))
        return pd.DataFrame(out, columns=["i", "class", "setting", "fit", "at", "log", "slope"])

    tables: dict = {}
    for r in cells.groupBy("i", "class").applyInPandas(tabulate, _TABLE_SCHEMA).collect():
        tables[r["setting"], r["fit"], r["i"], r["class"]] = np.array([r["at"], r["log"], r["slope"]])
    rows_of_class = count.max(axis=1)
    return [[_model(tables, s, fit, used[fit], width[fit] * factor, cell_width, rows_of_class[fit]) for fit in range(laid.n_fits)] for s, factor in enumerate(smooth)]


def _model(tables: dict, setting: int, fit: int, used: np.ndarray, width: np.ndarray, cell_width: np.ndarray, rows: np.ndarray) -> Model:
    columns = np.flatnonzero(used)
    parts = [tables[setting, fit, i, c] for i in columns for c in (0, 1)]
    with np.errstate(divide="ignore"):
        prior = np.clip(np.log(rows[1]) - np.log(rows[0]), -1e3, 1e3)
    return {
        "kind": "kernel_bayes",
        "prior": np.array(prior),
        "columns": columns.astype(float),
        "cell_width": cell_width[columns],
        "step": cell_width[columns] / width[columns],
        "ends": np.cumsum([0] + [p.shape[1] for p in parts]).astype(float),
        "table": np.concatenate(parts, axis=1) if parts else np.empty((3, 0)),
    }
