"""Genetic search of random-forest settings for precision at 90% recall.

Fitness of a real-valued triple (x1, x2, x3) is the holdout precision at the
exact-curve point nearest 90% recall of a forest with mtry = round(x1),
trees = round(x2), min_n = round(x3) (half away from zero). Triples that
round alike share one fitness, and a generation's forests are grown together. Each generation keeps the best
individuals, breeds the rest by tournament selection, blend crossover and
Gaussian mutation within bounds, and is logged as it finishes; a rerun
resumes after the last logged generation.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarewatch.config import materialize
from rarewatch.operators import metrics
from rarewatch.plans.fold_rows import single_fit_rows
from rarewatch.plans.side_by_side import score_rows
from rarewatch.plans.tree_fits import fit_trees
from rarewatch.sources.schemas import PREDICTORS

BOUNDS = {"mtry": (1.0, 29.0), "trees": (10.0, 2000.0), "min_n": (5.0, 10000.0)}
SUGGESTION = (5.0, 500.0, 10.0)
LOG_SCHEMA = "generation int, individual int, x1 double, x2 double, x3 double, fitness double, best_so_far double"


def round_half_away(x: float) -> int:
    return int(math.floor(abs(x) + 0.5)) * (1 if x >= 0 else -1)


class Holdout:
    """Fitness of forest settings: precision near the target recall on held-out rows.

    Each setting is fitted once, and all new settings of a call together: their trees are grown side by
    side, and one scan of the held-out rows scores them."""

    def __init__(self, train: DataFrame, test: DataFrame, seed: int = 10, target: float = 0.9):
        x = F.array(*[F.col(c).cast("double") for c in PREDICTORS])
        self.laid, self.test = single_fit_rows(train, x, F.col("class")), test
        self.seed, self.target, self.known = seed, target, {}

    def fitness(self, triples: list[tuple[float, float, float]]) -> list[tuple]:
        """(mtry, trees, min_n, threshold, fitness) for each triple, which is rounded first."""
        used = [tuple(round_half_away(x) for x in triple) for triple in triples]
        new = sorted(set(used) - set(self.known))
        if new:
            fits = fit_trees(self.laid, [("random_forest", dict(zip(BOUNDS, s))) for s in new], self.seed, skip_decided=True)
            models = {str(i): f[0] for i, f in enumerate(fits)}
            scored = materialize(score_rows(self.test, list(PREDICTORS), models, ("class",)), "holdout-scores")
            found = {r["model_id"]: (r["threshold"], r["precision"]) for r in metrics.precision_at_recall(scored, self.target, ["model_id"]).collect()}
            self.known |= {s: found.get(str(i), (None, None)) for i, s in enumerate(new)}
        return [(*s, *self.known[s]) for s in used]


def genetic_search(
    spark: SparkSession,
    train: DataFrame,
    test: DataFrame,
    population: int = 50,
    generations: int = 20,
    run: int = 5,
    seed: int = 10,
    log_path: str | None = None,
) -> DataFrame:
    """Maximise holdout fitness; one row per (generation, individual)."""
    lows = np.array([b[0] for b in BOUNDS.values()])
    highs = np.array([b[1] for b in BOUNDS.values()])
    rng = np.random.default_rng(seed)
    pop = rng.uniform(lows, highs, size=(population, 3))
    pop[0] = SUGGESTION
    holdout = Holdout(train, test, seed)
    rows, best, stale = [], None, 0
    done = _logged_generations(spark, log_path)
    for gen in range(1, generations + 1):
        if gen in done:
            pop = np.array([[r["x1"], r["x2"], r["x3"]] for r in done[gen]])
            fits = np.array([r["fitness"] if r["fitness"] is not None else -1.0 for r in done[gen]])
        else:
            fits = np.array([-1.0 if f[4] is None else f[4] for f in holdout.fitness([tuple(x) for x in pop])])
        gen_best = float(fits.max())
        if best is None or gen_best > best:
            best, stale = gen_best, 0
        else:
            stale += 1
        generation_rows = [
            (gen, i + 1, float(x[0]), float(x[1]), float(x[2]), None if f < 0 else float(f), best)
            for i, (x, f) in enumerate(zip(pop, fits))
        ]
        rows += generation_rows
        if log_path and gen not in done:
            spark.createDataFrame(generation_rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
        if stale >= run:
            break
        pop = _next_generation(pop, fits, lows, highs, rng)
    return spark.createDataFrame(rows, LOG_SCHEMA)


def _next_generation(pop, fits, lows, highs, rng):
    n = len(pop)
    order = np.argsort(-fits)
    elite = max(1, n // 20)
    children = [pop[i].copy() for i in order[:elite]]
    while len(children) < n:
        a, b = (pop[max(rng.choice(n, 2, replace=False), key=lambda j: fits[j])] for _ in range(2))
        w = rng.uniform(-0.25, 1.25, size=3)
        child = a + w * (b - a)
        mutate = rng.random(3) < 0.1
        child = np.where(mutate, child + rng.normal(0, 0.1 * (highs - lows)), child)
        children.append(np.clip(child, lows, highs))
    return np.array(children)


def _logged_generations(spark: SparkSession, log_path: str | None) -> dict:
    if not log_path:
        return {}
    try:
        rows = spark.read.schema(LOG_SCHEMA).parquet(log_path).collect()
    except Exception:
        return {}
    out: dict[int, list] = {}
    for r in sorted(rows, key=lambda r: (r["generation"], r["individual"])):
        out.setdefault(r["generation"], []).append(r)
    return out
