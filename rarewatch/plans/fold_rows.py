"""Training rows laid out so that one scan serves the fits of all folds.

Each row says which folds' models train on it (``fits``, a bit per fold; bit 0 stands for the models
of all rows) and which fold's models score it (``held``, null for synthetic rows, which are never
scored). Ten folds then cost one scan, not ten. What a recipe learns is kept per fold, from the rows
that the fold's models train on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarewatch.config import materialize, num_slices
from rarewatch.operators import features, rebalancing
from rarewatch.plans.predictors import Model, predict
from rarewatch.sources.schemas import PREDICTORS


@dataclass
class Scales:
    """Per fold and predictor: mean, standard deviation, and whether the predictor is kept."""

    mean: np.ndarray
    sd: np.ndarray
    kept: np.ndarray

    def scaled(self, x: np.ndarray, fold: int) -> np.ndarray:
        """Predictors in the fold's standard units, and a last column of ones; dropped ones are 0."""
        z = np.ones((len(x), x.shape[1] + 1))
        np.subtract(x, self.mean[fold], out=z[:, :-1])
        z[:, :-1] /= self.sd[fold]
        z[:, np.flatnonzero(~self.kept[fold])] = 0.0
        return z

    def in_own_units(self, weights: np.ndarray, fold: int) -> np.ndarray:
        """Weights (predictors + 1, …) of scaled rows as weights of unscaled ones."""
        shape = (-1,) + (1,) * (weights.ndim - 1)
        raw = np.where(self.kept[fold].reshape(shape), weights[:-1] / self.sd[fold].reshape(shape), 0.0)
        return np.concatenate([raw, [weights[-1] - np.tensordot(self.mean[fold], raw, 1)]])


@dataclass
class FoldRows:
    """``rows`` (txn_id, class, held, fits, x), how many there are, and what the recipe learned.
    ``shared`` keeps what several fits have in common; ``lock`` guards what families fitted at once share."""

    rows: DataFrame
    n_rows: int
    columns: list[str]
    scales: Scales
    shared: dict = field(default_factory=dict)
    lock: Lock = field(default_factory=Lock)

    @property
    def n_fits(self) -> int:
        return len(self.scales.mean)


def _merged_moments(parts: list[tuple[int, np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Mean and sample sd of all rows of some parts, each given by its count, means and population variances."""
    n = sum(p[0] for p in parts)
    mean = sum(p[0] * p[1] for p in parts) / n
    square = sum(p[0] * (p[2] + (p[1] - mean) ** 2) for p in parts)
    return mean, np.sqrt(square / max(n - 1, 1))


def _kept(train: DataFrame, columns: Sequence[str], n_folds: int) -> np.ndarray:
    """Which predictors the near-zero-variance filter keeps for the models of all rows and of each fold.

    A fold lacks at most a share of the values. A predictor whose distinct values exceed ten percent
    of all rows by more than that share can't be dropped in any fold, so only others are looked at."""
    varied = features.varied_predictors(train, columns, 12 + 110 / max(n_folds, 1))
    doubtful = [c for c in columns if c not in varied]
    kept = np.ones((n_folds + 1, len(columns)), bool)
    for c in features.dropped_predictors(train, doubtful):
        kept[0, columns.index(c)] = False
    for fold in range(1, n_folds + 1) if doubtful else ():
        for c in features.dropped_predictors(train.filter(F.col("fold") != fold), doubtful):
            kept[fold, columns.index(c)] = False
    return kept


def fold_rows(train: DataFrame, columns: Sequence[str] = PREDICTORS, oversampled: bool = False, smote: bool = False) -> FoldRows:
    """Lay out training rows with ``fold`` from 1 to n. ``oversampled`` adds borderline SMOTE rows to, and
    removes Tomek links from, the rows that each fold's models train on; ``smote`` only adds plain SMOTE rows."""
    columns = list(columns)
    averages, spreads = [F.avg(c) for c in columns], [F.var_pop(c) for c in columns]
    moments = train.groupBy("fold").agg(F.count("*").alias("n"), F.array(*averages).alias("m"), F.array(*spreads).alias("v"))
    parts = {r["fold"]: (r["n"], np.array(r["m"]), np.array(r["v"])) for r in moments.collect()}
    n_folds = max(parts)
    scales = [_merged_moments([p for f, p in parts.items() if f != fold]) for fold in range(n_folds + 1)]
    mean, sd = (np.array(s) for s in zip(*scales))
    kept = _kept(train, columns, n_folds) & (sd > 0)
    every = (1 << (n_folds + 1)) - 1
    rows = train.select(
        "txn_id",
        "class",
        F.col("fold").cast("int").alias("held"),
        (F.lit(every) - F.expr("shiftleft(1, fold)")).cast("long").alias("fits"),
        F.array(*[F.col(c).cast("double") for c in columns]).alias("x"),
    )
    laid = FoldRows(rows, sum(p[0] for p in parts.values()), columns, Scales(mean, np.where(sd > 0, sd, 1.0), kept))
    if oversampled:
        laid.rows = _resampled(laid)
    elif smote:
        laid.rows = _with_smote(laid)
    # In a fixed order and place, so that sums over rows come out alike whenever they are repeated.
    placed = laid.rows.repartition(num_slices(train.sparkSession), "txn_id").sortWithinPartitions("txn_id")
    laid.rows = materialize(placed, "fold-rows")
    return laid


def single_fit_rows(rows: DataFrame, x: Column, label: Column) -> FoldRows:
    """The same layout for one fit on all rows, of predictors that need no scaling."""
    laid = rows.select("txn_id", label.cast("int").alias("class"), F.lit(0).alias("held"), F.lit(1).cast("long").alias("fits"), x.alias("x"))
    laid = materialize(laid, "single-fit-rows")
    size = laid.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("d")).first()
    columns = [str(i) for i in range(size["d"] or 0)]
    one = np.ones((1, len(columns)))
    return FoldRows(laid, size["n"], columns, Scales(0 * one, one, one > 0))


def _with_smote(laid: FoldRows) -> DataFrame:
    rows = materialize(laid.rows, "fold-rows-plain")
    wide = rows.select("txn_id", "class", "fits", *[F.col("x")[i].alias(c) for i, c in enumerate(laid.columns)])

    def synthetic(fit: int) -> DataFrame:
        made = rebalancing.smote(wide.filter(F.getbit("fits", F.lit(fit)) == 1), laid.columns)
        fits, x = F.lit(1 << fit).cast("long").alias("fits"), F.array(*laid.columns).alias("x")
        return materialize(made.select(F.col("synthetic_id").alias("txn_id"), "class", F.lit(None).cast("int").alias("held"), fits, x), f"fold{fit}-smote")

    with ThreadPoolExecutor(4) as pool:
        return reduce(DataFrame.unionByName, pool.map(synthetic, range(laid.n_fits)), rows)


def _resampled(laid: FoldRows) -> DataFrame:
    rows = materialize(laid.rows, "fold-rows-plain")

    def resample(fold: int) -> tuple[DataFrame, DataFrame]:
        kept = [c for c, k in zip(laid.columns, laid.scales.kept[fold]) if k]
        place = {c: i for i, c in enumerate(laid.columns)}
        mean, sd = laid.scales.mean[fold], laid.scales.sd[fold]
        scaled = rows.filter(F.getbit("fits", F.lit(fold)) == 1).select(
            "txn_id", "class", *[((F.col("x")[place[c]] - float(mean[place[c]])) / float(sd[place[c]])).alias(c) for c in kept]
        )
        scaled = materialize(scaled, f"fold{fold}-scaled")
        made = rebalancing.borderline_smote(scaled, kept, 5, 0.5, 135).select(F.col("synthetic_id").alias("txn_id"), "class", *kept)
        pool = materialize(scaled.unionByName(made), f"fold{fold}-pool")
        removed = rebalancing.tomek_removals(pool, kept).select("txn_id", F.lit(1 << fold).cast("long").alias("bit"))
        x = [(F.col(c) * float(sd[i]) + float(mean[i])) if c in kept else F.lit(float(mean[i])) for i, c in enumerate(laid.columns)]
        # Tomek links lose their class-0 member, so synthetic rows all stay.
        synthetic = pool.filter("txn_id < 0").select(
            "txn_id", "class", F.lit(None).cast("int").alias("held"), F.lit(1 << fold).cast("long").alias("fits"), F.array(*x).alias("x")
        )
        return synthetic, materialize(removed, f"fold{fold}-removed")

    with ThreadPoolExecutor(4) as pool:
        parts = list(pool.map(resample, range(laid.n_fits)))
    removed = parts[0][1]
    for _, more in parts[1:]:
        removed = removed.unionByName(more)
    removed = removed.groupBy("txn_id").agg(F.sum("bit").alias("bits"))
    out = rows.join(removed, "txn_id", "left").withColumn("fits", F.col("fits") - F.coalesce("bits", F.lit(0))).drop("bits")
    for synthetic, _ in parts:
        out = out.unionByName(synthetic)
    return out


def arrays_of(batch: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    """The columns of a batch of fold rows; ``x`` has a row for each and a column for each predictor."""
    if isinstance(batch, pa.Table):
        batch = batch.combine_chunks().to_batches()[0]
    out = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in batch.schema.names if c != "x"}
    return out | {"x": batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1)}


_PACKED = {"class": np.int32, "fits": np.int64, "x": np.float64}


def _packed(laid: FoldRows) -> DataFrame:
    """The rows as bytes, thousands to a record. Fits scan them many times, and taking rows apart into single
    values and back would cost far more than the sums."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = arrays_of(batch)
                columns = [pa.array([rows[c].astype(kind).tobytes()], pa.binary()) for c, kind in _PACKED.items()]
                yield pa.RecordBatch.from_arrays(columns, list(_PACKED))

    with laid.lock:
        if "packed" not in laid.shared:
            packed = laid.rows.select(*_PACKED).mapInArrow(pack, ", ".join(f"{c} binary" for c in _PACKED))
            laid.shared["packed"] = materialize(packed, "packed-rows")
    return laid.shared["packed"]


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, np.ndarray]]:
    for batch in batches:
        for record in range(batch.num_rows):
            rows = {c: np.frombuffer(batch.column(c)[record].as_buffer(), kind) for c, kind in _PACKED.items()}
            yield rows | {"x": rows["x"].reshape(len(rows["class"]), -1)}


def summed(laid: FoldRows, n: int, of_batch: Callable[[dict[str, np.ndarray]], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``of_batch``, which gives n arrays of one length for the ``class``, ``fits``
    and ``x`` of a batch of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for rows in _unpacked(batches):
            total = total + of_batch(rows)
        if np.ndim(total):
            # Rounded to a fixed grid: such numbers add up to the same sum in any order.
            grid = np.rint(total * 2**24) / 2**24
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(n)), pa.array(list(grid), pa.list_(pa.float64()))], ["i", "sums"])

    parts = _packed(laid).mapInArrow(run, "i long, sums array<double>")
    found = parts.groupBy("i").agg(Summarizer.sum(array_to_vector("sums")).alias("sums")).select("i", vector_to_array("sums").alias("sums"))
    return np.array([r["sums"] for r in sorted(found.collect())])


def held_out_scores(laid: FoldRows, models: list[list[Model]]) -> DataFrame:
    """(txn_id, class, amount, fold, scores): the scores of every real row by each model's fit without the
    row's fold. ``models`` has a list of fits, one per fold from 0, for each model. The amount is null
    unless it is a predictor."""
    amount = laid.columns.index("amount") if "amount" in laid.columns else None

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = arrays_of(batch)
            scores = np.empty((batch.num_rows, len(models)))
            for fold in np.unique(rows["held"]):
                held = rows["held"] == fold
                for i, fits in enumerate(models):
                    scores[held, i] = predict(fits[fold], rows["x"][held])
            amounts = pa.nulls(batch.num_rows, pa.float64()) if amount is None else pa.array(rows["x"][:, amount])
            columns = [batch.column("txn_id"), batch.column("class"), amounts, batch.column("held"), pa.array(list(scores), pa.list_(pa.float64()))]
            yield pa.RecordBatch.from_arrays(columns, ["txn_id", "class", "amount", "fold", "scores"])

    real = laid.rows.filter("held IS NOT NULL")
    return real.mapInArrow(run, "txn_id long, class int, amount double, fold int, scores array<double>")
