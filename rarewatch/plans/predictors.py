"""Fitted models as plain arrays, and the ``pyspark.ml`` stage that scores rows with them.

A model is a dict of arrays that takes predictors in their own units; scaling learned while fitting is
part of its weights. A stack holds its members, so it is stored, loaded and applied as one model, and
reads each row once however many members it has.

  linear   weights, bias
  neural   hidden (predictors + 1, units), out (units + 1)
  svm      weights of a polynomial kernel's features, and the line from margins to log odds
  votes    trees, each voting 0 or 1        sums   trees whose leaves add up to log odds, from a bias
  forest   trees, each voting 0 or 1, with one number a node and a table of cuts
  kernel_bayes  log odds of the classes, and for each predictor and class its log density and slope by cell
  stack    weights, bias over the members' scores; members under "0/", "1/", …
"""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.util import DefaultParamsReader, DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

Model = dict[str, np.ndarray | str]
# Arrays are stored as bytes; ``values`` holds those of models stored before that.
MODEL_SCHEMA = "model_id string, name string, text string, shape array<int>, values array<double>, type string, bytes binary"

# Parts of a packed node: 12 bits for the predictor, and 20 for the cut, which are all set for a leaf.
_COLUMN, _LEAF = (1 << 12) - 1, (1 << 20) - 1
# A forest's leaf is stored as this number plus its vote.
_VOTE = 1 << 31


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -500, 500)))


def kernel_features(x: np.ndarray, degree: int, scale: float) -> np.ndarray:
    """Features whose products are the polynomial kernel (scale x·y + 1) ** degree.

    They are the monomials of that degree in x and 1, each times the root of how often it comes up."""
    parts = np.column_stack([np.sqrt(scale) * x, np.ones(len(x))])
    factors = list(combinations_with_replacement(range(parts.shape[1]), degree))
    often = [math.factorial(degree) / math.prod(math.factorial(n) for n in Counter(f).values()) for f in factors]
    out = np.sqrt(often) * parts[:, [f[0] for f in factors]]
    for i in range(1, degree):
        out *= parts[:, [f[i] for f in factors]]
    return out


def _pair_roots(d: int) -> np.ndarray:
    """The degree-2 factors of ``kernel_features``, in its order: 1 for squares, and the root of 2."""
    a, b = np.triu_indices(d)
    return np.where(a == b, 1.0, np.sqrt(2.0))


def kernel_margins(x: np.ndarray, weights: np.ndarray, degree: int, scale: float) -> np.ndarray:
    """``kernel_features`` times ``weights``. Degree 2 is a quadratic form, so its features needn't be made."""
    if degree != 2:
        return kernel_features(x, degree, scale) @ weights
    z = np.column_stack([np.sqrt(scale) * x, np.ones(len(x))])
    form = np.zeros((z.shape[1], z.shape[1]))
    form[np.triu_indices(len(form))] = _pair_roots(len(form)) * weights
    return np.einsum("ij,ij->i", z @ form, z)


def kernel_sums(x: np.ndarray, shares: np.ndarray, degree: int, scale: float) -> np.ndarray:
    """The sum over rows of ``kernel_features``, each row times its share."""
    if degree != 2:
        return shares @ kernel_features(x, degree, scale)
    z = np.column_stack([np.sqrt(scale) * x, np.ones(len(x))])
    return _pair_roots(z.shape[1]) * ((z.T * shares) @ z)[np.triu_indices(z.shape[1])]


def forest_nodes(feature: np.ndarray, place: np.ndarray, left: np.ndarray, vote: np.ndarray) -> np.ndarray:
    """A tree of a forest, level by level, as one number a node: a split's predictor and which of its cuts, or a leaf's vote."""
    return np.where(left == np.arange(len(left)), _VOTE + vote, feature << 8 | np.where(np.isinf(place), 0, place).astype(np.int64)).astype(np.uint32)


def _as_votes(forest: Model) -> Model:
    """A forest as trees with children. These follow from the order of nodes: each split adds two to those that
    its tree still has to come, and the tree ends when none is left."""
    nodes = forest["nodes"].astype(np.int64)
    leaf = nodes >= _VOTE
    ended = np.maximum.accumulate(np.concatenate([[0], np.cumsum(np.where(leaf, 1, -1))]))[:-1]
    left = np.where(leaf, np.arange(len(nodes)), ended + 1 + 2 * (np.cumsum(~leaf) - 1))
    feature = np.where(leaf, 0, nodes >> 8)
    cut = np.where(leaf, np.inf, forest["cuts"][np.where(leaf, 0, nodes & 255), feature])
    return {"kind": "votes", "roots": forest["roots"], "feature": feature, "cut": cut, "left": left, "value": np.where(leaf, nodes - _VOTE, 0).astype(float)}


def _packed_nodes(model: Model, n_columns: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """Each node as one number (left child, predictor, which of the predictor's cuts), and every predictor's cuts."""
    feature, cut, left = model["feature"].astype(np.int64), model["cut"], model["left"].astype(np.int64)
    splits = left != np.arange(len(left))  # a leaf is its own left child
    cuts, place = [], np.full(len(left), _LEAF)
    for column in range(n_columns):
        on = np.flatnonzero(splits & (feature == column))
        found, place[on] = np.unique(cut[on], return_inverse=True)
        cuts.append(found)
    return left << 32 | feature << 20 | place, cuts


def _leaves(model: Model, x: np.ndarray) -> Iterator[np.ndarray]:
    """The value of every tree's leaf for some rows at a time."""
    roots = model["roots"].astype(np.int64)
    nodes, cuts = _packed_nodes(model, x.shape[1])
    # How many of its predictor's cuts a value exceeds; a missing one exceeds none.
    above = np.column_stack([np.where(np.isnan(v), 0, np.searchsorted(c, v)) for c, v in zip(cuts, x.T)])
    step = max(1, 30_000 // len(roots))
    for start in range(0, len(x), step):
        part = above[start : start + step]
        # Tree by tree, so that the nodes in use are near one another.
        leaf, first = np.repeat(roots, len(part)), np.tile(np.arange(len(part)) * x.shape[1], len(roots))
        values, going, node = part.ravel(), np.arange(len(leaf)), nodes[leaf]
        while len(going):
            for _ in range(3):  # rows that have reached a leaf stay there
                at = (node >> 32) + (values[first + (node >> 20 & _COLUMN)] > (node & _LEAF))
                node = nodes[at]
            leaf[going] = at
            on = np.flatnonzero(node & _LEAF != _LEAF)
            node, first, going = node[on], first[on], going[on]
        yield np.ascontiguousarray(model["value"][leaf].reshape(len(roots), -1).T)


def _log_density(table: np.ndarray, u: np.ndarray, step: float) -> np.ndarray:
    """Log density at ``u``, in cells: a cubic between neighbouring cells of the table, elsewhere the tails
    of the nearest cells on both sides. ``step`` is a cell's width in bandwidths."""
    at, log, slope = table
    after = np.searchsorted(at, u, side="right")
    low, high = np.maximum(after - 1, 0), np.minimum(after, len(at) - 1)

    def tail(end: np.ndarray) -> np.ndarray:
        t = (u - at[end]) * step
        return log[end] + slope[end] * t - 0.5 * t * t

    w = u - at[low]
    cubic = (1 + 2 * w) * (1 - w) ** 2 * log[low] + w**2 * (3 - 2 * w) * log[high]
    cubic += step * (w * (1 - w) ** 2 * slope[low] - w**2 * (1 - w) * slope[high])
    tails = np.where(low == high, tail(low), np.logaddexp(tail(low), tail(high)))
    return np.where(at[high] - at[low] == 1, cubic, tails)


def _kernel_log_odds(model: Model, x: np.ndarray) -> np.ndarray:
    """Log odds of class 1. A missing value tells nothing."""
    odds, ends = np.full(len(x), float(model["prior"])), model["ends"].astype(np.int64)
    for k, column in enumerate(model["columns"].astype(np.int64)):
        found = []
        for c in (0, 1):
            table = model["table"][:, ends[2 * k + c] : ends[2 * k + c + 1]]
            found.append(_log_density(table, x[:, column] / model["cell_width"][k, c], model["step"][k, c]))
        odds += np.where(np.isnan(x[:, column]), 0.0, found[1] - found[0])
    return odds


def members(model: Model) -> list[Model]:
    """The models that a stack combines."""
    found: dict[int, Model] = {}
    for name, value in model.items():
        if "/" in name:
            number, rest = name.split("/", 1)
            found.setdefault(int(number), {})[rest] = value
    return [found[i] for i in sorted(found)]


def stack(models: list[Model], weights: np.ndarray, bias: float) -> Model:
    out: Model = {"kind": "stack", "weights": weights, "bias": np.array(bias)}
    for i, model in enumerate(models):
        out |= {f"{i}/{name}": value for name, value in model.items()}
    return out


def predict(model: Model, x: np.ndarray) -> np.ndarray:
    """The probability of class 1 of each row of ``x``."""
    kind = model["kind"]
    if len(x) == 0:
        return np.empty(0)
    if kind == "linear":
        return sigmoid(x @ model["weights"] + model["bias"])
    if kind == "neural":
        units = sigmoid(x @ model["hidden"][:-1] + model["hidden"][-1])
        return sigmoid(units @ model["out"][:-1] + model["out"][-1])
    if kind == "svm":
        margin = kernel_margins((x - model["mean"]) / model["sd"], model["weights"], int(model["degree"]), float(model["scale"]))
        return sigmoid(model["line"][0] * margin + model["line"][1])
    if kind == "forest":
        return predict(_as_votes(model), x)
    if kind == "votes":
        return np.concatenate([v.mean(axis=1) for v in _leaves(model, x)])
    if kind == "sums":
        return sigmoid(model["bias"] + np.concatenate([v.sum(axis=1) for v in _leaves(model, x)]))
    if kind == "kernel_bayes":
        return sigmoid(_kernel_log_odds(model, x))
    if kind == "stack":
        scores = np.column_stack([predict(m, x) for m in members(model)])
        return sigmoid(scores @ model["weights"] + model["bias"])
    raise ValueError(f"unknown kind of model {kind!r}")


def as_matrix(rows: pd.Series) -> np.ndarray:
    """A column of arrays of equal length as a matrix."""
    return np.array(rows.tolist(), float)


def write_models(spark: SparkSession, path: str, models: dict[str, Model]) -> None:
    """Add models to the table at ``path``, from which each can be read on its own."""
    rows = [
        (key, name, value, None, None, None, None)
        if isinstance(value, str)
        else (key, name, None, list(np.shape(value)), None, np.asarray(value).dtype.str, np.asarray(value).tobytes())
        for key, model in models.items()
        for name, value in model.items()
    ]
    spark.createDataFrame(rows, MODEL_SCHEMA).write.mode("append").parquet(path)


def read_model(spark: SparkSession, path: str, model_id: str) -> Model:
    """The model stored under exactly this id."""
    rows = spark.read.schema(MODEL_SCHEMA).parquet(path).filter(F.col("model_id") == model_id).collect()
    if not rows:
        raise KeyError(f"no model named {model_id!r} under {path}")

    def array(r: Row) -> np.ndarray:
        flat = np.array(r["values"]) if r["bytes"] is None else np.frombuffer(r["bytes"], r["type"])
        return flat.reshape(r["shape"])

    return {r["name"]: r["text"] if r["shape"] is None else array(r) for r in rows}


class ScoringModel(Transformer, MLReadable, MLWritable):
    """Adds ``probability`` (of class 0 and class 1) to rows, as other classifiers do. Predictors come
    from ``columns``, or from the vector ``features`` if there are none."""

    def __init__(self, model: Model | None = None, columns: list[str] | None = None):
        super().__init__()
        self.model, self.columns = model, list(columns or [])

    def _transform(self, dataset: DataFrame) -> DataFrame:
        model = self.model

        @F.pandas_udf("double")
        def p1(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for rows in batches:
                yield pd.Series(predict(model, as_matrix(rows)))

        score = p1(F.array(*[F.col(c).cast("double") for c in self.columns]) if self.columns else vector_to_array("features"))
        scored = dataset.withColumn("_rw_p1", score)
        return scored.withColumn("probability", array_to_vector(F.array(1 - F.col("_rw_p1"), "_rw_p1"))).drop("_rw_p1")

    def getInputCols(self) -> list[str]:
        return self.columns

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, stage: ScoringModel):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        columns = {"columns": json.dumps(self.stage.columns)}
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession, extraMetadata=columns)
        write_models(self.sparkSession, f"{path}/model", {"model": self.stage.model})


class _Reader(MLReader):
    def load(self, path: str) -> ScoringModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        stage = ScoringModel(read_model(self.sparkSession, f"{path}/model", "model"), json.loads(metadata["columns"]))
        stage._resetUid(metadata["uid"])
        return stage
