"""Forests, boosted trees and decision trees fitted side by side, in seeded blocks.

Trees of a forest don't depend on one another, nor do the fits of different settings and folds. A
block is some trees of a forest, or one boosted model. Up to ``max_rows`` training rows, it is grown
on all rows of the fold; beyond it, on one of several draws of ``max_rows`` rows by hash, so a task's
memory is bounded while a forest sees the whole table.

Trees need only the bin of each value, a byte. A task gets the bins of one draw of a fold once, and
grows several blocks on them, so what is shuffled doesn't grow with the number of models.

A forest's n-th tree depends on the seed, the fold, and the settings other than the number of trees.
Forests that differ only in that number therefore share their first trees, and these are grown once.
The n-th trees of all forests draw the same rows, so a task grows them together (see ``counted_trees``).
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rarewatch.plans import counted_trees
from rarewatch.plans.counted_trees import BINS, Binned
from rarewatch.plans.fold_rows import FoldRows, arrays_of
from rarewatch.plans.predictors import Model, forest_nodes, sigmoid

MAX_ROWS = 200_000
TREES_A_BLOCK = 50
# Draws that a row is in on average, where blocks are enough for them.
DRAWS_A_ROW = 4
# About how many tasks the blocks of a call are dealt to.
TASKS = 64
_TREES = {"roots": np.int32, "feature": np.int32, "cut": np.float64, "left": np.int32, "value": np.float64}
# Forests have up to millions of nodes, so what is kept of one is a single number.
_FOREST = {"roots": np.int32, "nodes": np.uint32}


def _draws(laid: FoldRows, max_rows: int) -> int:
    """How many draws of ``max_rows`` rows there are; one draw, of all rows, if they are no more than that."""
    return math.ceil(DRAWS_A_ROW * laid.n_rows / max_rows) if laid.n_rows > max_rows else 1


def _drawn(laid: FoldRows, draw: int, max_rows: int) -> Column:
    if laid.n_rows <= max_rows:
        return F.lit(True)
    return F.pmod(F.xxhash64("txn_id", F.lit(draw)), F.lit(1 << 20)) < max_rows / laid.n_rows * (1 << 20)


def _edges(laid: FoldRows, max_rows: int) -> np.ndarray:
    """63 quantiles for each fold and predictor (fold, 63, predictor), of the rows of the first draw that the
    fold's models train on. They are kept for later fits on the same rows."""
    if ("edges", max_rows) in laid.shared:
        return laid.shared["edges", max_rows]
    kept, n_fits = laid.scales.kept, laid.n_fits

    def by_predictor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = arrays_of(batch)
                fits, x = rows["fits"].tobytes(), [column.tobytes() for column in rows["x"].T]
                yield pa.RecordBatch.from_arrays([pa.array(range(len(x)), pa.int32()), pa.array([fits] * len(x)), pa.array(x)], ["j", "fits", "x"])

    def quantiles(table: pa.Table) -> pa.Table:
        j = table.column("j")[0].as_py()
        fits, x = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("fits", np.int64), ("x", np.float64)))
        found = np.zeros((n_fits, BINS - 1))
        for fold in np.flatnonzero(kept[:, j]):
            used = x[(fits >> fold) & 1 == 1]
            if len(used):
                found[fold] = np.quantile(used, np.arange(1, BINS) / BINS, method="lower")
        return pa.table({"j": pa.array([j], pa.int32()), "edges": pa.array([found.ravel()], pa.list_(pa.float64()))})

    parts = laid.rows.filter(_drawn(laid, 0, max_rows)).select("fits", "x").mapInArrow(by_predictor, "j int, fits binary, x binary")
    parts = parts.repartition(2 * len(laid.columns), "j").groupBy("j")
    found = {r["j"]: r["edges"] for r in parts.applyInArrow(quantiles, "j int, edges array<double>").collect()}
    edges = np.array([found[j] for j in range(len(laid.columns))]).reshape(-1, n_fits, BINS - 1).transpose(1, 2, 0)
    laid.shared["edges", max_rows] = edges
    return edges


def _binned(x: np.ndarray, edges: np.ndarray, kept: np.ndarray) -> np.ndarray:
    """For each value, how many of its predictor's quantiles lie below it. A predictor that the fold's recipe
    drops is 0 throughout, so that no split can use it."""
    codes = np.zeros(x.shape, np.uint8)
    for j in np.flatnonzero(kept):
        codes[:, j] = np.searchsorted(edges[:, j], x[:, j])
    return codes


def grow(codes, edges, gradient, curvature, settings, rng):
    """One tree of a boosted model, level by level: (feature, cut, left child, value) per node, and each row's leaf.

    A split must leave ``min_n`` rows on both sides and raise the sum of G²/(H + 1) by more than ``min_gain``."""
    d = codes.shape[1]
    m = int(min(max(settings["mtry"], 1), d))
    rows, flat = np.arange(len(codes)), codes.ravel()
    at, leaf = np.zeros(len(rows), np.int64), np.zeros(len(codes), np.int64)
    levels, first, k = [], 0, 1
    for depth in itertools.count():
        leaf[rows] = first + at
        g, h, n = np.bincount(at, gradient[rows], k), np.bincount(at, curvature[rows], k), np.bincount(at, minlength=k)
        feature, cut, left = np.zeros(k, np.int64), np.full(k, np.inf), first + np.arange(k)
        levels.append((feature, cut, left, g / (h + 1)))
        able = np.flatnonzero(n >= 2 * settings["min_n"])
        if depth >= settings["tree_depth"] or not len(able):
            break
        number = np.full(k, -1)
        number[able] = np.arange(len(able))
        at = number[at]
        on = np.flatnonzero(at >= 0)
        rows, at = rows[on], at[on]
        tried = np.argsort(rng.random((len(able), d)), axis=1)[:, :m] if m < d else np.tile(np.arange(d), (len(able), 1))
        row, node, slopes, bends = rows * d, at * BINS, gradient[rows], curvature[rows]
        # Sums over the rows of each node (predictor tried, node, bin), of slopes, curvatures and rows.
        sums = np.empty((3, m, len(able) * BINS))
        for i in range(m):
            place = node + flat[row + tried[:, i][at]]
            for j, used in enumerate((slopes, bends, None)):
                sums[j, i] = np.bincount(place, used, len(able) * BINS)
        gl, hl, nl = sums.reshape(3, m, len(able), BINS).transpose(0, 2, 1, 3).cumsum(axis=3)
        g, h, n = (v[able][:, None, None] for v in (g, h, n))
        fits = (nl >= settings["min_n"]) & (n - nl >= settings["min_n"])
        gain = gl**2 / (hl + 1) + (g - gl) ** 2 / (h - hl + 1) - g**2 / (h + 1)
        gain = np.where(fits, gain, -1.0).reshape(len(able), -1)
        best = gain.argmax(axis=1)
        splits = np.flatnonzero(gain[np.arange(len(able)), best] > max(settings["min_gain"], 1e-9))
        if not len(splits):
            break
        chosen, place = tried[splits, best[splits] // BINS], best[splits] % BINS
        first += k
        feature[able[splits]], cut[able[splits]], left[able[splits]] = chosen, edges[place, chosen], first + 2 * np.arange(len(splits))
        number = np.full(len(able), -1)
        number[splits] = np.arange(len(splits))
        at = number[at]
        on = np.flatnonzero(at >= 0)
        rows, at = rows[on], at[on]
        at, k = 2 * at + (flat[rows * d + chosen[at]] > place[at]), 2 * len(splits)
    return [np.concatenate(parts) for parts in zip(*levels)], leaf


def _forests(binned: Binned, y, forests: list[tuple[dict, int, int]], seed, skip_decided: bool) -> list[list[np.ndarray]]:
    """The nodes of each forest's trees; a forest is given as (settings, first tree, number of trees)."""
    out = [[] for _ in forests]
    places = np.tile(np.arange(BINS - 1.0)[:, None], binned.codes.shape[1])
    for tree in sorted({first + i for _, first, n in forests for i in range(n)}):
        rng = np.random.default_rng([seed, tree])
        root = counted_trees.root(binned, np.bincount(rng.integers(0, len(y), len(y)), minlength=len(y)), y)
        drawn = rng.bit_generator.state
        for (settings, first, n), trees in zip(forests, out):
            if first <= tree < first + n:
                rng.bit_generator.state = drawn
                feature, cut, left, share, _, _ = counted_trees.grow(root, places, settings, rng, skip_decided)
                trees.append(forest_nodes(*counted_trees.voting(feature, cut, left, share)))
    return out


def _boosted(codes, edges, y, settings, seed):
    rng = np.random.default_rng(seed)
    share = (y.sum() + 0.5) / (len(y) + 1)
    start = np.log(share / (1 - share))
    odds = np.full(len(y), start)
    yield np.zeros(1, int), np.array([np.inf]), np.zeros(1, int), np.array([start])
    for _ in range(int(settings["trees"])):
        p = sigmoid(odds)
        (feature, cut, left, value), leaf = grow(codes, edges, y - p, p * (1 - p), settings, rng)
        value = settings["learn_rate"] * value
        odds += value[leaf]
        yield feature, cut, left, value


def _weakest_links_cut(tree, n, errors, complexity):
    """The tree without splits that save less than ``complexity`` errors for each leaf they add.

    ``n`` rows and ``errors`` (rows outside the majority class) are given per node. The subtree that
    saves least for its leaves goes first, as long as it saves too little."""
    feature, cut, left, value = tree
    while True:
        leaves, kept = np.ones(len(left)), errors.copy()
        for i in range(len(left) - 1, -1, -1):  # children come after their parents
            if left[i] != i:
                leaves[i] = leaves[left[i]] + leaves[left[i] + 1]
                kept[i] = kept[left[i]] + kept[left[i] + 1]
        saved = np.where(left != np.arange(len(left)), (errors - kept) / np.maximum(leaves - 1, 1), np.inf)
        weakest = saved.argmin()
        if saved[weakest] >= complexity:
            return feature, cut, left, value
        left[weakest], cut[weakest] = weakest, np.inf


def _decision_tree(binned: Binned, edges, y, settings, seed):
    root = counted_trees.root(binned, np.ones(len(y)), y)
    *tree, n, fraud = counted_trees.grow(root, edges, settings, np.random.default_rng(seed))
    errors = np.minimum(fraud, n - fraud)
    return _weakest_links_cut(tree, n, errors, settings["cost_complexity"] * errors[0])


def _settings(algorithm: str, params: dict) -> dict:
    s = {"mtry": 10_000, "tree_depth": 10_000, "min_gain": 0.0} | {k: float(v) for k, v in params.items()}
    s |= {k: round(s[k]) for k in ("mtry", "trees", "min_n", "tree_depth") if k in s}
    if algorithm == "boosted_trees":
        s["min_gain"] = 2 * s["loss_reduction"]
    return s


def _tasks(blocks: list[tuple], n_draws: int) -> list[tuple[int, int, list[int]]]:
    """(fold, draw, numbers of blocks) for each task.

    Blocks of the same fold and draw need the same rows, so a task that gets these once grows several blocks.
    Those of the same trees of different forests go together."""
    alike: dict[tuple[int, int, bool], list[int]] = {}
    for i, ((algorithm, *rest), _, fold, first, _) in enumerate(blocks):
        turn = first // TREES_A_BLOCK if algorithm == "random_forest" else rest[0]
        alike.setdefault((fold, turn % n_draws, algorithm == "random_forest"), []).append(i)
    tasks = []
    for (fold, draw, _), numbers in alike.items():
        n = min(math.ceil(len(numbers) * TASKS / len(blocks)), len(numbers))
        numbers = sorted(numbers, key=lambda i: blocks[i][3])
        tasks += [(fold, draw, numbers[len(numbers) * i // n : len(numbers) * (i + 1) // n]) for i in range(n)]
    return tasks


def fit_trees(
    laid: FoldRows, models: list[tuple[str, dict]], seed: int = 1, max_rows: int = MAX_ROWS, folds: list[int] | None = None, skip_decided: bool = False
) -> list[list[Model]]:
    """A fit for each model, given as (algorithm, settings), and each fold (all folds unless given).

    random_forest: ``mtry``, ``trees``, ``min_n``; a score is the share of trees that vote for class 1.
    boosted_trees: also ``tree_depth``, ``learn_rate``, ``loss_reduction``. decision_tree: ``tree_depth``,
    ``min_n``, ``cost_complexity``, the share of the root's errors that a split must save for each leaf.

    With ``skip_decided``, forests don't split nodes below which all leaves must vote alike. That is faster, above all
    where ``min_n`` is large, but a seed then gives another forest than without, as fewer predictors are drawn."""
    folds = list(range(laid.n_fits)) if folds is None else folds
    wanted = [(a, _settings(a, p)) for a, p in models]
    forests: dict[tuple, int] = {}
    for a, s in wanted:
        if a == "random_forest":
            alike = (s["mtry"], s["min_n"], s["tree_depth"])
            forests[alike] = max(forests.get(alike, 0), int(s["trees"]))
    blocks = [
        (("random_forest", *alike), dict(zip(("mtry", "min_n", "tree_depth", "min_gain"), (*alike, 0.0))), fold, first, min(TREES_A_BLOCK, n - first))
        for alike, n in forests.items()
        for fold in folds
        for first in range(0, n, TREES_A_BLOCK)
    ]
    blocks += [((a, i), s, fold, 0, 1) for i, (a, s) in enumerate(wanted) if a != "random_forest" for fold in folds]

    tasks = _tasks(blocks, _draws(laid, max_rows))
    draws = sorted({draw for _, draw, _ in tasks})
    edges, kept = _edges(laid, max_rows), laid.scales.kept
    stored = list(_TREES | _FOREST)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = arrays_of(batch.drop_columns(["drawn"]))
            drawn = batch.column("drawn").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
            parts = {}
            for fold in {fold for fold, _, _ in tasks}:
                trained = (rows["fits"] >> fold) & 1 == 1
                codes = _binned(rows["x"], edges[fold], kept[fold])
                for place, draw in enumerate(draws):
                    used = trained & drawn[:, place]
                    parts[fold, draw] = [v[used].tobytes() for v in (rows["txn_id"], rows["class"].astype(np.uint8), codes)]
            for task, (fold, draw, _) in enumerate(tasks):
                columns = [pa.array([task], pa.int32()), *[pa.array([v], pa.binary()) for v in parts[fold, draw]]]
                yield pa.RecordBatch.from_arrays(columns, ["task", "txn_id", "class", "codes"])

    def fit(table: pa.Table) -> pa.Table:
        fold, _, numbers = tasks[table.column("task")[0].as_py()]
        ids, y, codes = (np.frombuffer(b"".join(table.column(c).to_pylist()), t) for c, t in (("txn_id", np.int64), ("class", np.uint8), ("codes", np.uint8)))
        order = np.argsort(ids)
        y, codes = y[order].astype(float), codes.reshape(len(ids), -1)[order]
        forests = [i for i in numbers if blocks[i][0][0] == "random_forest"]
        binned = Binned(codes)
        grown = dict(zip(forests, _forests(binned, y, [(blocks[i][1], *blocks[i][3:]) for i in forests], [seed, fold], skip_decided)))
        for i in numbers:
            (algorithm, *_), settings = blocks[i][:2]
            if algorithm == "boosted_trees":
                grown[i] = list(_boosted(codes, edges[fold], y, settings, [seed, fold]))
            elif algorithm == "decision_tree":
                grown[i] = [_decision_tree(binned, edges[fold], y, settings, [seed, fold])]
        grown = [{"block": i} | {name: v.tobytes() for name, v in _joined(trees).items()} for i, trees in grown.items()]
        return pa.Table.from_pylist(grown, pa.schema([("block", pa.int32()), *[(name, pa.binary()) for name in stored]]))

    rows = laid.rows.select("txn_id", "class", "fits", "x", F.array(*[_drawn(laid, d, max_rows) for d in draws]).alias("drawn"))
    dealt = rows.filter(F.exists("drawn", lambda d: d)).mapInArrow(deal, "task int, txn_id binary, class binary, codes binary")
    dealt = dealt.repartition(3 * len(tasks), "task").groupBy("task")
    found = {r["block"]: r for r in dealt.applyInArrow(fit, ", ".join(["block int", *[f"{name} binary" for name in stored]])).collect()}
    trees: dict[tuple, list] = {}
    for i, (key, _, fold, _, _) in enumerate(blocks):
        trees.setdefault((*key, fold), []).append(found[i])
    out = []
    for i, (a, s) in enumerate(wanted):
        key = (a, s["mtry"], s["min_n"], s["tree_depth"]) if a == "random_forest" else (a, i)
        n = int(s["trees"]) if a == "random_forest" else None
        out.append({fold: _forest(trees[*key, fold], n, edges[fold]) if n else _model(a, trees[*key, fold]) for fold in folds})
    return [[fits.get(fold) for fold in range(laid.n_fits)] for fits in out]


def _joined(trees: list) -> dict[str, np.ndarray]:
    """Trees as one set of arrays, in which children are numbered throughout; those of forests as their nodes."""
    forest = isinstance(trees[0], np.ndarray)
    sizes = np.array([len(t if forest else t[0]) for t in trees])
    roots = np.cumsum(sizes) - sizes
    if forest:
        return {"roots": roots.astype(np.int32), "nodes": np.concatenate(trees)}
    columns = {"roots": roots, **{name: np.concatenate([t[i] for t in trees]) for i, name in enumerate(("feature", "cut", "left", "value"))}}
    columns["left"] = columns["left"] + np.repeat(roots, sizes)
    return {name: columns[name].astype(kind) for name, kind in _TREES.items()}


def _model(algorithm: str, parts: list) -> Model:
    (part,) = parts  # a boosted model or a decision tree is one block
    arrays = {name: np.frombuffer(part[name], kind) for name, kind in _TREES.items()}
    return {"kind": "sums" if algorithm == "boosted_trees" else "votes", "bias": np.array(0.0), **arrays}


def _forest(parts: list, n: int, cuts: np.ndarray) -> Model:
    """The first ``n`` trees of some blocks."""
    roots, nodes = ([np.frombuffer(part[name], kind) for part in parts] for name, kind in _FOREST.items())
    starts = np.cumsum([0, *map(len, nodes)])
    roots = np.concatenate([r + np.int32(start) for r, start in zip(roots, starts)])
    end = roots[n] if n < len(roots) else starts[-1]
    return {"kind": "forest", "roots": roots[:n], "nodes": np.concatenate(nodes)[:end], "cuts": cuts}
