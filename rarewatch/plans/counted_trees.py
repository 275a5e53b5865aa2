"""Classification trees grown from counts of rows and of fraud rows.

What a split is worth depends only on how many rows and fraud rows lie below each cut. Both are whole
numbers, so a large node's counts are found by counting its smaller half and taking that from its
parent's, with exact results. Fraud splits are mostly lopsided: after the root, few rows are counted.

Trees with the same rows and other settings begin alike. They share the nodes that they have in common.

A tree of a forest only votes, so what lies below a node matters only as far as its leaves' votes differ.
"""

from __future__ import annotations

import itertools
from functools import cached_property

import numpy as np

BINS = 64
# A row weighs its count, plus this for each time it counts as fraud: one sum then holds both numbers.
FRAUD = 2.0**26
# Rows from which a node keeps the counts of all predictors. Smaller ones count those tried, all nodes together.
LARGE = 1200
# Rows up to which counting predictor by predictor takes longer than all at once.
FEW = 2500


class Binned:
    """The bins of some rows' predictors, a byte each."""

    def __init__(self, codes: np.ndarray):
        self.codes, self.columns = codes, np.ascontiguousarray(codes.T)
        # Two predictors are counted at once, as one number.
        even = np.vstack([self.columns, np.zeros((codes.shape[1] % 2, len(codes)), np.uint8)])
        self.pairs = even[::2].astype(np.intp) * BINS + even[1::2]

    def sums(self, rows: np.ndarray, weight: np.ndarray) -> np.ndarray:
        """The weights of some rows added up by predictor and bin."""
        d, used = self.codes.shape[1], weight[rows]
        if len(rows) < FEW:
            places = self.codes[rows] + BINS * np.arange(d)
            return np.bincount(places.ravel(), np.repeat(used, d), d * BINS).reshape(d, BINS)
        out = np.empty((len(self.pairs), 2, BINS))
        for pair, both in zip(self.pairs, out):
            table = np.bincount(pair[rows], used, BINS * BINS).reshape(BINS, BINS)
            both[:] = table.sum(axis=1), table.sum(axis=0)
        return out.reshape(-1, BINS)[:d]


class Node:
    """Some rows, by number, and their halves by the cuts made so far. ``weight`` is that of all rows."""

    def __init__(self, binned: Binned, rows: np.ndarray, weight: np.ndarray, rest_of: tuple[Node, Node] | None = None):
        self.binned, self.rows, self.weight, self.rest_of, self.halves = binned, rows, weight, rest_of, {}

    @cached_property
    def sums(self) -> np.ndarray:
        if self.rest_of:
            whole, other = self.rest_of
            return whole.sums - other.sums
        return self.binned.sums(self.rows, self.weight)

    def cut(self, predictor: int, place: int) -> tuple[Node, Node]:
        if (predictor, place) not in self.halves:
            above = self.binned.columns[predictor][self.rows] > place
            sides = self.rows[~above], self.rows[above]
            few = int(len(sides[1]) < len(sides[0]))
            less = Node(self.binned, sides[few], self.weight)
            more = Node(self.binned, sides[1 - few], self.weight, (self, less))
            self.halves[predictor, place] = (more, less) if few else (less, more)
        return self.halves[predictor, place]


def root(binned: Binned, count: np.ndarray, y: np.ndarray) -> Node:
    """All rows that count at least once."""
    return Node(binned, np.flatnonzero(count), count * (1 + FRAUD * y))


def _apart(sums):
    """(rows, fraud rows) of sums of weights."""
    g = np.floor(sums / FRAUD)
    return sums - g * FRAUD, g


def grow(start: Node, edges: np.ndarray, settings: dict, rng: np.random.Generator, votes: bool = False) -> list[np.ndarray]:
    """One tree, level by level: (feature, cut, left child, share of fraud, rows, fraud rows) per node.

    A split must leave ``min_n`` rows on both sides and lower the Gini impurity. With ``votes``, only the
    majority class of leaves matters. No leaf has fewer than ``min_n`` rows, so a node with at most half as
    many of one class has no leaf where these win, and is not split."""
    codes = start.binned.codes
    d, flat = codes.shape[1], codes.ravel()
    m = int(min(max(settings["mtry"], 1), d))
    weight = start.weight
    n, g = (np.array([v]) for v in _apart(weight.sum()))
    large, rows, at = ({0: start}, start.rows[:0], start.rows[:0]) if len(start.rows) >= LARGE else ({}, start.rows, np.zeros(len(start.rows), np.int64))
    levels, first, k = [], 0, 1
    for depth in itertools.count():
        feature, cut, left = np.zeros(k, np.int64), np.full(k, np.inf), first + np.arange(k)
        levels.append((feature, cut, left, g / n, n, g))
        least = settings["min_n"] / 2 if votes else 0
        able = np.flatnonzero((n >= 2 * settings["min_n"]) & (g > least) & (n - g >= least) & (g > 0) & (g < n))
        if depth >= settings["tree_depth"] or not len(able):
            break
        tried = np.argsort(rng.random((len(able), d)), axis=1)[:, :m] if m < d else np.tile(np.arange(d), (len(able), 1))
        number = np.full(k, -1)
        number[able] = np.arange(len(able))
        at = number[at]
        on = np.flatnonzero(at >= 0)
        rows, at = rows[on], at[on]
        below = np.zeros((len(able), m, BINS))
        if len(rows):
            row, node, used = rows * d, at * BINS, weight[rows]
            for i in range(m):
                below[:, i] = np.bincount(node + flat[row + tried[:, i][at]], used, len(able) * BINS).reshape(-1, BINS)
        large = {number[i]: part for i, part in large.items() if number[i] >= 0}
        for i, part in large.items():
            below[i] = part.sums[tried[i]]
        nl, gl = _apart(below.cumsum(axis=2))
        n, g = n[able][:, None, None], g[able][:, None, None]
        fits = (nl >= settings["min_n"]) & (n - nl >= settings["min_n"])
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = gl**2 / nl + (g - gl) ** 2 / (n - nl) - g**2 / n
        gain = np.where(fits, gain, -1.0).reshape(len(able), -1)
        best = gain.argmax(axis=1)
        splits = np.flatnonzero(gain[np.arange(len(able)), best] > max(settings["min_gain"], 1e-9))
        if not len(splits):
            break
        chosen, place = tried[splits, best[splits] // BINS], best[splits] % BINS
        first += k
        feature[able[splits]], cut[able[splits]], left[able[splits]] = chosen, edges[place, chosen], first + 2 * np.arange(len(splits))
        nl, gl = (v.reshape(len(able), -1)[splits, best[splits]] for v in (nl, gl))
        n, g = (np.column_stack([low, whole[splits, 0, 0] - low]).ravel() for low, whole in ((nl, n), (gl, g)))
        number = np.full(len(able), -1)
        number[splits] = np.arange(len(splits))
        at = number[at]
        on = np.flatnonzero(at >= 0)
        rows, at = rows[on], at[on]
        rows, at, k = [rows], [2 * at + (flat[rows * d + chosen[at]] > place[at])], 2 * len(splits)
        halves = {2 * number[i] + side: half for i, part in large.items() if number[i] >= 0 for side, half in enumerate(part.cut(chosen[number[i]], place[number[i]]))}
        large = {i: half for i, half in halves.items() if len(half.rows) >= LARGE}
        for i, half in halves.items():
            if i not in large:
                rows.append(half.rows)
                at.append(np.full(len(half.rows), i))
        rows, at = np.concatenate(rows), np.concatenate(at)
    return [np.concatenate(parts) for parts in zip(*levels)]


def voting(feature: np.ndarray, cut: np.ndarray, left: np.ndarray, share: np.ndarray) -> tuple[np.ndarray, ...]:
    """A tree whose leaves vote 0 or 1, without the splits below which all leaves vote alike."""
    feature, cut, left, vote, kept = feature.copy(), cut.copy(), left.copy(), share > 0.5, np.ones(len(left), bool)
    splits = np.flatnonzero(left != np.arange(len(left)))
    while True:
        low = left[splits]
        alike = (left[low] == low) & (left[low + 1] == low + 1) & (vote[low] == vote[low + 1])
        if not alike.any():
            break
        joined, low = splits[alike], low[alike]
        vote[joined], left[joined], feature[joined], cut[joined] = vote[low], joined, 0, np.inf
        kept[low] = kept[low + 1] = False
        splits = splits[~alike]
    number = np.cumsum(kept) - 1
    return feature[kept], cut[kept], number[left[kept]], vote[kept].astype(float)
