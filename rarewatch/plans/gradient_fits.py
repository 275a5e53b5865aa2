"""Linear and neural models fitted many at a time by sums over all rows.

Each scan of the training rows adds up what every (setting, fold) needs for its next step: loss and
gradient, and for linear models the curvature. The sums are made by the tasks and added by Spark;
only they reach the driver, which takes the steps. Ten folds of twenty settings cost as many scans
as one fit.
"""

from __future__ import annotations

import numpy as np

from rarewatch.plans.fold_rows import FoldRows, summed
from rarewatch.plans.predictors import Model, kernel_features, kernel_margins, kernel_sums, sigmoid


def _log_loss(z: np.ndarray, y: np.ndarray) -> float:
    return float((np.logaddexp(0, z) - y * z).sum())


def _penalty_terms(settings: list[dict], n_fits: int) -> tuple[np.ndarray, np.ndarray]:
    lasso = np.repeat([s["penalty"] * s["mixture"] for s in settings], n_fits)
    ridge = np.repeat([s["penalty"] * (1 - s["mixture"]) for s in settings], n_fits)
    return lasso, ridge


def _newton_step(weights, gradient, curvature, lasso, ridge, sweeps=100):
    """Minimise each model's penalised quadratic by coordinate descent, all models side by side.
    The last weight, the intercept, has no penalty."""
    w, r = weights.copy(), gradient.copy()
    floor = 1e-9 * np.maximum(np.trace(curvature, axis1=1, axis2=2), 1e-3)
    for _ in range(sweeps):
        before = w.copy()
        for j in range(w.shape[1]):
            free = j == w.shape[1] - 1
            h = curvature[:, j, j] + floor
            u = h * w[:, j] - r[:, j]
            new = u / h if free else np.sign(u) * np.maximum(np.abs(u) - lasso, 0) / (h + ridge)
            r += curvature[:, :, j] * (new - w[:, j])[:, None]
            w[:, j] = new
        if np.abs(w - before).max() < 1e-10:
            break
    return w


def fit_linear(laid: FoldRows, settings: list[dict], max_scans: int = 30) -> list[list[Model]]:
    """Elastic-net logistic regression of each setting (``penalty``, ``mixture``) for each fold."""
    n_fits, scales = laid.n_fits, laid.scales
    n, d = len(settings) * n_fits, len(laid.columns) + 1
    lasso, ridge = _penalty_terms(settings, n_fits)
    weights = np.zeros((n, d))
    trial, best = weights, np.full(n, np.inf)
    for _ in range(max_scans):

        def of_batch(rows, trial=trial):
            out = np.empty((n, 2 + d + d * d))
            for fold in range(n_fits):
                used = (rows["fits"] >> fold) & 1 == 1
                z, y = scales.scaled(rows["x"][used], fold), rows["class"][used]
                for i in range(fold, n, n_fits):
                    eta = z @ trial[i]
                    p = sigmoid(eta)
                    out[i] = np.concatenate([[len(y), _log_loss(eta, y)], z.T @ (p - y), ((z.T * (p * (1 - p))) @ z).ravel()])
            return out

        sums = summed(laid, n, of_batch)
        size, slopes = sums[:, 0], trial[:, :-1]
        loss = sums[:, 1] / size + lasso * np.abs(slopes).sum(axis=1) + ridge * (slopes**2).sum(axis=1) / 2
        worse = loss > best + 1e-9
        step = _newton_step(trial, sums[:, 2 : 2 + d], sums[:, 2 + d :].reshape(n, d, d), lasso * size, ridge * size)
        # The quadratic was drawn at the trial point; a point that turned out worse is halved instead.
        next_trial = np.where(worse[:, None], (weights + trial) / 2, step)
        settled = not worse.any() and (best - loss).max() < 1e-8
        weights, best = np.where(worse[:, None], weights, trial), np.where(worse, best, loss)
        trial = next_trial
        if settled:
            break
    own = [scales.in_own_units(weights[i], i % n_fits) for i in range(n)]
    models = [{"kind": "linear", "weights": w[:-1], "bias": w[-1]} for w in own]
    return [models[i : i + n_fits] for i in range(0, n, n_fits)]


class _Descent:
    """One model's way down by limited-memory BFGS; takes a loss and gradient for each ``trial`` point."""

    def __init__(self, start: np.ndarray, steps: int):
        self.trial, self.steps, self.point, self.pairs, self.done = start, steps, None, [], False

    def feed(self, loss: float, gradient: np.ndarray) -> None:
        if self.point is not None and loss > self.loss + 1e-4 * self.size * self.slope:
            self.size /= 2
            self.done = self.size < 1e-6
        else:
            if self.point is not None:
                moved, turned = self.trial - self.point, gradient - self.gradient
                if moved @ turned > 1e-10:
                    self.pairs = [*self.pairs[-9:], (moved, turned)]
            self.point, self.loss, self.gradient = self.trial, loss, gradient
            self.direction = self._downhill()
            self.slope = self.direction @ gradient
            self.size = 1.0 if self.pairs else min(1.0, 1.0 / np.linalg.norm(gradient))
            self.steps -= 1
            self.done = self.steps < 0 or np.linalg.norm(gradient) < 1e-5 * max(1.0, loss)
        self.trial = self.point if self.done else self.point + self.size * self.direction

    def _downhill(self) -> np.ndarray:
        q, shares = self.gradient.copy(), []
        for moved, turned in reversed(self.pairs):
            shares.append((moved @ q) / (moved @ turned))
            q -= shares[-1] * turned
        if self.pairs:
            moved, turned = self.pairs[-1]
            q *= (moved @ turned) / (turned @ turned)
        for (moved, turned), share in zip(self.pairs, reversed(shares)):
            q += (share - (turned @ q) / (moved @ turned)) * moved
        return -q


def _minimised(laid: FoldRows, starts: list[np.ndarray], steps: list[int], penalties: list[float], part) -> list[np.ndarray]:
    """The weights at which each model's loss over its rows plus penalty times squared weights is least.

    Model i belongs to fold i modulo the number of fits; ``part(i, z, y, weights)`` gives loss and gradient of some rows."""
    n_fits, scales = laid.n_fits, laid.scales
    ways = [_Descent(start, n) for start, n in zip(starts, steps)]
    width = 1 + max(map(len, starts))
    while active := [i for i, way in enumerate(ways) if not way.done]:
        trials = {i: ways[i].trial for i in active}

        def of_batch(rows, trials=trials):
            out = np.zeros((len(trials), width))
            for fold in range(n_fits):
                used = (rows["fits"] >> fold) & 1 == 1
                z, y = scales.scaled(rows["x"][used], fold), rows["class"][used]
                for place, (i, trial) in enumerate(trials.items()):
                    if i % n_fits == fold:
                        loss, gradient = part(i, z, y, trial)
                        out[place, : len(trial) + 1] = np.concatenate([[loss], gradient])
            return out

        for i, sums in zip(active, summed(laid, len(active), of_batch)):
            w = trials[i]
            ways[i].feed(sums[0] + penalties[i] * (w @ w), sums[1 : len(w) + 1] + 2 * penalties[i] * w)
    return [way.point for way in ways]


def fit_neural(laid: FoldRows, settings: list[dict], seed: int = 1) -> list[list[Model]]:
    """One hidden layer of ``hidden_units`` for each setting and fold, in at most ``epochs`` steps. The fit
    minimises the log loss summed over the rows plus ``penalty`` times the sum of squared weights."""
    n_fits, d = laid.n_fits, len(laid.columns) + 1
    units = [int(s["hidden_units"]) for s in settings for _ in range(n_fits)]

    def part(i, z, y, weights):
        hidden, last = weights[: d * units[i]].reshape(d, -1), weights[d * units[i] :]
        u = sigmoid(z @ hidden)
        eta = u @ last[:-1] + last[-1]
        error = sigmoid(eta) - y
        back = z.T @ (error[:, None] * last[:-1] * u * (1 - u))
        return _log_loss(eta, y), np.concatenate([back.ravel(), error @ u, [error.sum()]])

    starts = {h: np.random.default_rng([seed, h]).uniform(-0.5, 0.5, (d + 1) * h + 1) for h in set(units)}
    each = [s for s in settings for _ in range(n_fits)]
    found = _minimised(laid, [starts[h] for h in units], [int(s["epochs"]) for s in each], [float(s["penalty"]) for s in each], part)
    models = []
    for i, (h, weights) in enumerate(zip(units, found)):
        hidden = laid.scales.in_own_units(weights[: d * h].reshape(d, h), i % n_fits)
        models.append({"kind": "neural", "hidden": hidden, "out": weights[d * h :]})
    return [models[i : i + n_fits] for i in range(0, len(models), n_fits)]


def fit_polynomial_svm(laid: FoldRows, settings: list[dict], max_steps: int = 100) -> list[list[Model]]:
    """A support vector classifier with the kernel (``scale_factor`` x·y + 1) ** ``degree`` for each setting and fold.

    It is linear in the kernel's own features. ``cost`` weighs the squared hinge loss against half the squared
    weights. A logistic curve, fitted to the training rows' margins, turns margins into probabilities."""
    n_fits = laid.n_fits
    each = [{k: float(v) for k, v in s.items()} for s in settings for _ in range(n_fits)]
    kernels = [(int(round(s["degree"])), s["scale_factor"]) for s in each]

    def hinge(i, z, y, weights):
        x, sign = z[:, :-1], 2 * y - 1
        short = np.maximum(0, 1 - sign * kernel_margins(x, weights, *kernels[i]))
        inside = short > 0  # other rows have no slope
        return each[i]["cost"] * (short @ short), -2 * each[i]["cost"] * kernel_sums(x[inside], (sign * short)[inside], *kernels[i])

    sizes = [kernel_features(np.zeros((1, len(laid.columns))), *k).shape[1] for k in kernels]
    found = _minimised(laid, [np.zeros(n) for n in sizes], [max_steps] * len(each), [0.5] * len(each), hinge)

    def curve(i, z, y, line):
        margin = kernel_margins(z[:, :-1], found[i], *kernels[i])
        eta = line[0] * margin + line[1]
        error = sigmoid(eta) - y
        return _log_loss(eta, y), np.array([error @ margin, error.sum()])

    lines = _minimised(laid, [np.array([1.0, 0.0]) for _ in each], [50] * len(each), [1e-6] * len(each), curve)
    models = []
    for i, (weights, line) in enumerate(zip(found, lines)):
        fold, (degree, scale) = i % n_fits, kernels[i]
        sd = np.where(laid.scales.kept[fold], laid.scales.sd[fold], np.inf)
        shape = {"degree": np.array(degree), "scale": np.array(scale), "mean": laid.scales.mean[fold], "sd": sd}
        models.append({"kind": "svm", "weights": weights, "line": line, **shape})
    return [models[i : i + n_fits] for i in range(0, len(models), n_fits)]
