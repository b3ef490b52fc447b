"""Fit many logistic regressions at once, each with its own rows, classes and penalty.

One Spark job reads the rows and returns the loss, gradient and curvature of every model, and the
next parameters of all models follow from these few numbers. The method is Newton's: the penalised
quadratic approximation is solved between two jobs, so that about ten to twenty jobs are
enough, whatever the number of models and rows.

The objective is the mean log-loss plus
``1 / (C * n_train) * (l1_ratio * |w|_1 + (1 - l1_ratio) / 2 * |w|_2^2)``, intercepts unpenalised,
over features standardised with the fitting rows' mean and population std. With two classes one row
of coefficients is fitted, with more one per class.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roomsense.session import shuffle_partitions

TOLERANCE = 1e-6
ROUNDS = 4000
# A model is done when a step changes its objective by less.
LEAST_GAIN = 1e-7
# Rows that a task should have at least, once every core has a task.
TASK_ROWS = 20_000


@dataclass
class Candidate:
    """One model to fit: a measure with its classes, settings and the fold left out (None: all rows)."""

    measure: str
    settings: object
    fold: int | None
    classes: list[int]
    mean: list[float]
    scale: list[float]
    n_train: int
    weights: np.ndarray = field(default=None, repr=False)
    n_iter: int = 0

    @property
    def usable(self) -> bool:
        return len(self.classes) > 1

    def penalties(self) -> tuple[float, float]:
        """Factors of the absolute and of half the squared coefficients."""
        params = self.settings.mllib_params(self.n_train)
        return params["regParam"] * params["elasticNetParam"], params["regParam"] * (1 - params["elasticNetParam"])

    def row(self) -> dict:
        """The fitted parameters as in the model table."""
        w = self.weights[1:] if len(self.classes) == 2 else self.weights
        return {"classes": self.classes, "coef": w[:, :-1].tolist(), "intercept": w[:, -1].tolist(), "mean": self.mean, "scale": self.scale}


def spread_rows(frame: DataFrame) -> DataFrame:
    """The rows dealt over the cores, stored; every task returns sums of all models, so there are no more tasks than useful."""
    frame = frame.checkpoint()
    cores = frame.sparkSession.sparkContext.defaultParallelism
    return frame.repartition(min(max(cores, frame.count() // TASK_ROWS), max(cores, shuffle_partitions(frame.sparkSession)))).checkpoint()


def _sums(frame: DataFrame, models: list[Candidate], weights: list[np.ndarray]) -> dict[int, np.ndarray]:
    """Per model, over its fitting rows: loss, gradient and curvature at ``weights``, flat and in this order."""
    measures = sorted({m.measure for m in models})
    # Plain values, so that the tasks need no classes of this package.
    jobs = [(measures.index(m.measure), m.fold, np.array(m.classes), np.array(m.mean), np.array(m.scale), w) for m, w in zip(models, weights)]

    def matrix(column, n: int) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).reshape(n, -1)

    def run(batches):
        total = [0.0] * len(jobs)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            x, labels, fold = matrix(batch.column("features"), n), matrix(batch.column("labels"), n), batch.column("fold").to_numpy()
            for i, (measure, left_out, classes, mean, scale, w) in enumerate(jobs):
                rows = ~np.isnan(labels[:, measure]) & (True if left_out is None else fold != left_out)
                z = np.column_stack([(x[rows] - mean) / scale, np.ones(rows.sum())])
                margin = z @ w.T
                margin -= margin.max(axis=1, keepdims=True, initial=-np.inf)
                chance = np.exp(margin)
                all_chances = chance.sum(axis=1, keepdims=True)
                chance /= all_chances
                own = np.arange(len(z)), np.searchsorted(classes, labels[rows, measure])
                loss = np.log(all_chances).sum() - margin[own].sum()
                k, d = w.shape
                share = (chance[:, :, None] * z[:, None, :]).reshape(len(z), k * d)
                hessian = -(share.T @ share).reshape(k, d, k, d)
                hessian[np.arange(k), :, np.arange(k), :] += (share.T @ z).reshape(k, d, d)
                chance[own] -= 1
                total[i] = total[i] + np.concatenate([[loss], (chance.T @ z).ravel(), hessian.ravel()])
        found = [i for i, t in enumerate(total) if not np.isscalar(t)]
        ends = np.cumsum([0, *(len(total[i]) for i in found)])
        values = np.concatenate([total[i] for i in found]) if found else np.empty(0)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))], ["model", "sums"])

    def add(table: pa.Table) -> pa.Table:
        sums = matrix(table.column("sums").combine_chunks(), table.num_rows).sum(axis=0)
        return pa.table([table.column("model").slice(0, 1), pa.array([sums], pa.list_(pa.float64()))], ["model", "sums"])

    schema = "model int, sums array<double>"
    rows = frame.select("features", F.array(*[F.element_at("labels", m) for m in measures]).alias("labels"), "fold")
    merged = rows.mapInArrow(run, schema).groupBy("model").applyInArrow(add, schema).toArrow()
    return {i: s.values.to_numpy() for i, s in zip(merged.column("model").to_pylist(), merged.column("sums"))}


def _next_steps(w: np.ndarray, gradient: np.ndarray, hessian: np.ndarray, l1: np.ndarray, l2: np.ndarray) -> np.ndarray:
    """The changes of ``w`` that minimise each model's quadratic approximation plus its penalty.

    All arguments hold several models with equally many classes, one per row. The smooth part and the
    absolute values are minimised in turn (ADMM) until both agree, which tells the coefficients that
    are 0; the others then have an exact solution.
    """
    models, k, d = w.shape
    inner = np.tile(np.arange(d) < d - 1, k)
    # With two classes the first one's coefficients stay 0.
    free = np.flatnonzero(np.arange(k * d) >= (d if k == 2 else 0))
    inner, start, b = inner[free], w.reshape(models, k * d)[:, free], gradient[:, free]
    h = hessian[:, free][:, :, free]
    b = b - (h @ start[:, :, None])[:, :, 0]
    h = h + np.eye(len(free)) * inner * l2[:, None, None]
    target = start.copy()
    todo = np.flatnonzero(l1 > 0)
    if len(todo):
        size, axes = np.linalg.eigh(h[todo])
        rho, limit = np.full((len(todo), 1), 1e-2), l1[todo, None] * inner
        z = start[todo]
        u = np.clip(-(b[todo] + (h[todo] @ z[:, :, None])[:, :, 0]), -limit, limit) / rho
        for n in range(1, ROUNDS + 1):
            x = (axes @ ((axes.transpose(0, 2, 1) @ (rho * (z - u) - b[todo])[:, :, None]) / (size + rho)[:, :, None]))[:, :, 0]
            last, mixed = z, 1.6 * x - 0.6 * z
            z = np.sign(mixed + u) * np.maximum(np.abs(mixed + u) - limit / rho, 0)
            u = u + mixed - z
            if n % 20 == 0:
                apart, moved = np.abs(x - z).max(axis=1, keepdims=True), np.abs(z - last).max(axis=1, keepdims=True)
                if max(apart.max(), moved.max()) < TOLERANCE / 10:
                    break
                factor = np.clip(np.sqrt((apart + 1e-12) / (moved + 1e-12)), 0.2, 5) if n < ROUNDS // 2 else 1.0
                rho, u = rho * factor, u / factor
        target[todo] = z
    for i in range(models):
        sign = np.where(inner, np.sign(target[i]), 0)
        on = np.flatnonzero((target[i] != 0) | ~inner | (l1[i] == 0))
        # The change from here, as equal changes of all classes leave the loss as it is.
        pull = (h[i] @ target[i] + b[i])[on] + l1[i] * sign[on]
        exact = target[i, on] - np.linalg.lstsq(h[i][np.ix_(on, on)], pull, rcond=1e-12)[0]
        if l1[i] == 0 or (np.sign(exact)[inner[on]] == sign[on][inner[on]]).all():
            target[i, on] = exact
    steps = np.zeros((models, k * d))
    steps[:, free] = target - start
    return steps.reshape(w.shape)


def fit_together(frame: DataFrame, models: list[Candidate]) -> None:
    """Fit all models at once; each iteration is one job over ``features, labels, fold``.

    A step that does not lower a model's objective is halved for that model. A model without a finite
    loss keeps no weights.
    """
    models = [m for m in models if m.usable]
    for m in models:
        m.weights = np.zeros((len(m.classes), len(m.mean) + 1))
    best = {id(m): (np.inf, m.weights, np.zeros_like(m.weights)) for m in models}
    open_models, tried = models, [m.weights for m in models]
    limit = max((m.settings.max_iter for m in models), default=0)
    for _ in range(limit):
        if not open_models:
            break
        sums, lower = _sums(frame, open_models, tried), {}
        for i, (m, w) in enumerate(zip(open_models, tried)):
            flat, (l1, l2), size = sums[i] / m.n_train, m.penalties(), w.size
            value = flat[0] + l1 * np.abs(w[:, :-1]).sum() + l2 / 2 * (w[:, :-1] ** 2).sum()
            m.n_iter += 1
            gain = best[id(m)][0] - value
            if abs(gain) < LEAST_GAIN:
                best[id(m)] = (min(value, best[id(m)][0]), w if gain > 0 else best[id(m)][1], np.zeros_like(w))
            elif gain > 0:
                best[id(m)] = (value, w, None)
                lower.setdefault(w.shape, []).append((m, w, flat[1 : 1 + size], flat[1 + size :].reshape(size, size), l1, l2))
            else:
                lowest, at, step = best[id(m)]
                best[id(m)] = (lowest, at, step / 2)
        for group in lower.values():
            steps = _next_steps(*(np.array(x) for x in list(zip(*group))[1:]))
            for (m, w, *_), step in zip(group, steps):
                best[id(m)] = (best[id(m)][0], w, step)
        open_models = [m for m in open_models if np.abs(best[id(m)][2]).max() > TOLERANCE and m.n_iter < m.settings.max_iter]
        tried = [best[id(m)][1] + best[id(m)][2] for m in open_models]
    for m in models:
        m.weights = best[id(m)][1] if np.isfinite(best[id(m)][0]) else None
