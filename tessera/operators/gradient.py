"""Gradient descent for linear models, one distributed aggregate per iteration.

Each iteration computes the mean gradient of every model still running in a
single pass over the cached rows: one matrix product per Arrow batch, one
partial sum per task.  The squared loss needs one pass in all, since its
gradient at any weights follows from ``X'X`` and ``X'y``.  Only model-sized
values live on the driver.

From ``w = 0``, at iteration t: ``a = step / sqrt(t)``,
``w <- (1 - a * l2) * w - a * g``; from t = 2 the fit stops once the change
has norm below ``tol * max(norm(w), 1)``.  Row gradients:

- ``squared``:  ``(w.x - y) x``
- ``logistic``: ``(sigmoid(w.x) - y) x``
- ``hinge``:    ``-z x`` when ``z (w.x) < 1``, else 0, with ``z = 2y - 1``
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOSSES = ("squared", "logistic", "hinge")


@dataclass
class LinearFit:
    """State and history of one model of a descent run."""
    step: float
    l2: float
    weights: np.ndarray
    loss: str = "squared"
    iterations: int = 0
    converged: bool = False
    history: list = field(default_factory=list)

    @property
    def finite(self) -> bool:
        return bool(np.all(np.isfinite(self.weights)))

    def weights_at(self, iteration: int) -> np.ndarray:
        """Weights after ``iteration`` iterations (the last ones if it stopped earlier)."""
        if not self.history:
            return self.weights
        return self.history[min(iteration, len(self.history)) - 1]


def expand(rows: DataFrame, width: int, features: str = "features",
           label: str = "label") -> DataFrame:
    """One column per position (``x0``, ``x1``, ...) and ``y``."""
    return rows.select(*[F.col(features)[i].alias(f"x{i}") for i in range(width)],
                       F.col(label).cast("double").alias("y"))


def _sum_over_rows(data: DataFrame, width: int, size: int, value) -> np.ndarray:
    """Sum of ``value(x, y)``, a vector of ``size``, over all batches of rows."""
    columns = data.select(*[f"x{i}" for i in range(width)], "y")

    def partial(batches):
        total = np.zeros(size)
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]).astype(float)
            with np.errstate(all="ignore"):
                total += value(rows[:, :width], rows[:, width])
        yield pa.RecordBatch.from_arrays([pa.array([total])], names=["total"])

    sums = (columns.mapInArrow(partial, "total array<double>")
            .select(F.posexplode("total").alias("i", "v")).groupBy("i").agg(F.sum("v").alias("v")).collect())
    out = np.zeros(size)
    for row in sums:
        out[row["i"]] = row["v"]
    return out


def row_coefficients(loss: str, margin: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The numbers c such that each row's gradient is ``c * x``."""
    if loss == "squared":
        return margin - y
    if loss == "logistic":
        return 1.0 / (1.0 + np.exp(-margin)) - y
    if loss == "hinge":
        z = 2.0 * y - 1.0
        return np.where(z * margin < 1.0, -z, 0.0)
    raise ValueError(f"unknown loss {loss!r}; expected one of {LOSSES}")


def mean_gradients(data: DataFrame, loss, weight_sets: list, width: int) -> list:
    """Mean gradient for each weight vector, all in one pass over ``data``.

    ``loss`` is one loss for all weight vectors or a list with one per vector.
    """
    losses = [loss] * len(weight_sets) if isinstance(loss, str) else list(loss)
    weights = np.array(weight_sets, float)
    for name in losses:
        row_coefficients(name, np.zeros(0), np.zeros(0))

    def gradients(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        c = np.array([row_coefficients(name, x @ w, y) for name, w in zip(losses, weights)])
        return np.append((c @ x).ravel(), len(x))

    total = _sum_over_rows(data, width, len(losses) * width + 1, gradients)
    mean = total[:-1] / total[-1] if total[-1] else np.full(len(total) - 1, np.nan)
    return list(mean.reshape(len(losses), width))


def squared_loss_gradient(data: DataFrame, width: int):
    """The mean gradient of the squared loss as a function of the weights, from one pass."""
    def products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        return np.concatenate([(x.T @ x).ravel(), x.T @ y, [len(x)]])

    total = _sum_over_rows(data, width, width * width + width + 1, products)
    mean = total[:-1] / total[-1] if total[-1] else np.full(len(total) - 1, np.nan)
    xx, xy = mean[:width * width].reshape(width, width), mean[width * width:]
    return lambda weights: xx @ weights - xy


def gradient_descent(data: DataFrame, width: int, loss, iterations: int,
                     grid: list[tuple[float, float]], tol: float = 0.001) -> list[LinearFit]:
    """Fit one model per ``(step, l2)`` grid point on ``data`` (columns x0.., y).

    ``loss`` is shared or given per grid point; all models share every pass.
    The input is persisted for the run and released afterwards.
    """
    losses = [loss] * len(grid) if isinstance(loss, str) else list(loss)
    fits = [LinearFit(step=s, l2=l2, weights=np.zeros(width), loss=lo)
            for (s, l2), lo in zip(grid, losses)]
    cached = data.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        direct = squared_loss_gradient(cached, width) if set(losses) == {"squared"} else None
        for t in range(1, iterations + 1):
            active = [f for f in fits if not f.converged and f.finite]
            if not active:
                break
            if direct:
                grads = [direct(f.weights) for f in active]
            else:
                grads = mean_gradients(cached, [f.loss for f in active], [f.weights for f in active], width)
            for fit, g in zip(active, grads):
                a = fit.step / math.sqrt(t)
                with np.errstate(all="ignore"):
                    new = (1.0 - a * fit.l2) * fit.weights - a * g
                    change = float(np.linalg.norm(new - fit.weights))
                    size = float(np.linalg.norm(new))
                fit.weights = new
                fit.iterations = t
                fit.history.append(new.copy())
                if t > 1 and np.isfinite(change) and change < tol * max(size, 1.0):
                    fit.converged = True
        for fit in fits:
            # Models that stopped early (converged or diverged) keep their last weights.
            while len(fit.history) < iterations and fit.history:
                fit.history.append(fit.history[-1])
    finally:
        cached.unpersist()
    return fits


def weight_table(spark, weights: np.ndarray):
    """(feature, weight) rows; non-finite weights are null."""
    rows = [(i, float(w) if np.isfinite(w) else None) for i, w in enumerate(weights)]
    return spark.createDataFrame(rows, "feature int, weight double")


def score(features: Column, weights: np.ndarray, loss: str) -> Column:
    """Model score of a row: probability for logistic, margin otherwise."""
    m = F.lit(0.0)
    for i, w in enumerate(weights):
        m = m + features[i] * F.lit(float(w))
    if loss == "logistic":
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-m))
    return m
