"""Principal directions of very wide rows, by a few passes with a thin matrix.

A width-by-width covariance of 20,000 columns would take 3 GB on one machine.  Here a random matrix
of few columns is multiplied with the rows and back, which turns it towards the leading directions; it
is made orthogonal again and the pass is repeated until the singular values stand still.  Only
matrices of width times a few columns ever leave the tasks.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK = 1024  # columns of the data whose sums travel together
SALTS = 32
ROWS = 256


def _one_pass(df: DataFrame, features: str, thin: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """``X'X thin``, the column sums of X and its number of rows."""
    width, columns = thin.shape
    shared = df.sparkSession.sparkContext.broadcast(thin)

    def multiply(batches):
        total, n = np.zeros((width, columns + 1)), 0
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS):
                part = batch.slice(start, ROWS)
                rows = part.column(0).flatten().to_numpy(zero_copy_only=False).reshape(part.num_rows, width)
                total += rows.T @ np.column_stack([rows @ shared.value, np.ones(len(rows))])
                n += len(rows)
        if n:
            starts = range(0, width, BLOCK)
            salt = TaskContext.get().partitionId() % SALTS
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(starts), pa.int32()), pa.array([salt] * len(starts), pa.int32()), pa.array([n] * len(starts), pa.int64()),
                 pa.array([total[s:s + BLOCK].ravel() for s in starts], pa.list_(pa.float64()))], names=["block", "salt", "n", "sums"])

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = rows["sums"].iloc[0].copy()
        for values in rows["sums"].iloc[1:]:
            total += values
        return pd.DataFrame({"block": rows["block"].iloc[:1], "salt": rows["salt"].iloc[:1], "n": [rows["n"].sum()], "sums": [total]})

    schema = "block int, salt int, n long, sums array<double>"
    parts = df.select(F.col(features).cast("array<double>")).mapInArrow(multiply, schema)
    # Two steps, so that one task never adds up the results of all others.
    for keys in (["block", "salt"], ["block"]):
        parts = parts.groupBy(*keys).applyInPandas(add, schema)
    rows = sorted(parts.collect(), key=lambda r: r["block"])
    shared.unpersist()
    if not rows:
        return np.zeros((width, columns)), np.zeros(width), 0
    total = np.concatenate([np.asarray(r["sums"]).reshape(-1, columns + 1) for r in rows])
    return total[:, :-1], total[:, -1], rows[0]["n"]


def leading_directions(df: DataFrame, width: int, k: int, features: str = "features", precision: float = 1e-7,
                       max_passes: int = 30, seed: int = 42) -> tuple[np.ndarray, np.ndarray, int]:
    """The k leading unit directions (width x k) of the centred rows, their covariance eigenvalues and the row count.

    Passes end when no singular value changes by more than ``precision`` of the largest.  Fewer than k
    come back if there are fewer rows or columns.
    """
    columns = min(width, 2 * k + 10)
    thin = np.linalg.qr(np.random.default_rng(seed).normal(size=(width, columns)))[0]
    last = np.zeros(columns)
    for _ in range(max_passes):
        moved, sums, n = _one_pass(df, features, thin)
        moved -= np.outer(sums, sums @ thin) / max(n, 1)  # as if the column means had been subtracted
        squares, turn = np.linalg.eigh(thin.T @ moved)
        order = np.argsort(squares)[::-1]
        sigma, directions = np.sqrt(np.clip(squares[order], 0, None)), thin @ turn[:, order]
        if np.abs(sigma - last)[:k].max(initial=0) <= precision * sigma.max(initial=0):
            break
        last, thin = sigma, np.linalg.qr(moved)[0]
    k = max(1, min(k, width, n))
    return directions[:, :k], sigma[:k] ** 2 / max(n - 1, 1), n
