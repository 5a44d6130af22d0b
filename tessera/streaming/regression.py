"""Online linear regression over a stream of labelled examples.

A batch is the 10-second interval of ``received_at``; batches are trained in
time order with one gradient step each, ``w <- w - step * g`` where ``g`` is
the batch mean of ``(w.x - y) x`` (no intercept, no decay between batches).

Tasks first reduce their examples to the sufficient statistics of each 10-second
batch: ``n``, ``X^T X``, ``X^T y`` and ``y^T y``.  They give both the gradient at any
weights and the squared error before training, exactly.  A part with no more
examples than the width keeps its rows instead of ``X^T X`` (fewer numbers, same
result).

A batch changes the weights by an affine map, and such maps compose.  So every hour
is composed to one map in a task of its own, the driver chains one map per hour to
learn the weights with which each hour starts, and then all hours are trained side
by side.  Late rows repeat this from the hour they belong to.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import examples as EX
from tessera.operators.purchases import batch_start
from tessera.streaming.delivery import hour_of
from tessera.streaming.store import SegmentStore, Table

WIDTH = 100
HELD_BATCHES = 1000  # 10-second batches that a task reduces at the same time

STATISTICS = ("batch_start timestamp, n long, xtx array<double>, xs array<double>, xty array<double>, yty double")
WEIGHTS = "model string, batch_start timestamp, examples long, weights array<double>, mse_before double"


def checked_examples(feed: DataFrame, width: int = WIDTH) -> DataFrame:
    """Parsed examples with their 10-second ``batch_start`` (works on streams and tables)."""
    parsed = EX.parse_example_lines(feed, width)
    return parsed.withColumn("batch_start", batch_start(F.col("received_at")))


def _add_arrays(acc, v):
    return F.zip_with(acc, v, lambda a, b: a + b)


def sum_statistics(stats: DataFrame, width: int = WIDTH) -> DataFrame:
    """Combine statistics rows of the same 10-second batch (at most a few per batch).

    ``X^T X`` parts are added; kept rows are concatenated.
    """
    grams = F.collect_list("xtx")
    return stats.groupBy("batch_start").agg(
        F.sum("n").alias("n"),
        F.when(F.size(grams) > 0,
               F.reduce(grams, F.array_repeat(F.lit(0.0), width * width), _add_arrays)).alias("xtx"),
        F.flatten(F.collect_list("xs")).alias("xs"),
        F.reduce(F.collect_list("xty"), F.array_repeat(F.lit(0.0), width), _add_arrays).alias("xty"),
        F.sum("yty").alias("yty"))


def batch_statistics(examples: DataFrame, width: int = WIDTH) -> DataFrame:
    """Sufficient statistics per 10-second batch of valid examples, reduced in the tasks that read them."""

    def rows_of(held: dict) -> pa.RecordBatch:
        out = []
        for start, (x, y) in held.items():
            few = len(x) <= width
            out.append((start, len(x), None if few else (x.T @ x).ravel(), x.ravel() if few else None, x.T @ y, float(y @ y)))
        columns = list(zip(*out))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.timestamp("us", "UTC")), pa.array(columns[1], pa.int64()),
             *[pa.array(columns[i], pa.list_(pa.float64())) for i in (2, 3, 4)], pa.array(columns[5], pa.float64())],
            names=["batch_start", "n", "xtx", "xs", "xty", "yty"])

    def reduce_rows(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            x = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
            y = batch.column("label").to_numpy(zero_copy_only=False)
            starts, group = np.unique(batch.column("batch_start").cast(pa.int64()).to_numpy(), return_inverse=True)
            order = np.argsort(group, kind="stable")
            cuts = np.flatnonzero(np.diff(group[order])) + 1
            parts = dict(zip(starts.tolist(), zip(np.split(x[order], cuts), np.split(y[order], cuts))))
            for first in range(0, len(parts), HELD_BATCHES):
                yield rows_of(dict(list(parts.items())[first:first + HELD_BATCHES]))

    valid = examples.where(F.col("reason").isNull()).select("batch_start", "label", "features")
    return sum_statistics(valid.mapInArrow(reduce_rows, STATISTICS), width)


def _move(row, weights: np.ndarray, target: np.ndarray, step: float, width: int) -> np.ndarray:
    """One gradient step for each column of ``weights``; ``target`` takes the place of ``X^T y``."""
    xs = np.asarray(row.xs if row.xs is not None else [], dtype=float).reshape(-1, width)
    moved = xs.T @ (xs @ weights)
    if row.xtx is not None:
        moved = moved + np.asarray(row.xtx, dtype=float).reshape(width, width) @ weights
    return weights - step / row.n * (moved - target)


def compose_hour(rows: pd.DataFrame, steps: dict, width: int = WIDTH) -> dict[str, np.ndarray]:
    """For each model the map ``w -> M w + b`` of a whole hour, as a matrix with b in its last column."""
    maps = {model: np.eye(width, width + 1) for model in steps}
    with np.errstate(all="ignore"):
        for row in rows.sort_values("batch_start").itertuples():
            target = np.zeros((width, width + 1))
            target[:, -1] = row.xty
            for model, step in steps.items():
                maps[model] = _move(row, maps[model], target, step, width)
    return maps


def apply_map(change: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``M w + b``; a weight of 0 adds nothing, even where a diverging model's map has overflowed."""
    used = weights != 0
    with np.errstate(all="ignore"):
        return change[:, :-1][:, used] @ weights[used] + change[:, -1]


def train_hour(rows: pd.DataFrame, start: dict, steps: dict, width: int = WIDTH) -> list[tuple]:
    """Model, batch, its examples, the weights after it and the mean squared error before it, in time order."""
    weights, out = {m: np.asarray(w, dtype=float) for m, w in start.items()}, []
    with np.errstate(all="ignore"):
        for row in rows.sort_values("batch_start").itertuples():
            target = np.asarray(row.xty, dtype=float)
            for model, step in steps.items():
                w = weights[model]
                pull = (w - _move(row, w, np.zeros(width), 1.0, width)) * row.n  # X^T X w
                mse = (w @ pull - 2.0 * (w @ target) + row.yty) / row.n
                weights[model] = w - step / row.n * (pull - target)
                out.append((model, row.batch_start, row.n, weights[model], max(mse, 0.0) if np.isfinite(mse) else None))
    return out


def _newest(rows: DataFrame) -> DataFrame:
    rest = ["hour", "examples", "weights", "mse_before", "version"]
    latest = rows.groupBy("model", "batch_start").agg(F.max_by(F.struct(*rest), "version").alias("r"))
    return latest.select("model", "batch_start", "r.*")


def _tables(width: int) -> dict[str, Table]:
    def add(rows: DataFrame) -> DataFrame:
        return sum_statistics(rows, width).withColumn("hour", hour_of("batch_start"))

    return {"statistics": Table(f"{STATISTICS}, hour timestamp", ("hour", "batch_start"), add),
            "weights": Table(f"{WEIGHTS}, hour timestamp, version long", ("hour", "batch_start", "model"), _newest)}


def _with_hour(statistics: DataFrame) -> DataFrame:
    """``hour``, and ``seconds`` since the epoch, which no session time zone changes."""
    return statistics.withColumn("hour", hour_of("batch_start")).withColumn("seconds", F.unix_seconds("hour"))


def _hour_maps(statistics: DataFrame, steps: dict, width: int) -> DataFrame:
    def compose(rows: pd.DataFrame) -> pd.DataFrame:
        maps = compose_hour(rows, steps, width)
        return pd.DataFrame({"seconds": [rows["seconds"].iloc[0]] * len(maps), "model": list(maps), "map": [m.ravel() for m in maps.values()]})

    return statistics.groupBy("seconds").applyInPandas(compose, "seconds long, model string, map array<double>")


def regression_handler(spark: SparkSession, out: str, steps: dict, width: int = WIDTH):
    """foreachBatch handler keeping statistics and weights in the segment store ``out``."""
    store = SegmentStore(out, _tables(width))

    def handle(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        new = batch_statistics(batch, width).withColumn("hour", hour_of("batch_start")).persist()
        try:
            first = new.agg(F.min(F.unix_seconds("hour"))).first()[0]
            if first is None:
                return
            # Everything from the first touched hour on is trained again.
            again = store.read(spark, "statistics", before=epoch).where(F.col("hour") >= F.timestamp_seconds(F.lit(first)))
            statistics = sum_statistics(again.drop("hour").unionByName(new.drop("hour")), width)
            statistics = _with_hour(statistics).persist()
            starts = _hour_starts(store, spark, statistics, first, epoch)

            def train(rows: pd.DataFrame) -> pd.DataFrame:
                found = train_hour(rows, starts[rows["seconds"].iloc[0]], steps, width)
                frame = pd.DataFrame(found, columns=["model", "batch_start", "examples", "weights", "mse_before"])
                return frame.assign(hour=rows["hour"].iloc[0], version=epoch)

            trained = statistics.groupBy("hour").applyInPandas(train, store.tables["weights"].schema)
            store.commit(epoch, {"statistics": new, "weights": trained})
            statistics.unpersist()
        finally:
            new.unpersist()

    def _hour_starts(store: SegmentStore, spark: SparkSession, statistics: DataFrame, first: int,
                     epoch: int) -> dict[int, dict]:
        """The weights with which every hour from ``first`` on starts, by its time in seconds."""
        earlier = store.read(spark, "weights", before=epoch).where(F.col("hour") < F.timestamp_seconds(F.lit(first)))
        latest = earlier.groupBy("model").agg(F.max_by("weights", F.struct("batch_start", "version")).alias("w")).collect()
        weights = {m: np.zeros(width) for m in steps} | {r["model"]: np.asarray(r["w"], dtype=float) for r in latest}
        hours = sorted(r[0] for r in statistics.select("seconds").distinct().collect())
        starts = {hours[0]: dict(weights)}
        if len(hours) > 1:
            before_last = statistics.where(F.col("seconds") < hours[-1])
            following = dict(zip(hours, hours[1:]))
            for row in _hour_maps(before_last, steps, width).orderBy("seconds", "model").toLocalIterator():
                model, change = row["model"], np.asarray(row["map"], dtype=float).reshape(width, width + 1)
                weights[model] = apply_map(change, weights[model])
                starts.setdefault(following[row["seconds"]], {})[model] = weights[model]
        return starts

    return handle


def fold_weights(spark: SparkSession, out: str) -> DataFrame:
    """The newest weights and pre-training error of every model and 10-second batch."""
    return SegmentStore(out, _tables(WIDTH)).merged(spark, "weights").select(
        "model", "batch_start", "examples", "weights", "mse_before")


def predictions(examples: DataFrame, weights: DataFrame, model: str) -> DataFrame:
    """``w.x`` of every valid example with the weights after its own batch."""
    w = weights.where(F.col("model") == model).select("batch_start", "weights")
    dot = F.aggregate(F.zip_with("features", "weights", lambda a, b: a * b), F.lit(0.0),
                      lambda acc, v: acc + v)
    return (examples.where(F.col("reason").isNull()).join(w, "batch_start")
            .select("seq", "batch_start", "label", dot.alias("prediction")))
