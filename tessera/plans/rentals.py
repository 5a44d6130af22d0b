"""Rental regression jobs over ``hourly_rentals``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_uniform
from tessera.operators import features as FT
from tessera.operators import gradient as G
from tessera.operators.metrics import regression_metrics
from tessera.sources.tables import read_table

WIDTH = 9
ITERATION_GRID = (5, 10, 15, 30, 50)


def rental_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.rental_features(read_table(spark, tables_dir, "hourly_rentals"))


def _split(spark: SparkSession, tables_dir: str, seed: int = 42):
    rows = rental_features(spark, tables_dir).withColumn(
        "is_test", keyed_uniform(seed, F.col("instant")) >= F.lit(0.8))
    train = rows.where(~F.col("is_test"))
    test = rows.where(F.col("is_test"))
    means, stds = FT.fit_scaler(train, WIDTH)
    scale = FT.scale(F.col("features"), means, stds)
    return train.withColumn("features", scale), test.withColumn("features", scale)


def _fit(train: DataFrame, iterations: int) -> G.LinearFit:
    return G.gradient_descent(G.expand(train, WIDTH), WIDTH, "squared", iterations, [(1.0, 0.0)])[0]


def rental_linear_model(spark: SparkSession, tables_dir: str, iterations: int = 50) -> DataFrame:
    train, _ = _split(spark, tables_dir)
    return G.weight_table(spark, _fit(train, iterations).weights)


def rental_regression(spark: SparkSession, tables_dir: str,
                      grid=ITERATION_GRID) -> DataFrame:
    """Held-out MSE and RMSE per iteration count, from one run with snapshots.

    A fit with fewer iterations is a prefix of the longest run, so one run
    gives every grid point.
    """
    train, test = _split(spark, tables_dir)
    fit = _fit(train, max(grid))
    out = None
    for n in grid:
        w = fit.weights_at(n)
        pred = test.select("label", G.score(F.col("features"), w, "squared").alias("prediction"))
        m = regression_metrics(pred).select(F.lit(n).cast("int").alias("iterations"), "mse", "rmse")
        out = m if out is None else out.unionByName(m)
    return out
