"""Rating jobs over ``film_ratings`` and ``film_titles``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ratings as R
from tessera.session import run_folder
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table


def checked_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "film_ratings").select(
        "user_id", "film_id", "rating", "rated_at")
    return R.rating_reason(raw)


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current ratings, computed lazily.

    The validity test is written as a range predicate so that it reaches the
    Parquet scan as a pushed filter.
    """
    raw = read_table(spark, tables_dir, "film_ratings").select(
        "user_id", "film_id", "rating", "rated_at")
    return R.current_ratings(raw.where(F.col("rating").between(1, 5)))


def parse_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid ratings, write the current ratings, return them."""
    folder = run_folder(spark, "ratings")
    checked = checked_ratings(spark, tables_dir)
    checked.where(F.col("reason").isNotNull()).write.mode("errorifexists").parquet(f"{folder}/quarantine")
    valid = checked.where(F.col("reason").isNull())
    return write_table(R.current_ratings(valid), f"{folder}/current")


def rating_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked_ratings(spark, tables_dir).where(F.col("reason").isNotNull())


def user_ratings(spark: SparkSession, tables_dir: str, user_id: int = 196) -> DataFrame:
    return R.user_ratings(current(spark, tables_dir), user_id)


def _titled(spark: SparkSession, tables_dir: str) -> DataFrame:
    titles = read_table(spark, tables_dir, "film_titles")
    return R.attach_titles(current(spark, tables_dir), titles)


def attach_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _titled(spark, tables_dir).select("user_id", "film_id", "rating", "title")


def top_rated_films(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return R.top_rated(_titled(spark, tables_dir), k)


def distinct_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = read_table(spark, tables_dir, "film_ratings")
    return raw.select("user_id", "film_id", "rating").distinct()


def ratings_split(spark: SparkSession, tables_dir: str, seed: int = 42,
                  test_share: float = 0.2) -> DataFrame:
    split = R.hash_split(current(spark, tables_dir), ["user_id", "film_id"], seed, test_share)
    return split.select("user_id", "film_id", "rating", "split")


def per_user_holdout(spark: SparkSession, tables_dir: str, start: int = 1, stop: int = 10,
                     max_test: int = 0) -> DataFrame:
    return R.per_user_holdout(current(spark, tables_dir), start, stop, max_test)


def k_fold_ratings(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    folds = R.k_fold(current(spark, tables_dir), k)
    return folds.select("user_id", "film_id", "rating", "fold")
