"""Explicit-feedback matrix factorisation (ALS) with 64-bit ids.

``pyspark.ml`` ALS stores int ids, so users and films are first mapped to
dense 0-based indices (distributed numbering, no driver dictionary) and
mapped back on output.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.inner_products import largest_products
from tessera.operators.numbering import dense_index, global_row_number


class IndexedRatings:
    """Ratings with int ``u``/``f`` ids for ALS and the two id dictionaries.

    ALS places and seeds its factors by id.  Ids are therefore always mapped to their rank, so
    predictions depend on the order of the ids, not on how large they are.
    """

    def __init__(self, ratings: DataFrame, users: DataFrame | None = None, films: DataFrame | None = None):
        """``users`` and ``films`` are the dictionaries stored with a saved model; by default they are made."""
        self.users = users if users is not None else dense_index(ratings, "user_id", "u")
        self.films = films if films is not None else dense_index(ratings, "film_id", "f")
        self.rows = ratings.join(self.users, "user_id").join(self.films, "film_id")

    def index_pairs(self, pairs: DataFrame) -> DataFrame:
        """Pairs whose user and film are both known get their indices; others drop."""
        return pairs.join(self.users, "user_id").join(self.films, "film_id")


def fit_als(indexed: IndexedRatings, rank: int, iterations: int, reg: float = 0.01,
            seed: int = 42) -> ALSModel:
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, seed=seed, userCol="u", itemCol="f",
              ratingCol="rating", implicitPrefs=False, nonnegative=False, coldStartStrategy="drop")
    return als.fit(indexed.rows.select("u", "f", "rating"))


def predict(model: ALSModel, indexed_pairs: DataFrame) -> DataFrame:
    """Predicted rating per known pair (unknown ids are dropped)."""
    return model.transform(indexed_pairs).withColumn("prediction", F.col("prediction").cast("double"))


def factor_tables(model: ALSModel, indexed: IndexedRatings) -> tuple[DataFrame, DataFrame]:
    feats = F.col("features").cast("array<double>").alias("features")
    users = (model.userFactors.join(indexed.users, F.col("id") == F.col("u")).select("user_id", feats))
    films = (model.itemFactors.join(indexed.films, F.col("id") == F.col("f")).select("film_id", feats))
    return users, films


def recommend_for_users(model: ALSModel, indexed: IndexedRatings, k: int = 3,
                        users: DataFrame | None = None) -> DataFrame:
    """The k highest predicted films per user, ties to the smaller id.

    ``users`` (a ``user_id`` column) limits the work to those users.
    """
    wanted, films = factor_tables(model, indexed)
    if users is not None:
        wanted = wanted.join(users.select("user_id").distinct(), "user_id", "left_semi")
    return _best(wanted, "user_id", films, "film_id", k).select("user_id", "rank", "film_id", "score")


def recommend_for_films(model: ALSModel, indexed: IndexedRatings, k: int = 3,
                        films: DataFrame | None = None) -> DataFrame:
    """The k users with the highest predicted rating for every film (or for ``films``), ties to the smaller id."""
    users, wanted = factor_tables(model, indexed)
    if films is not None:
        wanted = wanted.join(films.select("film_id").distinct(), "film_id", "left_semi")
    return _best(wanted, "film_id", users, "user_id", k).select("film_id", "rank", "user_id", "score")


def _best(wanted: DataFrame, query: str, offered: DataFrame, item: str, k: int,
          without: DataFrame | None = None) -> DataFrame:
    """The k ``item`` ids with the highest predicted rating for every ``query`` id."""
    if without is not None:
        without = without.select(F.col(query).alias("query"), F.col(item).alias("item"))
    found = largest_products(wanted.withColumnRenamed(query, "query"), offered.withColumnRenamed(item, "item"), k, without)
    return found.withColumnsRenamed({"query": query, "item": item})


def recommend_unrated(users: DataFrame, films: DataFrame, ratings: DataFrame, k: int = 3) -> DataFrame:
    """The k highest predicted films per user among those the user hasn't rated: ``user_id, rank, film_id, score, rated``.

    ``users`` and ``films`` are factor tables; ties go to the smaller film id.
    """
    rated = ratings.groupBy("user_id").agg(F.count_distinct("film_id").alias("rated"))
    return (_best(users, "user_id", films, "film_id", k, ratings).join(rated, "user_id")
            .select("user_id", "rank", "film_id", "score", "rated"))


def most_rated_unrated(ratings: DataFrame, k: int = 10) -> DataFrame:
    """``user_id, rank, film_id``: the k most rated films that each user hasn't rated, ties to the smaller id.

    They are among the first ``k + rated`` films of the one list of most rated films, so each
    user meets only that many.
    """
    counts = ratings.groupBy("film_id").agg(F.count("*").alias("n"))
    places = global_row_number(counts, [F.desc("n"), F.col("film_id")], name="place").select("place", "film_id")
    rated = ratings.groupBy("user_id").agg(F.count("*").alias("rated"))
    near = rated.select("user_id", F.explode(F.sequence(F.lit(1), F.col("rated") + k)).alias("place"))
    unrated = (near.join(places, "place")
               .join(ratings.select("user_id", "film_id"), ["user_id", "film_id"], "left_anti"))
    order = Window.partitionBy("user_id").orderBy("place")
    return (unrated.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("user_id", "rank", "film_id"))


def mean_average_precision(lists: DataFrame, relevant: DataFrame, k: int = 10) -> DataFrame:
    """``users, map`` of ranked lists (``user_id, rank, film_id``) against the ``relevant`` pairs.

    A user's average precision is the sum of the precision at each hit, divided by k or the
    number of relevant films, if smaller.  Users without a hit count as 0.
    """
    order = Window.partitionBy("user_id").orderBy("rank")
    hits = (lists.join(relevant.select("user_id", "film_id"), ["user_id", "film_id"], "left_semi")
            .withColumn("nth", F.row_number().over(order))
            .groupBy("user_id").agg(F.sum(F.col("nth") / F.col("rank")).alias("total")))
    wanted = relevant.groupBy("user_id").agg(F.least(F.count("*"), F.lit(k)).alias("most"))
    return wanted.join(hits, "user_id", "left").agg(
        F.count("*").alias("users"), F.avg(F.coalesce("total", F.lit(0.0)) / F.col("most")).alias("map"))
