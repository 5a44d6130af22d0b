"""Rating logs: validation, the current rating per pair, lookups and splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_uniform
from tessera.operators.numbering import global_row_number, running_totals


def rating_reason(ratings: DataFrame) -> DataFrame:
    """Add ``reason``: null for a rating from 1 to 5, else why it is rejected."""
    r = F.col("rating")
    reason = F.when(r.isNull(), "missing_rating").when((r < 1) | (r > 5), "rating_out_of_range")
    return ratings.withColumn("reason", reason)


def current_ratings(valid: DataFrame) -> DataFrame:
    """One rating per (user_id, film_id): the latest ``rated_at`` (null oldest), then the highest.

    A partial hash aggregate on the pair key; the pair is never a hot key even
    when one film is.
    """
    latest = F.max(F.struct(
        F.col("rated_at").isNotNull().alias("has_time"),
        F.coalesce(F.col("rated_at"), F.lit(0)).alias("t"),
        F.col("rating").alias("r"),
        F.col("rated_at").alias("rated_at")))
    return (valid.groupBy("user_id", "film_id").agg(latest.alias("m"))
            .select("user_id", "film_id",
                    F.col("m.r").cast("double").alias("rating"),
                    F.col("m.rated_at").alias("rated_at")))


def user_ratings(ratings: DataFrame, user_id: int = 196) -> DataFrame:
    return ratings.where(F.col("user_id") == F.lit(user_id)).select("film_id", "rating", "rated_at")


def attach_titles(ratings: DataFrame, titles: DataFrame) -> DataFrame:
    """Left join to the catalogue; a film without a title row keeps a null title.

    Catalyst broadcasts the catalogue only when its estimated size is below
    the broadcast threshold; otherwise a shuffle join runs.
    """
    return ratings.join(titles.select("film_id", "title"), "film_id", "left")


def top_rated(rated: DataFrame, k: int = 10) -> DataFrame:
    """Each user's k best ratings (rating desc, newest first, then film id)."""
    order = Window.partitionBy("user_id").orderBy(
        F.desc("rating"), F.desc_nulls_last("rated_at"), F.asc("film_id"))
    return (rated.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "film_id", "title", "rating"))


def hash_split(ratings: DataFrame, keys: list[str], seed: int = 42, test_share: float = 0.2,
               name: str = "split") -> DataFrame:
    """``test`` when MD5(seed:key...) / 2^32 >= 1 - test_share, else ``train``."""
    u = keyed_uniform(seed, *[F.col(k) for k in keys])
    return ratings.withColumn(name, F.when(u >= F.lit(1.0 - test_share), "test").otherwise("train"))


def per_user_holdout(ratings: DataFrame, start: int = 1, stop: int = 10,
                     max_test: int = 0) -> DataFrame:
    """Ratings numbered ``start``..``stop`` in each user's time order are test.

    Positions come from one global numbering in (user, time, film) order,
    range-partitioned so that a user with a huge share of the ratings is split
    over many tasks; a user's position is its global number minus the number
    of the user's first row.  With ``max_test > 0`` the test rows are capped in
    (user_id, position) order with a running total of test rows per user.
    """
    order = ["user_id", F.asc_nulls_first("rated_at"), "film_id"]
    numbered = global_row_number(ratings, order, name="_rn")
    firsts = numbered.groupBy("user_id").agg(F.min("_rn").alias("_first"))
    numbered = (numbered.join(firsts, "user_id")
                .withColumn("position", (F.col("_rn") - F.col("_first") + 1).cast("int"))
                .drop("_rn", "_first"))
    in_range = (F.col("position") >= start) & (F.col("position") <= stop)
    if max_test <= 0:
        return numbered.select("user_id", "film_id", "rating", "position",
                               F.when(in_range, "test").otherwise("train").alias("split"))
    per_user = (numbered.where(in_range).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("n_test")))
    before = (running_totals(per_user, ["user_id"], ["n_test"])
              .select("user_id", (F.col("cum_n_test") - F.col("n_test")).alias("before")))
    joined = numbered.join(before, "user_id", "left")
    rank_in_test = F.col("before") + F.col("position") - F.lit(start) + 1
    is_test = in_range & (rank_in_test <= max_test)
    return joined.select("user_id", "film_id", "rating", "position",
                         F.when(is_test, "test").otherwise("train").alias("split"))


def k_fold(ratings: DataFrame, k: int = 5, order: list[str] | None = None) -> DataFrame:
    """Contiguous folds 1..k in ``order``; the first N mod k folds get one extra row.

    N is the largest row number, read from the checkpointed numbering rather
    than by recomputing the input.
    """
    order = order or ["user_id", "film_id"]
    numbered = global_row_number(ratings, order, name="_rn")
    n = numbered.agg(F.max("_rn").alias("n")).first()["n"] or 0
    q, m = divmod(n, k)
    r = F.col("_rn") - 1
    big = F.lit((q + 1) * m)
    fold = F.when(r < big, F.floor(r / F.lit(q + 1)) + 1)
    if q > 0:
        fold = fold.otherwise(F.lit(m) + F.floor((r - big) / F.lit(q)) + 1)
    return numbered.withColumn("fold", fold.cast("int")).drop("_rn")
