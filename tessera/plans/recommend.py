"""Recommender jobs over ``film_ratings``: fit, save, predict, recommend and evaluate."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.recommendation import ALSModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import recommend as RC
from tessera.operators import vectors as V
from tessera.operators.metrics import regression_metrics
from tessera.operators.ratings import attach_titles
from tessera.operators.rows import top_rows
from tessera.plans.ratings import current, ratings_split
from tessera.session import run_folder
from tessera.sources.sinks import write_table
from tessera.sources.tables import read_table

RANK, ITERATIONS, REG = 3, 5, 0.01


def _fit_saved(spark: SparkSession, indexed: RC.IndexedRatings, rank: int, iterations: int,
               folder: str) -> ALSModel:
    """Fit, save and reload the model, so scoring uses the stored copy."""
    model = RC.fit_als(indexed, rank, iterations, REG)
    model.write().save(f"{folder}/model")
    return ALSModel.load(f"{folder}/model")


def film_recommender(spark: SparkSession, tables_dir: str, probe=(196, 242),
                     folder: str | None = None) -> DataFrame:
    """Rank-3 ALS on all current ratings; writes model, ids, factor tables and an error report.

    ``folder`` must not exist yet; by default the run makes its own.
    """
    folder = folder or run_folder(spark, "recommender")
    ratings = current(spark, tables_dir)
    ratings.write.mode("errorifexists").parquet(f"{folder}/ratings")
    ratings = spark.read.parquet(f"{folder}/ratings")
    indexed = RC.IndexedRatings(ratings)
    model = _fit_saved(spark, indexed, RANK, ITERATIONS, folder)
    indexed.users.write.mode("errorifexists").parquet(f"{folder}/user_ids")
    indexed.films.write.mode("errorifexists").parquet(f"{folder}/film_ids")
    users, films = RC.factor_tables(model, indexed)
    users.write.mode("errorifexists").parquet(f"{folder}/user_factors")
    films.write.mode("errorifexists").parquet(f"{folder}/film_factors")
    scored = RC.predict(model, indexed.rows).select("user_id", "film_id", "rating", "prediction")
    scored.write.mode("errorifexists").parquet(f"{folder}/predictions")
    scored = spark.read.parquet(f"{folder}/predictions")
    report = regression_metrics(scored.withColumnRenamed("rating", "label"))
    pair = spark.createDataFrame([probe], "user_id long, film_id long")
    probe_pred = RC.predict(model, indexed.index_pairs(pair)).agg(F.max("prediction").alias("probe_prediction"))
    report.unionByName(probe_pred, allowMissingColumns=True).write.mode("errorifexists").parquet(f"{folder}/report")
    return scored


def top_prediction_pairs(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k largest (prediction, rating) pairs of the recommender, with their keys."""
    indexed = RC.IndexedRatings(current(spark, tables_dir))
    model = RC.fit_als(indexed, RANK, ITERATIONS, REG)
    scored = RC.predict(model, indexed.rows).select("user_id", "film_id", "prediction", "rating")
    return top_rows(scored, ["prediction", "rating", "user_id", "film_id"], k)


def recommend_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    indexed = RC.IndexedRatings(current(spark, tables_dir))
    model = RC.fit_als(indexed, RANK, ITERATIONS, REG)
    return RC.recommend_for_users(model, indexed, k)


def recommend_from_saved(spark: SparkSession, tables_dir: str, k: int = 3, probe=(196, 242),
                         folder: str | None = None) -> DataFrame:
    """k films with titles that each user hasn't rated yet, from the model saved in ``folder``.

    Nothing is trained if ``folder`` is given; else :func:`film_recommender` saves a model first.
    The predicted rating of the ``probe`` pair, null if either id is unknown, is written as a report.
    """
    if folder is None:
        folder = run_folder(spark, "recommender")
        film_recommender(spark, tables_dir, probe, folder)
    model = ALSModel.load(f"{folder}/model")
    ratings = current(spark, tables_dir)
    indexed = RC.IndexedRatings(ratings, *(spark.read.parquet(f"{folder}/{name}") for name in ("user_ids", "film_ids")))
    pair = spark.createDataFrame([probe], "user_id long, film_id long")
    (RC.predict(model, indexed.index_pairs(pair)).agg(F.max("prediction").alias("prediction"))
     .write.mode("errorifexists").parquet(run_folder(spark, "predicted-pair")))
    factors = (spark.read.parquet(f"{folder}/{side}_factors") for side in ("user", "film"))
    best = RC.recommend_unrated(*factors, ratings, k)
    return attach_titles(best, read_table(spark, tables_dir, "film_titles")).select(
        "user_id", "rank", "film_id", "title", "score", "rated")


def recommend_users_for_films(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The k users with the highest predicted rating for every film."""
    indexed = RC.IndexedRatings(current(spark, tables_dir))
    model = RC.fit_als(indexed, RANK, ITERATIONS, REG)
    return RC.recommend_for_films(model, indexed, k)


def recommender_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit on the train split; score test pairs whose user and film occur in train."""
    split = ratings_split(spark, tables_dir)
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    indexed = RC.IndexedRatings(train)
    model = RC.fit_als(indexed, RANK, ITERATIONS, REG)
    known = indexed.index_pairs(test)
    scored = RC.predict(model, known).withColumnRenamed("rating", "label")
    return regression_metrics(scored)


def ranking_quality(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Mean average precision on held-out ratings: the recommender against the most rated films."""
    split = write_table(ratings_split(spark, tables_dir), run_folder(spark, "ratings-split"))
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").join(train.select("user_id"), "user_id", "left_semi")
    indexed = RC.IndexedRatings(train)
    model = RC.fit_als(indexed, RANK, ITERATIONS, REG)
    lists = {"recommender": RC.recommend_unrated(*RC.factor_tables(model, indexed), train, k), "most_rated": RC.most_rated_unrated(train, k)}
    parts = [RC.mean_average_precision(ranked, test, k).select(F.lit(name).alias("model"), "users", "map")
             for name, ranked in lists.items()]
    return parts[0].unionByName(parts[1])


def film_groups(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """All films grouped by their rank-5 factors, with titles and genres to see what a group means."""
    ratings = current(spark, tables_dir)
    indexed = RC.IndexedRatings(ratings)
    _, films = RC.factor_tables(RC.fit_als(indexed, 5, 10, REG), indexed)
    films = write_table(films, run_folder(spark, "film-factors"))
    _, grouped = V.kmeans(films, k)
    counts = ratings.groupBy("film_id").agg(F.count("*").alias("ratings"))
    titles = read_table(spark, tables_dir, "film_titles").select("film_id", "title", "genres")
    return (grouped.join(counts, "film_id").join(titles, "film_id", "left")
            .select("film_id", "title", "genres", "ratings", F.col("features").alias("factors"), "cluster", "distance"))


def film_factor_elbow(spark: SparkSession, tables_dir: str, ks=(2, 3, 5, 10, 20)) -> DataFrame:
    """k-means cost of rank-5 film factors for several k, over one cached factor table.

    The fits are independent, so they are submitted from driver threads and
    Spark runs their jobs side by side.
    """
    indexed = RC.IndexedRatings(current(spark, tables_dir))
    model = RC.fit_als(indexed, 5, 10, REG)
    _, films = RC.factor_tables(model, indexed)
    films = films.cache()

    def cost(k: int) -> tuple[int, float]:
        fit, _ = V.kmeans(films, k)
        return int(k), V.clustering_cost(films, fit.clusterCenters())

    try:
        with ThreadPoolExecutor(max_workers=len(ks)) as pool:
            rows = list(pool.map(cost, ks))
    finally:
        films.unpersist()
    return spark.createDataFrame(rows, "k int, wcss double")


def factor_components(spark: SparkSession, tables_dir: str, rank: int = 15, k: int = 5) -> DataFrame:
    """Rank-15 user factors: principal components with their singular values.

    Writes the component matrix as CSV (a row per factor, a column per
    component) and the projected user factors.
    """
    folder = run_folder(spark, "factor-components")
    indexed = RC.IndexedRatings(current(spark, tables_dir))
    model = RC.fit_als(indexed, rank, 5, REG)
    users, _ = RC.factor_tables(model, indexed)
    users.write.mode("errorifexists").parquet(f"{folder}/user_factors")
    users = spark.read.parquet(f"{folder}/user_factors")
    dec = V.decompose(users, k)
    dec.project(users).write.mode("errorifexists").parquet(f"{folder}/projected")
    loadings = V.loading_table(spark, dec.components)
    matrix = loadings.groupBy("feature").pivot("component", list(range(1, dec.k + 1))).agg(F.first("loading"))
    matrix.orderBy("feature").drop("feature").coalesce(1).write.mode("errorifexists").csv(f"{folder}/components")
    sigma = dec.singular_values()
    rows = [(c + 1, float(sigma[c]), [float(v) for v in dec.components[:, c]]) for c in range(dec.k)]
    return spark.createDataFrame(rows, "component int, sigma double, loadings array<double>")
