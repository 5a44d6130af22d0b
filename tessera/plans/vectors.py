"""Keyed-vector jobs over ``vector_lines``: parse, centre, decompose, project, cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import vectors as V
from tessera.session import run_folder
from tessera.sources.sinks import stamped, vector_text, write_table, write_text
from tessera.sources.tables import read_table

SVD_K = 300
PCA_K = 10
CLUSTERS = 100


def keyed(spark: SparkSession, tables_dir: str):
    return V.keyed_vectors(read_table(spark, tables_dir, "vector_lines").select("line"))


def write_id_list(rows: DataFrame, folder: str) -> None:
    """``key,id`` lines as one text file, for tools that map ids back to keys (unordered)."""
    write_text(rows, folder,
               F.concat_ws(",", F.col("key"), F.col("id").cast("string")), single_file=True)


def parse_keyed_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse and check the vector lines; write the id list and quarantine; return the rows."""
    rows, quarantine, _ = keyed(spark, tables_dir)
    folder = run_folder(spark, "keyed-vectors")
    quarantine.write.mode("errorifexists").parquet(f"{folder}/quarantine")
    rows.write.mode("errorifexists").parquet(f"{folder}/rows")
    stored = spark.read.parquet(f"{folder}/rows")
    write_id_list(stored, f"{folder}/ids")
    return stored


def vector_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed(spark, tables_dir)[1]


def matrix_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, _, width = keyed(spark, tables_dir)
    return rows.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(width).cast("int").alias("cols"))


def center_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The centred vectors.  Lines are parsed once: every later pass reads the stored rows."""
    rows = write_table(keyed(spark, tables_dir)[0], f"{run_folder(spark, 'parsed-vectors')}/rows")
    return V.center(rows).select("key", "id", "features")


def vector_svd(spark: SparkSession, tables_dir: str, k: int = SVD_K) -> DataFrame:
    centred = center_vectors(spark, tables_dir)
    dec = V.decompose(centred, k)
    sigma = np.sort(dec.projected_lengths(centred))[::-1]
    return spark.createDataFrame([(i + 1, float(s)) for i, s in enumerate(sigma)], "i int, sigma double")


def vector_pca(spark: SparkSession, tables_dir: str, k: int = PCA_K) -> DataFrame:
    # Centring first keeps the covariance accumulation free of cancellation.
    return V.loading_table(spark, V.decompose(center_vectors(spark, tables_dir), k).components)


def project_vectors(spark: SparkSession, tables_dir: str, k: int = SVD_K) -> DataFrame:
    centred = center_vectors(spark, tables_dir)
    dec = V.decompose(centred, k)
    return dec.project(centred).select("key", "id", "features")


def kmeans_vectors(spark: SparkSession, tables_dir: str, k: int = CLUSTERS) -> DataFrame:
    projected = project_vectors(spark, tables_dir)
    _, assigned = V.kmeans(projected, k)
    return assigned.select("key", "cluster", "distance")


def reduce_and_cluster(spark: SparkSession, input_dir: str, model_path: str,
                       k_svd: int = SVD_K, k_clusters: int = CLUSTERS,
                       output_root: str | None = None, center: bool = True) -> DataFrame:
    """The cluster batch job on a folder of keyed-vector text files.

    Every file of ``input_dir`` (compressed or not) is one data set.  Writes
    the id list as one text file, the projections as text in a time-stamped
    folder, and the k-means model to ``model_path``.  The basis always comes
    from centred rows; ``center=False`` projects the rows as read, which only
    shifts every projection by the same vector.
    """
    lines = (spark.read.option("recursiveFileLookup", "true").text(input_dir)
             .withColumnRenamed("value", "line"))
    rows, quarantine, _ = V.keyed_vectors(lines)
    out = output_root or run_folder(spark, "reduce-and-cluster")
    rows.write.mode("errorifexists").parquet(f"{out}/rows")
    stored = spark.read.parquet(f"{out}/rows")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    write_id_list(stored, f"{out}/ids")
    centred = V.center(stored)
    dec = V.decompose(centred, k_svd)
    projected = dec.project(centred if center else stored).select("key", "id", "features")
    projected.write.mode("errorifexists").parquet(f"{out}/projected")
    projected = spark.read.parquet(f"{out}/projected")
    write_text(projected, stamped(f"{out}/projection-"),
               F.concat_ws(",", F.col("key"), F.col("id").cast("string"),
                           vector_text(F.col("features"), "|")))
    model, assigned = V.kmeans(projected, k_clusters)
    model.write().save(model_path)
    return assigned.select("key", "id", "features", "cluster")
