"""Face-image jobs over ``face_images``: grey vectors and principal components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import images as I
from tessera.operators import vectors as V
from tessera.session import run_folder
from tessera.sources.sinks import vector_text, write_text
from tessera.sources.tables import read_table

COMPONENTS = 10


def decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.image_vectors(read_table(spark, tables_dir, "face_images"))


def image_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode every image to 2,500 grey levels; undecodable files go to the quarantine."""
    folder = run_folder(spark, "images")
    decoded(spark, tables_dir).write.mode("errorifexists").parquet(folder)
    stored = spark.read.parquet(folder)
    return stored.where(F.col("reason").isNull()).select("path", "features")


def image_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded(spark, tables_dir).where(F.col("reason").isNotNull()).select("path", "reason")


def image_components(spark: SparkSession, tables_dir: str, k: int = COMPONENTS) -> DataFrame:
    """Centre the image vectors, reduce them to k principal components, write them as text."""
    vectors = image_vectors(spark, tables_dir)
    n = vectors.count()
    centred = V.center(vectors)
    dec = V.decompose(centred, max(1, min(k, n - 1)))
    reduced = dec.project(centred).select("path", "features")
    folder = run_folder(spark, "image-components")
    reduced.write.mode("errorifexists").parquet(f"{folder}/reduced")
    stored = spark.read.parquet(f"{folder}/reduced")
    write_text(stored, f"{folder}/text",
               F.concat_ws(",", F.col("path"), vector_text(F.col("features"), " ")))
    return stored
