"""Readers for raw files: lines, folders, headerless delimited text, corpora, images.

Every reader takes explicit paths and returns a DataFrame with a fixed
schema; nothing is inferred.  Delimited readers fail fast on malformed rows
unless ``mode='PERMISSIVE'`` is asked for, which keeps them in a
``_corrupt_record`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_lines(spark: SparkSession, paths) -> DataFrame:
    """One row (``value``) per text line of the given files or folders."""
    return spark.read.text(paths)


def read_directory(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` (compressed or not) as one data set, with its path."""
    return (spark.read.option("recursiveFileLookup", "true").text(folder)
            .select(F.col("_metadata.file_path").alias("path"), "value"))


def union_sources(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Several text sources appended, duplicates kept (one multi-path read)."""
    return spark.read.text(paths)


def read_delimited(spark: SparkSession, path, sep: str = ",", columns: int | None = None,
                   mode: str = "FAILFAST") -> DataFrame:
    """A headerless delimited file as string columns ``_c0 .. _cN``."""
    reader = spark.read.option("header", "false").option("sep", sep).option("mode", mode)
    if columns:
        fields = [T.StructField(f"_c{i}", T.StringType()) for i in range(columns)]
        if mode == "PERMISSIVE":
            fields.append(T.StructField("_corrupt_record", T.StringType()))
        reader = reader.schema(T.StructType(fields))
    return reader.csv(path)


PURCHASE_SCHEMA = "user string, product string, price decimal(18,2)"
RATING_SCHEMA = "user_id long, film_id long, rating double, rated_at long"


def read_purchases(spark: SparkSession, path, mode: str = "FAILFAST") -> DataFrame:
    """``user,product,price`` lines without a header."""
    return spark.read.schema(PURCHASE_SCHEMA).option("mode", mode).csv(path)


def read_ratings(spark: SparkSession, path, mode: str = "FAILFAST") -> DataFrame:
    """Tab-separated ``user, film, rating, time`` lines."""
    return spark.read.schema(RATING_SCHEMA).option("sep", "\t").option("mode", mode).csv(path)


def read_titles(spark: SparkSession, path) -> DataFrame:
    """Pipe-separated catalogue lines; the first two fields are the film id and title."""
    raw = spark.read.option("sep", "|").option("header", "false").csv(path)
    return raw.select(F.col("_c0").cast("long").alias("film_id"), F.col("_c1").alias("title"))


def read_corpus(spark: SparkSession, pattern: str) -> DataFrame:
    """One row per file: ``path``, ``topic`` (the parent folder, URL-decoded) and ``text``.

    ``wholetext`` must be passed to ``text()`` itself; empty files give no row.
    """
    files = spark.read.text(pattern, wholetext=True)
    path = F.col("_metadata.file_path")
    parts = F.split(path, "/")
    topic = F.url_decode(F.element_at(parts, -2))
    return files.select(path.alias("path"), topic.alias("topic"), F.col("value").alias("text"))


def read_image_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Image files as ``path, modification_time, length, content`` (Spark's binary source)."""
    return spark.read.format("binaryFile").load(pattern)


def sql_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``df`` as a temporary view and run a query over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def save_tokens(docs: DataFrame, folder: str) -> None:
    """Store tokenised documents (``array<string>`` column) for later jobs."""
    docs.write.mode("errorifexists").parquet(folder)


def load_tokens(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(folder)
