"""Parsing the labelled ``example_feed`` as a table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.examples import parse_example_lines
from tessera.session import run_folder
from tessera.sources.sinks import read_status, write_checked
from tessera.sources.tables import read_feed


def checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = read_feed(spark, tables_dir, "example_feed").dropDuplicates(["seq"])
    return parse_example_lines(feed)


def parse_examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid examples (seq counted once); malformed lines are written to the quarantine."""
    folder = run_folder(spark, "examples")
    write_checked(checked(spark, tables_dir), folder)
    return read_status(spark, folder, "valid").select("seq", "received_at", "label", "features")


def example_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checked(spark, tables_dir).where(F.col("reason").isNotNull()).select("seq", "line", "reason")
