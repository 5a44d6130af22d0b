"""Numeric row preparation jobs over ``failure_rows`` and ``label_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as FT
from tessera.sources.tables import read_table


def prepare_failure_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.failure_rows(read_table(spark, tables_dir, "failure_rows"))


def failure_signals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sensor reading judged alone: does it tell failing trucks from sound ones?"""
    return FT.failure_signals(read_table(spark, tables_dir, "failure_rows"))


def label_first_checked(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.label_first(read_table(spark, tables_dir, "label_lines"))


def label_first_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = label_first_checked(spark, tables_dir)
    return checked.where(F.col("reason").isNull()).select("label", "features")


def label_first_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = label_first_checked(spark, tables_dir)
    return checked.where(F.col("reason").isNotNull()).select("line", "reason")
