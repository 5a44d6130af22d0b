"""From raw documents to training sequences: language, copies, secrets, mix, packing.

Each stage takes ``(spark, docs, tables_dir)``.  All but the last return documents with the
columns they got.  ``run`` writes every stage's result to the shared folder and reads it back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import fit_language_model, keep_identified
from tessera.llm.mixing import take_mix
from tessera.llm.near_duplicates import drop_near_duplicates
from tessera.llm.packing import pack
from tessera.llm.secrets import redact_secrets
from tessera.llm.texts import stored
from tessera.sources.tables import read_table


def identified_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are mostly in one known language."""
    return keep_identified(docs, fit_language_model(docs))


def without_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return drop_near_duplicates(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep all documents, with live secrets masked."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each source's documents as often as its target weight asks."""
    return take_mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token pieces of full training sequences."""
    return pack(docs)


STAGES = [
    ("language", identified_language),
    ("near_duplicates", without_copies),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("pack", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages, one after another, on the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
