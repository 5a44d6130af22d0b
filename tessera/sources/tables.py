"""Reading the stored Parquet tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(tables_dir, name))


# Feed tables as read by both the batch and the streaming jobs.  Arrival times
# are read as instants (the stored values are UTC), so every computation on
# them is independent of the session time zone.
FEED_SCHEMA = "seq bigint, received_at timestamp, line string"


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A ``seq, received_at, line`` feed table with arrival times as UTC instants."""
    return spark.read.schema(FEED_SCHEMA).parquet(table_path(tables_dir, name))


def table_stream_path(tables_dir: str, name: str) -> str:
    """A glob matching exactly one stored table file, as a file-stream source needs a pattern
    or folder rather than a single file path."""
    return f"{tables_dir.rstrip('/')}/{name}.parque[t]"
