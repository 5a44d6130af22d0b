"""Writing tables, quarantines, text exports and models.

Writers never replace an existing folder: a job writes into a new folder of
its own run (see ``tessera.session.run_folder``), and a path that already
exists is an error.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STATUS = "status"


def write_checked(parsed: DataFrame, folder: str, reason: str = "reason") -> None:
    """Write parsed rows once, split by status into ``valid`` and ``quarantine``.

    One pass over the input produces both the clean table and the
    quarantine; readers prune to the partition they need.
    """
    (parsed.withColumn(STATUS, F.when(F.col(reason).isNull(), "valid").otherwise("quarantine"))
     .write.mode("errorifexists").partitionBy(STATUS).parquet(folder))


def read_status(spark: SparkSession, folder: str, status: str) -> DataFrame:
    """Rows of one status written by :func:`write_checked` (partition pruned)."""
    return spark.read.parquet(folder).where(F.col(STATUS) == status).drop(STATUS)


def write_table(df: DataFrame, folder: str) -> DataFrame:
    """Write a Parquet table and return it read back (lineage cut)."""
    df.write.mode("errorifexists").parquet(folder)
    return df.sparkSession.read.parquet(folder)


def stamped(folder: str, when: datetime | None = None) -> str:
    """``folder`` with a ``yyyyMMddHHmmss`` suffix, as the export jobs name their output."""
    when = when or datetime.now(timezone.utc)
    return f"{folder.rstrip('/')}{when.strftime('%Y%m%d%H%M%S')}"


def write_text(df: DataFrame, folder: str, value: Column | None = None,
               single_file: bool = False, compression: str | None = None) -> None:
    """Write one text line per row.

    ``value`` builds the line (default: the single string column).  With
    ``single_file`` the final, already computed lines pass through one
    writer task; use it only for outputs that other tools need as one file.
    """
    lines = df.select((value if value is not None else F.col(df.columns[0])).alias("value"))
    if single_file:
        lines = lines.coalesce(1)
    writer = lines.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    writer.text(folder)


def vector_text(values: Column, sep: str = ",") -> Column:
    """An array of numbers as one delimited string."""
    return F.array_join(F.transform(values, lambda v: v.cast("string")), sep)
