"""Labelled examples ``label<TAB>x1,x2,...`` from a feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import NUMBER, first_invalid


def finite(col):
    return col.isNotNull() & ~F.isnan(col) & (F.abs(col) != float("inf"))


def parse_example_lines(feed: DataFrame, width: int = 100) -> DataFrame:
    """Add ``label, features`` and ``reason`` (null for a valid line).

    Exactly one tab; a finite decimal label; exactly ``width`` comma-separated
    finite decimal features.  NaN, infinity and empty pieces are invalid.
    """
    staged = feed.withColumn("_parts", F.split(F.col("line"), "\t", -1))
    label_text = F.get(F.col("_parts"), 0)
    staged = (staged.withColumn("_label", F.when(label_text.rlike(NUMBER), label_text.try_cast("double")))
              .withColumn("_pieces", F.split(F.get(F.col("_parts"), 1), ",", -1)))
    staged = staged.withColumn("_values", F.transform(
        "_pieces", lambda p: F.when(p.rlike(NUMBER), p.try_cast("double"))))
    label, values = F.col("_label"), F.col("_values")
    reason = first_invalid(
        (F.size("_parts") != 2, "tab_count"),
        (~finite(label), "bad_label"),
        (F.size("_pieces") != width, "feature_count"),
        (F.exists(values, lambda v: ~finite(v)), "bad_feature"),
    )
    staged = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return staged.select(*[F.col(c) for c in feed.columns],
                         F.when(ok, label).alias("label"),
                         F.when(ok, values).alias("features"),
                         F.col("reason"))
