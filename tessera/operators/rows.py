"""Row selection helpers: largest rows in tuple order and a keyed preview."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def top_rows(df: DataFrame, cols: list[str], k: int) -> DataFrame:
    """The k largest rows in the tuple order of ``cols`` (a per-task top-k, then a merge)."""
    return df.orderBy(*[F.desc(c) for c in cols]).limit(k)


def preview(df: DataFrame, key: str, n: int = 10) -> DataFrame:
    """The first n rows in ``key`` order, so a preview is the same on every run."""
    return df.orderBy(F.asc(key)).limit(n)
