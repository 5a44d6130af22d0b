"""Frequent words of an endless stream of texts, in bounded memory.

Every micro-batch is reduced to at most ``1 / error`` counters: if there are more words, the count of the
first one too many is taken off all of them, and those that reach 0 are dropped.  Each unit taken off
a word goes with one off so many others that no count ever falls short by more than ``error`` times the
number of all words.  Summaries keep this promise when they are added up and reduced again, so the stored
tables merge them in any order.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.text import word_count
from tessera.streaming.store import SegmentStore, Table

ALL = "all"  # kind of the one row with the number of all words and what was taken off
WORD = "word"


def reduce_counts(rows: DataFrame, counters: int) -> DataFrame:
    """Add up ``kind, word, n, short`` rows and keep at most ``counters`` words."""
    summed = rows.groupBy("kind", "word").agg(F.sum("n").alias("n"), F.sum("short").alias("short"))
    largest = summed.where(F.col("kind") == WORD).orderBy(F.desc("n"), "word").limit(counters + 1)
    surplus = largest.agg(F.when(F.count("*") > counters, F.min("n")).otherwise(0).alias("surplus"))  # one row
    off = F.when(F.col("kind") == WORD, F.col("surplus")).otherwise(0)
    return (summed.crossJoin(F.broadcast(surplus)).where((F.col("kind") == ALL) | (F.col("n") > F.col("surplus")))
            .select("kind", "word", (F.col("n") - off).alias("n"),
                    (F.col("short") + F.when(F.col("kind") == ALL, F.col("surplus")).otherwise(0)).alias("short")))


def word_store(folder: str, error: float, fan: int = 8) -> SegmentStore:
    """The stored summaries of one stream; ``error`` must stay the same for its whole life."""
    counters = math.ceil(1 / error)
    table = Table("kind string, word string, n long, short long", ("word",), lambda rows: reduce_counts(rows, counters))
    return SegmentStore(folder, {"words": table}, fan)


def word_handler(store: SegmentStore):
    """Per micro-batch of ``path, text`` rows: store its reduced word counts."""

    def handle(batch: DataFrame, epoch: int) -> None:
        counts = word_count(batch).select(F.lit(WORD).alias("kind"), "word", "n", F.lit(0).cast("long").alias("short")).persist()
        try:
            total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n")).select(
                F.lit(ALL).alias("kind"), F.lit(None).cast("string").alias("word"), "n", F.lit(0).cast("long").alias("short"))
            store.commit(epoch, {"words": store.tables["words"].merge(counts.union(total))})
        finally:
            counts.unpersist()

    return handle


def frequent_words(spark: SparkSession, store: SegmentStore, share: float) -> DataFrame:
    """``word, n, error``: all words that make up at least ``share`` of the stream.

    ``n`` is never below the true count, and above it by at most ``error``.
    """
    rows = store.merged(spark, "words")
    whole = rows.where(F.col("kind") == ALL).select(F.col("n").alias("total"), F.col("short").alias("error"))  # at most one row
    return (rows.where(F.col("kind") == WORD).crossJoin(F.broadcast(whole))
            .select("word", (F.col("n") + F.col("error")).alias("n"), "error", "total")
            .where(F.col("n") >= share * F.col("total")).drop("total"))
