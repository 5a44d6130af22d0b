"""Streaming jobs: purchase batches and buyer totals, online regression of examples.

Each job reads its table as a stream (``availableNow``: every file present,
then stop), keeps its state in a checkpoint under the shared folder, and
returns the published result table.  Given a ``state_folder``, a job keeps its
state there and, started again, goes on with the files that have come since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder
from tessera.sources.tables import read_feed, table_stream_path
from tessera.streaming import purchases as SP
from tessera.streaming import regression as SR
from tessera.streaming import words as SW

# Files that one micro-batch reads at most.
FILES_PER_BATCH = 100


def _purchase_job(spark: SparkSession, tables_dir: str, name: str, handler_factory, fold,
                  state_folder: str | None, files: int = FILES_PER_BATCH) -> DataFrame:
    folder = state_folder or run_folder(spark, name)
    feed = SP.feed_stream(spark, table_stream_path(tables_dir, "purchase_feed"), files)
    SP.run_batches(feed, handler_factory(f"{folder}/out"), f"{folder}/checkpoint", parse=SP.checked_stream)
    return fold(spark, f"{folder}/out")


def stream_purchase_preview(spark: SparkSession, tables_dir: str, state_folder: str | None = None) -> DataFrame:
    return _purchase_job(spark, tables_dir, "stream-preview", SP.preview_handler, SP.fold_preview, state_folder)


def stream_batch_summary(spark: SparkSession, tables_dir: str, state_folder: str | None = None) -> DataFrame:
    return _purchase_job(spark, tables_dir, "stream-summary", SP.summary_handler, SP.fold_summaries, state_folder)


def stream_user_totals(spark: SparkSession, tables_dir: str, state_folder: str | None = None) -> DataFrame:
    return _purchase_job(spark, tables_dir, "stream-totals", SP.totals_handler, SP.fold_totals, state_folder)


def stream_purchase_store(spark: SparkSession, tables_dir: str, state_folder: str | None = None) -> DataFrame:
    """Land the feed in stored tables of purchases and bad lines, each seq once, and reconcile it by hour."""
    folder = state_folder or run_folder(spark, "purchase-store")
    feed = SP.feed_stream(spark, table_stream_path(tables_dir, "purchase_feed"), FILES_PER_BATCH)
    store = SP.feed_store(f"{folder}/tables")
    SP.run_raw_batches(SP.checked_stream(feed), SP.feed_handler(store), f"{folder}/checkpoint")
    return SP.reconcile_feed(spark, store)


def stream_frequent_words(spark: SparkSession, tables_dir: str, share: float = 0.001, error: float = 0.0001,
                          state_folder: str | None = None) -> DataFrame:
    """Words that make up at least ``share`` of all posts so far, from summaries of bounded size."""
    folder = state_folder or run_folder(spark, "frequent-words")
    arriving = (spark.readStream.schema("path string, text string").option("maxFilesPerTrigger", FILES_PER_BATCH)
                .parquet(table_stream_path(tables_dir, "posts")))
    store = SW.word_store(f"{folder}/tables", error)
    SP.run_raw_batches(arriving, SW.word_handler(store), f"{folder}/checkpoint")
    return SW.frequent_words(spark, store, share)


# ---- online regression -------------------------------------------------------

MONITOR_STEPS = {"step_0.01": 0.01, "step_1.0": 1.0}


def _example_job(spark: SparkSession, tables_dir: str, name: str, steps: dict, state_folder: str | None = None):
    folder = state_folder or run_folder(spark, name)
    feed = SP.feed_stream(spark, table_stream_path(tables_dir, "example_feed"), FILES_PER_BATCH)
    examples = SR.checked_examples(feed)
    SP.run_batches(examples, SR.regression_handler(spark, f"{folder}/out", steps),
                   f"{folder}/checkpoint")
    return SR.fold_weights(spark, f"{folder}/out")


def stream_regression(spark: SparkSession, tables_dir: str, step: float = 0.01,
                      state_folder: str | None = None) -> DataFrame:
    weights = _example_job(spark, tables_dir, "stream-regression", {"online": step}, state_folder)
    return weights.select("batch_start", "examples", "weights")


def stream_predict(spark: SparkSession, tables_dir: str, step: float = 0.01) -> DataFrame:
    """Each example scored with the weights after training on its own batch."""
    weights = _example_job(spark, tables_dir, "stream-predict", {"online": step})
    examples = SR.checked_examples(read_feed(spark, tables_dir, "example_feed").dropDuplicates(["seq"]))
    return SR.predictions(examples, weights, "online")


def stream_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two step sizes, each scored on a batch before training on it."""
    weights = _example_job(spark, tables_dir, "stream-monitor", MONITOR_STEPS)
    mse = F.when(F.col("mse_before").isNotNull() & ~F.isnan("mse_before")
                 & (F.col("mse_before") != float("inf")), F.col("mse_before"))
    return weights.select("batch_start", "model", mse.alias("mse"), F.sqrt(mse).alias("rmse"))
