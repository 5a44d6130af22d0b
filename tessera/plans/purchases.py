"""Purchase report jobs over the ``purchase_feed`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import purchases as P
from tessera.session import run_folder
from tessera.sources.sinks import read_status, write_checked, write_table
from tessera.sources.tables import read_feed


def parsed_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed with one row per seq and the parse columns added."""
    feed = read_feed(spark, tables_dir, "purchase_feed")
    return P.parse_purchase_lines(P.distinct_seq(feed))


def purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid purchases, computed lazily (no table written)."""
    return P.valid_purchases(parsed_feed(spark, tables_dir))


def parse_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every feed line; write purchases and quarantine; return the purchases.

    One pass writes both outputs, partitioned by status; the returned frame
    reads the ``valid`` partition back.
    """
    folder = run_folder(spark, "purchases")
    write_checked(parsed_feed(spark, tables_dir), folder)
    return P.valid_purchases(read_status(spark, folder, "valid"))


def purchase_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed lines that failed validation, one per seq, with the reason."""
    return P.quarantined(parsed_feed(spark, tables_dir))


def purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over all valid purchases; bad lines are written to the quarantine."""
    return P.purchase_summary(parse_purchases(spark, tables_dir))


def product_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.product_popularity(purchases(spark, tables_dir))


def bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products the same people buy."""
    return P.bought_together(parse_purchases(spark, tables_dir))


def approx_hourly_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.approx_hourly_buyers(purchases(spark, tables_dir))


def buyers_by_period(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """How many different people bought within any run of hours.

    Hourly summaries are stored first (in ``folder``, which must not exist yet); they alone answer every period.
    """
    hourly = write_table(P.hourly_sketches(purchases(spark, tables_dir)), folder or run_folder(spark, "hourly-buyers"))
    return P.buyers_of_periods(hourly)


def best_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The single most purchased product, ties to the smallest name."""
    pop = P.product_popularity(purchases(spark, tables_dir))
    return pop.orderBy(F.desc("n"), F.asc("product")).limit(1)
