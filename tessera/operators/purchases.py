"""Purchase events: parsing, validation and the purchase report.

A feed line is ``user,product,price``.  Parsing is pure column expressions,
so the same functions serve batch tables and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.parsing import PLAIN_DECIMAL, field, first_invalid, strip_ws
from tessera.session import checkpoint_root

# Price with at most two significant decimal places (trailing zeros allowed).
PRICE_TWO_PLACES = r"^[+-]?[0-9]+(\.[0-9]{1,2}0*)?$"

MONEY = "decimal(18,2)"


def parse_purchase_lines(feed: DataFrame, line: str = "line") -> DataFrame:
    """Add ``user, product, price`` and ``reason`` (null for a valid line).

    A valid line has exactly three comma-separated fields; each is trimmed;
    user and product are non-empty; the price is a plain, non-negative
    decimal with no non-zero digit after the second decimal place.  Quotes are
    not interpreted.
    """
    # Staged selects: the split and each trimmed field are computed once per
    # row and then referenced (Catalyst keeps a non-cheap expression that is
    # used several times in its own projection).
    staged = (feed.withColumn("_parts", F.split(F.col(line), ",", -1))
              .withColumn("_nf", F.size("_parts"))
              .withColumn("_user", strip_ws(field(F.col("_parts"), 0)))
              .withColumn("_product", strip_ws(field(F.col("_parts"), 1)))
              .withColumn("_price_text", strip_ws(field(F.col("_parts"), 2))))
    staged = staged.withColumn("_price", F.col("_price_text").try_cast(MONEY))
    user, product, price_text, price = (F.col("_user"), F.col("_product"),
                                        F.col("_price_text"), F.col("_price"))
    reason = first_invalid(
        (F.col("_nf") != 3, "field_count"),
        (user == "", "empty_user"),
        (product == "", "empty_product"),
        (~price_text.rlike(PLAIN_DECIMAL), "bad_price"),
        (~price_text.rlike(PRICE_TWO_PLACES), "price_precision"),
        (price.isNull(), "price_range"),
        (price < 0, "negative_price"),
    )
    staged = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return staged.select(
        *[F.col(c) for c in feed.columns],
        F.when(ok, user).alias("user"),
        F.when(ok, product).alias("product"),
        F.when(ok, price).alias("price"),
        F.col("reason"),
    )


def distinct_seq(feed: DataFrame) -> DataFrame:
    """Rows delivered twice share their seq and are identical; keep one."""
    return feed.dropDuplicates(["seq"])


def valid_purchases(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(
        "seq", "received_at", "user", "product", "price")


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("seq", "received_at", "line", "reason")


def product_popularity(purchases: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Number of purchases per product (and per extra grouping keys)."""
    keys = keys or []
    return purchases.groupBy(*keys, "product").agg(F.count(F.lit(1)).alias("n"))


def purchase_summary(purchases: DataFrame, keys: list[str] | None = None,
                     groups: DataFrame | None = None) -> DataFrame:
    """Purchases, distinct buyers, revenue and best seller, per group of ``keys``.

    Without keys the result is one row, also for no purchases.  ``groups``
    (one column per key) lists groups that must appear even without a valid
    purchase.  One linear plan: the purchases are aggregated to (user,
    product) pairs, one rollup over the pairs gives both the per-product rows
    and the group totals, and one fold picks the totals and the best seller
    (most purchases, ties to the smallest product).  No branch is computed
    twice and no join is needed.
    """
    keys = keys or []
    pairs = purchases.groupBy(*keys, "user", "product").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("revenue"))
    rolled = (pairs.rollup(*keys, "product")
              .agg(F.sum("n").alias("n"), F.sum("revenue").alias("revenue"),
                   F.count_distinct("user").alias("users"), F.grouping_id().alias("level"))
              .where(F.col("level") <= 1))
    if groups is not None:
        rolled = rolled.unionByName(groups.select(*keys).distinct(), allowMissingColumns=True)
    is_product = F.col("level") == 0
    is_total = F.col("level") == 1
    # Product rows order by (-n, product); other rows never win (n >= 1 for products).
    order = F.when(is_product, F.struct((-F.col("n")).alias("a"), F.col("product").alias("b"))) \
        .otherwise(F.struct(F.lit(1).cast("bigint").alias("a"), F.lit(None).cast("string").alias("b")))
    folded = rolled.groupBy(*keys).agg(
        F.max(F.when(is_total, F.col("n"))).alias("purchases"),
        F.max(F.when(is_total, F.col("users"))).alias("users"),
        F.max(F.when(is_total, F.col("revenue"))).alias("revenue"),
        F.min_by(F.when(is_product, F.col("product")), order).alias("top_product"),
        F.max(F.when(is_product, F.col("n"))).alias("top_n"))
    return folded.select(
        *keys,
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("revenue", F.lit(0)).cast(MONEY).alias("revenue"),
        F.col("top_product"),
        F.coalesce("top_n", F.lit(0)).cast("bigint").alias("top_n"))


def bought_together(purchases: DataFrame) -> DataFrame:
    """Common buyers and lift of every pair of products that somebody bought both of.

    Buyers count once per product, so a person adds at most one row per pair, however often
    they buy.  Lift compares the common buyers with those expected if purchases were independent.
    """
    checkpoint_root(purchases.sparkSession)
    bought = purchases.select("user", "product").distinct().checkpoint()  # read four times below
    n_users = bought.agg(F.count_distinct("user")).first()[0]
    pairs = (bought.withColumnRenamed("product", "product_a")
             .join(bought.withColumnRenamed("product", "product_b"), "user")
             .where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("buyers")))
    each = bought.groupBy("product").agg(F.count("*").alias("n"))
    return (pairs.join(each.toDF("product_a", "a"), "product_a").join(each.toDF("product_b", "b"), "product_b")
            .select("product_a", "product_b", "buyers",
                    (F.col("buyers") * F.lit(float(n_users)) / (F.col("a").cast("double") * F.col("b"))).alias("lift")))


def approx_hourly_buyers(purchases: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Purchases and HyperLogLog++ distinct buyers per hour of arrival (UTC hours)."""
    return (purchases
            .groupBy(batch_start(F.col("received_at"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("purchases"),
                 F.approx_count_distinct("user", rsd).cast("double").alias("approx_users")))


def hourly_sketches(purchases: DataFrame, precision: int = 14) -> DataFrame:
    """``hour, purchases, users``: one row per hour, its buyers as a sketch of at most ``2 ** precision`` bytes or so.

    Sketches of several hours can be united, so a buyer of two hours counts once.
    """
    return (purchases.groupBy(batch_start(F.col("received_at"), 3600).alias("hour"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.hll_sketch_agg("user", precision).alias("users")))


def buyers_of_periods(sketches: DataFrame) -> DataFrame:
    """Purchases and approximate distinct buyers of every run of hours, from hourly sketches alone.

    Every first hour meets the hours from it on; a running union then answers all its periods in one pass.
    """
    first = sketches.select(F.col("hour").alias("first_hour"))
    later = first.join(sketches, F.col("hour") >= F.col("first_hour"))
    so_far = Window.partitionBy("first_hour").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return later.select(
        "first_hour", F.col("hour").alias("last_hour"), F.sum("purchases").over(so_far).alias("purchases"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(so_far)).cast("double").alias("approx_users"))


def batch_start(ts: Column, seconds: int = 10) -> Column:
    """``ts`` truncated down to a multiple of ``seconds`` since the epoch.

    Arithmetic on the instant's microseconds, so the session time zone does
    not move the boundaries (``date_trunc`` would use it).  A zoneless
    timestamp is first read in the session time zone.
    """
    micros = F.unix_micros(ts.cast("timestamp"))
    step = seconds * 1_000_000
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(step)))
