"""Purchase streams: batch heads, per-batch summaries and running buyer totals.

The feed is read with ``readStream`` and an explicit schema, so any file,
Kafka or socket source with the same columns can stand in.  A batch is the
10-second interval of ``received_at``.  Rows that are sent twice count once, and
late rows count in the batch of their arrival time, however late they come.

Results are kept in segment stores (see ``tessera.streaming.store``): a batch
replayed after a failure replaces, never adds to, its output, and the number of
files stays small however long a stream runs.  A 10-second batch that receives
late rows in a later micro-batch is recomputed from its partial aggregates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators import purchases as P
from tessera.streaming.delivery import deliver_once, hour_of, in_hours
from tessera.streaming.store import SegmentStore, Table

FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType(), False),
    T.StructField("received_at", T.TimestampType(), False),
    T.StructField("line", T.StringType(), False),
])

BATCH_SECONDS = 10


def feed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                fmt: str = "parquet") -> DataFrame:
    """The feed as a streaming DataFrame (one row per received line)."""
    reader = spark.readStream.schema(FEED_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source)


def checked_stream(feed: DataFrame) -> DataFrame:
    """The feed's rows, parsed, with ``batch_start``."""
    parsed = P.parse_purchase_lines(feed)
    return parsed.withColumn("batch_start", P.batch_start(F.col("received_at"), BATCH_SECONDS))


def run_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
                processing_time: str | None = None, parse: Callable[[DataFrame], DataFrame] | None = None):
    """Start a ``foreachBatch`` query and, for ``available_now``, wait until it is done.

    The handler gets every ``seq`` of the stream once.  The checkpoint folder also keeps which
    ones it has had, so a query that starts again on it goes on where it stopped.  ``parse``, such as
    :func:`checked_stream`, is applied once repeated rows are dropped.
    """
    return run_raw_batches(stream, deliver_once(handler, f"{checkpoint}/delivered", parse), checkpoint, available_now,
                           processing_time)


def run_raw_batches(stream: DataFrame, handler, checkpoint: str, available_now: bool = True,
                    processing_time: str | None = None):
    """Like :func:`run_batches`, for a handler that sees every row as it came, repeats included."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---- batch heads -------------------------------------------------------------

def _heads(n: int) -> dict[str, Table]:
    def smallest(rows: DataFrame) -> DataFrame:
        order = Window.partitionBy("batch_start").orderBy("seq")
        return rows.withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") <= n).drop("_rn")

    schema = "batch_start timestamp, seq long, user string, product string, price decimal(18,2)"
    return {"heads": Table(schema, ("batch_start", "seq"), smallest)}


def preview_handler(out: str, n: int = 10, show: bool = False):
    """Per micro-batch: the n smallest valid seqs of every 10-second batch it touches."""
    tables = _heads(n)
    store = SegmentStore(out, tables)

    def handle(batch: DataFrame, epoch: int) -> None:
        valid = batch.where(F.col("reason").isNull()).select("batch_start", "seq", "user", "product", "price")
        head = tables["heads"].merge(valid)
        store.commit(epoch, {"heads": head})
        if show:
            head.orderBy("batch_start", "seq").show(n, truncate=False)

    return handle


def fold_preview(spark: SparkSession, out: str, n: int = 10) -> DataFrame:
    """Published heads: across micro-batches, the n smallest seqs per batch."""
    return SegmentStore(out, _heads(n)).merged(spark, "heads")


# ---- per-batch summaries -----------------------------------------------------

SUMMARY_COLUMNS = ["batch_start", "purchases", "users", "revenue", "top_product", "top_n"]


def _add_partials(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour", "batch_start", "user", "product").agg(
        F.sum("n").alias("n"), F.sum("revenue").cast("decimal(28,2)").alias("revenue"))


def _newest(rows: DataFrame) -> DataFrame:
    rest = [*SUMMARY_COLUMNS[1:], "version"]
    latest = rows.groupBy("batch_start").agg(F.max_by(F.struct(*rest), "version").alias("s"))
    return latest.select("batch_start", *[F.col(f"s.{c}").alias(c) for c in rest])


SUMMARY_TABLES = {
    "partials": Table("hour timestamp, batch_start timestamp, user string, product string, n long, revenue decimal(28,2)",
                      ("hour", "batch_start", "user", "product"), _add_partials),
    "summaries": Table("batch_start timestamp, purchases long, users long, revenue decimal(18,2), top_product string, "
                       "top_n long, version long", ("batch_start",), _newest),
    "quarantine": Table("seq long, received_at timestamp, line string, reason string", ("received_at", "seq")),
}


def summary_handler(out: str):
    """Per micro-batch: store partial counts, then publish the summaries of the batches it touched.

    Bad lines go to the table ``quarantine`` with the reason.  Partials are kept per (10-second batch,
    user, product); invalid rows mark their batch with a count of 0.  The touched batches are
    re-summarised from all their partials, late rows included.
    """
    store = SegmentStore(out, SUMMARY_TABLES)

    def handle(batch: DataFrame, epoch: int) -> None:
        valid = F.col("reason").isNull()
        partial = (batch.withColumn("hour", hour_of("batch_start")).groupBy("hour", "batch_start", "user", "product")
                   .agg(F.count(F.when(valid, 1)).alias("n"),
                        F.sum(F.when(valid, F.col("price"))).cast("decimal(28,2)").alias("revenue"))).persist()
        try:
            earlier = in_hours(store.read(batch.sparkSession, "partials", before=epoch), partial)
            touched = earlier.join(partial.select("batch_start").distinct(), "batch_start", "left_semi").persist()
            try:
                summaries = summarize_partials(partial.unionByName(touched))
                store.commit(epoch, {"partials": partial, "quarantine": P.quarantined(batch),
                                     "summaries": summaries.withColumn("version", F.lit(epoch).cast("long"))})
            finally:
                touched.unpersist()
        finally:
            partial.unpersist()

    return handle


def summarize_partials(parts: DataFrame) -> DataFrame:
    """One summary row per 10-second batch from partial (batch, user, product) counts."""
    totals = parts.groupBy("batch_start").agg(F.sum("n").alias("purchases"), F.sum("revenue").alias("revenue"))
    real = parts.where(F.col("n") > 0)
    buyers = real.select("batch_start", "user").distinct().groupBy("batch_start").agg(F.count("*").alias("users"))
    popularity = real.groupBy("batch_start", "product").agg(F.sum("n").alias("n"))
    order = F.struct((-F.col("n")).alias("neg_n"), F.col("product"))
    top = popularity.groupBy("batch_start").agg(
        F.min_by("product", order).alias("top_product"), F.max("n").alias("top_n"))
    stacked = (totals.unionByName(buyers, allowMissingColumns=True)
               .unionByName(top, allowMissingColumns=True))
    folded = stacked.groupBy("batch_start").agg(
        F.max("purchases").alias("purchases"), F.max("users").alias("users"),
        F.max("revenue").alias("revenue"), F.max("top_product").alias("top_product"),
        F.max("top_n").alias("top_n"))
    return folded.select(
        "batch_start",
        F.coalesce("purchases", F.lit(0)).cast("bigint").alias("purchases"),
        F.coalesce("users", F.lit(0)).cast("bigint").alias("users"),
        F.coalesce("revenue", F.lit(0)).cast(P.MONEY).alias("revenue"),
        "top_product",
        F.coalesce("top_n", F.lit(0)).cast("bigint").alias("top_n"))


def fold_summaries(spark: SparkSession, out: str) -> DataFrame:
    """The newest published summary of every 10-second batch."""
    return SegmentStore(out, SUMMARY_TABLES).merged(spark, "summaries").select(*SUMMARY_COLUMNS)


# ---- running totals per buyer ------------------------------------------------

def _add_totals(rows: DataFrame) -> DataFrame:
    return rows.groupBy("user").agg(F.sum("purchases").cast("bigint").alias("purchases"),
                                    F.sum("revenue").cast(P.MONEY).alias("revenue"))


TOTALS_TABLES = {"totals": Table("user string, purchases long, revenue decimal(18,2)", ("user",), _add_totals)}


def totals_handler(out: str):
    """Per micro-batch: what each of its users bought in it."""
    store = SegmentStore(out, TOTALS_TABLES)

    def handle(batch: DataFrame, epoch: int) -> None:
        valid = batch.where(F.col("reason").isNull())
        store.commit(epoch, {"totals": _add_totals(valid.select(
            "user", F.lit(1).alias("purchases"), F.col("price").alias("revenue")))})

    return handle


def fold_totals(spark: SparkSession, out: str) -> DataFrame:
    """Every user's totals over all micro-batches so far."""
    return SegmentStore(out, TOTALS_TABLES).merged(spark, "totals")


# ---- the stored feed ---------------------------------------------------------

def _add_deliveries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour").agg(F.sum("delivered").cast("bigint").alias("delivered"))


FEED_TABLES = {
    "purchases": Table("hour timestamp, seq long, received_at timestamp, user string, product string, price decimal(18,2)",
                       ("hour", "seq")),
    "quarantine": Table("hour timestamp, seq long, received_at timestamp, line string, reason string", ("hour", "seq")),
    "deliveries": Table("hour timestamp, delivered long", ("hour",), _add_deliveries),
}


def feed_store(out: str, fan: int = 8) -> SegmentStore:
    """The tables in which :func:`feed_handler` lands the purchase feed."""
    return SegmentStore(out, FEED_TABLES, fan)


def feed_handler(store: SegmentStore):
    """Per micro-batch: land each new seq as a purchase or, with its line and reason, in quarantine.

    Needs every row as it came (:func:`run_raw_batches`), as it also counts what was delivered.  The
    stored tables themselves tell which seqs are new, so they can't disagree with a separate list.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        spark, rows = batch.sparkSession, batch.withColumn("hour", hour_of())
        deliveries = rows.groupBy("hour").agg(F.count("*").alias("delivered")).persist()
        fresh = rows.dropDuplicates(["seq"])
        for name in ("purchases", "quarantine"):
            seen = in_hours(store.read(spark, name, before=epoch), deliveries)
            fresh = fresh.join(seen.select("seq"), "seq", "left_anti")
        fresh = fresh.persist()
        try:
            valid = F.col("reason").isNull()
            store.commit(epoch, {
                "purchases": fresh.where(valid).select("hour", "seq", "received_at", "user", "product", "price"),
                "quarantine": fresh.where(~valid).select("hour", "seq", "received_at", "line", "reason"),
                "deliveries": deliveries})
        finally:
            fresh.unpersist()
            deliveries.unpersist()

    return handle


def reconcile_feed(spark: SparkSession, store: SegmentStore) -> DataFrame:
    """One row per hour: feed rows delivered, purchases and bad lines stored, and the stored revenue."""
    parts = [store.read(spark, "deliveries"),
             store.read(spark, "purchases").groupBy("hour").agg(F.count("*").alias("purchases"), F.sum("price").alias("revenue")),
             store.read(spark, "quarantine").groupBy("hour").agg(F.count("*").alias("quarantined"))]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)

    def total(name: str, kind: str = "bigint"):
        return F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)

    return stacked.groupBy("hour").agg(total("delivered"), total("purchases"), total("quarantined"), total("revenue", P.MONEY))


# ---- other sources -----------------------------------------------------------

def line_stream(spark: SparkSession, source: str, fmt: str = "text", host: str | None = None,
                port: int | None = None) -> DataFrame:
    """Text lines as a stream: new files of a folder, or a TCP socket (``fmt='socket'``)."""
    if fmt == "socket":
        return spark.readStream.format("socket").option("host", host).option("port", port).load()
    return spark.readStream.text(source)
