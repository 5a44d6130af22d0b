"""Mix sources to target weights: how often should each document be taken?

Every source gets a target size.  Its documents are taken ``target / size`` times: the whole
part of that rate for certain, the rest by dependent rounding.  Two documents at a time
exchange their fractions, weighted by size, until one of them is whole.  So a source's total
stays at its target to within one document, whatever the draw, and every document keeps its
rate on average.  Blocks of documents are rounded in parallel; the one document that each
block leaves undecided meets those of other blocks in a reduction tree.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import free_name, stored
from tessera.operators.numbering import global_row_number

BLOCK_ROWS = 2_000
FAN_IN = 256
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text_col: str):
    """Number of words, runs of anything but ASCII white space (null: 0)."""
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: Sequence[float], budget: float,
                   max_repeats: float) -> DataFrame:
    """``source, rank, n_docs, source_size, target`` from ``source, size`` rows.

    Weights repeat over the sources in code-point order, null last.  Together the targets make
    ``budget`` times all sizes; none exceeds ``max_repeats`` times its source's size, and what
    that leaves is shared by weight among the others until none is above.
    """
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_docs"))
    ranked = global_row_number(totals, [F.col("source").asc_nulls_last()], name="rank")
    shares = F.array(*[F.lit(float(w)) for w in weights])
    sources = stored(ranked.withColumn(
        "weight", F.element_at(shares, ((F.col("rank") - 1) % len(weights) + 1).cast("int"))), "sources")
    most = max_repeats * F.col("source_size")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    level, held = -1.0, None
    while True:  # each round holds the sources that the last level took to their limit
        at_limit = F.col("weight") * level >= most
        row = sources.agg(F.sum(F.when(at_limit, most).otherwise(0.0)).alias("full"),
                          F.sum(F.when(at_limit, 0.0).otherwise(F.col("weight"))).alias("open"),
                          F.sum(at_limit.cast("int")).alias("held")).first()
        if not row["open"] or row["held"] == held:
            break
        held, level = row["held"], (budget * total - row["full"]) / row["open"]
    target = F.least(F.col("weight") * level, most) if row["open"] else most
    return sources.select("source", "rank", "n_docs", "source_size", target.alias("target"))


def exchange(sizes: np.ndarray, rates: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, int]:
    """Round fractional rates to 0 or 1 in pairs, keeping the sum of size times rate.

    Returns the rates and the position of the one that may remain a fraction (-1: none).
    """
    rates = rates.copy()
    left = -1
    for i in range(len(rates)):
        if not 0 < rates[i] < 1:
            continue
        if left < 0:
            left = i
            continue
        ratio = sizes[i] / sizes[left]
        p, q = rates[left], rates[i]
        up, down = min(1 - p, q * ratio), min(p, (1 - q) * ratio)
        step = up if draws[i] * (up + down) < down else -down
        p, q = p + step, q - step / ratio
        rates[left], rates[i] = (round(x) if abs(x - round(x)) < 1e-12 else x for x in (p, q))
        if 0 < rates[i] < 1:
            left = i
        elif not 0 < rates[left] < 1:
            left = -1
    return rates, left


def _round_block(rows: pd.DataFrame) -> pd.DataFrame:
    # Large documents first: what stays undecided is then likely a small one.
    rows = rows.sort_values(["size", "draw"], ascending=[False, True], kind="stable")
    draws = rows["draw"].to_numpy()
    rate = rows["rest"].to_numpy(float)
    rates, left = exchange(rows["size"].to_numpy(float), rate, np.modf(draws * 1_000_003)[0])
    whole = np.where((rates > 0) & (rates < 1), 0, rates)
    rest = np.zeros(len(rows))
    if left >= 0:
        rest[left] = rates[left]
    return rows.assign(copies=rows["copies"] + whole.astype(np.int64), rest=rest)


def mix_sources(docs: DataFrame, size_col: str, id_col: str = "doc_id", source_col: str = "source",
                weights: Sequence[float] = (5, 2, 1), budget: float = 1.5, max_repeats: float = 2.0,
                seed: int = 7) -> DataFrame:
    """One row per document: ``<id_col>, size, source, source_size, target, copies``.

    ``copies`` is how often the mix takes the document.  Null sources are a source of their
    own; a null size counts as 0.  The draw depends on the seed, the id and the size alone, so
    a rerun takes the same documents; rows equal in both are interchangeable.
    """
    # Two passes follow; stored sizes spare the second one from counting words again.
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).cast("string").alias("source"),
                               F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("size")), "sizes")
    targets = source_targets(sized, weights, budget, max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("n_docs") / BLOCK_ROWS)
    draw = F.pmod(F.xxhash64("id", "size", F.lit(seed)), F.lit(1 << 52)) / F.lit(float(1 << 52))
    rates = (sized.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
             .withColumn("draw", draw)
             .withColumn("copies", F.floor(rate + F.lit(1e-12)))
             .withColumn("rest", F.when(F.col("size") > 0, F.greatest(rate - F.col("copies"), F.lit(0.0)))
                         .otherwise(0.0))
             .withColumn("block", F.floor(F.col("draw") * blocks))
             .select("id", "source", "size", "source_size", "target", "rank", "draw", "block", "copies", "rest"))
    schema = rates.schema
    level = stored(rates.groupBy("rank", "block").applyInPandas(_round_block, schema), "mix")
    settled = level.where("rest = 0")
    most = level.agg(F.max("block")).first()[0] or 0
    while most > 0:  # each level joins the leftovers of FAN_IN blocks
        most //= FAN_IN
        left = level.where("rest > 0").withColumn("block", F.floor(F.col("block") / FAN_IN))
        level = stored(left.groupBy("rank", "block").applyInPandas(_round_block, schema), "mix")
        settled = settled.unionByName(level.where("rest = 0"))
    # At most one document of each source is still undecided.
    last = level.where("rest > 0").withColumn(
        "copies", F.col("copies") + (F.pmod(F.xxhash64("id", F.lit(~seed)), F.lit(1 << 20))
                                     < F.col("rest") * (1 << 20)).cast("long"))
    return settled.unionByName(last).select(
        F.col("id").alias(id_col), "size", "source", "source_size", "target", "copies")


def take_mix(docs: DataFrame, text_col: str = "text", source_col: str = "source", **options) -> DataFrame:
    """The documents that the mix takes, each repeated as often as it is taken; columns stay.

    Rows equal in every column share one decision.
    """
    key, size = free_name(docs.columns, "row_key"), free_name(docs.columns, "mix_size")
    copies = free_name(docs.columns, "copies")
    keyed = docs.withColumn(key, F.md5(F.to_json(F.struct(*[F.col(f"`{c}`") for c in docs.columns]))))
    units = (keyed.select(key, F.col(source_col).alias("source"), word_count(text_col).alias("n"))
             .groupBy(key, "source").agg(F.sum("n").alias(size)))
    taken = (mix_sources(units, size, key, "source", **options).where("copies > 0")
             .select(key, F.col("copies").alias(copies)))
    joined = keyed.join(taken, key)
    return (joined.withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies).cast("int"))))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))
