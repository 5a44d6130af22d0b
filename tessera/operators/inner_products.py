"""The items with the largest inner product for every query vector, exactly and without comparing all pairs.

Items are sorted by length, longest first, and read in blocks.  No item of a block can score more than
the query's length times that of the block's first item.  So a query is finished as soon as this bound
falls below the worst of its k best items, and all later blocks are skipped.

The items are sent to every task in slices of at most ``slice_items``.  With more than one slice, the
queries take their best items so far from slice to slice.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.numbering import global_row_number
from tessera.session import run_folder
from tessera.sources.sinks import write_table

BLOCK = 2048
QUERIES = 256


@dataclass
class Items:
    """Item vectors, longest first."""

    ids: np.ndarray
    vectors: np.ndarray

    def __post_init__(self):
        lengths = np.sqrt((self.vectors ** 2).sum(axis=1))
        order = np.lexsort((self.ids, -lengths))
        self.ids, self.vectors, self.lengths = self.ids[order], self.vectors[order], lengths[order]
        self.by_id = np.argsort(self.ids)

    def places(self, ids: np.ndarray) -> np.ndarray:
        """Where the given items are, in order; unknown ids are left out."""
        if not len(self.ids) or not len(ids):
            return np.zeros(0, np.int64)
        at = self.by_id[np.minimum(np.searchsorted(self.ids, ids, sorter=self.by_id), len(self.ids) - 1)]
        return np.sort(at[self.ids[at] == ids])


def search(items: Items, queries: np.ndarray, k: int, without: list[np.ndarray], best: list[list[tuple]] | None = None,
           block: int = BLOCK) -> tuple[list[list[tuple]], int]:
    """For each query its k best ``(-score, id)``, best first, ties to the smaller id; and how many blocks were read.

    ``without`` holds the places of items that a query must not get, ``best`` what it has found elsewhere.
    """
    best = best or [[] for _ in queries]
    length = np.sqrt((queries ** 2).sum(axis=1)) * (1 + 1e-9)
    worst = np.array([-b[-1][0] if len(b) == k else -np.inf for b in best])
    read = 0
    for start in range(0, len(items.ids), block):
        open_ = np.flatnonzero(length * items.lengths[start] >= worst)
        if not len(open_):
            break
        read += len(open_)
        part = items.vectors[start:start + block]
        # Added component by component, so that equal vectors get exactly equal scores.
        scores = np.zeros((len(open_), len(part)))
        for j in range(part.shape[1]):
            scores += queries[open_, j, None] * part[:, j]
        for i, q in enumerate(open_):
            low, high = np.searchsorted(without[q], (start, start + len(part)))
            scores[i, without[q][low:high] - start] = -np.inf
        least = worst[open_]
        if len(part) > k:
            least = np.maximum(least, np.partition(scores, -k, axis=1)[:, -k])
        for i, q in enumerate(open_):
            found = np.flatnonzero((scores[i] >= least[i]) & (scores[i] > -np.inf))
            if len(found):
                best[q] = sorted([*best[q], *zip((-scores[i, found]).tolist(), items.ids[start + found].tolist())])[:k]
                worst[q] = -best[q][-1][0] if len(best[q]) == k else -np.inf
    return best, read


def _collected(items: DataFrame) -> Items:
    table = items.select("item", "features").toArrow().combine_chunks()
    if not table.num_rows:
        return Items(np.zeros(0, np.int64), np.zeros((0, 1)))
    values = pa.concat_arrays(table.column("features").chunks).flatten().to_numpy(zero_copy_only=False)
    return Items(table.column("item").to_numpy(), values.reshape(table.num_rows, -1).astype(float))


def _improve(state: DataFrame, items: Items, k: int) -> DataFrame:
    """One slice of items for all queries."""
    shared = state.sparkSession.sparkContext.broadcast(items)
    found_type = pa.list_(pa.struct([("loss", pa.float64()), ("item", pa.int64())]))

    def run(batches):
        own = shared.value
        for batch in batches:
            for start in range(0, batch.num_rows, QUERIES):
                rows = batch.slice(start, QUERIES)
                queries = rows.column("features").flatten().to_numpy(zero_copy_only=False).reshape(rows.num_rows, -1)
                without = [own.places(np.asarray(w.as_py() or [], np.int64)) for w in rows.column("without")]
                best = [[(b["loss"], b["item"]) for b in found.as_py() or []] for found in rows.column("best")]
                best, _ = search(own, queries.astype(float), k, without, best)
                found = pa.array([[{"loss": s, "item": i} for s, i in b] for b in best], found_type)
                yield pa.RecordBatch.from_arrays([*rows.columns[:3], found], names=["query", "features", "without", "best"])

    return state.mapInArrow(run, state.schema)


def largest_products(queries: DataFrame, items: DataFrame, k: int, without: DataFrame | None = None,
                     slice_items: int = 1_000_000) -> DataFrame:
    """``query, rank, item, score``: for every query the k items with the largest inner product.

    ``queries`` has ``query`` and ``features``, ``items`` has ``item`` and ``features``; both ids are 64-bit.
    Pairs of ``without`` (``query, item``) are left out.  Ties go to the smaller item.  A query with fewer
    than k items gets all of them.
    """
    state = queries.select(F.col("query").cast("long").alias("query"), F.col("features").cast("array<double>").alias("features"))
    if without is None:
        state = state.withColumn("without", F.lit(None).cast("array<long>"))
    else:
        known = without.groupBy("query").agg(F.collect_set(F.col("item").cast("long")).alias("without"))
        state = state.join(known, "query", "left").select("query", "features", "without")
    state = state.withColumn("best", F.lit(None).cast("array<struct<loss: double, item: long>>"))
    items = items.select(F.col("item").cast("long").alias("item"), F.col("features").cast("array<double>").alias("features"))
    count = items.count()
    if count <= slice_items:
        state = _improve(state, _collected(items), k)
    else:
        placed = global_row_number(items.withColumn("length", _length("features")), [F.desc("length"), F.col("item")], name="place")
        placed = write_table(placed, run_folder(items.sparkSession, "items-by-length"))
        for start in range(0, count, slice_items):
            part = placed.where((F.col("place") > start) & (F.col("place") <= start + slice_items))
            state = write_table(_improve(state, _collected(part), k), run_folder(items.sparkSession, "largest-products"))
    return state.select("query", F.posexplode("best").alias("place", "found")).select(
        "query", (F.col("place") + 1).cast("int").alias("rank"), F.col("found.item").alias("item"),
        (-F.col("found.loss")).alias("score"))


def _length(column: str) -> Column:
    return F.aggregate(column, F.lit(0.0), lambda total, v: total + v * v)
