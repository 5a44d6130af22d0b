"""Approximate nearest neighbours by cosine, with an inverted multi-index.

Vectors are brought to length one and cut into halves; each half has its own codebook, and a
vector lies in the cell of its two nearest centroids.  A query visits cells in the order of the
summed distance of their centroids until the cells hold the wanted share of all vectors.  The
vectors of those cells are then compared exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import stored

BLOCK_VECTORS = 4096
QUERY_GROUP = 25  # blocks whose queries travel together
QUERY_ROWS = 64  # queries multiplied with a block at once


@dataclass
class MultiIndex:
    """Two codebooks, and for each cell its number of vectors and the first of its blocks."""

    left: np.ndarray
    right: np.ndarray
    sizes: np.ndarray | None = None
    first_block: np.ndarray | None = None
    blocks: np.ndarray | None = None

    def distances(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.left.shape[1]
        return tuple(((part[:, None] ** 2).sum(-1) + (book ** 2).sum(-1) - 2 * part @ book.T)
                     for part, book in ((vectors[:, :half], self.left), (vectors[:, half:], self.right)))

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        left, right = self.distances(vectors)
        return left.argmin(axis=1) * len(self.right) + right.argmin(axis=1)

    def visit(self, left: np.ndarray, right: np.ndarray, wanted: float) -> np.ndarray:
        """Cells with vectors, nearest first, until they hold ``wanted`` vectors."""
        a, b = np.argsort(left), np.argsort(right)
        cells, apart = (a[:, None] * len(b) + b).ravel(), (left[a][:, None] + right[b]).ravel()
        filled = self.sizes[cells] > 0
        cells = cells[filled][np.argsort(apart[filled], kind="stable")]
        return cells[:np.searchsorted(np.cumsum(self.sizes[cells]), wanted) + 1]


def codebook(points: np.ndarray, size: int, rounds: int = 10) -> np.ndarray:
    """k-means centroids; an empty cluster keeps its last centre."""
    centres = points[np.linspace(0, len(points) - 1, size).astype(int)].copy()
    for _ in range(rounds):
        nearest = ((centres ** 2).sum(1) - 2 * points @ centres.T).argmin(axis=1)
        count = np.bincount(nearest, minlength=size)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, points)
        centres[count > 0] = total[count > 0] / count[count > 0, None]
    return centres


def _matrix(column) -> np.ndarray:
    """The double-precision rows of a list column."""
    values = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return values.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(values), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id, vector``: finite vectors that aren't zero, of the most frequent width."""
    value = F.col("vector")
    good = (vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
            .where(value.isNotNull() & F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                   & F.exists(value, lambda x: x != 0) & F.col("id").isNotNull()))
    width = good.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return good.where(F.size("vector") == (width["n"] if width else 0))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                    k: int = 5, share: float = 0.65, least: int = 2000,
                    sample: int = 8192) -> DataFrame:
    """``query_id, rank, <id_col>, score``: the ``k`` nearest vectors found for each query.

    ``queries`` has the columns of ``vectors``; a vector with the query's own id is never its
    neighbour.  ``score`` is the exact cosine; ties go to the smaller id.  ``share`` of all
    vectors, and ``least`` at least, are compared with each query: data with clear clusters need
    far less than data without structure.  The codebooks are fitted to ``sample`` vectors; every vector is indexed.
    Null, zero and non-finite vectors, and those of an unusual width, take no part.
    """
    # Of equal vectors only the k + 1 smallest ids can be among the k nearest of any query.
    # Their hash comes first, as rows are sorted by it much faster than by vectors.
    copies = Window.partitionBy("hash", "vector").orderBy("id")
    entries = stored(usable_vectors(vectors, id_col, vector_col).distinct().withColumn("hash", F.xxhash64("vector"))
                     .withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy", "hash"),
                     "vectors")
    wanted = usable_vectors(queries, id_col, vector_col)
    n = entries.count()
    id_type = entries.schema["id"].dataType.simpleString()
    result = f"query long, id {id_type}, score double"
    if not n:
        return vectors.sparkSession.createDataFrame(
            [], f"query_id {id_type}, rank int, {id_col} {id_type}, score double")
    drawn = _unit(np.array([r["vector"] for r in entries.orderBy(F.xxhash64("id"), "id").limit(sample).collect()],
                           np.float64))
    half, size = drawn.shape[1] // 2, int(np.clip(n ** 0.5 / 3, 1, min(1024, len(drawn))))
    index = MultiIndex(codebook(drawn[:, :half], size), codebook(drawn[:, half:], size))
    context = vectors.sparkSession.sparkContext
    books = context.broadcast(index)

    def assign(batches):
        for batch in batches:
            if batch.num_rows:
                cells = books.value.cells(_unit(_matrix(batch.column("vector"))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells.astype(np.int32))],
                                                 names=[*batch.schema.names, "cell"])

    kind = entries.schema["vector"].dataType.simpleString()
    indexed = stored(entries.mapInArrow(assign, f"id {id_type}, vector {kind}, cell int"), "multi-index")
    index.sizes = np.zeros(size * size, np.int64)  # a million cells at most
    for row in indexed.groupBy("cell").count().collect():
        index.sizes[row["cell"]] = row["count"]
    # Cells share blocks of about BLOCK_VECTORS; a larger cell is spread over several.
    index.first_block = (np.cumsum(index.sizes) - index.sizes) // BLOCK_VECTORS
    index.blocks = -(-index.sizes // BLOCK_VECTORS)
    full = context.broadcast(index)

    def place(batches):
        for batch in batches:
            cells = batch.column("cell").to_numpy()
            spread = batch.column("salt").to_numpy() % np.maximum(full.value.blocks[cells], 1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(full.value.first_block[cells] + spread)],
                names=["id", "vector", "cell", "block"])

    placed = (indexed.withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(1 << 30)))
              .mapInArrow(place, f"id {id_type}, vector {kind}, cell int, block long"))

    def probe(batches):
        index = full.value
        for batch in batches:
            if not batch.num_rows:
                continue
            units = _unit(_matrix(batch.column("vector")))
            own = index.first_block[index.cells(units)] // QUERY_GROUP
            rows, blocks, cells = [], [], []
            for i, (left, right) in enumerate(zip(*index.distances(units))):
                visited = index.visit(left, right, max(share * n, least))
                of = np.repeat(visited, index.blocks[visited])
                run = np.arange(len(of)) - np.repeat(np.cumsum(index.blocks[visited]) - index.blocks[visited],
                                                     index.blocks[visited])
                at = index.first_block[of] + run
                order = np.lexsort((of, at))
                found, starts = np.unique(at[order], return_index=True)
                rows += [i] * len(found)
                blocks += found.tolist()
                cells += np.split(of[order].astype(np.int32), starts[1:])
            yield pa.RecordBatch.from_arrays(
                [batch.column("query").take(pa.array(rows)), batch.column("vector").take(pa.array(rows)),
                 pa.array(own[rows]), pa.array(blocks, pa.int64()), pa.array(cells, pa.list_(pa.int32()))],
                names=["query", "vector", "team", "block", "cells"])

    # Equal query vectors are searched once.
    distinct = stored(wanted.groupBy("vector").agg(F.count("*").alias("n"))
                      .select(F.monotonically_increasing_id().alias("query"), "vector"), "queries")
    probes = stored(distinct.mapInArrow(
        probe, f"query long, vector {kind}, team long, block long, cells array<int>"), "probes")
    teams = probes.select(F.col("block").alias("visited"), F.col("team").alias("visitors")).distinct()

    def rerank(entries: pa.Table, asked: pa.Table) -> pa.Table:
        found = [[], [], []]
        if entries.num_rows and asked.num_rows:
            ids, cell = entries.column("id"), entries.column("cell").to_numpy()
            vectors, queries = _matrix(entries.column("vector")), _matrix(asked.column("vector"))
            length = np.sqrt((vectors ** 2).sum(axis=1))
            held, place = np.unique(cell, return_inverse=True)
            products = (row for i in range(0, len(queries), QUERY_ROWS) for row in queries[i:i + QUERY_ROWS] @ vectors.T)
            for name, query, cells, product in zip(asked.column("query").to_pylist(), queries,
                                                   asked.column("cells"), products):
                near = np.flatnonzero(np.isin(held, cells.values.to_numpy())[place])
                rough = product[near] / length[near]
                if len(near) > k + 1:  # with all that may tie with the last
                    near = near[rough >= np.partition(rough, -k - 1)[-k - 1] - 1e-9 * np.abs(rough).max()]
                score = (vectors[near] * query).sum(axis=1) / (length[near] * np.sqrt((query ** 2).sum()))
                found[0] += [name] * len(near)
                found[1] += ids.take(pa.array(near)).to_pylist()
                found[2] += score.tolist()
        return pa.table({"query": pa.array(found[0], pa.int64()), "id": pa.array(found[1], entries.schema.field("id").type),
                         "score": pa.array(found[2], pa.float64())})

    scored = (placed.join(teams, F.col("block") == F.col("visited"))
              .select("id", "vector", "cell", "block", F.col("visitors").alias("team")).groupBy("block", "team")
              .cogroup(probes.groupBy("block", "team")).applyInArrow(rerank, result))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    few = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place")
    asked = wanted.select(F.col("id").alias("query_id"), "vector").distinct().join(distinct, "vector")
    ranks = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (asked.join(few, "query").where(F.col("id") != F.col("query_id"))
            .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
