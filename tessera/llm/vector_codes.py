"""Compress vectors to four bytes: each quarter of a vector is replaced by the nearest codebook entry.

Components become whole numbers first, so every distance, mean and tie is exact and does not depend on
how rows are spread.  The nearest entry is found by Orchard's search: every entry keeps the others
sorted by distance.  The search walks along the list of its best entry, jumps to the list of a better
one when it meets one, skips what it has seen, and stops at entries more than twice as far from the
best entry as the vector is, since none of those can be nearer.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import stored

PARTS = 4
SCALE = 1024
LARGEST = 1 << 17  # beyond this, sums of squares could leave 64 bits
BLOCK = 8192


def neighbour_lists(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every entry all entries by distance, and the squared distances in that order."""
    gaps = np.stack([((entries - e) ** 2).sum(axis=1) for e in entries])
    order = np.argsort(gaps, axis=1, kind="stable")
    return order, np.take_along_axis(gaps, order, axis=1)


def nearest_entries(points: np.ndarray, entries: np.ndarray, lists: tuple | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every point (ties: the lower index) and its squared distance, by Orchard's search.

    All points walk at once, each along its own lists.
    """
    order, gaps = lists or neighbour_lists(entries)
    best, place = np.zeros(len(points), np.int64), np.zeros(len(points), np.int64)
    distance = ((points - entries[0]) ** 2).sum(axis=1)
    seen = np.zeros((len(points), len(entries)), bool)
    seen[:, 0] = True
    walking = np.arange(len(points))
    while len(walking):
        at = best[walking], place[walking]
        near = gaps[at] <= 4 * distance[walking]
        walking, other = walking[near], order[at][near]
        place[walking] += 1
        fresh = ~seen[walking, other]
        point, entry = walking[fresh], other[fresh]
        seen[point, entry] = True
        found = ((points[point] - entries[entry]) ** 2).sum(axis=1)
        better = (found < distance[point]) | ((found == distance[point]) & (entry < best[point]))
        jump = point[better]
        best[jump], distance[jump], place[jump] = entry[better], found[better], 0
        walking = walking[place[walking] < len(entries)]
    return best, distance


def _blocks(batches, width: int):
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK):
            block = batch.slice(start, BLOCK)
            values = block.column("numbers").flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            yield block, values.reshape(-1, PARTS, width)


def whole_numbers(vectors: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, label, numbers``: components times 1024, rounded down; unusable vectors are left out."""
    usable = F.forall(vector_col, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) <= LARGEST), F.lit(False)))
    size = F.size(vector_col)
    return (vectors.where(F.col(vector_col).isNotNull() & usable & (size > 0) & (size % PARTS == 0))
            .select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * SCALE).cast("int")).alias("numbers")))


def fit_codebooks(numbers: DataFrame, entries: int = 256, rounds: int = 4) -> np.ndarray:
    """Codebooks (part x entry x component) after some rounds of assigning all vectors and averaging.

    They start as the vectors with the smallest ids.  A task sends one sum for each entry it used.
    """
    first = numbers.orderBy("id", "numbers", "label").limit(entries).collect()
    books = np.array([r["numbers"] for r in first], np.int64).reshape(len(first), PARTS, -1).swapaxes(0, 1).copy()
    width = books.shape[2]
    for _ in range(rounds):
        shared = numbers.sparkSession.sparkContext.broadcast((books, [neighbour_lists(book) for book in books]))

        def sums(batches):
            own, lists = shared.value
            total, count = np.zeros_like(own), np.zeros(own.shape[:2], np.int64)
            for _, values in _blocks(batches, width):
                for p in range(PARTS):
                    code, _ = nearest_entries(values[:, p], own[p], lists[p])
                    np.add.at(total[p], code, values[:, p])
                    count[p] += np.bincount(code, minlength=len(own[p]))
            part, entry = np.nonzero(count)
            yield pa.RecordBatch.from_pydict({"part": part.astype(np.int32), "entry": entry.astype(np.int32),
                                              "n": count[part, entry], "total": list(total[part, entry])})

        parts = numbers.mapInArrow(sums, "part int, entry int, n long, total array<long>")
        for row in parts.groupBy("part", "entry").agg(
                F.sum("n").alias("n"), F.array(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).alias("total")).collect():
            books[row["part"], row["entry"]] = np.array(row["total"], np.int64) // row["n"]
        shared.unpersist()
    return books


def compress_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                     entries: int = 256, rounds: int = 4) -> tuple[DataFrame, np.ndarray]:
    """``<id_col>, <label_col>, code, error`` of every usable vector, and the codebooks.

    ``code`` is one byte (two hex digits) for each part, ``error`` the squared distance to what the code
    stands for.  Vectors that are null or empty, hold null, non-finite or very large (over 131,072) components, or
    differ in width from the one with the smallest id, are left out.  Repeated ids each get a code.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so a codebook holds 1 to 256 entries")
    numbers = stored(whole_numbers(vectors, id_col, vector_col, label_col), "whole-numbers")
    first = numbers.orderBy("id", "numbers", "label").select(F.size("numbers")).first()
    width = first[0] if first else PARTS
    numbers = numbers.where(F.size("numbers") == width)
    books = fit_codebooks(numbers, entries, rounds) if first else np.zeros((PARTS, 0, 1), np.int64)
    shared = vectors.sparkSession.sparkContext.broadcast((books, [neighbour_lists(book) for book in books] if first else []))

    def encode(batches):
        own, lists = shared.value
        for block, values in _blocks(batches, width // PARTS):
            found = [nearest_entries(values[:, p], own[p], lists[p]) for p in range(PARTS)]
            codes = np.stack([code for code, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), block.column("label"), pa.array([c.tobytes().hex() for c in codes], pa.string()),
                 pa.array(sum(d for _, d in found))], names=["id", "label", "code", "error"])

    types = {name: numbers.schema[name].dataType.simpleString() for name in ("id", "label")}
    coded = numbers.mapInArrow(encode, f"id {types['id']}, label {types['label']}, code string, error long")
    return coded.withColumnsRenamed({"id": id_col, "label": label_col}), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place."""
    return sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
