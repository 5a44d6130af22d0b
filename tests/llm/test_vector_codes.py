"""Vector codes against plain full searches, on random vectors."""

import hashlib
import os

import numpy as np
import pytest

from tessera.llm import queries, vector_codes


def plain_codes(rows, rounds=4):
    """Codes and errors by comparing every part with every entry; ``rows`` are id, numbers in id order."""
    parts = np.array([r[1] for r in rows], np.int64).reshape(len(rows), 4, -1)
    books = parts[:256].swapaxes(0, 1).copy()
    for last in [False] * rounds + [True]:
        gaps = np.stack([((parts[:, p, None] - books[p]) ** 2).sum(axis=2) for p in range(4)], axis=1)
        codes = gaps.argmin(axis=2)
        if last:
            return codes, gaps.min(axis=2).sum(axis=1), books
        for p in range(4):
            for entry in np.unique(codes[:, p]):
                own = parts[codes[:, p] == entry, p]
                books[p, entry] = own.sum(axis=0) // len(own)


def test_search_finds_the_nearest_entry_with_ties_to_the_lower_index():
    rng = np.random.default_rng(8)
    for spread in (2, 5, 1000):  # small numbers give many ties and equal entries
        points, entries = rng.integers(-spread, spread, (500, 3)), rng.integers(-spread, spread, (60, 3))
        gaps = ((points[:, None] - entries) ** 2).sum(axis=2)
        found, distance = vector_codes.nearest_entries(points, entries)
        assert (found == gaps.argmin(axis=1)).all() and (distance == gaps.min(axis=1)).all()


def test_codes_equal_a_full_search(spark):
    rng = np.random.default_rng(4)
    rows = [(int(i), [float(x) for x in rng.normal(size=8)], int(i % 3), "x") for i in rng.permutation(700)]
    odd = [(900, None, 1, ""), (901, [1.0] * 7 + [None], 1, ""), (902, [float("nan")] * 8, 1, ""), (903, [], 1, ""),
           (904, [float("-inf")] * 8, 1, ""), (905, [1e30] * 8, 1, ""), (906, [1.0] * 12, 1, "")]
    given = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, id string")
    coded, books = vector_codes.compress_vectors(given)
    got = {r["vec_id"]: (r["code"], r["error"]) for r in coded.collect()}
    kept = sorted((r[0], np.floor(np.array(r[1]) * 1024)) for r in rows)
    codes, errors, expected = plain_codes(kept)
    assert (books == expected).all()
    assert got == {r[0]: ("".join(f"{c:02x}" for c in code), int(e)) for r, code, e in zip(kept, codes, errors)}
    assert vector_codes.compress_vectors(given.limit(0))[0].count() == 0


def test_stored_embeddings(spark, small_dir):
    table = spark.read.parquet(os.path.join(small_dir, "embeddings.parquet")).orderBy("vec_id").collect()
    codes, errors, books = plain_codes([(r["vec_id"], np.floor(np.array(r["embedding"]) * 1024)) for r in table])
    total = {}
    for row, error in zip(table, errors):
        total[row["label"]] = total.get(row["label"], 0) + int(error)
    text = ",".join(str(v) for part in books for entry in part for v in entry)
    got = {r["vec_id"]: tuple(r)[1:] for r in queries.embedding_codes(spark, small_dir).collect()}
    assert got == {r["vec_id"]: (bytes(c.tolist()).hex(), int(e), total[r["label"]], hashlib.sha256(text.encode()).hexdigest())
                   for r, c, e in zip(table, codes, errors)}


def test_codebooks_are_bounded(spark):
    with pytest.raises(ValueError):
        vector_codes.compress_vectors(spark.createDataFrame([], "vec_id long, embedding array<double>, label int"), entries=300)
