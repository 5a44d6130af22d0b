"""The most similar documents against a comparison of all pairs."""

import numpy as np
import pytest
from tessera.plans import posts


def made_up(rng, n=300, terms=400):
    """Sparse vectors with rare and common terms; some are equal, some are alone."""
    share = 1 / np.arange(1, terms + 1)
    dense = np.zeros((n, terms))
    for row in dense:
        own = rng.choice(terms, rng.integers(5, 40), replace=False, p=share / share.sum())
        row[own] = rng.integers(1, 4, len(own)) * np.log1p(own)
    dense[10:20] = dense[5]
    dense[20] = 0
    dense[21] = 0
    dense[21, terms - 1] = 1 if not dense[:, terms - 1].any() else 0
    return dense


def all_pairs(keys, dense, k):
    length = np.sqrt((dense ** 2).sum(axis=1))
    unit = dense / np.where(length > 0, length, 1)[:, None]
    cosines = np.minimum(unit @ unit.T, 1).round(9)
    return {key: sorted((-c, other) for other, c in zip(keys, cosines[i]) if other != key and c > 0)[:k] for i, key in enumerate(keys)}


def same(got, want):
    assert [c for c, _ in got] == pytest.approx([c for c, _ in want], abs=2e-9)
    for (c, key), (_, other) in zip(got, want):  # equal up to ties that rounding decides
        assert key == other or any(abs(c - d) < 2e-9 and key == name for d, name in want) or abs(c - want[-1][0]) < 2e-9


def test_similar_posts_equal_all_pairs(spark, small_dir):
    weights = posts.tf_idf(spark, small_dir).where("weight > 0").collect()
    keys, buckets = sorted({r["path"] for r in weights}), sorted({r["bucket"] for r in weights})
    dense = np.zeros((len(keys), len(buckets)))
    row, column = {k: i for i, k in enumerate(keys)}, {b: i for i, b in enumerate(buckets)}
    for r in weights:
        dense[row[r["path"]], column[r["bucket"]]] = r["weight"]
    got = {}
    for r in posts.similar_posts(spark, small_dir).orderBy("path", "rank").collect():
        got.setdefault(r["path"], []).append((-r["cosine"], r["other_path"]))
    want = {key: found for key, found in all_pairs(keys, dense, 10).items() if found}
    assert set(got) == set(want)
    for key, found in want.items():
        same(got[key], found)
