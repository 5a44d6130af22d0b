"""Queries without a fixed output, checked by NumPy re-computation or by their laws."""

import os

import numpy as np
from pyspark.sql import functions as F

from tessera.plans import examples, images, posts, ratings, recommend


def test_factor_components_are_orthonormal(spark, small_dir):
    rows = sorted(recommend.factor_components(spark, small_dir).collect(), key=lambda r: r["component"])
    assert [r["component"] for r in rows] == [1, 2, 3, 4, 5]
    m = np.array([r["loadings"] for r in rows])
    assert m.shape == (5, 15)
    assert np.allclose(m @ m.T, np.eye(5), atol=1e-8)
    sig = [r["sigma"] for r in rows]
    assert all(a >= b >= 0 for a, b in zip(sig, sig[1:]))
    for r in rows:
        v = np.array(r["loadings"])
        assert v[np.argmax(np.abs(v))] > 0


def test_image_components_match_numpy(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    vecs = {r["path"]: np.array(r["features"]) for r in images.image_vectors(spark, tables).collect()}
    got = {r["path"]: np.array(r["features"]) for r in images.image_components(spark, tables).collect()}
    paths = sorted(vecs)
    x = np.array([vecs[p] for p in paths])
    xc = x - x.mean(axis=0)
    k = min(10, len(paths) - 1)
    _, s, vt = np.linalg.svd(xc, full_matrices=False)
    basis = vt[:k].T
    basis = basis * np.where(basis[np.argmax(np.abs(basis), axis=0), np.arange(k)] < 0, -1.0, 1.0)
    want = xc @ basis
    distinct = np.abs(np.diff(s[: k + 1])) > 1e-6 * s[0]
    for j in range(k):
        if distinct[j] and (j == 0 or distinct[j - 1]):
            assert np.allclose([got[p][j] for p in paths], want[:, j], atol=1e-6 * s[0])


def test_word_vectors_vocabulary_and_synonyms(spark, small_dir):
    tok = posts.tokenized(spark, small_dir)
    counts = tok.select(F.explode("tokens").alias("t")).groupBy("t").count()
    vocab = {r["t"] for r in counts.where(F.col("count") >= 5).collect()}
    vectors = {r["word"]: np.array(r["vector"]) for r in posts.word_vectors(spark, small_dir).collect()}
    assert set(vectors) == vocab
    assert all(v.shape == (100,) and np.all(np.isfinite(v)) for v in vectors.values())
    probe = max(vocab, key=lambda w: (counts.where(F.col("t") == w).first()["count"], w))
    syn = posts.word_synonyms(spark, small_dir, words=[probe]).orderBy("rank").collect()
    assert [r["rank"] for r in syn] == list(range(1, min(20, len(vocab) - 1) + 1))
    assert probe not in {r["other"] for r in syn}
    assert all(a["cosine"] >= b["cosine"] for a, b in zip(syn, syn[1:]))


def test_exported_word_vectors_round_trip(spark, small_dir):
    lines = [r["value"] for r in posts.export_word_vectors(spark, small_dir).collect()]
    assert lines
    for line in lines:
        word, values = line.split(":", 1)
        numbers = [float(v) for v in values.split(" ")]
        assert word and len(numbers) == 100 and all(np.isfinite(numbers))


def test_quarantines_hold_exactly_the_rejected_rows(spark, small_dir):
    raw = spark.read.parquet(os.path.join(small_dir, "film_ratings.parquet"))
    bad = raw.where(F.col("rating").isNull() | (F.col("rating") < 1) | (F.col("rating") > 5)).count()
    assert ratings.rating_quarantine(spark, small_dir).count() == bad
    feed = spark.read.parquet(os.path.join(small_dir, "example_feed.parquet"))
    seqs = feed.select("seq").distinct().count()
    good = examples.parse_examples(spark, small_dir).count()
    assert examples.example_quarantine(spark, small_dir).count() == seqs - good


def test_top_prediction_pairs_are_the_largest(spark, small_dir):
    rows = recommend.top_prediction_pairs(spark, small_dir).collect()
    keys = [(r["prediction"], r["rating"]) for r in rows]
    assert len(rows) == 10 and keys == sorted(keys, reverse=True)
