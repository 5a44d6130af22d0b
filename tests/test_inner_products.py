"""Exact top-k search by inner product against full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import inner_products as IP
from tessera.operators import recommend as RC
from tessera.plans import recommend


def brute(queries, ids, vectors, k, without):
    out = []
    for q, hidden in zip(queries, without):
        scores = np.zeros(len(ids))
        for j in range(len(q)):
            scores += q[j] * vectors[:, j]
        out.append(sorted((-s, i) for s, i in zip(scores.tolist(), ids.tolist()) if i not in hidden)[:k])
    return out


def made_up(rng, n_items, n_queries, width=4):
    ids = rng.permutation(10 * n_items)[:n_items]
    vectors = rng.normal(size=(n_items, width)) * rng.lognormal(0, 0.8, (n_items, 1))
    vectors[n_items // 2:n_items // 2 + 50] = vectors[0]  # equal factors: ties everywhere
    queries = rng.normal(size=(n_queries, width))
    queries[:5] = vectors[0]
    return ids, vectors, queries


def test_search_equals_full_comparison_and_skips_blocks():
    rng = np.random.default_rng(12)
    ids, vectors, queries = made_up(rng, 3000, 40)
    hidden = [set(rng.choice(ids, 30, replace=False).tolist()) for _ in queries]
    items = IP.Items(ids.copy(), vectors.copy())
    places = [items.places(np.array(sorted(h) + [-5])) for h in hidden]
    found, read = IP.search(items, queries, 7, places, block=100)
    assert found == brute(queries, ids, vectors, 7, hidden)
    assert read < 0.5 * 30 * len(queries)  # of 30 blocks, fewer than half are read


@pytest.mark.parametrize("slice_items", [1_000_000, 130])
def test_largest_products_with_one_or_many_slices(spark, slice_items):
    rng = np.random.default_rng(3)
    ids, vectors, queries = made_up(rng, 400, 30)
    items = spark.createDataFrame([(int(i) + 2 ** 40, v.tolist()) for i, v in zip(ids, vectors)], "item long, features array<double>")
    given = spark.createDataFrame([(i, q.tolist()) for i, q in enumerate(queries)], "query long, features array<double>")
    hidden = spark.createDataFrame([(3, int(i) + 2 ** 40) for i in ids[:398]] + [(4, 1)], "query long, item long")
    rows = IP.largest_products(given, items, 5, hidden, slice_items).orderBy("query", "rank").collect()
    want = brute(queries, ids, vectors, 5, [set(ids[:398].tolist()) if i == 3 else set() for i in range(30)])
    got = [[(-r["score"], r["item"] - 2 ** 40) for r in rows if r["query"] == i] for i in range(30)]
    assert got == want and len(got[3]) == 2
    assert IP.largest_products(given, items.limit(0), 5).count() == 0


def test_equal_films_are_listed_by_id(spark):
    # Invented ratings: every film gets the same ones, so all predictions of a user are equal.
    ratings = spark.createDataFrame([(u, f, 1 + u % 5) for u in range(12) for f in range(100, 108)] + [(50, 100, 4)],
                                    "user_id long, film_id long, rating int")
    indexed = RC.IndexedRatings(ratings)
    model = RC.fit_als(indexed, 2, 3)
    users, films = RC.factor_tables(model, indexed)
    same = films.agg(F.min_by("features", "film_id").alias("features")).crossJoin(films.select("film_id"))
    got = RC.recommend_unrated(users, same, ratings, 3).orderBy("user_id", "rank").collect()
    assert [(r["user_id"], r["film_id"], r["rated"]) for r in got] == [(50, 101, 1), (50, 102, 1), (50, 103, 1)]


def test_served_lists_hold_the_best_unrated_films(spark, small_dir, tmp_path):
    folder = str(tmp_path / "model")
    recommend.film_recommender(spark, small_dir, folder=folder)
    lists = recommend.recommend_from_saved(spark, small_dir, folder=folder).collect()
    users, films = ({r[0]: r["features"] for r in spark.read.parquet(f"{folder}/{name}_factors").collect()} for name in ("user", "film"))
    rated = {}
    for r in spark.read.parquet(f"{folder}/ratings").collect():
        rated.setdefault(r["user_id"], set()).add(r["film_id"])
    ids = np.array(sorted(films))
    want = dict(zip(users, brute(np.array(list(users.values())), ids, np.array([films[i] for i in ids]), 3, [rated[u] for u in users])))
    got = {}
    for r in sorted(lists, key=lambda r: (r["user_id"], r["rank"])):
        got.setdefault(r["user_id"], []).append((-r["score"], r["film_id"]))
        assert r["rated"] == len(rated[r["user_id"]])
    assert got == {u: found for u, found in want.items() if found}
