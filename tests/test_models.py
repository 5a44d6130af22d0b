"""Iterative fits, decompositions and image decoding against NumPy."""

import re
import struct
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tessera.operators import gradient as G
from tessera.operators import images as I
from tessera.operators import vectors as V
from tessera.plans import pages, recommend, rentals
from tessera.plans import vectors as VP


def numpy_descent(x, y, loss, iterations, step, l2, tol=0.001):
    w = np.zeros(x.shape[1])
    history = []
    for t in range(1, iterations + 1):
        m = x @ w
        if loss == "squared":
            c = m - y
        elif loss == "logistic":
            c = 1.0 / (1.0 + np.exp(-m)) - y
        else:
            z = 2 * y - 1
            c = np.where(z * m < 1, -z, 0.0)
        g = (c[:, None] * x).mean(axis=0)
        a = step / np.sqrt(t)
        new = (1 - a * l2) * w - a * g
        change = np.linalg.norm(new - w)
        w = new
        history.append(w.copy())
        if t > 1 and change < tol * max(np.linalg.norm(w), 1.0):
            break
    return w, history


@pytest.mark.parametrize("loss,l2", [("logistic", 0.0), ("hinge", 0.01), ("squared", 0.0), ("logistic", 2.0)])
def test_gradient_descent_matches_numpy(spark, loss, l2):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 4))
    y = (x @ np.array([1.0, -2.0, 0.5, 0.0]) + rng.normal(scale=0.5, size=200) > 0).astype(float)
    if loss == "squared":
        y = x @ np.array([0.3, -0.1, 0.2, 0.05])
    rows = [(list(map(float, r)), float(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "features array<double>, label double").repartition(3)
    fit = G.gradient_descent(G.expand(df, 4), 4, loss, 20, [(1.0, l2)])[0]
    want, history = numpy_descent(x, y, loss, 20, 1.0, l2)
    assert np.allclose(fit.weights, want, atol=1e-10)
    assert fit.iterations == len(history)


def test_grid_points_equal_separate_fits(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(120, 3))
    y = (x[:, 0] > 0).astype(float)
    df = spark.createDataFrame([(list(map(float, r)), float(t)) for r, t in zip(x, y)],
                               "features array<double>, label double")
    data = G.expand(df, 3)
    grid = [(0.1, 2.0), (1.0, 2.0), (10.0, 2.0)]
    together = G.gradient_descent(data, 3, "logistic", 30, grid)
    for (step, l2), fit in zip(grid, together):
        want, _ = numpy_descent(x, y, "logistic", 30, step, l2)
        if np.all(np.isfinite(want)):
            assert np.allclose(fit.weights, want, rtol=1e-9, atol=1e-9)


def test_page_jobs_laws(spark, small_dir):
    w = pages.logistic_regression(spark, small_dir).collect()
    assert [r["feature"] for r in w] == list(range(22))
    for row in pages.classifier_comparison(spark, small_dir).collect():
        for col in ("accuracy", "roc_auc", "pr_auc"):
            assert row[col] is None or 0.0 <= row[col] <= 1.0
    tuned = pages.tune_logistic(spark, small_dir).collect()
    assert [r["step"] for r in tuned] == [0.001, 0.01, 0.1, 1.0, 10.0]


def test_rental_regression_snapshots(spark, small_dir):
    out = {r["iterations"]: r for r in rentals.rental_regression(spark, small_dir).collect()}
    assert sorted(out) == [5, 10, 15, 30, 50]
    for r in out.values():
        if r["mse"] is not None:
            assert abs(r["rmse"] - np.sqrt(r["mse"])) < 1e-9


def test_decomposition_matches_numpy(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=(60, 6)) @ np.diag([5, 4, 3, 2, 1, 0.5]) + 10.0
    df = spark.createDataFrame([(i, list(map(float, r))) for i, r in enumerate(a)], "key long, features array<double>")
    centred = V.center(df)
    dec = V.decompose(centred, 10)
    ac = a - a.mean(axis=0)
    sigma = np.linalg.svd(ac, compute_uv=False)
    assert dec.k == 6
    assert np.allclose(dec.singular_values(), sigma, rtol=1e-8)
    assert abs(np.sum(dec.singular_values() ** 2) - np.sum(ac ** 2)) < 1e-6 * np.sum(ac ** 2)
    _, _, vt = np.linalg.svd(ac, full_matrices=False)
    for c in range(6):
        v = vt[c] * np.sign(vt[c][np.argmax(np.abs(vt[c]))])
        assert np.allclose(dec.components[:, c], v, atol=1e-8)
    proj = {r["key"]: r["features"] for r in dec.project(centred).collect()}
    assert np.allclose(np.array([proj[i] for i in range(60)]), ac @ dec.components, atol=1e-8)


def test_vector_jobs_laws(spark, small_dir):
    sig = [r["sigma"] for r in VP.vector_svd(spark, small_dir).orderBy("i").collect()]
    assert all(a >= b for a, b in zip(sig, sig[1:]))
    centred = VP.center_vectors(spark, small_dir)
    sums = centred.select(F.posexplode("features")).groupBy("pos").agg(F.sum("col").alias("s")).collect()
    assert max(abs(r["s"]) for r in sums) < 1e-6
    clusters = VP.kmeans_vectors(spark, small_dir).collect()
    assert all(0 <= r["cluster"] < 100 and r["distance"] >= 0 for r in clusters)


def png(width, height, colour, pixels, filter_kind=0):
    """A PNG file built with zlib and struct (pixels: height x width x channels uint8)."""
    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    raw = b""
    bpp = pixels.shape[2]
    prev = np.zeros(width * bpp, dtype=np.int64)
    for row in pixels.reshape(height, -1).astype(np.int64):
        if filter_kind == 1:
            left = np.concatenate([np.zeros(bpp, dtype=np.int64), row[:-bpp]])
            line = (row - left) % 256
        elif filter_kind == 2:
            line = (row - prev) % 256
        else:
            line = row
        raw += bytes([filter_kind]) + bytes(line.astype(np.uint8).tolist())
        prev = row
    header = struct.pack(">IIBBBBB", width, height, 8, colour, 0, 0, 0)
    return (I.PNG_SIGNATURE + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(raw))
            + chunk(b"IEND", b""))


def test_image_decoding_and_grey_levels(spark):
    rng = np.random.default_rng(6)
    red = np.zeros((40, 36, 3), dtype=np.uint8)
    red[:, :, 0] = 255
    blue = np.zeros((40, 36, 3), dtype=np.uint8)
    blue[:, :, 2] = 255
    grey = rng.integers(0, 256, size=(80, 72, 1), dtype=np.uint8)
    rgba = rng.integers(0, 256, size=(45, 60, 4), dtype=np.uint8)
    files = [("red.png", png(36, 40, 2, red)), ("blue.png", png(36, 40, 2, blue, 1)),
             ("grey.png", png(72, 80, 0, grey, 2)), ("rgba.png", png(60, 45, 6, rgba, 1))]
    # A deliberately truncated file, made up for the test.
    files.append(("cut.png", files[0][1][:60]))
    df = spark.createDataFrame(files, "path string, content binary")
    got = {r["path"]: r for r in I.image_vectors(df).collect()}
    assert got["cut.png"]["features"] is None and got["cut.png"]["reason"]
    assert set(got["red.png"]["features"]) == {float((77 * 255 + 128) >> 8)}
    assert set(got["blue.png"]["features"]) == {float((29 * 255 + 128) >> 8)}
    ri = np.floor((np.arange(50) + 0.5) * 80 / 50).astype(int)
    ci = np.floor((np.arange(50) + 0.5) * 72 / 50).astype(int)
    assert np.array_equal(np.array(got["grey.png"]["features"]), grey[ri][:, ci, 0].reshape(-1).astype(float))
    ri = np.floor((np.arange(50) + 0.5) * 45 / 50).astype(int)
    ci = np.floor((np.arange(50) + 0.5) * 60 / 50).astype(int)
    s = rgba[ri][:, ci].astype(int)
    want = ((77 * s[:, :, 0] + 150 * s[:, :, 1] + 29 * s[:, :, 2] + 128) >> 8).reshape(-1)
    assert np.array_equal(np.array(got["rgba.png"]["features"]), want.astype(float))


def test_paeth_and_average_filters():
    rng = np.random.default_rng(8)
    pixels = rng.integers(0, 256, size=(5, 7, 3), dtype=np.uint8)
    stride = 21
    raw = b""
    prev = np.zeros(stride, dtype=int)
    for r, kind in zip(range(5), [3, 4, 3, 4, 0]):
        row = pixels[r].reshape(-1).astype(int)
        out = []
        for i in range(stride):
            left = row[i - 3] if i >= 3 else 0
            up = prev[i]
            ul = prev[i - 3] if i >= 3 else 0
            pred = (left + up) // 2 if kind == 3 else (I._paeth(left, up, ul) if kind == 4 else 0)
            out.append((row[i] - pred) % 256)
        raw += bytes([kind]) + bytes(out)
        prev = row
    assert np.array_equal(I._unfilter(raw, 7, 5, 3).reshape(5, 7, 3), pixels)


def test_recommender_laws(spark, small_dir):
    scored = recommend.film_recommender(spark, small_dir)
    stats = scored.agg(F.avg("rating").alias("mean")).first()["mean"]
    rmse = scored.agg(F.sqrt(F.avg((F.col("prediction") - F.col("rating")) ** 2)).alias("e")).first()["e"]
    base = scored.agg(F.sqrt(F.avg((F.lit(stats) - F.col("rating")) ** 2)).alias("e")).first()["e"]
    assert np.isfinite(rmse) and rmse < base
    recs = recommend.recommend_top_k(spark, small_dir).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    for rows in by_user.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == [1, 2, 3]
        assert len({r["film_id"] for r in rows}) == 3
        assert all(a["score"] >= b["score"] for a, b in zip(rows, rows[1:]))
    err = recommend.recommender_error(spark, small_dir).first()
    assert np.isfinite(err["mse"]) and abs(err["rmse"] - np.sqrt(err["mse"])) < 1e-12


def test_als_ids_beyond_32_bits_map_back(spark):
    from tessera.operators import recommend as RC
    big = 2**40
    rows = [(big + u, 3 * big + f, float(1 + (u * f) % 5)) for u in range(6) for f in range(5)]
    ratings = spark.createDataFrame(rows, "user_id long, film_id long, rating double")
    indexed = RC.IndexedRatings(ratings)
    model = RC.fit_als(indexed, 2, 3)
    scored = RC.predict(model, indexed.rows).collect()
    assert {(r["user_id"], r["film_id"]) for r in scored} == {(u, f) for u, f, _ in rows}
    recs = RC.recommend_for_users(model, indexed, 2).collect()
    assert {r["user_id"] for r in recs} == {big + u for u in range(6)}
    assert all(r["film_id"] >= 3 * big for r in recs)


def test_elbow_and_kmeans_laws(spark, small_dir):
    from tessera.operators import recommend as RC
    from tessera.plans.ratings import current
    elbow = {r["k"]: r["wcss"] for r in recommend.film_factor_elbow(spark, small_dir).collect()}
    assert sorted(elbow) == [2, 3, 5, 10, 20]
    indexed = RC.IndexedRatings(current(spark, small_dir))
    _, films = RC.factor_tables(RC.fit_als(indexed, 5, 10), indexed)
    x = np.array([r["features"] for r in films.collect()])
    spread = float(((x - x.mean(axis=0)) ** 2).sum())
    assert all(0.0 <= v <= spread * (1 + 1e-9) for v in elbow.values())
    model, assigned = V.kmeans(films, 4)
    centres = np.array(model.clusterCenters())
    for r in assigned.collect():
        d = np.sqrt(((centres - np.array(r["features"])) ** 2).sum(axis=1))
        assert r["cluster"] == int(np.argmin(d)) or abs(d[r["cluster"]] - d.min()) < 1e-9
        assert abs(r["distance"] - d[r["cluster"]]) < 1e-9


def test_predictions_do_not_depend_on_the_size_of_ids(spark, small_dir):
    from tessera.operators import recommend as RC
    from tessera.plans.ratings import current
    ratings = current(spark, small_dir).where("user_id % 5 = 0")
    large = ratings.withColumns({c: F.col(c) + (1 << 33) for c in ("user_id", "film_id")})
    one, two = ({(r["user_id"] % (1 << 33), r["film_id"] % (1 << 33)): r["prediction"]
                 for r in RC.predict(RC.fit_als(indexed, 3, 3), indexed.rows).collect()}
                for indexed in map(RC.IndexedRatings, (ratings, large)))
    assert one and one.keys() == two.keys()
    assert np.allclose([one[k] for k in one], [two[k] for k in one], atol=1e-3)


def test_recommendation_scores_are_model_predictions(spark, small_dir):
    from tessera.operators import recommend as RC
    from tessera.plans.ratings import current
    indexed = RC.IndexedRatings(current(spark, small_dir))
    model = RC.fit_als(indexed, 3, 5)
    recs = RC.recommend_for_users(model, indexed, 3)
    pairs = indexed.index_pairs(recs.select("user_id", "film_id", "score"))
    scored = RC.predict(model, pairs).collect()
    assert scored and all(abs(r["score"] - r["prediction"]) < 1e-4 for r in scored)


def test_posts_are_more_alike_within_a_topic(spark, data_root):
    from tessera.plans import posts
    import os
    rows = {r["same_topic"]: r for r in posts.similarity_by_relation(spark, os.path.join(data_root, "sf0.01")).collect()}
    assert rows[True]["mean_cosine"] > rows[False]["mean_cosine"]
    assert all(0.0 <= r["mean_cosine"] <= 1.0 for r in rows.values())


def test_recommendations_for_a_subset(spark, small_dir):
    from tessera.operators import recommend as RC
    from tessera.plans.ratings import current
    indexed = RC.IndexedRatings(current(spark, small_dir))
    model = RC.fit_als(indexed, 3, 5)
    some = indexed.users.select("user_id").orderBy("user_id").limit(3)
    wanted = {r["user_id"] for r in some.collect()}
    part = RC.recommend_for_users(model, indexed, 2, users=some).collect()
    full = {(r["user_id"], r["rank"]): r["film_id"] for r in RC.recommend_for_users(model, indexed, 2).collect()}
    assert {r["user_id"] for r in part} == wanted
    assert all(full[(r["user_id"], r["rank"])] == r["film_id"] for r in part)
    films = RC.recommend_for_films(model, indexed, 2, films=indexed.films.select("film_id").limit(2)).collect()
    assert len(films) == 4


def test_decoded_images_leave_a_large_batch_in_small_ones():
    class Files:  # stands for a table that arrives as one batch of 1,000 equal, made-up images
        def select(self, *columns):
            return self

        def mapInArrow(self, function, schema):
            content = png(2, 2, 0, np.zeros((2, 2, 1), dtype=np.uint8))
            return list(function([pa.RecordBatch.from_pydict({"path": [str(i) for i in range(1000)], "content": [content] * 1000})]))

    batches = I.image_vectors(Files())
    assert sum(b.num_rows for b in batches) == 1000 and max(b.num_rows for b in batches) * 2500 <= I.BATCH_VALUES
