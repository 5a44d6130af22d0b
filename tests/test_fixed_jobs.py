"""Jobs with fixed parameters against NumPy and plain Python over the stored tables."""

from collections import Counter

import numpy as np
import pytest

from tessera.plans import examples, images, numeric_rows, pages, purchases, ratings, recommend, rentals, vectors
from tessera.sources.tables import read_table

from tests.test_models import numpy_descent


def matrix(rows):
    return np.array([r["features"] for r in rows], float), np.array([r["label"] for r in rows], float)


@pytest.mark.parametrize("job,loss,l2", [(pages.linear_svm, "hinge", 0.01), (pages.logistic_regression, "logistic", 0.0)])
def test_page_weights(spark, small_dir, job, loss, l2):
    x, y = matrix(pages.standardize_features(spark, small_dir).collect())
    got = [r["weight"] for r in job(spark, small_dir).orderBy("feature").collect()]
    assert np.allclose(got, numpy_descent(x, y, loss, 20, 1.0, l2)[0], atol=1e-9)


def test_rental_weights(spark, small_dir):
    x, y = matrix(rentals._split(spark, small_dir)[0].collect())
    assert np.allclose(x.mean(axis=0), 0, atol=1e-9)
    got = [r["weight"] for r in rentals.rental_linear_model(spark, small_dir).orderBy("feature").collect()]
    assert np.allclose(got, numpy_descent(x, y, "squared", 50, 1.0, 0.0)[0], rtol=1e-9)


def test_components_and_projections(spark, small_dir):
    centred = {r["key"]: r["features"] for r in vectors.center_vectors(spark, small_dir).collect()}
    rows = np.array(list(centred.values()))
    sigma, right = np.linalg.svd(rows, full_matrices=False)[1:]
    loadings = vectors.vector_pca(spark, small_dir).collect()
    assert {r["component"] for r in loadings} == set(range(1, 11))
    for c in range(10):
        own = np.array([r["loading"] for r in sorted(loadings, key=lambda r: r["feature"]) if r["component"] == c + 1])
        assert own[np.abs(own).argmax()] > 0 and abs(own @ right[c]) == pytest.approx(1, abs=1e-6)
    found = {r["key"]: r["features"] for r in vectors.project_vectors(spark, small_dir).collect()}
    assert set(found) == set(centred)
    coordinates = np.array([found[key] for key in centred])
    assert coordinates.shape[1] == min(300, *rows.shape)
    assert np.allclose(np.sqrt((coordinates ** 2).sum(axis=0))[:20], sigma[:20], rtol=1e-6)


def test_decision_tree_learns_its_rows(spark, small_dir):
    rows = pages.decision_tree(spark, small_dir).collect()
    assert all(r["prediction"] == (r["score"] > 0.5) for r in rows)
    right = sum(r["prediction"] == r["label"] for r in rows)
    assert right > 1.1 * max(Counter(r["label"] for r in rows).values())


def test_best_seller_and_users_for_films(spark, small_dir):
    sold = {r["product"]: r["n"] for r in purchases.product_popularity(spark, small_dir).collect()}
    top = purchases.best_seller(spark, small_dir).collect()
    assert [(r["product"], r["n"]) for r in top] == [min(sold.items(), key=lambda p: (-p[1], p[0]))]
    current = ratings.parse_ratings(spark, small_dir).collect()
    found = {}
    for r in recommend.recommend_users_for_films(spark, small_dir).orderBy("film_id", "rank").collect():
        found.setdefault(r["film_id"], []).append((-r["score"], r["user_id"]))
    assert set(found) == {r["film_id"] for r in current}
    assert all(len(users) == 3 and users == sorted(users) for users in found.values())


@pytest.mark.parametrize("table,key,valid,bad", [
    ("purchase_feed", "seq", purchases.parse_purchases, purchases.purchase_quarantine),
    ("example_feed", "seq", examples.parse_examples, examples.example_quarantine),
    ("page_rows", "line_no", pages.parse_page_rows, pages.page_quarantine)])
def test_every_row_is_parsed_or_quarantined(spark, data_root, table, key, valid, bad):
    tables = f"{data_root}/sf0.01"
    good, rest = ([r[key] for r in job(spark, tables).collect()] for job in (valid, bad))
    assert len(set(good)) == len(good) and not set(good) & set(rest) and rest
    assert set(good) | set(rest) == {r[0] for r in read_table(spark, tables, table).select(key).collect()}


def test_other_quarantines_hold_the_bad_rows(spark, data_root):
    tables = f"{data_root}/sf0.01"
    wrong = ratings.rating_quarantine(spark, tables).collect()
    raw = read_table(spark, tables, "film_ratings").where("rating not between 1 and 5 or rating is null")
    assert {(r["user_id"], r["film_id"]) for r in wrong} == {(r["user_id"], r["film_id"]) for r in raw.collect()} and wrong
    lines = {r["line"] for r in vectors.vector_quarantine(spark, tables).collect()}
    keys = {r["key"] for r in vectors.parse_keyed_vectors(spark, tables).collect()}
    stored = {r["line"] for r in read_table(spark, tables, "vector_lines").collect()}
    assert lines and {line.split(",")[0] for line in stored - lines} == keys
    bad_images = {r["path"] for r in images.image_quarantine(spark, tables).collect()}
    decoded = {r["path"] for r in images.image_vectors(spark, tables).collect()}
    assert not bad_images & decoded and bad_images | decoded == {r[0] for r in read_table(spark, tables, "face_images").select("path").collect()}
    for row in numeric_rows.label_first_quarantine(spark, tables).collect():
        with pytest.raises(ValueError):
            [float(v) for v in row["line"].strip().split(",")]
