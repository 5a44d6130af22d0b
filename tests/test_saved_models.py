"""Jobs that serve from stored models, against what the fitting jobs and plain Python say."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from tessera.plans import posts, recommend
from tessera.plans.ratings import current, ratings_split


def test_saved_recommender_lists_the_best_unrated_films(spark, small_dir, tmp_path):
    folder = str(tmp_path / "recommender")
    recommend.film_recommender(spark, small_dir, folder=folder)
    got = defaultdict(list)
    for r in recommend.recommend_from_saved(spark, small_dir, folder=folder).orderBy("user_id", "rank").collect():
        got[r["user_id"]].append(r)
    rated = defaultdict(set)
    for r in current(spark, small_dir).select("user_id", "film_id").collect():
        rated[r["user_id"]].add(r["film_id"])
    users, films = (
        {r[0]: np.array(r[1]) for r in spark.read.parquet(f"{folder}/{name}_factors").collect()} for name in ("user", "film"))
    assert set(got) == {u for u in rated if len(rated[u]) < len(films)}
    for user, rows in got.items():
        best = sorted((users[user] @ films[f] for f in films.keys() - rated[user]), reverse=True)[:3]
        assert [r["rank"] for r in rows] == list(range(1, len(best) + 1))
        assert not {r["film_id"] for r in rows} & rated[user] and {r["rated"] for r in rows} == {len(rated[user])}
        assert np.allclose([r["score"] for r in rows], best, atol=1e-4)


def test_ranking_quality_of_the_most_rated_films(spark, small_dir):
    train, test = defaultdict(set), defaultdict(set)
    for r in ratings_split(spark, small_dir).collect():
        (train if r["split"] == "train" else test)[r["user_id"]].add(r["film_id"])
    counts = Counter(f for films in train.values() for f in films)
    order = sorted(counts, key=lambda f: (-counts[f], f))
    found = []
    for user in train.keys() & test.keys():
        hits, total = 0, 0.0
        for rank, film in enumerate([f for f in order if f not in train[user]][:10], 1):
            if film in test[user]:
                hits += 1
                total += hits / rank
        found.append(total / min(10, len(test[user])))
    got = {r["model"]: r for r in recommend.ranking_quality(spark, small_dir).collect()}
    assert got["most_rated"]["users"] == got["recommender"]["users"] == len(found)
    assert got["most_rated"]["map"] == pytest.approx(np.mean(found)) and 0 <= got["recommender"]["map"] <= 1


def test_film_groups_hold_every_rated_film_once(spark, small_dir):
    rows = recommend.film_groups(spark, small_dir).collect()
    factors, cluster = np.array([r["factors"] for r in rows]), np.array([r["cluster"] for r in rows])
    assert len({r["film_id"] for r in rows}) == len(rows) == current(spark, small_dir).select("film_id").distinct().count()
    assert np.isfinite(factors).all()
    spread = ((factors - factors.mean(axis=0)) ** 2).sum()
    assert sum(r["distance"] ** 2 for r in rows) <= spread + 1e-9 and set(cluster) <= set(range(5))


def test_stored_topic_model_agrees_with_the_fitted_one(spark, small_dir):
    report = {r["topic"]: r for r in posts.topic_report(spark, small_dir).collect()}
    fitted = {r["features"]: r for r in posts.topic_classification(spark, small_dir).collect()}["tfidf"]
    total = report.pop(None)
    assert total["docs"] == total["predicted"] == fitted["test_docs"] == sum(r["docs"] for r in report.values())
    assert total["recall"] == pytest.approx(fitted["accuracy"])
    assert total["f1"] == pytest.approx(fitted["weighted_f1"])
