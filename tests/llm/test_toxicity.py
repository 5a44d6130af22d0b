"""Toxicity scores on invented texts, whose "insults" are made-up words."""

import os

import numpy as np

from tessera.llm import queries, toxicity

RNG = np.random.default_rng(6)
PLAIN = ["".join(RNG.choice(list("aeiourstlnm"), RNG.integers(3, 8))) for _ in range(400)]
INSULTS = ["zorgling", "blatwurm", "kniffzak", "quarbel"]


def text_of(toxic, n=60):
    words = list(RNG.choice(PLAIN, n))
    for _ in range(n // 12 if toxic else 0):
        words[RNG.integers(n)] = str(RNG.choice(INSULTS))
    return " ".join(words)


def test_search_equals_a_full_comparison():
    idf = {f"w{i}": float(v) for i, v in enumerate(RNG.uniform(1, 5, 30))}
    examples = [(i, int(i % 3 == 0), {f"w{j}": int(RNG.integers(1, 4)) for j in RNG.choice(30, RNG.integers(0, 6), replace=False)},
                 int(RNG.integers(5, 60))) for i in range(700)]
    index = toxicity.build_index(examples, idf, (1.0, 1.0))
    dense = index.weights.reshape(31, -1).T[:len(index.ids)]
    assert index.sizes.sum() == 700 and np.allclose((dense ** 2).sum(axis=1), 1)
    for _, _, words, total in examples[:200]:
        vector = index.vector(words, total)
        query = np.zeros(31)
        query[list(vector)] = list(vector.values())
        cosines = (dense @ query).round(9)
        want = sorted(zip((-cosines).tolist(), range(len(dense))))[:15]
        got = index.search(vector, 15)
        assert np.allclose([-c for c, _ in want], [c for c, _ in got], atol=2e-9)
        assert want[0][1] == got[0][1]


def test_toxic_texts_are_found_and_odd_rows_have_a_score(spark):
    rows = [(i, text_of(i % 4 == 0), int(i % 4 == 0), "x") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, words int, id string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 300] + [(301, None), (0, 1)], "doc_id long, toxic int")
    index = toxicity.fit_toxicity(docs, labels)
    assert set(index.idf) == set(INSULTS)
    odd = [(900, None, 0, ""), (901, "", 0, ""), (902, " 12 ", 0, ""), (903, text_of(False, 300_000) + " Quarbel", 0, ""),
           (904, "ZORGLING! blatwurm", 0, ""), (904, "ZORGLING! blatwurm", 0, ""), (None, "quarbel quarbel", 0, "")]
    given = docs.where("doc_id >= 300").union(spark.createDataFrame(odd, docs.schema))
    found = toxicity.score_toxicity(given, index).collect()
    assert len(found) == 107
    score = {r["doc_id"]: r["score"] for r in found}
    assert all((score[i] >= 0.5) == (i % 4 == 0) for i in range(300, 400))
    assert max(score[i] for i in (900, 901, 902, 903)) < 0.1 and min(score[904], score[None]) > 0.9
    assert toxicity.score_toxicity(given.limit(0), index).count() == 0


def test_without_labels_all_scores_are_zero(spark):
    docs = spark.createDataFrame([(1, "made up"), (2, None)], "doc_id long, text string")
    index = toxicity.fit_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] for r in toxicity.score_toxicity(docs, index).collect()] == [0.0, 0.0]
    assert toxicity.fit_toxicity(docs.limit(0), spark.createDataFrame([(1, 1)], "doc_id long, toxic int")).ids == []


def test_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = sum(r["predicted"] for r in rows if r["toxic"]) / sum(r["toxic"] for r in rows)
    wrong = sum(r["predicted"] for r in rows if not r["toxic"]) / sum(1 - r["toxic"] for r in rows)
    assert len(rows) > 800 and caught > 0.85 and wrong < 0.01
