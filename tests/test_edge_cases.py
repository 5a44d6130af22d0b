"""Edge cases on small invented rows: parsing, words, tokens, numbering, splits, metrics."""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_id64
from tessera.operators import features as FT
from tessera.operators import metrics as M
from tessera.operators import purchases as P
from tessera.operators import ratings as R
from tessera.operators import text as X
from tessera.operators import vectors as V
from tessera.operators.numbering import dense_index, global_row_number, running_totals

T0 = datetime(2026, 5, 4, 8, 0, 0)


def feed(spark, lines):
    rows = [(i + 1, T0, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "seq long, received_at timestamp, line string")


def test_purchase_validation(spark):
    # Invented feed lines, one per validation rule.
    lines = ["ann,Cover,1.50", " bob , Case ,2.000", "cy,\"Cover, big\",3.00", "dee,Case,n/a",
             "eve,Case,-1.00", "fay,Case,1.234", "gus,,1.00", ",Case,1.00", "hal,case,0",
             "", "ivy,Case", "jo,Case,1,2", "kim,Case,-0.00"]
    parsed = P.parse_purchase_lines(feed(spark, lines))
    got = {r["seq"]: (r["user"], r["product"], r["price"], r["reason"]) for r in parsed.collect()}
    assert got[1][:3] == ("ann", "Cover", P_dec("1.50"))
    assert got[2][:3] == ("bob", "Case", P_dec("2.00"))
    assert got[3][3] == "field_count"
    assert got[4][3] == "bad_price"
    assert got[5][3] == "negative_price"
    assert got[6][3] == "price_precision"
    assert got[7][3] == "empty_product"
    assert got[8][3] == "empty_user"
    assert got[9][:3] == ("hal", "case", P_dec("0.00"))
    assert got[10][3] == "field_count" and got[11][3] == "field_count" and got[12][3] == "field_count"
    assert got[13][3] is None


def P_dec(text):
    from decimal import Decimal
    return Decimal(text)


def test_best_seller_is_by_count_not_name(spark):
    lines = ["a,Apple,1.00", "b,Apple,1.00", "c,Zebra,1.00", "d,Mango,1.00", "e,Mango,1.00"]
    summary = P.purchase_summary(P.valid_purchases(P.parse_purchase_lines(feed(spark, lines)))).first()
    # Apple and Mango tie on 2; the smaller name wins, not the greatest (Zebra).
    assert summary["top_product"] == "Apple" and summary["top_n"] == 2
    assert summary["purchases"] == 5 and summary["users"] == 5


def test_summary_of_no_purchases(spark):
    empty = P.valid_purchases(P.parse_purchase_lines(feed(spark, ["bad line"])))
    row = P.purchase_summary(empty).first()
    assert (row["purchases"], row["users"], str(row["revenue"]), row["top_product"], row["top_n"]) == (
        0, 0, "0.00", None, 0)


def test_words_and_lines(spark):
    texts = ["  lead and  double  spaces \ntrail \n", "", "one\ntwo\n\none", "tab\tsep\x0bvt"]
    posts = spark.createDataFrame([(f"b/t/{i}", t) for i, t in enumerate(texts)], "path string, text string")
    counts = {r["word"]: r["n"] for r in X.word_count(posts).collect()}
    assert "" not in counts
    assert counts["one"] == 2 and counts["spaces"] == 1 and counts["trail"] == 1 and counts["vt"] == 1
    audit = X.line_audit(posts).first()
    # 2 lines + 0 lines + 4 lines ("one", "two", "", "one") + 1 line.
    assert audit["lines"] == 7 and audit["matches"] == 3 and audit["total"] == 10


def test_word_tokens_split_accents_and_keep_underscore(spark):
    posts = spark.createDataFrame([("b/t/1", "a1 a_b Café naïve Ünder x__y a_b")], "path string, text string")
    counts = {r["token"]: r["n"] for r in X.token_counts(posts).collect()}
    assert "a1" not in counts
    assert counts["a_b"] == 2 and counts["x__y"] == 1
    assert {"caf", "na", "ve", "nder"} <= set(counts)


def test_tokenize_keeps_order_repeats_and_empty_posts(spark):
    posts = X.with_path_parts(spark.createDataFrame(
        [("board-train/t/1", "zeta alpha zeta the of x once"), ("board-train/t/2", "alpha zeta"),
         ("board-test/t/3", ""), ("board-test/t/4", "unseen alpha 123 once")],
        "path string, text string"))
    rare = X.rare_tokens(posts.where(F.col("split") == "board-train"))
    got = {r["path"]: r["tokens"] for r in X.tokenize(posts, rare).collect()}
    assert got["board-train/t/1"] == ["zeta", "alpha", "zeta"]
    assert got["board-test/t/3"] == []
    # "unseen" never occurs in training, so it is not a rare training token.
    assert got["board-test/t/4"] == ["unseen", "alpha"]


def test_poisson_sample_is_repeatable_under_repartition(spark):
    df = spark.range(4000).select(F.col("id").cast("string").alias("path"), F.lit("t").alias("text"))
    a = sorted(r["path"] for r in X.poisson_sample(df, "path", 0.1, 42).collect())
    b = sorted(r["path"] for r in X.poisson_sample(df.repartition(7), "path", 0.1, 42).collect())
    assert a == b
    assert abs(len(a) - 400) < 4 * math.sqrt(400)
    assert len(set(a)) < len(a)


def test_running_totals_match_a_window(spark):
    rows = [(int(k), int(v)) for k, v in zip(np.random.default_rng(1).permutation(500),
                                             np.random.default_rng(2).integers(-5, 9, 500))]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r["k"]: r["cum_v"] for r in running_totals(df, ["k"], ["v"], num_partitions=5).collect()}
    want = {r["k"]: r["c"] for r in df.withColumn(
        "c", F.sum("v").over(Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0))).collect()}
    assert got == want
    numbered = global_row_number(df, ["k"], num_partitions=3).orderBy("k").collect()
    assert [r["row_number"] for r in numbered] == list(range(1, 501))
    idx = dense_index(spark.createDataFrame([("b",), ("a",), ("b",), ("c",)], "x string"), "x")
    assert sorted((r["x"], r["index"]) for r in idx.collect()) == [("a", 0), ("b", 1), ("c", 2)]


def test_k_fold_sizes(spark):
    ratings = spark.createDataFrame([(u, f, 1.0) for u in range(3) for f in range(4)],
                                    "user_id long, film_id long, rating double")
    folds = R.k_fold(ratings, 5).groupBy("fold").count().orderBy("fold").collect()
    assert [r["count"] for r in folds] == [3, 3, 2, 2, 2]


def test_holdout_cap_and_short_users(spark):
    rows = [(1, f, 3.0, f) for f in range(5)] + [(2, f, 4.0, None) for f in range(3)] + [(3, 9, 5.0, 1)]
    ratings = spark.createDataFrame(rows, "user_id long, film_id long, rating double, rated_at long")
    out = R.per_user_holdout(ratings, start=2, stop=3, max_test=3)
    test = sorted((r["user_id"], r["position"]) for r in out.where("split = 'test'").collect())
    assert test == [(1, 2), (1, 3), (2, 2)]
    assert out.count() == 9


def test_current_rating_prefers_latest_then_highest(spark):
    rows = [(1, 1, 3, None), (1, 1, 5, None), (1, 2, 2, 10), (1, 2, 4, 5), (1, 2, 1, None),
            (1, 3, 2, 7), (1, 3, 4, 7)]
    valid = spark.createDataFrame(rows, "user_id long, film_id long, rating int, rated_at long")
    got = {r["film_id"]: (r["rating"], r["rated_at"]) for r in R.current_ratings(valid).collect()}
    assert got == {1: (5.0, None), 2: (2.0, 10), 3: (4.0, 7)}


def test_page_row_cleaning(spark):
    good = ['"u"', '"1"', '"{""a"":1}"', '"news"'] + ['"?"', '"-1"', '"2.5"', '"1e-3"'] + ['"0"'] * 18 + ['"1"']
    bad_label = good[:-1] + ['"2"']
    bad_number = good[:5] + ['"abc"'] + good[6:]
    lines = ["\t".join(good), "\t".join(bad_label), "\t".join(bad_number), "\t".join(good[:20]),
             "\t".join(good + ['"x"'])]
    rows = spark.createDataFrame(list(enumerate(lines)), "line_no long, line string")
    got = {r["line_no"]: r for r in FT.parse_page_rows(rows).collect()}
    assert got[0]["reason"] is None and got[0]["category"] == "news" and got[0]["label"] == 1.0
    assert got[0]["features"][:4] == [0.0, 0.0, 2.5, 0.001] and len(got[0]["features"]) == 22
    assert [got[i]["reason"] for i in (1, 2, 3, 4)] == ["bad_label", "bad_number", "field_count", "field_count"]


def test_label_first_and_failure_rows(spark):
    lines = spark.createDataFrame([("  1, 2.5 ,3,\t",), ("",), ("0,x,1",), ("1,,2",), ("0",)], "line string")
    got = FT.label_first(lines).collect()
    assert len(got) == 4
    assert (got[0]["label"], got[0]["features"]) == (1.0, [2.5, 3.0])
    assert [r["reason"] for r in got[1:3]] == ["not_numeric", "not_numeric"]
    assert (got[3]["label"], got[3]["features"]) == (0.0, [])
    sensors = spark.createDataFrame([("neg,na,NA,1.5e3,x,7",), (" neg,1",), ("NEG,2",)], "line string")
    rows = FT.failure_rows(sensors).collect()
    assert rows[0]["label"] == 0.0 and rows[0]["features"] == [0.0, 0.0, 1500.0, 0.0, 7.0]
    assert rows[1]["label"] == 1.0 and rows[2]["label"] == 1.0


def test_keyed_vectors_keep_colliding_keys_apart(spark):
    # "Aa" and "BB" have the same 32-bit JVM string hash; their MD5 ids differ.
    lines = ["Aa,1|2|3|", "BB,4|5|6", "Aa,1|2|3", "short,1|2", "bad,1|x|3", "dup,1|2|3", "dup,3|2|1",
             "same,1|2.0|3", "same,1.0|2|3", "nocomma"]
    rows, quarantine, width = V.keyed_vectors(spark.createDataFrame([(x,) for x in lines], "line string"))
    assert width == 3
    got = {r["key"]: (r["id"], r["features"]) for r in rows.collect()}
    assert set(got) == {"Aa", "BB", "same"}
    assert got["Aa"][0] != got["BB"][0]
    reasons = {r["line"]: r["reason"] for r in quarantine.collect()}
    assert reasons["short,1|2"] == "odd_width" and reasons["bad,1|x|3"] == "bad_number"
    assert reasons["dup,1|2|3"] == "key_with_two_vectors" and reasons["nocomma"] == "no_comma"
    one = spark.createDataFrame([("Aa",)], "k string").select(md5_id64(F.col("k")).alias("id")).first()["id"]
    import hashlib
    want = int.from_bytes(hashlib.md5(b"Aa").digest()[:8], "big", signed=True)
    assert one == want


def test_binary_metrics_small_confusion(spark):
    # Hard 0/1 scores: TP 3, FP 1, FN 2, TN 4.
    rows = [(1.0, 1)] * 3 + [(1.0, 0)] + [(0.0, 1)] * 2 + [(0.0, 0)] * 4
    scored = spark.createDataFrame(rows, "score double, label int")
    m = M.binary_metrics(scored).first()
    assert abs(m["pr_auc"] - 0.7) < 1e-12
    # ROC: (TPR 0.6, FPR 0.2) joined to (0,0) and (1,1).
    assert abs(m["roc_auc"] - (0.5 * 0.2 * 0.6 + 0.8 * (0.6 + 1.0) / 2)) < 1e-12
    assert abs(m["accuracy"] - 0.7) < 1e-12
    one_class = M.binary_metrics(spark.createDataFrame([(0.3, 1), (0.7, 1)], "score double, label int")).first()
    assert one_class["roc_auc"] is None and one_class["pr_auc"] is None


def test_binary_metrics_against_brute_force(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(300), 2)
    labels = (rng.random(300) < scores).astype(int)
    m = M.binary_metrics(spark.createDataFrame(
        [(float(s), int(y)) for s, y in zip(scores, labels)], "score double, label int")).first()
    pos, neg = scores[labels == 1], scores[labels == 0]
    roc = np.mean([(p > n) + 0.5 * (p == n) for p in pos for n in neg])
    assert abs(m["roc_auc"] - roc) < 1e-12
    pts = [(0.0, None)]
    for s in sorted(set(scores), reverse=True):
        tp = np.sum(pos >= s)
        fp = np.sum(neg >= s)
        pts.append((tp / len(pos), tp / (tp + fp)))
    pts[0] = (0.0, pts[1][1])
    area = sum((r1 - r0) * (p0 + p1) / 2 for (r0, p0), (r1, p1) in zip(pts, pts[1:]))
    assert abs(m["pr_auc"] - area) < 1e-12


def test_multiclass_metrics(spark):
    rows = [(0, 0), (0, 0), (0, 1), (1, 1), (2, 1), (2, 2)]
    m = M.multiclass_metrics(spark.createDataFrame(rows, "label int, prediction int")).first()
    f1 = {0: 2 * 1 * (2 / 3) / (1 + 2 / 3), 1: 2 * (1 / 3) * 1 / (1 / 3 + 1), 2: 2 * 1 * 0.5 / 1.5}
    want = (3 * f1[0] + 1 * f1[1] + 2 * f1[2]) / 6
    assert m["n"] == 6 and abs(m["accuracy"] - 4 / 6) < 1e-12 and abs(m["weighted_f1"] - want) < 1e-12
    assert abs(m["weighted_recall"] - (3 * (2 / 3) + 1 * 1 + 2 * 0.5) / 6) < 1e-12


def test_batch_start_is_ten_second_floor(spark):
    df = spark.createDataFrame([(datetime(2026, 5, 4, 8, 0, 19, 999999),)], "t timestamp")
    assert df.select(P.batch_start(F.col("t")).alias("b")).first()["b"] == datetime(2026, 5, 4, 8, 0, 10)


def test_old_pr_convention_and_row_helpers(spark):
    from tessera.operators.rows import preview, top_rows
    rows = [(1.0, 1)] * 3 + [(1.0, 0)] + [(0.0, 1)] * 2 + [(0.0, 0)] * 4
    scored = spark.createDataFrame(rows, "score double, label int")
    assert abs(M.binary_metrics(scored, pr_start="one").first()["pr_auc"] - 0.775) < 1e-12
    df = spark.createDataFrame([(1, 2.0), (3, 1.0), (3, 0.5), (2, 9.0)], "a int, b double")
    assert [tuple(r) for r in top_rows(df, ["a", "b"], 2).collect()] == [(3, 1.0), (3, 0.5)]
    assert [r["a"] for r in preview(df, "a", 2).collect()] == [1, 2]


def test_clustering_cost_is_the_nearest_centre_sum(spark):
    df = spark.createDataFrame([([0.0, 0.0],), ([1.0, 0.0],), ([10.0, 10.0],)], "features array<double>")
    cost = V.clustering_cost(df, [[0.0, 0.0], [10.0, 11.0]])
    assert abs(cost - (0.0 + 1.0 + 1.0)) < 1e-12


def test_grouped_binary_metrics_equal_single_models(spark):
    rng = np.random.default_rng(11)
    rows = []
    for model, thr in (("a", 0.5), ("b", 0.0)):
        s = np.round(rng.normal(size=200), 1)
        y = (rng.random(200) < 1 / (1 + np.exp(-2 * s))).astype(int)
        rows += [(model, float(a), int(b), thr) for a, b in zip(s, y)]
    rows += [("c", 0.4, 1, 0.5)]
    df = spark.createDataFrame(rows, "model string, score double, label int, threshold double")
    many = {r["model"]: r for r in M.binary_metrics_by(df, "model", threshold=F.col("threshold")).collect()}
    for model, thr in (("a", 0.5), ("b", 0.0), ("c", 0.5)):
        one = M.binary_metrics(df.where(F.col("model") == model), threshold=thr).first()
        for col in ("roc_auc", "pr_auc", "accuracy"):
            if one[col] is None:
                assert many[model][col] is None
            else:
                assert abs(one[col] - many[model][col]) < 1e-12


def test_a_post_that_loses_every_token_keeps_its_row(spark):
    from tessera.operators import text as X
    # Invented posts: one holds a single rare word, one is empty, one is null.
    rows = [("board-train/a/1", "zebra"), ("board-train/a/2", "common common"), ("board-test/b/3", "zebra common"),
            ("board-test/b/4", ""), ("board-test/b/5", None)]
    posts = spark.createDataFrame(rows, "path string, text string")
    rare = spark.createDataFrame([("zebra", 1)], "token string, n long")
    got = {r["path"][-1]: r["tokens"] for r in X.tokenize(posts, rare).collect()}
    assert got == {"1": [], "2": ["common", "common"], "3": ["common"], "4": [], "5": []}


def test_a_blank_last_piece_is_bad_and_an_empty_one_is_dropped(spark):
    from tessera.operators import features as FT
    lines = spark.createDataFrame([("1,2, ,",), ("1,2,,",)], "line string")
    got = {r["line"]: (r["features"], r["reason"]) for r in FT.label_first(lines).collect()}
    assert got == {"1,2, ,": (None, "not_numeric"), "1,2,,": ([2.0], None)}


def test_singular_values_of_fewer_rows_than_columns_end_in_exact_zeros(spark):
    import numpy as np
    from tessera.operators import vectors as V
    x = np.random.default_rng(3).normal(size=(5, 8))
    rows = V.center(spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>"))
    sigma = V.decompose(rows, 8).projected_lengths(rows)
    want = np.linalg.svd(x - x.mean(axis=0), compute_uv=False)
    assert np.allclose(sigma[:4], want[:4]) and (sigma[4:] == 0).all()
