"""Binary page classification jobs over ``page_rows``."""

from __future__ import annotations

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.hashing import keyed_uniform
from tessera.operators import features as FT
from tessera.operators import gradient as G
from tessera.operators.metrics import binary_metrics as binary_curve_metrics
from tessera.operators.metrics import binary_metrics_by as binary_curves_by
from tessera.operators.numbering import dense_index
from tessera.session import run_folder
from tessera.sources.sinks import read_status, write_checked
from tessera.sources.tables import read_table

WIDTH = FT.PAGE_FEATURES
LOGISTIC = dict(loss="logistic", iterations=20, step=1.0, l2=0.0)
SVM = dict(loss="hinge", iterations=20, step=1.0, l2=0.01)


def parsed_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = read_table(spark, tables_dir, "page_rows").dropDuplicates(["line_no"])
    return FT.parse_page_rows(rows)


def pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid parsed page rows, computed lazily."""
    parsed = parsed_pages(spark, tables_dir)
    return parsed.where(F.col("reason").isNull()).select("line_no", "category", "label", "features")


def parse_page_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse, write rows and quarantine in one pass, return the parsed rows."""
    folder = run_folder(spark, "pages")
    write_checked(parsed_pages(spark, tables_dir), folder)
    return read_status(spark, folder, "valid").select("line_no", "category", "label", "features")


def page_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parsed_pages(spark, tables_dir)
    return parsed.where(F.col("reason").isNotNull()).select("line_no", "line", "reason")


def feature_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FT.feature_stats(pages(spark, tables_dir), WIDTH)


def standardized(rows: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    means, stds = FT.fit_scaler(fit_rows if fit_rows is not None else rows, WIDTH)
    return rows.withColumn("features", FT.scale(F.col("features"), means, stds))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return standardized(pages(spark, tables_dir)).select("line_no", "label", "features")


def category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dense_index(pages(spark, tables_dir), "category")


def _fit(rows: DataFrame, loss: str, iterations: int, step: float, l2: float) -> G.LinearFit:
    data = G.expand(rows, WIDTH)
    return G.gradient_descent(data, WIDTH, loss, iterations, [(step, l2)])[0]


def logistic_weights(spark: SparkSession, tables_dir: str):
    return _fit(standardize_features(spark, tables_dir), **LOGISTIC).weights


def logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.weight_table(spark, logistic_weights(spark, tables_dir))


def linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.weight_table(spark, _fit(standardize_features(spark, tables_dir), **SVM).weights)


def _tree(rows: DataFrame, seed: int = 42):
    vec = rows.withColumn("fv", array_to_vector("features"))
    model = DecisionTreeClassifier(featuresCol="fv", labelCol="label", maxDepth=10,
                                   impurity="gini", seed=seed).fit(vec)
    return model, vec


def decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth-10 Gini tree on the page features; each row with its class and class-1 probability."""
    model, vec = _tree(pages(spark, tables_dir))
    out = model.transform(vec)
    return out.select("line_no", "label", F.col("prediction").cast("double"),
                      vector_to_array("probability")[1].alias("score"))


def binary_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = standardize_features(spark, tables_dir)
    w = _fit(rows, **LOGISTIC).weights
    scored = rows.select("label", G.score(F.col("features"), w, "logistic").alias("score"))
    return binary_curve_metrics(scored)


def classifier_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic, SVM and tree, each scored on its own training rows."""
    rows = standardize_features(spark, tables_dir)
    # Both linear models share every pass over the rows.
    log_fit, svm_fit = G.gradient_descent(
        G.expand(rows, WIDTH), WIDTH, [LOGISTIC["loss"], SVM["loss"]], LOGISTIC["iterations"],
        [(LOGISTIC["step"], LOGISTIC["l2"]), (SVM["step"], SVM["l2"])])
    w_log, w_svm = log_fit.weights, svm_fit.weights
    model, vec = _tree(rows)
    tree_prob = vector_to_array("probability")[1]
    scored = model.transform(vec).select(
        "label",
        F.array(
            F.struct(F.lit("logistic").alias("model"), G.score(F.col("features"), w_log, "logistic").alias("score"),
                     F.lit(0.5).alias("threshold")),
            F.struct(F.lit("svm").alias("model"), G.score(F.col("features"), w_svm, "hinge").alias("score"),
                     F.lit(0.0).alias("threshold")),
            # The tree predicts class 1 exactly when its class-1 probability exceeds one half.
            F.struct(F.lit("tree").alias("model"), tree_prob.alias("score"), F.lit(0.5).alias("threshold")),
        ).alias("m"))
    # One row per (row, model); all three models share one metrics pass.
    long = scored.select("label", F.explode("m").alias("m")).select("label", "m.*")
    out = binary_curves_by(long, "model", threshold=F.col("threshold"))
    return out.select("model", "accuracy", "roc_auc", "pr_auc")


def tune_logistic(spark: SparkSession, tables_dir: str,
                  steps=(0.001, 0.01, 0.1, 1.0, 10.0), iterations: int = 30,
                  l2: float = 2.0, seed: int = 42) -> DataFrame:
    """Held-out accuracy and ROC area per step size; all steps share every data pass."""
    rows = pages(spark, tables_dir).withColumn(
        "is_test", keyed_uniform(seed, F.col("line_no")) >= F.lit(0.8))
    train = rows.where(~F.col("is_test"))
    test = rows.where(F.col("is_test"))
    means, stds = FT.fit_scaler(train, WIDTH)
    scale = FT.scale(F.col("features"), means, stds)
    train_s = train.withColumn("features", scale)
    test_s = test.withColumn("features", scale)
    fits = G.gradient_descent(G.expand(train_s, WIDTH), WIDTH, "logistic", iterations,
                              [(s, l2) for s in steps])
    finite = [f for f in fits if f.finite]
    out = None
    if finite:
        scores = F.array(*[F.struct(F.lit(float(f.step)).alias("step"),
                                    G.score(F.col("features"), f.weights, "logistic").alias("score"))
                           for f in finite])
        # Every finite grid point is scored in one pass over the test rows.
        long = test_s.select("label", F.explode(scores).alias("m")).select("label", "m.*")
        out = binary_curves_by(long, "step").select("step", "accuracy", "roc_auc")
    for fit in fits:
        if not fit.finite:
            m = spark.range(1).select(F.lit(float(fit.step)).alias("step"),
                                      F.lit(None).cast("double").alias("accuracy"),
                                      F.lit(None).cast("double").alias("roc_auc"))
            out = m if out is None else out.unionByName(m)
    return out
