"""Keyed vectors: parsing, centring, PCA / truncated SVD, projection and k-means.

The covariance (d x d) is accumulated by MLlib's distributed tree aggregate
and decomposed on the driver with LAPACK; it grows with the width, never
with the rows.  Very wide rows go without it (``wide_vectors``).  Projections are one matrix product per Arrow batch inside
the tasks, so rows never leave the executors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Correlation, Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.hashing import md5_id64
from tessera.functions.parsing import NUMBER, first_invalid
from tessera.operators.wide_vectors import leading_directions

WIDEST_COVARIANCE = 4096

def parse_vector_lines(lines: DataFrame) -> DataFrame:
    """``key, features`` from ``key,v1|v2|...`` lines, with ``reason`` for bad ones."""
    line = F.col("line")
    staged = (lines.withColumn("_comma", F.instr(line, ","))
              .withColumn("key", F.substring_index(line, ",", 1)))
    rest = F.when(F.col("_comma") > 0, F.expr("substring(line, _comma + 1)"))
    staged = staged.withColumn("_pieces", F.filter(F.split(rest, r"\|", -1), lambda p: p != ""))
    pieces = F.col("_pieces")
    reason = first_invalid(
        (F.col("_comma") == 0, "no_comma"),
        (F.col("key") == "", "empty_key"),
        (F.size(pieces) == 0, "no_values"),
        (F.exists(pieces, lambda p: ~p.rlike(NUMBER)), "bad_number"),
    )
    staged = staged.withColumn("reason", reason)
    values = F.transform(pieces, lambda p: p.try_cast("double"))
    return staged.select("line", "key", F.when(F.col("reason").isNull(), values).alias("features"),
                         "reason")


def keyed_vectors(lines: DataFrame) -> tuple[DataFrame, DataFrame, int | None]:
    """Parse distinct lines; keep rows of the common width and keys with one vector.

    Returns ``(rows, quarantine, width)``; rows are ``key, id, features``.  The
    common width (most frequent, ties to the larger) is one scalar from a
    grouped count.
    """
    parsed = parse_vector_lines(lines.select("line").distinct())
    ok = parsed.where(F.col("reason").isNull()).withColumn("width", F.size("features"))
    top = (ok.groupBy("width").agg(F.count(F.lit(1)).alias("n"))
           .orderBy(F.desc("n"), F.desc("width")).limit(1).collect())
    width = int(top[0]["width"]) if top else None
    vectors_per_key = (ok.select("key", "features").distinct().groupBy("key")
                       .agg(F.count(F.lit(1)).alias("n_vectors")))
    checked = ok.join(vectors_per_key, "key").withColumn("reason", first_invalid(
        (F.col("width") != F.lit(width if width is not None else -1), "odd_width"),
        (F.col("n_vectors") > 1, "key_with_two_vectors")))
    rows = (checked.where(F.col("reason").isNull())
            .dropDuplicates(["key"])
            .select("key", md5_id64(F.col("key")).alias("id"), "features"))
    quarantine = (parsed.where(F.col("reason").isNotNull()).select("line", "reason")
                  .unionByName(checked.where(F.col("reason").isNotNull()).select("line", "reason")))
    return rows, quarantine, width


def to_vector(df: DataFrame, features: str = "features", out: str = "vec") -> DataFrame:
    return df.withColumn(out, array_to_vector(F.col(features)))


def center(df: DataFrame, features: str = "features") -> DataFrame:
    """Subtract column means (``StandardScaler`` with mean, without scaling)."""
    vec = to_vector(df, features)
    scaler = StandardScaler(inputCol="vec", outputCol="centred", withMean=True, withStd=False)
    out = scaler.fit(vec).transform(vec)
    return out.withColumn(features, vector_to_array("centred")).drop("vec", "centred")


def sign_fix(components: np.ndarray) -> np.ndarray:
    """+1/-1 per column so that each column's largest-magnitude entry is positive."""
    idx = np.argmax(np.abs(components), axis=0)
    vals = components[idx, np.arange(components.shape[1])]
    return np.where(vals < 0, -1.0, 1.0)


class Decomposition:
    """Leading principal directions of a row set.

    ``components`` is d x k (unit columns, largest-magnitude entry positive),
    ``eigenvalues`` are covariance eigenvalues in descending order, at least k of them,
    ``n`` is the row count.
    """

    def __init__(self, components: np.ndarray, eigenvalues: np.ndarray, n: int):
        self.components = components
        self.eigenvalues = eigenvalues
        self.n = n
        self.k = components.shape[1]

    def singular_values(self, rel_floor: float = 1e-9) -> np.ndarray:
        """Singular values of the centred rows: sqrt((n - 1) * eigenvalue)."""
        lam = np.clip(self.eigenvalues[: self.k], 0.0, None)
        sigma = np.sqrt(max(self.n - 1, 0) * lam)
        if len(sigma) and sigma[0] > 0:
            sigma = np.where(sigma < rel_floor * sigma[0], 0.0, sigma)
        return sigma

    def projected_lengths(self, df: DataFrame, features: str = "features", rel_floor: float = 1e-9) -> np.ndarray:
        """Singular values of the rows of ``df``: the length of each column of the projection.

        Precise for small values too, which the roots of covariance eigenvalues are not.
        """
        shared = df.sparkSession.sparkContext.broadcast(self.components)

        def squares(batches):
            total = np.zeros(shared.value.shape[1])
            for batch in batches:
                rows = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                if len(rows):
                    total += ((rows @ shared.value) ** 2).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array([total])], names=["squares"])

        sums = (df.select(features).mapInArrow(squares, "squares array<double>")
                .select(F.posexplode("squares").alias("i", "s")).groupBy("i").agg(F.sum("s").alias("s")).collect())
        sigma = np.zeros(self.k)
        for row in sums:
            sigma[row["i"]] = np.sqrt(row["s"])
        return np.where(sigma < rel_floor * sigma.max(initial=0), 0.0, sigma)

    def project(self, df: DataFrame, features: str = "features", out: str = "features") -> DataFrame:
        """Coordinates of each row on the components (rows are not re-centred).

        The d x k basis is shipped once per executor as a broadcast variable;
        each Arrow batch is one matrix product on the batch's own memory.
        """
        width, k = self.components.shape
        shared = df.sparkSession.sparkContext.broadcast(self.components)

        @F.arrow_udf("array<double>")
        def coordinates(values: pa.Array) -> pa.Array:
            matrix = values.flatten().to_numpy(zero_copy_only=False).reshape(len(values), width)
            ends = np.arange(len(values) + 1, dtype=np.int32) * k
            return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((matrix @ shared.value).reshape(-1)))

        return df.withColumn(out, coordinates(F.col(features)))


def covariance(df: DataFrame, features: str = "features") -> tuple[np.ndarray, int]:
    """Sample covariance (d x d) and row count.

    MLlib accumulates the Gram matrix with a tree aggregate; the result comes
    to the driver as a correlation matrix and is rescaled by the column
    standard deviations (constant columns give zero rows and columns).
    """
    vec = to_vector(df, features).select("vec").cache()
    try:
        stats = vec.agg(Summarizer.metrics("variance", "count").summary(F.col("vec")).alias("s")).first()["s"]
        n = int(stats["count"])
        std = np.sqrt(np.clip(np.asarray(stats["variance"].toArray()), 0.0, None))
        corr = Correlation.corr(vec, "vec").first()[0].toArray()
    finally:
        vec.unpersist()
    with np.errstate(invalid="ignore"):
        cov = corr * np.outer(std, std)
    cov = np.nan_to_num(cov, nan=0.0)
    np.fill_diagonal(cov, std * std)
    return cov, n


def decompose(df: DataFrame, k: int, features: str = "features") -> Decomposition:
    """Top-k eigenvectors of the sample covariance, k clamped to the width and rows.

    Rows wider than ``WIDEST_COVARIANCE`` are decomposed without a covariance matrix; only the k
    leading eigenvalues are known then.
    """
    first = df.select(F.size(features)).first()
    if first and first[0] > WIDEST_COVARIANCE:
        comps, values, n = leading_directions(df, first[0], k, features)
        return Decomposition(comps * sign_fix(comps), values, n)
    cov, n = covariance(df, features)
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    k = max(1, min(k, cov.shape[0], n))
    comps = vectors[:, :k]
    comps = comps * sign_fix(comps)
    return Decomposition(comps, values, n)


def loading_table(spark, components: np.ndarray) -> DataFrame:
    """(feature, component, loading) rows of a d x k matrix (model-sized)."""
    d, k = components.shape
    rows = [(i, c + 1, float(components[i, c])) for i in range(d) for c in range(k)]
    return spark.createDataFrame(rows, "feature int, component int, loading double")


def kmeans(df: DataFrame, k: int, iterations: int = 50, seed: int = 42,
           features: str = "features"):
    """Euclidean k-means; with fewer distinct rows than k, fewer clusters.

    MLlib's k-means|| initialisation returns at most as many centres as there
    are distinct rows, so no separate distinct count (a full shuffle) is run.
    Returns ``(model, assigned)``, where ``assigned`` adds ``cluster`` and
    ``distance`` (to its centre).  The centres table has at most k rows, a
    bound set by the parameter, and is broadcast for the distance.
    """
    k = max(1, k)
    vec = to_vector(df, features)
    # KMeans persists its input for the iterations and releases it afterwards.
    model = KMeans(k=k, maxIter=iterations, seed=seed, featuresCol="vec",
                   predictionCol="cluster").fit(vec)
    assigned = model.transform(vec).drop("vec")
    centres = [(i, [float(v) for v in c]) for i, c in enumerate(model.clusterCenters())]
    spark = df.sparkSession
    centre_df = spark.createDataFrame(centres, "cluster int, centre array<double>")
    sq = F.aggregate(F.zip_with(features, "centre", lambda a, b: (a - b) * (a - b)),
                     F.lit(0.0), lambda acc, v: acc + v)
    out = (assigned.withColumn("cluster", F.col("cluster").cast("int"))
           .join(F.broadcast(centre_df), "cluster")
           .withColumn("distance", F.sqrt(sq)).drop("centre"))
    return model, out


def clustering_cost(df: DataFrame, centres: list, features: str = "features") -> float:
    """Sum over rows of the squared distance to the nearest of the given centres.

    The centres (k of them, a parameter-sized list) are literals; distances
    are plain arithmetic over the vector's positions, the minimum over k is
    ``least``, then one global sum.  Unlike a model's training cost, this is
    measured at exactly the centres given.
    """
    x = F.col(features)
    dists = []
    for c in centres:
        terms = [(x[i] - F.lit(float(v))) * (x[i] - F.lit(float(v))) for i, v in enumerate(c)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        dists.append(total)
    nearest = F.least(*dists) if len(dists) > 1 else dists[0]
    value = df.agg(F.sum(nearest).alias("wcss")).first()["wcss"]
    return float(value or 0.0)
