"""Labelled feature rows from delimited exports, feature statistics and scaling.

Feature vectors are ``array<double>`` columns.  Statistics over a fixed
number of positions are one global aggregate with a few expressions per
position (partial aggregation, one row to the driver), not an explode.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import NUMBER, WS_CLASS, first_invalid, strip_ws
from tessera.operators.metrics import binary_metrics_by

PAGE_FIELDS = 27
PAGE_FEATURES = 22


def parse_page_rows(rows: DataFrame) -> DataFrame:
    """Page export to ``line_no, category, label, features`` plus ``reason``.

    27 tab-separated fields, quotes deleted; label is the last field (0 or 1);
    category is field 3; features are fields 4-25, ``?`` as 0, negatives as 0.
    """
    staged = rows.withColumn("_parts", F.transform(F.split(F.col("line"), "\t", -1),
                                                   lambda p: F.regexp_replace(p, '"', "")))
    parts = F.col("_parts")
    label_text = F.get(parts, PAGE_FIELDS - 1)
    staged = (staged.withColumn("_label", F.when(label_text.rlike(NUMBER), label_text.try_cast("double")))
              .withColumn("_raw", F.slice(parts, 5, PAGE_FEATURES)))
    label, raw = F.col("_label"), F.col("_raw")
    bad_number = F.exists(raw, lambda f: (f != "?") & ~f.rlike(NUMBER))
    reason = first_invalid(
        (F.size(parts) != PAGE_FIELDS, "field_count"),
        (label.isNull() | ~label.isin(0.0, 1.0), "bad_label"),
        (bad_number, "bad_number"),
    )
    staged = staged.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    values = F.transform(raw, lambda f: F.when(f == "?", F.lit(0.0)).otherwise(
        F.greatest(f.try_cast("double"), F.lit(0.0))))
    return staged.select(
        "line_no", "line",
        F.when(ok, F.get(parts, 3)).alias("category"),
        F.when(ok, label).alias("label"),
        F.when(ok, values).alias("features"),
        F.col("reason"))


def feature_stats(rows: DataFrame, width: int, features: str = "features") -> DataFrame:
    """Mean, min, max, non-zeros and sample variance per position, one aggregate."""
    x = F.col(features)
    aggs = []
    for i in range(width):
        v = x[i]
        aggs += [F.avg(v), F.min(v), F.max(v), F.count_if(v != 0), F.var_samp(v)]
    one = rows.agg(*aggs)
    cols = one.columns
    structs = [F.struct(F.lit(i).alias("feature"),
                        F.col(cols[5 * i]).alias("mean"),
                        F.col(cols[5 * i + 1]).alias("min"),
                        F.col(cols[5 * i + 2]).alias("max"),
                        F.col(cols[5 * i + 3]).cast("bigint").alias("nonzeros"),
                        F.col(cols[5 * i + 4]).alias("variance")) for i in range(width)]
    return one.select(F.explode(F.array(*structs)).alias("s")).select("s.*")


def fit_scaler(rows: DataFrame, width: int, features: str = "features") -> tuple[list, list]:
    """Means and sample standard deviations per position (model-sized, on the driver)."""
    x = F.col(features)
    aggs = []
    for i in range(width):
        aggs += [F.avg(x[i]), F.stddev_samp(x[i])]
    row = rows.agg(*aggs).first()
    means = [row[2 * i] for i in range(width)]
    stds = [row[2 * i + 1] for i in range(width)]
    return means, stds


def scale(features: Column, means: list, stds: list) -> Column:
    """``(x - mean) / std`` per position; a zero or undefined std gives 0."""
    parts = []
    for i, (m, s) in enumerate(zip(means, stds)):
        if m is None or s is None or s == 0 or not math.isfinite(s):
            parts.append(F.lit(0.0))
        else:
            parts.append((features[i] - F.lit(float(m))) / F.lit(float(s)))
    return F.array(*parts)


def rental_features(rentals: DataFrame) -> DataFrame:
    """Nine calendar and weather features, rental count as label; one row per instant."""
    names = ["season", "yr", "mnth", "hr", "holiday", "weekday", "workingday", "temp", "atemp"]
    return (rentals.dropDuplicates(["instant"])
            .select("instant", F.col("cnt").cast("double").alias("label"),
                    F.array(*[F.col(c).cast("double") for c in names]).alias("features")))


def failure_rows(lines: DataFrame, negative: str = "neg", missing: str = "na",
                 keep: tuple[str, ...] = ()) -> DataFrame:
    """Label 0 for exactly ``negative`` in the first field, else 1; unreadable readings are 0."""
    parts = F.split(F.col("line"), ",", -1)
    label = F.when(F.get(parts, 0) == negative, 0.0).otherwise(1.0)
    values = F.transform(F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))), lambda f: F.when(
        F.lower(f) == missing, F.lit(0.0)).when(
        f.rlike(NUMBER), f.try_cast("double")).otherwise(F.lit(0.0)))
    return lines.select(label.alias("label"), values.alias("features"), *keep)


def failure_signals(lines: DataFrame) -> DataFrame:
    """How well each reading alone tells failures from the rest: ``feature, missing, auc``.

    ``auc`` is the chance that a failing line has the larger value, ties counting half; null if
    one of the two labels is absent.  Unreadable readings count as 0, as in ``failure_rows``.
    """
    unreadable = F.transform(F.slice(F.split("line", ",", -1), 2, 1 << 30), lambda f: ~f.rlike(NUMBER))
    readings = (failure_rows(lines.withColumn("unreadable", unreadable), keep=("unreadable",))
                .select("label", F.posexplode(F.arrays_zip("features", "unreadable")).alias("feature", "reading"))
                .select("feature", "label", F.col("reading.features").alias("score"),
                        F.col("reading.unreadable").alias("unreadable")))
    missing = readings.groupBy("feature").agg(F.count_if("unreadable").alias("missing"))
    areas = binary_metrics_by(readings, "feature").select("feature", F.col("roc_auc").alias("auc"))
    return missing.join(areas, "feature").select("feature", "missing", "auc")


def label_first(lines: DataFrame) -> DataFrame:
    """``label, features`` from trimmed numeric lines, plus ``reason``; empty lines are skipped."""
    staged = lines.withColumn("_text", strip_ws(F.col("line"))).where(F.col("_text") != "")
    no_tail = F.regexp_replace(F.col("_text"), ",+$", "")  # a blank last piece stays, and is bad
    staged = staged.withColumn("_pieces", F.transform(F.split(no_tail, ",", -1), lambda p: strip_ws(p)))
    pieces = F.col("_pieces")
    staged = staged.withColumn("reason", first_invalid(
        (F.exists(pieces, lambda p: ~p.rlike(NUMBER)), "not_numeric")))
    values = F.transform(pieces, lambda p: p.try_cast("double"))
    ok = F.col("reason").isNull()
    return staged.select("line",
                         F.when(ok, F.get(values, 0)).alias("label"),
                         F.when(ok, F.slice(values, 2, F.size(values))).alias("features"),
                         "reason")
