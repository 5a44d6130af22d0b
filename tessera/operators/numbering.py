"""Global running totals and row numbers without a single-partition window.

A window with an ``orderBy`` but no ``partitionBy`` moves every row into one
task.  Here rows are range-partitioned on the order instead; each partition
computes its own running sums (Arrow batches, in order), a per-partition
total is aggregated (one row per partition), and the offsets of earlier
partitions are added back through a broadcast of that tiny table.  Work and
memory per task stay bounded by the partition size.

Range bounds come from a sample, so two evaluations of the same input could
split it differently.  The locally summed rows are therefore checkpointed
once (to the shared checkpoint folder) and both the totals and the final
rows are read from that copy.

The order columns must form a total order (unique).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.session import checkpoint_root

PART = "_part"


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(df: DataFrame, order_cols: list, value_cols: list[str],
                   prefix: str = "cum_", num_partitions: int | None = None) -> DataFrame:
    """Add inclusive running sums ``<prefix><col>`` of ``value_cols`` in ``order_cols`` order.

    Null values count as 0.  Integer columns give bigint sums, others double.
    """
    n = _partitions(df, num_partitions)
    ranged = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    int_types = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
    kinds = {c: isinstance(df.schema[c].dataType, int_types) for c in value_cols}
    out_fields = list(ranged.schema.fields) + [
        T.StructField(prefix + c, T.LongType() if kinds[c] else T.DoubleType(), False)
        for c in value_cols] + [T.StructField(PART, T.IntegerType(), False)]
    out_schema = T.StructType(out_fields)
    arrow_types = {c: (pa.int64() if kinds[c] else pa.float64()) for c in value_cols}

    def local_sums(batches):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        carry = {c: 0 for c in value_cols}
        for batch in batches:
            arrays = list(batch.columns)
            names = list(batch.schema.names)
            for c in value_cols:
                col = batch.column(c)
                dtype = np.int64 if kinds[c] else np.float64
                vals = col.fill_null(0).to_numpy(zero_copy_only=False).astype(dtype)
                sums = np.cumsum(vals) + carry[c]
                if len(sums):
                    carry[c] = sums[-1]
                arrays.append(pa.array(sums, type=arrow_types[c]))
                names.append(prefix + c)
            arrays.append(pa.array(np.full(batch.num_rows, pid, dtype=np.int32)))
            names.append(PART)
            yield pa.RecordBatch.from_arrays(arrays, names=names)

    checkpoint_root(df.sparkSession)
    local = ranged.mapInArrow(local_sums, out_schema).checkpoint(eager=True)
    totals = (local.select(PART, *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in value_cols])
              .groupBy(PART).agg(*[F.sum(c).alias("t_" + c) for c in value_cols]))
    # One row per partition: a window over it is tiny.
    before = Window.orderBy(PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        PART, *[F.coalesce(F.sum("t_" + c).over(before), F.lit(0)).alias("o_" + c)
                for c in value_cols])
    joined = local.join(F.broadcast(offsets), PART, "left")
    cols = [F.col(f.name) for f in ranged.schema.fields]
    for c in value_cols:
        total = F.col(prefix + c) + F.coalesce(F.col("o_" + c), F.lit(0))
        cols.append((total if kinds[c] else total.cast("double")).alias(prefix + c))
    return joined.select(*cols)


def global_row_number(df: DataFrame, order_cols: list, name: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number in ``order_cols`` order."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    numbered = running_totals(ones, order_cols, ["_one"], prefix="_n",
                              num_partitions=num_partitions)
    return numbered.withColumnRenamed("_n_one", name).drop("_one")


def dense_index(values: DataFrame, col: str, name: str = "index",
                num_partitions: int | None = None) -> DataFrame:
    """Map each distinct value of ``col`` to a 0-based index in ascending order."""
    distinct = values.select(col).where(F.col(col).isNotNull()).distinct()
    numbered = global_row_number(distinct, [col], name="_rn", num_partitions=num_partitions)
    return numbered.select(col, (F.col("_rn") - 1).cast("int").alias(name))
