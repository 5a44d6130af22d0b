"""Helpers shared by the text operators: Arrow text columns as bytes, stored intermediate tables.

Python code works on Arrow batches cut by text volume, so the memory of a task
depends on the longest text it meets, never on how many rows a batch has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import run_folder

BLOCK_BYTES = 4 << 20


def text_blocks(batches: Iterable[pa.RecordBatch], column: str,
                max_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``max_bytes`` of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        block = np.cumsum(sizes.to_numpy(zero_copy_only=False).astype(np.int64)) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, one after another, and the n + 1 offsets between them (null: empty)."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column) or offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later steps then neither repeat the work nor depend on a lost executor, and row ids
    given before the write keep their rows.
    """
    return _written(df, run_folder(df.sparkSession, job))


def _written(df: DataFrame, folder: str) -> DataFrame:
    df.write.mode("errorifexists").option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A function like :func:`stored` whose tables are deleted when the block ends.

    What leaves the block must have been stored elsewhere before.
    """
    folder, numbers = run_folder(spark, "temporary"), count()
    try:
        yield lambda df, name: _written(df, f"{folder}/{name}-{next(numbers)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def free_name(taken: Iterable[str], name: str) -> str:
    """``name``, with underscores added until no given column has it (in any letter case)."""
    lower = {column.lower() for column in taken}
    while name.lower() in lower:
        name += "_"
    return name


def learn_rows(key: str, folds: int, held_out: int):
    """Whether a row may be learned from: crc32 of its id as text, modulo ``folds``, is not ``held_out``."""
    fold = F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds
    return fold != held_out
