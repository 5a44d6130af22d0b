"""Each row of a feed once, however late it comes and however often it is sent.

Copies of a row share its ``seq`` and ``received_at``, so they fall into the same hour.  A
micro-batch drops the rows whose ``seq`` an earlier one has taken; it reads only the hours it touches,
keeps nothing in memory, and loses no row for being late.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.purchases import batch_start
from tessera.streaming.store import SegmentStore, Table

TAKEN = {"taken": Table("seq long, hour timestamp", ("hour", "seq"))}


def hour_of(column: str = "received_at"):
    return batch_start(F.col(column), 3600)


def in_hours(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The ``rows`` whose ``hour`` occurs in ``touched``, as a filter that the file reader can use."""
    return rows.where(F.col("hour").isin([r["hour"] for r in touched.select("hour").distinct().collect()]))


def deliver_once(handler, folder: str, parse: Callable[[DataFrame], DataFrame] | None = None):
    """Wrap a ``foreachBatch`` handler: it gets only rows that no earlier micro-batch had.

    A replayed micro-batch gets the same rows again, since only earlier ones count.  ``parse`` may add
    columns; it runs after repeated rows are dropped, so that only the rows as they came are shuffled.
    """
    store = SegmentStore(folder, TAKEN)

    def handle(batch: DataFrame, epoch: int) -> None:
        unique = batch.dropDuplicates(["seq"])
        unique = (parse(unique) if parse else unique).withColumn("hour", hour_of()).persist()
        try:
            seen = in_hours(store.read(batch.sparkSession, "taken", before=epoch), unique)
            # Kept, as each use of the fresh rows would read the stored hours again.
            repeated = unique.select("seq").join(seen, "seq", "left_semi").persist()
            try:
                fresh = unique.join(repeated, "seq", "left_anti").select(*unique.columns)
                handler(fresh.drop("hour"), epoch)
                store.commit(epoch, {"taken": fresh.select("seq", "hour")})
            finally:
                repeated.unpersist()
        finally:
            unique.unpersist()

    return handle
