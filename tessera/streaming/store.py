"""Tables that grow by one micro-batch at a time and stay in few files.

Every micro-batch adds one segment to each table.  When ``fan`` segments of one level have come
together, they are merged into one of the next level, so a table of n micro-batches has about
``fan * log(n)`` segments.  A merge may also shrink them, as when it adds up partial sums.

A manifest names the segments that are valid after a micro-batch.  It appears under its final name only
when all of them are written.  A replayed micro-batch starts from the manifest before it, so what its
first attempt left behind counts nowhere.

Segments and manifests that this object wrote itself are deleted once the last two micro-batches do
without them.  Those of earlier runs stay; :meth:`SegmentStore.unused` lists them for whoever cleans up.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

FILE_BYTES = 128 << 20


@dataclass(frozen=True)
class Table:
    """``order`` sorts merged files, so that readers of few keys can skip most; ``merge`` may combine rows."""

    schema: str
    order: tuple[str, ...]
    merge: Callable[[DataFrame], DataFrame] = lambda rows: rows


class SegmentStore:
    def __init__(self, folder: str, tables: dict[str, Table], fan: int = 8):
        self.folder, self.tables, self.fan = folder.rstrip("/"), tables, fan
        self._own: list[str] = []  # what this object wrote and may delete

    def read(self, spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
        """All rows of a table, or those from micro-batches before ``before``; empty if there are none."""
        segments = self._manifest(spark, before).get(table, [])
        return self._rows(spark, table, segments)

    def merged(self, spark: SparkSession, table: str) -> DataFrame:
        """All rows of a table, combined as its merge does."""
        return self.tables[table].merge(self.read(spark, table))

    def commit(self, epoch: int, rows: dict[str, DataFrame]) -> None:
        """Add one micro-batch to the tables; all of it becomes visible at once."""
        spark = next(iter(rows.values())).sparkSession
        manifest = self._manifest(spark, epoch)
        for name, frame in rows.items():
            segments = [*manifest.get(name, []), self._write(frame, name, epoch, 0)]
            while full := [level for level, n in Counter(s["level"] for s in segments).items() if n >= self.fan]:
                level = min(full)
                old = [s for s in segments if s["level"] == level]
                joined = self.tables[name].merge(self._rows(spark, name, old))
                order, files = self.tables[name].order, -(-sum(s["bytes"] for s in old) // FILE_BYTES)
                joined = joined.repartitionByRange(max(1, files), *order).sortWithinPartitions(*order)
                segments = [s for s in segments if s["level"] != level] + [self._write(joined, name, epoch, level + 1)]
            manifest[name] = segments
        self._publish(spark, epoch, manifest)
        self._delete_own(spark)

    def unused(self, spark: SparkSession) -> list[str]:
        """Segments that the newest manifest doesn't name, as full paths."""
        used = {s["path"] for segments in self._manifest(spark).values() for s in segments}
        found = [f"{name}/{entry}" for name in self.tables for entry in self._list(spark, name)]
        return [f"{self.folder}/{path}" for path in found if path not in used]

    def _rows(self, spark: SparkSession, table: str, segments: list[dict]) -> DataFrame:
        schema = self.tables[table].schema
        if not segments:
            return spark.createDataFrame([], schema).limit(0)  # known to be empty, so joins with it are left out
        return spark.read.schema(schema).parquet(*[f"{self.folder}/{s['path']}" for s in segments])

    def _write(self, frame: DataFrame, name: str, epoch: int, level: int) -> dict:
        path = f"{name}/epoch={epoch}-{uuid.uuid4().hex[:8]}"
        self._own.append(path)
        frame.write.mode("errorifexists").parquet(f"{self.folder}/{path}")
        fs, full = self._path(frame.sparkSession, path)
        return {"path": path, "level": level, "bytes": fs.getContentSummary(full).getLength()}

    # Manifests are small files named by epoch and attempt; the newest name counts.

    def _manifest(self, spark: SparkSession, before: int | None = None) -> dict[str, list[dict]]:
        names = [n for n in self._list(spark, "manifest") if n[0] != "_" and (before is None or int(n.split("-")[0]) < before)]
        if not names:
            return {}
        return self._load(spark, max(names))

    def _load(self, spark: SparkSession, name: str) -> dict[str, list[dict]]:
        fs, path = self._path(spark, f"manifest/{name}")
        stream = fs.open(path)
        try:
            return json.loads(bytes(stream.readAllBytes()).decode())
        finally:
            stream.close()

    def _publish(self, spark: SparkSession, epoch: int, manifest: dict) -> None:
        attempts = sum(int(n.split("-")[0]) == epoch for n in self._list(spark, "manifest") if n[0] != "_")
        name = f"manifest/{epoch:012d}-{attempts:04d}"
        fs, draft = self._path(spark, f"manifest/_{uuid.uuid4().hex}")
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(manifest).encode()))
        stream.close()
        if not fs.rename(draft, self._path(spark, name)[1]):
            raise OSError(f"could not publish {self.folder}/{name}")
        self._own.append(name)

    def _delete_own(self, spark: SparkSession) -> None:
        names = [n for n in self._list(spark, "manifest") if n[0] != "_"]
        epochs = sorted({n.split("-")[0] for n in names})[-2:]  # a replay needs the micro-batch before it
        recent = [n for n in names if n.split("-")[0] in epochs]
        keep = {f"manifest/{n}" for n in recent}
        keep |= {s["path"] for name in recent for segments in self._load(spark, name).values() for s in segments}
        for path in [p for p in self._own if p not in keep]:
            fs, full = self._path(spark, path)
            fs.delete(full, True)
            self._own.remove(path)

    def _path(self, spark: SparkSession, path: str):
        full = spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{path}")
        return full.getFileSystem(spark._jsc.hadoopConfiguration()), full

    def _list(self, spark: SparkSession, path: str) -> list[str]:
        fs, full = self._path(spark, path)
        return [s.getPath().getName() for s in fs.listStatus(full)] if fs.exists(full) else []
