"""Stored stream tables: few files, replays that replace, and a feed landed once (rows are invented)."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tessera.operators import purchases as P
from tessera.streaming import purchases as SP
from tessera.streaming.store import SegmentStore, Table

T0 = datetime(2026, 5, 4, 8, 0, 0)
FEED = "seq long, received_at timestamp, line string"


def segments(folder, table):
    return sorted(os.listdir(os.path.join(folder, table)))


def land(spark, handler, epoch, rows):
    batch = spark.createDataFrame(rows, FEED).coalesce(1)
    handler(SP.checked_stream(batch), epoch)


def batch_rows(i):
    """Three new rows, one sent again from an earlier micro-batch, and a late one for the first hour."""
    return [(10 * i + j, T0 + timedelta(minutes=9 * i + j), f"u{i % 7},Cover,1.{j}0") for j in range(3)] + [
        (10 * (i // 2), T0 + timedelta(minutes=9 * (i // 2)), f"u{i // 2 % 7},Cover,1.00"), (10 * i + 7, T0, "bad line")]


def test_fifty_micro_batches_and_a_restart_leave_few_files(spark, tmp_path):
    out, fan, rows = str(tmp_path / "tables"), 4, []
    handler = SP.feed_handler(SP.feed_store(out, fan))
    for i in range(50):
        if i == 30:  # a new process: it knows the folder only
            handler = SP.feed_handler(SP.feed_store(out, fan))
            land(spark, handler, i - 1, rows[-5:])  # and is given the last micro-batch again
        rows += batch_rows(i)
        land(spark, handler, i, rows[-5:])
    store = SP.feed_store(out, fan)
    stored = [r["seq"] for name in ("purchases", "quarantine") for r in store.read(spark, name).select("seq").collect()]
    assert sorted(stored) == sorted({r[0] for r in rows})
    found = {r["hour"]: tuple(r)[1:] for r in SP.reconcile_feed(spark, store).collect()}
    for hour, (delivered, purchases, quarantined, revenue) in found.items():
        own = [r for r in rows if r[1].replace(minute=0) == hour]
        good = {r[0]: float(r[2].split(",")[2]) for r in own if "," in r[2]}
        assert (delivered, purchases, quarantined) == (len(own), len(good), len({r[0] for r in own}) - len(good))
        assert round(sum(good.values()), 2) == float(revenue)
    # Valid segments grow with the logarithm of the micro-batches; only the first process's last ones are left over.
    unused = store.unused(spark)
    for name in SP.FEED_TABLES:
        assert len(segments(out, name)) <= 5 * fan
    assert len(segments(out, "manifest")) <= 8 and len(unused) <= 9 * fan


def test_a_replayed_micro_batch_replaces_its_first_attempt(spark, tmp_path):
    tables = {"sums": Table("k string, n long", ("k",), lambda rows: rows.groupBy("k").agg(F.sum("n").alias("n")))}
    store = SegmentStore(str(tmp_path / "s"), tables, fan=2)
    assert store.merged(spark, "sums").count() == 0
    for epoch, n in [(0, 1), (1, 10), (1, 20), (2, 100), (2, 100), (3, 1000)]:
        store.commit(epoch, {"sums": spark.createDataFrame([("a", n), ("b", 1)], "k string, n long")})
        assert {r["n"] for r in store.read(spark, "sums", before=1).collect()} == {1} if epoch <= 1 else True
    assert {r["k"]: r["n"] for r in store.merged(spark, "sums").collect()} == {"a": 1121, "b": 4}


def test_an_unfinished_micro_batch_is_invisible(spark, tmp_path):
    store = SegmentStore(str(tmp_path / "s"), {"t": Table("n long", ("n",)), "u": Table("n long", ("n",))})
    good, bad = spark.createDataFrame([(1,)], "n long"), spark.range(1).select(F.raise_error(F.lit("lost")).cast("long").alias("n"))
    store.commit(0, {"t": good, "u": good})
    try:
        store.commit(1, {"t": good, "u": bad})
    except Exception:
        pass
    assert (store.read(spark, "t").count(), store.read(spark, "u").count()) == (1, 1)
    assert len(store.unused(spark)) == 2


def test_landed_purchases_are_those_of_the_parser(spark, small_dir, tmp_path):
    feed = spark.read.schema(FEED).parquet(f"{small_dir}/purchase_feed.parquet")
    store = SP.feed_store(str(tmp_path / "t"))
    handler = SP.feed_handler(store)
    for epoch, part in enumerate(feed.randomSplit([1.0, 1.0, 1.0], 3)):
        handler(SP.checked_stream(part), epoch)
    want = P.valid_purchases(P.parse_purchase_lines(P.distinct_seq(feed)))
    got = store.read(spark, "purchases").select(want.columns)
    assert got.count() == want.count() and got.exceptAll(want).isEmpty()
