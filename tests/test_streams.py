"""Streams over files, one file per micro-batch: stream equals batch, restarts count once."""

import os
import re
import time
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tessera.operators import purchases as P
from tessera.plans import streams
from tessera.streaming import purchases as SP
from tessera.streaming import regression as SR
from tessera.streaming.delivery import deliver_once

T0 = datetime(2026, 5, 4, 8, 0, 0)


def write_batch(folder, name, rows, columns):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    frame = pd.DataFrame(rows, columns=columns)
    if not rows:
        frame = frame.astype({"seq": "int64", "received_at": "datetime64[us]", "line": "object"})
    frame.to_parquet(path, index=False, coerce_timestamps="us")
    # Increasing modification times keep the file order of the stream.
    stamp = time.time() + len(os.listdir(folder))
    os.utime(path, (stamp, stamp))


def purchase_files(folder):
    cols = ["seq", "received_at", "line"]
    # Invented purchases.  File 2 repeats seq 2 and brings a late row (seq 3) for the first batch.
    write_batch(folder, "a.parquet", [
        (1, T0 + timedelta(seconds=1), "ann,Cover,1.00"),
        (2, T0 + timedelta(seconds=3), "bob,Case,2.50"),
        (4, T0 + timedelta(seconds=12), "ann,Case,2.50"),
    ], cols)
    write_batch(folder, "b.parquet", [
        (2, T0 + timedelta(seconds=3), "bob,Case,2.50"),
        (3, T0 + timedelta(seconds=5), "cy,Case,4.00"),
        (5, T0 + timedelta(seconds=25), "bad line"),
        (6, T0 + timedelta(seconds=31), "dee,Cover,1.00"),
    ], cols)
    # An empty micro-batch.
    write_batch(folder, "c.parquet", [], cols)


def batch_expected(spark, folder):
    rows = spark.read.parquet(folder).dropDuplicates(["seq"])
    parsed = P.parse_purchase_lines(rows).withColumn("batch_start", P.batch_start(F.col("received_at")))
    return P.purchase_summary(P.valid_purchases(parsed).withColumn(
        "batch_start", P.batch_start(F.col("received_at"))), ["batch_start"],
        groups=parsed.select("batch_start"))


def test_batch_summary_stream_equals_batch(spark, tmp_path):
    src = str(tmp_path / "feed")
    purchase_files(src)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    stream = SP.checked_stream(SP.feed_stream(spark, src, max_files_per_trigger=1))
    SP.run_batches(stream, SP.summary_handler(out), ckpt)
    got = sorted(tuple(r) for r in SP.fold_summaries(spark, out).collect())
    want = sorted(tuple(r) for r in batch_expected(spark, src).collect())
    assert got == want
    by_start = {r[0]: r for r in got}
    assert by_start[T0][1:3] == (3, 3)
    assert by_start[T0 + timedelta(seconds=20)][1:] == (0, 0, P_dec("0.00"), None, 0)


def P_dec(text):
    from decimal import Decimal
    return Decimal(text)


def test_user_totals_survive_a_restart(spark, tmp_path):
    src = str(tmp_path / "feed")
    cols = ["seq", "received_at", "line"]
    write_batch(src, "a.parquet", [(1, T0, "ann,Cover,1.00"), (2, T0, "bob,Case,2.50")], cols)
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")

    def run():
        SP.run_batches(SP.checked_stream(SP.feed_stream(spark, src, 1)), SP.totals_handler(out), ckpt)

    run()
    first = {r["user"]: (r["purchases"], str(r["revenue"])) for r in SP.fold_totals(spark, out).collect()}
    assert first == {"ann": (1, "1.00"), "bob": (1, "2.50")}
    # After the stop: a replayed seq and new purchases arrive.
    write_batch(src, "b.parquet", [(2, T0, "bob,Case,2.50"), (3, T0 + timedelta(seconds=40), "ann,Case,2.50")], cols)
    run()
    second = {r["user"]: (r["purchases"], str(r["revenue"])) for r in SP.fold_totals(spark, out).collect()}
    assert second == {"ann": (2, "3.50"), "bob": (1, "2.50")}


def test_preview_keeps_ten_smallest_seqs(spark, tmp_path):
    src = str(tmp_path / "feed")
    rows = [(i, T0 + timedelta(seconds=i % 7), f"u{i},Cover,1.00") for i in range(30, 0, -1)]
    write_batch(src, "a.parquet", rows[:15], ["seq", "received_at", "line"])
    write_batch(src, "b.parquet", rows[15:], ["seq", "received_at", "line"])
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    SP.run_batches(SP.checked_stream(SP.feed_stream(spark, src, 1)), SP.preview_handler(out), ckpt)
    got = sorted(r["seq"] for r in SP.fold_preview(spark, out).collect())
    assert got == list(range(1, 11))


def numpy_online(x, y, starts, step):
    w = np.zeros(x.shape[1])
    out = {}
    for s in sorted(set(starts)):
        sel = np.array([b == s for b in starts])
        xb, yb = x[sel], y[sel]
        mse_before = np.mean((xb @ w - yb) ** 2)
        w = w - step * ((xb @ w - yb)[:, None] * xb).mean(axis=0)
        out[s] = (w.copy(), mse_before)
    return out


def test_online_regression_equals_sequential_numpy(spark, tmp_path):
    rng = np.random.default_rng(9)
    width, n = 100, 60
    x = np.round(rng.normal(size=(n, width)), 5)
    true_w = rng.normal(size=width)
    y = x @ true_w + 0.5
    times = [T0 + timedelta(seconds=int(s)) for s in np.sort(rng.integers(0, 90, size=n))]
    lines = ["%r\t%s" % (float(y[i]), ",".join("%.5f" % v for v in x[i])) for i in range(n)]
    rows = [(i + 1, times[i], lines[i]) for i in range(n)]
    src = str(tmp_path / "examples")
    # The last file holds a late example of the first batch and a repeated seq.
    write_batch(src, "a.parquet", rows[:30], ["seq", "received_at", "line"])
    write_batch(src, "b.parquet", rows[30:55] + [rows[3]], ["seq", "received_at", "line"])
    write_batch(src, "c.parquet", rows[55:] + [(999, times[0], lines[0])], ["seq", "received_at", "line"])
    x_all = np.vstack([x, x[0]])
    y_all = np.append(y, y[0])
    starts = [t - timedelta(seconds=t.second % 10, microseconds=t.microsecond) for t in times + [times[0]]]
    out, ckpt = str(tmp_path / "out"), str(tmp_path / "ckpt")
    feed = SP.feed_stream(spark, src, 1)
    steps = {"slow": 0.01, "fast": 1.0}
    SP.run_batches(SR.checked_examples(feed), SR.regression_handler(spark, out, steps), ckpt)
    got = SR.fold_weights(spark, out).collect()
    for name, step in steps.items():
        want = numpy_online(np.asarray(x_all, float), np.asarray(y_all, float),
                            [s.replace(tzinfo=None) for s in starts], step)
        mine = {r["batch_start"]: r for r in got if r["model"] == name}
        assert set(mine) == set(want)
        for s, (w, mse) in want.items():
            if np.all(np.isfinite(w)):
                assert np.allclose(mine[s]["weights"], w, rtol=1e-7, atol=1e-7)
            if np.isfinite(mse) and mse < 1e300:
                assert abs(mine[s]["mse_before"] - mse) <= 1e-6 * max(1.0, mse)


def test_replayed_batch_id_replaces_its_output(spark, tmp_path):
    out = str(tmp_path / "out")
    rows = spark.createDataFrame([(1, T0, "ann,Cover,1.00"), (2, T0, "bob,Case,2.50")],
                                 "seq long, received_at timestamp, line string")
    batch = P.parse_purchase_lines(rows).withColumn("batch_start", P.batch_start(F.col("received_at")))
    handle = SP.summary_handler(out)
    handle(batch, 0)
    handle(batch, 0)
    got = SP.fold_summaries(spark, out).collect()
    assert [(r["purchases"], str(r["revenue"])) for r in got] == [(2, "3.50")]


def test_jobs_keep_rows_that_come_hours_late_and_go_on_after_a_stop(spark, tmp_path):
    # Invented purchases out of time order; the second file set arrives between two runs.
    tables, cols = tmp_path / "tables", ["seq", "received_at", "line"]
    feed = str(tables / "purchase_feed.parquet")
    write_batch(feed, "a.parquet", [(7, T0 + timedelta(hours=5), "ann,Cover,1.00")], cols)
    write_batch(feed, "b.parquet", [(8, T0 + timedelta(hours=9), "bob,Case,2.50"), (9, T0, "n/a")], cols)
    jobs = {name: getattr(streams, name) for name in
            ("stream_user_totals", "stream_batch_summary", "stream_purchase_preview")}
    for name, job in jobs.items():
        job(spark, str(tables), state_folder=str(tmp_path / name))
    write_batch(feed, "c.parquet", [(1, T0 + timedelta(minutes=2), "cy,Case,2.50"),
                                    (7, T0 + timedelta(hours=5), "ann,Cover,1.00")], cols)
    got = {name: job(spark, str(tables), state_folder=str(tmp_path / name)).collect() for name, job in jobs.items()}
    totals = {r["user"]: (r["purchases"], str(r["revenue"])) for r in got["stream_user_totals"]}
    assert totals == {"ann": (1, "1.00"), "bob": (1, "2.50"), "cy": (1, "2.50")}
    assert sorted(tuple(r) for r in got["stream_batch_summary"]) == sorted(
        tuple(r) for r in batch_expected(spark, feed).collect())
    assert sorted(r["seq"] for r in got["stream_purchase_preview"]) == [1, 7, 8]
    bad = spark.read.parquet(str(tmp_path / "stream_batch_summary" / "out" / "quarantine")).collect()
    assert [r["seq"] for r in bad] == [9]


def test_stored_rows_are_read_once_however_often_a_handler_uses_its_rows(spark, tmp_path):
    # Invented lines; seq 2 comes again in the second micro-batch, a row without seq or line in both.
    schema = "seq long, received_at timestamp, line string"
    first = [(1, T0, "ann,Cover,1.00"), (2, T0, "bob,Case,2.50"), (2, T0, "bob,Case,2.50"), (None, T0, None)]
    second = [(2, T0, "bob,Case,2.50"), (3, T0, "cy,Case,4.00"), (None, T0, None)]
    plans, got = [], []

    def keep(rows, epoch):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        got.append(sorted((r["seq"] or 0, r["user"]) for r in rows.collect()))

    handle = deliver_once(keep, str(tmp_path / "delivered"), SP.checked_stream)
    for epoch, rows in enumerate((first, second)):
        handle(spark.createDataFrame(rows, schema), epoch)
    assert got == [[(0, None), (1, "ann"), (2, "bob")], [(0, None), (3, "cy")]]
    assert not re.search(r"\bRelation \[", plans[1])  # no file is read beside the cached rows
