"""Online regression over several hours against plain sequential NumPy (examples are invented)."""

import os
from datetime import datetime, timedelta

import numpy as np
import pytest

from tessera.plans import streams
from tessera.streaming import regression as SR

from tests.test_streams import numpy_online

T0 = datetime(2026, 5, 4, 8, 59, 30)


def test_hours_late_rows_and_dense_batches_equal_sequential_numpy(spark, tmp_path):
    rng, width = np.random.default_rng(4), 3
    # A batch of 2,000 examples, sparse ones over four hours, and late ones that come last.
    seconds = np.concatenate([np.full(2000, 35), rng.integers(0, 12_000, 150), rng.integers(0, 60, 5)])
    x = rng.normal(size=(len(seconds), width)).round(5)
    y = x @ [1.0, -2.0, 0.5] + 0.3
    times = [T0 + timedelta(seconds=int(s)) for s in seconds]
    rows = [(i, t, f"{float(b)!r}\t{','.join(map(repr, a.tolist()))}") for i, (t, a, b) in enumerate(zip(times, x, y))]
    steps = {"slow": 0.01, "fast": 0.3}
    handle = SR.regression_handler(spark, str(tmp_path / "out"), steps, width)
    for epoch, part in enumerate([rows[:2060], rows[2060:2150], rows[2150:], []]):
        given = spark.createDataFrame(part, "seq long, received_at timestamp, line string").repartition(3)
        handle(SR.checked_examples(given, width), epoch)
    got = {(r["model"], r["batch_start"]): r for r in SR.fold_weights(spark, str(tmp_path / "out")).collect()}
    starts = [t - timedelta(seconds=t.second % 10) for t in times]
    for name, step in steps.items():
        want = numpy_online(x, y, starts, step)
        assert {t for model, t in got if model == name} == set(want)
        for start, (w, mse) in want.items():
            row = got[name, start]
            assert np.allclose(row["weights"], w, rtol=1e-9, atol=1e-9) and row["examples"] == starts.count(start)
            assert row["mse_before"] == pytest.approx(mse, rel=1e-6, abs=1e-9)


def test_composed_maps_equal_single_steps():
    rng, width = np.random.default_rng(1), 4
    import pandas as pd
    rows = []
    for i in range(30):
        x, y = rng.normal(size=(5, width)), rng.normal(size=5)
        rows.append((i, 5, (x.T @ x).ravel() if i % 2 else None, None if i % 2 else x.ravel(), x.T @ y, y @ y))
    frame = pd.DataFrame(rows, columns=["batch_start", "n", "xtx", "xs", "xty", "yty"]).sample(frac=1, random_state=2)
    start = rng.normal(size=width)
    change = SR.compose_hour(frame, {"m": 0.1}, width)["m"]
    assert np.allclose(SR.apply_map(change, start), SR.train_hour(frame, {"m": start}, {"m": 0.1}, width)[-1][3])


@pytest.mark.parametrize("job", ["stream_regression", "stream_predict", "stream_monitor"])
def test_jobs_equal_numpy_on_the_stored_feed(spark, small_dir, job):
    feed = spark.read.schema("seq long, received_at timestamp, line string").parquet(os.path.join(small_dir, "example_feed.parquet"))
    rows = SR.checked_examples(feed.dropDuplicates(["seq"])).where("reason is null").orderBy("seq").collect()
    x, y, starts = np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows]), [r["batch_start"] for r in rows]
    found = getattr(streams, job)(spark, small_dir).collect()
    online = numpy_online(x, y, starts, 0.01)
    if job == "stream_regression":
        assert {r["batch_start"]: r["examples"] for r in found} == {s: starts.count(s) for s in starts}
        assert all(np.allclose(r["weights"], online[r["batch_start"]][0], atol=1e-9) for r in found)
    elif job == "stream_predict":
        want = {r["seq"]: online[s][0] @ v for r, s, v in zip(rows, starts, x)}
        assert {r["seq"] for r in found} == set(want)
        assert all(r["prediction"] == pytest.approx(want[r["seq"]], abs=1e-8) for r in found)
    else:
        with np.errstate(all="ignore"):
            models = {"step_0.01": online, "step_1.0": numpy_online(x, y, starts, 1.0)}
        assert len(found) == 2 * len(online)
        for r in found:
            mse = models[r["model"]][r["batch_start"]][1]
            if np.isfinite(mse) and mse < 1e300:
                assert r["mse"] == pytest.approx(mse, rel=1e-6, abs=1e-9) and r["rmse"] == pytest.approx(mse ** 0.5, rel=1e-6, abs=1e-5)
            else:
                assert r["mse"] is None or r["mse"] > 1e290
