"""Very wide rows against NumPy's singular value decomposition."""

import numpy as np
import pyarrow as pa
import pytest

from tessera.operators import vectors as V
from tessera.operators.wide_vectors import leading_directions


def table(spark, rows):
    return spark.createDataFrame(pa.table({"features": pa.array(list(rows), pa.list_(pa.float64()))})).repartition(5)


def test_twenty_thousand_columns(spark):
    rng, n, width, k = np.random.default_rng(9), 150, 20_000, 6
    left, right = np.linalg.qr(rng.normal(size=(n, 60)))[0], np.linalg.qr(rng.normal(size=(width, 60)))[0]
    rows = left * (100 * 0.8 ** np.arange(60)) @ right.T + rng.normal(size=width)  # columns have means
    want_s, want_v = np.linalg.svd(rows - rows.mean(axis=0), full_matrices=False)[1:]
    found = V.decompose(table(spark, rows), k)
    assert found.n == n and found.components.shape == (width, k)
    assert np.allclose(found.singular_values(), want_s[:k], rtol=1e-6)
    assert np.allclose(np.abs((found.components * want_v[:k].T).sum(axis=0)), 1, atol=1e-6)


@pytest.mark.parametrize("shape", [(40, 7), (3, 50), (1, 5)])
def test_narrow_few_and_single_rows(spark, shape):
    rows = np.random.default_rng(2).normal(size=shape)
    components, values, n = leading_directions(table(spark, rows), shape[1], 5)
    want = np.linalg.svd(rows - rows.mean(axis=0))[1][:components.shape[1]] ** 2 / max(shape[0] - 1, 1)
    assert n == shape[0] and np.allclose(values[:len(want)], want, atol=1e-9)
    assert np.allclose(components.T @ components, np.eye(components.shape[1]), atol=1e-9)
