"""Whitening against a full eigendecomposition of the same vectors."""

from __future__ import annotations

import numpy as np

from socialpulse.llm import whitening


def vectors(n: int, dimensions: int) -> np.ndarray:
    dice = np.random.default_rng(4)
    mixed = dice.standard_normal((n, dimensions)) * np.linspace(3, 1, dimensions)
    return np.floor(64 * mixed @ np.linalg.qr(dice.standard_normal((dimensions, dimensions)))[0]).astype(int) + 1000


def test_matches_full_decomposition(spark):
    x = vectors(400, 30)
    rows = [(i, row.tolist(), 1) for i, row in enumerate(x)]
    # Repeats, a missing id, other lengths and missing vectors.
    rows += [rows[3], (7, rows[8][1], 1), (None, rows[0][1], 1), (900, [1, 2], 1), (901, [], 1), (902, None, 1)]
    got = whitening.whiten(spark.createDataFrame(rows, "vec_id long, x array<long>, n long"), k=5).toPandas()
    assert len(got) == 5 * 403
    apart = len(x) * x - x.sum(axis=0)
    values, components = np.linalg.eigh((apart / len(x)).T @ (apart / len(x)) / len(x))
    values, components = values[::-1], components[:, ::-1]
    white = (apart / len(x)) @ components[:, :5] / np.sqrt(values[:5])
    for component, part in got.groupby("component"):
        part = part[part.vec_id.notna()].drop_duplicates("vec_id").sort_values("vec_id")
        both = np.c_[part.whitened, white[:, component - 1]]
        same = np.arange(len(x)) != 7
        assert min(abs(both[same] @ [1, -1]).max(), abs(both[same] @ [1, 1]).max()) < 1e-9
        assert np.allclose(part.explained, values[component - 1] / values.sum(), rtol=1e-10)
        assert (part.deviation.to_numpy()[same] == (apart**2).sum(axis=1)[same]).all()
    assert got.identity_error.max() < 1e-9 and set(got.n) == {400}


def test_vectors_without_variance(spark):
    same = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, x array<long>")
    assert whitening.whiten(same).count() == 0
    assert whitening.whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [i, 2 * i, 7]) for i in range(9)], "vec_id long, x array<long>")
    assert {row["component"] for row in whitening.whiten(line).collect()} == {1}


def test_entries_become_whole_numbers(spark):
    odd = [(1, [0.5, -0.01]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("inf"), 1.0])]
    rows = spark.createDataFrame(odd, "vec_id long, v array<float>").where(whitening.finite("v"))
    assert [tuple(row) for row in rows.select("vec_id", whitening.whole_numbers("v")).collect()] == [(1, [1000032, 999999])]
