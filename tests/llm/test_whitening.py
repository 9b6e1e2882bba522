"""Embedding whitening against a direct eigendecomposition, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from emporia.llm.whitening import Spectrum, whiten


def scatter(x):
    centred = x - x.mean(0)
    return centred.T @ centred


@pytest.mark.parametrize("block", [1, 5, 200])
@pytest.mark.parametrize("kind", ["spread", "few", "copies", "flat", "grid"])
def test_updates_and_joins_keep_the_scatter(kind, block):
    draw = np.random.default_rng(7)
    x = np.floor(draw.normal(size=(120, 6)) * 40).astype(np.int64)
    if kind == "few":
        x = x[:4]
    if kind == "copies":
        x[:, 5] = x[:, 0]
        x[60:] = x[:60]
    if kind == "flat":
        x[:, 1:] = 3
    if kind == "grid":  # equal eigenvalues
        x = np.array([s * 8 * np.eye(6, dtype=np.int64)[i] for i in range(6) for s in (1, -1)])
    one, other = (Spectrum(np.zeros(6, np.int64)) for _ in range(2))
    for at in range(0, len(x), block):
        (one if at < len(x) // 3 else other).add(x[at : at + block])
    one.join(other)
    made = one.vectors * one.values @ one.vectors.T
    assert one.n == len(x) and (one.sums == x.sum(0)).all()
    assert np.abs(made - scatter(x)).max() <= 1e-12 * max(np.abs(scatter(x)).max(), 1)
    assert np.abs(one.vectors.T @ one.vectors - np.eye(len(one.values))).max(initial=0) < 1e-12


def test_whitened_rows_match_a_direct_decomposition(spark):
    draw = np.random.default_rng(8)
    made = draw.normal(size=(300, 5)) * [4, 3, 2, 1, 0.5]
    rows = [(i, v.astype(np.float32).tolist()) for i, v in enumerate(made)]
    # copies, rows without an id, and vectors that cannot be used
    rows += [(1000 + i, rows[0][1]) for i in range(200)] + [(None, rows[1][1])]
    rows += [(2000, None), (2001, [1.0, None, 0.0, 0.0, 0.0]), (2002, [math.nan] * 5), (2003, [math.inf] * 5), (2004, []), (2005, [1.0, 2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").selectExpr("*", "1 AS x", "2 AS id", "3 AS n").repartition(20)
    x = np.floor(256 * np.array([v for _, v in rows[:501]], np.float32).astype(float)).astype(np.int64)
    points = np.unique(x, axis=0)
    n, sums = len(points), points.sum(0)
    values, vectors = np.linalg.eigh(scatter(points) / n)
    got = whiten(frame).collect()
    assert len(got) == 4 * 501
    for component in range(1, 5):
        vector, value = vectors[:, -component], values[-component]
        expected = {i: (x[k] - sums / n) @ vector / np.sqrt(value) for k, (i, _) in enumerate(rows[:501])}
        mine = [r for r in got if r.component == component]
        sign = np.sign(mine[0].whitened * expected[mine[0].vec_id])
        for r in mine:
            assert abs(r.whitened - sign * expected[r.vec_id]) < 1e-9
            assert r.n == n and abs(r.explained - value / values.sum()) < 1e-9 and r.identity_error < 1e-9
    deviations = {i: int(((n * x[k] - sums) ** 2).sum()) for k, (i, _) in enumerate(rows[:501])}
    assert all(r.deviation == deviations[r.vec_id] for r in got)


def test_vectors_without_spread_have_no_components(spark):
    frame = spark.createDataFrame([(1, [0.5, 0.5]), (2, [0.5, 0.5])], "vec_id long, embedding array<float>")
    assert whiten(frame).count() == whiten(frame.limit(0)).count() == 0
