"""Whitening against plain integer sums and a direct eigendecomposition."""

import math
import random

import numpy as np

from opslake.llm.whitening import cross_products, whitened_vectors


def test_bit_planes_give_exact_products():
    rng = np.random.default_rng(1)
    for rows in (rng.integers(-40, 40, (300, 7)), rng.integers(-2**44, 2**44, (65, 3)), np.full((5, 2), 9)):
        exact = rows.astype(object)
        sums, products = cross_products(rows)
        assert (sums == exact.sum(axis=0)).all()
        assert (products == exact.T @ exact).all()


def made_up_rows(count=400, size=20):
    """Vectors with unequal spread, copies, and rows that can't be used."""
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0.2 * d, 0.1 * (d + 1)) for d in range(size)]) for i in range(count)]
    rows += [(count + i, rows[0][1]) for i in range(300)]
    rows += [(None, rows[1][1]), (3, rows[3][1])]
    bad = [(-1, None), (-2, [None] * size), (-3, [math.nan] + [0.0] * (size - 1)), (-4, [math.inf] * size),
           (-5, []), (-6, [1.0, 2.0])]
    return rows, bad


def test_matches_direct_decomposition(spark):
    rows, bad = made_up_rows()
    table = spark.createDataFrame([(i, v, "x") for i, v in rows + bad], "vec_id bigint, embedding array<float>, n string")
    found = whitened_vectors(table.repartition(4)).collect()
    grid = [(i, [math.floor(64 * float(np.float32(c))) + 1_000_000 for c in v]) for i, v in rows]
    fit = np.array(sorted({tuple(v) for _, v in grid}))
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1][:16], axes[:, ::-1][:, :16]
    assert len(found) == 16 * len(rows)
    assert {r.n for r in found} == {n} and {r.identity_error for r in found}.pop() < 1e-9
    by_row = {}
    for r in found:
        by_row.setdefault(r.vec_id, {})[r.component] = r
    sign = None
    for vec_id, x in grid:
        wanted = (np.array(x) - sums / n) @ axes / np.sqrt(values)
        got = by_row[vec_id]
        assert got[1].deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x, sums, strict=True))
        flat = np.array([got[c].whitened for c in range(1, 17)])
        sign = np.sign(flat * wanted) if sign is None else sign
        assert np.allclose(flat, wanted * sign, atol=1e-8)
    share = [by_row[0][c].explained for c in range(1, 17)]
    assert np.allclose(share, values / np.trace(centred.T @ centred / n), rtol=1e-9)


def test_no_vectors_and_no_spread(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whitened_vectors(spark.createDataFrame([], schema)).count() == 0
    assert whitened_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 1.0])], schema)).count() == 0
    few = whitened_vectors(spark.createDataFrame([(1, [0.5, 1.0]), (2, [0.5, 2.0])], schema)).collect()
    assert sorted((r.vec_id, r.component, round(abs(r.whitened), 9), r.explained) for r in few) == [
        (1, 1, 1.0, 1.0), (2, 1, 1.0, 1.0)]
