"""Whitening against a dense eigensolver, on vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from ledgerflow.llm import whitening

SPECTRA = [[5, 5, 5, 3, 2, 2, 1e-3, 0, 0, 0], [1] * 12, list(range(64, 0, -1)), [1e9, 1, 1, 1e-5], [7]]


@pytest.mark.parametrize("spectrum", SPECTRA)
def test_leading_eigenvectors(spectrum):
    size = len(spectrum)
    turn, _ = np.linalg.qr(np.random.default_rng(2).standard_normal((size, size)))
    matrix = turn * np.array(spectrum, float) @ turn.T
    values, vectors = whitening.leading_eigenvectors((matrix + matrix.T) / 2, 8)
    assert len(values) == min(8, sum(v / max(spectrum) > 1e-12 for v in spectrum))
    assert values == pytest.approx(sorted(spectrum, reverse=True)[: len(values)], abs=1e-13 * max(spectrum))
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(matrix @ vectors - vectors * values).max() < 1e-12 * max(spectrum)


def test_every_usable_vector_is_whitened(spark):
    rng = np.random.default_rng(3)
    made = (rng.standard_normal((80, 6)) * [9, 5, 3, 2, 1, 0.5] + 4).tolist()
    odd = [None, [], [1.0, None, 3.0, 4.0, 5.0, 6.0], [math.nan] * 6, [math.inf] * 6, [1.0] * 5]
    rows = [(k, v, "mine", k) for k, v in enumerate([*made, *odd, made[0]])]
    df = spark.createDataFrame(rows, "vec_id int, embedding array<double>, whitened string, deviation int").repartition(3)
    fitted = whitening.fit_whitening(df, 4)
    found = whitening.whiten(df, fitted).orderBy("vec_id")
    got = found.collect()
    x = np.floor(1024 * np.array([*made, made[0]])).astype(np.int64) + 100_000
    sums, n = x.sum(axis=0), len(x)
    assert [r.vec_id for r in got] == [*range(80), 86] and fitted.count == n
    assert [int(r.deviation) for r in got] == [sum((n * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    want = ((x - sums / n) @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    mine = np.array([r.whitened for r in got])
    assert np.abs(mine * np.sign((mine * want).sum(axis=0)) - want).max() < 1e-9
    assert fitted.explained == pytest.approx((values / values.sum())[::-1][:4], rel=1e-9)
    assert whitening.identity_error(found, 4) < 1e-9


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [2.0, 3.0])], [(1, [2.0, 3.0]), (2, [2.0, 3.0])]])
def test_vectors_without_variance_have_no_components(spark, rows):
    df = spark.createDataFrame(rows, "vec_id int, embedding array<float>")
    fitted = whitening.fit_whitening(df)
    got = whitening.whiten(df, fitted).collect()
    assert len(got) == sum(v is not None for _, v in rows)
    assert all(r.whitened == [] and r.deviation == 0 for r in got)


def test_deviation_is_exact_for_large_sums():
    x, count = np.array([[1 << 40, 5], [-(1 << 33), 7]]), 10**9
    sums = np.array([12345678901234567, -98765432109876])
    want = [sum((count * int(a) - int(s)) ** 2 for a, s in zip(row, sums)) for row in x]
    assert whitening.squared_deviation(x, sums, count) == want
