"""Spectra and whitened components against numpy on the whole matrix."""

import numpy as np
import pytest
from tests.conftest import data_root

from farebox.llm import whitening
from farebox.llm.spectra import Spectrum


def test_spectra_with_ties_repeats_and_few_vectors():
    r = np.random.default_rng(3)
    for _ in range(150):
        d, n = r.integers(1, 7), r.integers(1, 14)
        rows = r.integers(-2, 3, (n, d)) * r.choice([1, 1_000_000])
        one, two, both = (Spectrum.empty(d) for _ in range(3))
        for i, row in enumerate(rows):
            (one if i % 3 else two).add(row)
            both.add(row)
        one.merge(two)
        away = rows - rows.mean(0)
        scatter = away.T @ away
        for s in (one, both):
            assert s.n == n and (s.total == rows.sum(0)).all()
            assert np.abs(s.vectors * s.values @ s.vectors.T - scatter).max() <= 1e-12 * max(1, np.linalg.norm(scatter))
            assert np.abs(s.vectors.T @ s.vectors - np.eye(d)).max() < 1e-12


def expected(rows: list[tuple], components: int) -> dict:
    """Whitened values per ``(vec_id, component)``, with numpy alone."""
    kept = [(i, np.floor(np.array(v, float) * 64).astype(int)) for i, v in rows if v and None not in v and np.isfinite(np.array(v, float)).all()]
    distinct = np.unique([v for _, v in kept], axis=0)
    n, total = len(distinct), distinct.sum(0)
    away = distinct - distinct.mean(0)
    values, vectors = np.linalg.eigh(away.T @ away / n)
    out = {}
    for i, v in kept:
        for c in range(1, components + 1):
            at = (v - total / n) @ vectors[:, -c] / np.sqrt(values[-c])
            out[i, c] = (n, int(((n * v - total) ** 2).sum()), abs(at), values[-c] / values.sum())
    return out


def assert_whitened(found, wanted) -> None:
    rows = found.collect()
    assert {(r.vec_id, r.component) for r in rows} == set(wanted)
    for r in rows:
        n, deviation, at, explained = wanted[r.vec_id, r.component]
        assert (r.n, r.deviation) == (n, deviation)
        assert abs(r.whitened) == pytest.approx(at, abs=1e-8)
        assert r.explained == pytest.approx(explained, rel=1e-9)
        assert r.identity_error < 1e-9


def test_odd_rows_over_many_partitions(spark, monkeypatch):
    monkeypatch.setattr(whitening, "TASK_VECTORS", 9)
    r = np.random.default_rng(5)
    rows = [(i, (r.normal(size=5) * [5, 3, 2, 1, 0.5]).tolist()) for i in range(200)]
    rows += [(200 + i, rows[0][1]) for i in range(100)]
    rows += [(-1, None), (-2, [1.0, None, 1.0, 1.0, 1.0]), (-3, [float("nan")] * 5), (-4, [float("inf")] * 5), (-5, [])]
    table = spark.createDataFrame([(*row, 0) for row in rows], "vec_id long, embedding array<double>, n int").repartition(7)
    assert_whitened(whitening.whiten(table, components=4), expected(rows, 4))


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]] * 3])
def test_nothing_to_whiten(spark, vectors):
    table = spark.createDataFrame([(i, v) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    found = whitening.whiten(table)
    assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.collect() == []


def test_directions_without_variance_have_no_component(spark):
    table = spark.createDataFrame([(i, [float(i % 7), 2.0 * (i % 7), 3.0]) for i in range(50)], "vec_id long, embedding array<float>")
    assert {r.component for r in whitening.whiten(table).collect()} == {1}


def test_the_embeddings_table(spark):
    folder = f"{data_root()}/sf0.001"
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert_whitened(whitening.whitened_embeddings(spark, folder), expected(rows, 16))
