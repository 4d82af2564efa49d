"""Whitening against a full eigendecomposition, and on vectors that are odd. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from tillflow.llm import whitening


def check(spark, rows, components=8):
    """Fit and apply; compare with numpy's eigenvectors and return the model."""
    docs = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id long, embedding array<double>").repartition(3)
    model = whitening.fit_whitening(docs, components=components)
    centred = rows - rows.mean(axis=0)
    values = np.linalg.eigvalsh(centred.T @ centred / len(rows))[::-1][:len(model.variances)]
    assert model.variances == pytest.approx(values, rel=1e-9)
    assert model.total_variance == pytest.approx(np.square(centred).sum() / len(rows))
    assert whitening.identity_error(docs, model) < 1e-9
    got = np.array([r["whitened"] for r in sorted(whitening.whiten(docs, model).collect())])
    covariance = centred.T @ centred / len(rows)
    assert covariance @ model.components == pytest.approx(model.components * model.variances, abs=1e-9 * values[0])
    assert got == pytest.approx(centred @ model.components / np.sqrt(values), abs=1e-8)
    return model


def test_components_equal_an_eigendecomposition(spark):
    random = np.random.default_rng(5)
    check(spark, random.standard_normal((300, 20)) * np.linspace(1, 4, 20) + 50)
    check(spark, random.standard_normal((40, 6)) @ random.standard_normal((6, 30)))
    assert len(check(spark, random.standard_normal((60, 3)) @ random.standard_normal((3, 12))).variances) == 3


def test_equal_variances_have_components_of_their_own(spark):
    corners = np.vstack([np.eye(5), -np.eye(5)])
    assert len(check(spark, corners).variances) == 5


def test_odd_vectors(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [float("nan"), 1.0]), (5, [float("-inf"), 1.0]), (6, []), (7, [1.0]), (None, [3.0, 1.0]), (1, [1.0, 2.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    kept = whitening.complete_vectors(docs, "embedding")
    assert sorted(r["vec_id"] or 0 for r in kept.collect()) == [0, 1, 1]
    model = whitening.fit_whitening(kept)
    assert model.rows == 3 and len(model.variances) == 1
    assert whitening.whiten(kept, model).count() == 3
    for few in (kept.limit(0), kept.where("vec_id = 1")):
        model = whitening.fit_whitening(few)
        assert len(model.variances) == 0 and whitening.identity_error(few, model) == 0
        assert whitening.whiten(few, model).count() == few.count()


def test_embeddings_in_fixed_point(spark, folder):
    rows = whitening.whitened_embeddings_job(spark, folder).collect()
    known = {r["vec_id"]: r["embedding"] for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()}
    points = np.array([np.floor(1024 * np.array(v, np.float64)).astype(int) + 100_000 for _, v in sorted(known.items())])
    spread = np.square(len(points) * points - points.sum(axis=0)).sum(axis=1)
    values = np.linalg.eigvalsh(np.cov(points.T, bias=True))[::-1]
    assert len(rows) == 8 * len(known)
    for r in rows:
        assert r["n"] == len(known) and r["deviation"] == spread[sorted(known).index(r["vec_id"])] and r["identity_error"] < 1e-8
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum())
