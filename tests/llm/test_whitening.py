import numpy as np
import pytest
from pyspark.sql import functions as F

from touchcredit.llm.queries import embedding_components
from touchcredit.llm.whitening import pivoted_cholesky, principal_components

SCHEMA = "vec_id long, embedding array<float>, label int, x string"


def write(spark, folder, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], None, "own") for i, v in enumerate(vectors)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{folder}/embeddings.parquet")
    return str(folder)


def test_components_match_an_eigenvalue_solver(spark, tmp_path):
    vectors = np.random.default_rng(1).normal(size=(60, 7)) * [5, 4, 3, 2, 1, 1, 0.1]
    usable = np.concatenate([vectors.astype(np.float32), np.repeat(vectors[:1].astype(np.float32), 50, 0)])  # one vector is very common
    odd = [None, [], [np.nan] * 7, [None] * 7, [np.inf] * 7, [1.0, 2.0]]
    got = embedding_components(spark, write(spark, tmp_path, [*usable, *odd])).toPandas()

    x = np.floor(256 * usable.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    apart, n, sums = fit - fit.mean(0), len(fit), fit.sum(0)
    e, u = np.linalg.eigh(apart.T @ apart / n)
    e, u = e[::-1], u[:, ::-1]
    expected = (x - fit.mean(0)) @ u[:, :4] / np.sqrt(e[:4])
    values = got.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    assert len(got) == 4 * len(usable) and set(got["n"]) == {n}
    np.testing.assert_allclose(values * np.sign((values * expected).sum(0)), expected, atol=1e-9)
    assert got[got["component"] == 1].sort_values("vec_id")["deviation"].tolist() == ((n * x - sums) ** 2).sum(1).tolist()
    np.testing.assert_allclose(got.groupby("component")["explained"].first(), e[:4] / e.sum(), rtol=1e-9)
    assert got["identity_error"].iloc[0] < 1e-9


@pytest.mark.parametrize("vectors, rows", [([], 0), ([None, []], 0), ([[1, 2]] * 3, 0), ([[1, 2], [3, 6], [5, 10]], 3)])
def test_few_directions_give_few_components(spark, tmp_path, vectors, rows):
    assert embedding_components(spark, write(spark, tmp_path, vectors)).count() == rows


def test_factor_of_a_singular_matrix():
    b = np.random.default_rng(2).normal(size=(9, 4))
    factor, order = pivoted_cholesky(b @ b.T)
    assert factor.shape == (9, 4)
    np.testing.assert_allclose(factor @ factor.T, (b @ b.T)[order][:, order], atol=1e-12)
    eigenvalues, components = principal_components(b @ b.T)
    np.testing.assert_allclose(eigenvalues, np.linalg.svd(b)[1] ** 2)
    np.testing.assert_allclose(components @ components.T, np.eye(4), atol=1e-12)
