"""Similar embeddings against all pairs, and whitening against plain numpy, on small tables with odd rows."""

from __future__ import annotations

import numpy as np
import pytest

from backstitch.llm import similar_vectors, whitening

NAN, INF = float("nan"), float("inf")


def crowd(seed: int = 5, size: int = 16) -> list[tuple[int, list[float] | None]]:
    """Vectors around a few centres at distances on both sides of the threshold, copies, and unusable rows."""
    random = np.random.default_rng(seed)
    centres = random.standard_normal((6, size))
    rows = [c + random.standard_normal(size) * spread for c in centres for spread in (0.05, 0.2, 0.3, 0.35, 0.4) for _ in range(8)]
    rows = [[float(np.float32(v)) for v in r] for r in rows]
    rows += [rows[3]] * 40 + [[v * 2 for v in rows[3]], [-v for v in rows[3]]]
    odd = [None, [], [0.0] * size, [None] + [1.0] * (size - 1), [NAN] * size, [INF] + [0.0] * (size - 1), [1.0, 0.0, 0.0]]
    return [(1000 - i, r) for i, r in enumerate(rows + odd)]


def all_pairs(rows, threshold=0.9):
    """(links, component) per id."""
    unit = {}
    for i, v in rows:
        if v and None not in v and np.isfinite(v).all() and any(v):
            unit[i] = np.array(v) / np.linalg.norm(v)
    near = {i: {j for j, w in unit.items() if j != i and len(w) == len(v) and v @ w >= threshold} for i, v in unit.items()}
    found = {}
    for i, _ in rows:
        seen, todo = {i}, [i]
        while todo:
            new = near.get(todo.pop(), set()) - seen
            seen |= new
            todo += new
        found[i] = (len(near.get(i, ())), min(seen))
    return found


@pytest.mark.parametrize("bucket, chunk", [(8192, 16384), (16, 16384), (64, 20)])
def test_links_equal_all_pairs(spark, monkeypatch, bucket, chunk):
    monkeypatch.setattr(similar_vectors, "BUCKET_ROWS", bucket)
    monkeypatch.setattr(similar_vectors, "CHUNK_ROWS", chunk)
    monkeypatch.setattr(similar_vectors, "MISSED", 1e-9)
    rows = crowd()
    df = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, node string")
    got = {r["vec_id"]: r for r in similar_vectors.link_vectors(df).collect()}
    want = all_pairs(rows)
    assert {i: (r["n_links"], r["component_id"]) for i, r in got.items()} == want
    assert all(r["kept"] == (i == r["component_id"]) for i, r in got.items())
    assert len({c for _, c in want.values()}) > 10 and max(n for n, _ in want.values()) > 40


def test_rows_that_share_an_id_stay_apart(spark):
    rows = [(1, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [0.0, 1.0]), (None, [1.0, 0.1])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted(map(tuple, similar_vectors.link_vectors(df).collect()), key=str)
    assert got == sorted([(1, 1, 1, True), (1, 1, 1, True), (2, 1, 1, False), (None, 1, 1, False)], key=str)
    assert similar_vectors.link_vectors(df.limit(0)).count() == 0


def test_misses_at_the_threshold_are_rare():
    for vectors in (10_000, 10**6, 10**9):
        signs, tables = similar_vectors.bucket_plan(vectors, 0.9)
        assert vectors / 2**signs <= similar_vectors.BUCKET_ROWS
        assert (1 - (1 - np.arccos(0.9) / np.pi) ** signs) ** tables <= similar_vectors.MISSED


@pytest.mark.parametrize("block", [4096, 7])
def test_whitening_equals_numpy(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block)
    random = np.random.default_rng(3)
    mixed = random.standard_normal((90, 5)) @ random.standard_normal((5, 5))
    vectors = [[float(np.float32(v)) for v in row] for row in mixed]
    rows = list(enumerate(vectors + vectors[:1] * 30 + [None, [], [None] * 5, [NAN] * 5, [INF] * 5]))
    df = spark.createDataFrame([(i, v, 0) for i, v in rows], "vec_id long, embedding array<float>, n int").repartition(3)
    got = whitening.whiten(df, components=4).toPandas()
    whole = np.floor(64 * np.array(vectors + vectors[:1] * 30)).astype(np.int64) + 1_000_000
    fit = np.unique(whole, axis=0)
    n, sums = len(fit), fit.sum(0)
    covariance = np.cov(fit.T, bias=True)
    value, vector = np.linalg.eigh(covariance)
    white = (whole - sums / n) @ vector[:, ::-1][:, :4] / np.sqrt(value[::-1][:4])
    table = got.pivot(index="vec_id", columns="component", values="whitened")
    assert list(table.index) == list(range(120)) and list(table.columns) == [1, 2, 3, 4]
    assert np.allclose(np.abs(table.to_numpy()), np.abs(white), atol=1e-8)
    one = got.groupby("vec_id").first()
    assert [int(d) for d in one["deviation"]] == [sum(int(v) ** 2 for v in row) for row in n * whole - sums]
    assert set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert np.allclose(got.groupby("component")["explained"].first(), value[::-1][:4] / value.sum())


def test_whitening_without_variance_gives_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
