"""The subspace join of vectors against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from weft.llm import vector_dedup


def all_pairs(rows: list[tuple], similarity: float, n_dims: int) -> dict:
    """``vec_id: (n_links, component_id, kept)`` from the full matrix of cosines."""
    fine = [(i, np.array(v, float)) for i, v, *_ in rows if v and len(v) == n_dims and None not in v]
    fine = [(i, v) for i, v in fine if np.isfinite(v).all() and v.any()]
    ids, v = np.array([i for i, _ in fine]), np.stack([v for _, v in fine])
    v = v / np.abs(v).max(axis=1, keepdims=True)
    v /= np.linalg.norm(v, axis=1, keepdims=True)
    linked = v @ v.T >= similarity
    np.fill_diagonal(linked, True)
    least = ids
    while True:
        nearer = np.where(linked, least, ids.max()).min(axis=1)
        if (nearer == least).all():
            break
        least = nearer
    found = {int(i): (int(n) - 1, int(c), bool(i == c)) for i, n, c in zip(ids, linked.sum(axis=1), least)}
    return {i: found.get(i, (0, i, True)) for i, *_ in rows}


@pytest.mark.parametrize("kind", ["float", "double"])
@pytest.mark.parametrize("cell_rows, part", [(16_384, 8192), (60, 37)])
def test_links_equal_all_pairs(spark, monkeypatch, kind, cell_rows, part):
    monkeypatch.setattr(vector_dedup, "PART", part)
    monkeypatch.setattr(vector_dedup, "STRIP", 50)
    rng = np.random.default_rng(9)
    middles = rng.standard_normal((40, 24))
    near = np.concatenate([m + rng.standard_normal((n, 24)) * w for m, n, w in zip(middles, [150, *range(39)], np.linspace(0.1, 0.35, 40))])
    near = near.astype("f4").tolist()
    odd = [None, [], [0.0] * 24, [1.0] * 23 + [None], [float("nan")] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0, 2.0], [3e30] * 24]
    vectors = near + near[:3] * 4 + [(2 * np.array(near[0])).tolist()] + odd
    rows = [(1000 - i, v, "x") for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, f"vec_id long, embedding array<{kind}>, task string")
    found = vector_dedup.near_duplicate_vectors(table, cell_rows=cell_rows).collect()
    expected = all_pairs(rows, 0.95, 24)
    assert {r[0]: tuple(r)[1:] for r in found} == expected and len(found) == len(rows)
    assert len({c for _, c, _ in expected.values()}) > 40 and max(n for n, *_ in expected.values()) > 100


def test_tables_without_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert vector_dedup.near_duplicate_vectors(spark.createDataFrame([], schema)).count() == 0
    rows = vector_dedup.near_duplicate_vectors(spark.createDataFrame([(3, None), (None, None)], schema)).collect()
    assert {tuple(r) for r in rows} == {(3, 0, 3, True), (None, 0, None, False)}
