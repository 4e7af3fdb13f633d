"""PageRank against the three-edge example and a dense power iteration."""

from __future__ import annotations

import random

import numpy as np
import pytest

from weft.operators.pagerank import pagerank


def reference(edges, rounds):
    ids = sorted({v for e in edges for v in e})
    pos = {v: i for i, v in enumerate(ids)}
    out = np.zeros(len(ids))
    for s, _ in edges:
        out[pos[s]] += 1
    m = np.zeros((len(ids), len(ids)))
    for s, d in edges:
        m[pos[d], pos[s]] += 1 / out[pos[s]]
    r = np.full(len(ids), 0.15)
    for _ in range(rounds):
        r = 0.15 + 0.85 * m @ r
    return dict(zip(ids, r))


def test_three_edges(spark):
    e = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "src long, dst long")
    for ranks in (pagerank(e, rounds=10), pagerank(e)):
        got = {r["id"]: r["rank"] for r in ranks.collect()}
        assert got == pytest.approx({1: 0.15, 2: 0.21375, 3: 0.3954375})


def test_random_graph_with_loops_and_parallel_edges(spark):
    rng = random.Random(5)
    edges = [(rng.randint(1, 30), rng.randint(1, 30)) for _ in range(150)] + [(3, 3), (4, 5), (4, 5)]
    e = spark.createDataFrame(edges, "src long, dst long")
    fixed = {r["id"]: r["rank"] for r in pagerank(e, rounds=7, checkpoint_every=3).collect()}
    assert fixed == pytest.approx(reference(edges, 7), rel=1e-9)
    converged = {r["id"]: r["rank"] for r in pagerank(e).collect()}
    exact = reference(edges, 400)
    assert converged.keys() == exact.keys()
    assert all(abs(converged[k] - exact[k]) <= 1e-3 * exact[k] for k in exact)


def test_normalized_ranks_sum_to_vertex_count(spark):
    e = spark.createDataFrame([(1, 2), (1, 3), (2, 3)], "src long, dst long")
    got = {r["id"]: r["rank"] for r in pagerank(e, normalize=True).collect()}
    raw = {1: 0.15, 2: 0.21375, 3: 0.3954375}
    assert sum(got.values()) == pytest.approx(3.0)
    assert got == pytest.approx({k: v * 3 / sum(raw.values()) for k, v in raw.items()})


def test_unconverged_ranks_are_an_error(spark):
    e = spark.createDataFrame([(1, 2), (2, 1), (2, 3), (3, 1)], "src long, dst long")
    with pytest.raises(RuntimeError, match="still change"):
        pagerank(e, max_iter=2)
