"""The blocked search for largest products against multiplying everything."""

from __future__ import annotations

import numpy as np
import pytest

from weft.operators import top_products as top
from weft.operators.tokens import similar_words
from weft.plans import ml_jobs

VECTORS = "id long, vector array<float>"


def plain(queries: dict, items: dict, k: int, exclude_self: bool = False) -> list[tuple]:
    rows = []
    for q, a in queries.items():
        scores = sorted((-float(sum(x * y for x, y in zip(a, b))), i) for i, b in items.items() if not (exclude_self and i == q))
        rows += [(q, rank, i, pytest.approx(-s, abs=1e-9)) for rank, (s, i) in enumerate(scores[:k], 1)]
    return rows


def table(spark, vectors: dict):
    return spark.createDataFrame([(i, v) for i, v in vectors.items()], VECTORS)


@pytest.mark.parametrize("block", [4096, 16])
def test_products_equal_plain_ones(spark, monkeypatch, block):
    monkeypatch.setattr(top, "BLOCK", block)
    rng = np.random.default_rng(5)
    # Whole numbers make sums exact, so that ties are real; lengths are uneven, some vectors zero or equal.
    draw = lambda n: (rng.integers(-4, 5, (n, 5)) * rng.integers(0, 9, (n, 1)) ** 2).astype(float).tolist()
    items, queries = dict(enumerate(draw(150))), {1000 - i: v for i, v in enumerate(draw(60))}
    found = sorted(map(tuple, top.top_products(table(spark, queries), table(spark, items), 7).collect()))
    assert found == sorted(plain(queries, items, 7), key=lambda r: r[:2])
    found = sorted(map(tuple, top.top_products(table(spark, items), table(spark, items), 7, exclude_self=True).collect()))
    assert found == sorted(plain(items, items, 7, exclude_self=True), key=lambda r: r[:2])


def test_few_or_no_items(spark):
    items = {1: [1.0, 0.0], 2: [0.0, 0.0]}
    assert top.top_products(table(spark, items), table(spark, items), 5, exclude_self=True).count() == 2
    assert top.top_products(table(spark, items), table(spark, {}), 5).count() == 0


def test_similar_words(spark):
    vectors = {"b": [1.0, 0.0], "B": [2.0, 0.0], "a": [0.0, 3.0], "zero": [0.0, 0.0]}
    words = spark.createDataFrame(list(vectors.items()), "word string, vector array<double>")
    found = {(r["word"], r["rank"]): (r["neighbour"], round(r["similarity"], 9)) for r in similar_words(words, 2).collect()}
    assert found == {
        ("b", 1): ("B", 1.0), ("b", 2): ("a", 0.0), ("B", 1): ("b", 1.0), ("B", 2): ("a", 0.0),
        ("a", 1): ("B", 0.0), ("a", 2): ("b", 0.0), ("zero", 1): ("B", 0.0), ("zero", 2): ("a", 0.0),
    }


def test_recommendations_are_the_best_predictions(spark, data_root, monkeypatch):
    monkeypatch.setattr(top, "BLOCK", 64)
    models = []
    load = ml_jobs.ALSModel.load
    monkeypatch.setattr(ml_jobs.ALSModel, "load", lambda path: models.append(load(path)) or models[-1])
    found = ml_jobs.als_recommend_top_k(spark, f"{data_root}/sf0.001").collect()
    (model,) = models
    users, items = ({r["id"]: np.array(r["features"], float) for r in f.collect()} for f in (model.userFactors, model.itemFactors))
    ids = np.array(sorted(items))
    scores = np.stack([users[u] for u in sorted(users)]) @ np.stack([items[i] for i in ids]).T
    best = dict(zip(sorted(users), -np.sort(-scores, axis=1)[:, :10]))
    assert len(found) == 10 * len(users) and len({(r["user"], r["item"]) for r in found}) == len(found)
    for r in found:
        assert r["score"] == pytest.approx(best[r["user"]][r["rank"] - 1]) == pytest.approx(users[r["user"]] @ items[r["item"]])
