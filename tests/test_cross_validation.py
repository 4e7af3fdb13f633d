"""Cross-validated models: folds, errors and class measures against plain Python."""

from __future__ import annotations
from math import log, sqrt

import pytest
from weft.plans import ml_jobs


def test_the_best_rating_model_is_chosen(spark, sf001):
    rows = ml_jobs.tune_recommender(spark, sf001).collect()
    assert {(r["rank"], r["penalty"]) for r in rows} == {(k, p) for k in (10, 20) for p in (0.01, 0.1, 0.3)}
    assert len({r["n_test"] for r in rows}) == 1
    (best,) = [r for r in rows if r["chosen"]]
    assert best["rmse"] == min(r["rmse"] for r in rows)
