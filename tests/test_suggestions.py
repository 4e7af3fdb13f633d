"""Follow suggestions against plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from weft.operators import suggestions
from weft.operators.suggestions import suggest_follows
from weft.plans import graph_jobs


def plain(edges, k=10):
    follows = defaultdict(set)
    for a, b in edges:
        if a != b:
            follows[a].add(b)
    rows = []
    for a, known in list(follows.items()):
        common = Counter(s for b in known for s in follows.get(b, ()) if s != a and s not in known)
        best = sorted(common.items(), key=lambda c: (-c[1], c[0]))[:k]
        rows += [(a, i, s, n) for i, (s, n) in enumerate(best, 1)]
    return sorted(rows)


def test_small_graph(spark):
    edges = [(1, 2), (1, 3), (2, 4), (3, 4), (3, 5), (3, 1), (3, 5), (2, 2)]
    found = suggest_follows(spark.createDataFrame(edges, "src long, dst long"))
    assert sorted(map(tuple, found.where("id = 1").collect())) == [(1, 1, 4, 2), (1, 2, 5, 1)]
    assert suggest_follows(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_account_with_very_many_followers(spark):
    draw = random.Random(3)
    edges = [(i, 0) for i in range(1, 25_000)] + [(0, 30_000 + i) for i in range(12)] + [(draw.randrange(25_000), draw.randrange(25_000)) for _ in range(2_000)]
    found = suggest_follows(spark.createDataFrame(edges, "src long, dst long"), 3)
    assert sorted(map(tuple, found.collect())) == plain(edges, 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_given_graphs(spark, data_root, folder):
    edges = [tuple(r) for r in graph_jobs.graph_scan(spark, f"{data_root}/{folder}").collect()]
    assert sorted(map(tuple, graph_jobs.follow_suggestions(spark, f"{data_root}/{folder}").collect())) == plain(edges)


@pytest.mark.parametrize("paths", [1, 50, 1 << 22])
def test_paths_are_counted_in_bounded_batches(monkeypatch, paths):
    monkeypatch.setattr(suggestions, "PATHS", paths)
    draw = random.Random(paths)
    edges = sorted({(a, b) for a, b in ((draw.randrange(-5, 40), draw.randrange(-5, 40)) for _ in range(300)) if a != b})
    table = pd.DataFrame(edges, columns=["src", "dst"])
    even = table[table["src"] % 2 == 0]
    found = suggestions._best(even, table[table["src"].isin(even["dst"])], 3)
    assert sorted(map(tuple, found.to_numpy().tolist())) == [r for r in plain(edges, 3) if r[0] % 2 == 0]


@pytest.mark.parametrize("k", [1, 3, 10])
def test_long_lists_whose_first_accounts_are_known(k):
    draw = random.Random(k)
    edges = {(a, b) for a in (1, 2, 3) for b in range(4, 200) if draw.random() < 0.7}
    edges |= {(a, draw.choice([1, 2, 3, *range(4, 30)])) for a in range(4, 120) for _ in range(a % 14)}
    edges = sorted((a, b) for a, b in edges if a != b)
    table = pd.DataFrame(edges, columns=["src", "dst"])
    found = suggestions._best(table, table[table["src"].isin(table["dst"])], k)
    assert sorted(map(tuple, found.to_numpy().tolist())) == plain(edges, k)


def test_only_the_head_of_the_longest_list_is_gone_through():
    owner, paths = np.array([0, 0, 0, 1, 2, 2]), np.array([5, 900, 70, 800, 0, 4])
    longest, counted = suggestions._counted(owner, paths, 10)
    assert longest.tolist() == [1, 3, 5] and counted.tolist() == [5, 14, 70, 12, 0, 4]
