"""Word vectors: counted neighbours and what the vectors tell."""

from __future__ import annotations

import numpy as np
import pytest

from weft.operators.word_vectors import GROUP, fit_word_vectors, neighbour_shares, packed_pairs, read_word_vectors


def test_neighbours_count_by_distance(spark):
    sentences = spark.createDataFrame([([0, 1, 2],), ([0, 0],), ([1],)], "ids array<int>")
    found = {(r["id"], r["other"]): (r["n"], r["share"]) for r in neighbour_shares(sentences, 2).collect() if r["id"] != r["other"]}
    assert {k: n for k, (n, _) in found.items()} == {(0, 1): 1, (1, 0): 1, (1, 2): 1, (2, 1): 1, (0, 2): 0.5, (2, 0): 0.5}
    assert found[2, 1][1] == pytest.approx(2 / 3)
    # An iteration passes over these rows, so it costs the same however often a text comes.
    tenfold = sentences.crossJoin(spark.range(10)).select("ids")
    assert neighbour_shares(tenfold, 2).count() == neighbour_shares(sentences, 2).count()


def test_few_rows_hold_every_pair(spark):
    random = np.random.default_rng(2)
    sentences = spark.createDataFrame([(row,) for row in random.integers(0, 3 * GROUP, (200, 20)).tolist()], "ids array<int>")
    shares = neighbour_shares(sentences, 5).persist()
    rows, found = packed_pairs(shares, 2000).collect(), []
    for r in rows:
        near, word, neighbour = (np.frombuffer(r[c], "int32") for c in ("near", "word", "neighbour"))
        assert len(word) <= 2000 and max(word) < GROUP
        found += zip((r["first"] + word).tolist(), near[neighbour].tolist(), np.frombuffer(r["share"], "float32").tolist())
    assert sorted(found) == sorted((r["id"], r["other"], r["share"]) for r in shares.collect())
    assert 3 < len(rows) <= 3 + len(found) / 2000  # so an iteration handles few rows


def test_words_of_like_company_have_like_vectors(spark, tmp_path):
    random = np.random.default_rng(1)
    words = [["red", "green", "blue", "white"], ["one", "two", "three", "four"]]
    texts = [([*random.choice(words[i % 2], 30).tolist(), f"once{i}"],) for i in range(60)]
    rows = spark.createDataFrame(texts, "words array<string>")
    path = fit_word_vectors(rows, str(tmp_path / "model"), size=16)
    vectors = {r["word"]: np.array(r["vector"]) for r in read_word_vectors(spark, path).collect()}
    assert set(vectors) == {*words[0], *words[1]}
    cosine = lambda a, b: vectors[a] @ vectors[b] / np.linalg.norm(vectors[a]) / np.linalg.norm(vectors[b])
    assert min(cosine("red", w) for w in words[0]) > max(cosine("red", w) for w in words[1]) + 0.3
