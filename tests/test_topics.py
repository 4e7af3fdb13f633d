"""Topics read from a saved model, against the model's own matrix and planted groups of documents."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.ml.clustering import LDA, DistributedLDAModel

from weft.operators import topic_fitting, topics


@pytest.fixture(scope="module")
def fitted(spark, tmp_path_factory):
    """Invented documents about one of two subjects that share no word but "the"."""
    draw = random.Random(1)
    subjects = [["sun", "rain", "wind", "Snow", "云"], ["goal", "team", "match", "ball", "coach"]]
    texts = [["the", *draw.choices(subjects[i % 2], k=5 + i % 40)] for i in range(300)]
    rows = [(7 * i, words) for i, words in enumerate(texts)] + [(9001, []), (9002, None), (9003, [None])]
    path = str(tmp_path_factory.mktemp("topics"))
    docs = spark.createDataFrame(rows, "row long, words array<string>").repartition(5)
    vectors, vocabulary = topics.count_vectors(docs, path)
    vectors.repartition(6).write.parquet(f"{path}/parts")  # so that documents come from several tasks
    vectors = spark.read.parquet(f"{path}/parts")
    return dict(rows), vectors, vocabulary, topics.fit_topics(vectors, f"{path}/model", 2, 30)


def test_vectors_hold_every_count(fitted):
    texts, vectors, vocabulary, _ = fitted
    index = {r["word"]: r["index"] for r in vocabulary.collect()}
    words = {w for words in texts.values() for w in words or [] if w}
    assert index == {w: i for i, w in enumerate(sorted(words))}
    found = {r["row"]: dict(zip(r["features"].indices.tolist(), r["features"].values.tolist())) for r in vectors.collect()}
    assert found == {row: {index[w]: n for w, n in Counter(words).items()} for row, words in texts.items() if words and words != [None]}


def test_topics_equal_the_models_matrix(spark, fitted):
    _, _, vocabulary, path = fitted
    matrix = DistributedLDAModel.load(path).topicsMatrix().toArray()
    index = {r["word"]: r["index"] for r in vocabulary.collect()}
    rows = topics.topic_words(spark, path, vocabulary).collect()
    assert len(rows) == 2 * len(index)
    for r in rows:
        assert r["weight"] == pytest.approx(matrix[index[r["word"]], r["topic"]] / matrix[:, r["topic"]].sum())


def test_mixtures_belong_to_their_documents(spark, fitted):
    texts, vectors, vocabulary, path = fitted
    weight = {(r["topic"], r["word"]): r["weight"] for r in topics.topic_words(spark, path, vocabulary).collect()}
    sport = int(weight[1, "goal"] > weight[0, "goal"])
    found = {r["row"]: r["mixture"] for r in topics.topic_mixtures(path, vectors).collect()}
    assert set(found) == {row for row, words in texts.items() if words and words != [None]}
    for row, mixture in found.items():
        assert sum(mixture) == pytest.approx(1)
        assert (mixture[sport] > 0.5) == ("sun" not in texts[row] and texts[row][1] in ("goal", "team", "match", "ball", "coach"))


def test_fit_equals_sparks_own(spark, fitted, tmp_path, monkeypatch):
    """Also when documents and words are parted."""
    _, vectors, _, _ = fitted
    LDA(k=2, maxIter=5, optimizer="em", seed=topics.SEED).fit(vectors).write().save(f"{tmp_path}/spark")
    monkeypatch.setattr(topic_fitting, "BLOCK", 1000)
    monkeypatch.setattr(topic_fitting, "RANGE", 15)
    topics.fit_topics(vectors, f"{tmp_path}/own", 2, 5)
    for table in ("topicCounts", "tokenCounts", "globalTopicTotals"):
        expected, found = (
            sorted([x for v in row for x in (v.toArray().tolist() if hasattr(v, "toArray") else [v])] for row in rows)
            for rows in (spark.read.parquet(f"{tmp_path}/{side}/oldModel/data/{table}").collect() for side in ("spark", "own"))
        )
        assert len(expected) == len(found) > 0
        assert all(a == pytest.approx(b, rel=1e-6) for a, b in zip(found, expected))
