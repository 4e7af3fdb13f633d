"""Saved text models against plain Python, and on documents they have not seen."""

from __future__ import annotations

from collections import Counter
from math import exp, log

import pytest
from pyspark.sql import functions as F

from weft.operators import segment, text_model
from weft.plans import text_jobs

FOLDERS = ["sf0.001", "odd"]


def segmented(spark, path):
    docs, lexicon = (spark.read.parquet(f"{path}/{name}.parquet") for name in ("docs", "lexicon"))
    return segment.segment(docs, lexicon, "sentence", "words")


def scores(train: list[list[str] | None]) -> dict[str, tuple[int, float]]:
    df = Counter(w for words in train for w in set(words or []))
    return {w: (i, n * log(len(train) // n)) for i, (w, n) in enumerate(sorted(df.items()), 1)}


def features(words: list[str], known: dict) -> list[tuple[int, float]]:
    return sorted(known[w] for w in set(words) if w in known and known[w][1])


def in_order(rows) -> list[tuple]:
    return sorted((*r[:-1], [(i, round(v, 6)) for i, v in r[-1]]) for r in map(tuple, rows))


@pytest.mark.parametrize("folder", FOLDERS)
def test_new_docs_get_the_most_likely_label(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    rows = [r for r in segmented(spark, path).collect() if r["words"] is not None]
    known = [r for r in rows if r["label"] is not None]
    n_rows = Counter(r["label"] for r in known)
    counts = {c: Counter(w for r in known if r["label"] == c for w in r["words"]) for c in n_rows}
    vocabulary = set().union(*counts.values())
    totals = {c: counts[c].total() + len(vocabulary) for c in counts}
    expected = []
    for r in rows:
        if r["label"] is None:
            words = [w for w in r["words"] if w in vocabulary]
            sums = {c: log((n + 1) / (len(known) + len(n_rows))) + sum(log((counts[c][w] + 1) / totals[c]) for w in words) for c, n in n_rows.items()}
            best = min(sums, key=lambda c: (-sums[c], c))
            expected.append((r["doc_id"], best, 1 / sum(exp(s - sums[best]) for s in sums.values())))
    found = sorted(map(tuple, text_jobs.label_new_docs(spark, path).collect()))
    assert [r[:2] for r in found] == [r[:2] for r in sorted(expected)]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in sorted(expected)])


def test_unknown_words_and_ties(spark, tmp_path):
    rows = spark.createDataFrame([(1.0, ["a"]), (0.0, ["b"]), (2.0, ["a", "b"]), (2.0, [])], "label double, words array<string>")
    model = text_model.fit_word_bayes(rows, str(tmp_path / "bayes"))
    new = spark.createDataFrame([(1, ["x", "y"]), (2, []), (3, ["a"]), (3, ["a"])], "doc_id long, words array<string>")
    found = text_model.word_bayes_labels(new, model, ["doc_id"]).orderBy("doc_id").collect()
    assert [(r["doc_id"], r["prediction"]) for r in found] == [(1, 2.0), (2, 2.0), (3, 2.0), (3, 2.0)]
    fitted = text_model.fit_text_features(rows.select("words"), str(tmp_path / "features"))
    assert text_model.text_features(new, fitted, ["doc_id"]).where("size(features) = 0").count() == 2


@pytest.mark.parametrize("folder", FOLDERS)
def test_stored_text_gives_the_same_features(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    found = text_jobs.features_from_stored_text(spark, path)
    same = text_jobs.feature_index(spark, path)
    assert found.columns == ["doc_id", "label", "lang", "added_at", "features"]
    assert sorted(map(tuple, found.select("doc_id", "features").collect())) == sorted(map(tuple, same.collect()))
    kept = spark.read.parquet(f"{path}/docs.parquet").select("doc_id", "label", "lang", "added_at")
    assert found.drop("features").exceptAll(kept).count() == 0


def test_odd_words_come_back_from_text_files(spark, tmp_path):
    # Made-up words with every character that the text formats use themselves.
    text = "a:b :c d: :: tab\tin line\nbreak \\n back\\slash c\r  d:3.5"
    docs = spark.createDataFrame([(1, text), (2, "a:b"), (3, None)], "doc_id long, sentence string")
    docs.write.parquet(str(tmp_path / "docs.parquet"))
    docs = docs.withColumns({"label": F.lit(1.0), "lang": F.lit("en"), "added_at": F.current_timestamp()})
    docs.write.parquet(str(tmp_path / "all" / "docs.parquet"))
    found = text_jobs.features_from_stored_text(spark, str(tmp_path / "all")).select("doc_id", "features").collect()
    same = text_jobs.feature_index(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, found)) == sorted(map(tuple, same)) and len(found) == 2
