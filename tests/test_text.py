"""Text features on hand-worked inputs."""

from __future__ import annotations

import math

import pytest

from weft.operators import segment as seg
from weft.operators import tokens as tok
from weft.operators import weights as wts

FIVE = ["a b a", "a c", "a b", "d", "e d"]


@pytest.fixture
def five(spark):
    return spark.createDataFrame([(i, s) for i, s in enumerate(FIVE)], "doc_id bigint, sentence string")


def test_idf_floors_before_the_log(spark, five):
    idf = {r["word"]: r["idf"] for r in wts.idf_table(five, "sentence").collect()}
    assert idf["a"] == 0.0
    assert idf["b"] == pytest.approx(math.log(2)) and idf["d"] == pytest.approx(math.log(2))
    assert idf["c"] == pytest.approx(math.log(5)) and idf["e"] == pytest.approx(math.log(5))


def test_word_tfidf_scores_by_corpus_count(spark, five):
    idf = wts.idf_table(five, "sentence")
    out = {r["doc_id"]: [(p["name"], round(p["value"], 6)) for p in r["features"]]
           for r in wts.word_tfidf(five, idf, "sentence").collect()}
    assert out[0] == [("a", 0.0), ("b", 1.386294)]
    assert out[4] == [("e", 1.609438), ("d", 1.386294)]
    without_d = idf.where("word <> 'd'")
    rows = {r["doc_id"] for r in wts.word_tfidf(five, without_d, "sentence").collect()}
    assert rows == {0, 1, 2, 4}


def test_document_weights_use_counts_and_exact_division(spark, five):
    out = {r["doc_id"]: [(p["name"], p["value"]) for p in r["features"]]
           for r in wts.tfidf_document_weights(five, "sentence").collect()}
    (wa, va), (wb, vb) = out[0]
    assert (wa, wb) == ("a", "b")
    assert va == pytest.approx(2 * math.log(5 / 3)) and vb == pytest.approx(math.log(5 / 2))


def test_document_weights_keep_rows_of_only_spaces(spark):
    df = spark.createDataFrame([(1, "   "), (2, None), (3, "x")], "doc_id bigint, sentence string")
    out = {r["doc_id"]: r["features"] for r in wts.tfidf_document_weights(df, "sentence").collect()}
    assert out[1] == [] and 2 not in out and out[3][0]["name"] == "x"


def test_document_weights_of_common_and_rare_words(spark, monkeypatch):
    monkeypatch.setattr(wts, "COMMON", 3)
    texts = ["a b a c", "a  b", "", "   ", None, "rare a rare", "only", "b a", "b a", " a z"]
    ids = [1, 2, 3, 4, 5, None, 7, 8, 8, 9]
    df = spark.createDataFrame(list(zip(ids, texts)), "doc_id bigint, sentence string")
    words = [None if t is None else [""] if t == "" else t.rstrip(" ").split(" ") if t.strip() else [] for t in texts]
    rows = {w: sum(w in (x or []) for x in words) for x in words for w in x or []}
    expected = [(i, [(w, pytest.approx(x.count(w) * math.log(10 / rows[w]))) for w in dict.fromkeys(x)]) for i, x in zip(ids, words) if x is not None]
    found = [(r["doc_id"], [tuple(p) for p in r["features"]]) for r in wts.tfidf_document_weights(df, "sentence").collect()]
    assert sorted(found, key=lambda r: r[0] or 0) == sorted(expected, key=lambda r: r[0] or 0)


def test_vocabulary_in_code_point_order(spark):
    df = spark.createDataFrame([("b",), ("a",), ("A",), ("",), ("a",), ("é",)], "word string")
    got = [(r["word"], r["index"]) for r in wts.vocabulary_index(df).orderBy("index").collect()]
    assert got == [("", 1), ("A", 2), ("a", 3), ("b", 4), ("é", 5)]


def test_feature_index_drops_unknown_and_zero(spark):
    named = spark.createDataFrame(
        [(1, [("c", 2.0), ("x", 9.0), ("a", 1.5), ("b", 0.0), ("b", 0.0)]), (2, [("x", 9.0)]), (3, [])],
        "doc_id bigint, features array<struct<name:string,value:double>>",
    )
    vocab = spark.createDataFrame([("a", 1), ("b", 2), ("c", 3)], "word string, index int")
    out = {r["doc_id"]: [(p["index"], p["value"]) for p in r["features"]]
           for r in wts.feature_index(named, vocab).collect()}
    assert out == {1: [(1, 1.5), (3, 2.0)], 2: [], 3: []}


def test_remove_stop_words_ignores_case_keeps_repeats(spark):
    df = spark.createDataFrame([(["The", "a", "a", "the", ""],), (None,)], "tokens array<string>")
    stops = spark.createDataFrame([("the",), (" a",), ("",)], "word string")
    got = [r["filtered"] for r in tok.remove_stop_words(df, "tokens", stops).collect()]
    assert got == [["a", "a"], None]


def test_word_count_is_case_sensitive_and_counts_empty_words(spark):
    df = spark.createDataFrame([("a  A a",), ("",), (None,), ("   ",)], "sentence string")
    got = {r["word"]: r["n"] for r in tok.word_count(df, "sentence").collect()}
    assert got == {"a": 2, "A": 1, "": 2}


DICTIONARY = [("北京", 40), ("大学", 30), ("北京大学", 20), ("学生", 9), ("生", 1)]


def test_best_path_segmentation(spark):
    lex = spark.createDataFrame(DICTIONARY + [("学生 ", 5), ("空", None)], "word string, freq bigint")
    docs = spark.createDataFrame([(1, "北京大学学生"), (2, "Hello, 北京!"), (3, None), (4, "")],
                                 "doc_id bigint, sentence string")
    out = {r["doc_id"]: r["words"] for r in seg.segment(docs, lex, "sentence", "words").collect()}
    assert out[1] == ["北京大学", "学生"]
    assert out[2] == ["Hello", ",", "北京", "!"]
    assert out[3] is None and out[4] == []


def test_index_mode_emits_sub_words_first(spark):
    lex = spark.createDataFrame(DICTIONARY, "word string, freq bigint")
    docs = spark.createDataFrame([(1, "北京大学学生")], "doc_id bigint, sentence string")
    (row,) = seg.segment(docs, lex, "sentence", "words", index_mode=True).collect()
    assert row["words"] == ["北京", "大学", "北京大学", "学生"]


def test_best_path_prefers_longer_first_piece_on_ties():
    log_freq = {"ab": math.log(0.25), "a": math.log(0.5), "b": math.log(0.5)}
    assert seg.best_path("ab", log_freq, math.log(0.01), 2) == ["ab"]


def test_hashed_tfidf_laws(spark):
    df = spark.createDataFrame([(1, "b a"), (2, "a b"), (3, None), (4, "c")], "doc_id bigint, sentence string")
    out, _ = wts.hashed_tfidf(df, "sentence", "doc_id", 20)
    rows = {r["doc_id"]: r["features"] for r in out.collect()}
    assert all(len(v) == 20 and min(v) >= 0 for v in rows.values())
    assert rows[1] == rows[2] and sum(rows[3]) == 0


def _all_cuts(run, max_len):
    if not run:
        yield []
        return
    for n in range(1, min(max_len, len(run)) + 1):
        for rest in _all_cuts(run[n:], max_len):
            yield [run[:n], *rest]


def test_best_path_equals_exhaustive_search(spark, data_root):
    import os
    import random

    lexicon = spark.read.parquet(os.path.join(data_root, "sf0.001", "lexicon.parquet"))
    freqs = seg.load_dictionary(lexicon)
    log_total = math.log(sum(freqs.values()))
    log_freq = {w: math.log(f) - log_total for w, f in freqs.items()}
    max_len = max(len(w) for w in log_freq)
    words = sorted(log_freq)
    rng = random.Random(9)
    for _ in range(200):
        run = "".join(rng.choice(words) for _ in range(rng.randint(1, 3)))[:9]
        run += "".join(chr(0x4E00 + rng.randint(0, 20000)) for _ in range(rng.randint(0, 2)))

        def score(cut):
            total = 0.0
            for piece in cut:
                if piece in log_freq:
                    total += log_freq[piece]
                elif len(piece) == 1:
                    total += -log_total
                else:
                    return None
            return total

        scored = [(score(c), c) for c in _all_cuts(run, max_len)]
        best = max(s for s, _ in scored if s is not None)
        got = seg.best_path(run, log_freq, -log_total, max_len)
        assert score(got) == pytest.approx(best, abs=1e-9)


def test_distributed_dictionary_path_matches_broadcast(spark, data_root):
    import os

    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "docs.parquet"))
    lex = spark.read.parquet(os.path.join(folder, "lexicon.parquet"))
    for index_mode in (False, True):
        shipped = seg.segment(docs, lex, "sentence", "w", index_mode)
        joined = seg.segment(docs, lex, "sentence", "w", index_mode, max_broadcast_words=10)
        a = sorted((r["doc_id"], r["sentence"] or "", tuple(r["w"] or ["<null>"])) for r in shipped.collect())
        b = sorted((r["doc_id"], r["sentence"] or "", tuple(r["w"] or ["<null>"])) for r in joined.collect())
        assert a == b
