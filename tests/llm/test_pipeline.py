"""All stages of the corpus pipeline in a row, and operators on empty tables."""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from weft.llm import licenses, line_dedup, neighbours, packing, quality, sharding, simhash, token_files
from weft.llm.encoding import read_definition
from weft.llm.stored import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def test_all_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stored(stage(spark, docs, folder), "test-stage")
        assert left.columns == docs.columns, name
        assert left.join(docs, "doc_id", "left_anti").count() == 0, name
        docs = left
    pieces = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in pieces.select("doc_id").collect()} == {r["doc_id"] for r in docs.select("doc_id").collect()}
    sequences = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.max(F.col("offset") + F.col("length")).alias("end"))
    assert sequences.where("n != end or n > 1024").count() == 0


def test_stages_without_rows_and_with_nulls(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.createDataFrame([(1, None, None, None, None), (None, "Some text.", "en", None, 10), (2, "", "en", "a", 0)], DOCS)
    for name, stage in corpus_pipeline.STAGES[1:]:
        assert stage(spark, docs.limit(0), folder).count() == 0, name
        assert stage(spark, docs, folder).count() >= 1, name


def test_operators_on_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], DOCS)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    token_files.write_token_files(docs, str(tmp_path / "ids"), read_definition())
    results = {
        "near copies": simhash.near_duplicates(docs),
        "quality": quality.judge_documents(docs, labels)[0],
        "token files": token_files.document_checksums(spark, str(tmp_path / "ids")),
        "lines": line_dedup.drop_repeated_lines(docs),
        "licences": licenses.scan_licenses(docs),
        "packing": packing.pack_documents(docs, read_definition()),
        "shards": sharding.place_documents(docs, ["a", "b"]),
    }
    assert {name: df.count() for name, df in results.items()} == dict.fromkeys(results, 0)


def test_quality_statistics_equal_plain_counts(spark):
    texts = [None, "", "a b a b a b a", "# *x* $5 <b>\n# *x* $5 <b>\n \n\n x\n\tx", "| & %\r\n| & %", "word " * 60, "é ü\x0bß ß"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in quality.judge_documents(docs, labels)[0].collect():
        text = texts[r["doc_id"]] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {at + k for at, x in enumerate(windows) if windows.count(x) > 1 for k in range(3)}
        counts = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == counts
        assert r["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))


def test_clustered_vectors_need_few_lists():
    rng = np.random.default_rng(3)
    vectors = np.repeat(rng.standard_normal((40, 16)) * 5, 50, axis=0) + rng.standard_normal((2000, 16)) * 0.1
    middle = neighbours.centres(vectors, 40)
    assert neighbours.lists_to_probe(vectors, vectors[:200], middle, 10, 0.95) <= 3
    spread = rng.standard_normal((2000, 16))
    assert neighbours.lists_to_probe(spread, spread[:200], neighbours.centres(spread, 40), 10, 0.95) > 10


def test_every_query_gets_all_its_neighbours(spark):
    rng = np.random.default_rng(8)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.standard_normal((3000, 12)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=15, list_rows=100, recall=0.3, sample=600)
    counts = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n"), F.max("rank").alias("last")).collect()
    assert len(counts) == 150 and {(r["n"], r["last"]) for r in counts} == {(15, 15)}
