"""Streams over files landing in two rounds, with a stop and restart in between."""

from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

from weft.operators.tokens import word_count
from weft.sources.lines import scan_ratings
from weft.streaming.batches import read_committed, write_batch
from weft.streaming.rating_ingest import read_quarantine, read_ratings, start_rating_ingest
from weft.streaming.word_count import read_word_counts, start_word_count
from weft.session import run_folder


def land_in_two_rounds(df, landing, start_stream):
    tagged = df.withColumn("_half", F.pmod(F.xxhash64(*df.columns), F.lit(2)))
    tagged.where("_half = 0").drop("_half").write.parquet(landing)
    start_stream().awaitTermination()
    tagged.where("_half = 1").drop("_half").write.mode("append").parquet(landing)
    start_stream().awaitTermination()


def test_word_count_survives_restart(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "docs.parquet"))
    run = run_folder(spark, "test-stream-words")
    schema = docs.schema
    land_in_two_rounds(docs, f"{run}/landing", lambda: start_word_count(
        spark, f"{run}/landing", schema, f"{run}/out", f"{run}/ckpt", max_files_per_trigger=1))
    got = {r["word"]: r["n"] for r in read_word_counts(spark, f"{run}/out").collect()}
    want = {r["word"]: r["n"] for r in word_count(docs, "sentence").collect()}
    assert got == want


def test_rating_ingest_exactly_once(spark, sf001):
    lines = spark.read.parquet(os.path.join(sf001, "rating_lines.parquet"))
    run = run_folder(spark, "test-stream-ratings")
    schema = lines.schema
    land_in_two_rounds(lines, f"{run}/landing", lambda: start_rating_ingest(
        spark, f"{run}/landing", schema, f"{run}/out", f"{run}/ckpt"))
    batch = scan_ratings(lines)
    assert Counter(tuple(r) for r in read_ratings(spark, f"{run}/out").collect()) == \
        Counter(tuple(r) for r in batch.rows.collect())
    assert read_quarantine(spark, f"{run}/out").count() == batch.rejects.count()


def test_replayed_batch_is_written_once(spark):
    run = run_folder(spark, "test-stream-replay")
    df = spark.createDataFrame([("a", 1)], "word string, n bigint")
    write_batch({"counts": df}, run, 0)
    write_batch({"counts": df}, run, 0)
    assert read_committed(spark, run, "counts").count() == 1
