"""The corpus operators applied to a folder of Parquet tables, with production settings.

Each job takes a session and the folder, reads whole tables and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import alignment, licenses, line_dedup, mixing, neighbours, packing, quality, sharding, simhash, token_files, toxicity, vector_dedup
from weft.llm.encoding import read_definition
from weft.session import run_folder, table_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "documents"))


def store_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids as compressed planes; list them as read back."""
    path = run_folder(spark, "token-files")
    token_files.write_token_files(documents(spark, folder), path, read_definition())
    return token_files.document_checksums(spark, path)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 1024 tokens by best fit."""
    return packing.pack_documents(documents(spark, folder), read_definition())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose SimHash fingerprints differ in at most three bits."""
    return simhash.near_duplicates(documents(spark, folder), shingle_words=3, radius=3)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by text statistics and rules learned from the labels."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    judged, _ = quality.judge_documents(documents(spark, folder), labels)
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "rule")


def score_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Grade every document's toxicity with a model fitted on the labelled ones."""
    labels = spark.read.parquet(table_path(folder, "labels"))
    docs = documents(spark, folder)
    return toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Repeat small sources, up to four times, until the mixture is even enough."""
    mixed, mixture = mixing.mix_sources(documents(spark, folder))
    weights = spark.createDataFrame(list(mixture.weights.items()), "name string, weight double")
    weighted = mixed.join(weights, F.col("source").eqNullSafe(F.col("name")), "left")
    return weighted.select("doc_id", "source", "n_chars", F.coalesce("weight", F.lit(0.0)).alias("weight"), *mixed.columns[-3:])


def shard_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Place every document in one of 256 shards."""
    shards = [f"shard-{i:03d}" for i in range(256)]
    return sharding.place_documents(documents(spark, folder), shards)


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The documents without lines that repeat an earlier line, or nearly do."""
    return line_dedup.drop_repeated_lines(documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th one, by inner product."""
    vectors = spark.read.parquet(table_path(folder, "embeddings"))
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def find_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice in the documents, with its place."""
    return licenses.scan_licenses(documents(spark, folder))


def align_tokenizers(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level BPE and of a sentencepiece model match in every document."""
    return alignment.align_tokenizers(documents(spark, folder), read_definition(), alignment.read_pieces())[0]


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings linked by a cosine of at least 0.95, and which one of each group stays."""
    return vector_dedup.near_duplicate_vectors(spark.read.parquet(table_path(folder, "embeddings")), similarity=0.95)
