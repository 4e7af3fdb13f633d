"""From raw documents to packed training sequences, one written stage after another.

Every stage reads what the former one kept and returns the columns of ``documents``; the
last one returns the packed pieces.  ``run`` applies all stages to a folder's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.llm import line_dedup, mixing, packing, simhash, toxicity
from weft.llm.encoding import read_definition
from weft.llm.stored import numbered, stored
from weft.session import table_path


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that a model fitted on the folder's labelled ones finds toxic."""
    labels = spark.read.parquet(table_path(sf_dir, "labels"))
    labelled = spark.read.parquet(table_path(sf_dir, "documents"))
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(labelled, labels))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first of all matching lines, and no document that is left without words."""
    left = line_dedup.drop_repeated_lines(docs)
    removed = F.col(left.columns[-1])
    left = left.where((removed == 0) | F.col("text").rlike(r"[^ \t-\r]"))
    n_chars = F.when(removed > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return left.withColumn("n_chars", n_chars).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of every group of near copies: the first of those with the smallest id.

    Rows are told apart by number, as ids may repeat.  Null ids come last.
    """
    rows, row = numbered(docs, "near-copy-documents")
    groups = stored(simhash.near_duplicates(rows, shingle_words=3, radius=3, id_col=row), "near-copy-groups")
    groups = groups.select(F.col("doc_id").alias("row"), "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", F.col(row).alias("row"))
    firsts = groups.join(rows.select(F.col(row).alias("row"), order.alias("at")), "row").groupBy("component_id").agg(F.min("at").alias("at"))
    copies = groups.join(firsts.select("at.row"), "row", "left_anti").select(F.col("row").alias(row))
    return rows.join(copies, row, "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents of small sources to even out the mixture; drop none."""
    mixed, _ = mixing.mix_sources(docs)
    return mixed.select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenized documents into sequences of 1024 tokens."""
    return packing.pack_documents(docs, read_definition())


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents, writing each one's result."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
