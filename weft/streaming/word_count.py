"""Running word counts over documents arriving as a stream.

Words are single-space separated (Java ``split`` trailing rules, case-sensitive).
The stream keeps per-word counts in Spark's state store; every micro-batch writes the
counts of the words it changed (update mode) through the exactly-once batch writer.
The current table is, per word, the count from its latest committed batch.  Progress
lives in the checkpoint folder, so a stopped stream resumes where it left off,
neither losing nor double counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weft.functions.text import split_on_space
from weft.streaming.batches import read_committed, write_batch


def start_word_count(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    output_path: str,
    checkpoint_path: str,
    text_col: str = "sentence",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the counting stream over Parquet files arriving in ``source_path``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    docs = reader.parquet(source_path)
    counts = (
        docs.select(F.explode(split_on_space(text_col)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def _write(batch: DataFrame, batch_id: int) -> None:
        write_batch({"counts": batch}, output_path, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(_write) \
        .option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_word_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """``(word, n)``: each word's count as of the latest committed batch."""
    rows = read_committed(spark, output_path, "counts", "word string, n bigint")
    return rows.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))
