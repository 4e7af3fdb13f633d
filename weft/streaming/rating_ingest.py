"""Incremental ingestion of ``user::item::rating::time`` lines.

Each micro-batch is parsed once (persisted while both outputs are written): valid
lines are appended to the typed ratings table and malformed lines to the quarantine
table, through the exactly-once batch writer.  The checkpoint records which input
files were consumed, so restarts process each line exactly once.  Late lines need no
special handling: nothing is aggregated by time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from weft.sources.lines import scan_ratings
from weft.streaming.batches import read_committed, write_batch

RATING_SCHEMA = "user int, item int, rating float, ts bigint"


def start_rating_ingest(
    spark: SparkSession,
    source_path: str,
    schema: StructType,
    output_path: str,
    checkpoint_path: str,
    value_col: str = "value",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.parquet(source_path).select(value_col)

    def _write(batch: DataFrame, batch_id: int) -> None:
        cached = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            scan = scan_ratings(cached, value_col)
            write_batch({"ratings": scan.rows, "quarantine": scan.rejects}, output_path, batch_id)
        finally:
            cached.unpersist()

    writer = lines.writeStream.foreachBatch(_write).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_ratings(spark: SparkSession, output_path: str) -> DataFrame:
    return read_committed(spark, output_path, "ratings", RATING_SCHEMA).drop("batch_id")


def read_quarantine(spark: SparkSession, output_path: str) -> DataFrame:
    return read_committed(spark, output_path, "quarantine", "value string").drop("batch_id")
