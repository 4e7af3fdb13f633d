"""Exactly-once table output for ``foreachBatch`` streams.

A micro-batch may be replayed after a failure: Spark re-runs the batch with the same
id when its output was written but the checkpoint had not yet recorded it.  Each
batch therefore writes its rows under ``batch_id=<id>/attempt=<random>`` and, once
the write has committed, appends ``(batch_id, attempt)`` to a small commit log.  A
replay of a committed batch writes nothing; readers keep exactly one committed
attempt per batch and ignore unfinished ones.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commit_log(path: str) -> str:
    return f"{path}/_commits"


def committed_batches(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(_commit_log(path))
    except AnalysisException:
        return None


def is_committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    log = committed_batches(spark, path)
    return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0


def write_batch(outputs: dict[str, DataFrame], path: str, batch_id: int) -> None:
    """Write each named output of one micro-batch, then record the batch as done."""
    if not outputs:
        return
    spark = next(iter(outputs.values())).sparkSession
    if is_committed(spark, path, batch_id):
        return
    attempt = "a" + uuid.uuid4().hex
    for name, df in outputs.items():
        df.write.parquet(f"{path}/{name}/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string") \
        .write.mode("append").parquet(_commit_log(path))


def read_committed(spark: SparkSession, path: str, name: str, schema: str | None = None) -> DataFrame:
    """Rows of output ``name`` from committed attempts only, with ``batch_id``."""
    log = committed_batches(spark, path)
    if log is None:
        if schema is None:
            raise FileNotFoundError(f"no committed batches under {path}")
        return spark.createDataFrame([], schema + ", batch_id bigint")
    chosen = log.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    data = spark.read.parquet(f"{path}/{name}")
    return data.join(F.broadcast(chosen), ["batch_id", "attempt"]).drop("attempt")
