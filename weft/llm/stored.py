"""Writing intermediate tables once to the folder that all executors share."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import run_folder


def stored(df: DataFrame, name: str, rows_per_file: int = 0) -> DataFrame:
    """``df`` written as Parquet below ``spark.checkpoint.dir`` and read back.

    The rows are computed once, and later steps survive lost executors because they
    start from files instead of recomputing what came before.  Very large rows need a limit of
    ``rows_per_file``, as Parquet is written and read many rows at a time.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or if ``df`` has such a column, the first free one of ``name_2``, ``name_3``..."""
    taken, free, n = {c.lower() for c in df.columns}, name, 1
    while free.lower() in taken:
        n += 1
        free = f"{name}_{n}"
    return free


def numbered(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` stored with a number for every row, and that column's name.

    The numbers are written with the rows, so they stay the same however often they are read.
    """
    row = free_name(df, "row_number")
    return stored(df.withColumn(row, F.monotonically_increasing_id()), name), row


def identified(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """``df`` with a number that tells its rows apart, and that column's name.

    Rows that come from Parquet files, filtered or with other columns, are told apart by
    their places there, and need not be stored once more.  (Two rows could share a number by
    chance, but not with the same id as well.)
    """
    row = free_name(df, "row_number")
    try:
        return df.withColumn(row, F.xxhash64("_metadata.file_path", "_metadata.row_index")), row
    except AnalysisException:
        return numbered(df, name)
