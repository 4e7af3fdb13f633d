"""Global ranks and running sums that do not funnel a table through one task.

A window with an ``orderBy`` but no ``partitionBy`` runs in a single task.  Instead:

1. range-partition the table on the ordering key and tag each row with its range
   bucket (``spark_partition_id``); the tagged table is checkpointed because range
   boundaries come from a sample and must not change if a partition is recomputed;
2. sum each bucket (one row per bucket, at most ``buckets`` rows);
3. turn bucket sums into bucket offsets (a window over those few rows);
4. run the ordered window inside each bucket and add the bucket's offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.session import checkpoint_root


def _default_buckets(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def running_totals(
    df: DataFrame,
    order_col: str,
    sums: dict[str, Column],
    ascending: bool = True,
    buckets: int | None = None,
) -> DataFrame:
    """Add one inclusive running-sum column per entry of ``sums``, in the order of
    ``order_col``.  Rows with equal keys are summed one after another in an
    unspecified order, so give unique keys where that matters."""
    checkpoint_root(df.sparkSession)
    n = buckets or _default_buckets(df)
    key = F.col(order_col) if ascending else F.col(order_col).desc()
    staged = df
    for name, expr in sums.items():
        staged = staged.withColumn(f"_inc_{name}", expr)
    ranged = (
        staged.repartitionByRange(n, key)
        .withColumn("_bucket", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_bucket").agg(
        *[F.sum(f"_inc_{name}").alias(f"_tot_{name}") for name in sums]
    )
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_bucket",
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sums],
    )
    within = Window.partitionBy("_bucket").orderBy(key).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = ranged.join(F.broadcast(offsets), "_bucket")
    for name in sums:
        out = out.withColumn(name, F.col(f"_off_{name}") + F.sum(f"_inc_{name}").over(within))
    drop = ["_bucket"] + [f"_{p}_{name}" for name in sums for p in ("inc", "off")]
    return out.drop(*drop)


def global_row_number(
    df: DataFrame, order_col: str, name: str = "id", base: int = 0, buckets: int | None = None
) -> DataFrame:
    """Number rows consecutively from ``base`` in ascending ``order_col`` order."""
    out = running_totals(df, order_col, {name: F.lit(1).cast("long")}, True, buckets)
    return out.withColumn(name, F.col(name) - F.lit(1 - base))
