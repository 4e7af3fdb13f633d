"""Customers by their orders: what each bought in all, and the times between purchases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.vectors import dense_vector

DAY = 86_400_000_000  # microseconds


def usable_orders(orders: DataFrame) -> DataFrame:
    """``custkey, ordered_at, price`` of orders that have all three and a finite price."""
    price = F.col("o_totalprice")
    finite = ~F.isnan(price) & (F.abs(price) < float("inf"))
    rows = orders.where(F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & F.coalesce(finite, F.lit(False)))
    return rows.select(F.col("o_custkey").alias("custkey"), F.col("o_orderdate").cast("timestamp").alias("ordered_at"), price.alias("price"))


def _micros(time: Column | str) -> Column:
    return F.unix_micros(time)


def customer_totals(orders: DataFrame) -> DataFrame:
    """``custkey, days, n_orders, spent`` of :func:`usable_orders`: the whole days from a customer's
    latest order to the latest of all, the number of orders and the sum of their prices."""
    latest = orders.agg(F.max("ordered_at").alias("latest"))
    totals = orders.groupBy("custkey").agg(F.max("ordered_at").alias("last"), F.count(F.lit(1)).alias("n_orders"), F.sum("price").alias("spent"))
    days = F.floor((_micros("latest") - _micros("last")) / F.lit(DAY))
    return totals.crossJoin(F.broadcast(latest)).select("custkey", days.alias("days"), "n_orders", "spent")  # one row


def standardized(rows: DataFrame, columns: list[str], output_col: str = "features") -> DataFrame:
    """``rows`` with a vector of ``columns``, each scaled to mean 0 and standard deviation 1, or
    to 0 if it never varies."""
    moments = [f(F.col(c).cast("double")).alias(f"_{name}_{c}") for c in columns for name, f in (("mean", F.avg), ("sd", F.stddev_pop))]
    varies = [(F.max(c) > F.min(c)).alias(f"_varies_{c}") for c in columns]
    scaled = [F.when(F.col(f"_varies_{c}"), (F.col(c) - F.col(f"_mean_{c}")) / F.col(f"_sd_{c}")).otherwise(0.0) for c in columns]
    return rows.crossJoin(F.broadcast(rows.agg(*moments, *varies))).select(*rows.columns, dense_vector(F.array(*scaled)).alias(output_col))


def purchase_gaps(orders: DataFrame) -> DataFrame:
    """One row for each purchase, which is all :func:`usable_orders` of a customer at one time:
    ``custkey, ordered_at, nth`` (from 1), ``price, days, seen``.

    ``days`` is the time to the customer's next purchase, with ``seen`` 1.0.  The last one's is not
    known yet: it lasted at least until the latest purchase of anyone, and ``seen`` is 0.0.
    Orders are summed before they are put in order, so a customer has one row for each time at most.
    """
    purchases = orders.groupBy("custkey", "ordered_at").agg(F.sum("price").alias("price"))
    latest = orders.agg(F.max("ordered_at").alias("latest"))
    order = Window.partitionBy("custkey").orderBy("ordered_at")
    rows = purchases.withColumn("nth", F.row_number().over(order)).withColumn("next", F.lead("ordered_at").over(order))
    days = (_micros(F.coalesce("next", "latest")) - _micros("ordered_at")) / F.lit(DAY)
    seen = F.col("next").isNotNull().cast("double")
    return rows.crossJoin(F.broadcast(latest)).select("custkey", "ordered_at", "nth", "price", days.alias("days"), seen.alias("seen"))  # one row
