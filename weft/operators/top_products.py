"""The largest inner products of each vector of one table with those of another, exactly.

Candidates are sorted by length, longest first, and cut into blocks.  Each query meets the
first block, whose best products tell how good a candidate must at least be.  A product is
never larger than both lengths multiplied, so a query needs only the blocks whose longest
vector could still reach that; with lengths as uneven as rating factors have, few are left.
Queries and candidates then meet block by block, so no task holds a whole table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.functions.ranking import global_row_number
from weft.session import run_folder

BLOCK = 4096
SLACK = 1e-9  # more than the rounding of a product, relative to both lengths


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(float)


def best_products(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int, exclude_self: bool) -> pd.DataFrame:
    """``query, rank, item, score`` of each query's ``k`` largest products, ties to smaller ids.

    A quick product finds the candidates; those few are then multiplied one by one, so that
    equal vectors have equal scores wherever they stand.
    """
    parts = []
    longest = np.sqrt((vectors**2).sum(axis=1).max())
    for at in range(0, len(queries), 512):
        part, part_ids = queries[at : at + 512], query_ids[at : at + 512]
        rough = part @ vectors.T
        if exclude_self:
            rough[part_ids[:, None] == ids[None, :]] = -np.inf
        nth = min(k, rough.shape[1])
        limit = np.partition(rough, -nth, axis=1)[:, -nth] - SLACK * longest * np.sqrt((part**2).sum(axis=1))
        row, column = np.nonzero((rough >= limit[:, None]) & (rough > -np.inf))
        score = np.einsum("ij,ij->i", part[row], vectors[column])
        order = np.lexsort((ids[column], -score, row))
        row, column, score = row[order], column[order], score[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row) + 1
        good = rank <= k
        parts.append(pd.DataFrame({"query": part_ids[row[good]], "rank": rank[good], "item": ids[column[good]], "score": score[good]}))
    return pd.concat(parts)


def _second_to(n: str) -> Column:
    """One row for each of ``n`` blocks, numbered from that after the first."""
    return F.explode(F.sequence(F.lit(1).cast("long"), F.col(n)))


def top_products(queries: DataFrame, items: DataFrame, k: int = 10, exclude_self: bool = False) -> DataFrame:
    """``query, rank`` (from 1), ``item, score`` for tables of ``id`` (long) and ``vector``.

    Scores never rise with rank, and equal ones go to the smaller item.  Fewer than ``k`` items
    are all listed.  With ``exclude_self``, the item with the query's own id is left out.
    Vectors must not be null and all of one length; ids must be unique.
    """
    spark, run = queries.sparkSession, run_folder(queries.sparkSession, "top-products")
    length = F.sqrt(F.aggregate(F.col("vector").cast("array<double>"), F.lit(0.0), lambda s, x: s + x * x))
    asked = queries.select(F.col("id").cast("long").alias("id"), "vector", length.alias("length"))
    sized = items.select(F.col("id").cast("long").alias("id"), "vector", (-length).alias("order"))
    sized = global_row_number(sized, "order", "place").withColumn("block", F.expr(f"place div {BLOCK}"))
    sized.drop("place").write.parquet(f"{run}/items")
    sized = spark.read.parquet(f"{run}/items")
    result = "query long, rank int, item long, score double"
    first = sized.where("block = 0").toPandas()  # at most one block
    if not len(first):
        return spark.createDataFrame([], result)
    ids, vectors = first["id"].to_numpy(), _matrix(first["vector"])

    def search_first(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                yield best_products(f["id"].to_numpy(), _matrix(f["vector"]), ids, vectors, k, exclude_self)

    asked.mapInPandas(search_first, result).write.parquet(f"{run}/first")
    found = spark.read.parquet(f"{run}/first")

    # One number for each block of candidates: the length of its longest vector, in falling order.
    longest = sized.where("block > 0").groupBy("block").agg((-F.min("order")).alias("length")).orderBy("block").toPandas()["length"]
    if not len(longest):
        return found
    rising = -longest.to_numpy()

    @F.pandas_udf("long")
    def blocks_to_see(length: pd.Series, least: pd.Series) -> pd.Series:
        """How many blocks, from the second on, could hold a product of at least ``least``."""
        needed = np.where((length > 0) & (least > 0), least / length.where(length > 0, 1) * (1 - SLACK), -np.inf)
        return pd.Series(np.searchsorted(rising, -needed, "right"))

    least = F.when(F.count(F.lit(1)) == k, F.min("score")).otherwise(float("-inf")).alias("least")
    todo = asked.join(found.groupBy(F.col("query").alias("id")).agg(least), "id", "left")
    n_parts = -(-asked.count() // BLOCK)
    todo = todo.select(
        "id", "vector", F.pmod(F.xxhash64("id"), F.lit(n_parts)).alias("part"),
        blocks_to_see("length", F.coalesce("least", F.lit(float("-inf")))).alias("n"),
    ).where("n > 0")
    todo.write.parquet(f"{run}/queries")
    todo, asking = (spark.read.parquet(f"{run}/queries") for _ in range(2))  # one for each side of the cogroup
    blocks = asking.groupBy("part").agg(F.max("n").alias("n")).select("part", _second_to("n").alias("block"))
    left = todo.select("part", "id", "vector", _second_to("n").alias("block"))
    right = sized.select("block", "id", "vector").join(blocks, "block")

    def search(q: pd.DataFrame, x: pd.DataFrame) -> pd.DataFrame:
        if not len(q):
            return pd.DataFrame({"query": [], "rank": [], "item": [], "score": []})
        return best_products(q["id"].to_numpy(), _matrix(q["vector"]), x["id"].to_numpy(), _matrix(x["vector"]), k, exclude_self)

    more = left.groupBy("part", "block").cogroup(right.groupBy("part", "block")).applyInPandas(search, result)
    best = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "item"))
    return found.unionByName(more).withColumn("rank", best).where(F.col("rank") <= k)
