"""Whom to follow next: accounts that many of those one follows also follow."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import run_folder

PART_EDGES = 500_000  # whose followers are served by one task
PATHS = 1 << 22  # counted at once, unless one account has more


def _counted(owner: np.ndarray, paths: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each account its edge with the most paths, and how many paths of each edge to go through.

    An account that only the longest list has is followed by one of those followed.  The first ``k``
    new ones of that list are as good, so the others cannot be among the best.  Its head holds
    these ``k``, as no more of it can be known than the account follows, and the account itself.
    """
    _, first, degree = np.unique(owner, return_index=True, return_counts=True)
    longest = np.lexsort((-paths, owner))[first]
    counted = paths.copy()
    counted[longest] = np.minimum(paths[longest], k + degree + 1)
    return longest, counted


def _best(first: pd.DataFrame, second: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best suggestions for each ``src`` of ``first``, which has all that they follow.

    ``second`` has all edges of those followed.
    """
    first, second = first.sort_values("src"), second.sort_values(["src", "dst"])
    names, code = np.unique(second["dst"].to_numpy(), return_inverse=True)
    ids, owner = np.unique(first["src"].to_numpy(), return_inverse=True)
    followed, lists, width = first["dst"].to_numpy(), second["src"].to_numpy(), max(1, len(names))
    start, stop = (np.searchsorted(lists, followed, side) for side in ("left", "right"))
    longest, paths = _counted(owner, stop - start, k)
    links = np.searchsorted(lists, lists) * width + code  # sorted; a list goes by the place where it starts

    def keys(of: np.ndarray, to: np.ndarray) -> np.ndarray:
        place = np.searchsorted(names, to)
        there = np.append(names, 0)[place] == to
        return (of * width + place)[there & (place < len(names))]

    def in_rest(of: np.ndarray, suggestion: np.ndarray) -> np.ndarray:
        """Whether the longest list has the suggestion behind its head."""
        edge = longest[of]
        link = start[edge] * width + suggestion
        place = np.minimum(np.searchsorted(links, link), len(links) - 1)
        return (links[place] == link) & (place >= start[edge] + paths[edge])

    excluded = np.concatenate([keys(owner, followed), keys(np.arange(len(ids)), ids)])
    found, edges = [], np.searchsorted(owner, np.arange(len(ids) + 1))  # where each account's edges begin
    before = np.append(0, paths.cumsum())[edges]
    at = 0
    while at < len(ids):
        to = max(at + 1, int(np.searchsorted(before, before[at] + PATHS, "right")) - 1)
        part = slice(edges[at], edges[to])
        n = paths[part]
        step = np.arange(n.sum()) + np.repeat(start[part] - (n.cumsum() - n), n)
        pairs, common = np.unique(np.repeat(owner[part] * width, n) + code[step], return_counts=True)
        new = ~np.isin(pairs, excluded[(excluded >= at * width) & (excluded < to * width)])
        of, suggestion = np.divmod(pairs[new], width)
        common = common[new] + in_rest(of, suggestion)
        order = np.lexsort((suggestion, -common, of))
        of, suggestion, common = of[order], suggestion[order], common[order]
        rank = np.arange(len(of)) - np.searchsorted(of, of) + 1
        top = rank <= k
        found.append(pd.DataFrame({"id": ids[of[top]], "rank": rank[top].astype("int32"), "suggestion": names[suggestion[top]], "common": common[top]}))
        at = to
    return pd.concat(found)


def suggest_follows(edges: DataFrame, k: int = 10) -> DataFrame:
    """``id, rank`` (from 1), ``suggestion, common`` for edges ``src`` follows ``dst``.

    ``common`` counts the different accounts that ``id`` follows and that follow the
    suggestion; equal counts go to the smaller suggestion.  Nobody is suggested to themselves or
    to those who follow them already.  Loops and repeated edges count for nothing.

    Work grows with the number of paths of two edges, but for those through the longest list that
    each account follows.  Paths are never shuffled: accounts are dealt into parts, and each part
    gets the edges of all whom its accounts follow, once.  All that one account follows, and whom
    those follow, must fit into a task.
    """
    spark, path = edges.sparkSession, run_folder(edges.sparkSession, "follows")
    edges.where("src != dst").select(F.col("src").cast("long"), F.col("dst").cast("long")).distinct().write.parquet(path)
    known = spark.read.parquet(path)
    parts = max(spark.sparkContext.defaultParallelism, known.count() // PART_EDGES)
    first = known.withColumn("part", F.pmod(F.xxhash64("src"), F.lit(parts)))
    second = first.select("part", F.col("dst").alias("src")).distinct().join(known, "src").select("part", "src", "dst")
    second = second.toDF(*second.columns)  # columns of its own, as both sides come from one table

    def best(first: pd.DataFrame, second: pd.DataFrame) -> pd.DataFrame:
        return _best(first, second, k)

    return first.groupBy("part").cogroup(second.groupBy("part")).applyInPandas(best, "id long, rank int, suggestion long, common long")
