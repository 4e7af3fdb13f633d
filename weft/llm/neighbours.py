"""Approximate nearest neighbours by inner product, scanning dimensions adaptively.

Vectors are grouped into lists around centres; a query looks into the lists nearest to it.
Within a list, vectors are compared by blocks of rotated dimensions.  After a random
rotation, the distance over the first dimensions estimates the whole one, so after each
block a hypothesis test abandons candidates that are very unlikely to enter the query's
best ones.  The few that are left get their exact inner product on the original vectors.

Inner products become distances by one more coordinate that gives all vectors the same
length.  Equal vectors are searched once.  Long lists and many queries of one list are
dealt out in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.stored import stored

LIST_BLOCK, QUERY_BLOCK = 8192, 2048


def rotation(dimensions: int, seed: int = 11) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((dimensions, dimensions)))
    return q * np.sign(np.diag(r))


def centres(vectors: np.ndarray, n: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """``n`` centres of ``vectors`` by k-means."""
    found = vectors[np.random.default_rng(seed).choice(len(vectors), n, replace=False)]
    for _ in range(rounds):
        nearest = (vectors @ found.T - (found**2).sum(axis=1) / 2).argmax(axis=1)
        sums = np.zeros_like(found)
        np.add.at(sums, nearest, vectors)
        sizes = np.bincount(nearest, minlength=n)
        found = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], found)
    return found


def adaptive_scan(
    queries: np.ndarray, vectors: np.ndarray, k: int, bound: np.ndarray, block: int = 16, caution: float = 2.1
) -> tuple[np.ndarray, np.ndarray]:
    """Pairs ``(query, vector)`` that hold each query's ``k`` nearest vectors within its ``bound``.

    Both come rotated; bounds are squared distances.  ``caution`` sets how sure the test must be to abandon a candidate.
    """
    n_dims, first = queries.shape[1], min(len(vectors), 4 * k)
    square = lambda a: np.einsum("ij,ij->i", a, a)
    full = square(queries)[:, None] + square(vectors[:first])[None, :] - 2 * queries @ vectors[:first].T
    if len(vectors) <= first:
        return np.nonzero(full <= bound[:, None])
    # No query's k-th nearest is farther than this.
    limit = np.minimum(bound, np.partition(full, k - 1, axis=1)[:, k - 1])
    keep = full <= limit[:, None]
    found = [(*np.nonzero(keep), full[keep])]
    slack = lambda used: (1 + caution / used**0.5) ** 2 if used < n_dims else 1 + 1e-9
    for at in range(first, len(vectors), 2048):
        part = vectors[at : at + 2048]
        far, near, used = np.zeros((len(queries), len(part))), np.ones((len(queries), len(part)), dtype=bool), 0
        # While many candidates are open, a product for all is faster than taking each pair.
        while used < n_dims and near.mean() > 0.05:
            a, b = queries[:, used : used + block], part[:, used : used + block]
            far += square(a)[:, None] + square(b)[None, :] - 2 * a @ b.T
            used = min(used + block, n_dims)
            near &= far * (n_dims / used) <= limit[:, None] * slack(used)
        rows, columns = np.nonzero(near)
        far = far[rows, columns]
        while used < n_dims and len(rows):
            more = slice(used, used + block)
            far = far + square(queries[rows, more] - part[columns, more])
            used = min(used + block, n_dims)
            near = far * (n_dims / used) <= limit[rows] * slack(used)
            rows, columns, far = rows[near], columns[near], far[near]
        found.append((rows, columns + at, far))
    rows, columns, far = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((columns, far, rows))
    rows, columns = rows[order], columns[order]
    nth = np.arange(len(rows)) - np.searchsorted(rows, rows)
    return rows[nth < k], columns[nth < k]


def lists_to_probe(vectors: np.ndarray, queries: np.ndarray, middle: np.ndarray, k: int, recall: float) -> int:
    """In how many of its nearest lists a query must look to find ``recall`` of its neighbours.

    ``vectors`` and ``queries`` are rows of the same sample, as indexed and as asked for.
    """
    half = (middle**2).sum(axis=1) / 2
    lists = (half - vectors @ middle.T).argmin(axis=1)
    place = np.argsort(np.argsort(half - queries @ middle.T, axis=1), axis=1)  # of each list for each query
    far = (vectors**2).sum(axis=1) / 2 - queries @ vectors.T
    near = np.argpartition(far, min(k, len(vectors) - 1), axis=1)[:, : k + 1]
    needed = np.take_along_axis(place, lists[near], axis=1)
    return int(np.quantile(needed, recall, method="higher")) + 1


def usable(vector: str) -> Column:
    """Whether a vector has only finite components and is not zero."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(fine & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    list_rows: int = 1000,
    recall: float = 0.96,
    sample: int = 20_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, itself excluded.

    Returns ``query_id, rank`` (from 1), ``vec_id, score``; equal scores rank by the smaller
    id.  Centres are fitted on at most ``sample`` vectors chosen by a hash of their id; every
    vector is indexed.  Vectors that are null, zero, of another length than most, or have a
    null or non-finite component take no part, nor do rows with a null id.  Fewer than
    ``k`` candidates are all returned.

    There is a list for every ``list_rows`` different vectors, but no more than one for 20 in the
    sample.  Queries look into as many lists as it takes to find the share ``recall`` of
    the neighbours within the sample: few where vectors cluster, most where they hardly do.
    """
    read = lambda df: df.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(
        usable("v") & F.col("id").isNotNull()
    )
    rows = stored(read(vectors), "vectors")
    lengths = rows.groupBy(F.size("v").alias("n")).agg(F.count(F.lit(1)).alias("rows")).orderBy(F.desc("rows"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], result)
    n_dims = lengths["n"]
    same = F.size("v") == n_dims

    # Of equal vectors, only the k + 1 smallest ids can be among anyone's k nearest.
    order = F.row_number().over(Window.partitionBy("v").orderBy("id"))
    members = rows.where(same).withColumn("nth", order).where(F.col("nth") <= k + 1)
    groups = members.groupBy("v").agg(F.min("id").alias("g"), F.sort_array(F.collect_list("id")).alias("ids"))
    groups = stored(groups, "distinct-vectors")
    asked = read(queries).where(same).select(F.col("id").alias("query_id"), "v")
    asked = stored(asked.join(groups.select("v", F.col("g").alias("q")), "v", "left"), "queries")

    longest = groups.agg(F.max(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).first()[0]
    chosen = groups.orderBy(F.xxhash64("g"), "g").limit(sample).select("g", "v").toPandas()
    chosen, sample_ids = chosen["v"], chosen["g"].to_numpy()
    turn, lift = rotation(n_dims + 1), longest * (1 + 1e-9)

    def lifted(v: pd.Series, indexed: bool) -> np.ndarray:
        plain = np.stack(v.to_numpy()).astype(float)
        rest = np.sqrt(np.maximum(lift - (plain**2).sum(axis=1), 0)) if indexed else np.zeros(len(plain))
        return np.column_stack([plain, rest]) @ turn

    fitted = lifted(chosen, True)
    middle = centres(fitted, max(1, min(groups.count() // list_rows, len(fitted) // 20)))
    half = (middle**2).sum(axis=1) / 2
    sizes, sample_vectors = (fitted**2).sum(axis=1), np.stack(chosen.to_numpy()).astype(float)

    def in_sample(asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest of the sample, one more than needed, and the squared distance that they lie within."""
        near, bound, n = [], [], min(k + 1, len(fitted))
        for at in range(0, len(asked), 256):
            part = asked[at : at + 256]
            far = (part**2).sum(axis=1)[:, None] + sizes - 2 * part @ fitted.T
            near.append(np.argpartition(far, n - 1, axis=1)[:, :n])
            bound.append(np.take_along_axis(far, near[-1], axis=1).max(axis=1))
        return np.concatenate(near), np.concatenate(bound) + 1e-9 * lift if n > k else np.full(len(asked), np.inf)

    def search_sample(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            if len(f):
                near, _ = in_sample(lifted(f["v"], False))
                score = np.einsum("ij,ikj->ik", np.stack(f["v"].to_numpy()).astype(float), sample_vectors[near])
                yield pd.DataFrame({"q": np.repeat(f["id"].to_numpy(), near.shape[1]), "g": sample_ids[near.ravel()], "score": score.ravel()})

    n_probe = lists_to_probe(fitted, lifted(chosen[:500], False), middle, k, recall)

    def lists_of(indexed: bool, n: int):
        def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for f in frames:
                if len(f):
                    places = lifted(f["v"], indexed)
                    near = np.argpartition(half - places @ middle.T, min(n, len(half)) - 1, axis=1)[:, :n]
                    found = pd.DataFrame({"id": np.repeat(f["id"].to_numpy(), near.shape[1]), "list": near.ravel()})
                    yield found if indexed else found.assign(bound=np.repeat(in_sample(places)[1], near.shape[1]))

        return assign

    distinct = asked.select(F.coalesce("q", -1 - F.col("query_id")).alias("id"), "v").dropDuplicates(["id"])
    index = stored(groups.select(F.col("g").alias("id"), "v").mapInPandas(lists_of(True, 1), "id long, list int"), "vector-lists")
    looks = stored(distinct.mapInPandas(lists_of(False, n_probe), "id long, list int, bound double"), "query-lists")

    blocks = index.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / LIST_BLOCK).cast("int").alias("list_blocks"))
    blocks = blocks.join(looks.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).cast("int").alias("query_blocks")), "list")

    def dealt(entries: DataFrame, vectors: DataFrame, own: str, other: str) -> DataFrame:
        """Entries in one of their own blocks, beside each block of the other kind."""
        mine = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        dealt = entries.join(F.broadcast(blocks), "list").select(*entries.columns, mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(other))
        return dealt.join(vectors, "id")

    keys = ["list", "list_blocks", "query_blocks"]
    left = dealt(index, groups.select(F.col("g").alias("id"), "v"), "list_blocks", "query_blocks").groupBy(*keys)
    right = dealt(looks, distinct, "query_blocks", "list_blocks").groupBy(*keys)

    def search(x: pd.DataFrame, q: pd.DataFrame) -> pd.DataFrame:
        if not len(x) or not len(q):
            return pd.DataFrame({"q": [], "g": [], "score": []})
        x = x.sort_values("id")
        of, to = adaptive_scan(lifted(q["v"], False), lifted(x["v"], True), k + 1, q["bound"].to_numpy())
        score = np.einsum("ij,ij->i", np.stack(q["v"].to_numpy())[of], np.stack(x["v"].to_numpy())[to])
        return pd.DataFrame({"q": q["id"].to_numpy()[of], "g": x["id"].to_numpy()[to], "score": score})

    found = left.cogroup(right).applyInPandas(search, "q long, g long, score double")
    # The sample's nearest are there in any case, so no query ends up with fewer than it should have.
    found = found.unionByName(distinct.mapInPandas(search_sample, "q long, g long, score double"))
    found = found.groupBy("q", "g").agg(F.max("score").alias("score"))
    found = found.withColumn("r", F.rank().over(Window.partitionBy("q").orderBy(F.desc("score")))).where(F.col("r") <= k + 1)
    found = found.join(groups.select("g", "ids"), "g").select("q", "score", F.explode("ids").alias("vec_id"))
    best = Window.partitionBy("q").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("r", F.row_number().over(best)).where(F.col("r") <= k + 1).drop("r")
    asked = asked.select("query_id", F.coalesce("q", -1 - F.col("query_id")).alias("q"))
    found = found.join(asked, "q").where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
