"""PageRank over a directed edge list, as iterated DataFrame joins.

``rank(v) = reset + (1 - reset) * sum over edges u->v of rank(u) / outdeg(u)``, every
vertex starting at ``reset``.  Ranks are not rescaled, so mass sent to vertices
without out-edges is lost.  Parallel edges each count; self loops count both ways.

Plan:

* the link table ``(src, dst, share = multiplicity / outdeg)`` is written once,
  partitioned by ``src`` and cached, so the per-round join against ranks (which come
  out of an aggregation partitioned by vertex id) does not shuffle the links again;
* vertices without in-edges keep rank ``reset`` forever, so their contributions are
  summed once up front and only vertices with in-edges are iterated;
* one round is one join plus one aggregation: contributions and the previous rank
  of each vertex are summed in the same ``groupBy``, which yields the new rank and
  its change without a second join; partial aggregation keeps hub vertices cheap;
* each vertex's previous rank rides through the same join on a zero-share self
  link, so a round refers to the previous ranks once and plans grow linearly;
* rounds are chained lazily -- each feeds only the next, so nothing is computed
  twice -- and every ``checkpoint_every`` rounds one job materializes them into a
  reliable checkpoint, which also cuts the lineage; convergence is tested on that
  round, so up to ``checkpoint_every - 1`` extra rounds may run, each only moving
  the ranks closer to the fixed point;
* changes soon shrink by nearly the same factor every round, so at every second
  checkpoint the ranks jump ahead by the sum of the changes still to come; later rounds
  correct what the jump got wrong, and only a round's own changes decide when to stop;
* the rounds run in a session of their own, whose number of shuffle partitions follows
  the number of links; the caller's settings stay as they are.
"""

from __future__ import annotations

from itertools import count

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.session import checkpoint_root, run_folder

# Links per partition of the iterated link table.  Each round is one join and one
# aggregation; on small graphs the per-task cost of many partitions dominates.
LINKS_PER_PARTITION = 2_000_000


def _links(edges: DataFrame) -> DataFrame:
    outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    multi = edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("_m"))
    return multi.join(outdeg, "src").select(
        "src", "dst", (F.col("_m") / F.col("_out")).alias("share"), F.lit(False).alias("_self")
    )


def _iterate(links, parts, reset, tol, max_iter, rounds, checkpoint_every, keep):
    """The rounds themselves; returns the last ranks, the cached link table and the
    constant-rank vertices."""
    targets = links.select(F.col("dst").alias("id")).distinct()
    everyone = links.select(F.col("src").alias("id")).union(targets).distinct()
    fixed = everyone.join(targets, "id", "left_anti").withColumn("rank", F.lit(float(reset)))
    fixed = fixed.checkpoint(eager=True)
    fixed_flow = (
        links.join(fixed, links["src"] == fixed["id"])
        .groupBy(F.col("dst").alias("id"))
        .agg(F.sum(F.col("share") * F.col("rank")).alias("_c"))
        .withColumn("_old", F.lit(0.0))
        .checkpoint(eager=True)
    )
    # Links out of iterated vertices, plus one zero-share self link per iterated vertex
    # that carries its previous rank through the same join.
    iterated = links.join(fixed.select(F.col("id").alias("src")), "src", "left_anti").unionByName(
        targets.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(0.0).alias("share"),
                       F.lit(True).alias("_self"))
    )
    iterated = iterated.repartition(parts, "src").persist(keep)
    ranks = targets.withColumn("rank", F.lit(float(reset))).repartition(parts, "id").checkpoint(eager=True)

    limit = rounds if rounds is not None else max_iter
    drift = None  # the last checkpoint's sum of changes, unless the ranks jumped since
    for i in count(1) if limit is None else range(1, limit + 1):
        flow = iterated.join(ranks, iterated["src"] == ranks["id"]).select(
            F.col("dst").alias("id"),
            (F.col("share") * F.col("rank")).alias("_c"),
            F.when(F.col("_self"), F.col("rank")).otherwise(F.lit(0.0)).alias("_old"),
        )
        summed = flow.unionByName(fixed_flow).groupBy("id").agg(F.sum("_c").alias("_c"), F.sum("_old").alias("_old"))
        updated = summed.select(
            "id", (F.lit(float(reset)) + F.lit(1.0 - reset) * F.col("_c")).alias("rank"), "_old"
        )
        if i % checkpoint_every == 0 or i == limit:
            updated = updated.checkpoint(eager=True)
            if rounds is None:
                change = F.col("rank") - F.col("_old")
                delta, total = updated.agg(F.max(F.abs(change)), F.sum(change)).first()
                if delta is None or delta <= tol:
                    ranks = updated.select("id", "rank")
                    break
                if i == limit:
                    raise RuntimeError(f"ranks still change by {delta} after {limit} rounds")
                shrink = (total / drift) ** (1 / checkpoint_every) if drift and total / drift > 0 else None
                drift = total
                if shrink is not None and shrink < 0.99:
                    ahead = F.lit(shrink / (1 - shrink))
                    updated, drift = updated.withColumn("rank", F.col("rank") + change * ahead), None
        ranks = updated.select("id", "rank")
    return ranks, iterated, fixed


def pagerank(
    edges: DataFrame,
    reset: float = 0.15,
    tol: float | None = 1e-4,
    max_iter: int | None = None,
    rounds: int | None = None,
    checkpoint_every: int = 5,
    normalize: bool = False,
) -> DataFrame:
    """``(id, rank)`` for every edge endpoint.

    With ``rounds`` set, exactly that many rounds run.  Otherwise rounds repeat until
    no rank changes by more than ``tol`` in a round; reaching ``max_iter`` rounds before
    that, if it is set, is an error.  With
    ``normalize``, ranks are rescaled to sum to the number of vertices, which restores
    the mass lost at vertices without out-edges.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    run = run_folder(spark, "pagerank-rounds")
    _links(edges.select("src", "dst")).write.parquet(f"{run}/links")
    own = spark.newSession()
    links = own.read.parquet(f"{run}/links")
    parts = max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-links.count() // LINKS_PER_PARTITION)))
    own.conf.set("spark.sql.shuffle.partitions", str(parts))
    ranks, iterated, fixed = _iterate(links, parts, reset, tol, max_iter, rounds, checkpoint_every, StorageLevel.MEMORY_AND_DISK)
    ranks.unionByName(fixed.select("id", "rank")).write.parquet(f"{run}/ranks")
    iterated.unpersist()
    result = spark.read.parquet(f"{run}/ranks")
    if normalize:
        totals = result.agg(F.count(F.lit(1)).alias("_n"), F.sum("rank").alias("_s"))
        result = result.crossJoin(F.broadcast(totals)).select(
            "id", (F.col("rank") * F.col("_n") / F.col("_s")).alias("rank")
        )
    return result


def named_ranks(ranks: DataFrame, names: DataFrame) -> DataFrame:
    """Inner join of ranks to ``(id, name)``: unnamed or unranked vertices drop out,
    an id with two names gives two rows."""
    return names.join(ranks, "id").select("id", "name", "rank")
