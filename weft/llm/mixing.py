"""Mixing sources to target weights by temperature, as whole and partial passes.

Each source's share of all tokens is raised to a common exponent and normalized.  The
exponent is bisected: the nearer to 0, the more even the mixture, and the more often small
sources repeat.  It is chosen as near to the wanted evenness as the repetition limit
allows.  No source is cut: the most favoured source by size appears exactly once, the
others more often.

A source's passes are drawn in blocks.  Documents fall into blocks by a hash, and every
pass has its own order of blocks and its own order within them.  Whole passes take every
document; the last one takes blocks until the source's token budget is met and cuts only
the block where that happens.  Budgets are therefore decided from sums by block, and no
text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import exp, log

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.stored import free_name, stored

BLOCKS = 4096


@dataclass(frozen=True)
class Mixture:
    """``exponent`` of the shares, and by source its weight and number of passes."""

    exponent: float
    weights: dict[str | None, float]
    passes: dict[str | None, float]


def _weights(shares: dict, exponent: float) -> dict:
    raised = {source: share**exponent for source, share in shares.items()}
    return {source: value / sum(raised.values()) for source, value in raised.items()}


def _passes(shares: dict, weights: dict) -> dict:
    """Passes over each source that give the weights, with one pass of the least repeated."""
    ratio = {source: weights[source] / share for source, share in shares.items()}
    return {source: r / min(ratio.values()) for source, r in ratio.items()}


def choose_mixture(tokens: dict[str | None, int], evenness: float = 0.95, max_passes: float = 4.0) -> Mixture:
    """Bisect the exponent of the shares to a target entropy or the repetition limit.

    ``evenness`` is the wanted entropy of the weights as a share of the largest possible
    one.  The exponent is the smallest between 0 and 1 whose weights do not exceed it and
    repeat no source more than ``max_passes`` times.  Sources without tokens are left out.
    """
    total = sum(tokens.values())
    shares = {source: n / total for source, n in tokens.items() if n}

    def too_flat(exponent: float) -> bool:
        weights = _weights(shares, exponent)
        entropy = -sum(w * log(w) for w in weights.values())
        over = max(_passes(shares, weights).values()) > max_passes
        return over or entropy > evenness * log(len(shares)) + 1e-12

    low, high = 0.0, 1.0
    if shares and too_flat(low):
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if too_flat(middle) else (low, middle)
        low = high
    weights = _weights(shares, low)
    return Mixture(low, weights, _passes(shares, weights))


def word_count(text_col: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    evenness: float = 0.95,
    max_passes: float = 4.0,
    tokens: Column | None = None,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
    seed: int = 7,
) -> tuple[DataFrame, Mixture]:
    """Repeat documents so that their sources reach the weights of :func:`choose_mixture`.

    ``tokens`` counts a document's tokens; by default its words.  Returns ``docs`` with
    ``mix_pass`` (from 0), ``mix_block`` and ``mix_row``, by which a source's rows sort
    into the order to draw them in, and the mixture.  These are always the last three columns;
    one whose name ``docs`` has already gets the first free one of ``mix_pass_2``...  A null source is a source of its own;
    sources without tokens appear once.  Rows with equal ids are drawn together.  The
    number of sources must be small enough for a list of them.
    """
    session, key = docs.sparkSession, F.col(id_col).cast("string")
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_col).cast("string").alias("source"),
        key.alias("key"),
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(BLOCKS)).cast("int").alias("block"),
        (word_count(text_col) if tokens is None else tokens).alias("tokens"),
    )
    block_order = lambda number: F.xxhash64("block", number, F.lit(seed + 1))
    row_order = lambda number: F.xxhash64("key", number, F.lit(seed + 2))

    blocks = stored(rows.groupBy("source", "block").agg(F.sum("tokens").alias("tokens")), "mixing-blocks")
    totals = {r[0]: r[1] for r in blocks.groupBy("source").agg(F.sum("tokens")).collect()}
    mixture = choose_mixture(totals, evenness, max_passes)
    whole = {source: int(mixture.passes.get(source, 1.0) + 1e-9) for source in totals}
    budget = {s: max(0, round((mixture.passes.get(s, 1.0) - whole[s]) * n)) for s, n in totals.items()}

    # The last pass takes whole blocks in its order and cuts the one that meets the budget.
    parts = session.createDataFrame([(s, whole[s], budget[s]) for s in totals], "of string, whole int, budget long")
    filled = blocks.join(F.broadcast(parts), F.col("source").eqNullSafe(F.col("of"))).withColumn("at", block_order(F.col("whole")))
    filled = filled.withColumn("upto", F.sum("tokens").over(Window.partitionBy("source").orderBy("at", "block")))
    filled = filled.withColumn("before", F.col("upto") - F.col("tokens")).where("before < budget and upto >= budget")
    cuts = session.createDataFrame(
        filled.select("of", "whole", "budget", "at", "block", "before").collect(),
        "of string, whole int, budget long, at long, cut int, before long",
    )
    inside = rows.join(F.broadcast(cuts), F.col("source").eqNullSafe(F.col("of")) & (F.col("block") == F.col("cut")))
    inside = inside.select("of", "tokens", "before", "budget", row_order(F.col("whole")).alias("row"))
    upto = F.col("before") + F.sum("tokens").over(Window.partitionBy("of").orderBy("row"))
    ends = {r[0]: r[1] for r in inside.where("budget > 0").withColumn("upto", upto).where("upto <= budget").groupBy("of").agg(F.max("row")).collect()}
    cut = {r["of"]: (r["at"], r["cut"]) for r in cuts.collect()}

    plan = session.createDataFrame(
        [(s, whole[s], *cut.get(s, (None, None)), ends.get(s)) for s in totals],
        "of string, whole int, at long, cut int, end long",
    )
    at = block_order(F.col("whole"))
    partial = (at < F.col("at")) | ((F.col("block") == F.col("cut")) & (row_order(F.col("whole")) <= F.col("end")))
    copies = F.col("whole") + F.coalesce(partial, F.lit(False)).cast("int")
    drawn = rows.join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("of"))).select(
        "doc", "key", "block", F.explode(F.sequence(F.lit(0), copies - 1)).alias("mix_pass")
    )
    number = F.col("mix_pass")
    added = {"mix_pass": number, "mix_block": block_order(number), "mix_row": row_order(number)}
    return drawn.select("doc.*", *[c.alias(free_name(docs, name)) for name, c in added.items()]), mixture
