"""Removing repeated and nearly repeated lines by an exact set-similarity join.

A line is the set of its five-word shingles; one of fewer words is a single shingle made
of all of them, so only an equal line matches it.  Two lines match if their sets' Jaccard
similarity reaches the threshold.  Each line's shingles are put in one order for the whole
corpus, rare ones first.  Two matching lines must then share a shingle among the first
few of each (prefix filter), have similar sizes (length filter), and have enough left
behind the shared shingle (position filter).  What passes is verified on the full sets.

Rarity comes from counts of all shingles in a fixed number of hash buckets.  It only
decides how few candidates there are, never which lines match.

A line goes if any earlier one matches it.  So lines equal to an earlier one are settled
first; then every line is compared with the earliest line of each shingle it shares, which
takes one row for each and settles most of what large families of near copies hold; and
only what is left is joined with all earlier lines.

With five-word shingles, one changed word inside a line is forgiven from 49 words on.
"""

from __future__ import annotations

import json
from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weft.llm.stored import free_name, identified, stored

SHINGLE_WORDS = 5
BUCKETS = 1 << 16
COMMON = 1000  # a line is common from one in this many lines on, so there are never more of them
BLANKS = " \t\n\x0b\f\r"


def line_sets(docs: DataFrame) -> DataFrame:
    """Every line of ``docs(doc_id, row, text)``: its place ``at``, two hashes of its words,
    ``line`` being null if there are none, and its set of shingle hashes, null below five words."""
    # Outer explodes and nulls for short lines: filters here would make Spark split twice.
    lines = docs.where("doc_id is not null").select(
        "doc_id", "row", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line")
    )
    # Splitting at single spaces is much faster, and most lines have no other blanks.
    other = F.startswith("line", F.lit(" ")) | F.endswith("line", F.lit(" "))
    for blank in ("  ", *BLANKS[1:]):
        other |= F.contains("line", F.lit(blank))
    words = F.when(other, F.split(F.btrim("line", F.lit(BLANKS)), r"[ \t-\r]+")).otherwise(F.split("line", " "))
    lines = lines.select(F.struct("doc_id", "row", "line_no").alias("at"), words.alias("w"))
    # Only a line without words has an empty one.
    line = F.when(F.get("w", F.lit(0)) != "", F.xxhash64("w"))
    lines = lines.select("at", line.alias("line"), F.hash("w").alias("check"), F.transform("w", lambda w: F.hash(w)).alias("h"))
    shingles = F.transform(
        F.sequence(F.lit(0), F.size("h") - SHINGLE_WORDS), lambda i: F.hash(*[F.get("h", i + k) for k in range(SHINGLE_WORDS)])
    )
    tokens = F.when(F.size("h") >= SHINGLE_WORDS, F.array_distinct(shingles))
    return lines.select("at", "line", "check", tokens.alias("tokens"))


def _least_overlap(a: Column, b: Column, similarity: float) -> Column:
    return F.ceil(similarity / (1 + similarity) * (a + b) - 1e-9)


def _postings(lines: DataFrame, firsts: DataFrame, similarity: float) -> DataFrame:
    """Different lines by the shingles of their prefixes, for shingles that several lines share."""
    bucket = lambda token: F.pmod(token, F.lit(BUCKETS))
    counts = lines.select(F.explode("tokens").alias("t")).groupBy(bucket(F.col("t")).alias("b")).agg(F.count(F.lit(1)).alias("n"))
    # One number for every bucket, so its size does not depend on the corpus.
    rarity = [0] * BUCKETS
    for row in counts.collect():
        rarity[row["b"]] = int(3 * log2(1 + row["n"]))
    ranks = F.from_json(F.lit(json.dumps(rarity)), "array<long>")

    n = F.size("tokens")
    unsigned = lambda token: token.cast("long").bitwiseAND(F.lit(2**32 - 1))
    ranked = F.sort_array(F.transform("tokens", lambda t: F.shiftleft(F.get(ranks, bucket(t)), 32).bitwiseOR(unsigned(t))))
    prefix = F.slice(ranked, 1, (n - F.ceil(similarity * n - 1e-9) + 1).cast("int"))
    rows = lines.select("line", n.alias("n"), F.posexplode_outer(prefix).alias("i", "token"))
    # Shingle, line, and size and place in one number: this is the largest table to shuffle.
    rows = rows.select("token", "line", F.shiftleft(F.col("n").cast("long"), 32).bitwiseOR(F.col("i").cast("long")).alias("ni"))
    shared = Window.partitionBy("token")
    rows = rows.withColumn("least", F.min("line").over(shared)).withColumn("most", F.max("line").over(shared))
    rows = stored(rows.where("least < most").select("token", "line", "ni").distinct(), "shared-shingles")
    split = [F.shiftright("ni", 32).cast("int").alias("n"), F.col("ni").bitwiseAND(F.lit(2**32 - 1)).cast("int").alias("i")]
    return stored(rows.join(firsts.select("line", F.col("first").alias("at")), "line").select("token", "line", *split, "at"), "line-postings")


def _passes_filters(a: str, b: str, similarity: float) -> Column:
    """Length and position filters for two lines that share a shingle."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    rest = F.least(n - F.col(f"{a}.i"), m - F.col(f"{b}.i"))
    return (n >= similarity * m - 1e-9) & (m >= similarity * n - 1e-9) & (rest >= _least_overlap(n, m, similarity))


def _verified(pairs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """Lines ``later`` of the pairs whose full shingle sets are similar enough."""
    wanted = pairs.select(F.explode(F.array("earlier", "later")).alias("line")).distinct()
    sets = lines.join(wanted, "line").groupBy("line").agg(F.first("tokens").alias("tokens"))
    sets = stored(sets, "candidate-lines")
    a = sets.select(F.col("line").alias("earlier"), F.col("tokens").alias("a"))
    b = sets.select(F.col("line").alias("later"), F.col("tokens").alias("b"))
    both = F.size(F.array_intersect("a", "b"))
    compared = pairs.join(a, "earlier").join(b, "later")
    return compared.where(both >= _least_overlap(F.size("a"), F.size("b"), similarity)).select("later").distinct()


def repeated_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``row, line_no`` (from 0) of every line of ``docs(doc_id, row, text)`` that an earlier one
    matches.  ``row`` tells rows with the same id apart."""
    every = stored(line_sets(docs), "line-sets").where("line is not null")
    firsts = every.groupBy("line", "check").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = stored(firsts, "first-lines")
    n_lines = firsts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = F.broadcast(firsts.where(F.col("n") * COMMON > n_lines))
    # Shorter lines match equal ones only, which their first places settle.  Of common lines,
    # only the first goes on, as their shingles would meet in one task.
    lines = every.where("tokens is not null").join(common.drop("n"), ["line", "check"], "left")
    lines = lines.where("first is null or at = first").drop("check", "first")
    postings = _postings(lines, firsts, similarity)

    earliest = Window.partitionBy("token").orderBy("at")
    pivot = F.first(F.struct("line", "n", "i")).over(earliest)
    near = postings.select(F.struct("line", "n", "i").alias("b"), pivot.alias("a")).where(F.col("a.line") != F.col("b.line"))
    near = near.where(_passes_filters("a", "b", similarity)).select(F.col("a.line").alias("earlier"), F.col("b.line").alias("later"))
    settled = stored(_verified(stored(near.distinct(), "pivot-pairs"), lines, similarity), "settled-lines")

    a, b = postings.alias("a"), postings.join(settled, F.col("line") == F.col("later"), "left_anti").alias("b")
    near = a.join(b, (F.col("a.token") == F.col("b.token")) & (F.col("a.at") < F.col("b.at")) & _passes_filters("a", "b", similarity))
    near = near.select(F.col("a.line").alias("earlier"), F.col("b.line").alias("later")).distinct()
    matched = settled.unionByName(_verified(stored(near, "line-pairs"), lines, similarity)).withColumnRenamed("later", "line")

    gone = firsts.join(matched.withColumn("near", F.lit(True)), "line", "left").where("n > 1 or near")
    gone = stored(gone, "repeated-line-texts")
    # Common lines are few enough for every task, so no task gets all copies of one.
    often = F.broadcast(gone.where(F.col("n") * COMMON > n_lines))
    places = every.select("line", "check", "at")
    seldom = places.join(common.select("line", "check"), ["line", "check"], "left_anti").join(gone, ["line", "check"])
    gone = places.join(often, ["line", "check"]).unionByName(seldom).where("near or at > first")
    return gone.select("at.row", "at.line_no")


def drop_repeated_lines(
    docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text", count_name: str = "lines_removed"
) -> DataFrame:
    """``docs`` without the lines that match an earlier one, and how many each row lost.

    Earlier means a smaller id, or further up in the same text.  Lines of one to four
    words go if an earlier line has the same words.  Lines without words, null texts and rows
    with a null id always stay.  Rows that share an id are compared like others, so a row that
    comes twice keeps its lines once.
    If ``docs`` has a column ``count_name``, the last column, which holds the counts, gets the
    first free name of ``count_name_2``, ``count_name_3``...
    """
    rows, row = identified(docs, "line-documents")
    lost = free_name(rows, "gone")
    gone = repeated_lines(rows.select(F.col(id_col).alias("doc_id"), F.col(row).alias("row"), F.col(text_col).alias("text")), similarity)
    gone = gone.groupBy(F.col("row").alias(row)).agg(F.collect_set("line_no").alias(lost))
    joined = rows.join(stored(gone, "repeated-lines"), row, "left")
    left = F.filter(F.split(text_col, "\n"), lambda line, i: ~F.array_contains(lost, i))
    text = F.when(F.col(lost).isNull(), F.col(text_col)).otherwise(F.array_join(left, "\n"))
    columns = [text.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns]
    return joined.select(*columns, F.coalesce(F.size(lost), F.lit(0)).alias(free_name(docs, count_name)))
