"""Finding words in unspaced text from character counts alone.

A string of ideographs is likely a word if its characters stand together more often than by
chance (cohesion), and if many different characters stand before and after it (freedom).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.joins import lookup_join
from weft.session import run_folder

RUN = "[一-鿿]+"
EDGE = " "  # what stands beside a string at the end of its run
TASK_CHARACTERS = 1_000_000  # whose strings are counted by one task


def _entropy() -> Column:
    """Entropy over a group's rows, each seen ``n`` times, by partial sums."""
    return F.log(F.sum("n")) - F.sum(F.col("n") * F.log("n")) / F.sum("n")


def _count_strings(runs: DataFrame, longest: int, path: str) -> DataFrame:
    """``(length, string, n, after_entropy)`` of all strings of up to ``longest`` characters.

    A string's count is the sum over the strings that are one character longer and begin with it,
    and these also give the entropy of what follows it.  So only the longest are cut from the
    text, one at each character, and each length is counted on its own.
    """
    spark = runs.sparkSession
    # A run takes far less room than the strings cut from it, so tasks are sized by characters.
    characters = runs.agg(F.sum(F.length("run"))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, characters // TASK_CHARACTERS)
    framed = F.concat(F.lit(EDGE), "run", F.lit(EDGE * (longest - 1))).alias("framed")
    at = runs.repartition(tasks, "run").select(framed, "times", F.explode(F.sequence(F.lit(1), F.length("run") + 1)).alias("at"))
    cut = at.select(F.substring("framed", F.col("at"), F.lit(longest)).alias("string"), "times")
    cut.groupBy("string").agg(F.sum("times").alias("n")).write.parquet(f"{path}/length={longest}")
    for length in range(longest - 1, 0, -1):
        longer = spark.read.parquet(f"{path}/length={length + 1}").withColumn("string", F.left("string", F.lit(length)))
        counts = longer.groupBy("string").agg(F.sum("n").alias("n"), _entropy().alias("after_entropy"))
        counts.write.parquet(f"{path}/length={length}")
    return spark.read.schema("string string, n long, after_entropy double, length int").parquet(path)


def find_words(texts: DataFrame, text_col: str, max_len: int = 4, min_count: int = 5, min_cohesion: float = 3.0, min_freedom: float = 1.0) -> DataFrame:
    """``(word, n, cohesion, freedom)`` of likely words of 2 to ``max_len`` ideographs.

    ``cohesion`` is the least ``ln(n(s) T / (n(a) n(b)))`` over all cuts of ``s`` into ``a`` and
    ``b``, with ``T`` ideographs in all; ``freedom`` the smaller entropy of the characters before
    and after it, the end of a run counting as one.  All rows and all of each text count.
    """
    spark, path = texts.sparkSession, run_folder(texts.sparkSession, "strings")
    runs = texts.select(F.explode(F.regexp_extract_all(F.coalesce(text_col, F.lit("")), F.lit(RUN), F.lit(0))).alias("run"))
    # Runs that repeat are cut up once.
    runs.groupBy("run").agg(F.count(F.lit(1)).alias("times")).write.parquet(f"{path}-runs")
    strings = _count_strings(spark.read.parquet(f"{path}-runs"), max_len + 1, path)
    inner = strings.where((F.col("length") <= max_len) & ~F.contains("string", F.lit(EDGE))).withColumnRenamed("string", "word")
    total = inner.where("length = 1").agg(F.sum("n").alias("total"))
    inner.where(F.col("n") >= min_count).write.parquet(f"{path}-counts")  # parts of a frequent string are at least as frequent
    counts = spark.read.parquet(f"{path}-counts")

    words = counts.where((F.length("word") > 1) & (F.col("after_entropy") >= min_freedom))
    parts = words.select("word", "n", "after_entropy", F.explode(F.sequence(F.lit(1), F.length("word") - 1)).alias("cut"))
    parts = parts.select("*", F.left("word", F.col("cut")).alias("a"), F.substring("word", F.col("cut") + 1, F.length("word")).alias("b"))
    for side in "ab":
        parts = parts.join(counts.select(F.col("word").alias(side), F.col("n").alias(f"n_{side}")), side)
    cohesion = F.log(F.col("n").cast("double") * F.col("total") / (F.col("n_a").cast("double") * F.col("n_b")))
    likely = parts.crossJoin(F.broadcast(total)).groupBy("word", F.col("n").alias("count"), "after_entropy").agg(F.min(cohesion).alias("cohesion"))
    before = strings.where((F.col("length") > 2) & ~F.endswith("string", F.lit(EDGE))).select(F.substring("string", 2, max_len).alias("word"), "n")
    found = lookup_join(before, likely.where(F.col("cohesion") >= min_cohesion), "word")
    found = found.groupBy("word", "count", "cohesion", "after_entropy").agg(_entropy().alias("before_entropy"))
    found = found.select("word", F.col("count").alias("n"), "cohesion", F.least("before_entropy", "after_entropy").alias("freedom"))
    return found.where(F.col("freedom") >= min_freedom)
