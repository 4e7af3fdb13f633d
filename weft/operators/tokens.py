"""Tokens: lower-case whitespace tokenizing, stop-word removal and word counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.ranking import global_row_number
from weft.functions.text import lower_whitespace_tokens, split_on_space
from weft.operators.top_products import top_products
from weft.session import run_folder

# Stop lists up to this many entries are inlined as an array literal in the plan;
# longer lists are applied with an anti-join instead.
STOP_LIST_INLINE_LIMIT = 100_000


def tokenize(df: DataFrame, input_col: str, output_col: str = "tokens") -> DataFrame:
    """Lower-case ``input_col`` and split it at every whitespace character (space,
    tab, line feed, carriage return, form feed, vertical tab).  Adjacent separators
    give empty tokens; trailing ones give none; null stays null."""
    return df.withColumn(output_col, lower_whitespace_tokens(input_col))


def _stop_list(stop_words: DataFrame, word_col: str) -> list[str] | None:
    """Lower-cased distinct stop words, or None when the list is too long to inline."""
    lowered = stop_words.select(F.lower(F.col(word_col)).alias("w")).distinct()
    head = lowered.limit(STOP_LIST_INLINE_LIMIT + 1).collect()
    if len(head) > STOP_LIST_INLINE_LIMIT:
        return None
    return sorted(r["w"] for r in head)


def remove_stop_words(
    df: DataFrame, tokens_col: str, stop_words: DataFrame, output_col: str = "filtered", word_col: str = "word"
) -> DataFrame:
    """Drop tokens equal to a stop word once both are lower-cased; order and repeats
    of the other tokens stay, null lists stay null.  Stop words are used verbatim
    (an entry with spaces never matches a token; the empty entry drops empty tokens)."""
    stops = _stop_list(stop_words, word_col)
    if stops is not None:
        return df.withColumn(output_col, F.filter(F.col(tokens_col), lambda t: ~F.lower(t).isin(stops)))
    keyed = df.withColumn("_rk", F.monotonically_increasing_id())
    toks = keyed.select("_rk", F.posexplode(tokens_col).alias("_pos", "_tok"))
    stop_tbl = stop_words.select(F.lower(F.col(word_col)).alias("_lw")).distinct()
    kept = toks.join(stop_tbl, F.lower(toks["_tok"]) == stop_tbl["_lw"], "left_anti")
    regrouped = kept.groupBy("_rk").agg(F.array_sort(F.collect_list(F.struct("_pos", "_tok"))).alias("_kept"))
    out = keyed.join(regrouped, "_rk", "left").withColumn(
        output_col,
        F.when(F.col(tokens_col).isNull(), F.lit(None)).otherwise(
            F.coalesce(F.transform("_kept", lambda s: s["_tok"]), F.array().cast("array<string>"))
        ),
    )
    return out.drop("_rk", "_kept")


def count_words(df: DataFrame, words_col: str) -> DataFrame:
    """``(word, n)``: occurrences of each distinct word over all rows.  Partial
    aggregation before the shuffle keeps frequent words from overloading a task."""
    from weft.operators.weights import explode_words

    return explode_words(df, words_col, []).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def word_count(df: DataFrame, text_col: str) -> DataFrame:
    """Case-sensitive counts of single-space separated words; null text gives none."""
    return count_words(df.select(split_on_space(text_col).alias("_w")), "_w")


def stopword_word_count(df: DataFrame, text_col: str, stop_words: DataFrame) -> DataFrame:
    """Token counts after lower-case whitespace tokenizing and stop-word removal."""
    toks = tokenize(df.select(text_col), text_col, "_t")
    kept = remove_stop_words(toks, "_t", stop_words, "_f")
    return count_words(kept, "_f")


def word_count_lines(counts: DataFrame) -> DataFrame:
    """``(word,n)`` text lines of a word count."""
    return counts.select(F.concat(F.lit("("), F.col("word"), F.lit(","), F.col("n").cast("string"), F.lit(")")).alias("value"))


def similar_words(vectors: DataFrame, k: int = 10) -> DataFrame:
    """``(word, rank, neighbour, similarity)``: the ``k`` other words whose vectors have the
    largest cosine with each word's own, ties to the smaller word in code-point order.

    A vector of length 0 has a similarity of 0 to all others.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    unit = vectors.select("word", length.alias("length"), "vector")
    unit = unit.select("word", F.transform("vector", lambda x: F.when(F.col("length") > 0, x / F.col("length")).otherwise(0.0)).alias("vector"))
    path = run_folder(vectors.sparkSession, "word-numbers")
    global_row_number(unit, "word", "id").write.parquet(path)
    numbered = vectors.sparkSession.read.parquet(path)
    best = top_products(numbered, numbered, k, exclude_self=True)
    words = numbered.select("id", "word")
    best = best.join(words.withColumnRenamed("id", "query"), "query")
    best = best.join(words.select(F.col("id").alias("item"), F.col("word").alias("neighbour")), "item")
    similarity = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("score")))  # rounding may exceed 1
    return best.select("word", "rank", "neighbour", similarity.alias("similarity"))
