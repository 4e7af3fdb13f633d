"""Word weights: IDF tables, per-document TF-IDF, vocabularies and feature indexing.

Plan shape shared by these jobs: words are exploded with a row key, counted per word
with partial aggregation (frequent words stay cheap), joined to word-level weights
once, and regrouped per row with ``collect_list`` -- a list never grows beyond one
row's words.  Word-level tables are joined to tokens by :func:`weft.functions.joins.lookup_join`,
which lets Spark broadcast small ones by their size in bytes.

Where a function takes ``id_col``, a list of columns keeps all of them in the result.
"""

from __future__ import annotations

from math import log

from pyspark.ml import Pipeline
from pyspark.ml.feature import HashingTF, IDF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.joins import lookup_join
from weft.functions.ranking import global_row_number
from weft.functions.text import double_text, lower_whitespace_tokens, split_on_space
from weft.functions.vectors import to_array
from weft.session import run_folder

COMMON = 1000  # a word in one of so many rows, or in more, is common
TASK_CHARACTERS = 1_000_000  # whose words are counted by one task

_EMPTY_PAIRS = "array<struct<name:string,value:double>>"
_EMPTY_INDEXED = "array<struct<index:int,value:double>>"


def _words(text_col: str | None, words_col: str | None):
    if words_col is not None:
        return F.col(words_col)
    return split_on_space(text_col)


def _columns(id_col: str | list[str]) -> list[str]:
    return [id_col] if isinstance(id_col, str) else list(id_col)


def _has_text(text_col: str | None, words_col: str | None):
    """Null test on the stored column, cheap and pushed to the scan."""
    return F.col(words_col if words_col is not None else text_col).isNotNull()


def explode_words(df: DataFrame, array_col: str, keep: list[str], with_pos: bool = False) -> DataFrame:
    """One row per array element, as ``word`` (and ``_pos``).

    The outer form plus a filter on the generated column keeps the optimizer from
    inferring a ``size(...) > 0`` filter on the array and pushing it, with the whole
    expression that builds the array, below the projection into the scan.
    """
    if with_pos:
        out = df.select(*keep, F.posexplode_outer(array_col).alias("_pos", "word"))
        return out.where(F.col("_pos").isNotNull())
    out = df.select(*keep, F.explode_outer(array_col).alias("word"))
    return out.where(F.col("word").isNotNull())


def document_frequencies(df: DataFrame, words) -> DataFrame:
    """``(word, df)``: rows containing each word at least once, plus ``n_rows`` (all
    input rows, rows without text included) on every row."""
    per_row = df.select(F.array_distinct(words).alias("_w"))
    n_rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    counts = explode_words(per_row, "_w", []).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return counts.crossJoin(F.broadcast(n_rows))


def idf_from_counts(counts: DataFrame, division: str = "floor") -> DataFrame:
    """``idf = ln(floor(N / df))`` (``division="floor"``) or ``ln(N / df)`` (``"exact"``)."""
    if division == "floor":
        ratio = F.expr("n_rows div df").cast("double")
    elif division == "exact":
        ratio = F.col("n_rows") / F.col("df")
    else:
        raise ValueError("division must be 'floor' or 'exact'")
    return counts.withColumn("idf", F.log(ratio))


def idf_table(df: DataFrame, text_col: str = "sentence", words_col: str | None = None, division: str = "floor") -> DataFrame:
    """``(word, idf)`` over single-space words of ``text_col`` (or a word array)."""
    return idf_from_counts(document_frequencies(df, _words(text_col, words_col)), division).select("word", "idf")


def idf_lines(idf: DataFrame) -> DataFrame:
    """``word idf`` text lines."""
    return idf.select(F.concat(F.col("word"), F.lit(" "), double_text("idf")).alias("value"))


def parse_idf_lines(lines: DataFrame) -> DataFrame:
    """``(word, idf)`` from the lines of :func:`idf_lines`; the number follows the last space."""
    return lines.select(_cut_last("value", " ").alias("word"), F.substring_index("value", " ", -1).cast("double").alias("idf"))


def _cut_last(text, delimiter: str) -> F.Column:
    """What stands before the last ``delimiter``."""
    text = F.col(text) if isinstance(text, str) else text
    return F.left(text, F.length(text) - F.length(F.substring_index(text, delimiter, -1)) - 1)


def word_tfidf(
    df: DataFrame,
    idf: DataFrame,
    text_col: str = "sentence",
    words_col: str | None = None,
    id_col: str | list[str] = "doc_id",
) -> DataFrame:
    """Per row, its distinct words in first-occurrence order as ``(name, value)`` with
    ``value = df x idf``: ``df`` counts the input rows containing the word, so a word
    scores the same in every row.  Words missing from ``idf`` are dropped, and so are
    rows left without words and rows without text; zero scores stay."""
    words = _words(text_col, words_col)
    keyed = df.where(_has_text(text_col, words_col)).select(
        F.monotonically_increasing_id().alias("_rk"), *_columns(id_col), F.array_distinct(words).alias("_w")
    )
    toks = explode_words(keyed, "_w", ["_rk", *_columns(id_col)], with_pos=True)
    dfs = toks.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scores = dfs.join(idf.select("word", "idf"), "word").select("word", (F.col("df") * F.col("idf")).alias("score"))
    scored = lookup_join(toks, scores, "word")
    return scored.groupBy("_rk", *_columns(id_col)).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("_pos", "word", "score"))),
            lambda s: F.struct(s["word"].alias("name"), s["score"].alias("value")),
        ).alias("features")
    ).select(*_columns(id_col), "features")


def weighted_terms(
    df: DataFrame,
    idf: DataFrame,
    text_col: str = "sentence",
    words_col: str | None = None,
    id_col: str | list[str] = "doc_id",
    keep_empty: bool = True,
) -> DataFrame:
    """Per row with text, each distinct word in first-occurrence order with
    ``value = (count in the row) x idf``, idf taken from the ``(word, idf)`` table, which has
    each word once.  Words missing from it are dropped; a row left without words keeps an empty
    list when ``keep_empty`` is set and is dropped otherwise.

    Plan: the numbered rows are written once and dealt out by number, so that counting the words
    of a row and gathering them again need no further shuffle.  Common words, told by their idf,
    are no more than ``COMMON`` times the words of an average row, however many rows there are,
    and are looked up in place.  Only the others are shuffled by word and back.  Rows without
    words keep one null token through the outer explode, so they come out with an empty list.
    """
    spark, ids = df.sparkSession, _columns(id_col)
    text = F.col(words_col if words_col is not None else text_col).alias("_text")
    path = run_folder(spark, "rows")
    df.where(_has_text(text_col, words_col)).select(F.monotonically_increasing_id().alias("_rk"), *ids, text).write.parquet(f"{path}/texts")
    idf.select("word", "idf").write.parquet(f"{path}/idf")
    keyed, idf = (spark.read.parquet(f"{path}/{name}") for name in ("texts", "idf"))
    characters = keyed.agg(F.sum(F.length(F.col("_text").cast("string")))).first()[0] or 0
    tasks = max(spark.sparkContext.defaultParallelism, characters // TASK_CHARACTERS)

    words = F.col("_text") if words_col is not None else split_on_space("_text")
    toks = keyed.repartition(tasks, "_rk").select("_rk", *ids, F.posexplode_outer(words).alias("_pos", "word"))
    per_row = toks.groupBy("_rk", *ids, "word").agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("tf"))
    is_common = F.col("idf") <= log(COMMON)
    common = F.broadcast(idf.where(is_common))
    rare = lookup_join(per_row.join(common, "word", "left_anti"), idf.where(~is_common), "word").repartition(tasks, "_rk")
    # The first part keeps every row, and has no idf for rare words.
    scored = per_row.join(common, "word", "left").unionByName(rare).withColumn("value", F.col("tf") * F.col("idf"))
    out = scored.groupBy("_rk", *ids).agg(
        F.transform(
            F.array_sort(F.collect_list(F.when(F.col("idf").isNotNull(), F.struct("_first", "word", "value")))),
            lambda s: F.struct(s["word"].alias("name"), s["value"].alias("value")),
        ).alias("features")
    ).select(*ids, "features")
    return out if keep_empty else out.where(F.size("features") > 0)


def tfidf_document_weights(
    df: DataFrame, text_col: str = "sentence", words_col: str | None = None, id_col: str | list[str] = "doc_id"
) -> DataFrame:
    """Textbook TF-IDF: ``(count in the row) x ln(N / df)`` with exact division, ``N``
    counting all input rows; a row of only separators gives an empty list."""
    words = _words(text_col, words_col)
    idf = idf_from_counts(document_frequencies(df, words), "exact").select("word", "idf")
    return weighted_terms(df, idf, text_col, words_col, id_col, keep_empty=True)


def named_feature_text(features: str = "features") -> F.Column:
    """``word:score word:score ...`` text of named features."""
    pairs = F.transform(features, lambda s: F.concat(s["name"], F.lit(":"), double_text(s["value"])))
    return F.array_join(pairs, " ")


def named_feature_lines(df: DataFrame) -> DataFrame:
    """``word:score word:score ...`` text lines of named features."""
    return df.select(named_feature_text().alias("value"))


def parse_named_features(text: str) -> F.Column:
    """Named features from their text; a pair's value follows its last colon."""
    pairs = F.when(F.col(text) == "", F.array().cast("array<string>")).otherwise(F.split(text, " ", -1))
    value = lambda p: F.substring_index(p, ":", -1).cast("double").alias("value")
    return F.transform(pairs, lambda p: F.struct(_cut_last(p, ":").alias("name"), value(p)))


def vocabulary_index(names: DataFrame, name_col: str = "word") -> DataFrame:
    """Number the distinct names from 1 in code-point order (``'A'`` before ``'a'``).
    Spark compares strings by UTF-8 bytes, which is code-point order."""
    distinct = names.select(F.col(name_col).alias("word")).where(F.col("word").isNotNull()).distinct()
    return global_row_number(distinct, "word", name="index", base=1).select(
        "word", F.col("index").cast("int").alias("index")
    )


def feature_index(named: DataFrame, vocabulary: DataFrame, id_col: str | list[str] = "doc_id") -> DataFrame:
    """Rewrite ``(name, value)`` pairs to ``(index, value)`` by the vocabulary: unknown
    names and zero values are dropped, repeated names are not merged, pairs are sorted
    by index.  Every input row survives, possibly with an empty list."""
    keyed = named.select(F.monotonically_increasing_id().alias("_rk"), *_columns(id_col), "features")
    pairs = keyed.select("_rk", *_columns(id_col), F.posexplode_outer("features").alias("_pos", "_p"))
    vocab = vocabulary.select(F.col("word").alias("_name"), F.col("index").alias("_index"))
    joined = lookup_join(pairs, vocab, F.col("_p.name") == F.col("_name"), "left")
    keep = F.col("_index").isNotNull() & (F.col("_p")["value"] != 0)
    grouped = joined.groupBy("_rk", *_columns(id_col)).agg(
        F.array_sort(
            F.collect_list(F.when(keep, F.struct(F.col("_index").alias("index"), F.col("_pos").alias("pos"), F.col("_p")["value"].alias("value"))))
        ).alias("_s")
    )
    return grouped.select(
        *_columns(id_col),
        F.transform("_s", lambda s: F.struct(s["index"].alias("index"), s["value"].alias("value"))).alias("features"),
    )


def indexed_feature_text(features) -> F.Column:
    """``index:value index:value`` text of indexed features."""
    col = F.col(features) if isinstance(features, str) else features
    return F.array_join(F.transform(col, lambda s: F.concat(s["index"].cast("string"), F.lit(":"), double_text(s["value"]))), " ")


def hashed_tfidf(df: DataFrame, text_col: str = "sentence", id_col: str | list[str] = "doc_id", num_features: int = 20) -> DataFrame:
    """Lower-case whitespace tokens hashed into ``num_features`` buckets of term
    counts, scaled by ``ln((N + 1) / (df + 1))``.  The smoothed IDF vector has one
    entry per bucket, so what reaches the driver is bounded by ``num_features``."""
    toks = df.select(*_columns(id_col), F.coalesce(lower_whitespace_tokens(text_col), F.array().cast("array<string>")).alias("_t"))
    pipeline = Pipeline(stages=[
        HashingTF(inputCol="_t", outputCol="_tf", numFeatures=num_features),
        IDF(inputCol="_tf", outputCol="_tfidf", minDocFreq=0),
    ])
    model = pipeline.fit(toks)
    return model.transform(toks).select(*_columns(id_col), to_array("_tfidf").alias("features")), model
