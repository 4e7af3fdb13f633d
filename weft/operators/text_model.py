"""Models of text that are fitted once, saved, and applied to other documents.

Both keep their words in Parquet tables, so a vocabulary of any size stays distributed.
Rows come with a word array, as segmentation or tokenizing gives them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.joins import lookup_join
from weft.operators.weights import document_frequencies, idf_from_counts, indexed_feature_text, vocabulary_index


# ---------------------------------------------------------------- vocabulary and weights
def fit_text_features(rows: DataFrame, path: str, words_col: str = "words") -> DataFrame:
    """Learn each word's index and score from ``rows``, save both below ``path`` and load them.

    ``idf`` is ``ln(floor(N / df))`` over all rows, those without words included, ``score`` is
    ``df x idf``, and words are numbered from 1 in code-point order.
    """
    spark = rows.sparkSession
    counts = idf_from_counts(document_frequencies(rows, F.col(words_col)), "floor")
    counts.select("word", "idf", (F.col("df") * F.col("idf")).alias("score")).write.parquet(f"{path}/idf")
    vocabulary_index(spark.read.parquet(f"{path}/idf").select("word")).write.parquet(f"{path}/vocabulary")
    return load_text_features(spark, path)


def load_text_features(spark: SparkSession, path: str) -> DataFrame:
    """``(word, idf, score, index)`` as saved by :func:`fit_text_features`."""
    return spark.read.parquet(f"{path}/idf").join(spark.read.parquet(f"{path}/vocabulary"), "word")


def text_features(rows: DataFrame, fitted: DataFrame, keep: list[str], words_col: str = "words") -> DataFrame:
    """The columns ``keep`` of each row, and its ``features``: ``(index, value)`` of its
    different words, ascending by index, without unknown words and scores of 0.

    A row's features depend on that row and the fitted table only.  Rows without words keep
    an empty list.
    """
    keyed = rows.select(F.monotonically_increasing_id().alias("_rk"), *keep, F.array_distinct(words_col).alias("_w"))
    pairs = keyed.select("_rk", *keep, F.explode_outer("_w").alias("_word"))
    feature = F.struct(F.col("index").cast("int").alias("index"), F.col("score").alias("value"))
    weights = fitted.where("score != 0").select(F.col("word").alias("_word"), feature.alias("_f"))
    joined = lookup_join(pairs, weights, "_word", "left")
    return joined.groupBy("_rk", *keep).agg(F.sort_array(F.collect_list("_f")).alias("features")).drop("_rk")


def libsvm_lines(rows: DataFrame) -> DataFrame:
    """``label index:value ...`` lines of rows with ``label`` and ``features``."""
    return rows.select(F.rtrim(F.concat_ws(" ", F.col("label").cast("string"), indexed_feature_text("features"))).alias("value"))


# ---------------------------------------------------------------- naive Bayes on words
def fit_word_bayes(rows: DataFrame, path: str, words_col: str = "words", label_col: str = "label") -> str:
    """Fit multinomial naive Bayes with smoothing 1 and save it below ``path``.

    A word's weight under a label is ``ln(s + 1) - ln(total + d)``: its occurrences there,
    all occurrences there, and the number of different words.  The second part is the same
    for all words, so the word table only holds labels under which a word occurs.
    """
    spark = rows.sparkSession
    words = rows.select(F.col(label_col).alias("label"), F.explode(words_col).alias("word"))
    counts = words.groupBy("word", "label").agg(F.count(F.lit(1)).alias("n"))
    counts.write.parquet(f"{path}/counts")
    counts = spark.read.parquet(f"{path}/counts")
    gains = F.collect_list(F.struct("label", F.log(F.col("n") + 1).alias("gain")))
    counts.groupBy("word").agg(gains.alias("gains")).write.parquet(f"{path}/words")
    n_words = spark.read.parquet(f"{path}/words").count()
    labels = rows.groupBy(F.col(label_col).alias("label")).agg(F.count(F.lit(1)).alias("n_rows"))
    labels = labels.join(counts.groupBy("label").agg(F.sum("n").alias("total")), "label", "left")
    totals = labels.agg(F.sum("n_rows").alias("n"), F.count(F.lit(1)).alias("k"))
    labels.crossJoin(F.broadcast(totals)).select(
        "label",
        F.log((F.col("n_rows") + 1) / (F.col("n") + F.col("k"))).alias("prior"),
        (-F.log(F.greatest(F.coalesce("total", F.lit(0)) + F.lit(n_words), F.lit(1)))).alias("base"),
    ).write.parquet(f"{path}/labels")
    return path


def word_bayes_labels(rows: DataFrame, path: str, keep: list[str], words_col: str = "words") -> DataFrame:
    """The columns ``keep`` of each row, its most likely label (``prediction``) and that one's
    ``probability``, by a model of :func:`fit_word_bayes`.

    Words that the model does not know are ignored, and equally likely labels go to the
    smaller one.  A row's result depends on that row and the model only.
    """
    spark = rows.sparkSession
    keyed = rows.select(F.monotonically_increasing_id().alias("_rk"), *keep, F.col(words_col).alias("_w"))
    counts = keyed.select("_rk", *keep, F.explode_outer("_w").alias("word")).groupBy("_rk", *keep, "word").agg(F.count(F.lit(1)).alias("n"))
    joined = lookup_join(counts, spark.read.parquet(f"{path}/words"), "word", "left")
    known = joined.groupBy("_rk", *keep).agg(
        F.sum(F.when(F.col("gains").isNotNull(), F.col("n")).otherwise(0)).alias("known"),
        F.flatten(F.collect_list(F.transform("gains", lambda g: F.struct(g["label"].alias("label"), (F.col("n") * g["gain"]).alias("gain"))))).alias("gains"),
    )
    # One row with all labels, whose number is that of the classes.
    labels = spark.read.parquet(f"{path}/labels").agg(F.sort_array(F.collect_list(F.struct("label", "prior", "base"))).alias("labels"))
    gain = lambda label: F.aggregate("gains", F.lit(0.0), lambda s, g: s + F.when(g["label"] == label, g["gain"]).otherwise(0.0))
    sums = F.transform("labels", lambda c: F.struct(c["label"].alias("label"), (c["prior"] + F.col("known") * c["base"] + gain(c["label"])).alias("sum")))
    scored = known.crossJoin(F.broadcast(labels)).select(*keep, sums.alias("sums"))
    scored = scored.select(*keep, "sums", F.array_max("sums.sum").alias("most"))
    best = F.filter("sums", lambda s: s["sum"] == F.col("most"))[0]["label"]
    total = F.aggregate("sums", F.lit(0.0), lambda t, s: t + F.exp(s["sum"] - F.col("most")))
    return scored.select(*keep, best.alias("prediction"), (1 / total).alias("probability"))
