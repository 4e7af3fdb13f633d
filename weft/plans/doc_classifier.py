"""Held-out evaluation of a naive Bayes document classifier, fully distributed.

Multinomial naive Bayes with smoothing 1 on lower-cased whitespace tokens needs only
counts: rows per class, and token counts per (class, word) over the training
vocabulary.  For two classes the posterior of class 1 is the logistic function of

    ln((n1+1)/(n+2)) - ln((n0+1)/(n+2)) + sum over known tokens of
    [ln((s1w+1)/(s1+d)) - ln((s0w+1)/(s0+d))]

so scoring is one join of test tokens to a per-word log-ratio table and a sum per
row.  Nothing proportional to the vocabulary reaches the driver, unlike a count
vectorizer, whose vocabulary is collected and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.joins import lookup_join
from weft.functions.text import lower_whitespace_tokens
from weft.operators.evaluation import roc_area_of
from weft.operators.table import seeded_uniform


def holdout_auc(docs: DataFrame, run: str, train_share: float = 0.8, seed: int = 42,
                text_col: str = "sentence", label_col: str = "label", id_col: str = "doc_id") -> DataFrame:
    """``(n_train, n_test, area)``: rows are assigned to train or test by a seeded
    hash of the document id (so repeated rows stay together); vocabulary and model
    are fitted on the train side only; area is the exact ROC area of test scores."""
    spark = docs.sparkSession
    used = docs.where(F.col(label_col).isNotNull() & F.col(text_col).isNotNull())
    bad = used.where(~F.col(label_col).isin(0.0, 1.0)).limit(1).count()
    if bad:
        raise ValueError("labels must be 0 or 1")
    keyed = used.select(
        F.monotonically_increasing_id().alias("_rk"),
        F.col(label_col).cast("double").alias("label"),
        (seeded_uniform(seed, id_col) < train_share).alias("_train"),
        lower_whitespace_tokens(text_col).alias("_tokens"),
    )
    keyed.write.parquet(f"{run}/rows")
    keyed = spark.read.parquet(f"{run}/rows")
    train = keyed.where("_train")
    test = keyed.where("NOT _train")

    priors = train.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("label") == 1.0).alias("n1"),
        F.count_if(F.col("label") == 0.0).alias("n0"),
    )
    per_word = train.select("label", F.explode("_tokens").alias("word")).groupBy("word").agg(
        F.count_if(F.col("label") == 1.0).alias("s1w"), F.count_if(F.col("label") == 0.0).alias("s0w")
    )
    totals = per_word.agg(
        F.sum("s1w").alias("s1"), F.sum("s0w").alias("s0"), F.count(F.lit(1)).alias("d")
    ).crossJoin(priors)
    totals = totals.select(
        (F.log((F.col("n1") + 1) / (F.col("n") + 2)) - F.log((F.col("n0") + 1) / (F.col("n") + 2))).alias("_prior"),
        (F.log(F.col("s0") + F.col("d")) - F.log(F.col("s1") + F.col("d"))).alias("_norm"),
    )
    ratio = per_word.crossJoin(F.broadcast(totals)).select(
        "word", (F.log(F.col("s1w") + 1) - F.log(F.col("s0w") + 1) + F.col("_norm")).alias("_lr")
    )
    test_tokens = test.select("_rk", F.explode("_tokens").alias("word"))
    evidence = lookup_join(test_tokens, ratio, "word").groupBy("_rk").agg(F.sum("_lr").alias("_ev"))
    scored = (
        test.select("_rk", "label")
        .join(evidence, "_rk", "left")
        .crossJoin(F.broadcast(totals.select("_prior")))
        .select("label", (1 / (1 + F.exp(-(F.col("_prior") + F.coalesce(F.col("_ev"), F.lit(0.0)))))).alias("score"))
    )
    scored.write.parquet(f"{run}/scored")
    scored = spark.read.parquet(f"{run}/scored")
    n_train = train.count()
    n_test = scored.count()
    return roc_area_of(scored).select(
        F.lit(n_train).cast("bigint").alias("n_train"), F.lit(n_test).cast("bigint").alias("n_test"), "area"
    )
