"""Topics by latent Dirichlet allocation, with words that never reach Spark's driver.

Words are numbered in a Parquet table and documents become sparse count vectors by a join
with it.  A model fitted by expectation maximization is a graph of words and documents,
each with its number of tokens per topic.  Topics and mixtures are read from the tables that
the saved model keeps of that graph, instead of asking the model for one matrix of all words.
"""

from __future__ import annotations

from pyspark.ml.clustering import LDA
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.joins import lookup_join
from weft.functions.vectors import dense_vector, sparse_vector, to_array
from weft.operators.topic_fitting import topic_counts
from weft.operators.weights import vocabulary_index

SEED = 42


def count_vectors(rows: DataFrame, path: str, key: str = "row", words_col: str = "words") -> tuple[DataFrame, DataFrame]:
    """Write below ``path``, and return, ``(key, features)`` with each row's word counts and the
    vocabulary ``(word, index)`` of all different words, numbered from 0 in code-point order.

    ``key`` tells rows apart.  Rows without words are left out.
    """
    spark = rows.sparkSession
    words = rows.select(key, F.explode(words_col).alias("word")).where("word is not null")
    numbers = vocabulary_index(words).select("word", (F.col("index") - 1).alias("index"))
    numbers.write.parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    size = vocabulary.count()
    counts = words.groupBy(key, "word").agg(F.count(F.lit(1)).cast("double").alias("n"))
    indexed = lookup_join(counts, vocabulary, "word").groupBy(key).agg(F.sort_array(F.collect_list(F.struct("index", "n"))).alias("c"))
    indexed.select(key, sparse_vector(size, F.col("c.index"), F.col("c.n")).alias("features")).write.parquet(f"{path}/vectors")
    return spark.read.parquet(f"{path}/vectors"), vocabulary


def fit_topics(vectors: DataFrame, path: str, k: int = 3, max_iter: int = 20, seed: int = SEED) -> str:
    """Fit ``k`` topics with default priors on ``features`` and save the model to ``path``.

    ``vectors`` must be a Parquet table as read, because the model knows documents only by
    their place in it; :func:`topic_mixtures` takes the same table.  The model is one that Spark
    can load: its settings are those that Spark saves, beside it, for a first document alone.
    """
    spark, settings = vectors.sparkSession, f"{path}-settings"
    first = LDA(k=k, maxIter=1, optimizer="em", seed=seed).fit(vectors.limit(1))
    first.set(first.maxIter, max_iter)
    first.write().save(settings)
    for part in ("metadata", "oldModel/metadata"):
        spark.read.text(f"{settings}/{part}").coalesce(1).write.text(f"{path}/{part}")

    vector = F.unwrap_udt("features")
    indices = F.coalesce(vector["indices"], F.transform(vector["values"], lambda _, i: i))
    documents = vectors.select(F.monotonically_increasing_id().alias("id"), indices.alias("indices"), vector["values"].alias("values"))
    data, n_words = f"{path}/oldModel/data", vectors.first()["features"].size
    counts = topic_counts(documents, k, max_iter, seed, n_words)
    counts = counts.select("id", dense_vector("counts").alias("topicWeights"))
    MLUtils.convertVectorColumnsFromML(counts, "topicWeights").write.parquet(f"{data}/topicCounts")
    totals = _vertices(spark, path).where("id < 0").agg(F.array(*[F.sum(F.col("n")[t]) for t in range(k)]).alias("n"))
    totals = totals.select(dense_vector("n").alias("globalTopicTotals"))
    MLUtils.convertVectorColumnsFromML(totals, "globalTopicTotals").write.parquet(f"{data}/globalTopicTotals")
    tokens = documents.select("id", F.inline(F.arrays_zip("indices", "values"))).where("values != 0")
    tokens = tokens.select(F.col("id").alias("srcId"), (-1 - F.col("indices").cast("long")).alias("dstId"), F.col("values").alias("tokenCounts"))
    tokens.write.parquet(f"{data}/tokenCounts")
    return path


def _vertices(spark: SparkSession, path: str) -> DataFrame:
    """Words (ids -1, -2...) and documents (ids from 0) with their tokens per topic."""
    return spark.read.parquet(f"{path}/oldModel/data/topicCounts").select("id", to_array("topicWeights").alias("n"))


def _each_topic(weights: Column) -> Column:
    return F.posexplode(weights).alias("topic", "weight")


def topic_words(spark: SparkSession, path: str, vocabulary: DataFrame) -> DataFrame:
    """``(topic, word, weight)``: every topic's probability of every word, from a saved model."""
    words = _vertices(spark, path).where("id < 0").select((-F.col("id") - 1).cast("int").alias("index"), _each_topic(F.col("n")))
    totals = words.groupBy("topic").agg(F.sum("weight").alias("total"))
    named = words.join(vocabulary, "index").join(F.broadcast(totals), "topic")  # one row per topic
    return named.select("topic", "word", (F.col("weight") / F.col("total")).alias("weight"))


def topic_mixtures(path: str, vectors: DataFrame, key: str = "row") -> DataFrame:
    """``(key, mixture)``: the share of each topic in every row of the table that the saved
    model was fitted on."""
    places = vectors.select(F.monotonically_increasing_id().alias("id"), key)
    total = F.aggregate("n", F.lit(0.0), lambda s, x: s + x)
    documents = _vertices(vectors.sparkSession, path).where("id >= 0").select("id", F.transform("n", lambda x: x / total).alias("mixture"))
    return places.join(documents, "id").select(key, "mixture")
