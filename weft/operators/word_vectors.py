"""Word vectors by the skip-gram model with negative samples, learned from counted word pairs.

The model's loss depends on a text only through how often two words stand near each other.
So Spark counts the pairs of neighbouring words once, and every iteration passes over all
different pairs instead of over the text again: a pair costs the same however often it occurs.

A word has a vector as a centre and one as a neighbour.  Each task works out the gradients
of its pairs; Spark's driver holds the two vectors of every word, as ``pyspark.ml`` does.
Words are numbered by falling frequency and taken in groups: words of like frequency share
many neighbours, so one matrix product for a group is faster than a product for each pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.joins import lookup_join
from weft.functions.ranking import global_row_number
from weft.operators.tokens import count_words

NEGATIVES = 5  # weight of the random neighbours that a word is told from, for one real neighbour
DRAWN = 1000  # words drawn as random neighbours in each iteration
GROUP = 32  # words, by their numbers, whose pairs are worked out together
PAIRS = 1 << 16  # of a group that are worked out together
STEP = 0.02  # size of the first step; later ones shrink evenly


def _numbered_sentences(rows: DataFrame, vocabulary: DataFrame, words_col: str, length: int) -> DataFrame:
    """``ids``: the numbers of each row's known words in order, cut into sentences of at most ``length``."""
    words = rows.select(F.monotonically_increasing_id().alias("row"), words_col).select("row", F.posexplode(words_col).alias("pos", "word"))
    known = lookup_join(words, vocabulary, "word").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("pos", "id"))).alias("w"))
    starts = F.sequence(F.lit(0), F.size("w") - 1, F.lit(length))
    return known.select(F.explode(F.transform(starts, lambda i: F.slice("w.id", i + 1, length))).alias("ids"))


def neighbour_shares(sentences: DataFrame, window: int) -> DataFrame:
    """``(id, other, n, share)``: how often ``other`` stands near ``id`` in ``ids``, and its share of all that do.

    A neighbour at distance d counts ``(window + 1 - d) / window``, as the window's size is
    drawn evenly from 1 to ``window`` for every word in the usual training.
    """
    def at_distance(d: int):
        firsts = F.slice("ids", 1, F.greatest(F.size("ids") - d, F.lit(0)))
        return F.zip_with(firsts, F.slice("ids", d + 1, F.size("ids")), lambda a, b: F.struct(a.alias("a"), b.alias("b"), F.lit(window + 1 - d).alias("n")))

    pairs = [at_distance(d) for d in range(1, window + 1)]
    pairs = sentences.select(F.explode(F.flatten(F.array(*pairs))).alias("p")).groupBy(F.least("p.a", "p.b").alias("a"), F.greatest("p.a", "p.b").alias("b"))
    pairs = pairs.agg((F.sum("p.n") / window).alias("n"))
    both = F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("other")), F.struct(F.col("b").alias("id"), F.col("a").alias("other")))
    pairs = pairs.select(F.explode(both).alias("p"), "n").select("p.id", "p.other", "n")
    return pairs.withColumn("share", (F.col("n") / F.sum("n").over(Window.partitionBy("id"))).cast("float"))


def packed_pairs(shares: DataFrame, most: int = PAIRS) -> DataFrame:
    """One row for up to ``most`` pairs of a group, as bytes, so that no iteration handles pairs one by one.

    ``near`` are their different neighbours; a pair has a place for its word in the group and one for its neighbour in ``near``.
    """

    def pack(pairs: pa.Table) -> pa.Table:
        ids, others, share = (pairs.column(c).to_numpy() for c in ("id", "other", "share"))
        near, column = np.unique(others, return_inverse=True)
        first = ids[0] // GROUP * GROUP
        arrays = {"near": near, "word": ids - first, "neighbour": column.astype("int32"), "share": share}
        return pa.table({"first": pa.array([first], "int32"), **{k: [v.tobytes()] for k, v in arrays.items()}})

    group = F.expr(f"id div {GROUP}").alias("group")
    place = F.row_number().over(Window.partitionBy("group").orderBy("other", "id"))
    parts = shares.select(group, "id", "other", "share").withColumn("part", F.floor((place - 1) / most))
    return parts.groupBy("group", "part").applyInArrow(pack, "first int, near binary, word binary, neighbour binary, share binary")


def _gradients(state: Broadcast) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function from packed pairs to the gradients of both vectors of their group's words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        centres, neighbours, drawn = state.value
        sides = [(centres, neighbours, neighbours[drawn]), (neighbours, centres, centres[drawn])]
        for batch in batches:
            for i, first in enumerate(batch.column(0).to_pylist()):
                near, word, neighbour = (np.frombuffer(batch.column(c)[i].as_buffer(), "int32") for c in (1, 2, 3))
                share = np.frombuffer(batch.column(4)[i].as_buffer(), "float32")
                out = []
                for own, other, random in sides:
                    own, other = own[first : first + GROUP], other[near]
                    products = own @ other.T
                    pulls = np.zeros_like(products)
                    pulls[word, neighbour] = share * _sigmoid(-products[word, neighbour])
                    weight = NEGATIVES / len(drawn) * np.bincount(word, share, len(own)).astype("float32")[:, None]
                    out.append(pulls @ other - weight * (_sigmoid(own @ random.T) @ random))
                yield pa.RecordBatch.from_pydict({"first": pa.array([first], "int32"), "gradients": [np.stack(out).tobytes()]})

    return run


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def fit_word_vectors(
    rows: DataFrame, path: str, words_col: str = "words", size: int = 200, window: int = 5, iterations: int = 100,
    min_count: int = 5, sentence_length: int = 20, seed: int = 42,
) -> str:
    """Learn a vector for every word that occurs at least ``min_count`` times, and save
    ``(word, vector)`` below ``path``, which is returned."""
    spark = rows.sparkSession
    frequent = count_words(rows, words_col).where(F.col("n") >= min_count)
    frequent = frequent.select("word", F.struct(-F.col("n"), "word").alias("place"))
    numbered = global_row_number(global_row_number(frequent, "place"), "word", "index")
    numbered.select("word", F.col("id").cast("int").alias("id"), "index").write.parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    n_words = vocabulary.count()
    if not n_words:
        raise ValueError(f"no word occurs {min_count} times")
    neighbour_shares(_numbered_sentences(rows, vocabulary, words_col, sentence_length), window).write.parquet(f"{path}/pairs")
    pairs = spark.read.parquet(f"{path}/pairs")
    # Rows are dealt out so that all tasks have rare and frequent words.  Parquet is read many
    # rows at a time, so a file gets only a few of these large ones.
    dealt = packed_pairs(pairs).repartition(4 * spark.sparkContext.defaultParallelism)
    dealt.write.option("maxRecordsPerFile", 32).parquet(f"{path}/packed")
    packed = spark.read.parquet(f"{path}/packed")

    near = np.zeros(n_words)
    for row in pairs.groupBy("id").agg(F.sum("n").alias("n")).toLocalIterator():
        near[row["id"]] = row["n"]
    # Random numbers go to the words in code-point order, so they do not depend on frequencies.
    numbers = vocabulary.select("id", "index").toArrow()
    place = np.empty(n_words, int)
    place[numbers["index"].to_numpy()] = numbers["id"].to_numpy()
    random = np.random.default_rng(seed)
    vectors = np.empty((2, n_words, size), "float32")
    vectors[:, place] = (random.random(vectors.shape, "float32") - 0.5) / size
    mean, square = np.zeros_like(vectors), np.zeros_like(vectors)
    for i in range(iterations if near.any() else 0):
        drawn = place[random.choice(n_words, DRAWN, p=near[place] / near.sum())]
        state = spark.sparkContext.broadcast((vectors[0], vectors[1], drawn))
        gradient = np.zeros_like(vectors)
        for row in packed.mapInArrow(_gradients(state), "first int, gradients binary").toArrow().to_pylist():
            gradient[:, row["first"] : row["first"] + GROUP] += np.frombuffer(row["gradients"], "float32").reshape(2, -1, size)
        state.destroy()
        # Adam: steps of like size for frequent and rare words
        mean += 0.1 * (gradient - mean)
        square += 0.01 * (gradient**2 - square)
        step = STEP * (1 - i / iterations)
        vectors += step * (mean / (1 - 0.9 ** (i + 1))) / (np.sqrt(square / (1 - 0.99 ** (i + 1))) + 1e-8)
    lists = pa.FixedSizeListArray.from_arrays(pa.array(vectors[0].ravel()), size).cast(pa.list_(pa.float32()))
    learned = spark.createDataFrame(pa.table({"id": pa.array(np.arange(n_words, dtype="int32")), "vector": lists}))
    vocabulary.join(learned, "id").select("word", "vector").write.parquet(f"{path}/vectors")
    return path


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """``(word, vector)`` of a saved model."""
    return spark.read.parquet(f"{path}/vectors")
