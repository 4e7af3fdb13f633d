"""Text and table jobs over a folder of input tables.

Each function takes a session and the folder holding the Parquet tables, runs one
job end to end (writing its side outputs below a fresh run folder in the shared
checkpoint location) and returns the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weft.functions.joins import lookup_join
from weft.functions.text import split_on_space
from weft.operators import new_words
from weft.operators import segment as seg
from weft.operators import table as tbl
from weft.operators import text_model as txt
from weft.operators import tokens as tok
from weft.operators import topics, word_vectors
from weft.operators import weights as wts
from weft.session import read_table, run_folder
from weft.sources.lines import lines_to_table as cut_lines
from weft.sources.lines import table_to_lines as join_columns
from weft.sources.lines import read_line_folder, write_line_folder

SEED = 42


def _persisted(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: cuts lineage and avoids recomputing
    an expensive result for each of its outputs."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


# ---------------------------------------------------------------- tables and lines
def select_columns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Project ``lang,doc_id`` from the document table."""
    return tbl.select_columns(read_table(spark, sf_dir, "docs"), "lang,doc_id")


def ensure_row_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number the dense-vector lines 0..n-1 in line order."""
    return tbl.ensure_row_id(read_table(spark, sf_dir, "matrix_lines"), "line_no", "id")


def parquet_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Copy the document table to a new Parquet folder and read the copy."""
    out = f"{run_folder(spark, 'parquet_roundtrip')}/docs"
    read_table(spark, sf_dir, "docs").write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def text_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the dense-vector lines as a text folder and read the lines back."""
    out = f"{run_folder(spark, 'text_roundtrip')}/lines"
    write_line_folder(read_table(spark, sf_dir, "matrix_lines"), out, escaped=False)
    return read_line_folder(spark, out, escaped=False)


def lines_to_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut ``id,name`` vertex lines at the first comma into two string columns."""
    out = f"{run_folder(spark, 'lines_to_table')}/table"
    table = cut_lines(read_table(spark, sf_dir, "vertex_lines"), ["id", "name"], ",")
    return _persisted(spark, table, out)


def table_to_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write ``doc_id``, ``lang``, ``label`` as tab-separated lines."""
    lines = join_columns(read_table(spark, sf_dir, "docs"), ["doc_id", "lang", "label"], "\\t")
    write_line_folder(lines, f"{run_folder(spark, 'table_to_lines')}/lines")
    return lines


def split_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Seeded 50% split of the binary LIBSVM lines into A and B by text."""
    run = run_folder(spark, "split_lines")
    a, b = tbl.split_lines(read_table(spark, sf_dir, "svm_lines"), 0.5, SEED, key_cols=["line_no", "value"])
    write_line_folder(a, f"{run}/A", escaped=False)
    write_line_folder(b, f"{run}/B", escaped=False)
    side_a = a.select(F.lit("A").alias("side"), "value")
    side_b = b.select(F.lit("B").alias("side"), "value")
    return side_a.unionByName(side_b)


def malformed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rating lines that do not have four ``::`` fields."""
    return tbl.malformed_lines(read_table(spark, sf_dir, "rating_lines"), "::", 4)


# ---------------------------------------------------------------- tokens
def tokenize_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "docs")
    out = tok.tokenize(docs, "sentence", "tokens").select("doc_id", "lang", "tokens")
    return _persisted(spark, out, f"{run_folder(spark, 'tokenize_docs')}/tokens")


def remove_stop_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = tok.tokenize(read_table(spark, sf_dir, "docs"), "sentence", "tokens")
    out = tok.remove_stop_words(docs, "tokens", read_table(spark, sf_dir, "stop_words"), "filtered")
    return _persisted(spark, out.select("doc_id", "filtered"), f"{run_folder(spark, 'remove_stop_words')}/filtered")


def word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = run_folder(spark, "word_count")
    counts = _persisted(spark, tok.word_count(read_table(spark, sf_dir, "docs"), "sentence"), f"{run}/counts")
    write_line_folder(tok.word_count_lines(counts), f"{run}/lines")
    return counts


def stopword_word_count(spark: SparkSession, sf_dir: str) -> DataFrame:
    return tok.stopword_word_count(
        read_table(spark, sf_dir, "docs"), "sentence", read_table(spark, sf_dir, "stop_words")
    )


# ---------------------------------------------------------------- weights
def idf_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = run_folder(spark, "idf_table")
    idf = _persisted(spark, wts.idf_table(read_table(spark, sf_dir, "docs"), "sentence"), f"{run}/idf")
    write_line_folder(wts.idf_lines(idf), f"{run}/lines")
    return idf


def word_tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = run_folder(spark, "word_tfidf")
    docs = read_table(spark, sf_dir, "docs")
    idf = _persisted(spark, wts.idf_table(docs, "sentence"), f"{run}/idf")
    scored = _persisted(spark, wts.word_tfidf(docs, idf, "sentence"), f"{run}/features")
    write_line_folder(wts.named_feature_lines(scored), f"{run}/lines")
    return scored


def word_tfidf_document_tf(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, each distinct word scored by its count in the document times the
    stored floored idf: features that do not depend on how many rows share a batch."""
    run = run_folder(spark, "word_tfidf_document_tf")
    docs = read_table(spark, sf_dir, "docs")
    idf = _persisted(spark, wts.idf_table(docs, "sentence"), f"{run}/idf")
    scored = _persisted(spark, wts.weighted_terms(docs, idf, "sentence", keep_empty=False), f"{run}/features")
    write_line_folder(wts.named_feature_lines(scored), f"{run}/lines")
    return scored


def tfidf_document_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    out = wts.tfidf_document_weights(read_table(spark, sf_dir, "docs"), "sentence")
    return _persisted(spark, out, f"{run_folder(spark, 'tfidf_document_weights')}/features")


def vocabulary_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "docs")
    words = wts.explode_words(docs.select(split_on_space("sentence").alias("_w")), "_w", [])
    return _persisted(spark, wts.vocabulary_index(words), f"{run_folder(spark, 'vocabulary_index')}/vocabulary")


def feature_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = run_folder(spark, "feature_index")
    docs = read_table(spark, sf_dir, "docs")
    idf = _persisted(spark, wts.idf_table(docs, "sentence"), f"{run}/idf")
    named = _persisted(spark, wts.word_tfidf(docs, idf, "sentence"), f"{run}/named")
    words = wts.explode_words(docs.select(split_on_space("sentence").alias("_w")), "_w", [])
    vocab = _persisted(spark, wts.vocabulary_index(words), f"{run}/vocabulary")
    indexed = _persisted(spark, wts.feature_index(named, vocab), f"{run}/indexed")
    lines = indexed.select(wts.indexed_feature_text("features").alias("value"))
    write_line_folder(lines, f"{run}/lines")
    return indexed


def hashed_tfidf(spark: SparkSession, sf_dir: str) -> DataFrame:
    out, _ = wts.hashed_tfidf(read_table(spark, sf_dir, "docs"), "sentence", "doc_id", 20)
    return out


# ---------------------------------------------------------------- word vectors
def _fit_word_vectors(spark: SparkSession, sf_dir: str, run: str) -> str:
    docs = read_table(spark, sf_dir, "docs")
    sentences = docs.where(F.col("sentence").isNotNull()).select(split_on_space("sentence").alias("words"))
    return word_vectors.fit_word_vectors(sentences, f"{run}/model", size=200, window=5, iterations=100, min_count=5, sentence_length=20, seed=SEED)


def word2vec_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn 200-dimensional vectors for words seen at least 5 times."""
    return word_vectors.read_word_vectors(spark, _fit_word_vectors(spark, sf_dir, run_folder(spark, "word2vec_train")))


def word_vector_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attach each counted word's learned vector (null when unknown)."""
    run = run_folder(spark, "word_vector_lookup")
    vectors = word_vectors.read_word_vectors(spark, _fit_word_vectors(spark, sf_dir, run))
    counts = tok.word_count(read_table(spark, sf_dir, "docs"), "sentence")
    return _persisted(spark, counts.join(vectors, "word", "left").select("word", "n", "vector"), f"{run}/words")


def word_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every word's ten nearest words by cosine similarity of their learned vectors."""
    run = run_folder(spark, "word_similarity")
    vectors = word_vectors.read_word_vectors(spark, _fit_word_vectors(spark, sf_dir, run))
    return tok.similar_words(vectors.select("word", F.col("vector").cast("array<double>").alias("vector")), 10)


# ---------------------------------------------------------------- segmentation
def segment_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "docs")
    out = seg.segment(docs, read_table(spark, sf_dir, "lexicon"), "sentence", "words").select("doc_id", "words")
    return _persisted(spark, out, f"{run_folder(spark, 'segment_docs')}/words")


def segment_docs_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "docs")
    out = seg.segment(docs, read_table(spark, sf_dir, "lexicon"), "sentence", "words", index_mode=True)
    return _persisted(spark, out.select("doc_id", "words"), f"{run_folder(spark, 'segment_docs_index')}/words")


def find_new_words(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Likely words of the documents' unspaced text, and whether the dictionary, without its
    names of people and places, has them.  The unknown ones are written as new entries."""
    run = run_folder(spark, "find_new_words")
    texts = read_table(spark, sf_dir, "docs").groupBy("doc_id").agg(F.min("sentence").alias("sentence"))
    lexicon = read_table(spark, sf_dir, "lexicon").where("tag is null or tag not in ('nr', 'ns')")
    known = lexicon.select(F.trim("word").alias("word"), F.lit(True).alias("known")).distinct()
    words = new_words.find_words(texts, "sentence").join(known, "word", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    words = _persisted(spark, words, f"{run}/words")
    words.where("not known").select("word", F.col("n").alias("freq"), F.lit(None).cast("string").alias("tag")).write.parquet(f"{run}/lexicon")
    return words


def doc_keywords(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten most telling words of each document: frequent in it and rare elsewhere.

    Rows with one id are one document, so a repeated delivery changes nothing.
    """
    run = run_folder(spark, "doc_keywords")
    docs = read_table(spark, sf_dir, "docs").groupBy("doc_id").agg(F.min("sentence").alias("sentence"))
    words = seg.segment(docs, read_table(spark, sf_dir, "lexicon"), "sentence", "words")
    words = words.select("doc_id", F.transform("words", F.lower).alias("words"))
    words = tok.remove_stop_words(words, "words", read_table(spark, sf_dir, "stop_words"), "words")
    words = wts.explode_words(_persisted(spark, words, f"{run}/words"), "words", ["doc_id"])
    counts = words.where(F.col("word").rlike(r"[\p{L}\p{Nd}]")).groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("n"))
    counts = _persisted(spark, counts, f"{run}/counts")
    n_docs = spark.read.parquet(f"{run}/words").count()
    rarity = counts.groupBy("word").agg(F.log(F.lit(n_docs) / F.count(F.lit(1))).alias("idf"))
    scored = lookup_join(counts, rarity, "word").select("doc_id", "word", F.round(F.col("n") * F.col("idf"), 6).alias("score"))
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.desc("score"), "word"))
    return scored.select("doc_id", rank.alias("rank"), "word", "score").where("rank <= 10")


def _segmented(spark: SparkSession, sf_dir: str, path: str) -> DataFrame:
    """The documents with their words, written to ``path``."""
    words = seg.segment(read_table(spark, sf_dir, "docs"), read_table(spark, sf_dir, "lexicon"), "sentence", "words")
    return _persisted(spark, words.select("doc_id", "label", "words"), path)


def text_to_libsvm(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Segment labelled documents, weight words by ``df x ln(floor(N/df))`` over all
    rows, number the vocabulary in code-point order and emit LIBSVM lines."""
    run = run_folder(spark, "text_to_libsvm")
    segmented = _segmented(spark, sf_dir, f"{run}/segmented")
    fitted = txt.fit_text_features(segmented, f"{run}/model")
    write_line_folder(wts.idf_lines(fitted), f"{run}/idf_lines")
    labelled = segmented.where("label is not null and words is not null")
    rows = _persisted(spark, txt.text_features(labelled, fitted, ["doc_id", "label"]), f"{run}/features")
    write_line_folder(txt.libsvm_lines(rows), f"{run}/libsvm")
    return rows


def text_to_libsvm_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """LIBSVM lines for training and testing, with words and weights learned from the
    training side: four of five documents, drawn by their ids."""
    run = run_folder(spark, "text_to_libsvm_split")
    segmented = _segmented(spark, sf_dir, f"{run}/segmented")
    side = F.when(tbl.seeded_uniform(SEED, "doc_id") < 0.8, "train").otherwise("test")
    sided = segmented.withColumn("side", side)
    fitted = txt.fit_text_features(sided.where("side = 'train'"), f"{run}/model")
    labelled = sided.where("label is not null and words is not null")
    rows = _persisted(spark, txt.text_features(labelled, fitted, ["doc_id", "side", "label"]), f"{run}/features")
    for name in ("train", "test"):
        write_line_folder(txt.libsvm_lines(rows.where(F.col("side") == name)), f"{run}/libsvm/{name}")
    return rows


def label_new_docs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Label the documents that have no label with a model learned from those that have one."""
    run = run_folder(spark, "label_new_docs")
    known = _segmented(spark, sf_dir, f"{run}/segmented").where("label is not null and words is not null")
    txt.fit_word_bayes(known, f"{run}/model")
    other = spark.newSession()  # knows nothing but what was saved
    new = other.read.parquet(f"{run}/segmented").where("label is null and words is not null")
    txt.word_bayes_labels(new, f"{run}/model", ["doc_id"]).write.parquet(f"{run}/labels")
    return spark.read.parquet(f"{run}/labels")


def features_from_stored_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index features from the text files of earlier jobs, keeping the documents' other columns."""
    run, columns = run_folder(spark, "features_from_stored_text"), ["doc_id", "label", "lang", "added_at"]
    docs = read_table(spark, sf_dir, "docs")
    idf = _persisted(spark, wts.idf_table(docs, "sentence"), f"{run}/idf")
    write_line_folder(wts.idf_lines(idf), f"{run}/idf_lines")
    write_line_folder(idf, f"{run}/vocabulary_lines", "word")

    idf = wts.parse_idf_lines(read_line_folder(spark, f"{run}/idf_lines"))
    named = wts.word_tfidf(docs, idf, "sentence", id_col=columns)
    named = _persisted(spark, named.select(*columns, wts.named_feature_text().alias("text")), f"{run}/named")
    vocabulary = wts.vocabulary_index(read_line_folder(spark, f"{run}/vocabulary_lines"), "value")
    named = named.select(*columns, wts.parse_named_features("text").alias("features"))
    rows = _persisted(spark, wts.feature_index(named, vocabulary, columns), f"{run}/features")
    write_line_folder(txt.libsvm_lines(rows.where("label is not null")), f"{run}/libsvm")
    return rows


# ---------------------------------------------------------------- topics
def lda_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Three topics over segmented documents' word counts; each document's mixture is written beside them."""
    run = run_folder(spark, "lda_topics")
    segmented = seg.segment(read_table(spark, sf_dir, "docs"), read_table(spark, sf_dir, "lexicon"), "sentence", "words")
    segmented = _persisted(
        spark, segmented.where(F.size("words") > 0).select(F.monotonically_increasing_id().alias("row"), "doc_id", "words"), f"{run}/segmented"
    )
    vectors, vocabulary = topics.count_vectors(segmented, run)
    model = topics.fit_topics(vectors, f"{run}/model", 3, 20, SEED)
    mixtures = topics.topic_mixtures(model, vectors).join(segmented.select("row", "doc_id"), "row")
    mixtures.select("doc_id", "mixture").write.parquet(f"{run}/mixtures")
    return _persisted(spark, topics.topic_words(spark, model, vocabulary), f"{run}/topics")
