"""Dictionary word segmentation for text mixing CJK ideographs and other scripts.

Text is cut into maximal runs of CJK ideographs (U+4E00..U+9FFF) and other text.  Each
ideograph run is cut by the most probable path through a word-frequency dictionary:
pieces are dictionary words or single ideographs, maximizing the sum of
``ln(freq / F)`` (unknown single ideographs count ``freq = 1``; equal sums prefer the
longer first piece).  Other text is split on whitespace, and each character that is
neither a letter nor a digit becomes its own token.  Index mode also emits, before a
piece longer than two characters, its 2- then 3-character sub-words found in the
dictionary, for search indexing.

The best path is a right-to-left recurrence over each run, which SQL expressions can
only express with quadratic array copying, so it runs as an Arrow-batched pandas UDF.
The dictionary is cleaned with Spark (trimmed words, largest frequency per word, null
frequencies dropped) and shipped to executors as a broadcast variable after a size
check.
"""

from __future__ import annotations

import math
import re
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Largest dictionary shipped to executors; segmentation dictionaries are reference
# data that does not grow with the corpus.
MAX_DICTIONARY_WORDS = 5_000_000

# The UDF below calls this module's helpers; shipping them by value means executors
# need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RUNS = re.compile("([\u4e00-\u9fff]+)")
_OTHER_TOKENS = re.compile(r"[^\W_]+|[\W_]")


def clean_dictionary(lexicon: DataFrame, word_col: str = "word", freq_col: str = "freq") -> DataFrame:
    """``(word, freq)``: trimmed words, null frequencies dropped, largest per word."""
    return (
        lexicon.where(F.col(freq_col).isNotNull())
        .select(F.trim(F.col(word_col)).alias("word"), F.col(freq_col).cast("double").alias("freq"))
        .where(F.col("word") != "")
        .groupBy("word")
        .agg(F.max("freq").alias("freq"))
    )


def dictionary_stats(cleaned: DataFrame) -> tuple[int, float, int]:
    """``(words, total frequency, longest word)`` of a cleaned dictionary."""
    row = cleaned.agg(F.count(F.lit(1)), F.sum("freq"), F.max(F.length("word"))).first()
    return int(row[0]), float(row[1] or 0.0), int(row[2] or 1)


def load_dictionary(lexicon: DataFrame) -> dict[str, float]:
    """The cleaned dictionary as a Python dict, refusing one above the size bound."""
    cleaned = clean_dictionary(lexicon)
    rows = cleaned.limit(MAX_DICTIONARY_WORDS + 1).collect()
    if len(rows) > MAX_DICTIONARY_WORDS:
        raise ValueError(f"dictionary has more than {MAX_DICTIONARY_WORDS} words")
    return {r["word"]: float(r["freq"]) for r in rows}


def best_path(run: str, log_freq: dict[str, float], unknown: float, max_len: int) -> list[str]:
    """Most probable cut of one ideograph run (right-to-left recurrence)."""
    n = len(run)
    score = [0.0] * (n + 1)
    end = [n] * (n + 1)
    for i in range(n - 1, -1, -1):
        best_s, best_e = None, None
        for j in range(i + 1, min(n, i + max_len) + 1):
            lp = log_freq.get(run[i:j])
            if lp is None:
                if j != i + 1:
                    continue
                lp = unknown
            s = lp + score[j]
            if best_s is None or s > best_s or (s == best_s and j > best_e):
                best_s, best_e = s, j
        score[i], end[i] = best_s, best_e
    pieces, i = [], 0
    while i < n:
        pieces.append(run[i:end[i]])
        i = end[i]
    return pieces


def segment_text(text: str, log_freq: dict[str, float], unknown: float, max_len: int, index_mode: bool) -> list[str]:
    out: list[str] = []
    for k, part in enumerate(_RUNS.split(text)):
        if not part:
            continue
        if k % 2 == 1:
            for piece in best_path(part, log_freq, unknown, max_len):
                if index_mode and len(piece) > 2:
                    for size in (2, 3):
                        if len(piece) > size:
                            out.extend(
                                piece[s:s + size] for s in range(len(piece) - size + 1)
                                if piece[s:s + size] in log_freq
                            )
                out.append(piece)
        else:
            for chunk in part.split():
                out.extend(_OTHER_TOKENS.findall(chunk))
    return out


def segment(df: DataFrame, lexicon: DataFrame, input_col: str = "sentence", output_col: str = "words",
            index_mode: bool = False, max_broadcast_words: int = MAX_DICTIONARY_WORDS) -> DataFrame:
    """Add ``output_col``: the words of ``input_col`` (null stays null).

    A dictionary of at most ``max_broadcast_words`` words is shipped to executors once.
    A larger one stays distributed: each row's candidate substrings are joined to it
    and the row receives only the dictionary words it contains.
    """
    cleaned = clean_dictionary(lexicon)
    head = cleaned.limit(max_broadcast_words + 1).collect()
    if len(head) <= max_broadcast_words:
        freqs = {r["word"]: float(r["freq"]) for r in head}
        return _segment_broadcast(df, freqs, input_col, output_col, index_mode)
    _, total, longest = dictionary_stats(cleaned)
    return _segment_joined(df, cleaned, input_col, output_col, index_mode, -math.log(total or 1.0), longest)


def _segment_broadcast(df, freqs, input_col, output_col, index_mode):
    spark = df.sparkSession
    log_total = math.log(sum(freqs.values()) or 1.0)
    log_freq = {w: math.log(f) - log_total for w, f in freqs.items() if f > 0}
    longest = max((len(w) for w in log_freq), default=1)
    shipped = spark.sparkContext.broadcast((log_freq, -log_total, max(longest, 1)))

    @F.pandas_udf(ArrayType(StringType()))
    def _segment(texts: pd.Series) -> pd.Series:
        lf, unknown, ml = shipped.value
        return texts.map(lambda t: None if t is None else segment_text(t, lf, unknown, ml, index_mode))

    return df.withColumn(output_col, _segment(F.col(input_col)))


def _segment_joined(df, cleaned, input_col, output_col, index_mode, unknown, longest):
    log_total = -unknown
    keyed = df.withColumn("_rk", F.monotonically_increasing_id())
    runs = F.regexp_extract_all(F.col(input_col), F.lit("([\\u4e00-\\u9fff]+)"), F.lit(1))
    pieces = keyed.select("_rk", F.explode_outer(runs).alias("_run")).where(F.col("_run").isNotNull()).select(
        "_rk",
        F.explode(F.expr(
            f"flatten(transform(sequence(1, length(_run)), i -> "
            f"transform(sequence(1, least({int(longest)}, length(_run) - i + 1)), n -> substring(_run, i, n))))"
        )).alias("_piece"),
    ).distinct()
    words = cleaned.where(F.col("freq") > 0).select(
        F.col("word").alias("_piece"), (F.log("freq") - F.lit(log_total)).alias("_lp")
    )
    found = pieces.join(words, "_piece").groupBy("_rk").agg(
        F.collect_list("_piece").alias("_words"), F.collect_list("_lp").alias("_lps")
    )
    joined = keyed.join(found, "_rk", "left")

    @F.pandas_udf(ArrayType(StringType()))
    def _segment(texts: pd.Series, found_words: pd.Series, found_lps: pd.Series) -> pd.Series:
        out = []
        for t, ws, lps in zip(texts, found_words, found_lps):
            if t is None:
                out.append(None)
                continue
            lex = {} if ws is None else dict(zip(ws, lps))
            out.append(segment_text(t, lex, unknown, max(longest, 1), index_mode))
        return pd.Series(out)

    return joined.withColumn(output_col, _segment(F.col(input_col), F.col("_words"), F.col("_lps"))).drop(
        "_rk", "_words", "_lps"
    )
