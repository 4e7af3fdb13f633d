"""Column functions: Java-style splitting, text rendering, vectors, global ranks."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from weft.functions.ranking import global_row_number, running_totals
from weft.functions.text import double_text, escape_breaks, lower_whitespace_tokens, split_on_literal, split_on_space, unescape_breaks
from weft.functions.vectors import sparse_vector


def java_split_space(s):
    """Reference: Java's String.split(" ") -- trailing empty pieces removed."""
    if s is None:
        return None
    if s == "":
        return [""]
    parts = s.split(" ")
    while parts and parts[-1] == "":
        parts.pop()
    return parts


TEXTS = ["a b", "", "   ", "a  b ", " a", "a \n", "\ta b\t", "x", "  lead and  inner  ", None]


def test_split_on_space_matches_java(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "s string")
    got = [r[0] for r in df.select(split_on_space("s")).collect()]
    assert got == [java_split_space(t) for t in TEXTS]


def test_whitespace_tokens_hand_cases(spark):
    cases = [(" A,  b\tC.  ", ["", "a,", "", "b", "c."]), ("", [""]), ("  ", []), (None, None),
             ("x y", ["x y"]), ("a\x0bb\x0c", ["a", "b"])]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(lower_whitespace_tokens("s")).collect()]
    assert got == [want for _, want in cases]


def test_split_on_literal_drops_trailing_delimiters(spark):
    cases = [("a::b::", ["a", "b"]), ("::a", ["", "a"]), ("a::::b", ["a", "", "b"]), ("::::", []), ("", [""]), ("a:::", ["a:"])]
    df = spark.createDataFrame([(c,) for c, _ in cases], "s string")
    got = [r[0] for r in df.select(split_on_literal("s", "::")).collect()]
    assert got == [want for _, want in cases]


def test_splitting_long_runs_of_delimiters_is_linear(spark):
    n = 1_000_000
    df = spark.range(1).select(*[F.concat(F.lit("a"), F.repeat(F.lit(d), n), F.lit("b")).alias(name) for name, d in [("s", " "), ("c", "::")]])
    start = time.monotonic()
    row = df.select(F.size(split_on_space("s")), F.size(lower_whitespace_tokens("s")), F.size(split_on_literal("c", "::"))).first()
    assert tuple(row) == (n + 1, n + 1, n + 1)
    assert time.monotonic() - start < 30


def test_escaped_breaks_come_back(spark):
    texts = ["", "a\nb", "\\n", "\\\n", "\r\\", "\\\\n\n\\", "c:\\new\\\r\n", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string").select("s", escape_breaks("s").alias("e"))
    rows = df.select("s", "e", unescape_breaks("e")).collect()
    assert [r[2] for r in rows] == texts
    assert not any("\n" in r["e"] or "\r" in r["e"] for r in rows if r["e"])


def test_double_text(spark):
    df = spark.createDataFrame([(3.0,), (0.25,), (None,), (-1.5,)], "x double")
    assert [r[0] for r in df.select(double_text("x")).collect()] == ["3.0", "0.25", "null", "-1.5"]


def test_sparse_vector_from_arrays(spark):
    df = spark.createDataFrame([([0, 4], [2.0, 1.0])], "i array<int>, v array<double>")
    (vec,) = df.select(sparse_vector(5, "i", "v")).first()
    assert vec == SparseVector(5, {0: 2.0, 4: 1.0})


@pytest.mark.parametrize("ascending", [True, False])
def test_running_totals_match_brute_force(spark, ascending):
    rng = random.Random(7)
    rows = [(k, rng.randint(0, 5)) for k in rng.sample(range(1000), 200)]
    df = spark.createDataFrame(rows, "k int, x int")
    out = running_totals(df, "k", {"cum": F.col("x").cast("long")}, ascending=ascending, buckets=3)
    got = {r["k"]: r["cum"] for r in out.collect()}
    total = 0
    for k, x in sorted(rows, reverse=not ascending):
        total += x
        assert got[k] == total


def test_global_row_number_is_consecutive(spark):
    keys = random.Random(3).sample(range(10_000), 500)
    df = spark.createDataFrame([(k,) for k in keys], "k int")
    out = global_row_number(df, "k", "id", base=0, buckets=4).collect()
    assert sorted((r["k"], r["id"]) for r in out) == [(k, i) for i, k in enumerate(sorted(keys))]
