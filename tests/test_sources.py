"""Line-file parsers and delimited text, including malformed lines."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.utils import CapturedException
from weft.sources.libsvm import libsvm_text, libsvm_width, scan_libsvm
from weft.sources.lines import (
    write_line_folder,
    lines_to_table,
    scan_dense,
    scan_edges,
    scan_ratings,
    scan_scores,
    scan_vertices,
    table_to_lines,
)


def lines(spark, values, numbered=True):
    if numbered:
        return spark.createDataFrame(list(enumerate(values)), "line_no bigint, value string")
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_libsvm_valid_skipped_and_quarantined(spark):
    values = ["1 1:2 5:1", "# comment", "", "   ", "1 7:abc", "label 3:1.0", "1 0:1", "1 3:1 2:1",
              "1 2:1 2:3", "0", "1 1:2 ", "0 2:-0.5 3:1e-3", "1 1:2\n"]
    scan = scan_libsvm(lines(spark, values))
    rows = {r["line_no"]: r for r in scan.rows.collect()}
    assert sorted(rows) == [0, 9, 11]
    assert rows[0]["label"] == 1.0 and rows[0]["indices"] == [0, 4] and rows[0]["values"] == [2.0, 1.0]
    assert rows[9]["indices"] == [] and rows[11]["values"] == [-0.5, 0.001]
    assert sorted(r["line_no"] for r in scan.rejects.collect()) == [4, 5, 6, 7, 8, 10, 12]
    assert libsvm_width(scan.rows) == 5


def test_libsvm_lines_of_any_length(spark):
    n = 100_000
    pairs = " ".join(f"{i}:{i}.5" for i in range(1, n + 1))
    scan = scan_libsvm(lines(spark, [f"1 {pairs}", f"1 {pairs} x:1", f"0 {pairs} {n}:1"]))
    (row,) = scan.rows.select("line_no", F.size("indices").alias("n"), F.element_at("values", -1).alias("last")).collect()
    assert tuple(row) == (0, n, n + 0.5)
    assert sorted(r[0] for r in scan.rejects.select("line_no").collect()) == [1, 2]


def test_ratings_parse(spark):
    values = ["17::4::3.5::1767300000::", "1::7::4.0", "userId::movieId::rating::timestamp", "",
              "17::x::4.0::1", "1::2::3::4::5", "3000000000::1::1.0::1", "5::6::0.5::7"]
    scan = scan_ratings(lines(spark, values, numbered=False))
    got = sorted(tuple(r) for r in scan.rows.collect())
    assert got == [(5, 6, 0.5, 7), (17, 4, 3.5, 1767300000)]
    assert scan.rejects.count() == 6


def test_edges_and_vertices(spark):
    edges = scan_edges(lines(spark, ["# graph", "1\t2", "3 4", "5  6", "a b", "", "7 8 extra"], False))
    assert sorted(tuple(r) for r in edges.rows.collect()) == [(1, 2), (3, 4), (5, 6), (7, 8)]
    assert edges.rejects.count() == 2
    names = scan_vertices(lines(spark, ["1,ann", "2,", "3,a, b", "x,y", "4"], False))
    assert sorted(tuple(r) for r in names.rows.collect()) == [(1, "ann"), (2, ""), (3, "a")]
    assert names.rejects.count() == 2


def test_scores_parse(spark):
    scan = scan_scores(lines(spark, ["0.9 1.0", "0.9  1.0", "abc 1", "0.25 0"], False))
    assert sorted(tuple(r) for r in scan.rows.collect()) == [(0.25, 0.0), (0.9, 1.0)]
    assert scan.rejects.count() == 2


def test_dense_keeps_most_common_width(spark):
    scan = scan_dense(lines(spark, [" 1 2 3 ", "4 5 6", "7 8", "", "1 x 3", "1.5 2.5 -3"]))
    assert sorted(r["line_no"] for r in scan.rows.collect()) == [0, 1, 5]
    assert sorted(r["line_no"] for r in scan.rejects.collect()) == [2, 4]


def test_lines_to_table_cases(spark):
    df = lines(spark, ["1 red fox", "2 blue  "], numbered=False)
    got = [tuple(r) for r in lines_to_table(df, ["id", "rest"], " ").collect()]
    assert got == [("1", "red fox"), ("2", "blue  ")]
    short = lines(spark, ["1"], numbered=False)
    assert [tuple(r) for r in lines_to_table(short, ["id", "rest"], " ", pad=True).collect()] == [("1", None)]
    with pytest.raises((PySparkException, CapturedException, Exception)):
        lines_to_table(short, ["id", "rest"], " ").collect()


def test_table_to_lines_spells_nulls(spark):
    df = spark.createDataFrame([("a", None, "b", 1.0, 7)], "x string, y string, z string, d double, n bigint")
    assert table_to_lines(df, ["x", "y", "z"], ",").first()[0] == "a,null,b"
    assert table_to_lines(df, ["n", "d"], "\\t").first()[0] == "7\t1.0"


def test_each_value_stays_one_text_line(spark, tmp_path):
    rows = spark.createDataFrame([("a\nb:1.0",), ("c\r:2.0",), ("d",)], "value string")
    write_line_folder(rows, str(tmp_path / "lines"))
    assert sorted(r[0] for r in spark.read.text(str(tmp_path / "lines")).collect()) == ["a\\nb:1.0", "c\\r:2.0", "d"]


def test_a_label_without_features_reads_back(spark):
    rows = spark.createDataFrame([(1.0, [], []), (0.0, [1], [2.5])], "label double, indices array<int>, values array<double>")
    text = rows.select(F.monotonically_increasing_id().alias("line_no"), libsvm_text(F.col("label"), F.col("indices"), F.col("values")).alias("value"))
    assert {r["value"] for r in text.collect()} == {"1.0", "0.0 2:2.5"} and scan_libsvm(text).rows.count() == 2
