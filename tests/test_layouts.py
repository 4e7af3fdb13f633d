"""What predictions look like in every output layout."""

from __future__ import annotations

import pytest

from weft.sources.sinks import write_predictions


@pytest.fixture(scope="module")
def predictions(spark):
    rows = [(1.0, 0.0, 2, [0.5, -3.0], 7), (2.5, -1.0, 0, [], 8)]
    return spark.createDataFrame(rows, "prediction double, label double, cluster int, values array<double>, line_no long")


@pytest.mark.parametrize(
    "layout, lines",
    [
        ("A", {"1.0 0.0", "2.5 -1.0"}),
        ("B", {"(1.0,0.0)", "(2.5,-1.0)"}),
        ("C", {"(0.0,1.0)", "(-1.0,2.5)"}),
        ("E", {"(2,[0.5,-3.0])", "(0,[])"}),
    ],
)
def test_text_layouts(spark, predictions, tmp_path, layout, lines):
    path = write_predictions(predictions, str(tmp_path / layout), layout)
    assert {r["value"] for r in spark.read.text(path).collect()} == lines


def test_table_layout(spark, predictions, tmp_path):
    path = write_predictions(predictions, str(tmp_path / "D"), "D", ["line_no"])
    assert {tuple(r) for r in spark.read.parquet(path).collect()} == {(1.0, 0.0, 7), (2.5, -1.0, 8)}


def test_unknown_layouts_and_existing_folders_are_refused(predictions, tmp_path):
    with pytest.raises(ValueError):
        write_predictions(predictions, str(tmp_path / "F"), "F")
    write_predictions(predictions, str(tmp_path / "A"), "A")
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_predictions(predictions, str(tmp_path / "A"), "A")
