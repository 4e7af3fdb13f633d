"""LIBSVM lines: ``label i:v i:v ...`` with 1-based, strictly increasing indices.

Parsing is done with built-in expressions so the scan keeps whole-stage code
generation; vectors are only materialized when a model needs them.  Blank lines and
``#`` comments are skipped; every other line that is not a numeric label followed by
single-space separated ``i:v`` pairs goes to the quarantine.  Feature ``i`` becomes
vector position ``i - 1``; the vector width is the largest index of any valid line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weft.functions.vectors import sparse_vector
from weft.sources.scan import NUMBER, Scan, split_valid

# The possessive ``*+`` keeps no way back into earlier pairs, so that lines may be of any length.
LIBSVM_LINE = rf"^{NUMBER}(?: [0-9]{{1,10}}:{NUMBER})*+\z"


def scan_libsvm(lines: DataFrame, value_col: str = "value", key_col: str = "line_no") -> Scan:
    """Parse LIBSVM text.  ``rows``: key, label, indices (0-based), values."""
    v = F.col(value_col)
    skipped = (F.trim(v) == "") | v.startswith("#")
    tokens = F.split(v, " ", -1)
    parsed = lines.where(~skipped).select(
        key_col,
        value_col,
        tokens.alias("_tokens"),
        F.coalesce(v.rlike(LIBSVM_LINE), F.lit(False)).alias("_shape_ok"),
    )
    parsed = parsed.withColumn(
        "_idx",
        F.expr("transform(slice(_tokens, 2, size(_tokens) - 1), p -> try_cast(substring_index(p, ':', 1) AS INT))"),
    )
    ok = F.col("_shape_ok") & F.expr(
        "aggregate(_idx, named_struct('prev', 0, 'ok', true), "
        "(acc, x) -> named_struct('prev', x, 'ok', acc.ok AND x > acc.prev), acc -> acc.ok)"
    )
    return split_valid(
        parsed,
        ok,
        [
            F.col(key_col),
            F.expr("CAST(_tokens[0] AS DOUBLE)").alias("label"),
            F.expr("transform(_idx, i -> i - 1)").alias("indices"),
            F.expr("transform(slice(_tokens, 2, size(_tokens) - 1), p -> CAST(substring_index(p, ':', -1) AS DOUBLE))").alias("values"),
        ],
        [F.col(key_col), F.col(value_col)],
    )


def libsvm_width(rows: DataFrame) -> int:
    """Vector width of parsed rows: the largest 1-based index, 0 when none."""
    width = rows.agg(F.max(F.try_element_at("indices", F.lit(-1)))).first()[0]
    return 0 if width is None else int(width) + 1


def check_labels(rows: DataFrame, allowed: list[float] | None = None, integral_below: int | None = None) -> None:
    """Fail when a label is outside ``allowed`` or is not an integer in ``0..integral_below-1``."""
    label = F.col("label")
    bad = F.lit(False)
    if allowed is not None:
        bad = bad | ~label.isin([float(a) for a in allowed])
    if integral_below is not None:
        bad = bad | (label != F.floor(label)) | (label < 0) | (label >= integral_below)
    n_bad = rows.agg(F.count_if(bad)).first()[0]
    if n_bad:
        raise ValueError(f"{n_bad} lines have labels outside the allowed classes")


def known_features(rows: DataFrame, width: int) -> DataFrame:
    """All rows, without the features that a model of ``width`` features does not know."""
    return rows.withColumn(
        "values", F.filter("values", lambda _, i: F.get("indices", i) < width)
    ).withColumn("indices", F.filter("indices", lambda i: i < width))


def present_features(rows: DataFrame) -> DataFrame:
    """All rows with value 1 for every feature above 0, and without the others."""
    above = F.filter("indices", lambda _, i: F.get("values", i) > 0)
    return rows.withColumn("indices", above).withColumn("values", F.transform("indices", lambda _: F.lit(1.0)))


def to_points(rows: DataFrame, width: int, features_col: str = "features") -> DataFrame:
    """Replace indices/values by a sparse ``VectorUDT`` of the given width."""
    return rows.withColumn(features_col, sparse_vector(width, "indices", "values")).drop("indices", "values")


def libsvm_table(rows: DataFrame, width: int, key_col: str = "line_no") -> DataFrame:
    """The tabular form: key, label, size, indices, values."""
    return rows.select(key_col, "label", F.lit(width).cast("int").alias("size"), "indices", "values")


def libsvm_text(label, indices, values) -> F.Column:
    """Render a label and 0-based indices/values as a LIBSVM line."""
    pairs = F.zip_with(
        indices, values, lambda i, v: F.concat((i + 1).cast("string"), F.lit(":"), v.cast("string"))
    )
    return F.array_join(F.concat(F.array(label.cast("string")), pairs), " ")
