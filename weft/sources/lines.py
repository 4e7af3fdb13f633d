"""Line-file sources other than LIBSVM: dense vectors, ratings, edges, vertex names,
scored examples, delimited records; plus reading and writing plain line folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weft.functions.text import decode_escapes, escape_breaks, split_on_literal, strip_trailing, unescape_breaks, value_text
from weft.functions.vectors import dense_vector
from weft.sources.scan import NUMBER, Scan, is_integer, is_number, split_valid


# ---------------------------------------------------------------- plain lines
def read_line_folder(spark: SparkSession, path: str, escaped: bool = True) -> DataFrame:
    """What :func:`write_line_folder` wrote, as ``value string``; ``escaped`` as it was there."""
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(unescape_breaks("value").alias("value")) if escaped else lines


def write_line_folder(lines: DataFrame, path: str, value_col: str = "value", escaped: bool = True) -> str:
    """Write one text line per row; refuses to overwrite an existing folder.

    Line breaks inside a value are written as ``\\n`` and ``\\r`` and backslashes as ``\\\\``,
    so that every row stays one line and can be read back.  Without ``escaped``, values are
    written as they are, for rows that were lines of a file already.
    """
    value = escape_breaks(value_col) if escaped else F.col(value_col)
    lines.select(value.alias("value")).write.mode("errorifexists").text(path)
    return path


# ---------------------------------------------------------------- dense vectors
def scan_dense(lines: DataFrame, value_col: str = "value", key_col: str = "line_no") -> Scan:
    """Space-separated doubles, trimmed of outer spaces; blank lines skipped.

    Lines with a non-numeric piece, or a width other than the most common one, are
    quarantined.  ``rows``: key, values ``array<double>``.
    """
    trimmed = F.trim(F.col(value_col))
    staged = lines.select(key_col, value_col, F.split(trimmed, " ", -1).alias("_pieces")).where(trimmed != "")
    staged = staged.withColumn(
        "_numeric", F.forall("_pieces", lambda p: p.rlike(f"^{NUMBER}\\z"))
    ).withColumn("_width", F.size("_pieces"))
    common = (
        staged.where("_numeric").groupBy("_width").count()
        .orderBy(F.desc("count"), F.asc("_width")).limit(1).collect()
    )
    width = common[0]["_width"] if common else -1
    ok = F.col("_numeric") & (F.col("_width") == width)
    return split_valid(
        staged, ok,
        [F.col(key_col), F.col("_pieces").cast("array<double>").alias("values")],
        [F.col(key_col), F.col(value_col)],
    )


def with_dense_features(rows: DataFrame, values_col: str = "values", features_col: str = "features") -> DataFrame:
    return rows.withColumn(features_col, dense_vector(values_col))


# ---------------------------------------------------------------- ratings
def scan_ratings(lines: DataFrame, value_col: str = "value") -> Scan:
    """``user::item::rating::time`` lines.  Trailing ``::`` is removed first; valid
    lines have exactly four fields with integer ids in int range, a numeric rating and
    an integer time.  ``rows``: user int, item int, rating float, ts bigint."""
    v = F.col(value_col)
    parts = F.split(strip_trailing(v, "::"), "::", -1)
    staged = lines.select(value_col, parts.alias("_f"))
    f = [F.col("_f")[i] for i in range(4)]
    ok = (
        (F.size("_f") == 4)
        & is_integer(f[0]) & F.expr("try_cast(_f[0] AS INT)").isNotNull()
        & is_integer(f[1]) & F.expr("try_cast(_f[1] AS INT)").isNotNull()
        & is_number(f[2])
        & is_integer(f[3]) & F.expr("try_cast(_f[3] AS BIGINT)").isNotNull()
    )
    return split_valid(
        staged, ok,
        [f[0].cast("int").alias("user"), f[1].cast("int").alias("item"),
         f[2].cast("float").alias("rating"), f[3].cast("bigint").alias("ts")],
        [F.col(value_col)],
    )


def field_counts(lines: DataFrame, delimiter: str, value_col: str = "value") -> DataFrame:
    """Number of fields per line: trailing delimiters removed, then split.  An empty
    line has one field, a line made only of delimiters none."""
    return lines.withColumn("fields", F.size(split_on_literal(F.col(value_col), delimiter)).cast("int"))


# ---------------------------------------------------------------- graphs
def scan_edges(lines: DataFrame, value_col: str = "value") -> Scan:
    """``src dst`` edge lines split on runs of spaces or tabs; ``#`` lines skipped.
    Lines whose first two fields are not integers are quarantined.
    ``rows``: src bigint, dst bigint; parallel edges and self loops kept."""
    v = F.col(value_col)
    fields = F.split(F.regexp_replace(v, "^[ \\t]+", ""), "[ \\t]+", -1)
    staged = lines.where(~v.startswith("#")).select(value_col, fields.alias("_f"))
    ok = F.coalesce(
        (F.size("_f") >= 2)
        & is_integer(F.col("_f")[0]) & F.expr("try_cast(_f[0] AS BIGINT)").isNotNull()
        & is_integer(F.col("_f")[1]) & F.expr("try_cast(_f[1] AS BIGINT)").isNotNull(),
        F.lit(False),
    )
    return split_valid(
        staged, ok,
        [F.col("_f")[0].cast("bigint").alias("src"), F.col("_f")[1].cast("bigint").alias("dst")],
        [F.col(value_col)],
    )


def scan_vertices(lines: DataFrame, value_col: str = "value") -> Scan:
    """``id,name`` lines: id is the first comma field as bigint, name the second field
    verbatim (empty when nothing follows the first comma).  Lines without an integer id
    are quarantined."""
    fields = F.split(F.col(value_col), ",", -1)
    staged = lines.select(value_col, fields.alias("_f"))
    ok = F.coalesce(
        (F.size("_f") >= 2) & is_integer(F.col("_f")[0]) & F.expr("try_cast(_f[0] AS BIGINT)").isNotNull(),
        F.lit(False),
    )
    return split_valid(
        staged, ok,
        [F.col("_f")[0].cast("bigint").alias("id"), F.col("_f")[1].alias("name")],
        [F.col(value_col)],
    )


# ---------------------------------------------------------------- scored examples
def scan_scores(lines: DataFrame, value_col: str = "value") -> Scan:
    """``score label`` lines split on one space.  ``rows``: score, label doubles."""
    parts = F.split(F.col(value_col), " ", -1)
    staged = lines.select(value_col, parts.alias("_f"))
    ok = F.coalesce(
        (F.size("_f") == 2) & is_number(F.col("_f")[0]) & is_number(F.col("_f")[1]), F.lit(False)
    )
    return split_valid(
        staged, ok,
        [F.col("_f")[0].cast("double").alias("score"), F.col("_f")[1].cast("double").alias("label")],
        [F.col(value_col)],
    )


# ---------------------------------------------------------------- delimited records
def lines_to_table(
    lines: DataFrame,
    col_names: list[str],
    delimiter: str = " ",
    pad: bool = False,
    value_col: str = "value",
) -> DataFrame:
    """Cut each line at the first ``n - 1`` matches of the ``delimiter`` regex into
    ``n`` string columns; the last column keeps the rest verbatim.  A line with too
    few fields fails the job, or yields nulls when ``pad`` is set."""
    n = len(col_names)
    if n == 0:
        raise ValueError("at least one column name is needed")
    parts = F.split(F.col(value_col), decode_escapes(delimiter), n)
    staged = lines.select(parts.alias("_f"))
    if not pad:
        staged = staged.withColumn(
            "_f",
            F.when(F.size("_f") < n, F.raise_error(F.concat(F.lit("line has fewer than "), F.lit(str(n)), F.lit(" fields"))))
            .otherwise(F.col("_f")),
        )
    return staged.select(*[F.get(F.col("_f"), i).alias(name) for i, name in enumerate(col_names)])


def table_to_lines(df: DataFrame, columns: list[str] | None, delimiter: str = " ") -> DataFrame:
    """Join the chosen columns of each row with ``delimiter`` (escapes ``\\t``, ``\\n``,
    ``\\r`` decoded); nulls are written ``null`` and nothing is quoted."""
    cols = columns or df.columns
    types = dict(df.dtypes)
    rendered = [value_text(c, types[c]) for c in cols]
    return df.select(F.concat_ws(decode_escapes(delimiter), *rendered).alias("value"))
