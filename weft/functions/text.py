"""String column expressions shared by the text jobs.

All of these are built-in Spark expressions, so they stay inside whole-stage code
generation; none of them calls Python per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six characters treated as whitespace by the tokenizer: space, tab, line feed,
# carriage return, form feed and vertical tab.  Other Unicode spaces stay in tokens.
WHITESPACE = " \t\n\r\f\x0b"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _split_keep_inner(text: Column, stripped: Column, delimiter_regex: str) -> Column:
    """Split like Java's ``String.split``: inner and leading empty pieces are kept,
    trailing empty pieces are dropped.

    ``""`` gives ``[""]``; a string made only of delimiters gives ``[]``; null gives
    null.  ``stripped`` is the text without its trailing delimiters, and
    ``delimiter_regex`` must match one delimiter occurrence.
    """
    return (
        F.when(text.isNull(), F.lit(None))
        .when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, delimiter_regex, -1))
    )


def strip_trailing(text, delimiter: str) -> Column:
    """The text without the repeats of a literal delimiter at its end.

    They are matched at the start of the reversed text: a search for the end would try
    every inner run of delimiters from each of its characters.
    """
    s = _col(text)
    leading = f"^(?:{re.escape(delimiter[::-1])})++"
    return F.when(s.endswith(delimiter), F.reverse(F.regexp_replace(F.reverse(s), leading, ""))).otherwise(s)


def split_on_space(text) -> Column:
    """Words of a text split on single space characters (Java ``split(" ")``)."""
    s = _col(text)
    return _split_keep_inner(s, F.rtrim(s), " ")


def split_on_literal(text, delimiter: str) -> Column:
    """Split on a literal delimiter string with Java ``split`` trailing rules."""
    s = _col(text)
    return _split_keep_inner(s, strip_trailing(s, delimiter), re.escape(delimiter))


def lower_whitespace_tokens(text) -> Column:
    """Lower-case a text and split it at every single whitespace character."""
    s = F.lower(_col(text))
    return _split_keep_inner(s, F.rtrim(s, F.lit(WHITESPACE)), f"[{WHITESPACE}]")


def double_text(c) -> Column:
    """Render a double as text: decimal with at least one digit after the point.

    Spark's cast matches Java's ``Double.toString`` (``3.0``, ``0.25``); nulls become
    the four letters ``null``.
    """
    return F.coalesce(_col(c).cast("double").cast("string"), F.lit("null"))


def value_text(c, data_type: str) -> Column:
    """Render any column value as delimited-text output: null as ``null``, arrays as
    ``[a, b]``, doubles as :func:`double_text`, everything else by its string cast."""
    col = _col(c)
    if data_type in ("double", "float"):
        return double_text(col)
    if data_type.startswith("array"):
        rendered = F.concat(F.lit("["), F.array_join(col.cast("array<string>"), ", ", "null"), F.lit("]"))
        return F.coalesce(rendered, F.lit("null"))
    return F.coalesce(col.cast("string"), F.lit("null"))


def decode_escapes(delimiter: str) -> str:
    """Turn the escapes ``\\t``, ``\\n`` and ``\\r`` given on a command line into the
    characters they name."""
    return delimiter.replace("\\t", "\t").replace("\\n", "\n").replace("\\r", "\r")


def escape_breaks(text) -> Column:
    """Line feeds as ``\\n``, carriage returns as ``\\r`` and backslashes doubled."""
    s = F.replace(_col(text), F.lit("\\"), F.lit("\\\\"))
    return F.replace(F.replace(s, F.lit("\n"), F.lit("\\n")), F.lit("\r"), F.lit("\\r"))


def unescape_breaks(text) -> Column:
    """The text that :func:`escape_breaks` turned into this one."""
    # Between doubled backslashes, a single one always begins a line break.
    pieces = F.transform(
        F.split(_col(text), r"\\\\", -1),
        lambda piece: F.replace(F.replace(piece, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")),
    )
    return F.when(F.contains(_col(text), F.lit("\\")), F.array_join(pieces, "\\")).otherwise(_col(text))
