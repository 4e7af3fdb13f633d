"""A parsed line file: the typed rows and the quarantined lines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  NaN, Infinity and hexadecimal forms are not numbers here.
NUMBER = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
INTEGER = r"[+-]?[0-9]+"


@dataclass
class Scan:
    """``rows`` holds the parsed lines; ``rejects`` the malformed ones, verbatim."""

    rows: DataFrame
    rejects: DataFrame

    def write_rejects(self, path: str) -> str:
        """Write the quarantined lines as Parquet and return the path."""
        self.rejects.write.mode("errorifexists").parquet(path)
        return path


def split_valid(staged: DataFrame, ok, row_cols: list, reject_cols: list) -> Scan:
    """Rows and rejects of a staged parse, each line's parse evaluated once.

    A ``where`` on a validity flag would be pushed below the projection that parses
    the line and re-evaluate the parse for every condition; emitting zero or one row
    per line through ``inline`` keeps the parse computed once per line.
    """
    flag = F.coalesce(ok, F.lit(False))
    rows = staged.select(F.inline(F.when(flag, F.array(F.struct(*row_cols)))))
    rejects = staged.select(F.inline(F.when(~flag, F.array(F.struct(*reject_cols)))))
    return Scan(rows, rejects)


def is_number(c) -> F.Column:
    return F.coalesce(c.rlike(f"^{NUMBER}\\z"), F.lit(False))


def is_integer(c) -> F.Column:
    return F.coalesce(c.rlike(f"^{INTEGER}\\z"), F.lit(False))
