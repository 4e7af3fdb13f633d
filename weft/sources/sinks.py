"""Prediction outputs in the five layouts used by the predictors.

* ``A``: text ``prediction label``
* ``B``: text ``(prediction,label)``
* ``C``: text ``(label,prediction)``
* ``D``: Parquet columns ``prediction, label`` (plus any extra columns asked for)
* ``E``: text ``(cluster,[x1,x2,...])``
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weft.functions.text import double_text


def prediction_line(layout: str, prediction="prediction", label="label") -> Column:
    """The text line of one prediction row in layout A, B or C."""
    p = double_text(F.col(prediction) if isinstance(prediction, str) else prediction)
    y = double_text(F.col(label) if isinstance(label, str) else label)
    if layout == "A":
        return F.concat(p, F.lit(" "), y)
    if layout == "B":
        return F.concat(F.lit("("), p, F.lit(","), y, F.lit(")"))
    if layout == "C":
        return F.concat(F.lit("("), y, F.lit(","), p, F.lit(")"))
    raise ValueError(f"layout {layout!r} is not a text layout of predictions")


def cluster_line(cluster="cluster", values="values") -> Column:
    """Layout E: ``(cluster,[x1,x2,...])`` with each value as a double."""
    xs = F.transform(F.col(values), lambda x: double_text(x))
    return F.concat(F.lit("("), F.col(cluster).cast("string"), F.lit(",["), F.array_join(xs, ","), F.lit("])"))


def write_predictions(df: DataFrame, path: str, layout: str, extra: list[str] | None = None) -> str:
    """Write prediction rows to ``path`` in the given layout; never overwrites."""
    if layout == "D":
        df.select("prediction", "label", *(extra or [])).write.mode("errorifexists").parquet(path)
    elif layout == "E":
        df.select(cluster_line().alias("value")).write.mode("errorifexists").text(path)
    else:
        df.select(prediction_line(layout).alias("value")).write.mode("errorifexists").text(path)
    return path
