"""Vector columns without Python UDFs.

``pyspark.ml`` estimators need ``VectorUDT`` columns.  ``array_to_vector`` only makes
dense vectors, which is wasteful for wide sparse LIBSVM data, so sparse vectors are
built on the JVM by rendering the UDT's storage struct (type 0 = sparse, size,
indices, values) as JSON and parsing it back with the ``VectorUDT`` schema.
"""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

_VECTOR_HOLDER = StructType([StructField("v", VectorUDT())])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sparse_vector(size, indices, values) -> Column:
    """A sparse ``VectorUDT`` from a size and 0-based ascending unique indices."""
    size_col = size if isinstance(size, Column) else F.lit(int(size))
    storage = F.struct(
        F.lit(0).cast("byte").alias("type"),
        size_col.cast("int").alias("size"),
        _col(indices).cast("array<int>").alias("indices"),
        _col(values).cast("array<double>").alias("values"),
    )
    return F.from_json(F.to_json(F.struct(storage.alias("v"))), _VECTOR_HOLDER)["v"]


def dense_vector(values) -> Column:
    """A dense ``VectorUDT`` from an array of numbers."""
    return array_to_vector(_col(values).cast("array<double>"))


def to_array(vector) -> Column:
    """Values of a vector column as ``array<double>``."""
    return vector_to_array(_col(vector))
