"""Joining large token tables to word-level lookup tables.

A lookup table (idf weights, a vocabulary) usually has far fewer rows than the token
table it annotates, but nothing bounds it: junk words grow with the corpus.  So it is
written once as Parquet, which tells Spark its true size.  Spark then broadcasts it below
``spark.sql.autoBroadcastJoinThreshold``, and otherwise shuffles both sides on the key and
splits the partitions of very frequent words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from weft.session import run_folder


def lookup_join(big: DataFrame, lookup: DataFrame, on, how: str = "inner") -> DataFrame:
    """``big.join(lookup, on, how)`` with the lookup table written first.

    A condition in ``on`` must name the lookup's columns, not refer to ``lookup`` itself.
    """
    path = run_folder(lookup.sparkSession, "lookup")
    lookup.write.parquet(path)
    return big.join(lookup.sparkSession.read.schema(lookup.schema).parquet(path), on, how)
