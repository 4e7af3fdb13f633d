"""Plan properties: JVM-only expressions, pruned scans, and lookups on the right side."""

from __future__ import annotations

import os

import pytest
from weft.operators import tokens as tok
from weft.operators import weights as wts
from weft.session import read_table


def executed(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def docs(spark, sf001):
    return read_table(spark, sf001, "docs")


def test_text_jobs_run_without_python(spark, docs):
    idf = wts.idf_table(docs, "sentence")
    for df in (wts.word_tfidf(docs, idf, "sentence"), wts.tfidf_document_weights(docs, "sentence"),
               tok.word_count(docs, "sentence")):
        plan = executed(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_word_count_reads_only_the_text_column(spark, docs):
    plan = executed(tok.word_count(docs, "sentence"))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("ReadSchema: struct<sentence:string>" in line for line in schemas)


def test_token_side_is_never_broadcast(spark, docs):
    idf = wts.idf_table(docs, "sentence")
    plan = executed(wts.word_tfidf(docs, idf, "sentence"))
    joins = [line for line in plan.splitlines() if "BroadcastHashJoin" in line]
    assert joins and all("BuildRight" in line for line in joins)


def test_words_of_a_row_are_counted_and_gathered_where_it_lies(spark, docs):
    plan = executed(wts.tfidf_document_weights(docs, "sentence"))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning(_rk" in line]
    assert shuffles and all("REPARTITION_BY_NUM" in line for line in shuffles)
