"""Binary evaluation jobs over ``score label`` lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import evaluation as ev
from weft.session import read_table, run_folder
from weft.sources.lines import scan_scores


def _thresholds(spark: SparkSession, sf_dir: str, job: str) -> tuple[DataFrame, str]:
    run = run_folder(spark, job)
    scan = scan_scores(read_table(spark, sf_dir, "score_lines"))
    scan.write_rejects(f"{run}/rejected")
    return ev.threshold_table(scan.rows), run


def binary_metrics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-threshold counts, precision, recall and F-measures; areas written alongside."""
    table, run = _thresholds(spark, sf_dir, "binary_metrics")
    ev.area_under_roc(table).write.parquet(f"{run}/area_under_roc")
    ev.area_under_pr(table).write.parquet(f"{run}/area_under_pr")
    return ev.binary_metrics(table)


def precision_by_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    table, _ = _thresholds(spark, sf_dir, "precision_by_threshold")
    return ev.binary_metrics(table).select("threshold", "precision")


def recall_by_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    table, _ = _thresholds(spark, sf_dir, "recall_by_threshold")
    return ev.binary_metrics(table).select("threshold", "recall")


def f_measure_by_threshold(spark: SparkSession, sf_dir: str) -> DataFrame:
    table, _ = _thresholds(spark, sf_dir, "f_measure_by_threshold")
    return ev.binary_metrics(table).select("threshold", "f1", "f05")


def pr_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    table, _ = _thresholds(spark, sf_dir, "pr_curve")
    return ev.pr_curve(table, "one")


def area_under_pr(spark: SparkSession, sf_dir: str) -> DataFrame:
    table, _ = _thresholds(spark, sf_dir, "area_under_pr")
    return ev.area_under_pr(table, "one")


def roc_curve(spark: SparkSession, sf_dir: str) -> DataFrame:
    table, _ = _thresholds(spark, sf_dir, "roc_curve")
    return ev.roc_curve(table)


def area_under_roc(spark: SparkSession, sf_dir: str) -> DataFrame:
    table, _ = _thresholds(spark, sf_dir, "area_under_roc")
    return ev.area_under_roc(table)


def area_under_roc_binned(spark: SparkSession, sf_dir: str) -> DataFrame:
    scan = scan_scores(read_table(spark, sf_dir, "score_lines"))
    scan.write_rejects(f"{run_folder(spark, 'area_under_roc_binned')}/rejected")
    return ev.area_under_roc_binned(scan.rows, 1000)
