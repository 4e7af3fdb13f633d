"""Edge-list parsing and PageRank jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from weft.operators import pagerank as pr
from weft.operators.suggestions import suggest_follows
from weft.session import read_table, run_folder
from weft.sources.lines import scan_edges, scan_vertices


def _edges(spark: SparkSession, sf_dir: str, run: str) -> DataFrame:
    scan = scan_edges(read_table(spark, sf_dir, "edge_lines"))
    scan.write_rejects(f"{run}/rejected_edges")
    return scan.rows


def graph_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Directed edges; the ``id,name`` vertex table is parsed and written alongside."""
    run = run_folder(spark, "graph_scan")
    edges = _edges(spark, sf_dir, run)
    vertices = scan_vertices(read_table(spark, sf_dir, "vertex_lines"))
    vertices.write_rejects(f"{run}/rejected_vertices")
    vertices.rows.write.parquet(f"{run}/vertices")
    return edges


def _ranked(spark: SparkSession, ranks: DataFrame, run: str) -> DataFrame:
    ranks.write.parquet(f"{run}/ranks")
    return spark.read.parquet(f"{run}/ranks")


def pagerank(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranks to convergence (no rank moves by more than 0.0001)."""
    run = run_folder(spark, "pagerank")
    return _ranked(spark, pr.pagerank(_edges(spark, sf_dir, run), 0.15, tol=1e-4), run)


def pagerank_fixed_rounds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ranks after exactly 10 rounds."""
    run = run_folder(spark, "pagerank_fixed_rounds")
    return _ranked(spark, pr.pagerank(_edges(spark, sf_dir, run), 0.15, rounds=10), run)


def pagerank_normalized(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Converged ranks rescaled to sum to the number of vertices."""
    run = run_folder(spark, "pagerank_normalized")
    return _ranked(spark, pr.pagerank(_edges(spark, sf_dir, run), 0.15, tol=1e-4, normalize=True), run)


def pagerank_named(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Converged ranks joined to vertex names."""
    run = run_folder(spark, "pagerank_named")
    ranks = _ranked(spark, pr.pagerank(_edges(spark, sf_dir, run), 0.15, tol=1e-4), run)
    names = scan_vertices(read_table(spark, sf_dir, "vertex_lines"))
    names.write_rejects(f"{run}/rejected_vertices")
    return pr.named_ranks(ranks, names.rows)


def follow_suggestions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten accounts that most of those one follows also follow."""
    return suggest_follows(_edges(spark, sf_dir, run_folder(spark, "follow_suggestions")), 10)
