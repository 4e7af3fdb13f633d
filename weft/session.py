"""Session helpers: where jobs keep models, side outputs and checkpoints.

Every job that saves a model, writes text lines or cuts lineage does so below the
cluster's shared checkpoint folder (``spark.checkpoint.dir``).  A scratch folder is
created only for a local session that has none configured; a cluster session without
one is an error, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, making sure the context uses it."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; jobs need a folder shared by all executors"
            )
        root = tempfile.mkdtemp(prefix="weft-checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``: models, side tables and text outputs."""
    return f"{checkpoint_root(spark)}/weft-runs/{job}-{uuid.uuid4().hex[:12]}"


def table_path(sf_dir: str, name: str) -> str:
    """Path of input table ``name`` in a folder of Parquet tables."""
    return f"{sf_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, sf_dir: str, name: str):
    """Read input table ``name`` from a folder of Parquet tables."""
    return spark.read.parquet(table_path(sf_dir, name))
