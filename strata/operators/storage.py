"""Lineage cuts into the cluster's shared checkpoint folder.

Intermediate results that several later stages read (dimensions, silver
tables inside one job) are written once as Parquet under the folder named by
``spark.checkpoint.dir`` and read back.  Reading back gives column pruning and
filter pushdown downstream, and the files survive the loss of an executor.

Tables that a later run of a job replaces or resumes live apart from these, under
the folder named by ``spark.strata.root``.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


LASTING_ROOT = "spark.strata.root"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for this run."""
    return f"{checkpoint_root(spark)}/strata/{uuid.uuid4().hex}/{name}"


def lasting_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder in which the job ``name`` keeps its tables for the raw tables in ``source``.

    It is the same in every run, so a refresh replaces its tables and a stream or
    merge goes on where it stopped.  Without ``spark.strata.root`` nothing is to
    last, and every run gets a fresh folder.
    """
    root = spark.conf.get(LASTING_ROOT, None)
    if not root:
        return scratch_path(spark, name)
    return f"{root.rstrip('/')}/{name}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def materialize(df: DataFrame, name: str, *, split_by: Sequence[str] = ()) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    ``split_by`` names the last columns of ``df``; a filter on them then reads only
    the files that hold their values.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("overwrite").option("compression", "zstd").partitionBy(*split_by).parquet(path)
    # The schema is known, so no footer has to be read for it.
    return spark.read.schema(df.schema).parquet(path)
