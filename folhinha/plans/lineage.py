"""Caching and shared scratch storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

# In local mode, any local directory works as shared storage.
_LOCAL_FOLDER = (
    f"file:{Path(tempfile.gettempdir()).as_posix()}/folhinha-{uuid.uuid4().hex}"
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path in the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{_checkpoint_root(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, prefix: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back to truncate their lineage."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, prefix)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within a ``with`` block. Lineage is kept for recovery from executor loss."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _LOCAL_FOLDER
