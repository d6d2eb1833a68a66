"""Temporary Spark config overrides for individual steps, however the session was configured."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each action's shuffle files as soon as it finishes.

    Otherwise the files remain until garbage collection and accumulate across materialized steps.
    """
    return _override_setting(
        spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"
    )


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which a task can write to a few partition directories without sorting.

    By default Spark packs up to 32 files into a task, each possibly from a different directory.
    """
    return _override_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", "40")


@contextmanager
def _override_setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Temporarily override a setting. If contexts overlap, the one that changed it restores it."""
    previous_value = spark.conf.get(key)
    if previous_value == value:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)
