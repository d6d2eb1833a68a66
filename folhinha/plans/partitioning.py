"""Helpers for partitioning rows across tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, or the default parallelism if not numeric."""
    configured = spark.conf.get("spark.sql.shuffle.partitions")
    return (
        int(configured)
        if configured.isdigit()
        else spark.sparkContext.defaultParallelism
    )


def repartition_for_explode(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition before a step that multiplies rows, such as exploding date ranges into days.

    Adaptive query execution sizes tasks by input bytes, so it would coalesce a small input into
    one task regardless of the output size. An explicit partition count prevents that.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)
