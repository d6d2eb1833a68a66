"""SparkSession factory with the recommended settings for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Each task mostly writes to a single table partition, so sorting before the write is unnecessary.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Capturing a Python call site for every expression triples the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. The recommended settings affect performance, not results."""
    options = {**RECOMMENDED_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName("folhinha").config(map=options).getOrCreate()
