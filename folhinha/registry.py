"""Registry of built-in queries. Each takes a SparkSession and a folder of input tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from folhinha.dimension import queries as dimension
from folhinha.enrichment import order_queries
from folhinha.enrichment import queries as enrichment
from folhinha.jobs import queries as jobs
from folhinha.learning import queries as learning
from folhinha.quality import queries as quality
from folhinha.reports import queries as reports
from folhinha.scheduling import queries as scheduling
from folhinha.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    dimension,
    jobs,
    enrichment,
    order_queries,
    scheduling,
    quality,
    reports,
    streaming,
    learning,
)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
