"""Helpers to avoid repeated evaluation of column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns so downstream filters and joins do not recompute them.

    Predicate pushdown inlines a projection's expressions into the filter, once per reference.
    Spark cannot inline a generator's output, so the columns go through a single-row generator.

    Operators after a generator also get their own codegen method. That keeps a wide projection
    out of a join's loop, where the JVM would take many seconds to compile it.
    """
    computed_struct = struct(*(expr.alias(name) for name, expr in columns.items()))
    passthrough_cols = (name for name in rows.columns if name not in columns)
    return rows.select(*passthrough_cols, inline(array(computed_struct)))
