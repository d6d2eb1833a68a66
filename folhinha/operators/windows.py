"""Window helpers for running totals, lagged values and gaps-and-islands grouping.

Each window partition is sorted in a single task, so callers first aggregate to one row per period.
Partition size is then bounded by the calendar length, regardless of the number of facts per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from folhinha.functions.periods import ColumnOrName


def running_window(*keys: str, order: ColumnOrName) -> WindowSpec:
    """Return a cumulative window from the start of the partition through the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def value_before(
    value_col: str, keys: Sequence[str], period: ColumnOrName, distance: int
) -> Column:
    """Lag ``value_col`` by exactly ``distance`` periods per key; null if that period is missing."""
    lag_window = (
        Window.partitionBy(*keys).orderBy(period).rangeBetween(-distance, -distance)
    )
    return F.max(value_col).over(lag_window)


def assign_islands(
    intervals: DataFrame, keys: Sequence[str], start: Column, end: Column
) -> DataFrame:
    """Group overlapping or adjacent integer intervals; ``island`` is their minimum ``start``."""
    window = Window.partitionBy(*keys).orderBy("_first", "_last")
    prev_max_end = F.max("_last").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    island_start = when(col("_first") <= prev_max_end + 1, None).otherwise(
        col("_first")
    )
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    return (
        intervals.withColumns({"_first": start, "_last": end})
        .withColumn("island", island_start)
        .withColumn("island", F.max("island").over(cumulative_window))
        .drop("_first", "_last")
    )
