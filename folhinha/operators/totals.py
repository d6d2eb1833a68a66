"""Ledger entry aggregations shared by most reports. Null amounts count as 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, to_date, when

from folhinha.functions.periods import ColumnOrName
from folhinha.model import DATE_KEY
from folhinha.operators.specs import in_span
from folhinha.plans.joins import lookup_join


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null."""
    if where is not None:
        value = when(where, col(value) if isinstance(value, str) else value)
    return coalesce(F.sum(value), lit(0))


def entry_aggregates() -> list[Column]:
    """Return the ``entry_count`` and ``total_cents`` aggregate expressions for raw entries."""
    return [count("*").alias("entry_count"), total("amount_cents").alias("total_cents")]


def rollup_aggregates() -> list[Column]:
    """Return expressions that roll up pre-aggregated ``entry_count`` and ``total_cents``."""
    return [total(name).alias(name) for name in ("entry_count", "total_cents")]


def with_booking_day(entries: DataFrame) -> DataFrame:
    """Add each entry's booking date as ``Data``."""
    return entries.withColumn(DATE_KEY, to_date("booked_at"))


def daily_totals(entries: DataFrame, *keys: str) -> DataFrame:
    """Aggregate entries by ``keys`` and booking date.

    The result has at most one row per key and day regardless of entry volume, which prevents skew
    in downstream joins and windows on that key.
    """
    return with_booking_day(entries).groupBy(*keys, DATE_KEY).agg(*entry_aggregates())


def daily_counts(entries: DataFrame) -> DataFrame:
    """Return ``entry_count`` per unit and booking date."""
    return daily_totals(entries, "calendar_id").drop("total_cents")


def filter_to_unit_span(
    df: DataFrame, units: DataFrame, *, one_row_per_day: bool = False
) -> DataFrame:
    """Join rows to their unit and keep those whose ``Data`` is within its date range.

    With ``one_row_per_day`` the input cannot be skewed by unit, so the join skips salting.
    """
    join_keys = ["calendar_id"]
    joined = (
        df.join(units, join_keys)
        if one_row_per_day
        else lookup_join(df, units, join_keys, "inner")
    )
    return joined.filter(in_span(col(DATE_KEY)))
