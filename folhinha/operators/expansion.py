"""Expand date ranges into daily rows with calendar attributes, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from folhinha.functions.attributes import DayAttributes
from folhinha.functions.grains import MONTH, WEEK, Grain
from folhinha.model import DATE_KEY, MONTHLY_COLUMNS, WEEKLY_COLUMNS
from folhinha.operators.spine import explode_days


def split_span(
    spans: DataFrame, start_col: str, end_col: str, grain: Grain
) -> DataFrame:
    """Split each date range into one row per overlapping period, clipped to the range.

    The boundary columns are named after the grain, e.g. ``month_first`` and ``month_last``.
    """
    first_period_start = grain.start(col(start_col))
    offset = col(f"_{grain.name}_step")
    offsets = sequence(lit(0), grain.steps_between(first_period_start, col(end_col)))
    period_start = grain.shift(first_period_start, offset)
    return spans.select("*", explode(offsets).alias(f"_{grain.name}_step")).select(
        "*",
        greatest(period_start, start_col).alias(f"{grain.name}_first"),
        least(grain.end(period_start), end_col).alias(f"{grain.name}_last"),
    )


def expand_days(
    units: DataFrame,
    build_attributes: Callable[[Column], DayAttributes],
    columns: Sequence[str],
) -> DataFrame:
    """Explode each row into one row per day from ``first_day`` to ``last_day``, adding ``columns``.

    Each column is computed at the coarsest grain at which it is constant: most labels once per
    month, week labels once per week, and only the rest once per day.
    """
    df = units
    start_col = "first_day"
    end_col = "last_day"
    for grain, grain_cols in ((MONTH, MONTHLY_COLUMNS), (WEEK, WEEKLY_COLUMNS)):
        if selected_cols := [name for name in columns if name in grain_cols]:
            df = split_span(df, start_col, end_col, grain)
            start_col = f"{grain.name}_first"
            end_col = f"{grain.name}_last"
            df = df.select(
                "*", *build_attributes(col(start_col)).columns(*selected_cols)
            )
    daily_cols = [
        name
        for name in columns
        if name not in {DATE_KEY} | MONTHLY_COLUMNS | WEEKLY_COLUMNS
    ]
    return explode_days(df, start_col, end_col).select(
        "*", *build_attributes(col(DATE_KEY)).columns(*daily_cols)
    )
