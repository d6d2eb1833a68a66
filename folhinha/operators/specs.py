"""Validate the table of per-unit calendar specs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, lit, to_date, when, year

from folhinha.functions.parsing import in_calendar_years, parse_iso_date
from folhinha.functions.periods import calendar_horizon, day_count
from folhinha.plans.columns import compute_once
from folhinha.spec import (
    DEFAULT_FISCAL_START_MONTH,
    DEFAULT_FUTURE_YEARS,
    DEFAULT_START,
    FIRST_YEAR,
    LAST_YEAR,
    MAX_FUTURE_YEARS,
)


def check_specs(specs: DataFrame) -> DataFrame:
    """Validate each spec, apply defaults and compute its calendar's date range.

    Rejected specs have an error in ``problem`` and a null date range.
    """
    is_valid = col("problem").isNull()
    last_day = calendar_horizon("today", col("horizon_years"))
    span_cols = {
        "first_day": col("first_day"),
        "today": col("today"),
        "last_day": last_day,
        "fiscal_month": col("fiscal_month"),
        "day_count": day_count("first_day", last_day),
    }
    return _with_validation_error(specs).select(
        "calendar_id",
        is_valid.alias("accepted"),
        "problem",
        *(when(is_valid, value).alias(name) for name, value in span_cols.items()),
    )


def accepted_units(specs: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per unit with a valid spec.

    The columns are ``calendar_id``, ``first_day``, ``today``, ``last_day``, ``fiscal_month`` and
    any ``passthrough_cols`` from the specs.
    """
    return (
        _with_validation_error(specs)
        .filter(col("problem").isNull())
        .select(
            "calendar_id",
            "first_day",
            "today",
            calendar_horizon("today", col("horizon_years")).alias("last_day"),
            "fiscal_month",
            *passthrough_cols,
        )
    )


def in_span(day: Column) -> Column:
    """Check whether ``day`` is between the row's ``first_day`` and ``last_day``, inclusive."""
    return day.between(col("first_day"), col("last_day"))


def rejected_specs(specs: DataFrame) -> DataFrame:
    """Return invalid specs with their original columns and the error in ``problem``."""
    rejected = _with_validation_error(specs).filter(col("problem").isNotNull())
    return rejected.select(*specs.columns, "problem")


def run_days(runs: DataFrame) -> DataFrame:
    """Add ``run_day``, dropping runs whose ``run_at`` is null or after ``LAST_YEAR``."""
    return runs.filter(year("run_at") <= LAST_YEAR).withColumn(
        "run_day", to_date("run_at")
    )


def advance_today(units: DataFrame, day: Column) -> DataFrame:
    """Advance each unit's ``today`` to ``day`` if that is later, and recompute its horizon."""
    today = greatest("today", day)
    future_years = year("last_day") - year("today")
    return units.withColumns(
        {"today": today, "last_day": calendar_horizon(today, future_years)}
    )


def _with_validation_error(specs: DataFrame) -> DataFrame:
    future_years = coalesce("future_years", lit(DEFAULT_FUTURE_YEARS))
    with_defaults = compute_once(
        specs,
        first_day=parse_iso_date(coalesce("start_date", lit(str(DEFAULT_START)))),
        today=to_date("as_of"),
        # Null when out of range, to prevent overflow in downstream date arithmetic.
        horizon_years=when(future_years.between(0, MAX_FUTURE_YEARS), future_years),
        fiscal_month=coalesce("fiscal_start_month", lit(DEFAULT_FISCAL_START_MONTH)),
    )
    year_range_text = f"the years {FIRST_YEAR} to {LAST_YEAR}"
    checks = {
        f"start_date is not a yyyy-MM-dd date of {year_range_text}": in_calendar_years(
            col("first_day")
        ),
        f"as_of is missing or outside {year_range_text}": in_calendar_years(
            col("today")
        ),
        f"future_years is not 0 to {MAX_FUTURE_YEARS}": col(
            "horizon_years"
        ).isNotNull(),
        "fiscal_start_month is not 1 to 12": col("fiscal_month").between(1, 12),
        "start_date is after the last day": (
            year("first_day") <= year("today") + col("horizon_years")
        ),
    }
    errors = (
        when(~is_valid.eqNullSafe(True), message)
        for message, is_valid in checks.items()
    )
    return with_defaults.withColumn("problem", coalesce(*errors))
