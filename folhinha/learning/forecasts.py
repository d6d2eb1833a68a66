"""Forecast each unit's daily entry volume."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    datediff,
    lit,
    month,
    when,
    zeroifnull,
)

from folhinha.functions.numbers import quotient
from folhinha.learning.profiles import (
    DAYS_PER_YEAR,
    smoothed_ratio,
    weekday_factor,
    with_profiles,
)
from folhinha.operators.totals import daily_counts, total
from folhinha.operators.unit_calendars import UnitCalendars, measure_on_day
from folhinha.plans.columns import compute_once
from folhinha.plans.lineage import materialize

_PRIOR_HOLIDAY_FACTOR = 0.5


def forecast_daily_entries(
    entries: DataFrame, calendars: UnitCalendars, origin: date, last_day: date
) -> DataFrame:
    """Forecast each unit's daily entry count after ``origin`` from the history up to that date.

    The forecast is the unit's trailing 365-day mean, ``baseline_count``, times its own weekday
    and holiday factors and a seasonal factor shared by all units.
    ``actual_count`` is included for comparison only.
    """
    day = col("Data")
    entry_count = col("entry_count")
    year_ago = origin - timedelta(DAYS_PER_YEAR)
    daily_totals = materialize(daily_counts(entries), "daily-counts")
    history = daily_totals.filter(day <= origin)
    level = (total(entry_count, day > year_ago) / DAYS_PER_YEAR).alias("level")
    days = (
        with_profiles(calendars, history, level)
        .between(lit(year_ago + timedelta(1)), lit(last_day))
        .carry_forward(daily_totals.filter(day > year_ago), "E_Feriado", "E_DiaUtil")
        .withColumn("entry_count", measure_on_day("entry_count"))
        .withColumn("ordinary", zeroifnull(col("level") * weekday_factor()))
    )

    holiday_window = Window.partitionBy("calendar_id", "E_Feriado")
    actual_total, expected_total = (
        F.sum(when(day <= origin, value).otherwise(0)).over(holiday_window)
        for value in (entry_count, col("ordinary"))
    )
    prior = when(col("E_Feriado") == 1, _PRIOR_HOLIDAY_FACTOR).otherwise(1)
    seasonal_factor = coalesce("season", lit(1))
    return (
        days.withColumn(
            "holiday_factor", smoothed_ratio(actual_total, expected_total, prior)
        )
        .filter(day > origin)
        .withColumn("time_of_year", _seasonal_bucket())
        .join(
            broadcast(_compute_seasonal_factors(history, origin)),
            "time_of_year",
            "left",
        )
        .select(
            "calendar_id",
            "Data",
            "E_DiaUtil",
            entry_count.alias("actual_count"),
            zeroifnull("level").alias("baseline_count"),
            (col("ordinary") * col("holiday_factor") * seasonal_factor).alias(
                "forecast_count"
            ),
        )
    )


def _compute_seasonal_factors(history: DataFrame, origin: date) -> DataFrame:
    """Return company-wide volume relative to the prior year's mean for each of 60 seasonal buckets.

    Years are counted back from ``origin``, so each factor measures the same year-ahead change that
    the forecast applies, including growth. A year is used as a baseline only if most of its days
    have entries.
    """
    age_years = quotient(datediff(lit(origin), "Data"), DAYS_PER_YEAR)
    daily_totals = compute_once(
        history.groupBy("Data").agg(total("entry_count").alias("count")), age=age_years
    )
    # Cast to decimal so that sums are deterministic regardless of row order.
    daily_mean = avg("count").cast("decimal(18, 4)")
    baselines = (
        daily_totals.groupBy((col("age") - 1).alias("age"))
        .agg(daily_mean.alias("base"), count("*").alias("active_days"))
        .filter(col("active_days") > DAYS_PER_YEAR / 2)
    )
    return (
        daily_totals.join(baselines, "age")
        .groupBy(_seasonal_bucket().alias("time_of_year"))
        .agg(
            smoothed_ratio(F.sum("count"), F.sum("base").cast("double"), 1).alias(
                "season"
            )
        )
    )


def _seasonal_bucket() -> Column:
    """Bucket dates by month and seven-day block, so a full bucket contains each weekday once."""
    return month("Data") * 10 + quotient(F.day("Data") - 1, 7)
