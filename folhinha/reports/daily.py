"""Daily time series per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    convert_timezone,
    count_if,
    lag,
    last,
    lit,
    to_date,
    trunc,
    when,
)

from folhinha.functions.periods import fiscal_year
from folhinha.functions.zones import iana_zones
from folhinha.operators.specs import in_span
from folhinha.operators.totals import daily_totals, entry_aggregates
from folhinha.operators.unit_calendars import UnitCalendars, measure_on_day
from folhinha.operators.windows import running_window
from folhinha.plans.columns import compute_once
from folhinha.plans.joins import lookup_join


def dense_daily_totals(entries: DataFrame, calendars: UnitCalendars) -> DataFrame:
    """Return each unit's daily totals through its as-of date, zero-filling days without entries.

    ``last_active_day`` is the most recent date with entries, or null before the first such date.
    """
    calendars_to_date = calendars.between(col("first_day"), col("today"))
    last_active_day = col("latest.Data")
    return calendars_to_date.carry_forward(
        daily_totals(entries, "calendar_id"), "E_DiaUtil"
    ).select(
        "calendar_id",
        "Data",
        "E_DiaUtil",
        *(measure_on_day(name).alias(name) for name in ("entry_count", "total_cents")),
        when(in_span(last_active_day), last_active_day).alias("last_active_day"),
    )


def local_day_totals(
    entries: DataFrame, specs: DataFrame, calendars: UnitCalendars
) -> DataFrame:
    """Aggregate entries by unit and local date. Missing or unknown time zones default to UTC.

    ``shifted_count`` is the number of entries whose local date differs from their UTC date.
    """
    zones = broadcast(iana_zones(entries.sparkSession))
    entries_with_zone = lookup_join(
        entries, specs.select("calendar_id", "time_zone"), ["calendar_id"], "inner"
    )
    local_time = convert_timezone(lit("UTC"), col("zone_id"), "booked_at")
    local_day = to_date(coalesce(local_time, "booked_at"))
    totals = (
        compute_once(entries_with_zone.join(zones, "time_zone", "left"), Data=local_day)
        .groupBy("calendar_id", "Data")
        .agg(
            *entry_aggregates(),
            count_if(col("Data") != to_date("booked_at")).alias("shifted_count"),
        )
    )
    return calendars.days_of(totals, "E_DiaUtil").select(
        "calendar_id",
        "Data",
        "E_DiaUtil",
        "entry_count",
        "total_cents",
        "shifted_count",
    )


def period_to_date_totals(entries: DataFrame, units: DataFrame) -> DataFrame:
    """Return WTD, MTD, QTD, YTD and fiscal YTD totals for each unit and day with entries.

    All five are derived from one running total minus its value at the start of the period, which
    requires one sort instead of five.
    """
    day = col("Data")
    cents = col("total_cents")
    running_total = col("running_cents")
    days = (
        daily_totals(entries, "calendar_id")
        .join(units, "calendar_id")
        .filter(in_span(day))
    )
    periods = {name: trunc(day, name) for name in ("week", "month", "quarter", "year")}
    periods["fiscal_year"] = fiscal_year(day, col("fiscal_month"))

    unit_window = Window.partitionBy("calendar_id").orderBy(day)
    cumulative_window = running_window("calendar_id", order=day)
    with_period_flags = days.select(
        "*",
        F.sum(cents).over(cumulative_window).alias("running_cents"),
        *(
            (~period.eqNullSafe(lag(period).over(unit_window))).alias(f"opens_{name}")
            for name, period in periods.items()
        ),
    )
    opening_totals = {
        name: last(
            when(col(f"opens_{name}"), running_total - cents), ignorenulls=True
        ).over(cumulative_window)
        for name in periods
    }
    return with_period_flags.select(
        "calendar_id",
        "Data",
        cents.alias("day_cents"),
        *(
            (running_total - opening).alias(f"{name}_cents")
            for name, opening in opening_totals.items()
        ),
    )
