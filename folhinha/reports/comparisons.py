"""Comparisons against the prior period, the prior year or a non-holiday baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    date_add,
    date_sub,
    datediff,
    get,
    greatest,
    inline,
    lag,
    last_day,
    lit,
    struct,
    try_divide,
    when,
    year,
)

from folhinha.functions.constants import constant_array
from folhinha.functions.easter import easter_date
from folhinha.functions.grains import CURRENT_GRAINS, MONTH
from folhinha.functions.numbers import flag
from folhinha.model import CURRENT_LABELS
from folhinha.operators.calendar import Calendar
from folhinha.operators.numbering import (
    business_days_before,
    business_days_through,
    numbered,
)
from folhinha.operators.totals import (
    daily_totals,
    entry_aggregates,
    total,
    with_booking_day,
    filter_to_unit_span,
)
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.operators.windows import value_before
from folhinha.plans.columns import compute_once

_COMPARISON_WEEKS = 4


def iso_week_year_over_year(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare each unit's ISO week totals with the same week number in the prior ISO year.

    ``prior_year_cents`` is null if that week had no entries or did not exist (usual for week 53).
    """
    week_cols = ("SemanaAnoIsoNum", "SemanaAnoIsoNome")
    prior_year = value_before(
        "total_cents", ["calendar_id"], "SemanaAnoIsoNum", distance=100
    )
    return (
        calendar.dated(entries, "booked_at", *week_cols)
        .groupBy("calendar_id", *week_cols)
        .agg(*entry_aggregates())
        .withColumn("prior_year_cents", prior_year)
        .withColumn("change_cents", col("total_cents") - col("prior_year_cents"))
    )


def retail_period_totals(
    entries: DataFrame,
    calendar: Calendar,
    week_pattern: tuple[int, int, int] = (4, 4, 5),
) -> DataFrame:
    """Compare each unit's totals year over year across twelve retail periods of whole ISO weeks.

    Unlike months, these periods contain the same weekdays every year. Week 53 belongs to the last
    period but has no counterpart, so ``comparable_cents`` and ``prior_year_cents`` exclude it.
    """
    if sum(week_pattern) != 13 or min(week_pattern) < 1:
        raise ValueError("the three periods of a quarter must share its 13 weeks")
    period_by_week = [
        period
        for period, length in enumerate(week_pattern * 4, 1)
        for _ in range(length)
    ]
    week = col("SemanaIsoNum")
    period = get(constant_array([*period_by_week, period_by_week[-1]], "INT"), week - 1)
    prior_year = value_before(
        "comparable_cents", ["calendar_id", "retail_period"], "AnoIso", 1
    )
    return (
        calendar.dated(entries, "booked_at", "AnoIso", "SemanaIsoNum")
        .groupBy("calendar_id", "AnoIso", period.alias("retail_period"))
        .agg(
            *entry_aggregates(),
            total("amount_cents", week <= len(period_by_week)).alias(
                "comparable_cents"
            ),
        )
        .withColumn("prior_year_cents", prior_year)
    )


def easter_aligned_totals(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare each unit's daily Easter season totals year over year, by offset from Easter.

    The season runs from the calendar's first movable holiday to its last.
    """
    offsets = [holiday.offset_days for holiday in calendar.spec.movable_holidays] or [0]
    easter = easter_date(col("Ano"), calendar.spec.conventions.easter_rule)
    season_days = (
        calendar.days("Ano")
        .transform(compute_once, easter_offset=datediff("Data", easter))
        .filter(col("easter_offset").between(min(offsets), max(offsets)))
    )
    prior_year = value_before(
        "total_cents", ["calendar_id", "easter_offset"], "Ano", distance=1
    )
    return (
        with_booking_day(entries)
        .join(broadcast(season_days), "Data")
        .groupBy("calendar_id", "Ano", "easter_offset", "Data")
        .agg(*entry_aggregates())
        .withColumn("prior_year_cents", prior_year)
    )


def holiday_effect(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare activity on each holiday and its adjacent days with a same-weekday baseline.

    The baseline is the mean entry count for that weekday over the previous four weeks, excluding
    holidays and days before the first entry.
    """
    calendar_window = Window.partitionBy("calendar_id")
    date_window = calendar_window.orderBy("Data")
    active_day = when(col("entry_count") > 0, col("Data"))
    observed_range = (
        F.min(active_day).over(calendar_window),
        F.max(active_day).over(calendar_window),
    )
    days = (
        calendar.keyed_days("Feriado")
        .join(daily_totals(entries), "Data", "left")
        .fillna(0, ["entry_count", "total_cents"])
        .withColumn("is_observed", col("Data").between(*observed_range))
    )

    non_holiday_count = when(
        col("is_observed") & col("Feriado").isNull(), col("entry_count")
    )
    lagged_counts = (
        lag(non_holiday_count, 7 * weeks).over(date_window)
        for weeks in range(1, _COMPARISON_WEEKS + 1)
    )
    nearby_holidays = (
        struct(
            date_sub("Data", offset).alias("holiday_day"),
            lit(offset).alias("day_offset"),
            lag("Feriado", offset).over(date_window).alias("Feriado"),
        )
        for offset in (-1, 0, 1)
    )
    return (
        days.withColumn("baseline_count", _mean(*lagged_counts))
        .withColumn("near", array(*nearby_holidays))
        .filter("is_observed")
        .select(inline("near"), "entry_count", "total_cents", "baseline_count")
        .filter(col("Feriado").isNotNull())
        .withColumn("lift", try_divide("entry_count", "baseline_count"))
    )


def business_day_pace(entries: DataFrame, calendars: UnitCalendars) -> DataFrame:
    """Compare each unit's month-to-date total with the prior month through the same business day.

    Aligning by business day rather than date adjusts for where weekends and holidays fall.
    ``projected_cents`` extrapolates the month-to-date total from ``elapsed_days`` to ``month_days``.
    """
    day = col("Data")
    today = col("today")
    elapsed_days = col("elapsed_days")
    month_start = MONTH.start(today)
    prior_month_start = MONTH.shift(month_start, -1)
    daily = daily_totals(entries, "calendar_id").withColumnRenamed(
        "calendar_id", "booked_by"
    )
    is_same_unit = col("booked_by") == col("calendar_id")

    # Numbering starts in the prior month, so a business day's number there is its rank in the month.
    two_month_calendars = calendars.between(prior_month_start, last_day(today)).books()
    days_before_month = business_days_before(greatest(month_start, "first_day"))
    day_counts = {
        "elapsed_days": business_days_through(today) - days_before_month,
        "month_days": business_days_through(col("last_day")) - days_before_month,
    }
    is_prior_month_to_date = (day < month_start) & (
        business_days_through(day) <= elapsed_days
    )
    projected_total = try_divide(
        col("current_cents").cast("double") * col("month_days"), elapsed_days
    )
    return (
        numbered(two_month_calendars.filter(today >= col("first_day")))
        .withColumns(day_counts)
        .join(
            daily.hint("merge"),
            is_same_unit & day.between(col("first_day"), today),
            "left",
        )
        .groupBy("calendar_id", "today", *day_counts)
        .agg(
            total("total_cents", where=day >= month_start).alias("current_cents"),
            total("total_cents", where=is_prior_month_to_date).alias("previous_cents"),
        )
        .withColumn("projected_cents", projected_total)
    )


def current_period_scorecard(entries: DataFrame, units: DataFrame) -> DataFrame:
    """Return full-period, period-to-date and prior-period totals for each unit.

    Covers the unit's current day, week, month, quarter and year.
    """
    day = col("Data")
    today = col("today")
    period_start = col("period_start")
    in_year_range = year(day).between(year(today) - 1, year(date_add(today, 6)))
    daily = filter_to_unit_span(
        daily_totals(entries, "calendar_id"), units, one_row_per_day=True
    )
    days = daily.filter(in_year_range).select(
        "calendar_id", "today", "Data", "total_cents"
    )
    # Add a null-date row per unit so that units without entries still get their periods.
    with_all_units = days.unionByName(units.select("calendar_id", "today"), True)
    period_filters = {
        "period_cents": day.between(period_start, col("period_end")),
        "to_date_cents": day.between(period_start, today),
        "previous_cents": (day >= col("previous_start")) & (day < period_start),
    }
    return (
        with_all_units.select("*", inline(_current_periods(today)))
        .groupBy("calendar_id", "period_label", "period_start")
        .agg(
            *(
                total("total_cents", condition).alias(name)
                for name, condition in period_filters.items()
            )
        )
    )


def _current_periods(today: Column) -> Column:
    """Return the five periods containing ``today``, with label, bounds and prior period start."""
    periods = (
        struct(
            lit(CURRENT_LABELS[column]).alias("period_label"),
            grain.shift(grain.start(today), -1).alias("previous_start"),
            grain.start(today).alias("period_start"),
            grain.end(grain.start(today)).alias("period_end"),
        )
        for column, grain in CURRENT_GRAINS.items()
    )
    return array(*periods)


def _mean(*values: Column) -> Column:
    """Return the row-wise mean of ``values``, ignoring nulls."""
    return try_divide(
        sum(coalesce(value, lit(0)) for value in values),
        sum(flag(value.isNotNull()) for value in values),
    )
