"""Fact feed checks for calendar coverage, missing days and late-arriving entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    get,
    lag,
    lead,
    sort_array,
    to_date,
    when,
)

from folhinha.functions.periods import month_key
from folhinha.operators.calendar import Calendar
from folhinha.operators.numbering import (
    business_day_at,
    business_days_before,
    business_days_through,
    numbered,
)
from folhinha.operators.specs import check_specs, in_span
from folhinha.operators.totals import (
    rollup_aggregates,
    daily_totals,
    entry_aggregates,
    total,
)
from folhinha.operators.unit_calendars import UnitCalendars


def coverage_audit(entries: DataFrame, specs: DataFrame) -> DataFrame:
    """Aggregate each unit's entries by calendar coverage: covered, or the reason they are not.

    ``earliest_day`` and ``latest_day`` give the date range the calendar would need to cover them.
    """
    day = col("Data")
    coverage = (
        when(col("accepted").isNull(), "no_spec")
        .when(~col("accepted"), "rejected_spec")
        .when(day.isNull(), "no_date")
        .when(day < col("first_day"), "before")
        .when(day > col("last_day"), "after")
        .otherwise("covered")
    )
    return (
        daily_totals(entries, "calendar_id")
        .join(check_specs(specs), "calendar_id", "left")
        .groupBy("calendar_id", coverage.alias("coverage"))
        .agg(
            *rollup_aggregates(),
            F.min(day).alias("earliest_day"),
            F.max(day).alias("latest_day"),
            count(day).cast("int").alias("distinct_days"),
        )
    )


def silent_business_days(entries: DataFrame, calendars: UnitCalendars) -> DataFrame:
    """Find gaps of consecutive business days without entries between a unit's active days.

    Gaps are derived from adjacent active days, so the missing days are never enumerated. An active
    non-business day does not split a gap; it only matters as the unit's first or last active day.
    """
    day = col("Data")
    days_before = col("before")
    days_through = col("through")
    unit_window = Window.partitionBy("calendar_id").orderBy(day)
    is_first_or_last = (
        lag(day).over(unit_window).isNull() | lead(day).over(unit_window).isNull()
    )
    return (
        entries.select("calendar_id", to_date("booked_at").alias("Data"))
        .distinct()
        .join(numbered(calendars.books()).hint("merge"), "calendar_id")
        .filter(in_span(day))
        .withColumns(
            {"before": business_days_before(day), "through": business_days_through(day)}
        )
        .withColumns(
            {
                "previous": business_day_at(days_before - 1),
                "next": business_day_at(days_through),
            }
        )
        .withColumn("ends_runs", (days_through > days_before) | is_first_or_last)
        .filter("ends_runs")
        .select(
            "calendar_id",
            col("next").alias("first_day"),
            lead("previous").over(unit_window).alias("last_day"),
            (lead(days_before).over(unit_window) - days_through).alias("silent_days"),
        )
        .filter(col("silent_days") > 0)
    )


def late_after_close(
    entries: DataFrame, calendar: Calendar, closing_day: int = 5
) -> DataFrame:
    """Count and total deduplicated entries received after month-end close, per unit and month.

    A month closes on business day number ``closing_day`` of the following month.
    """
    prior_month = month_key(add_months("Data", -1))
    close_dates = (
        calendar.days("E_DiaUtil")
        .filter(col("E_DiaUtil") == 1)
        .groupBy(prior_month.alias("MesAnoNum"))
        .agg(get(sort_array(collect_list("Data")), closing_day - 1).alias("close_day"))
    )
    distinct_entries = (
        calendar.covered(entries, "booked_at")
        .select(
            "entry_id",
            "calendar_id",
            "amount_cents",
            month_key("Data").alias("MesAnoNum"),
            to_date("received_at").alias("received_day"),
        )
        .distinct()
    )
    is_late = col("received_day") > col("close_day")
    return (
        distinct_entries.join(broadcast(close_dates), "MesAnoNum", "left")
        .groupBy("calendar_id", "MesAnoNum", "close_day")
        .agg(
            *entry_aggregates(),
            count_if(is_late).alias("late_count"),
            total("amount_cents", where=is_late).alias("late_cents"),
        )
    )
