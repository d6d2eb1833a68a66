"""Impact analysis for migrating reports off the legacy conventions or applying holiday edits."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    greatest,
    lit,
    size,
    year,
)

from folhinha.functions.attributes import DayAttributes
from folhinha.functions.grains import YEAR
from folhinha.functions.rule_book import HolidayRuleSet
from folhinha.operators.calendar import Calendar
from folhinha.operators.expansion import split_span
from folhinha.operators.spine import explode_days
from folhinha.operators.totals import daily_totals, entry_aggregates
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.plans.joins import lookup_join
from folhinha.plans.lineage import materialize
from folhinha.plans.partitioning import repartition_for_explode
from folhinha.spec import CalendarSpec

# Maps each difference count to the calendar column it compares.
_COMPARED_COLUMNS = {
    "weekend_diffs": "E_FinalSemana",
    "holiday_diffs": "E_Feriado",
    "business_day_diffs": "E_DiaUtil",
    "week_label_diffs": "SemanaAnoIsoNome",
    "fiscal_label_diffs": "AnoFiscal",
}


def as_written_differences(units: DataFrame, spec: CalendarSpec) -> DataFrame:
    """Count the days on which ``spec`` and its legacy version differ, per unit and year.

    A year's counts depend only on its start date and the fiscal start month, so days are compared
    once per distinct pair rather than once per unit.
    """
    years = split_span(units, "first_day", "last_day", YEAR)
    year_keys = ["year_first", "fiscal_month"]
    distinct_years = repartition_for_explode(
        years.select(*year_keys, "year_last").distinct()
    )
    days = explode_days(distinct_years, "year_first", "year_last")
    day = col("Data")
    corrected, legacy = (
        DayAttributes(
            day,
            fiscal_start_month=col("fiscal_month"),
            holidays=HolidayRuleSet.of_spec(variant_spec),
            conventions=variant_spec.conventions,
        )
        for variant_spec in (spec, spec.as_written())
    )
    legacy_row_count = greatest(size(legacy.holidays.on(day).names()), lit(1))
    counts = {
        "day_count": count("*"),
        **{
            name: count_if(corrected[column] != legacy[column])
            for name, column in _COMPARED_COLUMNS.items()
        },
        "extra_rows": F.sum(legacy_row_count - 1),
    }
    diffs = days.groupBy(*year_keys).agg(
        *(expr.cast("int").alias(name) for name, expr in counts.items())
    )
    return lookup_join(
        years, materialize(diffs, "year-differences"), year_keys, "inner"
    ).select("calendar_id", year("year_first").alias("Ano"), *counts)


def as_written_restatement(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Return monthly totals per unit, grouped by the legacy and corrected business-day flags."""
    legacy_calendar = Calendar(calendar.spark, calendar.spec.as_written())
    legacy_days = legacy_calendar.days("E_DiaUtil").toDF("Data", "written_business_day")
    return (
        calendar.dated(entries, "booked_at", "MesAnoNum", "E_DiaUtil")
        .join(broadcast(legacy_days), "Data")
        .withColumnRenamed("E_DiaUtil", "corrected_business_day")
        .groupBy(
            "calendar_id", "MesAnoNum", "written_business_day", "corrected_business_day"
        )
        .agg(*entry_aggregates())
    )


def rule_change_impact(
    calendars: UnitCalendars, new_rules: DataFrame, entries: DataFrame
) -> DataFrame:
    """Return the days whose holiday name changes under ``new_rules``, with their entry totals.

    Only days that are a holiday under either rule set can differ, so only those are compared.
    """
    join_keys = ["calendar_id", "Data"]
    day = col("Data")
    old_holidays = calendars.named_days().toDF(*join_keys, "old_holiday")
    new_holidays = (
        replace(calendars, rules=new_rules).named_days().toDF(*join_keys, "new_holiday")
    )
    is_changed = ~col("old_holiday").eqNullSafe(col("new_holiday"))
    changed_days = old_holidays.join(new_holidays, join_keys, "full").filter(is_changed)
    business_day_flags = {
        f"{side}_business_day": DayAttributes(day, holidays=col(f"{side}_holiday"))[
            "E_DiaUtil"
        ]
        for side in ("old", "new")
    }
    return (
        changed_days.withColumns(business_day_flags)
        .join(daily_totals(entries, "calendar_id"), join_keys, "left")
        .fillna(0, ["entry_count", "total_cents"])
    )
