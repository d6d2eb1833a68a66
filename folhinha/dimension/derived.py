"""Business-day indexes, period dimensions, long weekends and shared business days per unit.

Each table is generated from one row per unit, which avoids sorting or shuffling day-level rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    size,
    weekday,
    when,
)

from folhinha.functions.constants import select_by_key
from folhinha.functions.grains import MONTH, QUARTER, WEEK, YEAR
from folhinha.functions.periods import day_count, fiscal_year, month_key
from folhinha.operators.numbering import (
    business_day_at,
    business_days_before,
    business_days_through,
    numbered,
)
from folhinha.operators.spine import explode_days
from folhinha.operators.unit_calendars import (
    UnitCalendars,
    book_attributes,
    rule_book,
    with_prefix,
)
from folhinha.plans.joins import lookup_join
from folhinha.plans.partitioning import repartition_for_explode

# Period type -> (grain, key column, label column). Keys and labels come from the period start date.
_PERIODS = {
    "week": (WEEK, "SemanaAnoIsoNum", "SemanaAnoIsoNome"),
    "month": (MONTH, "MesAnoNum", "MesAnoNome"),
    "quarter": (QUARTER, "TrimestreAnoNum", "TrimestreAnoNome"),
    "year": (YEAR, "Ano", "Ano"),
    "fiscal_year": (YEAR, "Ano", "AnoFiscal"),
}


def business_day_index(calendars: UnitCalendars) -> DataFrame:
    """Return each date with its business-day counts and its previous and next business days.

    ``running_number`` and ``month_number`` are inclusive running counts from the start of the
    calendar and the month, respectively. ``month_remaining`` counts the rest of the month.
    """
    day = col("Data")
    count_before = business_days_before(day)
    count_through = business_days_through(day)
    count_before_month = business_days_before(greatest(MONTH.start(day), "first_day"))
    return explode_days(numbered(calendars.books()), "first_day", "last_day").select(
        "calendar_id",
        "Data",
        (count_through - count_before).alias("E_DiaUtil"),
        count_through.alias("running_number"),
        (count_through - count_before_month).alias("month_number"),
        (business_days_through(F.last_day(day)) - count_through).alias(
            "month_remaining"
        ),
        business_day_at(count_before - 1).alias("previous_business_day"),
        business_day_at(count_through).alias("next_business_day"),
    )


def build_calendar_periods(calendars: UnitCalendars) -> DataFrame:
    """Build each unit's weeks, months, quarters, years and fiscal years with bounds and day counts.

    These are the dimensions for fact tables at period grain. Periods are clipped to the calendar's
    date range, so the first and last ones may be partial.
    """
    grain_col = col("grain")
    first_start = col("opening")
    start = col("start")
    grains = {name: grain for name, (grain, _, _) in _PERIODS.items()}
    first_starts = {
        name: grain.start(col("first_day")) for name, grain in grains.items()
    }
    first_fiscal_year = fiscal_year("first_day", col("fiscal_month"))
    first_starts["fiscal_year"] = make_date(first_fiscal_year, "fiscal_month", lit(1))
    last_day = col("last_day")
    steps = {
        name: grain.steps_between(first_start, last_day)
        for name, grain in grains.items()
    }
    starts = {
        name: grain.shift(first_start, col("step")) for name, grain in grains.items()
    }
    end = select_by_key(
        grain_col, {name: grain.end(start) for name, grain in grains.items()}
    )
    periods = (
        numbered(calendars.books())
        .withColumn("grain", explode(lit(list(_PERIODS))))
        .withColumn("opening", select_by_key(grain_col, first_starts))
        .withColumn("step", explode(sequence(lit(0), select_by_key(grain_col, steps))))
        .withColumn("start", select_by_key(grain_col, starts))
        .withColumns(
            {"first": greatest(start, "first_day"), "last": least(end, "last_day")}
        )
    )

    attributes = book_attributes(start)
    first = col("first")
    last = col("last")
    keys = {name: attributes[key] for name, (_, key, _) in _PERIODS.items()}
    labels = {
        name: attributes[label].cast("string")
        for name, (_, _, label) in _PERIODS.items()
    }
    count_before = business_days_before(first)
    count_through = business_days_through(last)
    return periods.select(
        "calendar_id",
        "grain",
        select_by_key(grain_col, keys).alias("period_key"),
        select_by_key(grain_col, labels).alias("period_label"),
        first.alias("first_day"),
        last.alias("last_day"),
        day_count(first, last).alias("day_count"),
        (count_through - count_before).alias("business_days"),
        when(count_through > count_before, business_day_at(count_before)).alias(
            "first_business_day"
        ),
        when(count_through > count_before, business_day_at(count_through - 1)).alias(
            "last_business_day"
        ),
    )


def find_long_breaks_and_bridge_days(
    calendars: UnitCalendars, min_break_days: int = 3
) -> DataFrame:
    """Find each unit's long breaks and bridge days (single business days between two days off).

    ``span_kind`` is ``break`` or ``bridge``. ``holiday_days`` includes holidays on a weekend.
    """

    def get_preceding_break(index: Column) -> tuple[Column, Column]:
        """Return the bounds of the break before a business day; start > end if there is none."""
        start = coalesce(date_add(business_day_at(index - 1), 1), "first_day")
        return start, coalesce(date_sub(business_day_at(index), 1), "last_day")

    index = col("place")
    is_break = col("span_kind") == "break"
    break_start, break_end = get_preceding_break(index)
    is_long_break = day_count(break_start, break_end) >= min_break_days
    is_bridge_day = business_day_at(index).isNotNull() & (
        day_count(*get_preceding_break(index + 1)) > 0
    )
    spans = (
        numbered(calendars.books())
        .withColumn("place", explode(sequence(lit(0), size("business_offsets"))))
        .filter(break_start <= break_end)
        .withColumn("span_kind", explode(lit(["break", "bridge"])))
        .filter(when(is_break, is_long_break).otherwise(is_bridge_day))
        .withColumns(
            {
                "first_day": when(is_break, break_start).otherwise(
                    business_day_at(index)
                ),
                "last_day": when(is_break, break_end).otherwise(business_day_at(index)),
            }
        )
    )
    holiday_offsets = F.filter(
        sequence(lit(0), datediff("last_day", "first_day")),
        lambda offset: rule_book().on(date_add("first_day", offset)).exist,
    )
    return spans.select(
        "calendar_id",
        "first_day",
        "last_day",
        "span_kind",
        day_count("first_day", "last_day").alias("day_count"),
        size(holiday_offsets).alias("holiday_days"),
    )


def count_shared_business_days(calendars: UnitCalendars, partner_col: str) -> DataFrame:
    """Count, per unit and month, the business days shared with a partner or exclusive to either.

    Transfers between two units settle only on shared business days. ``partner_col`` is the unit
    column holding the partner's ``calendar_id``. Only dates covered by both calendars are counted.
    """
    unit_rules = calendars.books()
    partner_rules = with_prefix(unit_rules, "partner_").withColumnRenamed(
        "calendar_id", partner_col
    )
    pairs = lookup_join(unit_rules, partner_rules, [partner_col], "inner")
    overlap_start = greatest("first_day", "partner_first_day")
    overlap_end = least("last_day", "partner_last_day")
    day = col("Data")
    unit_open, partner_open = (
        ~rule_book(prefix).on(day).exist for prefix in ("", "partner_")
    )
    conditions = {
        "shared_days": unit_open & partner_open,
        "own_days": unit_open & ~partner_open,
        "partner_days": ~unit_open & partner_open,
    }
    return (
        explode_days(
            repartition_for_explode(
                pairs.filter(overlap_start <= overlap_end), "calendar_id"
            ),
            overlap_start,
            overlap_end,
        )
        .filter(weekday(day) < 5)
        .groupBy("calendar_id", partner_col, month_key(day).alias("MesAnoNum"))
        .agg(
            *(
                count_if(condition).cast("int").alias(name)
                for name, condition in conditions.items()
            )
        )
    )
