"""Business-day indexes for unit calendars.

Two arrays are added to each unit's book (its single-row calendar definition): the sorted offsets
of its business days, and the cumulative count of business days before each date. Counting or
adding business days then takes two array lookups, regardless of the distance between the dates.
The arrays use 7 bytes per day (1 MB for the longest calendar) and are built after the last shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    concat,
    date_add,
    datediff,
    get,
    lit,
    sequence,
    size,
    sort_array,
    transform,
)

from folhinha.functions.easter import easter_date
from folhinha.functions.rule_book import HolidayRuleSet
from folhinha.operators.calendar import Calendar
from folhinha.operators.unit_calendars import UnitCalendars, holiday_dates

_BYTES_PER_DAY = 7

# Weekend days for each weekday rule, with Monday as 0.
_WEEKENDS = {"monday_first": (5, 6), "sunday_first": (4, 5)}


def numbered(books: DataFrame, weekday_rule: str = "monday_first") -> DataFrame:
    """Add the ``business_offsets`` and ``business_counts`` index arrays to each book."""
    last_offset = datediff("last_day", "first_day")
    day_offsets = sequence(lit(0), last_offset)
    # Extend past the last day so the bounds are ascending even if the calendar has no weekend.
    weekend_offsets = (
        sequence(weekday - F.weekday("first_day"), last_offset + 7, lit(7))
        for weekday in _WEEKENDS[weekday_rule]
    )
    holiday_offsets = transform(
        holiday_dates(col("slots")), lambda day: datediff(day, "first_day")
    )
    business_offsets = array_except(
        day_offsets, concat(*weekend_offsets, holiday_offsets)
    )

    # Each business day increments the cumulative count; each non-business day repeats it.
    increasing_counts = sequence(lit(0), size("business_offsets"))
    repeated_counts = transform(
        array_except(day_offsets, "business_offsets"), lambda offset, i: offset - i
    )
    return books.withColumn("business_offsets", business_offsets).withColumn(
        "business_counts", sort_array(concat(increasing_counts, repeated_counts))
    )


def join_numbered_books(
    facts: DataFrame, calendars: UnitCalendars | Calendar
) -> DataFrame:
    """Left join each fact to its unit's book, including the business-day indexes.

    Books are broadcast if their actual size allows; otherwise skewed units are spread across tasks.
    A single calendar applies to all facts and is added via scalar subqueries, without a shuffle.
    """
    if isinstance(calendars, Calendar):
        book = _build_numbered_book(calendars)
        return facts.withColumns(
            {name: book.select(name).scalar() for name in book.columns}
        )
    return calendars.join_books(facts, numbered, _BYTES_PER_DAY)


def business_days_before(day: Column) -> Column:
    """Count the business days before ``day``, which must be within the calendar."""
    return get("business_counts", datediff(day, "first_day"))


def business_days_through(day: Column) -> Column:
    """Count the business days on or before ``day``, which must be within the calendar."""
    return business_days_before(date_add(day, 1))


def business_day_at(index: Column) -> Column:
    """Return the business day at zero-based ``index``, or null if it is out of range."""
    return date_add("first_day", get("business_offsets", index))


def _build_numbered_book(calendar: Calendar) -> DataFrame:
    spec = calendar.spec
    conventions = calendar.spec.conventions
    years = sequence(lit(spec.start.year), lit(spec.last_day.year))
    book = calendar.spark.range(1, numPartitions=1).select(
        lit(spec.start).alias("first_day"),
        lit(spec.last_day).alias("last_day"),
        HolidayRuleSet.of_spec(spec).slots.alias("slots"),
        transform(years, lambda y: easter_date(y, conventions.easter_rule)).alias(
            "easters"
        ),
    )
    return numbered(book, conventions.weekday_rule).drop("slots", "easters")
