"""Numbers, keys and labels for the week, month, quarter and fiscal year containing a date.

A *key* is human-readable and sorts chronologically, such as 202410. An *index* numbers periods
consecutively, so the previous period is found by subtracting 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    concat,
    datediff,
    dayofweek,
    extract,
    least,
    lit,
    make_date,
    pmod,
    substring,
    trunc,
    weekday,
    weekofyear,
    when,
)

from folhinha.functions.constants import name_at
from folhinha.functions.numbers import flag, quotient

ColumnOrName = Column | str

ABBREVIATION_LENGTH = 3


def calendar_horizon(as_of_date: ColumnOrName, future_years: Column | int) -> Column:
    """Return the calendar's end date: 31 December, ``future_years`` after the as-of year."""
    return make_date(F.year(as_of_date) + future_years, lit(12), lit(31))


def day_count(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the days from ``start`` to ``end``, inclusive."""
    return datediff(end, start) + 1


def weekday_count(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Count the weekdays (Monday to Friday) from ``start`` to ``end``, inclusive."""
    weeks = quotient(datediff(trunc(end, "week"), trunc(start, "week")), 7).cast("int")
    max_days = lit(5)
    return (
        weeks * 5 + least(weekday(end) + 1, max_days) - least(weekday(start), max_days)
    )


def weekday_number(day: ColumnOrName, rule: str = "monday_first") -> Column:
    """Return the day of the week (1 to 7), starting on Monday, or Sunday for ``sunday_first``."""
    return dayofweek(day) if rule == "sunday_first" else weekday(day) + 1


def iso_year(day: ColumnOrName) -> Column:
    """Return the ISO 8601 week-numbering year."""
    return extract(lit("YEAROFWEEK"), day)


def week_key(day: ColumnOrName) -> Column:
    """Return the week key: ISO year * 100 + ISO week."""
    return iso_year(day) * 100 + weekofyear(day)


def month_key(day: ColumnOrName) -> Column:
    """Return the month key: year * 100 + month."""
    return F.year(day) * 100 + F.month(day)


def quarter_key(day: ColumnOrName) -> Column:
    """Return the quarter key: year * 100 + calendar quarter."""
    return F.year(day) * 100 + F.quarter(day)


def month_index(day: ColumnOrName) -> Column:
    """Return the sequential month index: year * 12 + month."""
    return F.year(day) * 12 + F.month(day)


def fiscal_quarter_start(day: ColumnOrName, start_month: Column | int) -> Column:
    """Return the first day of the fiscal quarter."""
    return add_months(trunc(day, "month"), -pmod(F.month(day) - start_month, lit(3)))


def fiscal_year(day: ColumnOrName, start_month: Column | int) -> Column:
    """Return the calendar year in which the date's fiscal year starts."""
    return F.year(day) - flag(F.month(day) < start_month)


def fiscal_month(day: ColumnOrName, start_month: Column | int) -> Column:
    """Return the fiscal month number, from 1 to 12."""
    return pmod(F.month(day) - start_month, lit(12)) + 1


def fiscal_year_label(
    day: ColumnOrName, start_month: Column | int, style: str = "uniform"
) -> Column:
    """Format the fiscal year as ``2024-2025``, or as a single year if it starts in January.

    The legacy ``split`` style always includes two years, separated by a slash in the months
    before the start month.
    """
    start_year = fiscal_year(day, start_month)
    start_label = start_year.cast("string")
    end_label = (start_year + 1).cast("string")
    if style == "split":
        return concat(
            start_label, when(F.month(day) < start_month, "/").otherwise("-"), end_label
        )
    range_label = concat(start_label, lit("-"), end_label)
    return when(lit(start_month) == 1, start_label).otherwise(range_label)


def fiscal_quarter_label(fiscal_month_number: Column) -> Column:
    """Return the fiscal quarter label, from ``T1`` (fiscal months 1 to 3) to ``T4``."""
    return name_at((f"T{month // 3 + 1}" for month in range(12)), fiscal_month_number)


def week_label(week: Column, year: Column) -> Column:
    """Format a week as ``S01-2025``."""
    return concat(
        name_at((f"S{n:02d}-" for n in range(1, 54)), week), year.cast("string")
    )


def month_label(abbreviated_name: Column, year: Column) -> Column:
    """Format a month as ``Out/24``. Labels repeat every 100 years."""
    year_suffixes = (f"/{n:02d}" for n in range(100))
    return concat(abbreviated_name, name_at(year_suffixes, F.abs(year) % 100, first=0))


def quarter_label(quarter: Column, year: Column) -> Column:
    """Format a calendar quarter as ``T4-2024``."""
    return concat(name_at(("T1-", "T2-", "T3-", "T4-"), quarter), year.cast("string"))


def iso_date(day: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``. Equivalent to a string cast, at a third of the cost."""
    year = F.year(day)
    month = name_at((f"-{n:02d}-" for n in range(1, 13)), F.month(day))
    day_of_month = name_at((f"{n:02d}" for n in range(1, 32)), F.day(day))
    formatted = concat(year.cast("string"), month, day_of_month)
    return when(year.between(1000, 9999), formatted).otherwise(day.cast("string"))


def short_date(day: ColumnOrName) -> Column:
    """Format a date as ``M/d/yyyy``, concatenating its parts to avoid time zone conversion."""
    month, day_of_month, year = (
        part(day).cast("string") for part in (F.month, F.day, F.year)
    )
    return concat(month, lit("/"), day_of_month, lit("/"), year)


def abbreviation(name: Column) -> Column:
    """Return the first three characters of a name."""
    return substring(name, 1, ABBREVIATION_LENGTH)
