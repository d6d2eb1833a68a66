"""Expressions that compute the date of Easter Sunday."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_add,
    datediff,
    lit,
    make_date,
    next_day,
    pmod,
)

from folhinha.functions.numbers import quotient

# The years for which the Gregorian rule is defined.
SUPPORTED_YEAR_BOUNDS = (1583, 4099)

# Day offsets from Easter that stay within the same year under either rule.
SAME_YEAR_OFFSETS = range(-80, 241)

# Day 0 for spreadsheet serial dates.
SPREADSHEET_EPOCH = date(1899, 12, 30)


def easter_date(year: Column, rule: str = "gregorian") -> Column:
    """Return Easter Sunday using the ``gregorian`` rule or the legacy ``ceiling`` approximation."""
    if rule == "gregorian":
        return _gregorian_easter(year)
    if rule == "ceiling":
        return _ceiling_easter(year)
    raise ValueError(f"unknown Easter rule {rule!r}")


def _gregorian_easter(year: Column) -> Column:
    """Return the Sunday after the paschal full moon, using the Gauss-Lichtenberg formula."""
    century = quotient(year, 100)
    lunar_cycle = year % 19
    century_shift = quotient(century * 3 + 3, 4) - quotient(century * 8 + 13, 25)
    moon_offset = (lunar_cycle * 19 + century_shift + 15) % 30
    days_after_equinox = moon_offset - quotient(
        moon_offset + quotient(lunar_cycle, 11), 29
    )
    equinox = make_date(year, lit(3), lit(21))
    return next_day(date_add(equinox, days_after_equinox.cast("int")), "Sunday")


def _ceiling_easter(year: Column) -> Column:
    """Approximate Easter with the spreadsheet formula, rounding up instead of to the nearest week.

    The week number is ``april_first_serial / 7 + 0.14 * moon_offset``, written here over the
    common denominator 350 so that the ceiling is exact.
    """
    epoch = lit(SPREADSHEET_EPOCH)
    april_first_serial = datediff(make_date(year, lit(4), lit(1)), epoch)
    moon_offset = pmod(year % 19 * 19 - 7, lit(30))
    week = ceil((april_first_serial * 50 + moon_offset * 49) / 350).cast("int")
    return date_add(epoch, week * 7 - 6)
