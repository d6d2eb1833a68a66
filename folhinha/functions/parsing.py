"""Strict parsers for manually entered dates. Invalid input returns null instead of raising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat_ws, date_add, lit, when, year

from folhinha.functions.easter import SPREADSHEET_EPOCH
from folhinha.spec import FIRST_YEAR, LAST_YEAR

# Supported date formats. Unlike $, \z rejects a trailing newline.
DATE_FORMAT_PATTERNS = {
    "iso": r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "day_first": r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z",
    "compact": r"\A[0-9]{8}\z",
    "serial": r"\A[0-9]{5}\z",
}


def parse_iso_date(text: Column) -> Column:
    """Parse a date in strict yyyy-MM-dd format."""
    return when(text.rlike(DATE_FORMAT_PATTERNS["iso"]), text.try_cast("date"))


def detect_date_format(text: Column) -> Column:
    """Return the name of the format that ``text`` matches, without validating the date."""
    return coalesce(
        *(
            when(text.rlike(pattern), name)
            for name, pattern in DATE_FORMAT_PATTERNS.items()
        )
    )


def parse_date(text: Column, date_format: Column) -> Column:
    """Parse ``text`` as a date, using the format returned by ``detect_date_format``."""

    def parse_fixed_width(year_pos: int, month_pos: int, day_pos: int) -> Column:
        fields = (
            text.substr(year_pos, 4),
            text.substr(month_pos, 2),
            text.substr(day_pos, 2),
        )
        return concat_ws("-", *fields).try_cast("date")

    return (
        when(date_format == "iso", text.try_cast("date"))
        .when(date_format == "day_first", parse_fixed_width(7, 4, 1))
        .when(date_format == "compact", parse_fixed_width(1, 5, 7))
        .when(
            date_format == "serial",
            date_add(lit(SPREADSHEET_EPOCH), text.try_cast("int")),
        )
    )


def in_calendar_years(day: Column | str) -> Column:
    """Check whether a date falls within the supported range of calendar start years."""
    return year(day).between(FIRST_YEAR, LAST_YEAR)
