"""Derive calendar attributes directly on fact rows for any year, without a published calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, to_date, trim, when, year

from folhinha.functions.attributes import DayAttributes
from folhinha.functions.easter import SUPPORTED_YEAR_BOUNDS
from folhinha.functions.parsing import detect_date_format, in_calendar_years, parse_date
from folhinha.model import CURRENT_LABELS, HOLIDAY_COLUMNS
from folhinha.operators.calendar import select_by_spec
from folhinha.plans.joins import lookup_join
from folhinha.spec import DEFAULT_FISCAL_START_MONTH, STANDARD_SPEC, CalendarSpec

FISCAL_COLUMNS = (
    "AnoFiscal",
    "MesFiscalNum",
    "TrimestreFiscal",
    "MesFiscalNome",
    "MesFiscalNomeAbrev",
)


def with_day_columns(
    facts: DataFrame, date_col: str, *columns: str, spec: CalendarSpec = STANDARD_SPEC
) -> DataFrame:
    """Add the requested calendar columns using the rules in ``spec``, ignoring its date range.

    If any holiday column is requested, all added columns are null for years outside the range
    supported by the Gregorian Easter calculation.
    """
    df, day = facts, to_date(date_col)
    if HOLIDAY_COLUMNS.intersection(columns):
        df = facts.withColumn(
            "_day", when(year(day).between(*SUPPORTED_YEAR_BOUNDS), day)
        )
        day = col("_day")
    return select_by_spec(df, facts.columns, day, columns, spec, SUPPORTED_YEAR_BOUNDS)


def with_unit_fiscal_periods(
    facts: DataFrame, date_col: str, specs: DataFrame
) -> DataFrame:
    """Add fiscal columns using each unit's start month; null for unknown units or invalid months."""
    start_month = coalesce("fiscal_start_month", lit(DEFAULT_FISCAL_START_MONTH))
    units = specs.filter(start_month.between(1, 12)).select(
        "calendar_id", start_month.alias("_start_month")
    )
    start_month = col("_start_month")
    day = when(start_month.isNotNull(), to_date(date_col))
    attributes = DayAttributes(day, fiscal_start_month=start_month)
    return lookup_join(facts, units, ["calendar_id"]).select(
        *facts.columns, *attributes.columns(*FISCAL_COLUMNS)
    )


def with_unit_current_labels(
    facts: DataFrame, date_col: str, specs: DataFrame
) -> DataFrame:
    """Add the five current-period labels relative to each unit's as-of date."""
    units = specs.select("calendar_id", to_date("as_of").alias("_today"))
    attributes = DayAttributes(to_date(date_col), today=col("_today"))
    return lookup_join(facts, units, ["calendar_id"]).select(
        *facts.columns, *attributes.columns(*CURRENT_LABELS)
    )


def with_parsed_date(facts: DataFrame, text_col: str, date_col: str) -> DataFrame:
    """Parse manually entered dates into ``date_col`` and record their format in ``date_form``.

    ``date_form`` names a format in ``DATE_FORMAT_PATTERNS``, or is ``missing`` or ``invalid``,
    in which case the date is null.
    """
    text = trim(text_col)
    date_format = col("date_form")
    parsed_date = col(date_col)
    is_valid = in_calendar_years(parsed_date)
    format_label = (
        when(is_valid, date_format).when(text != "", "invalid").otherwise("missing")
    )
    return (
        facts.withColumn("date_form", detect_date_format(text))
        .withColumn(date_col, parse_date(text, date_format))
        .withColumns({"date_form": format_label, date_col: when(is_valid, parsed_date)})
    )
