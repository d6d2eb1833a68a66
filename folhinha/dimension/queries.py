"""Built-in queries that generate calendars and related tables from a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff, to_date

from folhinha.dimension import derived, localization
from folhinha.functions import attributes, periods
from folhinha.functions.easter import easter_date
from folhinha.operators import holidays, semantic, spine
from folhinha.operators.calendar import build_calendars
from folhinha.operators.hierarchy import UnitHierarchy
from folhinha.operators.rules import check_rules, effective_rules
from folhinha.operators.specs import accepted_units, check_specs
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.sources.inputs import read_input, read_inputs
from folhinha.spec import DEFAULT_FUTURE_YEARS, STANDARD_SPEC

_HOLIDAY_COLUMNS = ("Ano", "rule_order", "Feriado", "Data")
_UNIT_HOLIDAY_COLUMNS = ("calendar_id", "Ano", "Feriado", "rule_kind", "Data")


def check_calendar_specs(spark: SparkSession, folder: str) -> DataFrame:
    """Validate each unit's spec and compute its calendar's date range."""
    return check_specs(read_input(spark, folder, "calendar_specs"))


def check_holiday_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each holiday rule as invalid, superseded by one of the same name, or effective."""
    return check_rules(*read_inputs(spark, folder, "fixed_rules", "movable_rules"))


def inherit_holiday_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each unit's inherited holiday rules, keeping the nearest rule per holiday name."""
    return _read_calendars_with_inherited_rules(spark, folder).rules.select(
        "calendar_id",
        "holiday_name",
        "source_calendar_id",
        "depth",
        "rule_kind",
        "rule_id",
    )


def inherited_holiday_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unit's own and inherited holiday dates with their source unit."""
    holidays_df = _read_calendars_with_inherited_rules(spark, folder).holidays()
    return holidays_df.select(*_UNIT_HOLIDAY_COLUMNS, "source_calendar_id")


def holiday_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 19 standard holidays for each year in the ledger's date range."""
    years = spine.years_spanned(
        read_input(spark, folder, "ledger_entries"), "booked_at"
    )
    return holidays.all_holidays(years, STANDARD_SPEC).select(*_HOLIDAY_COLUMNS)


def fixed_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard fixed-date holidays for each year of the order history."""
    years = _read_order_years(spark, folder)
    return holidays.fixed_holidays(years, STANDARD_SPEC).select(*_HOLIDAY_COLUMNS)


def movable_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Return the standard Easter-based holidays for each year of the order history."""
    years = _read_order_years(spark, folder)
    return holidays.movable_holidays(years, STANDARD_SPEC).select(*_HOLIDAY_COLUMNS)


def all_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Return all standard holidays, tagged fixed or movable, for each year of the order history."""
    years = _read_order_years(spark, folder)
    return holidays.all_holidays(years, STANDARD_SPEC).select(
        *_HOLIDAY_COLUMNS, "rule_kind"
    )


def easter_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Return Easter, its legacy estimate and their difference in days for each ledger year."""
    years = spine.years_spanned(
        read_input(spark, folder, "ledger_entries"), "booked_at"
    )
    return years.select(
        "Ano",
        easter_date(col("Ano")).alias("easter"),
        easter_date(col("Ano"), "ceiling").alias("easter_as_written"),
    ).withColumn("days_late", datediff("easter_as_written", "easter"))


def own_holiday_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unit's own holiday dates for every year of its calendar."""
    holidays_df = UnitCalendars.read(spark, folder).holidays()
    return holidays_df.select(*_UNIT_HOLIDAY_COLUMNS)


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Explode each service period into one row per day."""
    days = spine.date_spine(
        read_input(spark, folder, "date_ranges"), "start_date", "end_date"
    )
    return days.select("range_id", "calendar_id", "Data", "day_index")


def as_of_anchors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current period numbers as of each scheduled run."""
    return _read_run_dates(spark, folder).select(
        "*", *attributes.as_of_anchors(col("today"))
    )


def calendar_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Return the calendar end date for each scheduled run, using the default horizon."""
    last_day = periods.calendar_horizon("today", DEFAULT_FUTURE_YEARS)
    return _read_run_dates(spark, folder).withColumn("last_day", last_day)


def build_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build the 32-column calendar from each unit's spec, using the standard holidays."""
    units = accepted_units(read_input(spark, folder, "calendar_specs"))
    return build_calendars(units, STANDARD_SPEC)


def build_calendar_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Build each unit's calendar using the five legacy conventions, without saving it."""
    units = accepted_units(read_input(spark, folder, "calendar_specs"))
    return build_calendars(units, STANDARD_SPEC.as_written())


def conform_to_model(spark: SparkSession, folder: str) -> DataFrame:
    """Conform each unit's calendar to the reporting model's data types and metadata."""
    return semantic.conform_to_model(
        UnitCalendars.read(spark, folder).table(), ["calendar_id"]
    )


def localized_day_names(spark: SparkSession, folder: str) -> DataFrame:
    """Return localized month and weekday names for each unit and date."""
    specs, locale_names = read_inputs(spark, folder, "calendar_specs", "locale_names")
    return localization.localized_day_names(
        accepted_units(specs, "locale_code"), locale_names
    )


def business_day_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return business-day counts and the previous and next business days per unit and date."""
    return derived.business_day_index(UnitCalendars.read(spark, folder))


def calendar_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Build each unit's week, month, quarter, year and fiscal-year dimensions."""
    return derived.build_calendar_periods(UnitCalendars.read(spark, folder))


def long_breaks_and_bridge_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find each unit's long weekends and bridge days (single business days between days off)."""
    return derived.find_long_breaks_and_bridge_days(UnitCalendars.read(spark, folder))


def shared_business_days(spark: SparkSession, folder: str) -> DataFrame:
    """Count the business days each unit shares with its parent, per month."""
    specs, *rules = read_inputs(
        spark, folder, "calendar_specs", "fixed_rules", "movable_rules"
    )
    calendars = UnitCalendars(
        accepted_units(specs, "parent_id"), effective_rules(*rules)
    )
    return derived.count_shared_business_days(calendars, "parent_id")


def _read_calendars_with_inherited_rules(
    spark: SparkSession, folder: str
) -> UnitCalendars:
    hierarchy = UnitHierarchy(read_input(spark, folder, "calendar_specs"))
    calendars = UnitCalendars.read(spark, folder)
    return UnitCalendars(
        calendars.units, hierarchy.inherit(calendars.rules, by=["holiday_name"])
    )


def _read_order_years(spark: SparkSession, folder: str) -> DataFrame:
    return spine.years_spanned(read_input(spark, folder, "orders"), "o_orderdate")


def _read_run_dates(spark: SparkSession, folder: str) -> DataFrame:
    runs = read_input(spark, folder, "refresh_runs")
    return runs.select("run_id", to_date("run_at").alias("today")).distinct()
