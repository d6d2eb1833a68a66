"""Predefined queries for due dates, lead times, billing and accruals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import datediff

from folhinha.operators.calendar import Calendar
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.scheduling import business_days, ranges, targets
from folhinha.sources.inputs import read_input, read_inputs
from folhinha.spec import ORDER_HISTORY_SPEC


def business_days_between(spark: SparkSession, folder: str) -> DataFrame:
    """Count the business days, weekend days and weekday holidays in each service period."""
    periods = read_input(spark, folder, "date_ranges")
    day_counts = business_days.business_days_between(
        periods, UnitCalendars.read(spark, folder)
    )
    return day_counts.select(
        "range_id", "day_count", "business_days", "weekend_days", "holiday_days"
    )


def add_business_days(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entry's due date, treating its term as business days in its unit's calendar."""
    entries = read_input(spark, folder, "ledger_entries")
    calendars = UnitCalendars.read(spark, folder)
    due_dates = business_days.add_business_days(
        entries, "booked_at", "term_days", calendars
    )
    return due_dates.select(
        "entry_id", "due_day", datediff("due_day", "booked_at").alias("calendar_days")
    )


def maturity_ladder(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket each unit's receivables as due within a business week, month or quarter, or later."""
    entries = read_input(spark, folder, "ledger_entries")
    return business_days.maturity_ladder(entries, UnitCalendars.read(spark, folder))


def roll_due_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each entry's due date in calendar days and apply three date rolling conventions."""
    entries = read_input(spark, folder, "ledger_entries")
    rolled_dates = business_days.roll_due_dates(
        entries, "booked_at", "term_days", Calendar(spark)
    )
    return rolled_dates.select(
        "entry_id",
        "due_day",
        "following_day",
        "preceding_day",
        "modified_following_day",
    )


def business_hours_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the time within business hours between each entry's booking and receipt."""
    entries = read_input(spark, folder, "ledger_entries")
    calendar = Calendar(spark)
    elapsed_times = business_days.business_hours_elapsed(
        entries, "booked_at", "received_at", calendar
    )
    return elapsed_times.select("entry_id", "business_seconds")


def ship_lead_business_days(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize shipping lead time in business days, by fiscal year and order priority."""
    orders, line_items = read_inputs(spark, folder, "orders", "lineitem")
    return business_days.ship_lead_business_days(
        orders, line_items, Calendar(spark, ORDER_HISTORY_SPEC)
    )


def monthly_billing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """Generate the monthly billing and payment dates for each service period."""
    periods = read_input(spark, folder, "date_ranges")
    return ranges.monthly_billing_schedule(periods, Calendar(spark))


def prorate_ranges_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Prorate each service period's amount across its months, exact to the cent."""
    return ranges.prorate_by_month(
        read_input(spark, folder, "date_ranges"), Calendar(spark)
    )


def merge_ranges_over_days_off(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each account's contiguous service periods, ignoring weekend and holiday gaps."""
    return ranges.merge_ranges_across_days_off(
        read_input(spark, folder, "date_ranges"), Calendar(spark)
    )


def active_ranges_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count active service periods and accounts per unit and calendar day."""
    periods = read_input(spark, folder, "date_ranges")
    return ranges.count_active_per_day(periods, UnitCalendars.read(spark, folder))


def spread_month_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Allocate each unit's monthly targets across its business days."""
    target_versions = read_input(spark, folder, "month_targets")
    return targets.spread_month_targets(
        target_versions, UnitCalendars.read(spark, folder)
    )
