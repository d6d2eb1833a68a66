"""Predefined report queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, to_date

from folhinha.operators import semantic
from folhinha.operators.calendar import Calendar
from folhinha.operators.specs import accepted_units
from folhinha.operators.totals import entry_aggregates, total
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.reports import accounts, comparisons, daily, filters, fiscal, labels
from folhinha.sources.inputs import read_input
from folhinha.spec import ORDER_HISTORY_SPEC


def orders_by_fiscal_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return order count and revenue per fiscal quarter, for business and non-business days."""
    group_cols = ["AnoFiscal", "TrimestreFiscal", "E_DiaUtil"]
    orders = read_input(spark, folder, "orders")
    with_calendar = Calendar(spark, ORDER_HISTORY_SPEC).attach(
        orders, "o_orderdate", *group_cols
    )
    measures = [count("*").alias("order_count"), total("o_totalprice").alias("revenue")]
    return semantic.summarize_by_calendar(with_calendar, group_cols, measures)


def summarize_by_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals per fiscal month, day of week and channel, with each label's sort key."""
    group_cols = ["AnoFiscal", "MesFiscalNome", "DiaSemanaNome"]
    daily_df = (
        _entries(spark, folder)
        .groupBy(to_date("booked_at").alias("day"), "channel")
        .agg(*entry_aggregates(), total("quantity").alias("total_quantity"))
    )
    with_calendar = Calendar(spark).attach(
        daily_df, "day", *group_cols, "MesFiscalNum", "DiaSemanaNum"
    )
    return semantic.summarize_by_calendar(with_calendar, [*group_cols, "channel"])


def sort_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for all 14 sortable label columns in chronological, not alphabetical, order."""
    return labels.totals_by_label(_entries(spark, folder), Calendar(spark))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per fiscal quarter and day type."""
    return labels.amount_quantiles(_entries(spark, folder), Calendar(spark))


def saved_filter_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals for each saved report filter, with a status explaining empty results."""
    saved_filters = read_input(spark, folder, "saved_filters")
    calendars = UnitCalendars.read(spark, folder)
    return filters.saved_filter_totals(
        saved_filters, _entries(spark, folder), calendars
    )


def dense_daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each unit's gap-filled daily totals through its as-of date."""
    return daily.dense_daily_totals(
        _entries(spark, folder), UnitCalendars.read(spark, folder)
    )


def local_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return totals per unit and local date, with a count of entries whose UTC date differs."""
    specs = read_input(spark, folder, "calendar_specs")
    return daily.local_day_totals(
        _entries(spark, folder), specs, UnitCalendars.read(spark, folder)
    )


def period_to_date_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return week-, month-, quarter-, year- and fiscal-year-to-date totals per unit and day."""
    return daily.period_to_date_totals(
        _entries(spark, folder), _read_accepted_units(spark, folder)
    )


def iso_week_year_over_year(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each unit's ISO week totals year over year."""
    return comparisons.iso_week_year_over_year(_entries(spark, folder), Calendar(spark))


def retail_period_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each unit's 4-4-5 retail period totals year over year."""
    return comparisons.retail_period_totals(_entries(spark, folder), Calendar(spark))


def easter_aligned_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the Carnival to Corpus Christi season year over year, by offset from Easter."""
    return comparisons.easter_aligned_totals(_entries(spark, folder), Calendar(spark))


def holiday_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Compare activity on and around each holiday with the preceding weeks."""
    return comparisons.holiday_effect(_entries(spark, folder), Calendar(spark))


def business_day_pace(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each unit's month-to-date total with the prior month at the same business day."""
    return comparisons.business_day_pace(
        _entries(spark, folder), UnitCalendars.read(spark, folder)
    )


def current_period_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Every unit's five current periods, each beside the one before it."""
    return comparisons.current_period_scorecard(
        _entries(spark, folder), _read_accepted_units(spark, folder)
    )


def month_over_prior_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each account's monthly totals month over month and year over year."""
    return accounts.month_over_prior_periods(_entries(spark, folder), Calendar(spark))


def rolling_business_day_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each account's rolling totals over the trailing 20 business days."""
    return accounts.rolling_business_day_totals(
        _entries(spark, folder), Calendar(spark)
    )


def month_end_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly closing and mean balances per account, forward-filling inactive months."""
    return accounts.month_end_balances(_entries(spark, folder), Calendar(spark))


def fiscal_month_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot totals to one row per account and fiscal year, with a column for each month."""
    return accounts.fiscal_month_matrix(_entries(spark, folder), Calendar(spark))


def fiscal_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the accounts in each fiscal quarter cohort that are active in each later quarter."""
    return accounts.fiscal_cohort_retention(_entries(spark, folder), Calendar(spark))


def fiscal_hierarchy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return drill-down totals and distinct account counts from unit to fiscal month."""
    return fiscal.fiscal_hierarchy_totals(
        _entries(spark, folder), _read_accepted_units(spark, folder)
    )


def top_accounts_per_fiscal_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three accounts by total amount per unit and fiscal quarter."""
    return fiscal.top_accounts_per_fiscal_quarter(
        _entries(spark, folder), _read_accepted_units(spark, folder)
    )


def target_vs_actual(spark: SparkSession, folder: str) -> DataFrame:
    """Compare targets with actuals, by month and fiscal year to date."""
    targets = read_input(spark, folder, "month_targets")
    return fiscal.target_vs_actual(
        targets, _entries(spark, folder), _read_accepted_units(spark, folder)
    )


def consolidate_fiscal_years(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up the totals of each unit and its descendants into that unit's fiscal quarters."""
    specs = read_input(spark, folder, "calendar_specs")
    return fiscal.consolidate_fiscal_years(_entries(spark, folder), specs)


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "ledger_entries")


def _read_accepted_units(spark: SparkSession, folder: str) -> DataFrame:
    return accepted_units(read_input(spark, folder, "calendar_specs"))
