"""Built-in data quality queries over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folhinha.operators import validation
from folhinha.operators.calendar import Calendar
from folhinha.operators.rules import apply_edits, effective_rules
from folhinha.operators.specs import accepted_units
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.quality import changes, feeds, published
from folhinha.sources.inputs import read_input, read_inputs
from folhinha.spec import STANDARD_SPEC


def validate_date_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Check imported date tables for null, duplicate and missing dates and ambiguous labels."""
    days = read_input(spark, folder, "imported_days")
    checks = validation.validate_date_table(
        days, key="day_date", by=["calendar_id"], sort_keys={"cycle_label": "cycle_key"}
    )
    return checks.replace("cycle_label", "ambiguous_label", ["check_name"])


def validate_published_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """Run all 17 date table checks on each unit's own and legacy calendars."""
    return published.validate_unit_calendars(
        UnitCalendars.read(spark, folder), STANDARD_SPEC
    )


def validate_date_table(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize all 17 checks across the units' standard calendars, both corrected and legacy."""
    units = accepted_units(read_input(spark, folder, "calendar_specs"))
    return published.summarize_checks(units, STANDARD_SPEC)


def as_written_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days on which the legacy and corrected calendars differ, per unit and year."""
    units = accepted_units(read_input(spark, folder, "calendar_specs"))
    return changes.as_written_differences(units, STANDARD_SPEC)


def as_written_restatement(spark: SparkSession, folder: str) -> DataFrame:
    """Show how monthly business-day totals change when reports migrate off the legacy calendar."""
    entries = read_input(spark, folder, "ledger_entries")
    return changes.as_written_restatement(entries, Calendar(spark))


def rule_edit_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Return the days that pending holiday edits would change, with their entry totals."""
    specs, entries = read_inputs(spark, folder, "calendar_specs", "ledger_entries")
    fixed, movable, edits = read_inputs(
        spark, folder, "fixed_rules", "movable_rules", "rule_edits"
    )
    new_rules = effective_rules(apply_edits(fixed, edits).drop("origin"), movable)
    return changes.rule_change_impact(
        UnitCalendars.of(specs, fixed, movable), new_rules, entries
    )


def calendar_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the entries that would get null calendar attributes, by reason."""
    return feeds.coverage_audit(
        *read_inputs(spark, folder, "ledger_entries", "calendar_specs")
    )


def silent_business_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each unit's feed: consecutive business days without entries."""
    entries = read_input(spark, folder, "ledger_entries")
    return feeds.silent_business_days(entries, UnitCalendars.read(spark, folder))


def late_entries_after_close(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the entries received after the fifth business day of the following month."""
    return feeds.late_after_close(
        read_input(spark, folder, "ledger_entries"), Calendar(spark)
    )


def calendar_staleness(spark: SparkSession, folder: str) -> DataFrame:
    """Count the days on which missed refresh runs left a unit's current-period labels stale."""
    runs = read_input(spark, folder, "refresh_runs")
    return published.compute_staleness(runs, UnitCalendars.read(spark, folder))
