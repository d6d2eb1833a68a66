"""End-to-end entry points that run each job on a folder of input tables and return its output.

Output tables are written to a new directory under ``spark.checkpoint.dir``. To choose the output
path, call the job directly or use the CLI.
"""

from __future__ import annotations

import uuid
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from folhinha.jobs import calendars, entries, restatement, units, upkeep
from folhinha.model import CURRENT_LABELS, DATE_KEY
from folhinha.operators.calendar import Calendar, build_calendars
from folhinha.operators.rules import apply_edits
from folhinha.operators.semantic import data_dictionary
from folhinha.operators.specs import accepted_units
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.plans.lineage import new_scratch_path
from folhinha.sources import catalog
from folhinha.sources.inputs import read_input, read_inputs
from folhinha.sources.saved_table import SavedTable
from folhinha.spec import SAO_PAULO_HOLIDAYS, STANDARD_SPEC

# Arrival dates on which the second and third incremental ledger loads start.
_LOAD_START_DATES = (date(2024, 10, 1), date(2024, 11, 1))


def write_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Write every unit's standard calendar to a single catalog table."""
    return spark.table(_publish_calendars_to_catalog(spark, folder))


def read_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Write every unit's standard calendar to the catalog and read it back in date order."""
    return catalog.read_calendar(spark, _publish_calendars_to_catalog(spark, folder))


def publish_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build, validate and save the standard calendar, and report entries outside its date range."""
    table_name = _generate_table_name()
    calendars.update_catalog(_publish_standard_calendar(spark), table_name)
    calendars.report_out_of_range_entries(
        read_input(spark, folder, "ledger_entries"), STANDARD_SPEC
    )
    return catalog.read_calendar(spark, table_name)


def refresh_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the standard calendar, then rebuild it for its latest scheduled run."""
    table = _publish_standard_calendar(spark)
    calendars.refresh_calendar(read_input(spark, folder, "refresh_runs"), table)
    return table.read().orderBy(DATE_KEY)


def publish_own_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """Build, validate and save every unit's calendar from its own spec and rules."""
    return _publish_unit_calendars(spark, folder).read()


def refresh_own_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and refresh every unit's calendar, and return the inserted and updated days."""
    changes = units.refresh_unit_calendars(
        UnitCalendars.read(spark, folder),
        read_input(spark, folder, "refresh_runs"),
        _publish_unit_calendars(spark, folder),
    )
    return changes.select(
        "calendar_id", DATE_KEY, "change_kind", "Feriado", "E_DiaUtil", *CURRENT_LABELS
    )


def publish_calendars_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Save every unit's calendar with the five legacy conventions, for reports that need them."""
    return _publish_legacy_calendars(spark, folder).read()


def rerun_from_saved_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every unit's legacy calendar, then refresh it from its saved spec."""
    table = _publish_legacy_calendars(spark, folder)
    units.refresh_from_saved_spec(read_input(spark, folder, "refresh_runs"), table)
    return table.read()


def publish_custom_calendars(spark: SparkSession, folder: str) -> DataFrame:
    """Publish localized standard calendars, replacing São Paulo's holidays with each unit's own."""
    input_names = ("calendar_specs", "fixed_rules", "movable_rules", "locale_names")
    specs, fixed_rules, movable_rules, locale_names = read_inputs(
        spark, folder, *input_names
    )
    table = units.unit_calendars_table(
        spark, new_scratch_path(spark, "custom-calendars")
    )
    units.publish_custom_calendars(
        specs, SAO_PAULO_HOLIDAYS, (fixed_rules, movable_rules), locale_names, table
    )
    return table.read()


def annotate_calendar_model(spark: SparkSession, folder: str) -> DataFrame:
    """Register the published unit calendars as a date table and return its data dictionary."""
    table_name = _generate_table_name()
    calendars.update_catalog(_publish_unit_calendars(spark, folder), table_name)
    return data_dictionary(spark.table(table_name))


def export_calendar_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export every unit's calendar as gzipped CSV in display formats, and read the files back."""
    export = units.export_table(
        spark, new_scratch_path(spark, "calendar-export"), compressed=True
    )
    units.export_calendars(UnitCalendars.read(spark, folder).table(), export)
    return export.read()


def load_dated_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Load the ledger into a fact table by fiscal year and return each entry's load status."""
    fact_table = entries.fact_table(spark, new_scratch_path(spark, "dated-entries"))
    quarantine = _create_scratch_table(spark, "entry-quarantine")
    ledger = read_input(spark, folder, "ledger_entries")
    calendar_table = _publish_standard_calendar(spark)
    entries.load_dated_entries(ledger, calendar_table.read(), fact_table, quarantine)
    loaded_entries = fact_table.read().withColumn("load_status", lit("loaded"))
    return loaded_entries.unionByName(
        quarantine.read(), allowMissingColumns=True
    ).select(
        "entry_id",
        "load_status",
        "account_id",
        "amount_cents",
        *entries.LOADED_ATTRIBUTES,
    )


def restate_dated_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Save entries with holiday attributes, then restate them in place using the edited rules."""
    input_names = (
        "calendar_specs",
        "fixed_rules",
        "movable_rules",
        "rule_edits",
        "ledger_entries",
    )
    specs, fixed_rules, movable_rules, edits, ledger = read_inputs(
        spark, folder, *input_names
    )
    table = restatement.holiday_entries_table(
        spark, new_scratch_path(spark, "holiday-entries")
    )
    restatement.save_entries(
        ledger, UnitCalendars.of(specs, fixed_rules, movable_rules), table
    )
    restatement.restate_entries(apply_edits(fixed_rules, edits), movable_rules, table)
    return table.read().drop("first_holiday")


def upsert_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the ledger into a monthly summary in three incremental loads, by arrival date."""
    summary_table = entries.month_summary_table(
        spark, new_scratch_path(spark, "month-summary")
    )
    ledger = read_input(spark, folder, "ledger_entries")
    calendar = Calendar(spark)
    for load_number, bounds in enumerate(pairwise((None, *_LOAD_START_DATES, None)), 1):
        entries.apply_incremental_load(
            entries.filter_received_between(ledger, *bounds),
            load_number,
            calendar,
            summary_table,
        )
    return summary_table.read()


def approx_active_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Save daily sketches and use them to estimate active accounts at five grains."""
    sketch_table = _create_scratch_table(spark, "account-sketches")
    calendar = Calendar(spark)
    entries.save_account_sketches(
        read_input(spark, folder, "ledger_entries"), calendar, sketch_table
    )
    return entries.estimate_active_accounts(sketch_table.read(), calendar)


def merge_rule_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Merge edits, which may be late or duplicated, into the fixed holiday rules and save them."""
    fixed_rules, edits = read_inputs(spark, folder, "fixed_rules", "rule_edits")
    merged_table = _create_scratch_table(spark, "merged-rules")
    upkeep.merge_rule_edits(
        fixed_rules,
        edits,
        merged_table,
        _create_scratch_table(spark, "edit-quarantine"),
    )
    return merged_table.read()


def holiday_rule_history(spark: SparkSession, folder: str) -> DataFrame:
    """Save every version of each fixed holiday rule with its validity period (SCD Type 2)."""
    history_table = _create_scratch_table(spark, "rule-history")
    upkeep.save_rule_history(
        *read_inputs(spark, folder, "fixed_rules", "rule_edits"), history_table
    )
    return history_table.read()


def repair_date_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate, forward-fill and save the manually maintained date tables."""
    imported_days = read_input(spark, folder, "imported_days")
    repaired_table = _create_scratch_table(spark, "repaired-days")
    upkeep.repair_date_tables(
        imported_days, repaired_table, _create_scratch_table(spark, "day-quarantine")
    )
    return repaired_table.read()


def _create_scratch_table(spark: SparkSession, purpose: str) -> SavedTable:
    return SavedTable(spark, new_scratch_path(spark, purpose))


def _generate_table_name() -> str:
    return f"calendar_{uuid.uuid4().hex}"


def _publish_calendars_to_catalog(spark: SparkSession, folder: str) -> str:
    valid_units = accepted_units(read_input(spark, folder, "calendar_specs"))
    table_name = _generate_table_name()
    catalog.write_calendar(build_calendars(valid_units, STANDARD_SPEC), table_name)
    return table_name


def _publish_standard_calendar(spark: SparkSession) -> SavedTable:
    table = calendars.calendar_table(spark, new_scratch_path(spark, "calendar"))
    calendars.publish_calendar(STANDARD_SPEC, table)
    return table


def _publish_unit_calendars(spark: SparkSession, folder: str) -> SavedTable:
    table = units.unit_calendars_table(spark, new_scratch_path(spark, "own-calendars"))
    units.publish_calendars_from_inputs(
        folder, table, _create_scratch_table(spark, "calendar-quarantine")
    )
    return table


def _publish_legacy_calendars(spark: SparkSession, folder: str) -> SavedTable:
    table = units.unit_calendars_table(
        spark, new_scratch_path(spark, "legacy-calendars")
    )
    units.publish_legacy_calendars(read_input(spark, folder, "calendar_specs"), table)
    return table
