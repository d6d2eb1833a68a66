"""Queries that backfill each streaming job from a full input table, restarting between batches."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from folhinha.operators.calendar import Calendar
from folhinha.operators.specs import accepted_units
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.plans.lineage import new_scratch_path
from folhinha.sources.inputs import SCHEMAS, read_input, read_inputs
from folhinha.streaming import calendars, entries
from folhinha.streaming.feeds import StreamJob, backfill


def stream_dated_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Append incoming entries to a table exactly once, with their unit's calendar attributes."""
    table = entries.dated_entries_table(spark, new_scratch_path(spark, "dated-entries"))
    unit_calendars = UnitCalendars.read(spark, folder)
    job = partial(entries.append_dated_entries, calendars=unit_calendars, table=table)
    _backfill(spark, folder, "ledger_entries", job)
    return table.read()


def stream_week_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain totals per unit, ISO week and day kind, handling late and duplicate entries."""
    table = entries.week_totals_table(spark, new_scratch_path(spark, "week-totals"))
    job = partial(entries.keep_week_totals, calendar=Calendar(spark), table=table)
    _backfill(spark, folder, "ledger_entries", job)
    return table.read()


def stream_business_day_streaks(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each account's active business-day streaks; a late entry can merge two streaks."""
    table = entries.streaks_table(spark, new_scratch_path(spark, "streaks"))
    job = partial(entries.keep_streaks, calendar=Calendar(spark), table=table)
    _backfill(spark, folder, "ledger_entries", job)
    return table.read().drop("first_number")


def stream_current_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each unit's today, current periods and horizon as the scheduler's runs arrive."""
    table = calendars.current_periods_table(
        spark, new_scratch_path(spark, "current-periods")
    )
    units = accepted_units(read_input(spark, folder, "calendar_specs"))
    job = partial(calendars.keep_current_periods, units=units, table=table)
    _backfill(spark, folder, "refresh_runs", job)
    return table.read()


def stream_holiday_edits(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain each unit's holidays, handling out-of-order and duplicate rule edits."""
    specs = read_input(spark, folder, "calendar_specs")
    fixed, movable = read_inputs(spark, folder, "fixed_rules", "movable_rules")
    live = calendars.LiveHolidays(
        accepted_units(specs), movable, new_scratch_path(spark, "holidays")
    )
    live.start_from(fixed)
    _backfill(spark, folder, "rule_edits", live.follow)
    return live.holidays.read()


def _backfill(spark: SparkSession, folder: str, table: str, job: StreamJob) -> None:
    backfill(spark, f"{folder}/{table}.parquet", SCHEMAS[table], job)
