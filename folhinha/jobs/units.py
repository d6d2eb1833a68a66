"""Publish, refresh and export the calendars of all units.

A side table stores one spec row per unit. A refresh reads it to find stale units without scanning
the calendar rows, regenerates only the years that can change, and rewrites only the partitions
that contain those units.
"""

from __future__ import annotations

import logging
import operator
from collections.abc import Collection
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    broadcast,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    get,
    greatest,
    least,
    lit,
    make_date,
    sequence,
    when,
    year,
)
from pyspark.sql.types import LongType, StructField, StructType

from folhinha.dimension.localization import with_locale_names
from folhinha.functions.grains import CURRENT_GRAINS
from folhinha.jobs.calendars import (
    require_kind,
    save_kind,
    save_spec,
    load_spec,
    update_catalog,
)
from folhinha.model import CALENDAR_COLUMNS, CALENDAR_SCHEMA, DATE_KEY, MODEL, SORT_KEYS
from folhinha.operators.calendar import build_calendars
from folhinha.operators.rules import effective_rules, invalid_rules, with_standard_rules
from folhinha.operators.semantic import format_columns
from folhinha.operators.specs import (
    accepted_units,
    advance_today,
    rejected_specs,
    run_days,
)
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.operators.validation import check_labels, require_date_table
from folhinha.plans.lineage import materialize
from folhinha.plans.settings import unsorted_writes
from folhinha.sources.inputs import read_inputs
from folhinha.sources.saved_table import StagedChange, SavedTable
from folhinha.spec import STANDARD_SPEC, CalendarSpec

# RFC 4180 quoting. Whitespace and line breaks in names are significant and must be preserved.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Gzip is not splittable, so cap the file size to limit how much a single task must read.
_GZIP_OPTIONS = {"compression": "gzip", "maxRecordsPerFile": "500000"}

# Label-to-sort-key mappings: one for month name labels, one for weekday name labels.
_NAME_LABEL_SORT_KEYS = [
    {
        label: sort_key
        for label, sort_key in SORT_KEYS.items()
        if label.startswith(prefix)
    }
    for prefix in ("Mes", "DiaSemana")
]

_OWN = "own calendars"
_CUSTOM = "custom calendars"
_LEGACY = "legacy calendars"

# About 130 MB as a broadcast hash table.
_MAX_BROADCAST_YEARS = 2_000_000

_LOG = logging.getLogger(__name__)


def unit_calendars_table(spark: SparkSession, path: str) -> SavedTable:
    """Return the table at ``path`` that holds the calendars of all units."""
    schema = StructType([StructField("calendar_id", LongType()), *CALENDAR_SCHEMA])
    return SavedTable(spark, path, schema, bucket_by="calendar_id")


def unit_specs_table(table: SavedTable) -> SavedTable:
    """Return the side table of the specs last used to build each calendar in ``table``."""
    schema = "calendar_id BIGINT, first_day DATE, today DATE, last_day DATE, fiscal_month INT"
    return table.side_table("units", schema)


def ambiguous_labels_table(table: SavedTable) -> SavedTable:
    """Return the side table of ambiguous label counts per custom calendar and column.

    A label is ambiguous if it maps to more than one sort key.
    """
    schema = "calendar_id BIGINT, check_name STRING, violations BIGINT"
    return table.side_table("ambiguous_labels", schema)


def export_table(
    spark: SparkSession, path: str, compressed: bool = False
) -> SavedTable:
    """Return the CSV table at ``path`` that holds the calendars of all units as text.

    If ``compressed``, files are written as ``.csv.gz``. Reads handle either format.
    """
    schema = ", ".join(("calendar_id bigint", *(f"{name} string" for name in MODEL)))
    options = _CSV_OPTIONS | _GZIP_OPTIONS if compressed else _CSV_OPTIONS
    return SavedTable(spark, path, schema, file_format="csv", options=options)


def publish_calendars_from_inputs(
    folder: str, table: SavedTable, quarantine: SavedTable
) -> None:
    """Build every unit's calendar from the specs and rules in ``folder`` and overwrite ``table``.

    Rejected specs and invalid rules are written to ``quarantine`` with the reason in ``problem``.
    """
    inputs = read_inputs(
        table.spark, folder, "calendar_specs", "fixed_rules", "movable_rules"
    )
    specs, fixed_rules, movable_rules = inputs
    bad_specs = rejected_specs(specs).withColumn("record_kind", lit("spec"))
    bad_rules = invalid_rules(fixed_rules, movable_rules).withColumn(
        "record_kind", lit("rule")
    )
    quarantine.replace(bad_specs.unionByName(bad_rules, allowMissingColumns=True))
    publish_unit_calendars(UnitCalendars.of(*inputs), table)


def publish_unit_calendars(calendars: UnitCalendars, table: SavedTable) -> None:
    """Overwrite ``table`` with ``calendars``, provided none has missing or duplicate dates."""
    with table.change() as change:
        _stage_validated_calendars(change, calendars, table)
        save_kind(change, _OWN, table)
    update_catalog(table)


def publish_custom_calendars(
    specs: DataFrame,
    dropped_holidays: Collection[str],
    added_rules: tuple[DataFrame, DataFrame],
    locale_names: DataFrame,
    table: SavedTable,
) -> None:
    """Overwrite ``table`` with the standard calendar localized for each unit.

    Each unit gets the standard holidays except ``dropped_holidays``, plus its own rules from
    ``added_rules`` (fixed, movable). Month and weekday names follow the unit's locale. Labels with
    multiple sort keys are recorded in ``ambiguous_labels_table`` and do not fail the job.
    """
    units = accepted_units(specs, "locale_code")
    base_spec = STANDARD_SPEC.without_holidays(dropped_holidays)
    rules = with_standard_rules(effective_rules(*added_rules), units, base_spec)
    localized_units, names = with_locale_names(units, locale_names)
    with table.change() as change:
        days = _stage_validated_calendars(
            change, UnitCalendars(localized_units, rules, names=names), table
        )
        save_kind(change, _CUSTOM, table)
        failed_checks = check_named_labels(days).filter(col("violations") > 0)
        if count := change.replace(
            ambiguous_labels_table(table), failed_checks
        ).count():
            _LOG.warning(
                "%d label columns of calendars at %s sort ambiguously",
                count,
                table.path,
            )
    update_catalog(table)


def check_named_labels(days: DataFrame) -> DataFrame:
    """Run ``check_labels`` per unit on the labels derived from month or weekday names.

    The two groups are deduplicated separately, since combining them leaves seven rows per month.
    """
    month_checks, weekday_checks = (
        check_labels(
            days.select(
                "calendar_id", *label_sort_keys, *{*label_sort_keys.values()}
            ).distinct(),
            ["calendar_id"],
            label_sort_keys,
        )
        for label_sort_keys in _NAME_LABEL_SORT_KEYS
    )
    return month_checks.union(weekday_checks)


def publish_legacy_calendars(
    specs: DataFrame, table: SavedTable, spec: CalendarSpec = STANDARD_SPEC
) -> None:
    """Overwrite ``table`` with every unit's calendar, using the five legacy conventions.

    The calendars are not validated. All use the holidays and names from ``spec``, which is saved
    with the table.
    """
    units = accepted_units(specs)
    legacy_spec = spec.as_written()
    with table.change() as change, unsorted_writes(table.spark):
        change.replace(table, build_calendars(units, legacy_spec))
        change.replace(unit_specs_table(table), units)
        save_spec(change, legacy_spec, table)
        save_kind(change, _LEGACY, table)
    update_catalog(table)


def refresh_from_saved_spec(runs: DataFrame, table: SavedTable) -> None:
    """Refresh legacy calendars to each unit's latest run, using only the table's saved specs."""
    require_kind(table, _LEGACY)
    spec = load_spec(table)
    stale_units = _get_units_to_refresh(unit_specs_table(table).read(), runs, table)
    year_start, year_end = _year_bounds()
    date_range = {
        "first_day": greatest("first_day", year_start),
        "last_day": least("last_day", year_end),
    }
    _replace_years(
        table,
        stale_units,
        build_calendars(
            _get_years_to_refresh(stale_units).withColumns(date_range), spec
        ),
    )


def refresh_unit_calendars(
    calendars: UnitCalendars, runs: DataFrame, table: SavedTable
) -> DataFrame:
    """Refresh the saved calendars to each unit's latest run and return the changed rows.

    ``change_kind`` is ``insert`` for a day that extends the date range and ``update`` for an
    existing day whose values changed. Changes to specs or rules require republishing.
    """
    require_kind(table, _OWN)
    stale_units = _get_units_to_refresh(calendars.units, runs, table)
    refreshed_years = replace(
        calendars, units=_get_years_to_refresh(stale_units)
    ).between(*_year_bounds())
    _replace_years(table, stale_units, refreshed_years.table())

    day = col(DATE_KEY)
    today = col("today")
    saved_last_day = col("saved_last_day")
    is_new = ~(day <= saved_last_day).eqNullSafe(True)
    label_change_conditions = (
        (grain.start(day) == grain.start(col("saved_today")))
        != (grain.start(day) == grain.start(today))
        for grain in CURRENT_GRAINS.values()
    )
    # A large negative offset from the first new year's Easter can fall in the last saved year.
    first_new_easter = get(
        "easters", year(saved_last_day) + 1 - year(get("easters", 0))
    )
    has_new_holiday = array_contains("slots", datediff(day, first_new_easter))
    return (
        refreshed_years.days(*CALENDAR_COLUMNS)
        .filter(reduce(operator.or_, label_change_conditions, is_new | has_new_holiday))
        .withColumn("change_kind", when(is_new, "insert").otherwise("update"))
        .select("calendar_id", *CALENDAR_COLUMNS, "change_kind")
    )


def export_calendars(days: DataFrame, export: SavedTable) -> None:
    """Overwrite an ``export_table`` with ``days`` in display formats."""
    export.replace(format_columns(days))


def _stage_validated_calendars(
    change: StagedChange, calendars: UnitCalendars, table: SavedTable
) -> DataFrame:
    with unsorted_writes(table.spark):
        days = change.replace(table, calendars.table())
        specs_table = unit_specs_table(table)
    require_date_table(days, by=["calendar_id"], sort_keys={})
    change.replace(
        specs_table,
        calendars.units.select(*StructType.fromDDL(specs_table.schema).names),
    )
    return days


def _get_units_to_refresh(
    units: DataFrame, runs: DataFrame, table: SavedTable
) -> DataFrame:
    """Return units whose new ``today`` differs from ``saved_today``, with updated date ranges."""
    latest_runs = (
        run_days(runs).groupBy("calendar_id").agg(F.max("run_day").alias("run_day"))
    )
    saved_specs = (
        unit_specs_table(table).read().select("calendar_id", "today", "last_day")
    )
    saved_specs = saved_specs.toDF("calendar_id", "saved_today", "saved_last_day")
    joined_units = units.join(latest_runs, "calendar_id", "left").join(
        saved_specs, "calendar_id", "left"
    )
    advanced_units = advance_today(joined_units, greatest("run_day", "saved_today"))
    stale_units = advanced_units.filter(~col("today").eqNullSafe(col("saved_today")))
    return materialize(stale_units, "moved-units")


def _get_years_to_refresh(stale_units: DataFrame) -> DataFrame:
    """Return one row per unit and ``year`` to regenerate.

    Includes new years, the last saved year, and years that overlap an old or new current period.
    """
    as_of_dates = (coalesce("saved_today", "today"), col("today"))
    # The current week can extend up to six days into an adjacent year.
    current_years = array(
        *(year(date_add(as_of, offset)) for as_of in as_of_dates for offset in (-6, 6))
    )
    trailing_years = sequence(
        year(coalesce("saved_last_day", "first_day")), year("last_day")
    )
    unit_years = stale_units.withColumn(
        "year", explode(array_union(current_years, trailing_years))
    )
    return unit_years.filter(col("year").between(year("first_day"), year("last_day")))


def _year_bounds() -> tuple[Column, Column]:
    return make_date("year", lit(1), lit(1)), make_date("year", lit(12), lit(31))


def _replace_years(
    table: SavedTable, stale_units: DataFrame, refreshed_days: DataFrame
) -> None:
    """Replace the stale units' affected years with ``refreshed_days`` and upsert their specs."""
    year_keys = _get_years_to_refresh(stale_units).select(
        "calendar_id", col("year").alias("Ano")
    )
    # Broadcast the join keys: each narrow row avoids shuffling thousands of saved calendar rows.
    if year_keys.count() <= _MAX_BROADCAST_YEARS:
        year_keys = broadcast(year_keys)
    old_specs = unit_specs_table(table).read()
    new_specs = old_specs.join(stale_units, "calendar_id", "left_anti").union(
        stale_units.select(*old_specs.columns)
    )

    def upsert_years(saved_days: DataFrame) -> DataFrame:
        return saved_days.join(
            year_keys, ["calendar_id", "Ano"], "left_anti"
        ).unionByName(refreshed_days)

    with table.change() as change, unsorted_writes(table.spark):
        change.update(table, stale_units, upsert_years)
        change.replace(unit_specs_table(table), new_specs)
    update_catalog(table)
