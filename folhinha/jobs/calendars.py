"""Jobs that publish and refresh a single calendar, persisting its spec with the table."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, format_string, lit, to_date, when, year

from folhinha.model import CALENDAR_SCHEMA
from folhinha.operators.calendar import Calendar, build_calendar
from folhinha.operators.specs import run_days
from folhinha.operators.validation import require_date_table
from folhinha.sources.catalog import refresh_date_table, register_date_table
from folhinha.sources.saved_table import StagedChange, SavedTable
from folhinha.spec import CORRECTED_CONVENTIONS, CalendarSpec

_SPEC_NOTE = "spec.json"
_KIND_NOTE = "kind.txt"
_NAME_NOTE = "catalog-name.txt"
_SINGLE_CALENDAR_KIND = "a single calendar"

# Month labels use a two-digit year, so they repeat every century.
_LABEL_CYCLE_YEARS = 100

_LOG = logging.getLogger(__name__)


def calendar_table(spark: SparkSession, path: str) -> SavedTable:
    """Return the single-calendar table at ``path``."""
    return SavedTable(spark, path, CALENDAR_SCHEMA)


def rejected_runs_table(table: SavedTable) -> SavedTable:
    """Return the table of runs rejected by the latest refresh, each with its ``reason``."""
    return table.side_table(
        "refused_runs", "run_id BIGINT, run_day DATE, reason STRING"
    )


def publish_calendar(spec: CalendarSpec, table: SavedTable) -> None:
    """Overwrite ``table`` with the calendar built from ``spec``.

    If the new rows fail date-table validation, ``InvalidDateTable`` is raised and the existing
    table is unchanged. Validation is skipped for legacy conventions, which fail it by design.
    """
    with table.change() as change:
        _stage_calendar(change, spec, table)
    update_catalog(table)


def refresh_calendar(runs: DataFrame, table: SavedTable) -> CalendarSpec:
    """Rebuild a calendar from its saved spec as of its latest run, and return the updated spec.

    Only the as-of date changes, and it never moves backwards. Runs that would extend a validated
    calendar beyond 100 years are written to ``rejected_runs_table`` and do not block other runs.
    """
    require_kind(table, _SINGLE_CALENDAR_KIND)
    spec = load_spec(table)
    calendar_runs = run_days(runs).filter(col("calendar_id").isNull())
    year_span = year("run_day") + spec.future_years - spec.start.year + 1
    enforce_span_limit = spec.conventions == CORRECTED_CONVENTIONS and spec.end is None
    is_rejected = lit(enforce_span_limit) & (year_span > _LABEL_CYCLE_YEARS)
    accepted_day = when(~is_rejected, col("run_day"))
    latest_day, rejected_count = calendar_runs.agg(
        F.max(accepted_day), count_if(is_rejected)
    ).first()
    refreshed_spec = replace(spec, as_of=max(spec.as_of, latest_day or spec.as_of))
    reason = format_string(
        "a calendar of %d years would repeat its MesAnoNome labels", year_span
    )
    rejected_runs = (
        calendar_runs.filter(is_rejected)
        .select("run_id", "run_day", reason.alias("reason"))
        .distinct()
    )
    with table.change() as change:
        _stage_calendar(change, refreshed_spec, table)
        if rejected_count or rejected_runs_table(table).exists():
            for run in change.replace(
                rejected_runs_table(table), rejected_runs
            ).toLocalIterator():
                _LOG.warning("refused run %d of %s: %s", *run)
    update_catalog(table)
    return refreshed_spec


def report_out_of_range_entries(entries: DataFrame, spec: CalendarSpec) -> int:
    """Log and return the number of entries booked outside the calendar's date range."""
    in_range = Calendar(entries.sparkSession, spec).covers(to_date("booked_at"))
    count = entries.filter(~in_range).count()
    level = logging.WARNING if count else logging.INFO
    _LOG.log(
        level,
        "%d entries are booked outside %s to %s",
        count,
        spec.start,
        spec.last_day,
    )
    return count


def save_spec(change: StagedChange, spec: CalendarSpec, table: SavedTable) -> None:
    """Store ``spec`` in the table's metadata, so that a rerun needs no parameters."""
    change.note(table, _SPEC_NOTE, spec.to_json())


def load_spec(table: SavedTable) -> CalendarSpec:
    """Load the spec that a table was published with. Raise if it is missing; there is no default."""
    spec_json = table.note(_SPEC_NOTE)
    if spec_json is None:
        raise FileNotFoundError(
            f"no calendar parameters are saved at {table.path}; publish first"
        )
    return CalendarSpec.from_json(spec_json)


def save_kind(change: StagedChange, kind: str, table: SavedTable) -> None:
    """Store the calendar kind in the table's metadata."""
    change.note(table, _KIND_NOTE, kind)


def require_kind(table: SavedTable, expected_kind: str) -> None:
    """Raise if the table is of a different kind, since refreshing it would rewrite its history."""
    if (actual_kind := table.note(_KIND_NOTE)) not in (None, expected_kind):
        raise ValueError(f"{table.path} holds {actual_kind}, not {expected_kind}")


def update_catalog(table: SavedTable, name: str | None = None) -> None:
    """Register the table in the catalog as ``name``, or refresh it under its last registered name."""
    if name:
        register_date_table(table, name)
        with table.change() as change:
            change.note(table, _NAME_NOTE, name)
    elif name := table.note(_NAME_NOTE):
        refresh_date_table(table, name)


def _stage_calendar(
    change: StagedChange, spec: CalendarSpec, table: SavedTable
) -> None:
    staged_df = change.replace(table, build_calendar(table.spark, spec))
    if spec.conventions == CORRECTED_CONVENTIONS:
        # The spec bounds the calendar's size, so validate it in one partition to avoid a shuffle.
        require_date_table(staged_df.coalesce(1))
    save_spec(change, spec, table)
    save_kind(change, _SINGLE_CALENDAR_KIND, table)
