"""Build, publish and refresh calendars on Spark, and use them to enrich fact tables."""

from __future__ import annotations

import logging
import re
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from folhinha.jobs import calendars, entries, restatement, units, upkeep
from folhinha.operators.calendar import Calendar
from folhinha.operators.rules import apply_edits
from folhinha.operators.semantic import data_dictionary
from folhinha.operators.specs import accepted_units
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.registry import discover_queries
from folhinha.session import build_session
from folhinha.sources.inputs import SCHEMAS, read_input, read_inputs
from folhinha.sources.saved_table import SavedTable
from folhinha.spec import (
    DEFAULT_FISCAL_START_MONTH,
    DEFAULT_FUTURE_YEARS,
    DEFAULT_START,
    PORTUGUESE,
    CalendarSpec,
    DayNames,
    FixedHoliday,
    MovableHoliday,
)
from folhinha.streaming import calendars as calendar_streams
from folhinha.streaming import entries as entry_streams
from folhinha.streaming.feeds import Feed

Command = Callable[[SparkSession, Namespace], None]


def _holiday(text: str) -> FixedHoliday | MovableHoliday:
    if fixed_match := re.fullmatch(r"(.+)=(\d\d)-(\d\d)", text):
        return FixedHoliday(fixed_match[1], int(fixed_match[2]), int(fixed_match[3]))
    if movable_match := re.fullmatch(r"(.+)=easter([+-]\d+)", text):
        return MovableHoliday(movable_match[1], int(movable_match[2]))
    raise ArgumentTypeError("write NAME=MM-DD, NAME=easter+DAYS or NAME=easter-DAYS")


_COMMA_LIST_ARG = {"type": lambda text: tuple(text.split(",")), "metavar": "A,B,..."}
_REPEATABLE_ARG = {"action": "append", "default": []}
_DATE_ARG = {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_PATH_ARG = {"required": True, "metavar": "PATH"}
_OPTIONS = {
    "name": {"help": "the query; 'list' shows them all"},
    "--input": {**_PATH_ARG, "help": "the folder of input tables"},
    "--target": {**_PATH_ARG, "help": "the table to write"},
    "--quarantine": {
        "metavar": "PATH",
        "help": "for rows set aside (default: TARGET-quarantine)",
    },
    "--calendar": {**_PATH_ARG, "help": "the table of a published calendar"},
    "--inbox": {**_PATH_ARG, "help": "the folder in which Parquet files arrive"},
    "--table": {
        "metavar": "NAME",
        "help": "also keep the target under this catalog name",
    },
    "--entries": {
        "metavar": "PATH",
        "help": "an input folder; count its uncovered entries",
    },
    "--as-of": {**_DATE_ARG, "help": "the calendar's today (default: this machine's)"},
    "--start": {
        **_DATE_ARG,
        "default": DEFAULT_START,
        "help": "the first day (default: %(default)s)",
    },
    "--future-years": {"type": int, "default": DEFAULT_FUTURE_YEARS, "metavar": "N"},
    "--fiscal-start-month": {
        "type": int,
        "default": DEFAULT_FISCAL_START_MONTH,
        "metavar": "N",
    },
    "--as-written": {
        "action": "store_true",
        "help": "use the five legacy conventions, unchecked",
    },
    "--drop-holiday": {
        **_REPEATABLE_ARG,
        "metavar": "NAME",
        "help": "leave a standard holiday out",
    },
    "--add-holiday": {
        **_REPEATABLE_ARG,
        "type": _holiday,
        "help": "NAME=MM-DD or NAME=easter+DAYS",
    },
    "--month-names": {
        **_COMMA_LIST_ARG,
        "default": PORTUGUESE.months,
        "help": "from January",
    },
    "--weekday-names": {
        **_COMMA_LIST_ARG,
        "default": PORTUGUESE.weekdays,
        "help": "from Monday",
    },
    "--load": {
        "type": int,
        "required": True,
        "metavar": "N",
        "help": "the number of this load",
    },
    "--received-from": {**_DATE_ARG, "help": "the load's first day of arrival"},
    "--received-before": {**_DATE_ARG, "help": "the next load's first day of arrival"},
    "--save": {
        "metavar": "PATH",
        "help": "save the result as a table instead of showing it",
    },
}
_SPEC_OPTIONS = (
    *("--as-of", "--start", "--future-years", "--fiscal-start-month"),
    *("--drop-holiday", "--add-holiday", "--month-names", "--weekday-names"),
)
_COMMANDS: dict[Command, tuple[str, ...]] = {}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query_fn in sorted(discover_queries().items()):
            print(f"{name}: {query_fn.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("folhinha").setLevel(logging.INFO)
    try:
        args.run(SparkSession.getActiveSession() or build_session(), args)
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        print(f"folhinha {args.command}: {str(exc).splitlines()[0]}", file=sys.stderr)
        return 1
    return 0


def _command(*options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[handler] = options
        return handler

    return register


@_command("--target", *_SPEC_OPTIONS, "--as-written", "--table", "--entries")
def publish_calendar(spark: SparkSession, args: Namespace) -> None:
    """Build and validate a calendar, then overwrite the target table."""
    table = calendars.calendar_table(spark, args.target)
    spec = _build_spec(args).as_written() if args.as_written else _build_spec(args)
    calendars.publish_calendar(spec, table)
    _register_table(table, args)
    if args.entries:
        calendars.report_out_of_range_entries(
            read_input(spark, args.entries, "ledger_entries"), spec
        )


@_command("--input", "--target")
def refresh_calendar(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a published calendar from its saved spec, as of its latest scheduled run."""
    calendars.refresh_calendar(
        _read_refresh_runs(spark, args), calendars.calendar_table(spark, args.target)
    )


@_command("--input", "--target", "--quarantine", "--table")
def publish_own_calendars(spark: SparkSession, args: Namespace) -> None:
    """Build, validate and publish each unit's calendar from its own spec and holiday rules."""
    table = units.unit_calendars_table(spark, args.target)
    units.publish_calendars_from_inputs(
        args.input, table, _get_quarantine_table(spark, args)
    )
    _register_table(table, args)


@_command("--input", "--target")
def refresh_own_calendars(spark: SparkSession, args: Namespace) -> None:
    """Refresh each unit's published calendar as of its latest scheduled run."""
    table = units.unit_calendars_table(spark, args.target)
    unit_calendars = UnitCalendars.read(spark, args.input)
    runs = _read_refresh_runs(spark, args)
    units.refresh_unit_calendars(unit_calendars, runs, table).groupBy(
        "change_kind"
    ).count().show()


@_command("--input", "--target", "--drop-holiday", "--table")
def publish_custom_calendars(spark: SparkSession, args: Namespace) -> None:
    """Publish the standard calendar with each unit's custom holidays and localized names."""
    table = units.unit_calendars_table(spark, args.target)
    input_names = ("calendar_specs", "fixed_rules", "movable_rules", "locale_names")
    specs, fixed_rules, movable_rules, locale_names = read_inputs(
        spark, args.input, *input_names
    )
    units.publish_custom_calendars(
        specs, args.drop_holiday, (fixed_rules, movable_rules), locale_names, table
    )
    _register_table(table, args)


@_command("--input", "--target", "--table")
def publish_calendars_as_written(spark: SparkSession, args: Namespace) -> None:
    """Publish each unit's calendar using the five legacy conventions."""
    table = units.unit_calendars_table(spark, args.target)
    units.publish_legacy_calendars(
        read_input(spark, args.input, "calendar_specs"), table
    )
    _register_table(table, args)


@_command("--input", "--target")
def rerun_from_saved_parameters(spark: SparkSession, args: Namespace) -> None:
    """Refresh published legacy calendars from their saved specs, as of their latest runs."""
    table = units.unit_calendars_table(spark, args.target)
    units.refresh_from_saved_spec(_read_refresh_runs(spark, args), table)


@_command("--target", "--table")
def annotate_calendar_model(spark: SparkSession, args: Namespace) -> None:
    """Show the data dictionary of published unit calendars and register them as a date table."""
    table = replace(units.unit_calendars_table(spark, args.target), schema=None)
    calendar_df = table.read()
    _register_table(table, args)
    data_dictionary(calendar_df).orderBy("position").show(
        len(calendar_df.columns), truncate=False
    )


@_command("--input", "--target")
def export_calendar_files(spark: SparkSession, args: Namespace) -> None:
    """Export each unit's calendar as CSV, overwriting the files in the target folder."""
    calendar_df = UnitCalendars.read(spark, args.input).table()
    units.export_calendars(calendar_df, units.export_table(spark, args.target))


@_command("--input", "--target")
def restate_dated_entries(spark: SparkSession, args: Namespace) -> None:
    """Restate saved entries' holidays after rule edits. The first run does the initial load."""
    table = restatement.holiday_entries_table(spark, args.target)
    if not table.exists():
        restatement.save_entries(
            _read_ledger_entries(spark, args),
            UnitCalendars.read(spark, args.input),
            table,
        )
    rule_inputs = read_inputs(
        spark, args.input, "fixed_rules", "rule_edits", "movable_rules"
    )
    restatement.restate_entries(apply_edits(*rule_inputs[:2]), rule_inputs[2], table)


@_command("--input", "--target")
def holiday_rule_history(spark: SparkSession, args: Namespace) -> None:
    """Save the full version history of the fixed holiday rules."""
    fixed_rules, edits = read_inputs(spark, args.input, "fixed_rules", "rule_edits")
    upkeep.save_rule_history(fixed_rules, edits, SavedTable(spark, args.target))


@_command("--input", "--calendar", "--target", "--quarantine")
def load_dated_entries(spark: SparkSession, args: Namespace) -> None:
    """Load ledger entries into a fact table partitioned by fiscal year."""
    calendar_table = calendars.calendar_table(spark, args.calendar)
    if not calendar_table.exists():
        raise FileNotFoundError(f"no calendar has been published at {args.calendar}")
    ledger_df = _read_ledger_entries(spark, args)
    fact_table = entries.fact_table(spark, args.target)
    entries.load_dated_entries(
        ledger_df, calendar_table.read(), fact_table, _get_quarantine_table(spark, args)
    )


@_command(
    "--input",
    "--target",
    "--load",
    "--received-from",
    "--received-before",
    *_SPEC_OPTIONS,
)
def upsert_month_summary(spark: SparkSession, args: Namespace) -> None:
    """Idempotently upsert an incremental ledger load into the monthly summary."""
    batch_df = entries.filter_received_between(
        _read_ledger_entries(spark, args), args.received_from, args.received_before
    )
    summary_table = entries.month_summary_table(spark, args.target)
    entries.apply_incremental_load(
        batch_df, args.load, Calendar(spark, _build_spec(args)), summary_table
    )


@_command("--input", "--target", "--quarantine")
def merge_rule_edits(spark: SparkSession, args: Namespace) -> None:
    """Merge the change feed into the fixed holiday rules and save the result."""
    fixed_rules, edits = read_inputs(spark, args.input, "fixed_rules", "rule_edits")
    upkeep.merge_rule_edits(
        fixed_rules,
        edits,
        SavedTable(spark, args.target),
        _get_quarantine_table(spark, args),
    )


@_command("--input", "--target", "--quarantine")
def repair_date_tables(spark: SparkSession, args: Namespace) -> None:
    """Repair manually maintained date tables and save them with exactly one row per day."""
    imported_days = read_input(spark, args.input, "imported_days")
    upkeep.repair_date_tables(
        imported_days,
        SavedTable(spark, args.target),
        _get_quarantine_table(spark, args),
    )


@_command("--inbox", "--input", "--target")
def stream_dated_entries(spark: SparkSession, args: Namespace) -> None:
    """Enrich new entries with their unit's calendar attributes and append them exactly once."""
    feed = _create_feed(spark, args, "ledger_entries")
    unit_calendars = UnitCalendars.read(spark, args.input)
    table = entry_streams.dated_entries_table(spark, args.target)
    feed.catch_up(
        entry_streams.append_dated_entries(feed.read(), unit_calendars, table)
    )


@_command("--inbox", "--target", *_SPEC_OPTIONS)
def stream_week_totals(spark: SparkSession, args: Namespace) -> None:
    """Update the weekly totals with new entries."""
    feed = _create_feed(spark, args, "ledger_entries")
    calendar = Calendar(spark, _build_spec(args))
    table = entry_streams.week_totals_table(spark, args.target)
    feed.catch_up(entry_streams.keep_week_totals(feed.read(), calendar, table))


@_command("--inbox", "--target", *_SPEC_OPTIONS)
def stream_business_day_streaks(spark: SparkSession, args: Namespace) -> None:
    """Update each account's business-day streaks with new entries."""
    feed = _create_feed(spark, args, "ledger_entries")
    calendar = Calendar(spark, _build_spec(args))
    table = entry_streams.streaks_table(spark, args.target)
    feed.catch_up(entry_streams.keep_streaks(feed.read(), calendar, table))


@_command("--inbox", "--input", "--target")
def stream_current_periods(spark: SparkSession, args: Namespace) -> None:
    """Move each unit's today and current periods by the runs that have arrived."""
    feed = _create_feed(spark, args, "refresh_runs")
    table = calendar_streams.current_periods_table(spark, args.target)
    feed.catch_up(
        calendar_streams.keep_current_periods(
            feed.read(), _read_accepted_units(spark, args), table
        )
    )


@_command("--inbox", "--input", "--target")
def stream_holiday_edits(spark: SparkSession, args: Namespace) -> None:
    """Apply new rule edits to the saved holidays."""
    feed = _create_feed(spark, args, "rule_edits")
    fixed_rules, movable_rules = read_inputs(
        spark, args.input, "fixed_rules", "movable_rules"
    )
    live_holidays = calendar_streams.LiveHolidays(
        _read_accepted_units(spark, args), movable_rules, args.target
    )
    live_holidays.start_from(fixed_rules)
    feed.catch_up(live_holidays.follow(feed.read()))


@_command("name", "--input", "--save")
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query and show its first rows or save the full result."""
    queries = discover_queries()
    if args.name not in queries:
        raise ValueError(
            f"there is no query {args.name!r}; 'folhinha list' shows them all"
        )
    result = queries[args.name](spark, args.input)
    if args.save:
        SavedTable(spark, args.save).replace(result)
    else:
        result.show(truncate=False)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="folhinha", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Show the ready-made queries.")
    for handler, options in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _build_spec(args: Namespace) -> CalendarSpec:
    spec = CalendarSpec(
        as_of=args.as_of or date.today(),
        start=args.start,
        future_years=args.future_years,
        fiscal_start_month=args.fiscal_start_month,
        names=DayNames(args.month_names, args.weekday_names),
    ).without_holidays(args.drop_holiday)
    all_rules = (*spec.fixed_holidays, *spec.movable_holidays, *args.add_holiday)
    unique_rules = {rule.name: rule for rule in all_rules}.values()
    return replace(
        spec,
        fixed_holidays=tuple(
            rule for rule in unique_rules if isinstance(rule, FixedHoliday)
        ),
        movable_holidays=tuple(
            rule for rule in unique_rules if isinstance(rule, MovableHoliday)
        ),
    )


def _read_refresh_runs(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_input(spark, args.input, "refresh_runs")


def _read_ledger_entries(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_input(spark, args.input, "ledger_entries")


def _read_accepted_units(spark: SparkSession, args: Namespace) -> DataFrame:
    return accepted_units(read_input(spark, args.input, "calendar_specs"))


def _create_feed(spark: SparkSession, args: Namespace, table: str) -> Feed:
    return Feed(
        spark, args.inbox, SCHEMAS[table], checkpoint=f"{args.target}/_checkpoint"
    )


def _get_quarantine_table(spark: SparkSession, args: Namespace) -> SavedTable:
    return SavedTable(spark, args.quarantine or f"{args.target.rstrip('/')}-quarantine")


def _register_table(table: SavedTable, args: Namespace) -> None:
    if args.table:
        calendars.update_catalog(table, args.table)
