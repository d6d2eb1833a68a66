"""Tests for the batch jobs, including quarantining, failure recovery and idempotency."""

import csv
import gzip
import re
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from folhinha import Calendar, SavedTable, UnitCalendars, build_calendar
from folhinha.jobs import calendars, entries, queries, restatement, units, upkeep
from folhinha.model import CURRENT_LABELS
from folhinha.operators.rules import apply_edits
from folhinha.operators.validation import InvalidDateTable
from folhinha.quality.changes import as_written_restatement
from folhinha.reports.daily import local_day_totals
from folhinha.sources.inputs import read_input, read_inputs
from folhinha.spec import STANDARD_SPEC, DayNames, FixedHoliday
from tests.odd_tables import EDGE_CASE_NAMES
from tests.support import (
    assert_same_table,
    list_data_files,
    make_input_df,
    collect_sorted_rows,
    run_sql,
    settings,
    stopped_before_commit,
    stopped_while_switching,
    write_inputs,
    capture_calendar_write_plans,
)

CUSTOM_SPEC = replace(
    STANDARD_SPEC,
    start=date(2015, 3, 1),
    future_years=1,
    fiscal_start_month=7,
    fixed_holidays=(FixedHoliday("Festa", 6, 24),),
    names=DayNames(tuple("ABCDEFGHIJKL"), tuple("abcdefg")),
)


def spec(calendar_id, **overrides):
    defaults = {
        "start_date": "2024-10-01",
        "as_of": datetime(2024, 10, 15),
        "future_years": 0,
    }
    return {"calendar_id": calendar_id} | defaults | overrides


def rule(rule_id, name, **date_fields):
    return {
        "rule_id": rule_id,
        "calendar_id": 1,
        "holiday_name": name,
        "rule_order": 1,
    } | date_fields


def make_refresh_runs_df(spark, calendar_id, *timestamps):
    records = (
        {"run_id": n, "calendar_id": calendar_id, "run_at": ts}
        for n, ts in enumerate(timestamps)
    )
    return make_input_df(spark, "refresh_runs", records)


@pytest.fixture
def quarantine(spark, tmp_path):
    return SavedTable(spark, str(tmp_path / "quarantine"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def published(spark, target):
    table = calendars.calendar_table(spark, target)
    calendars.publish_calendar(STANDARD_SPEC, table)
    return table


def test_refresh_only_updates_current_labels_and_extends_date_range(spark, published):
    rows_before = collect_sorted_rows(published.read().drop(*CURRENT_LABELS))
    runs_df = make_refresh_runs_df(
        spark, None, datetime(2025, 1, 1), None, datetime(2200, 1, 1)
    )
    calendars.refresh_calendar(runs_df, published)
    rows_after = collect_sorted_rows(published.read().drop(*CURRENT_LABELS))
    assert len(rows_after) == 4018 and rows_after[: len(rows_before)] == rows_before
    assert set(
        collect_sorted_rows(published.read().filter("AnoAtual = 'Ano atual'"), "Ano")
    ) == {(2025,)}

    stale_runs_df = make_refresh_runs_df(spark, None, datetime(2024, 11, 1))
    assert calendars.refresh_calendar(stale_runs_df, published).as_of == date(
        2025, 1, 1
    )


def test_legacy_calendar_refresh_uses_saved_spec(spark, target):
    table = calendars.calendar_table(spark, target)
    legacy_spec = CUSTOM_SPEC.as_written()
    calendars.publish_calendar(legacy_spec, table)
    rows_before = collect_sorted_rows(table.read().drop(*CURRENT_LABELS))
    refreshed_spec = calendars.refresh_calendar(
        make_refresh_runs_df(spark, None, datetime(2025, 1, 1)), table
    )
    assert (
        refreshed_spec
        == calendars.load_spec(table)
        == replace(legacy_spec, as_of=date(2025, 1, 1))
    )
    assert (
        collect_sorted_rows(table.read().filter("Ano < 2026").drop(*CURRENT_LABELS))
        == rows_before
    )
    assert table.read().filter("Ano = 2026").count() == 365


def test_refresh_rejects_run_over_100_year_limit_and_applies_valid_run(
    spark, published, caplog
):
    runs_df = make_refresh_runs_df(
        spark, None, datetime(2115, 1, 1), datetime(2114, 12, 31)
    )
    assert calendars.refresh_calendar(runs_df.union(runs_df), published).as_of == date(
        2114, 12, 31
    )
    ((run_id, _, reason),) = collect_sorted_rows(
        calendars.rejected_runs_table(published).read()
    )
    assert run_id == 0 and "101 years" in reason and "refused run 0" in caplog.text


def test_counts_entries_outside_calendar_range(spark):
    timestamps = [
        None,
        datetime(2019, 12, 31, 23),
        datetime(2029, 12, 31, 23),
        datetime(2030, 1, 1),
    ]
    ledger_df = make_input_df(
        spark, "ledger_entries", ({"booked_at": ts} for ts in timestamps)
    )
    assert calendars.report_out_of_range_entries(ledger_df, STANDARD_SPEC) == 2


def test_invalid_calendar_is_not_published(published):
    oversized_spec = replace(STANDARD_SPEC, future_years=100)
    with pytest.raises(InvalidDateTable, match="MesAnoNome"):
        calendars.publish_calendar(oversized_spec, published)
    assert published.read().count() == 3653
    assert published.read().schema["MesNome"].metadata["sort_by"] == "MesNum"


def test_publish_quarantines_invalid_input_and_recovers_from_interruption(
    spark, tmp_path, target, quarantine
):
    folder = write_inputs(
        tmp_path,
        calendar_specs=[spec(1), spec(2, fiscal_start_month=13)],
        fixed_rules=[rule(7, "Nunca", month_num=2, day_num=30)],
        movable_rules=[rule(8, " ", offset_days=1)],
    )
    table = units.unit_calendars_table(spark, target)
    with stopped_before_commit(table):
        units.publish_calendars_from_inputs(folder, table, quarantine)
    assert not table.exists()
    units.publish_calendars_from_inputs(folder, table, quarantine)
    assert collect_sorted_rows(table.read().groupBy("calendar_id").count()) == [(1, 92)]
    assert collect_sorted_rows(
        quarantine.read(), "calendar_id", "rule_id", "problem"
    ) == [
        (1, 7, "month_num and day_num make no date"),
        (1, 8, "holiday_name is missing or blank"),
        (2, None, "fiscal_start_month is not 1 to 12"),
    ]


def test_unit_calendar_refresh_matches_full_rebuild(spark, target):
    def build_unit_calendars(as_of):
        specs_df = make_input_df(
            spark, "calendar_specs", [spec(1, as_of=as_of), spec(2)]
        )
        prior_year_rules_df = make_input_df(
            spark, "movable_rules", [rule(1, "Cedo", offset_days=-130)]
        )
        return UnitCalendars.of(
            specs_df, make_input_df(spark, "fixed_rules", []), prior_year_rules_df
        )

    table = units.unit_calendars_table(spark, target)
    unit_calendars = build_unit_calendars(datetime(2024, 10, 15))
    runs_df = make_refresh_runs_df(spark, 1, datetime(2025, 1, 2), datetime(1970, 1, 1))
    units.publish_unit_calendars(unit_calendars, table)
    files_before = list_data_files(table)
    with stopped_before_commit(table):
        units.refresh_unit_calendars(unit_calendars, runs_df, table)
    changes_df = units.refresh_unit_calendars(unit_calendars, runs_df, table)
    counts_df = changes_df.groupBy("calendar_id", "change_kind").count()
    assert collect_sorted_rows(counts_df) == [(1, "insert", 365), (1, "update", 92)]
    assert units.refresh_unit_calendars(unit_calendars, runs_df, table).count() == 0
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        build_unit_calendars(datetime(2025, 1, 2)).table()
    )
    assert (len(files_before), len(files_before & list_data_files(table))) == (2, 1)


def test_refresh_from_saved_spec_requires_and_preserves_spec(spark, target):
    table = units.unit_calendars_table(spark, target)
    runs_df = make_refresh_runs_df(spark, 1, datetime(2026, 1, 1))
    with pytest.raises(FileNotFoundError, match="no calendar parameters"):
        units.refresh_from_saved_spec(runs_df, table)

    def publish(as_of, target_table):
        specs = [spec(1, as_of=as_of, fiscal_start_month=7), spec(2)]
        units.publish_legacy_calendars(
            make_input_df(spark, "calendar_specs", specs), target_table, CUSTOM_SPEC
        )
        return target_table

    publish(datetime(2024, 10, 15), table)
    with pytest.raises(
        ValueError, match="holds legacy calendars, not a single calendar"
    ):
        calendars.refresh_calendar(runs_df, table)
    with stopped_while_switching(table):
        units.refresh_from_saved_spec(runs_df, table)
    units.refresh_from_saved_spec(runs_df, table)
    rebuilt_table = publish(
        datetime(2026, 1, 1), units.unit_calendars_table(spark, f"{target}-fresh")
    )
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(
        rebuilt_table.read()
    )
    assert collect_sorted_rows(
        units.unit_specs_table(table).read()
    ) == collect_sorted_rows(units.unit_specs_table(rebuilt_table).read())


def assert_days_not_sorted_or_shuffled(spark, job):
    spark_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, spark_conf):
        publish_plan, update_plan = capture_calendar_write_plans(spark, job)
        assert {key: spark.conf.get(key) for key in spark_conf} == spark_conf
    for plan in publish_plan, update_plan:
        assert "WriteFiles" in plan
        assert not re.search(r"\) (Sort|Exchange).*\nInput.*DataAtual", plan)


def test_refresh_from_saved_spec_does_not_sort_or_shuffle_days(spark, target):
    table = units.unit_calendars_table(spark, target)
    runs_df = make_refresh_runs_df(spark, 1, datetime(2026, 1, 1))

    def publish_and_refresh():
        units.publish_legacy_calendars(
            make_input_df(spark, "calendar_specs", [spec(1)]), table
        )
        units.refresh_from_saved_spec(runs_df, table)

    assert_days_not_sorted_or_shuffled(spark, publish_and_refresh)


def test_unit_calendar_refresh_does_not_sort_or_shuffle_days(spark, tmp_path, target):
    table = units.unit_calendars_table(spark, target)
    runs_df = make_refresh_runs_df(spark, 1, datetime(2026, 1, 1))
    unit_calendars = UnitCalendars.read(
        spark, write_inputs(tmp_path, calendar_specs=[spec(1)])
    )

    def publish_and_refresh():
        units.publish_unit_calendars(unit_calendars, table)
        units.refresh_unit_calendars(unit_calendars, runs_df, table)

    assert_days_not_sorted_or_shuffled(spark, publish_and_refresh)


def test_custom_calendar_applies_holiday_edits_and_reports_ambiguous_labels(
    spark, target
):
    fixed_rules = [
        rule(1, "Festa", month_num=12, day_num=25),
        rule(2, "Finados", month_num=10, day_num=2),
    ]
    added_rules = make_input_df(spark, "fixed_rules", fixed_rules), make_input_df(
        spark, "movable_rules", []
    )
    month_fields = {"locale_code": "xx", "name_kind": "month"}
    month_names = [
        month_fields | {"name_id": n, "name_num": n, "name_text": f"Lua {n}"}
        for n in (11, 12)
    ]
    specs_df = make_input_df(
        spark, "calendar_specs", [spec(1, locale_code="xx"), spec(2)]
    )
    table = units.unit_calendars_table(spark, target)
    locales_df = make_input_df(spark, "locale_names", month_names)
    units.publish_custom_calendars(
        specs_df, ["Consciência Negra"], added_rules, locales_df, table
    )
    days_df = table.read().filter(
        "calendar_id = 1 AND Dia IN (2, 20, 25) AND E_Feriado = 1"
    )
    assert collect_sorted_rows(days_df, "Data", "Feriado", "MesAtual") == [
        (date(2024, 10, 2), "Finados", "Mês atual"),
        (date(2024, 12, 25), "Natal / Festa", "Lua/24"),
    ]
    ambiguous_columns = ("MesAnoNome", "MesAtual", "MesFiscalNomeAbrev", "MesNomeAbrev")
    assert collect_sorted_rows(units.ambiguous_labels_table(table).read()) == [
        (1, name, 1) for name in ambiguous_columns
    ]


def test_month_and_weekday_labels_are_validated_separately(spark, capsys):
    days_df = build_calendar(spark, STANDARD_SPEC).selectExpr(
        "Ano % 2 AS calendar_id", "*"
    )
    checks_df = units.check_named_labels(days_df.repartition(2))
    checks_df.explain()
    shuffles = re.findall("Exchange .*", capsys.readouterr().out)
    assert shuffles and not any(
        "Mes" in keys and "DiaSemana" in keys for keys in shuffles
    )
    assert collect_sorted_rows(
        checks_df.groupBy("calendar_id", "violations").count()
    ) == [(0, 0, 8), (1, 0, 8)]


def test_restatement_updates_only_entries_affected_by_rule_changes(spark, target):
    def make_fixed_rules_df(day):
        return make_input_df(
            spark, "fixed_rules", [rule(1, "Festa", month_num=10, day_num=day)]
        )

    specs_df = make_input_df(spark, "calendar_specs", [spec(1), spec(2)])
    bookings = [(1, 1, 1), (1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 2)]
    records = [
        {"entry_id": n, "calendar_id": unit, "booked_at": datetime(2024, 10, day)}
        for n, unit, day in bookings
    ]
    movable_rules_df = make_input_df(spark, "movable_rules", [])
    table = restatement.holiday_entries_table(spark, target)
    original_calendars = UnitCalendars.of(
        specs_df, make_fixed_rules_df(1), movable_rules_df
    )
    restatement.save_entries(
        make_input_df(spark, "ledger_entries", records), original_calendars, table
    )
    files_before = list_data_files(table)
    with stopped_while_switching(table):
        restatement.restate_entries(make_fixed_rules_df(2), movable_rules_df, table)
    restatement.restate_entries(make_fixed_rules_df(2), movable_rules_df, table)
    assert collect_sorted_rows(
        table.read(), "entry_id", "Feriado", "E_DiaUtil", "restated"
    ) == [
        (1, None, 1, True),
        (2, "Festa", 0, True),
        (3, None, 1, False),
        (4, None, 1, False),
    ]
    assert (len(files_before), len(files_before & list_data_files(table))) == (2, 1)


def test_export_writes_standard_csv_and_overwrites_previous_export(
    spark, tmp_path, target
):
    holidays = [
        rule(n, name, month_num=11, day_num=n + 1)
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    folder = write_inputs(
        tmp_path, calendar_specs=[spec(1), spec(2)], fixed_rules=holidays
    )
    days_df = UnitCalendars.read(spark, folder).table()
    table = units.export_table(spark, target)
    units.export_calendars(days_df, table)
    units.export_calendars(days_df.filter("calendar_id = 1"), table)
    exported_rows = []
    for path in Path(target).rglob("*.csv"):
        with path.open(encoding="utf-8", newline="") as csv_file:
            exported_rows += csv.DictReader(csv_file)
    assert len(exported_rows) == table.read().count() == 92
    assert sorted(row["Feriado"] for row in exported_rows if row["Feriado"]) == sorted(
        EDGE_CASE_NAMES
    )


def test_export_query_writes_standard_csv_with_gzip_compression(spark, tmp_path):
    holidays = [
        rule(n, name, month_num=11, day_num=n + 1)
        for n, name in enumerate(EDGE_CASE_NAMES)
    ]
    folder = write_inputs(tmp_path, calendar_specs=[spec(1)], fixed_rules=holidays)
    days_df, exported_rows = queries.export_calendar_files(spark, folder), []
    files = [Path(name.removeprefix("file:")) for name in days_df.inputFiles()]
    for path in files:
        with gzip.open(path, "rt", encoding="utf-8", newline="") as csv_file:
            exported_rows += csv.DictReader(csv_file)
    assert len(exported_rows) == days_df.count() == 92
    assert sum(path.stat().st_size for path in files) < 40 * 92
    assert sorted(row["Feriado"] for row in exported_rows if row["Feriado"]) == sorted(
        EDGE_CASE_NAMES
    )
    assert collect_sorted_rows(days_df.dropna(), "Feriado") == [
        (name,) for name in sorted(EDGE_CASE_NAMES)
    ]


def test_each_entry_is_loaded_or_quarantined_exactly_once(
    spark, odd_folder, target, quarantine
):
    ledger_df = read_input(spark, odd_folder, "ledger_entries")
    duplicate_date_spec = replace(STANDARD_SPEC.as_written(), start=date(2000, 1, 1))
    calendar_df = build_calendar(spark, duplicate_date_spec)
    fact_table = entries.fact_table(spark, target)
    with stopped_before_commit(fact_table):
        entries.load_dated_entries(ledger_df, calendar_df, fact_table, quarantine)
    entries.load_dated_entries(ledger_df, calendar_df, fact_table, quarantine)
    combined_df = fact_table.read().unionByName(
        quarantine.read(), allowMissingColumns=True
    )
    assert collect_sorted_rows(combined_df, *ledger_df.columns) == collect_sorted_rows(
        ledger_df.distinct()
    )
    assert set(collect_sorted_rows(quarantine.read(), "load_status")) == {
        ("no_date",),
        ("uncovered",),
    }
    assert Path(target, "AnoFiscal=2024-2025").is_dir()


def test_incremental_load_is_idempotent(spark, target):
    def load_batch(load_number, *bookings):
        records = [
            {
                "entry_id": entry_id,
                "calendar_id": 1,
                "booked_at": booked_at,
                "amount_cents": 10,
            }
            for entry_id, booked_at in bookings
        ]
        ledger_df = make_input_df(spark, "ledger_entries", records)
        entries.apply_incremental_load(
            ledger_df, load_number, Calendar(spark), summary_table
        )

    summary_table = entries.month_summary_table(spark, target)
    monday = datetime(2024, 9, 2)
    sunday = datetime(2024, 9, 1)
    august_day = datetime(2024, 8, 1)
    load_batch(1, (1, monday), (1, monday), (2, august_day))
    with stopped_before_commit(summary_table):
        load_batch(2, (3, sunday))
    load_batch(2, (3, sunday))
    load_batch(2, (3, sunday))
    assert collect_sorted_rows(summary_table.read()) == [
        (1, 202408, 1, 10, 10, 1, 1),
        (1, 202409, 2, 20, 10, 1, 2),
    ]


def test_merge_quarantines_unknown_edit_kinds_and_is_idempotent(
    spark, odd_folder, target, quarantine
):
    fixed_rules_df, edits_df = read_inputs(
        spark, odd_folder, "fixed_rules", "rule_edits"
    )
    merged_table = SavedTable(spark, target)
    upkeep.merge_rule_edits(fixed_rules_df, edits_df, merged_table, quarantine)
    assert set(collect_sorted_rows(quarantine.read(), "edit_kind")) == {
        (None,),
        ("PUT",),
    }
    reapplied_df = apply_edits(merged_table.read(), edits_df)
    assert collect_sorted_rows(reapplied_df.drop("origin")) == collect_sorted_rows(
        merged_table.read().drop("origin")
    )


def test_each_imported_row_is_retained_or_quarantined(
    spark, odd_folder, target, quarantine
):
    imported_df = read_input(spark, odd_folder, "imported_days")
    repaired_table = SavedTable(spark, target)
    upkeep.repair_date_tables(imported_df, repaired_table, quarantine)
    retained_ids = collect_sorted_rows(
        repaired_table.read().filter("NOT is_filled"), "line_id"
    )
    assert sorted(
        retained_ids + collect_sorted_rows(quarantine.read(), "line_id")
    ) == collect_sorted_rows(imported_df, "line_id")
    assert set(collect_sorted_rows(quarantine.read(), "reason")) == {
        ("incomplete",),
        ("superseded",),
    }


def test_task_retries_do_not_drop_or_duplicate_rows(spark, odd_folder, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise InterruptedError("stopped on purpose")

    ledger_df = read_input(spark, odd_folder, "ledger_entries")
    table = SavedTable(spark, target)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unit_calendars = UnitCalendars.read(spark, odd_folder)
        enriched_df = unit_calendars.attach(
            ledger_df.repartition(4), "booked_at", "Feriado"
        )
        table.replace(enriched_df.mapInArrow(fail_first_attempt, enriched_df.schema))
    columns = ["entry_id", "Data", "Feriado"]
    expected = run_sql(odd_folder, "attach_own_calendar").select(columns)
    assert_same_table(table.read().select(columns).toArrow(), expected)


def test_reports_match_for_raw_and_enriched_entries(spark, odd_folder):
    ledger_df, specs_df = read_inputs(
        spark, odd_folder, "ledger_entries", "calendar_specs"
    )
    calendar = Calendar(spark)
    unit_calendars = UnitCalendars.read(spark, odd_folder)
    enriched_df = calendar.attach(ledger_df, "booked_at", *entries.LOADED_ATTRIBUTES)
    for build_report in (
        lambda df: as_written_restatement(df, calendar),
        lambda df: local_day_totals(df, specs_df, unit_calendars),
        lambda df: unit_calendars.attach(df, "booked_at", "AnoFiscal").select(
            "entry_id", "AnoFiscal"
        ),
    ):
        assert collect_sorted_rows(build_report(enriched_df)) == collect_sorted_rows(
            build_report(ledger_df)
        )
