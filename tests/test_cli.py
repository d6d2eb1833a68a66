"""End-to-end CLI tests, from argument parsing to saved tables."""

from datetime import date

import pytest

from folhinha.cli import main
from tests.support import collect_sorted_rows, run_sql


def run(command, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return main([*command.split(), *flags])


def test_list_prints_query_descriptions(capsys):
    assert run("list") == 0
    assert "date_spine: One row for every day" in capsys.readouterr().out


def test_refresh_preserves_custom_holidays_and_weekday_names(
    spark, small_folder, tmp_path
):
    holiday_flags = "--drop-holiday=Tiradentes --add-holiday=Natal=04-20 --add-holiday=Pascoela=easter+22"
    options = {"as_of": "2024-10-15", "weekday_names": "Mo,Tu,We,Th,Fr,Sa,Su"}
    assert run(f"publish-calendar {holiday_flags}", target=tmp_path, **options) == 0
    assert run("refresh-calendar", input=small_folder, target=tmp_path) == 0
    days_df = spark.read.parquet(str(tmp_path)).filter(
        "Data BETWEEN '2024-04-20' AND '2024-04-22'"
    )
    assert collect_sorted_rows(days_df, "Dia", "DiaSemanaNome", "Feriado") == [
        (20, "Sa", "Natal"),
        (21, "Su", None),
        (22, "Mo", "Pascoela"),
    ]


@pytest.mark.usefixtures("spark")
def test_refresh_reports_changes_and_export_writes_csv(small_folder, tmp_path, capsys):
    assert (
        run(
            "refresh-own-calendars", input=small_folder, target=tmp_path / "unpublished"
        )
        == 0
    )
    expected_days = run_sql(
        small_folder, "calendar_variants", "FROM result WHERE variant = 'refreshed'"
    )
    assert f"insert|{expected_days.num_rows}|" in capsys.readouterr().out
    assert (
        run("export-calendar-files", input=small_folder, target=tmp_path / "export")
        == 0
    )
    assert any((tmp_path / "export").glob("*.csv"))


def test_stream_saves_initial_holidays_before_any_edits(spark, small_folder, tmp_path):
    paths = {
        "input": small_folder,
        "inbox": tmp_path / "inbox",
        "target": tmp_path / "live",
    }
    assert run("stream-holiday-edits", **paths) == 0
    saved_df = spark.read.parquet(str(paths["target"]))
    assert saved_df.count() == run_sql(small_folder, "own_holiday_table").num_rows


def test_query_prints_or_saves_result(spark, small_folder, tmp_path, capsys):
    assert run("query orders_by_fiscal_quarter", input=small_folder) == 0
    assert "order_count" in capsys.readouterr().out
    assert run("query orders_by_fiscal_quarter", input=small_folder, save=tmp_path) == 0
    assert spark.read.parquet(str(tmp_path)).count() == 54


@pytest.mark.usefixtures("spark")
def test_invalid_arguments_print_single_line_errors(tmp_path, capsys):
    assert run("publish-calendar", target=tmp_path, fiscal_start_month=13) == 1
    assert run("query nothing", input=tmp_path) == 1
    month_error, query_error = capsys.readouterr().err.splitlines()
    assert (
        "fiscal_start_month must be 1 to 12" in month_error
        and "no query 'nothing'" in query_error
    )
