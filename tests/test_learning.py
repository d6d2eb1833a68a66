"""Tests for the ML models against brute-force solutions, model invariants or held-out data."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from dateutil.easter import easter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from folhinha import Calendar, UnitCalendars
from folhinha.learning import forecasts, lateness, queries, segments
from folhinha.sources.inputs import read_input
from tests.support import make_input_df, collect_sorted_rows, run_sql, write_inputs

parametrize_datasets = pytest.mark.parametrize(
    "folder", ["medium_folder", "odd_folder"], indirect=True
)


def sum_squared_error(pdf, prediction_col, actual_col):
    return ((pdf[prediction_col] - pdf[actual_col]) ** 2).sum()


@parametrize_datasets
def test_calendar_effects_match_least_squares_fit(spark, folder):
    days_pdf = run_sql(
        folder,
        "own_days",
        """SELECT result.calendar_id, Data, E_FinalSemana, E_Feriado, count(entry_id) AS entries
        FROM result LEFT JOIN ledger_entries AS ledger
            ON ledger.calendar_id = result.calendar_id AND booked_at::DATE = Data
        WHERE Data <= today GROUP BY ALL ORDER BY ALL""",
    ).to_pandas()
    fits = collect_sorted_rows(queries.fit_calendar_effects(spark, folder))
    for fit, (unit, unit_pdf) in zip(
        fits, days_pdf.groupby("calendar_id"), strict=True
    ):
        years = np.arange(len(unit_pdf)) / 365
        design_matrix = np.column_stack(
            [np.ones(len(unit_pdf)), years, unit_pdf.E_FinalSemana, unit_pdf.E_Feriado]
        )
        coefficients, _, rank, _ = np.linalg.lstsq(design_matrix, unit_pdf.entries)
        rmse = np.sqrt(np.mean((design_matrix @ coefficients - unit_pdf.entries) ** 2))
        expected = (
            pytest.approx((*coefficients, rmse), abs=1e-9) if rank == 4 else (None,) * 5
        )
        assert fit[:2] == (unit, len(unit_pdf))
        assert fit[2:] == expected


def test_forecast_outperforms_constant_baseline_on_held_out_days(spark, medium_folder):
    forecast_pdf = queries.forecast_daily_entries(spark, medium_folder).toPandas()
    baseline_error = sum_squared_error(forecast_pdf, "baseline_count", "actual_count")
    assert (
        sum_squared_error(forecast_pdf, "forecast_count", "actual_count")
        < 0.9 * baseline_error
    )


def test_forecast_covers_horizon_without_data_leakage(spark, odd_folder):
    expected = run_sql(
        odd_folder,
        "own_days",
        """SELECT calendar_id, Data, E_DiaUtil, count(*) FILTER (booked_at::DATE = Data),
            count(*) FILTER (DATE '2024-10-15' - booked_at::DATE BETWEEN 0 AND 364) / 365
        FROM result LEFT JOIN ledger_entries USING (calendar_id)
        WHERE Data BETWEEN '2024-10-16' AND '2024-12-31' GROUP BY ALL ORDER BY ALL""",
    )
    actual_rows = collect_sorted_rows(queries.forecast_daily_entries(spark, odd_folder))
    assert [row[:-1] for row in actual_rows] == [
        tuple(row.values()) for row in expected.to_pylist()
    ]
    assert all(0 <= row[-1] < np.inf for row in actual_rows)

    history_df = read_input(spark, odd_folder, "ledger_entries").where(
        "booked_at < '2024-10-16'"
    )
    unit_calendars = UnitCalendars.read(spark, odd_folder)
    history_forecast_df = forecasts.forecast_daily_entries(
        history_df, unit_calendars, date(2024, 10, 15), date(2024, 12, 31)
    )
    assert [row[-1] for row in collect_sorted_rows(history_forecast_df)] == [
        row[-1] for row in actual_rows
    ]


def test_old_entry_affects_forecast(spark, tmp_path):
    def run_forecast(*timestamps):
        ledger_df = make_input_df(
            spark,
            "ledger_entries",
            (unit_spec | {"booked_at": ts} for ts in timestamps),
        )
        forecast_df = forecasts.forecast_daily_entries(
            ledger_df, unit_calendars, date(2024, 10, 15), date(2024, 10, 22)
        )
        return collect_sorted_rows(forecast_df, "Data", "forecast_count")

    unit_spec = {"calendar_id": 1, "as_of": datetime(2024, 10, 15)}
    recent_ts = datetime(2024, 10, 1)
    unit_calendars = UnitCalendars.read(
        spark, write_inputs(tmp_path, calendar_specs=[unit_spec])
    )
    assert run_forecast(recent_ts) != run_forecast(recent_ts, datetime(2010, 1, 1))


def test_detects_injected_closures_and_ignores_listed_holidays_and_outages(
    spark, tmp_path
):
    rng, bookings = np.random.default_rng(1), []
    for day in (datetime(2020, 1, 1) + timedelta(n) for n in range(1827)):
        easter_offset = (day.date() - easter(day.year)).days
        is_closed = f"{day:%m-%d}" in ("08-15", "09-07") or easter_offset == 39
        rate = 0.2 if is_closed else 12 if day.weekday() < 5 else 2
        bookings += [(1, day)] * rng.poisson(rate) + [(2, day)] * rng.poisson(6)
    peak_days_except_outage = (
        datetime(2023, 3, day) for day in range(1, 32) if day != 14
    )
    bookings += [(2, day) for day in peak_days_except_outage] * 200
    base_rule = {
        "rule_id": 1,
        "calendar_id": 1,
        "holiday_name": "Festa",
        "rule_order": 1,
    }
    folder = write_inputs(
        tmp_path,
        calendar_specs=[
            {"calendar_id": unit, "as_of": datetime(2024, 12, 31)} for unit in (1, 2)
        ],
        fixed_rules=[base_rule | {"month_num": 9, "day_num": 7}],
        movable_rules=[
            base_rule
            | {"calendar_id": 3, "holiday_name": "Ascensão", "offset_days": 39}
        ],
        ledger_entries=[
            {"entry_id": n, "calendar_id": unit, "booked_at": day}
            for n, (unit, day) in enumerate(bookings)
        ],
    )
    candidates_df = queries.detect_unlisted_holidays(spark, folder)
    assert [row[:6] for row in collect_sorted_rows(candidates_df)] == [
        (1, "fixed", 8, 15, None, None),
        (1, "movable", None, None, 39, "Ascensão"),
    ]


def test_holiday_detection_scales_partitions_with_day_count(spark, tmp_path, capsys):
    date_range = {"start_date": "1950-01-01", "as_of": datetime(2024, 1, 1)}
    bookings = [
        (unit, datetime(year, 1, 4)) for unit in range(50) for year in (1950, 2024)
    ]
    folder = write_inputs(
        tmp_path,
        calendar_specs=[{"calendar_id": unit, **date_range} for unit in range(50)],
        ledger_entries=[
            {"calendar_id": unit, "booked_at": ts} for unit, ts in bookings
        ],
    )
    queries.detect_unlisted_holidays(spark, folder).explain()
    # 1.35 million days need seven partitions on both sides of the join that generates them.
    assert capsys.readouterr().out.count("L, 7), ") == 2


def test_lateness_model_outperforms_channel_baseline_without_label_leakage(
    spark, medium_folder
):
    def predict(entries_df):
        predictions_df = lateness.predict_late_entries(
            entries_df, Calendar(spark), date(2024, 1, 1)
        )
        return predictions_df.orderBy("entry_id").toPandas()

    ledger_df = read_input(spark, medium_folder, "ledger_entries")
    masked_received_at = when(F.year("booked_at") < 2024, col("received_at")).otherwise(
        col("booked_at")
    )
    original_pdf = predict(ledger_df)
    masked_pdf = predict(ledger_df.withColumn("received_at", masked_received_at))
    baseline_error = sum_squared_error(original_pdf, "baseline_probability", "is_late")
    assert (
        sum_squared_error(original_pdf, "late_probability", "is_late") < baseline_error
    )
    np.testing.assert_allclose(
        masked_pdf.late_probability, original_pdf.late_probability, rtol=1e-9
    )


@pytest.mark.parametrize("distinct_profiles", [1, 3, 4])
def test_nearly_identical_profiles_get_distinct_segments(spark, distinct_profiles):
    bookings = [
        {"account_id": account, "booked_at": datetime(2024, 1, 1 if n else 2)}
        for account in range(8)
        for n in range(100 + account % distinct_profiles)
    ]
    entries_df = make_input_df(spark, "ledger_entries", bookings)
    segments_df = segments.cluster_weekday_profiles(entries_df, Calendar(spark))
    pairs = set(collect_sorted_rows(segments_df, "entry_count", "segment"))
    assert len(pairs) == len({segment for _, segment in pairs}) == distinct_profiles
