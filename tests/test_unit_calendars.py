"""Edge case tests for per-unit calendars, checked against date lists built in plain Python."""

from datetime import date, datetime, timedelta
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit, size, struct, to_json

from folhinha import UnitCalendars
from folhinha.dimension.derived import (
    business_day_index,
    find_long_breaks_and_bridge_days,
)
from folhinha.operators.rules import effective_rules
from folhinha.quality.published import validate_unit_calendars
from folhinha.scheduling.business_days import add_business_days
from folhinha.spec import STANDARD_SPEC
from tests.support import make_input_df, collect_sorted_rows

YEAR_DATES = [date(2023, 1, 1) + timedelta(n) for n in range(365)]

# Start date and holidays per unit. The cases are no holidays, holidays from June through August,
# holidays on every date, and a calendar containing only one Sunday.
UNITS = {
    1: (date(2023, 1, 1), []),
    2: (date(2023, 5, 17), [day for day in YEAR_DATES if day.month in (6, 7, 8)]),
    3: (date(2023, 1, 1), YEAR_DATES),
    4: (date(2023, 12, 31), []),
}
BUSINESS_DAYS = {
    unit_id: [
        day
        for day in YEAR_DATES
        if day >= start_date and day.weekday() < 5 and day not in holidays
    ]
    for unit_id, (start_date, holidays) in UNITS.items()
}


@pytest.fixture(scope="module")
def calendars(spark):
    base_spec = {"as_of": datetime(2023, 6, 1), "future_years": 0}
    specs, fixed_rules = [], []
    for unit_id, (start_date, holidays) in UNITS.items():
        specs.append(
            base_spec | {"calendar_id": unit_id, "start_date": str(start_date)}
        )
        for day in holidays:
            base_fields = {
                "rule_id": len(fixed_rules),
                "calendar_id": unit_id,
                "holiday_name": str(day),
            }
            fixed_rules.append(
                base_fields
                | {"month_num": day.month, "day_num": day.day, "rule_order": 1}
            )
    tables = {"calendar_specs": specs, "fixed_rules": fixed_rules, "movable_rules": []}
    return UnitCalendars.of(*(make_input_df(spark, *table) for table in tables.items()))


def test_index_has_running_count_and_adjacent_business_days(calendars):
    columns = ("running_number", "previous_business_day", "next_business_day")
    index_rows = collect_sorted_rows(
        business_day_index(calendars), "calendar_id", "Data", *columns
    )
    assert len(index_rows) == 365 + 229 + 365 + 1
    for unit_id, day, running_number, previous_day, next_day in index_rows:
        business_days = BUSINESS_DAYS[unit_id]
        assert running_number == sum(other <= day for other in business_days)
        assert previous_day == max(
            (other for other in business_days if other < day), default=None
        )
        assert next_day == min(
            (other for other in business_days if other > day), default=None
        )


def test_add_business_days_matches_python_reference(spark, calendars):
    cases = [
        (unit_id, day, offset)
        for unit_id in UNITS
        for day in YEAR_DATES[::4]
        for offset in (-70, -1, 0, 9)
    ]
    facts_df = spark.createDataFrame(cases, "calendar_id BIGINT, day DATE, steps INT")
    for unit_id, day, offset, due_date in collect_sorted_rows(
        add_business_days(facts_df, "day", "steps", calendars)
    ):
        if offset < 0:
            candidates = [
                other for other in reversed(BUSINESS_DAYS[unit_id]) if other < day
            ][-offset - 1 :]
        elif offset == 0:
            candidates = [other for other in BUSINESS_DAYS[unit_id] if other >= day]
        else:
            candidates = [other for other in BUSINESS_DAYS[unit_id] if other > day][
                offset - 1 :
            ]
        assert due_date == (
            candidates[0] if candidates and day >= UNITS[unit_id][0] else None
        )


def test_long_break_can_span_months_or_entire_calendar(calendars):
    assert collect_sorted_rows(find_long_breaks_and_bridge_days(calendars)) == [
        (2, date(2023, 6, 1), date(2023, 8, 31), "break", 92, 92),
        (2, date(2023, 9, 1), date(2023, 9, 1), "bridge", 1, 0),
        (3, date(2023, 1, 1), date(2023, 12, 31), "break", 365, 365),
    ]


def test_unit_with_many_rules_has_compact_lookup_row_and_names_grouped_by_month(
    spark, calendars
):
    fixed_rules_df = spark.range(24_000).selectExpr(
        "id AS rule_id",
        "1L AS calendar_id",
        "format_string('%05d', id) AS holiday_name",
        "int(id % 12 + 1) AS month_num",
        "int(id DIV 12 % 20 + 1) AS day_num",
        "1 AS rule_order",
    )
    movable_rules_df = make_input_df(spark, "movable_rules", [])
    unit_calendar = UnitCalendars(
        calendars.units.filter("calendar_id = 1"),
        effective_rules(fixed_rules_df, movable_rules_df),
    )
    assert collect_sorted_rows(
        unit_calendar.books(), length(to_json(struct("*"))) < 2000
    ) == [(True,)]
    assert (
        collect_sorted_rows(unit_calendar.pages(), size("holiday_names"))
        == [(20,)] * 12
    )
    ((holiday_names,),) = collect_sorted_rows(
        unit_calendar.table().filter("Data = '2023-01-01'"), "Feriado"
    )
    assert holiday_names == " / ".join(
        f"{rule_id:05}" for rule_id in range(0, 24_000, 240)
    )


def test_validation_reports_ambiguous_label_in_one_unit_calendar(calendars):
    corrupted_label = expr(
        "if(calendar_id = 3 AND SemanaIsoNum = 9, 'S08-2023', SemanaAnoIsoNome)"
    )
    corrupted_df = calendars.table().withColumn("SemanaAnoIsoNome", corrupted_label)
    with patch.object(UnitCalendars, "table", lambda _: corrupted_df):
        checks_df = validate_unit_calendars(calendars, STANDARD_SPEC)
    failed_df = checks_df.filter("variant = 'own' AND violations > 0")
    assert collect_sorted_rows(failed_df) == [("own", 3, "SemanaAnoIsoNome", 1)]


def test_forward_fill_uses_value_from_before_start_date(spark, calendars):
    readings = [
        (1, date(2023, 12, 30), 5),
        (4, date(1999, 1, 1), 7),
        (4, date(2024, 1, 1), 9),
    ]
    daily_df = spark.createDataFrame(
        readings, "calendar_id BIGINT, Data DATE, stock INT"
    )
    year_end_calendars = calendars.between(lit(date(2023, 12, 29)), col("last_day"))
    filled_df = year_end_calendars.carry_forward(daily_df).filter(
        "calendar_id IN (1, 4)"
    )
    assert collect_sorted_rows(
        filled_df, "calendar_id", F.day("Data"), "latest.stock"
    ) == [
        (1, 29, None),
        (1, 30, 5),
        (1, 31, 5),
        (4, 31, 7),
    ]
