"""Test a single calendar against hand-computed golden rows and Python's date arithmetic."""

from dataclasses import replace
from datetime import date, datetime, timedelta
from itertools import zip_longest

import pytest
from dateutil.easter import easter
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    lit,
    make_date,
)

from folhinha import (
    Calendar,
    CalendarSpec,
    Conventions,
    DayAttributes,
    DayNames,
    FixedHoliday,
    MovableHoliday,
    attach_calendar,
    build_calendar,
)
from folhinha.functions.easter import easter_date
from folhinha.functions.periods import iso_date
from folhinha.model import CALENDAR_COLUMNS, CURRENT_LABELS
from folhinha.operators.holidays import holiday_table, join_holidays
from folhinha.operators.spine import date_spine
from folhinha.scheduling.business_days import add_business_days, business_days_between
from folhinha.spec import ORDER_HISTORY_SPEC, STANDARD_SPEC
from tests.support import collect_sorted_rows

GOLDEN_DAYS = [
    date(2021, 1, 1),
    date(2024, 10, 15),
    date(2024, 10, 20),
    date(2024, 12, 30),
]
GOLDEN = {
    "Data": GOLDEN_DAYS,
    "Feriado": ["Confraternização Universal", None, None, None],
    "E_Feriado": [1, 0, 0, 0],
    "Ano": [2021, 2024, 2024, 2024],
    "Dia": [1, 15, 20, 30],
    "MesNum": [1, 10, 10, 12],
    "MesNome": ["Janeiro", "Outubro", "Outubro", "Dezembro"],
    "MesNomeAbrev": ["Jan", "Out", "Out", "Dez"],
    "MesAnoNome": ["Jan/21", "Out/24", "Out/24", "Dez/24"],
    "MesAnoNum": [202101, 202410, 202410, 202412],
    "TrimestreNum": [1, 4, 4, 4],
    "TrimestreAnoNum": [202101, 202404, 202404, 202404],
    "TrimestreAnoNome": ["T1-2021", "T4-2024", "T4-2024", "T4-2024"],
    "DiaSemanaNum": [5, 2, 7, 1],
    "DiaSemanaNome": ["Sexta-feira", "Terça-feira", "Domingo", "Segunda-feira"],
    "DiaSemanaNomeAbrev": ["Sex", "Ter", "Dom", "Seg"],
    "SemanaIsoNum": [53, 42, 42, 1],
    "AnoIso": [2020, 2024, 2024, 2025],
    "SemanaAnoIsoNum": [202053, 202442, 202442, 202501],
    "SemanaAnoIsoNome": ["S53-2020", "S42-2024", "S42-2024", "S01-2025"],
    "E_FinalSemana": [0, 0, 1, 0],
    "E_DiaUtil": [0, 1, 0, 1],
    "DataAtual": ["2021-01-01", "Data atual", "2024-10-20", "2024-12-30"],
    "SemanaAtual": ["S53-2020", "Semana atual", "Semana atual", "S01-2025"],
    "MesAtual": ["Jan/21", "Mês atual", "Mês atual", "Dez/24"],
    "TrimestreAtual": [
        "T1-2021",
        "Trimestre atual",
        "Trimestre atual",
        "Trimestre atual",
    ],
    "AnoAtual": ["2021", "Ano atual", "Ano atual", "Ano atual"],
    "AnoFiscal": ["2020-2021", "2024-2025", "2024-2025", "2024-2025"],
    "MesFiscalNum": [10, 7, 7, 9],
    "MesFiscalNome": ["Janeiro", "Outubro", "Outubro", "Dezembro"],
    "MesFiscalNomeAbrev": ["Jan", "Out", "Out", "Dez"],
    "TrimestreFiscal": ["T4", "T3", "T3", "T3"],
}
LEGACY_GOLDEN = GOLDEN | {
    "DiaSemanaNum": [6, 3, 1, 2],
    "DiaSemanaNome": ["Sábado", "Quarta-feira", "Segunda-feira", "Terça-feira"],
    "DiaSemanaNomeAbrev": ["Sáb", "Qua", "Seg", "Ter"],
    "SemanaAnoIsoNome": ["S53-2021", "S42-2024", "S42-2024", "S01-2024"],
    "E_FinalSemana": [1, 0, 0, 0],
    "E_DiaUtil": [0, 1, 1, 1],
    "SemanaAtual": ["S53-2021", "Semana atual", "Semana atual", "S01-2024"],
    "AnoFiscal": ["2020/2021", "2024-2025", "2024-2025", "2024-2025"],
}


@pytest.mark.parametrize(
    ("spec", "expected"),
    [(STANDARD_SPEC, GOLDEN), (STANDARD_SPEC.as_written(), LEGACY_GOLDEN)],
)
def test_golden_rows(spark, spec, expected):
    days_df = (
        build_calendar(spark, spec)
        .filter(col("Data").isin(GOLDEN_DAYS))
        .orderBy("Data")
    )
    assert days_df.columns == list(expected)
    assert days_df.toArrow().to_pydict() == expected


def test_days_holidays_weekends_and_business_days_per_year(spark):
    spec = CalendarSpec(as_of=date(2025, 1, 1), start=date(1998, 1, 1))
    flag_sums = map(F.sum, ("E_Feriado", "E_FinalSemana", "E_DiaUtil"))
    yearly_df = build_calendar(spark, spec).groupBy("Ano").agg(count("*"), *flag_sums)
    assert collect_sorted_rows(yearly_df.filter("Ano IN (1998, 2000, 2024, 2030)")) == [
        (1998, 365, 19, 104, 245),
        (2000, 366, 18, 106, 247),
        (2024, 366, 19, 104, 248),
        (2030, 365, 18, 104, 247),
    ]


def test_current_labels_cover_full_periods(spark):
    label_counts = (
        count_if(col(column) == label) for column, label in CURRENT_LABELS.items()
    )
    assert collect_sorted_rows(
        build_calendar(spark, STANDARD_SPEC).agg(*label_counts)
    ) == [(1, 7, 31, 92, 366)]


def test_current_week_spans_year_boundary(spark):
    spec = CalendarSpec(as_of=date(2021, 1, 1), start=date(2020, 12, 1), future_years=0)
    week_df = build_calendar(spark, spec).filter("SemanaAtual = 'Semana atual'")
    assert collect_sorted_rows(week_df.agg(F.min("Data"), F.max("Data"))) == [
        (date(2020, 12, 28), date(2021, 1, 3))
    ]


def test_easter_matches_dateutil_for_gregorian_years(spark):
    easter_df = spark.range(1583, 4100).select("id", easter_date(col("id")))
    assert collect_sorted_rows(easter_df) == [
        (year, easter(year)) for year in range(1583, 4100)
    ]


def test_legacy_easter_is_a_week_late_in_known_years(spark):
    years_df = spark.range(1995, 2033)
    legacy_dates = dict(
        collect_sorted_rows(years_df.select("id", easter_date(col("id"), "ceiling")))
    )
    late_years = {1995, 1998, 2022, 2026, 2029, 2030, 2032}
    for year in (*range(1995, 2002), *range(2020, 2033)):
        assert legacy_dates[year] == easter(year) + timedelta(
            7 if year in late_years else 0
        )


def test_iso_weeks_match_python_over_max_date_range(spark):
    spec = CalendarSpec(
        as_of=date(2199, 1, 1), start=date(1900, 1, 1), future_years=100
    )
    days = (
        Calendar(spark, spec).days("AnoIso", "SemanaIsoNum", "DiaSemanaNum").toArrow()
    )
    assert days.num_rows == 146_097
    for day, *iso_fields in zip(*days.to_pydict().values()):
        assert tuple(iso_fields) == tuple(day.isocalendar())


def test_iso_date_matches_string_cast_including_extreme_years(spark):
    day = date_from_unix_date(col("id").cast("int"))
    days_df = spark.range(-800_000, 3_000_000, 97)
    assert days_df.filter(~iso_date(day).eqNullSafe(day.cast("string"))).count() == 0


def test_fiscal_periods_for_every_start_month(spark):
    month_pairs_df = spark.range(144).selectExpr(
        "int(id % 12 + 1) AS start", "int(id div 12 + 1) AS month"
    )
    day = make_date(lit(2024), "month", lit(15))
    columns = DayAttributes(day, fiscal_start_month=col("start")).columns(
        "AnoFiscal", "MesFiscalNum", "TrimestreFiscal"
    )
    for start, month, year, fiscal_month, quarter in collect_sorted_rows(
        month_pairs_df.select("*", *columns)
    ):
        months_in_fiscal_order = [*range(start, 13), *range(1, start)]
        assert fiscal_month == months_in_fiscal_order.index(month) + 1
        assert quarter == f"T{(fiscal_month + 2) // 3}"
        assert year == (
            "2024" if start == 1 else "2024-2025" if month >= start else "2023-2024"
        )


def test_multiple_holidays_on_same_date(spark):
    def get_holiday_names(spec):
        return collect_sorted_rows(
            build_calendar(spark, spec).filter("Data = '2000-04-21'"), "Feriado"
        )

    assert get_holiday_names(ORDER_HISTORY_SPEC) == [
        ("Tiradentes / Sexta-feira Santa",)
    ]
    assert get_holiday_names(ORDER_HISTORY_SPEC.as_written()) == [
        ("Sexta-feira Santa",),
        ("Tiradentes",),
    ]


@pytest.mark.parametrize(
    ("switch", "affected"),
    [
        ({"easter_rule": "ceiling"}, {"Feriado", "E_Feriado", "E_DiaUtil"}),
        ({"week_label_year": "calendar"}, {"SemanaAnoIsoNome", "SemanaAtual"}),
        ({"fiscal_label": "split"}, {"AnoFiscal"}),
        (
            {"weekday_rule": "sunday_first"},
            {
                "DiaSemanaNum",
                "DiaSemanaNome",
                "DiaSemanaNomeAbrev",
                "E_FinalSemana",
                "E_DiaUtil",
            },
        ),
    ],
)
def test_legacy_option_changes_only_expected_columns(spark, switch, affected):
    specs = (STANDARD_SPEC, replace(STANDARD_SPEC, conventions=Conventions(**switch)))
    standard, legacy = (
        build_calendar(spark, spec).toArrow().sort_by("Data") for spec in specs
    )
    assert {
        name for name in CALENDAR_COLUMNS if not standard[name].equals(legacy[name])
    } == affected


@settings(max_examples=15, deadline=None, derandomize=True, database=None)
@given(
    fixed=st.lists(
        st.tuples(
            st.sampled_from("ABCD"),
            st.sampled_from([(2, 29), (3, 31), (4, 9), (12, 31)]),
        )
    ),
    movable=st.lists(
        st.tuples(
            st.sampled_from("CDEF"),
            st.sampled_from([-365, -357, -100, 0, 266, 357, 365]),
        )
    ),
)
def test_holidays_match_reference_for_arbitrary_rules(spark, fixed, movable):
    spec = CalendarSpec(
        as_of=date(2024, 1, 1),
        start=date(2023, 2, 10),
        future_years=1,
        fixed_holidays=tuple(
            FixedHoliday(name, *month_day) for name, month_day in fixed
        ),
        movable_holidays=tuple(MovableHoliday(*rule) for rule in movable),
    )
    rules = [*fixed, *movable]
    effective_rules = [
        rule for n, rule in enumerate(rules) if rule[0] not in dict(rules[n + 1 :])
    ]
    expected = []
    for day in (
        spec.start + timedelta(n) for n in range((spec.last_day - spec.start).days + 1)
    ):
        match_keys = [
            (day.month, day.day),
            *((day - easter(y)).days for y in (2023, 2024, 2025)),
        ]
        expected.append(
            (
                day,
                " / ".join(name for name, key in effective_rules if key in match_keys)
                or None,
            )
        )

    calendar = Calendar(spark, spec)
    joined_df = join_holidays(
        calendar.days(), "Data", holiday_table(spark, 2023, 2025, spec)
    )
    assert (
        collect_sorted_rows(calendar.days("Feriado"))
        == collect_sorted_rows(joined_df)
        == expected
    )


def test_localized_month_and_weekday_names(spark):
    names = DayNames(tuple(f"{n:02d}mois" for n in range(1, 13)), tuple("LMMJVSD"))
    days_df = build_calendar(spark, replace(STANDARD_SPEC, names=names)).filter(
        "Data = '2023-03-05'"
    )
    assert collect_sorted_rows(
        days_df, "MesNome", "MesAtual", "DiaSemanaNomeAbrev"
    ) == [("03mois", "03m/23", "D")]


@pytest.mark.parametrize(
    "change",
    [
        {"as_of": datetime(2024, 10, 15, 9)},
        {"start": date(2031, 1, 1)},
        {"start": date(1899, 12, 31)},
        {"end": date(2300, 1, 1)},
        {"future_years": -1},
        {"fiscal_start_month": 13},
        {"fixed_holidays": (FixedHoliday("Nunca", 2, 30),)},
        {"movable_holidays": (MovableHoliday("Longe", 366),)},
    ],
)
def test_rejects_invalid_specs(change):
    with pytest.raises(ValueError):
        replace(STANDARD_SPEC, **change)


def test_rejects_unknown_conventions():
    with pytest.raises(ValueError, match="easter_rule"):
        Conventions(easter_rule="julian")


def test_date_spine_bounds(spark):
    feb_28 = date(2020, 2, 28)
    mar_1 = date(2020, 3, 1)
    bounds = [
        (1, feb_28, mar_1),
        (2, feb_28, feb_28),
        (3, mar_1, feb_28),
        (4, None, feb_28),
        (5, feb_28, None),
    ]
    bounds.append((6, date(2000, 1, 1), date(2009, 12, 31)))
    days_df = date_spine(
        spark.createDataFrame(bounds, "id INT, a DATE, b DATE"), "a", "b"
    )
    counts_df = days_df.groupBy("id").agg(
        count("*"), count_distinct("Data"), F.max("Data")
    )
    assert collect_sorted_rows(counts_df) == [
        (1, 3, 3, mar_1),
        (2, 1, 1, feb_28),
        (6, 3653, 3653, date(2009, 12, 31)),
    ]


def test_attach_preserves_unmatched_fact_rows(spark):
    rows = [
        (1, None),
        (2, datetime(1990, 1, 1)),
        (3, datetime(2024, 1, 25, 23, 59, 59)),
    ]
    facts_df = spark.createDataFrame(rows, "id INT, at TIMESTAMP_NTZ")
    assert collect_sorted_rows(
        Calendar(spark).attach(facts_df, "at", "Feriado", "E_DiaUtil").drop("at")
    ) == [
        (1, None, None, None),
        (2, None, None, None),
        (3, date(2024, 1, 25), "Aniversário de São Paulo", 0),
    ]


def test_attach_requires_prefix_on_column_name_collision(spark):
    days_df = Calendar(spark).days("Ano")
    with pytest.raises(ValueError, match="prefix"):
        attach_calendar(days_df, "Data", days_df)
    assert attach_calendar(days_df, "Data", days_df, prefix="due_").columns[2:] == [
        "due_Data",
        "due_Ano",
    ]


@pytest.mark.parametrize("spec", [STANDARD_SPEC, STANDARD_SPEC.as_written()])
def test_business_day_arithmetic_matches_calendar_flags(spark, spec):
    calendar = Calendar(spark, replace(spec, end=date(2023, 6, 14)))
    business_days = [
        day
        for day, is_business in collect_sorted_rows(calendar.days("E_DiaUtil"))
        if is_business
    ]
    start_dates_df = spark.createDataFrame(
        [(day, 30) for day in business_days], "start_date DATE, steps BIGINT"
    )
    due_dates_df = add_business_days(start_dates_df, "start_date", "steps", calendar)
    counts_df = business_days_between(
        due_dates_df.withColumnRenamed("due_day", "end_date"), calendar
    )
    assert collect_sorted_rows(
        counts_df, "start_date", "end_date", "business_days"
    ) == [
        (start, end, end and 31)
        for start, end in zip_longest(business_days, business_days[30:])
    ]
