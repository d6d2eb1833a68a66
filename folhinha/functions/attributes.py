"""The 32 calendar columns, as expressions over any date column."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, month, quarter, weekofyear, when, year

from folhinha.functions import periods
from folhinha.functions.constants import name_at
from folhinha.functions.grains import CURRENT_GRAINS
from folhinha.functions.numbers import flag
from folhinha.functions.rule_book import DayHolidays, HolidayRuleSet
from folhinha.model import CURRENT_LABELS, MODEL
from folhinha.spec import (
    CORRECTED_CONVENTIONS,
    DEFAULT_FISCAL_START_MONTH,
    PORTUGUESE,
    Conventions,
    DayNames,
)


class NameColumns(NamedTuple):
    """Array columns of the 12 month names and 7 weekday names, for names that vary by row."""

    months: Column
    weekdays: Column


@dataclass(frozen=True, eq=False)
class DayAttributes:
    """The calendar columns of ``day``, looked up by name: ``DayAttributes(day)["AnoFiscal"]``.

    The same expressions work on a date spine or a fact table, without a join or a shuffle. They
    are built lazily and cached, so callers supply only the inputs their columns need.

    Attributes:
        day: A DATE column.
        today: The as-of date for the five current-period labels. If it is null, no period is
            labelled as current.
        fiscal_start_month: A month number, or a column if it varies by row.
        holidays: The holiday rule set, or a column of precomputed holiday names that is null
            on non-holidays.
    """

    day: Column
    today: Column | None = None
    fiscal_start_month: Column | int = DEFAULT_FISCAL_START_MONTH
    holidays: HolidayRuleSet | Column | None = None
    names: DayNames | NameColumns = PORTUGUESE
    conventions: Conventions = CORRECTED_CONVENTIONS
    _built: dict[str, Column] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> Column:
        if name not in _COLUMN_BUILDERS:
            raise ValueError(f"{name!r} is not a calendar column")
        if name not in self._built:
            self._built[name] = _COLUMN_BUILDERS[name](self)
        return self._built[name]

    def columns(self, *names: str) -> list[Column]:
        """Return the named columns for ``select``, with their model properties as metadata."""
        # Derive the flags from the holiday name, if requested, so the rules are evaluated only once.
        at = replace(self, holidays=self["Feriado"]) if "Feriado" in names else self
        return [
            at[name].alias(name, metadata=MODEL[name].properties()) for name in names
        ]

    @cached_property
    def _found(self) -> DayHolidays:
        if self.holidays is None:
            raise ValueError(
                "the holiday columns need a rule book or a column of holiday names"
            )
        return self.holidays.on(self.day)

    def _holiday_name(self) -> Column:
        return (
            self.holidays if isinstance(self.holidays, Column) else self._found.label()
        )

    def _holiday_flag(self) -> Column:
        if isinstance(self.holidays, Column):
            # Check the name first: subexpression elimination only covers always-evaluated expressions.
            return when(self.holidays.isNotNull(), 1).when(self.day.isNotNull(), 0)
        return flag(self._found.exist)


def as_of_anchors(as_of_date: Column) -> list[Column]:
    """Return the seven numbers that identify the current periods for a run's as-of date."""
    attributes = DayAttributes(as_of_date)
    return [
        attributes["MesNum"].alias("mes_atual"),
        attributes["Ano"].alias("ano_atual"),
        attributes["MesAnoNum"].alias("mes_ano_num_atual"),
        attributes["TrimestreAnoNum"].alias("trimestre_ano_num_atual"),
        attributes["SemanaIsoNum"].alias("semana_iso_num_atual"),
        attributes["AnoIso"].alias("ano_iso_num_atual"),
        attributes["SemanaAnoIsoNum"].alias("semana_ano_iso_num_atual"),
    ]


def day_kind() -> Column:
    """Classify a row by its flags as ``holiday``, ``weekend`` or ``business``, in priority order."""
    return (
        when(col("E_Feriado") == 1, "holiday")
        .when(col("E_FinalSemana") == 1, "weekend")
        .otherwise("business")
        .alias("day_kind")
    )


def day_class() -> Column:
    """Return 0 for holidays and the weekday number otherwise, using the row's calendar columns."""
    return (
        when(col("E_Feriado") == 1, 0).otherwise(col("DiaSemanaNum")).alias("day_class")
    )


def _lookup_name(names: tuple[str, ...] | Column, position: Column) -> Column:
    return (
        get(names, position - 1)
        if isinstance(names, Column)
        else name_at(names, position)
    )


def _lookup_abbreviation(names: tuple[str, ...] | Column, position: Column) -> Column:
    if isinstance(names, Column):
        return periods.abbreviation(_lookup_name(names, position))
    return name_at((name[: periods.ABBREVIATION_LENGTH] for name in names), position)


def _week_label(at: DayAttributes) -> Column:
    year_column = "Ano" if at.conventions.week_label_year == "calendar" else "AnoIso"
    return periods.week_label(at["SemanaIsoNum"], at[year_column])


def _fiscal_year_label(at: DayAttributes) -> Column:
    return periods.fiscal_year_label(
        at.day, at.fiscal_start_month, at.conventions.fiscal_label
    )


def _current_label_or_default(at: DayAttributes, name: str, default: Column) -> Column:
    """Return the fixed label for column ``name`` in the current period, otherwise ``default``."""
    if at.today is None:
        raise ValueError(f"{name} needs today's date")
    grain = CURRENT_GRAINS[name]
    is_current = grain.start(at.day) == grain.start(at.today)
    return when(is_current, CURRENT_LABELS[name]).otherwise(default)


_COLUMN_BUILDERS: dict[str, Callable[[DayAttributes], Column]] = {
    "Data": lambda at: at.day,
    "Feriado": DayAttributes._holiday_name,
    "E_Feriado": DayAttributes._holiday_flag,
    "Ano": lambda at: year(at.day),
    "Dia": lambda at: F.day(at.day),
    "MesNum": lambda at: month(at.day),
    "MesNome": lambda at: _lookup_name(at.names.months, at["MesNum"]),
    "MesNomeAbrev": lambda at: _lookup_abbreviation(at.names.months, at["MesNum"]),
    "MesAnoNome": lambda at: periods.month_label(at["MesNomeAbrev"], at["Ano"]),
    "MesAnoNum": lambda at: periods.month_key(at.day),
    "TrimestreNum": lambda at: quarter(at.day),
    "TrimestreAnoNum": lambda at: periods.quarter_key(at.day),
    "TrimestreAnoNome": lambda at: periods.quarter_label(at["TrimestreNum"], at["Ano"]),
    "DiaSemanaNum": lambda at: periods.weekday_number(
        at.day, at.conventions.weekday_rule
    ),
    "DiaSemanaNome": lambda at: _lookup_name(at.names.weekdays, at["DiaSemanaNum"]),
    "DiaSemanaNomeAbrev": lambda at: _lookup_abbreviation(
        at.names.weekdays, at["DiaSemanaNum"]
    ),
    "SemanaIsoNum": lambda at: weekofyear(at.day),
    "AnoIso": lambda at: periods.iso_year(at.day),
    "SemanaAnoIsoNum": lambda at: periods.week_key(at.day),
    "SemanaAnoIsoNome": _week_label,
    "E_FinalSemana": lambda at: flag(at["DiaSemanaNum"] > 5),
    "E_DiaUtil": lambda at: flag(at["E_Feriado"] + at["E_FinalSemana"] == 0),
    "DataAtual": lambda at: _current_label_or_default(
        at, "DataAtual", periods.iso_date(at.day)
    ),
    "SemanaAtual": lambda at: _current_label_or_default(
        at, "SemanaAtual", at["SemanaAnoIsoNome"]
    ),
    "MesAtual": lambda at: _current_label_or_default(at, "MesAtual", at["MesAnoNome"]),
    "TrimestreAtual": lambda at: _current_label_or_default(
        at, "TrimestreAtual", at["TrimestreAnoNome"]
    ),
    "AnoAtual": lambda at: _current_label_or_default(
        at, "AnoAtual", at["Ano"].cast("string")
    ),
    "AnoFiscal": _fiscal_year_label,
    "MesFiscalNum": lambda at: periods.fiscal_month(at.day, at.fiscal_start_month),
    "MesFiscalNome": lambda at: at["MesNome"],
    "MesFiscalNomeAbrev": lambda at: at["MesNomeAbrev"],
    "TrimestreFiscal": lambda at: periods.fiscal_quarter_label(at["MesFiscalNum"]),
}
