"""Calendar parameters: date range, fiscal year, holidays, names and conventions."""

from __future__ import annotations

import json
from collections.abc import Collection
from dataclasses import asdict, dataclass, replace
from datetime import date, datetime
from typing import Literal, NamedTuple, get_args, get_type_hints

DEFAULT_START = date(2020, 1, 1)
DEFAULT_FUTURE_YEARS = 5
DEFAULT_FISCAL_START_MONTH = 4

# A calendar's start and as-of dates must fall within these years. With the maximum horizon,
# this caps every calendar at 146,097 days, which makes a single calendar safe to broadcast
# or to sort in one task.
FIRST_YEAR = 1900
LAST_YEAR = 2199
MAX_FUTURE_YEARS = 100
CALENDAR_YEARS = (FIRST_YEAR, LAST_YEAR + MAX_FUTURE_YEARS)

MAX_EASTER_OFFSET = 365
LEAP_YEAR = 2000


class FixedHoliday(NamedTuple):
    """A holiday on the same month and day every year."""

    name: str
    month: int
    day: int


class MovableHoliday(NamedTuple):
    """A holiday defined by a day offset from Easter Sunday. Negative offsets fall before Easter."""

    name: str
    offset_days: int


# Brazil's national holidays, two São Paulo holidays, Christmas Eve and New Year's Eve, by date.
STANDARD_FIXED_HOLIDAYS = (
    FixedHoliday("Confraternização Universal", 1, 1),
    FixedHoliday("Aniversário de São Paulo", 1, 25),
    FixedHoliday("Tiradentes", 4, 21),
    FixedHoliday("Dia do Trabalho", 5, 1),
    FixedHoliday("Revolução Constitucionalista", 7, 9),
    FixedHoliday("Independência do Brasil", 9, 7),
    FixedHoliday("Nossa Senhora Aparecida", 10, 12),
    FixedHoliday("Finados", 11, 2),
    FixedHoliday("Proclamação da República", 11, 15),
    FixedHoliday("Consciência Negra", 11, 20),
    FixedHoliday("Véspera de Natal", 12, 24),
    FixedHoliday("Natal", 12, 25),
    FixedHoliday("Véspera de Ano Novo", 12, 31),
)

# Standard holidays observed only in São Paulo.
SAO_PAULO_HOLIDAYS = ("Aniversário de São Paulo", "Revolução Constitucionalista")

# Easter-relative holidays from Carnival to Corpus Christi, by date.
STANDARD_MOVABLE_HOLIDAYS = (
    MovableHoliday("Segunda-feira de Carnaval", -48),
    MovableHoliday("Terça-feira de Carnaval", -47),
    MovableHoliday("Quarta-feira de Cinzas", -46),
    MovableHoliday("Sexta-feira Santa", -2),
    MovableHoliday("Páscoa", 0),
    MovableHoliday("Corpus Christi", 60),
)


@dataclass(frozen=True)
class DayNames:
    """Month names starting with January, and weekday names starting with Monday."""

    months: tuple[str, ...]
    weekdays: tuple[str, ...]

    def __post_init__(self) -> None:
        if (len(self.months), len(self.weekdays)) != (12, 7):
            raise ValueError("a calendar needs 12 month names and 7 weekday names")


# Month and weekday names in Brazilian Portuguese.
PORTUGUESE = DayNames(
    months=(
        "Janeiro",
        "Fevereiro",
        "Março",
        "Abril",
        "Maio",
        "Junho",
        "Julho",
        "Agosto",
        "Setembro",
        "Outubro",
        "Novembro",
        "Dezembro",
    ),
    weekdays=(
        "Segunda-feira",
        "Terça-feira",
        "Quarta-feira",
        "Quinta-feira",
        "Sexta-feira",
        "Sábado",
        "Domingo",
    ),
)


@dataclass(frozen=True)
class Conventions:
    """Five options for compatibility with legacy calendar tables.

    The defaults are correct. Each alternative reproduces a legacy bug that existing reports may
    depend on, so that a team can migrate one option at a time.

    Attributes:
        weekday_rule: ``sunday_first`` numbers Sunday as 1 but still labels day 1 Monday and treats
            days 6 and 7 as the weekend, which makes Friday and Saturday the weekend.
        easter_rule: ``ceiling`` approximates Easter and is a week late in some years.
        week_label_year: ``calendar`` uses the calendar year, not the ISO year, in week labels.
        fiscal_label: ``split`` formats the same fiscal year as ``2024-2025`` until December and as
            ``2024/2025`` from January.
        on_collision: ``duplicate`` emits two rows instead of one for a date with two holidays.
    """

    weekday_rule: Literal["monday_first", "sunday_first"] = "monday_first"
    easter_rule: Literal["gregorian", "ceiling"] = "gregorian"
    week_label_year: Literal["iso", "calendar"] = "iso"
    fiscal_label: Literal["uniform", "split"] = "uniform"
    on_collision: Literal["merge", "duplicate"] = "merge"

    def __post_init__(self) -> None:
        for option, hint in get_type_hints(Conventions).items():
            if getattr(self, option) not in get_args(hint):
                raise ValueError(f"{option} must be one of {get_args(hint)}")


CORRECTED_CONVENTIONS = Conventions()
LEGACY_CONVENTIONS = Conventions(
    "sunday_first", "ceiling", "calendar", "split", "duplicate"
)


@dataclass(frozen=True)
class CalendarSpec:
    """The parameters that fully determine a calendar's rows.

    ``as_of`` is used as the current date. The library never reads the system clock, so equal specs
    produce equal rows. The calendar ends on ``end`` or, if that is unset, on 31 December
    ``future_years`` after the as-of year.
    """

    as_of: date
    start: date = DEFAULT_START
    end: date | None = None
    future_years: int = DEFAULT_FUTURE_YEARS
    fiscal_start_month: int = DEFAULT_FISCAL_START_MONTH
    fixed_holidays: tuple[FixedHoliday, ...] = STANDARD_FIXED_HOLIDAYS
    movable_holidays: tuple[MovableHoliday, ...] = STANDARD_MOVABLE_HOLIDAYS
    names: DayNames = PORTUGUESE
    conventions: Conventions = CORRECTED_CONVENTIONS

    def __post_init__(self) -> None:
        if any(isinstance(day, datetime) for day in (self.as_of, self.start, self.end)):
            raise ValueError("as_of, start and end are dates, without a time of day")
        if not all(
            FIRST_YEAR <= day.year <= LAST_YEAR for day in (self.start, self.as_of)
        ):
            raise ValueError(
                f"start and as_of must lie in the years {FIRST_YEAR} to {LAST_YEAR}"
            )
        if not 0 <= self.future_years <= MAX_FUTURE_YEARS:
            raise ValueError(f"future_years must be 0 to {MAX_FUTURE_YEARS}")
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError("fiscal_start_month must be 1 to 12")
        if self.last_day.year > LAST_YEAR + MAX_FUTURE_YEARS:
            raise ValueError(
                f"end must not lie after the year {LAST_YEAR + MAX_FUTURE_YEARS}"
            )
        if self.start > self.last_day:
            raise ValueError(
                f"start {self.start} is after the last day, {self.last_day}"
            )
        self._check_holidays()

    def _check_holidays(self) -> None:
        for name, month, day in self.fixed_holidays:
            try:
                date(LEAP_YEAR, month, day)
            except ValueError:
                raise ValueError(f"holiday {name!r} falls on no real date") from None
        for name, offset_days in self.movable_holidays:
            if abs(offset_days) > MAX_EASTER_OFFSET:
                raise ValueError(f"holiday {name!r} lies more than a year from Easter")

    @property
    def last_day(self) -> date:
        """The last day of the calendar."""
        return self.end or date(self.as_of.year + self.future_years, 12, 31)

    def as_written(self) -> CalendarSpec:
        """Return a copy of this spec with all five legacy conventions."""
        return replace(self, conventions=LEGACY_CONVENTIONS)

    def without_holidays(self, names: Collection[str]) -> CalendarSpec:
        """Return a copy without the named holidays. Raises ``ValueError`` for an unknown name."""
        by_kind = {
            kind: getattr(self, kind) for kind in ("fixed_holidays", "movable_holidays")
        }
        if unknown := set(names) - {
            rule.name for rules in by_kind.values() for rule in rules
        }:
            raise ValueError(f"there is no holiday named {min(unknown)!r}")
        for kind, rules in by_kind.items():
            by_kind[kind] = tuple(rule for rule in rules if rule.name not in names)
        return replace(self, **by_kind)

    def to_json(self) -> str:
        """Serialize all parameters to JSON, including defaults."""
        return json.dumps(
            asdict(self), default=date.isoformat, ensure_ascii=False, indent=2
        )

    @classmethod
    def from_json(cls, text: str) -> CalendarSpec:
        """Deserialize a spec produced by ``to_json``."""
        data = json.loads(text)
        parsers = {
            "as_of": date.fromisoformat,
            "start": date.fromisoformat,
            "end": lambda day: day and date.fromisoformat(day),
            "future_years": int,
            "fiscal_start_month": int,
            "fixed_holidays": lambda rules: tuple(map(FixedHoliday._make, rules)),
            "movable_holidays": lambda rules: tuple(map(MovableHoliday._make, rules)),
            "names": lambda names: DayNames(
                tuple(names["months"]), tuple(names["weekdays"])
            ),
            "conventions": lambda options: Conventions(**options),
        }
        return cls(**{name: parse(data[name]) for name, parse in parsers.items()})


# The company-wide calendar used by the built-in queries: 2020 to 2029.
STANDARD_SPEC = CalendarSpec(as_of=date(2024, 10, 15))

# The same rules over the years of the order history: 1995 to 2001.
ORDER_HISTORY_SPEC = CalendarSpec(
    as_of=date(1998, 6, 15), start=date(1995, 1, 1), future_years=3
)
