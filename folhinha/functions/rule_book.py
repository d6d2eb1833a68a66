"""Holiday rules stored in a single row, so that holidays can be looked up without a join.

Each rule is keyed by an integer *slot*: its day offset from Easter or, for a fixed rule,
month * 1000 + day. There are at most 1,097 slots, regardless of the number of rules or years.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    coalesce,
    concat,
    date_add,
    datediff,
    last_day,
    lit,
    make_date,
    map_from_arrays,
    sort_array,
    try_element_at,
    when,
)

from folhinha.functions.constants import constant_array
from folhinha.functions.easter import (
    SUPPORTED_YEAR_BOUNDS,
    SAME_YEAR_OFFSETS,
    easter_date,
)
from folhinha.functions.numbers import quotient
from folhinha.spec import CalendarSpec

NAME_SEPARATOR = " / "
SPEC_RULE_TYPE = (
    "STRUCT<rule_order: INT, rule_kind: STRING, holiday_name: STRING, slot: INT>"
)

_SLOTS_PER_MONTH = 1000


@dataclass(frozen=True, eq=False)
class HolidayRuleSet:
    """The holiday rules of one calendar, as literals or as columns of the current row.

    Attributes:
        slots: An array of the slots that have a rule.
        rules_by_slot: A map from slot to its rules: structs that sort in rule order and have a
            ``holiday_name`` field. If None, the rule set can flag holidays but not name them.
        easters: A function returning the Easter dates whose movable holidays can fall in a
            given year.
    """

    slots: Column
    rules_by_slot: Column | None
    easters: Callable[[Column], Sequence[Column]]

    @classmethod
    def of_spec(
        cls, spec: CalendarSpec, year_bounds: tuple[int, int] = SUPPORTED_YEAR_BOUNDS
    ) -> HolidayRuleSet:
        """Build a rule set from a spec, for dates within ``year_bounds``.

        A large offset can cross into the previous or next year, but only from an Easter date
        within ``year_bounds``.
        """
        by_slot: dict[int, list[dict]] = {}
        for rule in get_spec_rules(spec):
            by_slot.setdefault(rule["slot"], []).append(rule)
        crosses_years = any(
            offset not in SAME_YEAR_OFFSETS for _, offset in spec.movable_holidays
        )

        def get_easter_dates(year: Column) -> list[Column]:
            rule = spec.conventions.easter_rule
            adjacent_years = (year - 1, year + 1) if crosses_years else ()
            adjacent_easters = (
                when(y.between(*year_bounds), easter_date(y, rule))
                for y in adjacent_years
            )
            return [easter_date(year, rule), *adjacent_easters]

        slots = constant_array(by_slot, "INT")
        rules = constant_array(by_slot.values(), f"ARRAY<{SPEC_RULE_TYPE}>")
        return cls(slots, map_from_arrays(slots, rules), get_easter_dates)

    def on(self, day: Column) -> DayHolidays:
        """Look up the holidays that fall on ``day``."""
        easter_offsets = [datediff(day, easter) for easter in self.easters(F.year(day))]
        return DayHolidays(self, fixed_slot(F.month(day), F.day(day)), easter_offsets)


class DayHolidays:
    """The result of a holiday lookup for one date. All expressions are null for a null date."""

    def __init__(
        self,
        rule_set: HolidayRuleSet,
        date_slot: Column,
        easter_offsets: Sequence[Column],
    ) -> None:
        self._book = rule_set
        self._slots = (date_slot, *easter_offsets)
        has_movable = reduce(
            operator.or_,
            (array_contains(rule_set.slots, slot) for slot in easter_offsets),
        )
        self.exist = array_contains(rule_set.slots, date_slot) | coalesce(
            has_movable, lit(False)
        )

    def names(self) -> Column:
        """Return an array of the date's holiday names in rule order, or null for a non-holiday."""
        rules = self._book.rules_by_slot
        if rules is None:
            raise ValueError("this rule book holds no holiday names")
        matches = (
            coalesce(try_element_at(rules, slot), array()) for slot in self._slots
        )
        return when(self.exist, sort_array(concat(*matches))["holiday_name"])

    def label(self) -> Column:
        """Return the date's holiday names as a single string, or null for a non-holiday."""
        return array_join(self.names(), NAME_SEPARATOR)


def get_spec_rules(spec: CalendarSpec) -> list[dict]:
    """Return a spec's rules as ``SPEC_RULE_TYPE`` records, keeping the last rule for each name."""
    fixed = [
        ("fixed", name, fixed_slot(month, day))
        for name, month, day in spec.fixed_holidays
    ]
    movable = [
        ("movable", name, offset_days) for name, offset_days in spec.movable_holidays
    ]
    by_name = {
        name: {
            "rule_order": rule_order,
            "rule_kind": kind,
            "holiday_name": name,
            "slot": slot,
        }
        for rule_order, (kind, name, slot) in enumerate(fixed + movable, 1)
    }
    return list(by_name.values())


def fixed_slot(month: Column | int, day: Column | int) -> Column | int:
    """Encode a fixed holiday's month and day as a slot."""
    return month * _SLOTS_PER_MONTH + day


def slot_fields(slot: Column) -> list[Column]:
    """Decode a slot into ``rule_kind``, ``month_num``, ``day_num`` and ``offset_days``."""
    is_fixed = slot >= _SLOTS_PER_MONTH
    return [
        when(is_fixed, "fixed").otherwise("movable").alias("rule_kind"),
        when(is_fixed, quotient(slot, _SLOTS_PER_MONTH).cast("int")).alias("month_num"),
        when(is_fixed, slot % _SLOTS_PER_MONTH).alias("day_num"),
        when(~is_fixed, slot).alias("offset_days"),
    ]


def slot_date(slot: Column, year: Column, easter: Column) -> Column:
    """Return a slot's date for the given year and Easter; null for 29 February in a non-leap year."""
    month_start = make_date(year, quotient(slot, _SLOTS_PER_MONTH), lit(1))
    fixed_date = date_add(month_start, slot % _SLOTS_PER_MONTH - 1)
    movable_date = when(slot < _SLOTS_PER_MONTH, date_add(easter, slot))
    return movable_date.when(fixed_date <= last_day(month_start), fixed_date)
