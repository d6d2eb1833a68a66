"""Date arithmetic at day, week, month, quarter and year grain."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import add_months, date_add, date_sub, datediff, trunc

from folhinha.functions.numbers import quotient
from folhinha.functions.periods import month_index


@dataclass(frozen=True)
class Grain:
    """A time grain whose periods span ``length`` days or months. Weeks start on Monday."""

    name: str
    length: int
    in_months: bool

    def start(self, day: Column) -> Column:
        """Return the first day of the period containing ``day``."""
        return day if self.name == "day" else trunc(day, self.name)

    def shift(self, period_start: Column, num_periods: Column | int) -> Column:
        """Return the first day of the period ``num_periods`` after ``period_start``."""
        add = add_months if self.in_months else date_add
        return add(
            period_start, num_periods if self.length == 1 else num_periods * self.length
        )

    def end(self, period_start: Column) -> Column:
        """Return the last day of the period that begins on ``period_start``."""
        return date_sub(self.shift(period_start, 1), 1)

    def steps_between(self, start: Column, day: Column) -> Column:
        """Count the whole periods from ``start``, the first day of a period, to a later ``day``."""
        delta = (
            month_index(day) - month_index(start)
            if self.in_months
            else datediff(day, start)
        )
        return delta if self.length == 1 else quotient(delta, self.length).cast("int")


DAY = Grain("day", 1, in_months=False)
WEEK = Grain("week", 7, in_months=False)
MONTH = Grain("month", 1, in_months=True)
QUARTER = Grain("quarter", 3, in_months=True)
YEAR = Grain("year", 12, in_months=True)

# The grain of each current-period column.
CURRENT_GRAINS = {
    "DataAtual": DAY,
    "SemanaAtual": WEEK,
    "MesAtual": MONTH,
    "TrimestreAtual": QUARTER,
    "AnoAtual": YEAR,
}
