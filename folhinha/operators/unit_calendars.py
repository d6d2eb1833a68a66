"""Per-unit calendars, each with its own date range, as-of date, fiscal year and holidays.

At thousands of days per unit the calendars are larger than the facts, so their daily rows are never
joined or shuffled. Each calendar is encoded as a single row, its *book*, from which any date's
attributes can be computed. Facts are joined to that row, and it is exploded into days last.

A book has the ``accepted_units`` columns plus the following; facts must not use these names:

* ``easters``: Easter Sunday for each year of the calendar.
* ``slots``: the unit's encoded holiday rules, as in ``HolidayRuleSet``.

Books exclude holiday names because their number is unbounded. When ``Feriado`` is requested,
a calendar is encoded as *pages* instead: monthly slices of its book, with that month's names.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    date_sub,
    explode,
    first,
    flatten,
    get,
    greatest,
    inline_outer,
    lag,
    last_day,
    lead,
    least,
    lit,
    map_from_arrays,
    map_values,
    octet_length,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    transform,
    try_element_at,
    when,
)

from folhinha.functions.attributes import DayAttributes, NameColumns
from folhinha.functions.easter import easter_date
from folhinha.functions.grains import MONTH
from folhinha.functions.periods import day_count
from folhinha.functions.rule_book import NAME_SEPARATOR, HolidayRuleSet, slot_date
from folhinha.model import CALENDAR_COLUMNS, DATE_KEY
from folhinha.operators.expansion import expand_days
from folhinha.operators.holidays import resolve_rule_dates
from folhinha.operators.rules import RULE_ORDER, effective_rules
from folhinha.operators.specs import accepted_units, in_span
from folhinha.plans.columns import compute_once
from folhinha.plans.joins import lookup_join, size_aware_lookup_join
from folhinha.plans.lineage import materialize
from folhinha.plans.partitioning import repartition_for_explode
from folhinha.sources.inputs import read_inputs
from folhinha.spec import CALENDAR_YEARS, PORTUGUESE, DayNames

# In-memory sizes of a unit row with two empty arrays, and of one holiday_names map entry.
_ROW_BYTES = 112
_ENTRY_BYTES = 20


@dataclass(frozen=True, eq=False)
class UnitCalendars:
    """A collection of per-unit calendars.

    Attributes:
        units: Output of ``accepted_units``. Extra columns are passed through to the books.
        rules: Output of ``effective_rules``.
        bounds: Optional date range set by ``between``.
        names: The month and weekday names, or the columns of ``units`` that hold them.
    """

    units: DataFrame
    rules: DataFrame
    bounds: tuple[Column, Column] | None = None
    names: DayNames | NameColumns = PORTUGUESE

    @classmethod
    def of(
        cls, specs: DataFrame, fixed: DataFrame, movable: DataFrame
    ) -> UnitCalendars:
        """Build calendars from raw specs and rules."""
        return cls(accepted_units(specs), effective_rules(fixed, movable))

    @classmethod
    def read(cls, spark: SparkSession, input_dir: str) -> UnitCalendars:
        """Build calendars from the specs and rules in ``input_dir``."""
        return cls.of(
            *read_inputs(
                spark, input_dir, "calendar_specs", "fixed_rules", "movable_rules"
            )
        )

    def between(self, start: Column, end: Column) -> UnitCalendars:
        """Return a copy clipped to the dates from ``start`` to ``end``, with holidays unchanged."""
        return replace(self, bounds=(start, end))

    def holidays(self) -> DataFrame:
        """Return one row per unit, calendar year (``Ano``) and rule, with the holiday's date.

        An Easter offset can shift that date into the previous or next year.
        """
        return self.rule_years().filter(col(DATE_KEY).isNotNull())

    def rule_years(self) -> DataFrame:
        """Like ``holidays``, but keep null-date rows for years in which a rule does not occur."""
        spans = self.units.select("calendar_id", "first_day", "last_day")
        rules = lookup_join(self.rules, spans, ["calendar_id"], "inner")
        return resolve_rule_dates(rules.withColumn("Ano", explode(_years())))

    def books(self) -> DataFrame:
        """Return one row per unit, partitioned by ``calendar_id``.

        Each row holds at most 1,097 slots and 400 Easter dates.
        """
        slots = self.rules.groupBy("calendar_id").agg(
            collect_set("slot").alias("slots")
        )
        easters = transform(_years(), lambda year: easter_date(year))
        books = (
            repartition_for_explode(self.units, "calendar_id")
            .join(slots.hint("merge"), "calendar_id", "left")
            .withColumns({"slots": coalesce("slots", array()), "easters": easters})
        )
        return _cut(books, *self.bounds) if self.bounds else books

    def pages(self) -> DataFrame:
        """Return one row per unit and ``page_month``, partitioned by ``calendar_id``.

        ``holiday_names`` maps each holiday date in the month (at most 31) to its ``Feriado``.
        """
        rules = collect_list(struct(*RULE_ORDER, "holiday_name")).alias("rules")
        rules_by_slot = self.rules.groupBy("calendar_id", "slot").agg(rules)
        books = self.books()
        slot = col("slot")
        day = col("_day")
        first_month = MONTH.start(col("first_day"))

        def build_entry(date: Column, is_holiday: bool) -> Column:
            return struct(date.alias("_day"), lit(is_holiday).alias("_is_holiday"))

        holidays = transform(
            "easters", lambda e: build_entry(slot_date(slot, F.year(e), e), True)
        )
        month_placeholders = transform(
            sequence(lit(0), MONTH.steps_between(first_month, col("last_day"))),
            lambda offset: build_entry(
                greatest(MONTH.shift(first_month, offset), "first_day"), False
            ),
        )
        # One row per unit also emits monthly placeholders, so months without holidays get a page.
        entries = when(
            slot.eqNullSafe(array_min("slots")), concat(holidays, month_placeholders)
        )
        dated_rules = transform("rules", lambda rule: struct(day, rule.alias("rule")))
        sorted_rules = sort_array(
            flatten(collect_list(when(col("_is_holiday"), dated_rules)))
        )
        book_cols = [
            first(name).alias(name) for name in books.columns if name != "calendar_id"
        ]
        pages = (
            books.join(rules_by_slot.hint("merge"), "calendar_id", "left")
            .select("*", inline_outer(entries.otherwise(holidays)))
            .filter(in_span(day))
            .groupBy("calendar_id", MONTH.start(day).alias("page_month"))
            .agg(sorted_rules.alias("holiday_names"), *book_cols)
            .withColumn("holiday_names", _names_by_day(col("holiday_names")))
        )
        return _cut(pages, col("page_month"), last_day("page_month"))

    def named_days(self) -> DataFrame:
        """Return ``calendar_id``, ``Data`` and ``Feriado`` for each unit's holiday dates."""
        exploded_holidays = explode("holiday_names").alias(DATE_KEY, "Feriado")
        return self.pages().select("calendar_id", exploded_holidays)

    def days(self, *columns: str) -> DataFrame:
        """Return one row per unit and day with the unit's columns, ``Data`` and ``columns``."""
        include_names = "Feriado" in columns
        attributes = partial(self._attributes, named=include_names)
        return expand_days(
            self.pages() if include_names else self.books(), attributes, columns
        )

    def table(self) -> DataFrame:
        """Return the published date dimension: ``calendar_id`` and the 32 calendar columns."""
        return self.days(*CALENDAR_COLUMNS).select("calendar_id", *CALENDAR_COLUMNS)

    def attach(self, facts: DataFrame, date_col: str, *columns: str) -> DataFrame:
        """Enrich each fact with ``Data`` and the requested columns from its unit's calendar."""
        day = to_date(date_col)
        include_names = "Feriado" in columns
        if include_names:
            names_text = array_join(map_values("holiday_names"), "")
            size_bytes = (
                _ROW_BYTES
                + _ENTRY_BYTES * size("holiday_names")
                + octet_length(names_text)
            )
            facts_with_month = facts.withColumn("page_month", MONTH.start(day))
            joined = size_aware_lookup_join(
                facts_with_month,
                self._saved_pages,
                ["calendar_id", "page_month"],
                size_bytes,
            )
        else:
            joined = self.join_books(facts)
        fact_cols = (name for name in facts.columns if name not in (DATE_KEY, *columns))
        calendar_cols = self._attributes(col("_day"), include_names).columns(
            *dict.fromkeys((DATE_KEY, *columns))
        )
        return compute_once(joined, _day=when(in_span(day), day)).select(
            *fact_cols, *calendar_cols
        )

    def join_books(
        self,
        facts: DataFrame,
        unpack: Callable[[DataFrame], DataFrame] | None = None,
        bytes_per_day: int = 0,
    ) -> DataFrame:
        """Left join facts to their unit's book. ``unpack`` expands it by ``bytes_per_day``."""
        array_bytes = 4 * (size("slots") + size("easters"))
        size_bytes = (
            _ROW_BYTES
            + array_bytes
            + bytes_per_day * day_count("first_day", "last_day")
        )
        return size_aware_lookup_join(
            facts, self._saved_books, ["calendar_id"], size_bytes, unpack
        )

    def days_of(self, daily: DataFrame, *columns: str) -> DataFrame:
        """Filter ``daily`` to each unit's date range, adding its book and the requested columns.

        ``daily`` must be unique on ``calendar_id`` and ``Data`` so the join is not skewed by unit.
        """
        day = col(DATE_KEY)
        filtered = daily.join(self.books().hint("merge"), "calendar_id").filter(
            in_span(day)
        )
        return filtered.select("*", *self._attributes(day).columns(*columns))

    def carry_forward(self, daily: DataFrame, *columns: str) -> DataFrame:
        """Return ``days`` with each unit's ``daily`` rows forward-filled as the struct ``latest``.

        ``daily`` must be unique on ``calendar_id`` and ``Data``. Only its rows are sorted. Each is
        then exploded into the days until the next, avoiding a window over the much larger output.
        """
        day = col(DATE_KEY)
        window = Window.partitionBy("calendar_id").orderBy(DATE_KEY)
        # A unit's first row also generates the preceding days, for which latest is null.
        interval_cols = {
            "_from": when(lag(day).over(window).isNotNull(), day),
            "_until": date_sub(lead(day).over(window), 1),
        }
        intervals = (
            daily.filter(F.year(day) <= CALENDAR_YEARS[1])
            .withColumns(interval_cols)
            .select(
                "calendar_id", struct(*daily.columns).alias("_mark"), *interval_cols
            )
        )
        joined = self.books().join(intervals.hint("merge"), "calendar_id", "left")
        days = expand_days(
            _cut(joined, col("_from"), col("_until")), self._attributes, columns
        )
        return days.withColumn("latest", when(col("_mark.Data") <= day, col("_mark")))

    @cached_property
    def _saved_books(self) -> DataFrame:
        return materialize(self.books(), "unit-books")

    @cached_property
    def _saved_pages(self) -> DataFrame:
        return materialize(self.pages().drop("slots", "easters"), "unit-pages")

    def _attributes(self, day: Column, named: bool = False) -> DayAttributes:
        holidays = try_element_at("holiday_names", day) if named else rule_book()
        return replace(book_attributes(day), holidays=holidays, names=self.names)


def measure_on_day(measure: str) -> Column:
    """Return a ``carry_forward`` measure if it was recorded on the row's date, otherwise 0."""
    return when(
        col("latest.Data") == col(DATE_KEY), col(f"latest.{measure}")
    ).otherwise(0)


def with_prefix(books: DataFrame, prefix: str) -> DataFrame:
    """Prefix all columns except ``calendar_id`` to avoid name collisions when joining two books."""
    names = (name if name == "calendar_id" else prefix + name for name in books.columns)
    return books.toDF(*names)


def rule_book(prefix: str = "") -> HolidayRuleSet:
    """Build a ``HolidayRuleSet`` from a row's book columns, optionally named with ``prefix``."""
    slots = col(f"{prefix}slots")
    all_easters = col(f"{prefix}easters")

    def get_candidate_easters(year: Column) -> list[Column]:
        index = year - F.year(get(all_easters, 0))
        return [get(all_easters, i) for i in (index, index - 1, index + 1)]

    return HolidayRuleSet(slots, None, get_candidate_easters)


def holiday_dates(slots: Column) -> Column:
    """Resolve ``slots`` to dates for all of a book's years, unsorted, with duplicates and nulls."""

    def resolve_year_dates(easter: Column) -> Column:
        return transform(slots, lambda slot: slot_date(slot, F.year(easter), easter))

    return flatten(transform("easters", resolve_year_dates))


def book_attributes(day: Column) -> DayAttributes:
    """Build the calendar attribute expressions for ``day`` from a row's book columns."""
    return DayAttributes(
        day,
        today=col("today"),
        fiscal_start_month=col("fiscal_month"),
        holidays=rule_book(),
    )


def _names_by_day(dated_rules: Column) -> Column:
    """Map each ``_day`` in a sorted array of rules to its concatenated holiday names."""

    def concat_names(day: Column) -> Column:
        day_rules = F.filter(dated_rules, lambda entry: entry["_day"] == day)
        return array_join(day_rules["rule"]["holiday_name"], NAME_SEPARATOR)

    days = array_distinct(dated_rules["_day"])
    return map_from_arrays(days, transform(days, concat_names))


def _years() -> Column:
    return sequence(F.year("first_day"), F.year("last_day"))


def _cut(books: DataFrame, start: Column, end: Column) -> DataFrame:
    """Clip each row's date range, ignoring null bounds and dropping empty ranges."""
    span_cols = {
        "first_day": greatest("first_day", start),
        "last_day": least("last_day", end),
    }
    return books.withColumns(span_cols).filter(col("first_day") <= col("last_day"))
