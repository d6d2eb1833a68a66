"""Build a date dimension from a ``CalendarSpec`` and join it to fact tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode_outer,
    lit,
    to_date,
    when,
)

from folhinha.functions.attributes import DayAttributes
from folhinha.functions.rule_book import HolidayRuleSet
from folhinha.model import CALENDAR_COLUMNS, DATE_KEY, HOLIDAY_COLUMNS, MODEL
from folhinha.operators.expansion import expand_days
from folhinha.operators.holidays import join_spec_holidays, year_range
from folhinha.operators.spine import explode_days
from folhinha.plans.partitioning import repartition_for_explode
from folhinha.spec import CALENDAR_YEARS, STANDARD_SPEC, CalendarSpec


@dataclass(frozen=True)
class Calendar:
    """The date dimension for one spec. All methods are lazy; none triggers a Spark job.

    A spec allows at most 146,097 days, so the calendar is always broadcast and joining it never
    shuffles the fact table.
    """

    spark: SparkSession
    spec: CalendarSpec = STANDARD_SPEC

    def days(self, *columns: str) -> DataFrame:
        """Return one row per day, with ``Data`` and the requested calendar columns."""
        return self.keyed_days(*columns).drop("calendar_id")

    def keyed_days(self, *columns: str) -> DataFrame:
        """Return ``days`` with ``calendar_id`` set to 0, for use with multi-calendar operators."""
        start_date = self.spec.start
        end_date = self.spec.last_day
        seed_df = self.spark.range(1, numPartitions=1).toDF("calendar_id")
        days = explode_days(seed_df, lit(start_date), lit(end_date))
        output_cols = list(dict.fromkeys((DATE_KEY, *columns)))
        years = (start_date.year, end_date.year)
        return select_by_spec(
            days, ["calendar_id"], col(DATE_KEY), output_cols, self.spec, years
        )

    def numbered_days(self, *columns: str) -> DataFrame:
        """Return ``days`` with ``E_DiaUtil`` and the three ``number_business_days`` columns."""
        return number_business_days(self.keyed_days("E_DiaUtil", *columns)).drop(
            "calendar_id"
        )

    def covers(self, day: Column) -> Column:
        """Return whether ``day`` is within the calendar's date range."""
        return day.between(self.spec.start, self.spec.last_day)

    def covered(self, facts: DataFrame, date_col: str) -> DataFrame:
        """Filter facts to the calendar's date range and add their date as ``Data``."""
        day = to_date(date_col)
        return facts.filter(self.covers(day)).withColumn(DATE_KEY, day)

    def attach(self, facts: DataFrame, date_col: str, *columns: str) -> DataFrame:
        """Left join ``Data`` and the requested columns to facts; out-of-range dates get nulls."""
        return attach_calendar(facts, date_col, broadcast(self.days(*columns)))

    def dated(self, facts: DataFrame, date_col: str, *columns: str) -> DataFrame:
        """Filter facts to the calendar's date range and add ``Data`` and the requested columns."""
        facts_in_range = self.covered(facts, date_col).drop(*({*columns} - {DATE_KEY}))
        return facts_in_range.join(broadcast(self.days(*columns)), DATE_KEY)

    def attributes(self, day: Column) -> DayAttributes:
        """Return the calendar's expressions for ``day``, excluding the three holiday columns."""
        return _build_day_attributes(self.spec, day)


def select_by_spec(
    df: DataFrame,
    keep_cols: Sequence[str],
    day: Column,
    columns: Sequence[str],
    spec: CalendarSpec,
    years: tuple[int, int],
) -> DataFrame:
    """Select ``keep_cols`` and the calendar ``columns`` for ``day``, with holidays for ``years``.

    If ``Feriado`` is requested and ``on_collision`` is ``duplicate``, each holiday name gets a row.
    """
    holidays = HolidayRuleSet.of_spec(spec, years)
    if "Feriado" in columns and spec.conventions.on_collision == "duplicate":
        df = df.withColumn("_name", explode_outer(holidays.on(day).names()))
        holidays = col("_name")
    return df.select(
        *keep_cols,
        *replace(_build_day_attributes(spec, day), holidays=holidays).columns(*columns),
    )


def build_calendar(spark: SparkSession, spec: CalendarSpec) -> DataFrame:
    """Build the full date dimension for a spec: one row per day, with all 32 columns."""
    return Calendar(spark, spec).days(*CALENDAR_COLUMNS)


def build_calendars(
    units: DataFrame, spec: CalendarSpec, columns: Sequence[str] = CALENDAR_COLUMNS
) -> DataFrame:
    """Build one calendar per unit, using the holidays, names and conventions of ``spec``.

    Each takes its date range, as-of date and fiscal start month from its row in ``units``, the
    output of ``accepted_units``. The result is partitioned by ``calendar_id``.
    """

    def build_attributes(day: Column) -> DayAttributes:
        overrides = {"today": col("today"), "fiscal_start_month": col("fiscal_month")}
        return replace(
            _build_day_attributes(spec, day), holidays=col("Feriado"), **overrides
        )

    non_holiday_cols = [name for name in columns if name not in HOLIDAY_COLUMNS]
    days = expand_days(
        repartition_for_explode(units, "calendar_id"),
        build_attributes,
        non_holiday_cols,
    )
    if HOLIDAY_COLUMNS.intersection(columns):
        years = year_range(units.sparkSession, *CALENDAR_YEARS)
        days = join_spec_holidays(days, DATE_KEY, years, spec)
    holiday_exprs = dict(
        zip(HOLIDAY_COLUMNS, build_attributes(col(DATE_KEY)).columns(*HOLIDAY_COLUMNS))
    )
    output_cols = dict.fromkeys((DATE_KEY, *columns))
    return days.select(
        "calendar_id", *(holiday_exprs.get(name, name) for name in output_cols)
    )


def attach_calendar(
    facts: DataFrame,
    date_col: str,
    calendar: DataFrame,
    columns: Sequence[str] | None = None,
    prefix: str = "",
) -> DataFrame:
    """Left join facts to ``calendar``, a generated or persisted date dimension.

    The time of day is ignored. Facts with a null or unmatched date are kept, with null attributes.
    A ``prefix`` on the added columns lets the calendar serve as a role-playing dimension.
    """
    calendar_cols = dict.fromkeys(
        (DATE_KEY, *(calendar.columns if columns is None else columns))
    )
    if conflicts := sorted(
        {prefix + name for name in calendar_cols} & set(facts.columns)
    ):
        raise ValueError(
            f"the facts already have the columns {conflicts}; pass a prefix"
        )
    date_dim = calendar.select(*(_with_prefix(name, prefix) for name in calendar_cols))
    return facts.join(date_dim, to_date(date_col) == col(prefix + DATE_KEY), "left")


def number_business_days(days: DataFrame) -> DataFrame:
    """Add the columns needed for business-day arithmetic, computed per calendar.

    ``business_number`` is the inclusive running count of business days, so the count between two
    dates is a subtraction. ``following_day`` is the nearest business day on or after the date, and
    ``preceding_day`` is the nearest on or before it.
    """
    window = Window.partitionBy("calendar_id")
    asc_window = window.orderBy(DATE_KEY)
    desc_window = window.orderBy(desc(DATE_KEY))
    business_day = when(col("E_DiaUtil") == 1, col(DATE_KEY))
    return days.withColumns(
        {
            "business_number": F.sum("E_DiaUtil").over(asc_window).cast("int"),
            "preceding_day": F.max(business_day).over(asc_window),
            "following_day": F.min(business_day).over(desc_window),
        }
    )


def _build_day_attributes(spec: CalendarSpec, day: Column) -> DayAttributes:
    return DayAttributes(
        day,
        today=lit(spec.as_of),
        fiscal_start_month=spec.fiscal_start_month,
        names=spec.names,
        conventions=spec.conventions,
    )


def _with_prefix(name: str, prefix: str) -> Column | str:
    if not prefix:
        return name
    metadata = MODEL[name].properties(prefix) if name in MODEL else None
    return col(name).alias(prefix + name, metadata=metadata)
