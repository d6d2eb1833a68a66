"""Saved report filters of the form "calendar column = label", evaluated on each unit's calendar."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    datediff,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from folhinha.functions.constants import select_by_key
from folhinha.functions.grains import DAY, MONTH, WEEK
from folhinha.functions.numbers import bit_mask, quotient
from folhinha.functions.periods import day_count
from folhinha.model import MONTHLY_COLUMNS, SORT_KEYS, TEXT_COLUMNS, WEEKLY_COLUMNS
from folhinha.operators.specs import in_span
from folhinha.operators.totals import rollup_aggregates, daily_totals
from folhinha.operators.unit_calendars import UnitCalendars, book_attributes
from folhinha.plans.columns import compute_once
from folhinha.plans.joins import lookup_join, salted_join

_FILTER_KEY = ["calendar_id", "filter_column", "filter_value"]
_WEEKDAY_COLUMNS = [label for label, key in SORT_KEYS.items() if key == "DiaSemanaNum"]


def saved_filter_totals(
    filters: DataFrame, entries: DataFrame, calendars: UnitCalendars
) -> DataFrame:
    """Return each filter's matching day count, entry totals and a status explaining empty results.

    Totals are aggregated once per label, regardless of how many filters reference it.
    """
    is_known_column = col("filter_column").isin(*TEXT_COLUMNS)
    status = (
        when(col("first_day").isNull(), "no_calendar")
        .when(~is_known_column.eqNullSafe(True), "unknown_column")
        .when(col("day_count").isNull(), "no_days")
        .otherwise("ok")
    )
    measures = ["day_count", "entry_count", "total_cents"]
    daily_df = daily_totals(entries, "calendar_id")
    non_holiday_filters = filters.filter(
        is_known_column & (col("filter_column") != "Feriado")
    )
    totals = _label_totals(non_holiday_filters, daily_df, calendars).union(
        _holiday_totals(daily_df, calendars)
    )
    return (
        salted_join(
            lookup_join(filters, calendars.units, ["calendar_id"]), totals, _FILTER_KEY
        )
        .select("filter_id", status.alias("filter_status"), *measures)
        .fillna(0, measures)
    )


def _holiday_totals(daily_df: DataFrame, calendars: UnitCalendars) -> DataFrame:
    """Aggregate daily totals by unit and holiday name (``Feriado``)."""
    label_cols = lit("Feriado").alias("filter_column"), col("Feriado").alias(
        "filter_value"
    )
    return (
        calendars.named_days()
        .join(daily_df.hint("merge"), ["calendar_id", "Data"], "left")
        .groupBy("calendar_id", *label_cols)
        .agg(count("*").cast("int").alias("day_count"), *rollup_aggregates())
    )


def _label_totals(
    filters: DataFrame, daily_df: DataFrame, calendars: UnitCalendars
) -> DataFrame:
    """Aggregate daily totals by unit, column and label, for a superset of the requested labels.

    The number of filters per unit is unbounded, so each column's labels are reduced to a 64-bit
    Bloom filter. This prunes most unrequested labels early, with no false negatives.
    """
    label_mask = bit_mask(F.hash("filter_value"))
    grouped_filters = filters.groupBy("calendar_id", "filter_column")
    bloom_filters = grouped_filters.agg(bit_or(label_mask).alias("wanted"))
    filter_columns_df = calendars.books().join(
        bloom_filters.hint("merge"), "calendar_id"
    )
    active_days = daily_df.join(filter_columns_df.hint("merge"), "calendar_id").filter(
        in_span(col("Data"))
    )

    def aggregate_by_label(days: DataFrame, *measures: Column) -> DataFrame:
        might_match = col("wanted").bitwiseAND(label_mask) != 0
        return (
            _with_label(days).filter(might_match).groupBy(*_FILTER_KEY).agg(*measures)
        )

    day_counts = aggregate_by_label(
        _representative_days(filter_columns_df),
        F.sum("days").cast("int").alias("day_count"),
    )
    return day_counts.join(
        aggregate_by_label(active_days, *rollup_aggregates()), _FILTER_KEY, "left"
    )


def _with_label(days: DataFrame) -> DataFrame:
    """Add ``filter_value``: the calendar column named by ``filter_column``, evaluated for ``Data``.

    Evaluation is split into two steps because the JVM would not compile a single method
    containing all 16 expressions.
    """
    column_groups = {
        "by_month": MONTHLY_COLUMNS.intersection(TEXT_COLUMNS),
        "by_day": {*TEXT_COLUMNS} - MONTHLY_COLUMNS - {"Feriado"},
    }
    attributes = book_attributes(col("Data"))
    for group_name, names in column_groups.items():
        label = select_by_key(
            col("filter_column"), {name: attributes[name] for name in sorted(names)}
        )
        days = compute_once(days, **{group_name: label})
    return days.withColumn("filter_value", coalesce(*column_groups))


def _representative_days(filter_columns_df: DataFrame) -> DataFrame:
    """Generate one row per group of dates guaranteed to share a value of ``filter_column``.

    A group is a month, a week, all dates on the same day of the week, or a single date. ``Data``
    is its representative date and ``days`` is its size.
    """
    filter_column = col("filter_column")
    step = col("step")
    first_day = col("first_day")
    last_day = col("last_day")

    def select_by_grain(
        monthly: Column, weekly: Column, daily: Column, by_weekday: Column
    ) -> Column:
        return (
            when(filter_column.isin(*sorted(MONTHLY_COLUMNS)), monthly)
            .when(filter_column.isin(*sorted(WEEKLY_COLUMNS)), weekly)
            .when(filter_column.isin(*_WEEKDAY_COLUMNS), by_weekday)
            .otherwise(daily)
        )

    grains, day = (MONTH, WEEK, DAY), col("Data")
    steps = [grain.steps_between(grain.start(first_day), last_day) for grain in grains]
    starts = [grain.shift(grain.start(first_day), step) for grain in grains]
    lengths = [
        day_count(day, least(grain.end(grain.start(day)), last_day)) for grain in grains
    ]
    last_step = select_by_grain(*steps, by_weekday=least(steps[-1], lit(6)))
    return (
        filter_columns_df.withColumn("step", explode(sequence(lit(0), last_step)))
        .withColumn(
            "Data", greatest(select_by_grain(*starts, by_weekday=starts[-1]), first_day)
        )
        .withColumn(
            "days",
            select_by_grain(
                *lengths, by_weekday=quotient(datediff(last_day, day), 7) + 1
            ),
        )
    )
