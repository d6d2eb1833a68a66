"""Business-day counts, offsets and date rolling.

Every operation looks up and subtracts cumulative business-day counts, so its cost does not
depend on how far apart the dates are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    datediff,
    greatest,
    last_day,
    least,
    lit,
    make_dt_interval,
    to_date,
    try_add,
    unix_date,
    when,
)

from folhinha.functions.periods import day_count, weekday_count
from folhinha.operators.calendar import Calendar, attach_calendar
from folhinha.operators.numbering import (
    business_day_at,
    business_days_before,
    business_days_through,
    join_numbered_books,
    numbered,
)
from folhinha.operators.specs import in_span
from folhinha.operators.totals import rollup_aggregates, entry_aggregates
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.plans.joins import lookup_join


def business_days_between(
    ranges: DataFrame, calendars: UnitCalendars | Calendar
) -> DataFrame:
    """Count days by type from ``start_date`` to ``end_date``, using per-unit or shared calendars.

    Adds ``day_count``, ``business_days``, ``weekend_days`` and ``holiday_days`` (weekdays only).
    All are null unless ``start_date <= end_date`` and both are within the calendar range.
    """
    start = col("start_date")
    end = col("end_date")
    business_days = business_days_through(end) - business_days_before(start)
    total_days = day_count(start, end)
    weekdays = weekday_count(start, end)
    counts = {
        "day_count": total_days,
        "business_days": business_days,
        "weekend_days": total_days - weekdays,
        "holiday_days": weekdays - business_days,
    }
    is_valid_range = in_span(start) & end.between(start, col("last_day"))
    return join_numbered_books(ranges, calendars).select(
        *ranges.columns,
        *(when(is_valid_range, count).alias(name) for name, count in counts.items()),
    )


def add_business_days(
    facts: DataFrame, date_col: str, days_col: str, calendars: UnitCalendars | Calendar
) -> DataFrame:
    """Add ``due_day``: ``date_col`` offset by ``days_col`` business days, which may be negative.

    A zero offset keeps a business day unchanged and rolls a non-business day forward. The result
    is null if either date is outside the calendar range.
    """
    day = to_date(date_col)
    offset = col(days_col).try_cast("int")
    start_index = when(offset > 0, business_days_through(day) - 1).otherwise(
        business_days_before(day)
    )
    due_day = when(in_span(day), business_day_at(try_add(start_index, offset)))
    return join_numbered_books(facts, calendars).select(
        *facts.columns, due_day.alias("due_day")
    )


def maturity_ladder(
    entries: DataFrame,
    calendars: UnitCalendars,
    bucket_starts: Sequence[int] = (1, 6, 22, 64),
) -> DataFrame:
    """Bucket entries booked but not yet due at each unit's as-of date by business days to payment.

    Entries are deduplicated, and each is paid on the first business day on or after its term ends.
    Each bucket runs from ``from_business_day`` up to the next bucket's start. The bucket is null
    if the payment date is beyond the calendar range.
    """
    days_left = datediff("booked_at", "today").cast("bigint") + col("term_days")
    outstanding = (
        lookup_join(entries, calendars.units, ["calendar_id"], "inner")
        .filter(in_span(col("today")) & (to_date("booked_at") <= col("today")))
        .select("entry_id", "calendar_id", "amount_cents", days_left.alias("days_left"))
        .filter(col("days_left") > 0)
        .distinct()
        .groupBy("calendar_id", "days_left")
        .agg(*entry_aggregates())
    )
    as_of = col("today")
    days_to_due = col("days_left")
    due_day = when(
        days_to_due <= datediff("last_day", as_of),
        date_add(as_of, days_to_due.cast("int")),
    )
    payment_index = business_days_before(due_day)
    business_days_left = when(
        business_day_at(payment_index).isNotNull(),
        payment_index + 1 - business_days_through(as_of),
    )
    bucket_cases = (
        when(col("wait") >= start, start)
        for start in sorted(bucket_starts, reverse=True)
    )
    return (
        outstanding.join(numbered(calendars.books()).hint("merge"), "calendar_id")
        .withColumn("wait", business_days_left)
        .groupBy("calendar_id", coalesce(*bucket_cases).alias("from_business_day"))
        .agg(*rollup_aggregates())
    )


def roll_due_dates(
    facts: DataFrame, date_col: str, days_col: str, calendar: Calendar
) -> DataFrame:
    """Add ``due_day`` (``date_col`` plus ``days_col`` calendar days) and roll it to a business day.

    ``following_day`` rolls forward and ``preceding_day`` backward. ``modified_following_day``
    rolls forward, or backward if that would cross a month boundary. All are null outside the
    calendar range.
    """
    following = col("following_day")
    modified_following = when(following <= last_day("Data"), following).otherwise(
        col("preceding_day")
    )
    roll_lookup = calendar.numbered_days().select(
        col("Data").alias("due_day"),
        "following_day",
        "preceding_day",
        modified_following.alias("modified_following_day"),
    )
    # Use epoch days because a very large term would overflow date arithmetic.
    due_epoch_day = unix_date(to_date(date_col)).cast("bigint") + col(days_col)
    return facts.join(
        broadcast(roll_lookup), due_epoch_day == unix_date("due_day"), "left"
    )


def business_hours_elapsed(
    facts: DataFrame,
    start_col: str,
    end_col: str,
    calendar: Calendar,
    business_hours: tuple[int, int] = (9, 18),
) -> DataFrame:
    """Add ``business_seconds``: the time within business hours between two NTZ timestamps.

    The result is truncated to whole seconds. It is null if the end precedes the start or either
    timestamp is outside the calendar range.
    """
    open_time, close_time = (
        make_dt_interval(hours=lit(hour)) for hour in business_hours
    )

    def cumulative_business_time(timestamp_col: str, prefix: str) -> Column:
        time_of_day = col(timestamp_col) - col(f"{prefix}Data").cast("timestamp_ntz")
        remaining_time = close_time - least(
            greatest(time_of_day, open_time), close_time
        )
        total_at_close = (close_time - open_time) * col(f"{prefix}business_number")
        return total_at_close - remaining_time * col(f"{prefix}E_DiaUtil")

    days = broadcast(calendar.numbered_days())
    with_start = attach_calendar(facts, start_col, days, prefix="_start_")
    elapsed = cumulative_business_time(end_col, "_end_") - cumulative_business_time(
        start_col, "_start_"
    )
    seconds = when(col(start_col) <= col(end_col), elapsed.cast("bigint"))
    return attach_calendar(with_start, end_col, days, prefix="_end_").select(
        *facts.columns, seconds.alias("business_seconds")
    )


def ship_lead_business_days(
    orders: DataFrame, line_items: DataFrame, calendar: Calendar
) -> DataFrame:
    """Summarize shipping lead time in business days, by order fiscal year and priority.

    Line items shipped before their order date are counted as early and excluded from lead times.
    """
    order_dates = orders.select(
        col("o_orderkey").alias("l_orderkey"), "o_orderdate", "o_orderpriority"
    )
    order_lines = lookup_join(
        line_items.select("l_orderkey", "l_shipdate"),
        order_dates,
        ["l_orderkey"],
        "inner",
    )
    days = broadcast(calendar.numbered_days("AnoFiscal"))
    order_lines = attach_calendar(order_lines, "o_orderdate", days)
    order_lines = attach_calendar(order_lines, "l_shipdate", days, prefix="ship_")
    is_early = col("ship_Data") < col("Data")
    lead_time = when(~is_early, col("ship_business_number") - col("business_number"))
    return (
        order_lines.filter(col("Data").isNotNull() & col("ship_Data").isNotNull())
        .groupBy("AnoFiscal", "o_orderpriority")
        .agg(
            F.count("*").alias("line_count"),
            count_if(is_early).alias("early_count"),
            avg(lead_time).alias("mean_lead"),
            F.max(lead_time).alias("max_lead"),
        )
    )
