"""Billing schedules, proration, interval merging and daily counts for service periods."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    greatest,
    inline,
    last_day,
    least,
    lit,
    struct,
    trunc,
    when,
    zeroifnull,
)

from folhinha.functions.numbers import flag, prorate_integer
from folhinha.functions.periods import day_count, month_index
from folhinha.operators.calendar import Calendar, attach_calendar
from folhinha.operators.spine import explode_sequence
from folhinha.operators.unit_calendars import UnitCalendars, measure_on_day
from folhinha.operators.windows import assign_islands, running_window


def monthly_billing_schedule(ranges: DataFrame, calendar: Calendar) -> DataFrame:
    """Generate monthly bills per range, due on the start date's day of month, clamped to month end.

    Open-ended ranges are billed through the calendar's as-of date. Each bill is paid on the first
    business day on or after its due date.
    """
    end = coalesce("end_date", lit(calendar.spec.as_of))
    bills = (
        explode_sequence(
            ranges, month_index(end) - month_index("start_date") + 1, "bill_number"
        )
        .withColumn("bill_day", add_months("start_date", col("bill_number") - 1))
        .filter(col("bill_day") <= end)
    )
    pay_day = col("following_day")
    payment_lookup = calendar.numbered_days().select(
        col("Data").alias("bill_day"),
        pay_day.alias("pay_day"),
        *calendar.attributes(pay_day).columns("AnoFiscal"),
    )
    return bills.join(broadcast(payment_lookup), "bill_day", "left").select(
        "range_id", "bill_number", "bill_day", "pay_day", "AnoFiscal"
    )


def prorate_by_month(ranges: DataFrame, calendar: Calendar) -> DataFrame:
    """Prorate each closed range's amount across months by day count, preserving the exact total."""
    start = col("start_date")
    end = col("end_date")
    amount = col("amount_cents")
    valid_ranges = ranges.filter((start <= end) & amount.isNotNull())
    range_months = explode_sequence(
        valid_ranges, month_index(end) - month_index(start) + 1, "month_number"
    )
    month_start = add_months(trunc(start, "month"), col("month_number") - 1)
    overlap_start = greatest(month_start, start)
    overlap_days = day_count(overlap_start, least(last_day(overlap_start), end))
    total_days = day_count(start, end)
    return range_months.select(
        "range_id",
        *calendar.attributes(overlap_start).columns("MesAnoNum", "AnoFiscal"),
        overlap_days.alias("day_count"),
        (amount.cast("double") * overlap_days / total_days).alias("even_cents"),
        prorate_integer(
            amount, datediff(overlap_start, start), overlap_days, total_days
        ).alias("share_cents"),
    )


def merge_ranges_across_days_off(ranges: DataFrame, calendar: Calendar) -> DataFrame:
    """Merge each account's ranges into islands, splitting only at gaps containing a business day.

    Ranges are pre-aggregated by start date, which limits each account to one row per calendar
    day regardless of how many ranges it has.
    """
    start = col("start_date")
    end = col("end_date")
    is_valid_range = calendar.covers(start) & calendar.covers(end) & (start <= end)
    ranges_by_start = (
        ranges.filter(is_valid_range & col("account_id").isNotNull())
        .groupBy("account_id", "start_date")
        .agg(F.max(end).alias("end_date"), count("*").alias("range_count"))
    )
    days = broadcast(calendar.numbered_days())
    ranges_by_start = attach_calendar(
        ranges_by_start, "start_date", days, prefix="start_"
    )
    ranges_by_start = attach_calendar(ranges_by_start, "end_date", days, prefix="end_")
    start_ordinal = col("start_business_number") + 1 - col("start_E_DiaUtil")
    end_ordinal = col("end_business_number")
    return (
        assign_islands(ranges_by_start, ["account_id"], start_ordinal, end_ordinal)
        .groupBy("account_id", "island")
        .agg(
            F.min(start).alias("first_day"),
            F.max(end).alias("last_day"),
            F.sum("range_count").alias("range_count"),
            (F.max(end_ordinal) - F.min(start_ordinal) + 1).alias("business_days"),
        )
        .drop("island")
    )


def count_active_per_day(ranges: DataFrame, calendars: UnitCalendars) -> DataFrame:
    """Count started, ended and active ranges per unit and calendar day.

    Instead of being exploded into days, each range emits +1 on its start date and -1 the day after
    it ends. Active counts are a running sum of these deltas.
    """
    cumulative_window = running_window("calendar_id", order="Data")
    running_counts = _daily_changes(ranges).withColumns(
        {name: F.sum(name).over(cumulative_window) for name in ("ranges", "accounts")}
    )
    return calendars.carry_forward(running_counts, "E_DiaUtil").select(
        "calendar_id",
        "Data",
        "E_DiaUtil",
        measure_on_day("started").alias("started_count"),
        measure_on_day("ended").alias("ended_count"),
        zeroifnull("latest.ranges").alias("active_count"),
        zeroifnull("latest.accounts").alias("active_accounts"),
    )


def _daily_changes(ranges: DataFrame) -> DataFrame:
    """Return start and end counts and deltas in active ranges and accounts, per unit and day."""
    start = col("start_date")
    end = col("end_date")

    def make_event(day: Column, **counts: int) -> Column:
        return struct(
            day.alias("Data"), *(lit(n).alias(name) for name, n in counts.items())
        )

    events = array(
        make_event(start, started=1, ended=0, ranges=1),
        make_event(end, started=0, ended=1, ranges=0),
        make_event(date_add(end, 1), started=0, ended=0, ranges=-1),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("started", "ended", "ranges")]
    changes_by_account = (
        ranges.filter(start <= coalesce(end, start))
        .select("calendar_id", "account_id", inline(events))
        .filter(col("Data").isNotNull())
        .groupBy("calendar_id", "account_id", "Data")
        .agg(*sum_exprs)
    )
    active_count = F.sum("ranges").over(
        running_window("calendar_id", "account_id", order="Data")
    )
    account_delta = flag(active_count > 0) - flag(active_count - col("ranges") > 0)
    return (
        changes_by_account.withColumn(
            "accounts", when(col("account_id").isNotNull(), account_delta)
        )
        .groupBy("calendar_id", "Data")
        .agg(*sum_exprs, F.sum("accounts").alias("accounts"))
    )
