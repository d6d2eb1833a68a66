"""Streaming jobs on ledger entries: calendar enrichment, weekly totals and business-day streaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.streaming import DataStreamWriter

from folhinha.functions.attributes import day_kind
from folhinha.functions.periods import week_key
from folhinha.operators.calendar import Calendar
from folhinha.operators.totals import (
    rollup_aggregates,
    entry_aggregates,
    with_booking_day,
)
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.operators.windows import assign_islands
from folhinha.plans.reducing import merge_aggregates
from folhinha.sources.saved_table import StagedChange, SavedTable
from folhinha.streaming.once import apply_exactly_once

_WEEK = "SemanaAnoIsoNum"
_WEEK_KEY = ("calendar_id", _WEEK, "day_kind")
_DATED_ATTRIBUTES = ("Feriado", "E_DiaUtil", "AnoFiscal", "TrimestreFiscal")


def dated_entries_table(spark: SparkSession, path: str) -> SavedTable:
    """Return the table at ``path`` of unique entries with their unit's calendar attributes."""
    schema = """
        entry_id BIGINT, calendar_id BIGINT, amount_cents BIGINT, Data DATE, Feriado STRING,
        E_DiaUtil INT, AnoFiscal STRING, TrimestreFiscal STRING"""
    return SavedTable(spark, path, schema)


def week_totals_table(spark: SparkSession, path: str) -> SavedTable:
    """Return the table at ``path`` of totals per unit, ISO week and day kind."""
    schema = """
        calendar_id BIGINT, SemanaAnoIsoNum INT, day_kind STRING, entry_count BIGINT,
        total_cents BIGINT"""
    return SavedTable(spark, path, schema, bucket_by=_WEEK)


def streaks_table(spark: SparkSession, path: str) -> SavedTable:
    """Return the streaks table. ``first_number`` is the business-day index of ``first_day``."""
    schema = """
        account_id BIGINT, first_day DATE, last_day DATE, business_days INT, entry_count BIGINT,
        total_cents BIGINT, first_number INT"""
    return SavedTable(spark, path, schema, bucket_by="account_id")


def append_dated_entries(
    feed: DataFrame, calendars: UnitCalendars, table: SavedTable
) -> DataStreamWriter:
    """Append each entry to ``table`` exactly once, enriched with its unit's calendar attributes."""

    def write_batch(entries: DataFrame, change: StagedChange) -> None:
        enriched = calendars.attach(entries, "booked_at", *_DATED_ATTRIBUTES)
        change.append(table, enriched.drop("booked_at"))

    return apply_exactly_once(
        _select_entry_columns(feed, "calendar_id"), "entry_id", table, write_batch
    )


def keep_week_totals(
    feed: DataFrame, calendar: Calendar, table: SavedTable
) -> DataStreamWriter:
    """Incrementally update ``table`` with totals per unit, ISO week and day kind.

    Each batch reads and rewrites only the buckets containing its weeks, however old they are.
    """
    days = calendar.days(_WEEK, "E_Feriado", "E_FinalSemana").select("*", day_kind())

    def write_batch(entries: DataFrame, change: StagedChange) -> None:
        enriched = with_booking_day(entries).join(broadcast(days), "Data")
        totals = enriched.groupBy(*_WEEK_KEY).agg(*entry_aggregates())
        batch_weeks = calendar.covered(entries, "booked_at").select(
            week_key("Data").alias(_WEEK)
        )
        change.update(
            table, batch_weeks, lambda df: merge_aggregates(df, totals, _WEEK_KEY)
        )

    return apply_exactly_once(
        _select_entry_columns(feed, "calendar_id"), "entry_id", table, write_batch
    )


def keep_streaks(
    feed: DataFrame, calendar: Calendar, table: SavedTable
) -> DataStreamWriter:
    """Update ``table`` with each account's streaks of consecutive business days with an entry.

    Non-business days neither break a streak nor count towards it. A late entry can merge two
    streaks.
    """
    business_days = calendar.numbered_days().filter(col("E_DiaUtil") == 1)

    def write_batch(entries: DataFrame, change: StagedChange) -> None:
        enriched = with_booking_day(entries).join(broadcast(business_days), "Data")
        totals = enriched.groupBy("account_id", "Data", "business_number").agg(
            *entry_aggregates()
        )
        change.update(table, enriched, lambda df: merge_streaks(df, totals))

    account_feed = _select_entry_columns(feed, "account_id").filter(
        col("account_id").isNotNull()
    )
    return apply_exactly_once(account_feed, "entry_id", table, write_batch)


def merge_streaks(existing: DataFrame, daily_totals: DataFrame) -> DataFrame:
    """Merge new ``daily_totals`` into the existing streaks.

    Each new day becomes a one-day streak, then adjacent or overlapping streaks are merged. An
    account has at most two rows per business day here, regardless of its entry count.
    """
    new_streaks = daily_totals.select(
        "account_id",
        col("Data").alias("first_day"),
        col("Data").alias("last_day"),
        lit(1).alias("business_days"),
        "entry_count",
        "total_cents",
        col("business_number").alias("first_number"),
    )
    start = col("first_number")
    end = col("first_number") + col("business_days") - 1
    return (
        assign_islands(existing.unionByName(new_streaks), ["account_id"], start, end)
        .groupBy("account_id", "island")
        .agg(
            F.min("first_day").alias("first_day"),
            F.max("last_day").alias("last_day"),
            (F.max(end) - F.min(start) + 1).alias("business_days"),
            *rollup_aggregates(),
            F.min(start).alias("first_number"),
        )
    )


def _select_entry_columns(feed: DataFrame, key_col: str) -> DataFrame:
    return feed.select("entry_id", key_col, "amount_cents", "booked_at")
