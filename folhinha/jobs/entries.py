"""Jobs that load ledger entries and maintain their summary tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    to_date,
    when,
)

from folhinha.operators.calendar import Calendar, attach_calendar
from folhinha.operators.totals import entry_aggregates, total
from folhinha.plans.reducing import merge_aggregates, deduplicate_by_id
from folhinha.sources.inputs import SCHEMAS
from folhinha.sources.saved_table import SavedTable

LOADED_ATTRIBUTES = ("Data", "AnoFiscal", "MesAnoNum", "E_DiaUtil")

_SUMMARY_KEY = ("calendar_id", "MesAnoNum")

# 2**14 registers: about 16 KB a day, with a standard error below 1%.
_HLL_LG_CONFIG_K = 14

# The calendar column used as the period label for each grain.
_PERIOD_LABELS = {
    "day": "Data",
    "week": "SemanaAnoIsoNome",
    "month": "MesAnoNome",
    "quarter": "TrimestreAnoNome",
    "fiscal_year": "AnoFiscal",
}


def fact_table(spark: SparkSession, path: str) -> SavedTable:
    """Return the ledger entry fact table at ``path``, partitioned by fiscal year."""
    attributes_ddl = "Data DATE, MesAnoNum INT, E_DiaUtil INT, AnoFiscal STRING"
    schema = f"{SCHEMAS['ledger_entries']}, {attributes_ddl}"
    return SavedTable(spark, path, schema, partition_by="AnoFiscal")


def month_summary_table(spark: SparkSession, path: str) -> SavedTable:
    """Return the summary table at ``path``, which stores totals per unit and month."""
    schema = """
        calendar_id BIGINT, MesAnoNum INT, entry_count BIGINT, total_cents BIGINT,
        business_day_cents BIGINT, first_load INT, last_load INT"""
    return SavedTable(spark, path, schema, bucket_by="MesAnoNum")


def load_dated_entries(
    entries: DataFrame,
    saved_calendar: DataFrame,
    facts: SavedTable,
    quarantine: SavedTable,
) -> None:
    """Load deduplicated entries into ``facts`` with calendar attributes; quarantine unmatched ones.

    A quarantined entry's ``load_status`` is ``no_date`` if its booking date is null, or
    ``uncovered`` if the date is outside the calendar.
    """
    # A legacy calendar repeats a date for each holiday on it, so deduplicate to avoid join fan-out.
    date_dim = saved_calendar.select(*LOADED_ATTRIBUTES).coalesce(1).distinct()
    enriched = attach_calendar(entries, "booked_at", date_dim)
    is_matched = col("Data").isNotNull()
    status = when(col("booked_at").isNull(), "no_date").otherwise("uncovered")
    unmatched = enriched.filter(~is_matched).select(
        *entries.columns, status.alias("load_status")
    )
    quarantine.replace(unmatched.distinct())
    deduplicated = attach_calendar(
        deduplicate_by_id(entries, "entry_id"), "booked_at", date_dim
    )
    facts.replace(deduplicated.filter(is_matched))


def filter_received_between(
    entries: DataFrame, start: date | None, end: date | None
) -> DataFrame:
    """Return entries received from ``start`` (inclusive) to ``end`` (exclusive). None is unbounded."""
    received_date = to_date("received_at")
    filtered = entries.filter(received_date >= start) if start else entries
    return filtered.filter(received_date < end) if end else filtered


def apply_incremental_load(
    entries: DataFrame, load_id: int, calendar: Calendar, summary: SavedTable
) -> None:
    """Merge a load's entries into the monthly summary, unless ``load_id`` was already applied.

    Only the buckets for the load's months are rewritten, and they are committed atomically with a
    marker for ``load_id``, so retrying an interrupted load never double-counts it. Duplicates of
    an entry must arrive in the same load.
    """
    commit_marker = f"loads/{load_id}"
    if summary.note(commit_marker):
        return
    enriched = calendar.dated(entries, "booked_at", "MesAnoNum", "E_DiaUtil")
    deduplicated = enriched.select(
        "entry_id", *_SUMMARY_KEY, "E_DiaUtil", "amount_cents"
    ).distinct()
    monthly_totals = deduplicated.groupBy(*_SUMMARY_KEY).agg(
        *entry_aggregates(),
        total("amount_cents", where=col("E_DiaUtil") == 1).alias("business_day_cents"),
        lit(load_id).alias("first_load"),
        lit(load_id).alias("last_load"),
    )

    def merge_totals(existing: DataFrame) -> DataFrame:
        return merge_aggregates(
            existing,
            monthly_totals,
            _SUMMARY_KEY,
            least=["first_load"],
            greatest=["last_load"],
        )

    with summary.change() as change:
        change.update(summary, enriched, merge_totals)
        change.note(summary, commit_marker, "applied")


def save_account_sketches(
    entries: DataFrame, calendar: Calendar, sketches: SavedTable
) -> None:
    """Save each day's entry count and a bounded-size HyperLogLog sketch of its accounts."""
    with_account = entries.filter(col("account_id").isNotNull())
    sketches.replace(
        calendar.covered(with_account, "booked_at")
        .groupBy("Data")
        .agg(
            count("*").alias("entry_count"),
            hll_sketch_agg("account_id", _HLL_LG_CONFIG_K).alias("accounts"),
        )
    )


def estimate_active_accounts(sketches: DataFrame, calendar: Calendar) -> DataFrame:
    """Estimate the distinct account count per period, using only the saved daily sketches."""
    attributes = calendar.attributes(col("Data"))
    periods = (
        struct(
            lit(grain).alias("grain"),
            attributes[label].cast("string").alias("period_label"),
        )
        for grain, label in _PERIOD_LABELS.items()
    )
    return (
        sketches.select(inline(array(*periods)), "entry_count", "accounts")
        .groupBy("grain", "period_label")
        .agg(
            F.sum("entry_count").alias("entry_count"),
            hll_sketch_estimate(hll_union_agg("accounts")).alias("active_accounts"),
        )
    )
