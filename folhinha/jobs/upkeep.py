"""Maintenance jobs for manually edited holiday rules and date tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, date_sub, isnotnull, lead, when

from folhinha.operators.rules import apply_edits, rule_history, unknown_edits
from folhinha.operators.spine import explode_days
from folhinha.plans.reducing import last_per_key
from folhinha.sources.saved_table import SavedTable


def merge_rule_edits(
    fixed_rules: DataFrame,
    edits: DataFrame,
    merged_table: SavedTable,
    quarantine: SavedTable,
) -> None:
    """Apply ``edits`` to the fixed rules and save the result, quarantining unknown edit types."""
    quarantine.replace(unknown_edits(edits))
    merged_table.replace(apply_edits(fixed_rules, edits))


def save_rule_history(
    fixed_rules: DataFrame, edits: DataFrame, history_table: SavedTable
) -> None:
    """Save every version of each fixed rule with its validity period (SCD Type 2)."""
    history_table.replace(rule_history(fixed_rules, edits))


def repair_date_tables(
    imported_days: DataFrame, repaired_table: SavedTable, quarantine: SavedTable
) -> None:
    """Save each manually maintained date table with exactly one row per day.

    Deduplication keeps the complete row with the highest ``line_id`` for each day. Days without a
    complete row are forward-filled and flagged ``is_filled``. All other rows are written to
    ``quarantine`` as ``incomplete`` or ``superseded``.
    """
    day = col("day_date")
    key_columns = ["calendar_id", "day_date"]
    is_complete = day.isNotNull() & isnotnull("cycle_label") & isnotnull("cycle_key")
    complete_rows = imported_days.filter(is_complete)

    latest_line_ids = complete_rows.groupBy(*key_columns).agg(
        F.max("line_id").alias("line_id")
    )
    reason = when(is_complete, "superseded").otherwise("incomplete")
    quarantine.replace(
        imported_days.join(latest_line_ids, "line_id", "left_anti").withColumn(
            "reason", reason
        )
    )

    next_valid_day = lead(day).over(Window.partitionBy("calendar_id").orderBy(day))
    date_ranges = last_per_key(complete_rows, key_columns, ["line_id"]).withColumn(
        "holds_until", coalesce(date_sub(next_valid_day, 1), day)
    )
    repaired_table.replace(
        explode_days(date_ranges, day, "holds_until")
        .withColumn("is_filled", col("Data") > day)
        .select(
            "calendar_id", "Data", "cycle_label", "cycle_key", "line_id", "is_filled"
        )
    )
