"""Restate the holiday attributes of saved entries after a rule change.

The units and rules used to enrich the entries are stored in side tables. Diffing the old and new
rules identifies the affected units, which avoids rereading the ledger or rewriting unaffected
partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from folhinha.operators.rules import effective_rules
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.sources.saved_table import SavedTable

_HOLIDAY_ATTRIBUTES = ("Feriado", "E_Feriado", "E_DiaUtil")


def holiday_entries_table(spark: SparkSession, path: str) -> SavedTable:
    """Return the table of entries with holiday attributes at ``path``.

    ``restated`` is true when an entry's holiday differs from its original one, ``first_holiday``.
    """
    schema = """
        entry_id BIGINT, calendar_id BIGINT, amount_cents BIGINT, Data DATE, AnoFiscal STRING,
        Feriado STRING, E_Feriado INT, E_DiaUtil INT, restated BOOLEAN, first_holiday STRING"""
    return SavedTable(spark, path, schema, bucket_by="calendar_id")


def save_entries(
    entries: DataFrame, calendars: UnitCalendars, table: SavedTable
) -> None:
    """Overwrite ``table`` with deduplicated entries, each enriched from its unit's calendar."""
    deduplicated = entries.select(
        "entry_id", "calendar_id", "amount_cents", "booked_at"
    ).distinct()
    enriched = calendars.attach(
        deduplicated, "booked_at", "AnoFiscal", *_HOLIDAY_ATTRIBUTES
    ).drop("booked_at")
    initial_entries = enriched.withColumns(
        {"restated": lit(False), "first_holiday": col("Feriado")}
    )
    with table.change() as change:
        change.replace(table, initial_entries.hint("rebalance", "calendar_id"))
        change.replace(table.side_table("units"), calendars.units)
        change.replace(table.side_table("rules"), calendars.rules)


def restate_entries(
    fixed_rules: DataFrame, movable_rules: DataFrame, table: SavedTable
) -> None:
    """Recompute the saved entries' holiday attributes from the given rules. This is idempotent."""
    units = table.side_table("units").read()
    rules_table = table.side_table("rules")
    old_rules = rules_table.read()
    with table.change() as change:
        new_rules = change.replace(
            rules_table, effective_rules(fixed_rules, movable_rules)
        )

        def recompute_holidays(saved_entries: DataFrame) -> DataFrame:
            enriched = UnitCalendars(units, new_rules).attach(
                saved_entries, "Data", *_HOLIDAY_ATTRIBUTES
            )
            is_restated = ~col("Feriado").eqNullSafe(col("first_holiday"))
            return enriched.withColumn("restated", is_restated).hint(
                "rebalance", "calendar_id"
            )

        change.update(
            table,
            old_rules.subtract(new_rules).union(new_rules.subtract(old_rules)),
            recompute_holidays,
        )
