"""Streaming jobs that update calendars from scheduled runs and holiday rule edits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamWriter

from folhinha.functions.attributes import DayAttributes
from folhinha.operators.rules import EDIT_ORDER, valid_edits, effective_rules
from folhinha.operators.specs import advance_today, run_days
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.plans.lineage import cached
from folhinha.plans.reducing import merge_aggregates, last_per_key
from folhinha.sources.inputs import SCHEMAS
from folhinha.sources.saved_table import StagedChange, SavedTable
from folhinha.streaming.once import apply_exactly_once

_HOLIDAY_COLUMNS = ("calendar_id", "Ano", "Feriado", "rule_kind", "Data")


def current_periods_table(spark: SparkSession, path: str) -> SavedTable:
    """The table at ``path`` that holds each unit's today, horizon and current periods."""
    schema = """
        calendar_id BIGINT, run_count BIGINT, today DATE, last_day DATE, SemanaAnoIsoNum INT,
        MesAnoNum INT, TrimestreAnoNum INT"""
    return SavedTable(spark, path, schema, bucket_by="calendar_id")


def keep_current_periods(
    feed: DataFrame, units: DataFrame, table: SavedTable
) -> DataStreamWriter:
    """Upsert each unit's latest run. Late or duplicate runs never move ``today`` backwards."""
    period_keys = ("SemanaAnoIsoNum", "MesAnoNum", "TrimestreAnoNum")
    cols = [
        "run_count",
        "today",
        "last_day",
        *DayAttributes(col("today")).columns(*period_keys),
    ]
    max_cols = ("today", "last_day", *period_keys)

    def write_batch(runs: DataFrame, change: StagedChange) -> None:
        run_stats = runs.groupBy("calendar_id").agg(
            count("*").alias("run_count"), F.max("run_day").alias("run_day")
        )
        updated_units = advance_today(
            units.join(run_stats, "calendar_id"), col("run_day")
        )
        updates = updated_units.select("calendar_id", *cols)
        change.update(
            table,
            runs,
            lambda df: merge_aggregates(
                df, updates, ["calendar_id"], greatest=max_cols
            ),
        )

    return apply_exactly_once(run_days(feed), "run_id", table, write_batch)


@dataclass(frozen=True, eq=False)
class LiveHolidays:
    """Holiday dates for all units, stored at ``path`` and updated from a change feed of rule edits.

    A side table stores the latest version of every fixed rule, including tombstones for deleted
    rules, so that stale or duplicate edits are detected and ignored.
    """

    units: DataFrame
    movable: DataFrame
    path: str

    @property
    def holidays(self) -> SavedTable:
        """The holiday table, with one row per unit, year and holiday name."""
        schema = (
            "calendar_id BIGINT, Ano INT, Feriado STRING, rule_kind STRING, Data DATE"
        )
        return SavedTable(
            self.units.sparkSession, self.path, schema, bucket_by="calendar_id"
        )

    @property
    def versions(self) -> SavedTable:
        """The latest edit of each fixed rule, or a ``put`` with a null timestamp if unedited."""
        return self.holidays.side_table(
            "rules", SCHEMAS["rule_edits"], bucket_by="calendar_id"
        )

    def start_from(self, fixed_rules: DataFrame) -> None:
        """Initialize both tables from the unedited rules, unless already initialized."""
        if not self.versions.exists():
            with self.holidays.change() as change:
                rules = change.replace(
                    self.versions, fixed_rules.withColumn("edit_kind", lit("put"))
                )
                change.replace(self.holidays, self._holidays_of(self.units, rules))

    def follow(self, feed: DataFrame) -> DataStreamWriter:
        """Return a stream writer that applies each micro-batch of edits."""
        return feed.writeStream.foreachBatch(lambda edits, _: self.apply(edits))

    def apply(self, batch: DataFrame) -> None:
        """Upsert a batch of rule edits and recompute the holidays of the affected units."""
        with (
            cached(valid_edits(batch)) as edits,
            cached(self._owners(edits)) as unit_ids,
            self.holidays.change() as change,
        ):

            def upsert_rules(existing: DataFrame) -> DataFrame:
                latest = last_per_key(
                    existing.unionByName(edits), ["rule_id"], EDIT_ORDER
                )
                return latest.hint("rebalance", "calendar_id")

            rules = change.update(self.versions, unit_ids, upsert_rules)
            updates = self._holidays_of(
                self.units.join(unit_ids, "calendar_id", "left_semi"), rules
            )
            change.update(
                self.holidays,
                unit_ids,
                lambda df: df.join(unit_ids, "calendar_id", "left_anti").unionByName(
                    updates
                ),
            )

    def _owners(self, edits: DataFrame) -> DataFrame:
        """Return the affected unit IDs, old and new, as an edit can move a rule between units."""
        edited = self.versions.read().join(
            edits.select("rule_id").distinct(), "rule_id", "semi"
        )
        return (
            edited.select("calendar_id").union(edits.select("calendar_id")).distinct()
        )

    def _holidays_of(self, units: DataFrame, versions: DataFrame) -> DataFrame:
        rules = effective_rules(
            versions.filter(col("edit_kind") == "put"), self.movable
        )
        rebalanced_rules = rules.hint("rebalance", "calendar_id")
        return (
            UnitCalendars(units, rebalanced_rules).holidays().select(*_HOLIDAY_COLUMNS)
        )
