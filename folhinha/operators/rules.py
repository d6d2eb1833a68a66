"""Validate, merge and apply edits to per-unit holiday rule tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc_nulls_first,
    bool_or,
    coalesce,
    col,
    count,
    inline,
    lag,
    last_day,
    lead,
    lit,
    struct,
    trim,
    when,
)

from folhinha.functions.constants import constant_array
from folhinha.functions.rule_book import SPEC_RULE_TYPE, fixed_slot, get_spec_rules
from folhinha.plans.reducing import last_per_key
from folhinha.spec import LEAP_YEAR, MAX_EASTER_OFFSET, CalendarSpec

# rule_kind sorts alphabetically, which puts fixed rules before movable ones.
RULE_ORDER = ("rule_kind", "rule_order", "rule_id")

FIXED_RULE_FIELDS = (
    "calendar_id",
    "holiday_name",
    "month_num",
    "day_num",
    "rule_order",
)
EDIT_ORDER = ("edited_at", "edit_id")
EDIT_KINDS = ("put", "drop")

# Sorts before any unit's rule_order, which is a 32-bit integer.
_STANDARD_ORDER = -(2**32)


def all_rules(fixed: DataFrame, movable: DataFrame) -> DataFrame:
    """Union fixed and movable rules, adding ``rule_kind`` and ``problem`` (null if valid)."""
    month, day = col("month_num"), col("day_num")
    month_length = F.day(last_day(add_months(lit(date(LEAP_YEAR - 1, 12, 1)), month)))
    is_valid_date = when(month.between(1, 12), day.between(1, month_length))
    is_valid_offset = col("offset_days").between(-MAX_EASTER_OFFSET, MAX_EASTER_OFFSET)
    offset_error = f"offset_days is not {-MAX_EASTER_OFFSET} to {MAX_EASTER_OFFSET}"
    return _validate_rules(
        fixed, "fixed", is_valid_date, "month_num and day_num make no date"
    ).unionByName(
        _validate_rules(movable, "movable", is_valid_offset, offset_error),
        allowMissingColumns=True,
    )


def effective_rules(fixed: DataFrame, movable: DataFrame) -> DataFrame:
    """Deduplicate valid rules by unit and holiday name, keeping the last in rule order.

    The month and day, or the Easter offset, is encoded as a ``HolidayRuleSet`` ``slot``.
    """
    slot = coalesce("offset_days", fixed_slot(col("month_num"), col("day_num")))
    dedup_keys = ["calendar_id", "holiday_name"]
    valid_rules = all_rules(fixed, movable).filter(col("problem").isNull())
    return last_per_key(
        valid_rules.select(*dedup_keys, *RULE_ORDER, slot.alias("slot")),
        dedup_keys,
        RULE_ORDER,
    )


def with_standard_rules(
    unit_rules: DataFrame, units: DataFrame, spec: CalendarSpec
) -> DataFrame:
    """Add the rules of ``spec`` to each unit's effective rules, unless overridden by name.

    Within each kind, standard rules sort before unit-specific ones.
    """
    dedup_keys = ["calendar_id", "holiday_name"]
    spec_rules = constant_array(get_spec_rules(spec), SPEC_RULE_TYPE)
    standard_rules = units.select("calendar_id", inline(spec_rules))
    order_cols = {"rule_id": col("rule_order"), "rule_order": lit(_STANDARD_ORDER)}
    return last_per_key(
        unit_rules.unionByName(standard_rules.withColumns(order_cols)),
        dedup_keys,
        ["rule_order"],
    )


def invalid_rules(fixed: DataFrame, movable: DataFrame) -> DataFrame:
    """Return the rules that fail validation, with the error in ``problem``."""
    return all_rules(fixed, movable).filter(col("problem").isNotNull())


def check_rules(fixed: DataFrame, movable: DataFrame) -> DataFrame:
    """Assign each rule a ``rule_status``: ``invalid``, ``replaced`` or ``effective``."""
    rule_key = ["rule_kind", "rule_id"]
    effective = effective_rules(fixed, movable).select(
        *rule_key, lit(True).alias("in_force")
    )
    status = (
        when(col("problem").isNotNull(), "invalid")
        .when(col("in_force"), "effective")
        .otherwise("replaced")
    )
    return (
        all_rules(fixed, movable)
        .join(effective, rule_key, "left")
        .select(*rule_key, "calendar_id", status.alias("rule_status"), "problem")
    )


def valid_edits(edits: DataFrame) -> DataFrame:
    """Return the edits whose kind is ``put`` (upsert) or ``drop`` (delete)."""
    return edits.filter(col("edit_kind").isin(*EDIT_KINDS))


def unknown_edits(edits: DataFrame) -> DataFrame:
    """Return the distinct edits whose kind is neither ``put`` nor ``drop``, including null."""
    return edits.filter(~col("edit_kind").isin(*EDIT_KINDS).eqNullSafe(True)).distinct()


def apply_edits(fixed: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply a change feed to the fixed rules, setting ``origin`` to kept, updated or inserted.

    Existing rules are treated as upserts older than any edit, so one aggregation per rule suffices.
    """
    existing = fixed.select(
        "rule_id", *FIXED_RULE_FIELDS, lit("put").alias("edit_kind")
    )
    versions = existing.unionByName(valid_edits(edits), allowMissingColumns=True)
    latest_versions = versions.groupBy("rule_id").agg(
        F.max(struct(*EDIT_ORDER, "edit_kind", *FIXED_RULE_FIELDS)).alias("last"),
        bool_or(col("edit_id").isNull()).alias("was_stored"),
    )
    origin = (
        when(col("last.edit_id").isNull(), "kept")
        .when(col("was_stored"), "updated")
        .otherwise("inserted")
    )
    return latest_versions.filter(col("last.edit_kind") == "put").select(
        "rule_id",
        *(f"last.{name}" for name in FIXED_RULE_FIELDS),
        origin.alias("origin"),
    )


def rule_history(fixed: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the fixed rules' SCD Type 2 history with ``version``, ``valid_from`` and ``valid_to``.

    An existing rule is the first version and has a null ``valid_from``; the current version has a
    null ``valid_to``. Timestamp ties go to the highest edit ID. No-op edits do not close a version.
    """
    existing = fixed.select(
        "rule_id", *FIXED_RULE_FIELDS, lit("put").alias("edit_kind")
    )
    events = existing.unionByName(valid_edits(edits), allowMissingColumns=True)
    values = when(col("edit_kind") == "put", struct(*FIXED_RULE_FIELDS)).alias("values")
    dedup_keys = ["rule_id", "edited_at"]
    window = Window.partitionBy("rule_id").orderBy(asc_nulls_first("edited_at"))
    return (
        last_per_key(
            events.select(*dedup_keys, "edit_id", values), dedup_keys, ["edit_id"]
        )
        .withColumn("before", lag("values").over(window))
        .filter(~col("values").eqNullSafe(col("before")))
        .withColumn("version", count("values").over(window).cast("int"))
        .withColumn("valid_to", lead("edited_at").over(window))
        .filter(col("values").isNotNull())
        .withColumnRenamed("edited_at", "valid_from")
        .select("rule_id", "version", "values.*", "valid_from", "valid_to")
    )


def _validate_rules(
    rules: DataFrame, kind: str, has_valid_date: Column, date_error: str
) -> DataFrame:
    has_name = trim("holiday_name") != ""
    error = when(~has_name.eqNullSafe(True), "holiday_name is missing or blank").when(
        ~has_valid_date.eqNullSafe(True), date_error
    )
    return rules.withColumns({"rule_kind": lit(kind), "problem": error})
