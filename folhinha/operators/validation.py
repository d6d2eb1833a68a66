"""Data quality checks for date tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    shiftright,
    unix_date,
)

from folhinha.functions.numbers import bit_mask
from folhinha.functions.periods import day_count
from folhinha.model import DATE_KEY, SORT_KEYS
from folhinha.operators.semantic import label_pairs
from folhinha.operators.totals import total

KEY_CHECKS = ("null_key", "duplicate_key", "missing_day")


class InvalidDateTable(ValueError):
    """Raised when a date table fails the validation required for publishing."""


def validate_date_table(
    df: DataFrame,
    key: str = DATE_KEY,
    by: Sequence[str] = (),
    sort_keys: Mapping[str, str] = SORT_KEYS,
) -> DataFrame:
    """Count ``violations`` per ``check_name``, treating each ``by`` group as a separate table.

    ``null_key`` counts rows with a null date, ``duplicate_key`` the extra rows for duplicate dates
    and ``missing_day`` the missing dates. Each label in ``sort_keys`` has a check named after it,
    which counts label values that map to more than one value of the sort column.
    """
    key_checks = check_key(df, key, by)
    return (
        key_checks.unionByName(check_labels(df, by, sort_keys))
        if sort_keys
        else key_checks
    )


def require_date_table(
    df: DataFrame, by: Sequence[str] = (), sort_keys: Mapping[str, str] = SORT_KEYS
) -> None:
    """Raise ``InvalidDateTable`` listing the failed checks if any group has violations."""
    failed_checks = (
        validate_date_table(df, by=by, sort_keys=sort_keys)
        .filter(col("violations") > 0)
        .groupBy("check_name")
        .sum("violations")
        .collect()
    )
    if failed_checks:
        summary = ", ".join(
            f"{check}: {violations}" for check, violations in sorted(failed_checks)
        )
        raise InvalidDateTable(f"not a valid date table ({summary})")


def check_key(df: DataFrame, key: str = DATE_KEY, by: Sequence[str] = ()) -> DataFrame:
    """Check the date key for nulls, duplicates and gaps.

    Distinct dates are counted with 64-day bitmaps to reduce the number of shuffled rows.
    """
    epoch_day = unix_date(key)
    bucket_stats = df.groupBy(*by, shiftright(epoch_day, 6)).agg(
        count("*").alias("all_rows"),
        count(key).alias("dated_rows"),
        bit_count(bit_or(bit_mask(epoch_day))).alias("days"),
        F.min(key).alias("first_day"),
        F.max(key).alias("last_day"),
    )
    expected_days = coalesce(day_count(F.min("first_day"), F.max("last_day")), lit(0))
    violation_counts = bucket_stats.groupBy(*by).agg(
        (total("all_rows") - total("dated_rows")).alias("null_key"),
        (total("dated_rows") - total("days")).alias("duplicate_key"),
        (expected_days - total("days")).alias("missing_day"),
    )
    return violation_counts.unpivot(
        list(by), list(KEY_CHECKS), "check_name", "violations"
    )


def check_labels(
    df: DataFrame, by: Sequence[str] = (), sort_keys: Mapping[str, str] = SORT_KEYS
) -> DataFrame:
    """Count label values that map to multiple sort values, checking all labels in one pass."""
    is_ambiguous = col("label").isNotNull() & (
        F.min("sort_value") < F.max("sort_value")
    )
    return (
        df.select(*by, label_pairs(sort_keys))
        .groupBy(*by, "label_column", "label")
        .agg(is_ambiguous.alias("is_ambiguous"))
        .groupBy(*by, col("label_column").alias("check_name"))
        .agg(count_if("is_ambiguous").alias("violations"))
    )
