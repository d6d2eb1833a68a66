"""Exact integer arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient as a BIGINT, truncated towards zero."""
    return call_function("div", dividend, lit(divisor))


def flag(condition: Column) -> Column:
    """Cast a boolean condition to the 1/0 encoding used by calendar flags."""
    return condition.cast("int")


def prorate_integer(
    amount: Column, prior_weight: Column, weight: Column | int, total: Column
) -> Column:
    """Return the integer share of ``amount`` allocated to ``weight`` out of ``total`` units.

    ``prior_weight`` is the cumulative weight of the preceding shares. Each share is the difference
    of two truncated running totals, so the shares sum to exactly ``amount`` and each differs from
    its exact pro rata value by less than 1. Only the remainder is multiplied before dividing, so
    large amounts cannot overflow.
    """
    remainder = amount % total
    extra_units = quotient(remainder * (prior_weight + weight), total) - quotient(
        remainder * prior_weight, total
    )
    return quotient(amount, total) * weight + extra_units


def bit_mask(position: Column) -> Column:
    """Return a BIGINT with only the bit at ``position`` modulo 64 set."""
    return call_function("shiftleft", lit(1).cast("bigint"), position)
