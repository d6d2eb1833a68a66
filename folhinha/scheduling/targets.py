"""Deduplication of monthly targets and their allocation across business days."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    last_day,
    lit,
    make_date,
    sequence,
    when,
)

from folhinha.functions.numbers import quotient, prorate_integer
from folhinha.operators.numbering import (
    business_day_at,
    business_days_before,
    business_days_through,
    numbered,
)
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.plans.reducing import last_per_key
from folhinha.spec import CALENDAR_YEARS


def current_targets(targets: DataFrame) -> DataFrame:
    """Return the latest target with a non-null amount per unit and month, adding ``month_start``.

    Invalid or out-of-range month keys are dropped, which limits each unit to 4,800 rows.
    """
    year = quotient(col("month_key"), 100)
    month = col("month_key") % 100
    is_valid_month = year.between(*CALENDAR_YEARS) & month.between(1, 12)
    valid_targets = targets.filter(is_valid_month & col("amount_cents").isNotNull())
    latest_targets = last_per_key(
        valid_targets, ["calendar_id", "month_key"], ["set_at", "target_id"]
    )
    return latest_targets.withColumn(
        "month_start", when(is_valid_month, make_date(year, month, lit(1)))
    )


def spread_month_targets(targets: DataFrame, calendars: UnitCalendars) -> DataFrame:
    """Allocate each current target evenly across its unit's business days, exact to the cent."""
    start_index = business_days_before(greatest("month_start", "first_day"))
    stop_index = business_days_through(last_day("month_start"))
    amount = col("amount_cents")
    business_days = col("business_days")
    offset = col("place")
    return (
        numbered(calendars.books())
        .join(current_targets(targets).hint("merge"), "calendar_id")
        .withColumns({"before": start_index, "business_days": stop_index - start_index})
        .filter(business_days > 0)
        .withColumn("place", explode(sequence(lit(0), business_days - 1)))
        .select(
            "calendar_id",
            business_day_at(col("before") + offset).alias("Data"),
            "target_id",
            "business_days",
            (amount / business_days).alias("even_cents"),
            prorate_integer(amount, offset, 1, business_days).alias("share_cents"),
        )
    )
