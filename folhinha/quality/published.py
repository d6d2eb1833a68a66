"""Date table validation and freshness checks for all unit calendars."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, trunc

from folhinha.model import DATE_KEY
from folhinha.operators.calendar import build_calendars
from folhinha.operators.specs import run_days
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.operators.validation import validate_date_table
from folhinha.spec import CalendarSpec


def validate_unit_calendars(calendars: UnitCalendars, spec: CalendarSpec) -> DataFrame:
    """Run all 17 checks on each unit's ``own`` and legacy (``as_written``) calendars."""
    legacy_days = build_calendars(calendars.units, spec.as_written())
    return _validate_variants({"own": calendars.table(), "as_written": legacy_days})


def summarize_checks(units: DataFrame, spec: CalendarSpec) -> DataFrame:
    """Summarize violations per check for the ``corrected`` and ``as_written`` forms of ``spec``."""
    specs = {"corrected": spec, "as_written": spec.as_written()}
    checks = _validate_variants(
        {
            name: build_calendars(units, variant_spec)
            for name, variant_spec in specs.items()
        }
    )
    return checks.groupBy("variant", "check_name").agg(
        F.sum("violations").alias("violations"),
        count_if(col("violations") > 0).alias("failing_calendars"),
    )


def compute_staleness(runs: DataFrame, calendars: UnitCalendars) -> DataFrame:
    """Count the days that ended with stale current-period labels, per unit and month.

    Labels only update when the calendar is rebuilt, so a missed run makes every "today" and
    "this month" filter stale. Days are counted from the unit's first run through its ``today``.
    """
    day = col(DATE_KEY)
    last_refresh = col("latest.Data")
    refreshes = (
        run_days(runs).select("calendar_id", col("run_day").alias(DATE_KEY)).distinct()
    )
    metrics = {
        "day_count": count("*"),
        "stale_days": count_if(last_refresh < day),
        "stale_business_days": count_if((last_refresh < day) & (col("E_DiaUtil") == 1)),
        "wrong_month_days": count_if(last_refresh < trunc(day, "month")),
        "longest_lag_days": F.max(datediff(day, last_refresh)),
    }
    return (
        calendars.between(col("first_day"), col("today"))
        .carry_forward(refreshes, "MesAnoNum", "E_DiaUtil")
        .filter(last_refresh.isNotNull())
        .groupBy("calendar_id", "MesAnoNum")
        .agg(*(expr.cast("int").alias(name) for name, expr in metrics.items()))
    )


def _validate_variants(calendars: Mapping[str, DataFrame]) -> DataFrame:
    checks = (
        validate_date_table(days, by=["calendar_id"]).select(
            lit(name).alias("variant"), "*"
        )
        for name, days in calendars.items()
    )
    return reduce(DataFrame.unionByName, checks)
