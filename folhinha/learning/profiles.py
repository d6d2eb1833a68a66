"""Per-unit weekday volume profiles, shared by forecasting and closure detection."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get

from folhinha.operators.totals import total
from folhinha.operators.unit_calendars import UnitCalendars

DAYS_PER_YEAR = 365

# Pseudo-count used to smooth ratios towards a neutral prior. Low-volume units stay close to the
# prior, while high-volume units follow their own history.
_PRIOR_ENTRIES = 10


def with_profiles(
    calendars: UnitCalendars, daily_counts: DataFrame, *measures: Column
) -> UnitCalendars:
    """Return ``calendars`` with aggregated weekday counts and ``measures`` joined to its units."""
    weekday_counts = array(
        *(total("entry_count", F.weekday("Data") == weekday) for weekday in range(7))
    )
    weekday_mean = total("entry_count", col("Data").isNotNull()) / 7
    profiles = daily_counts.groupBy("calendar_id").agg(
        weekday_counts.alias("weekday_counts"),
        weekday_mean.alias("weekday_mean"),
        *measures,
    )
    return replace(
        calendars, units=calendars.units.join(profiles, "calendar_id", "left")
    )


def weekday_factor() -> Column:
    """Return the smoothed ratio of the volume on the weekday of ``Data`` to the unit's mean."""
    return smoothed_ratio(
        get("weekday_counts", F.weekday("Data")), col("weekday_mean"), 1
    )


def smoothed_ratio(actual: Column, expected: Column, prior: Column | float) -> Column:
    """Return ``actual / expected``, shrunk towards ``prior`` when both counts are small."""
    return (actual + _PRIOR_ENTRIES * prior) / (expected + _PRIOR_ENTRIES)
