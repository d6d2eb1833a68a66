"""Entry points that run preconfigured models on a folder of input tables."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from folhinha.learning import closures, effects, forecasts, lateness, segments
from folhinha.operators.calendar import Calendar
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.sources.inputs import read_input
from folhinha.spec import STANDARD_SPEC

_THROUGH_THIS_YEAR = replace(STANDARD_SPEC, future_years=0)


def seasonal_expected_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each unit's expected volume by year, month and day type through the current year."""
    calendar = Calendar(spark, _THROUGH_THIS_YEAR)
    return effects.estimate_seasonal_counts(_entries(spark, folder), calendar)


def fit_calendar_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each unit's weekend and holiday effects on daily volume, controlling for trend."""
    return effects.fit_calendar_effects(
        _entries(spark, folder), UnitCalendars.read(spark, folder)
    )


def forecast_daily_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each unit's daily volume from the standard calendar's as-of date to year end."""
    return forecasts.forecast_daily_entries(
        _entries(spark, folder),
        UnitCalendars.read(spark, folder),
        origin=STANDARD_SPEC.as_of,
        last_day=_THROUGH_THIS_YEAR.last_day,
    )


def detect_unlisted_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Infer rules for annual and Easter-based holidays that a unit observes but does not list."""
    calendars = UnitCalendars.read(spark, folder)
    return closures.detect_unlisted_holidays(_entries(spark, folder), calendars)


def predict_late_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Train on prior years to predict each current-year entry's risk of being over a day late."""
    year_start = STANDARD_SPEC.as_of.replace(month=1, day=1)
    return lateness.predict_late_entries(
        _entries(spark, folder), Calendar(spark), year_start
    )


def cluster_weekday_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster accounts into four segments by day-of-week activity."""
    return segments.cluster_weekday_profiles(_entries(spark, folder), Calendar(spark))


def _entries(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "ledger_entries")
