"""Detect recurring annual closures that are missing from a unit's holiday rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    datediff,
    day,
    explode,
    greatest,
    least,
    log,
    max_by,
    month,
    trunc,
    try_divide,
    when,
    year,
    zeroifnull,
)

from folhinha.functions.easter import easter_date
from folhinha.functions.periods import day_count
from folhinha.functions.rule_book import fixed_slot, slot_fields
from folhinha.learning.profiles import weekday_factor, with_profiles
from folhinha.operators.totals import daily_counts, total
from folhinha.operators.unit_calendars import UnitCalendars, measure_on_day
from folhinha.plans.lineage import materialize
from folhinha.plans.partitioning import get_shuffle_partitions

# Candidate rules per unit: 366 fixed dates plus about 400 Easter offsets.
_CANDIDATE_RULES = 766
# Each task sorts its days and holds up to two aggregates per day, so partitions scale with days.
_DAYS_PER_TASK = 200_000


def detect_unlisted_holidays(
    entries: DataFrame,
    calendars: UnitCalendars,
    max_activity_ratio: float = 0.4,
    false_positives_per_unit: float = 0.05,
) -> DataFrame:
    """Suggest fixed or Easter-based holiday rules for business days with recurring low activity.

    Actual and expected entry counts are summed across years for each candidate rule. A rule is
    suggested if the actual-to-expected ratio is below ``max_activity_ratio`` and the shortfall is
    statistically significant: ``evidence`` is the Poisson log-likelihood ratio, and its threshold
    is corrected for multiple testing. Half the threshold must still be met without the strongest
    year, so a one-off outage does not produce a suggestion.

    The threshold is lower for days that other units list as holidays, and their majority name
    becomes ``suggested_name``.
    """
    actual = col("entry_count")
    expected = col("expected_count")
    easter_offset = datediff("Data", easter_date(year("Data")))
    slots = array(fixed_slot(month("Data"), day("Data")), easter_offset)
    shortfall_evidence = when(
        actual < expected, _poisson_log_likelihood_ratio(actual, expected)
    )
    candidates = (
        _estimate_business_day_counts(entries, calendars)
        .withColumn("slot", explode(slots))
        .groupBy("calendar_id", "slot")
        .agg(
            count("*").cast("int").alias("years_observed"),
            F.sum(actual).alias("entry_count"),
            F.sum(expected).alias("expected_count"),
            F.max(shortfall_evidence).alias("of_one_year"),
        )
        .filter(actual < expected * max_activity_ratio)
        .withColumn("evidence", _poisson_log_likelihood_ratio(actual, expected))
    )

    # Weighted Bonferroni correction: allocate half of the false positive budget uniformly and half
    # in proportion to each slot's share of the existing rules.
    alpha = (
        false_positives_per_unit
        * (1 / _CANDIDATE_RULES + zeroifnull("listed_share"))
        / 2
    )
    evidence = col("evidence")
    threshold = -log(alpha)
    metric_columns = ("years_observed", "entry_count", "expected_count", "evidence")
    return (
        candidates.join(
            broadcast(_summarize_rule_slots(calendars.rules)), "slot", "left"
        )
        .filter(
            (evidence >= threshold) & (evidence - col("of_one_year") >= threshold / 2)
        )
        .select(
            "calendar_id", *slot_fields(col("slot")), "suggested_name", *metric_columns
        )
    )


def _estimate_business_day_counts(
    entries: DataFrame, calendars: UnitCalendars
) -> DataFrame:
    """Allocate each month's business-day entries to its business days by the unit's weekday factors."""
    activity_bounds = (
        F.min("Data").alias("first_active"),
        F.max("Data").alias("last_active"),
    )
    month_window = Window.partitionBy("calendar_id", trunc("Data", "month"))
    share = col("weight") / F.sum("weight").over(month_window)
    daily_totals = materialize(daily_counts(entries), "daily-counts")
    profiled_calendars = with_profiles(calendars, daily_totals, *activity_bounds)
    span_days = day_count(
        greatest("first_day", "first_active"), least("last_day", "last_active")
    )
    (total_days,) = profiled_calendars.units.agg(
        total(span_days, span_days > 0)
    ).first()
    num_partitions = max(
        get_shuffle_partitions(daily_totals.sparkSession),
        total_days // _DAYS_PER_TASK + 1,
    )
    return (
        profiled_calendars.between(col("first_active"), col("last_active"))
        .carry_forward(
            daily_totals.repartition(num_partitions, "calendar_id"), "E_DiaUtil"
        )
        .filter(col("E_DiaUtil") == 1)
        .withColumns(
            {"entry_count": measure_on_day("entry_count"), "weight": weekday_factor()}
        )
        .withColumn("expected_count", F.sum("entry_count").over(month_window) * share)
        .filter(col("expected_count") > 0)
    )


def _summarize_rule_slots(rules: DataFrame) -> DataFrame:
    """Return each slot's share of all rules and its majority name, if any (at most 1,097 rows)."""
    share = try_divide(F.sum("count"), rules.groupBy().count().scalar())
    majority_name = when(
        F.max("count") * 2 > F.sum("count"), max_by("holiday_name", "count")
    )
    return (
        rules.groupBy("slot", "holiday_name")
        .count()
        .groupBy("slot")
        .agg(share.alias("listed_share"), majority_name.alias("suggested_name"))
    )


def _poisson_log_likelihood_ratio(actual: Column, expected: Column) -> Column:
    return expected - actual + zeroifnull(actual * log(try_divide(actual, expected)))
