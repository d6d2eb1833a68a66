"""Predict late-arriving entries from their channel and calendar features."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    datediff,
    day,
    last_day,
    lit,
    log,
    struct,
    try_divide,
    zeroifnull,
)

from folhinha.functions.numbers import flag
from folhinha.operators.calendar import Calendar
from folhinha.plans.joins import lookup_join
from folhinha.plans.lineage import materialize

LATE_THRESHOLD = timedelta(hours=24)

# Pseudo-count used to smooth each channel's late rate towards the overall rate.
_PRIOR_ENTRIES = 20
_MONTH_EDGE_DAYS = 4


def predict_late_entries(
    entries: DataFrame, calendar: Calendar, split_date: date
) -> DataFrame:
    """Train on entries booked before ``split_date`` and return deduplicated scores for the rest.

    ``baseline_probability`` is the unsmoothed late rate of the entry's channel.
    ``late_probability`` comes from a logistic regression on the smoothed rate and on weekday,
    holiday and month start/end indicators. Entries with the same date and channel have identical
    features, so the model is fitted on aggregated counts.
    """
    group_keys = ["Data", "source"]
    labelled = calendar.covered(entries, "booked_at").select(
        "entry_id",
        "Data",
        # Wrap the channel in a struct to make the join key null-safe.
        struct("channel").alias("source"),
        flag(col("received_at") > col("booked_at") + LATE_THRESHOLD).alias("is_late"),
    )
    count_exprs = (count("*").alias("entries"), F.sum("is_late").alias("late"))
    daily_counts = labelled.distinct().groupBy(*group_keys).agg(*count_exprs)

    is_train = col("Data") < split_date
    channel_totals = {
        f"channel_{name}": F.sum(flag(is_train) * col(name)).over(
            Window.partitionBy("source")
        )
        for name in ("entries", "late")
    }
    daily_counts = calendar.dated(
        daily_counts.withColumns(channel_totals), "Data", "DiaSemanaNum", "E_Feriado"
    )
    scores = _fit_and_score(
        materialize(daily_counts, "lateness-cells"), is_train
    ).withColumn(
        "baseline_probability",
        zeroifnull(try_divide("channel_late", "channel_entries")),
    )
    probability_columns = ["baseline_probability", "late_probability"]
    scores = scores.filter(~is_train).select(*group_keys, *probability_columns)
    scored_entries = lookup_join(
        labelled.filter(~is_train), scores, group_keys, "inner"
    )
    return scored_entries.select("entry_id", "is_late", *probability_columns).distinct()


def _fit_and_score(daily_counts: DataFrame, is_train: Column) -> DataFrame:
    """Fit a model on the training rows and add ``late_probability`` to all rows."""
    (overall_rate,) = (
        daily_counts.filter(is_train).agg(F.sum("late") / F.sum("entries")).first()
    )
    if overall_rate in (None, 0, 1):
        return daily_counts.withColumn("late_probability", lit(overall_rate or 0.0))

    smoothed_late = col("channel_late") + _PRIOR_ENTRIES * overall_rate
    channel_log_odds = log(
        smoothed_late / (col("channel_entries") + _PRIOR_ENTRIES - smoothed_late)
    )
    days_to_month_end = datediff(last_day("Data"), "Data")
    indicators = (
        col("E_Feriado") == 1,
        *(col("DiaSemanaNum") == weekday for weekday in range(2, 8)),
        *(day("Data") == offset + 1 for offset in range(_MONTH_EDGE_DAYS)),
        *(days_to_month_end == offset for offset in range(_MONTH_EDGE_DAYS)),
    )
    features = array_to_vector(array(channel_log_odds, *map(flag, indicators)))
    examples = daily_counts.withColumns(
        {"features": features, "label": col("late") / col("entries")}
    )
    regression = GeneralizedLinearRegression(
        family="binomial",
        weightCol="entries",
        predictionCol="late_probability",
        regParam=1e-3,
        tol=1e-3,
    )
    return regression.fit(examples.filter(is_train)).transform(examples)
