"""Totals by calendar label, in report display order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    row_number,
)

from folhinha.functions.attributes import day_kind
from folhinha.model import DATE_KEY, SORT_KEYS
from folhinha.operators.calendar import Calendar
from folhinha.operators.semantic import label_pairs
from folhinha.operators.totals import rollup_aggregates, daily_totals

_PERCENTILES = (50, 90, 99)
# A KLL sketch of this size uses about 50 KB and has a normalized rank error of about 0.1%.
_SKETCH_SIZE = 2000


def totals_by_label(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Aggregate entries by each label column with a sort key, ranking labels chronologically."""
    days = calendar.dated(
        daily_totals(entries), DATE_KEY, *SORT_KEYS, *SORT_KEYS.values()
    )
    sort_position = row_number().over(
        Window.partitionBy("label_column").orderBy("sort_value")
    )
    return (
        days.select(label_pairs(), "entry_count", "total_cents")
        .groupBy("label_column", "label")
        .agg(F.min("sort_value").alias("sort_value"), *rollup_aggregates())
        .withColumn("sort_position", sort_position)
        .select("label_column", "label", "sort_position", "entry_count", "total_cents")
        .orderBy("label_column", "sort_position")
    )


def amount_quantiles(entries: DataFrame, calendar: Calendar) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts per fiscal quarter and day type.

    Each task shuffles one small KLL sketch per group instead of the raw amounts.
    """
    quarter_keys = ("AnoFiscal", "TrimestreFiscal")
    entries_with_amount = entries.filter(col("amount_cents").isNotNull())
    ranks = lit([percentile / 100 for percentile in _PERCENTILES])
    sketch = kll_sketch_agg_bigint("amount_cents", _SKETCH_SIZE)
    quantiles = kll_sketch_get_quantile_bigint(sketch, ranks)
    return (
        calendar.dated(
            entries_with_amount,
            "booked_at",
            *quarter_keys,
            "E_Feriado",
            "E_FinalSemana",
        )
        .groupBy(*quarter_keys, day_kind())
        .agg(
            count("*").alias("entry_count"),
            *(
                quantiles[i].alias(f"p{percentile}_cents")
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
    )
