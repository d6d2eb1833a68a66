"""Estimate calendar effects on each unit's daily entry volume."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    lit,
    sqrt,
    struct,
)

from folhinha.functions.attributes import day_class
from folhinha.learning import kernels
from folhinha.learning.profiles import DAYS_PER_YEAR
from folhinha.operators.calendar import Calendar
from folhinha.operators.totals import daily_counts, with_booking_day
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.plans.partitioning import repartition_for_explode

_NUM_DAY_CLASSES = 8
_EXPECTED_COUNTS_SCHEMA = """
    calendar_id BIGINT, Ano INT, MesNum INT, day_class INT, day_count INT, entry_count BIGINT,
    expected_count DOUBLE"""


def estimate_seasonal_counts(
    entries: DataFrame, calendar: Calendar, batch_size: int = 500
) -> DataFrame:
    """Return each unit's actual and expected entry counts by year, month and day class.

    A cell's expected count is its number of days times a year, a month and a day class factor,
    fitted to match the unit's marginal totals on all three dimensions. Spark aggregates each unit
    to one row of cell counts, and each task then fits ``batch_size`` units at a time.
    """
    first_year = calendar.spec.start.year
    shape = (calendar.spec.last_day.year - first_year + 1, 12, _NUM_DAY_CLASSES)
    cell_index = (
        (col("Ano") - first_year) * 12 + col("MesNum") - 1
    ) * _NUM_DAY_CLASSES + day_class()
    cell_lookup = calendar.days(
        "Ano", "MesNum", "E_Feriado", "DiaSemanaNum"
    ).withColumn("cell", cell_index)
    day_counts = np.zeros(shape, dtype=np.int32)
    for flat_index, num_days in cell_lookup.groupBy("cell").count().collect():
        day_counts.flat[flat_index] = num_days

    def fit_batch(units: pa.RecordBatch) -> pa.RecordBatch:
        counts = np.zeros((units.num_rows, day_counts.size), dtype=np.int64)
        cell_indices, values = (
            field.to_numpy() for field in units["cells"].flatten().flatten()
        )
        row_indices = np.repeat(
            np.arange(units.num_rows), units["cells"].value_lengths()
        )
        counts[row_indices, cell_indices] = values
        counts = counts.reshape(-1, *shape)
        expected = kernels.fit_ipf(counts, day_counts)
        unit_idx, year_idx, month_idx, class_idx = valid_cells = np.broadcast_to(
            day_counts, counts.shape
        ).nonzero()
        return pa.record_batch(
            {
                "calendar_id": units["calendar_id"].take(unit_idx),
                "Ano": (year_idx + first_year).astype(np.int32),
                "MesNum": (month_idx + 1).astype(np.int32),
                "day_class": class_idx.astype(np.int32),
                "day_count": day_counts[year_idx, month_idx, class_idx],
                "entry_count": counts[valid_cells],
                "expected_count": expected[valid_cells],
            }
        )

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                yield fit_batch(batch.slice(start, batch_size))

    entries_with_cells = with_booking_day(entries).join(broadcast(cell_lookup), "Data")
    return (
        repartition_for_explode(
            entries_with_cells.groupBy("calendar_id", "cell").count(), "calendar_id"
        )
        .groupBy("calendar_id")
        .agg(collect_list(struct("cell", "count")).alias("cells"))
        .mapInArrow(fit_partition, _EXPECTED_COUNTS_SCHEMA)
    )


def fit_calendar_effects(entries: DataFrame, calendars: UnitCalendars) -> DataFrame:
    """Regress each unit's daily entry count on a yearly trend, weekends and its own holidays.

    Uses all days through the unit's ``today``, counting days without entries as 0. Spark sums the
    cross products, leaving one 5 × 5 Gram matrix to solve per unit. The estimates are null if the
    solution is not unique.
    """
    calendars_to_date = calendars.between(col("first_day"), col("today"))
    flag_columns = ("E_FinalSemana", "E_Feriado")
    active_days = calendars_to_date.days_of(daily_counts(entries), *flag_columns)
    features = [
        lit(1),
        datediff("Data", "first_day").cast("bigint"),
        *map(col, flag_columns),
    ]
    target = col("entry_count")
    gram_size = len(features) + 1
    # Cast to decimal because squaring a high-volume unit's daily count can overflow BIGINT.
    target_aggs = [
        F.sum(term * target) for term in (*features, target.cast("decimal(18, 0)"))
    ]
    feature_aggs = [F.sum(left * right) for left in features for right in features]
    feature_stats = (
        calendars_to_date.days(*flag_columns)
        .groupBy("calendar_id")
        .agg(
            count("*").cast("int").alias("day_count"),
            array(*feature_aggs).alias("features"),
        )
    )
    target_stats = active_days.groupBy("calendar_id").agg(
        array(*target_aggs).alias("counts")
    )

    @arrow_udf("array<double>")
    def solve(feature_sums: pa.Array, target_sums: pa.Array) -> pa.Array:
        solution = kernels.solve_least_squares(
            *map(kernels.integers, (feature_sums, target_sums))
        )
        values = pa.array(solution.ravel(), from_pandas=True)
        return pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, gram_size), values
        )

    fit = col("fit")
    return (
        feature_stats.join(target_stats.hint("merge"), "calendar_id", "left")
        .withColumn("fit", solve("features", coalesce("counts", lit([0] * gram_size))))
        .select(
            "calendar_id",
            "day_count",
            fit[0].alias("intercept"),
            (fit[1] * DAYS_PER_YEAR).alias("trend"),
            fit[2].alias("weekend_effect"),
            fit[3].alias("holiday_effect"),
            sqrt(fit[4] / col("day_count")).alias("rmse"),
        )
    )
