"""Generate date and year spines from range bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    least,
    lit,
    sequence,
    unix_date,
)

from folhinha.functions.attributes import DayAttributes
from folhinha.functions.easter import SUPPORTED_YEAR_BOUNDS
from folhinha.functions.periods import ColumnOrName
from folhinha.model import DATE_KEY
from folhinha.plans.partitioning import repartition_for_explode

_STEPS_PER_CHUNK = 1024


def date_spine(bounds: DataFrame, start: ColumnOrName, end: ColumnOrName) -> DataFrame:
    """Explode each row into one row per date (``Data``) from ``start`` to ``end``, inclusive.

    ``day_index`` is the 1-based position in the range. Null or reversed bounds produce no rows.
    """
    days = explode_sequence(bounds, datediff(end, start) + 1, "day_index")
    return days.withColumn(DATE_KEY, date_add(start, col("day_index") - 1))


def explode_sequence(df: DataFrame, length: Column, index_col: str) -> DataFrame:
    """Repeat each row with ``index_col`` running from 1 to ``length``.

    Long sequences are split into chunks so one very large range does not create a straggler task.
    Only the chunks are shuffled, not the exploded rows.
    """
    chunk_starts = sequence(lit(1), length, lit(_STEPS_PER_CHUNK))
    chunks = repartition_for_explode(
        df.filter(length >= 1).withColumn("_chunk", explode(chunk_starts))
    )
    chunk_start = col("_chunk")
    indexes = sequence(chunk_start, least(chunk_start + (_STEPS_PER_CHUNK - 1), length))
    return chunks.withColumn(index_col, explode(indexes)).drop("_chunk")


def explode_days(
    bounds: DataFrame, start: ColumnOrName, end: ColumnOrName
) -> DataFrame:
    """Like ``date_spine`` but without a shuffle, for ranges known to be ordered and short."""
    epoch_days = sequence(unix_date(start), unix_date(end))
    days = bounds.select("*", explode(epoch_days).alias("day_number"))
    return days.select(
        "*", *DayAttributes(date_from_unix_date("day_number")).columns(DATE_KEY)
    )


def years_spanned(facts: DataFrame, date_col: str) -> DataFrame:
    """Return one row per year (``Ano``) from the earliest fact to the latest.

    Dates outside the supported Gregorian Easter range are ignored as data entry errors.
    """
    year = F.year(date_col)
    year_range = facts.filter(year.between(*SUPPORTED_YEAR_BOUNDS)).agg(
        sequence(F.min(year), F.max(year)).alias("years")
    )
    return year_range.select(explode("years").alias("Ano"))
