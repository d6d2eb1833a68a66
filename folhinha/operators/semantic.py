"""Sort, aggregate and format DataFrames using the reporting model's column properties.

The properties are stored as Spark column metadata, so these operators work on a calendar, on facts
enriched with calendar columns, and on either after a Parquet round trip.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    date_format,
    inline,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.types import NumericType

from folhinha.functions.constants import constant_array
from folhinha.functions.periods import short_date
from folhinha.model import DATE_KEY, FOLDERS, MODEL, MONTHLY_COLUMNS, SORT_KEYS

_DICTIONARY_ENTRY_SCHEMA = """STRUCT<
    column_name: STRING, position: INT, folder: STRING, sort_by: STRING, summarize_by: STRING,
    format: STRING, is_key: BOOLEAN>"""


def annotate_model(df: DataFrame) -> DataFrame:
    """Attach model properties to the calendar columns as metadata, leaving values unchanged."""
    return df.select(
        *(
            (
                col(name).alias(name, metadata=MODEL[name].properties())
                if name in MODEL
                else name
            )
            for name in df.columns
        )
    )


def data_dictionary(days: DataFrame) -> DataFrame:
    """Return one row per calendar column with its metadata and ``distinct_values`` count.

    Correlated columns are deduplicated together first to reduce the number of rows to unpivot.
    """
    fields = [field for field in days.schema if field.name in MODEL]
    positions = {field.name: position for position, field in enumerate(fields)}
    monthly_cols = MONTHLY_COLUMNS & positions.keys()
    holiday_cols = {"Feriado"} & positions.keys()
    # Seed each column with a null so it gets an output row even if the input is empty.
    values = days.sparkSession.range(len(fields)).select("id", lit(None).cast("string"))
    for col_group in filter(
        None,
        (monthly_cols, holiday_cols, positions.keys() - monthly_cols - holiday_cols),
    ):
        pairs = (
            struct(lit(positions[n]), col(n).cast("string").alias("value"))
            for n in col_group
        )
        values = values.union(
            days.select(*col_group).distinct().select(inline(array(*pairs)))
        )
    entries = (
        {**field.metadata, "column_name": field.name, "position": position}
        for position, field in enumerate(fields, 1)
    )
    return (
        values.toDF("place", "value")
        .groupBy("place")
        .agg(count_distinct("value").alias("distinct_values"))
        .withColumn(
            "entry", constant_array(entries, _DICTIONARY_ENTRY_SCHEMA)[col("place")]
        )
        .select("entry.*", "distinct_values")
    )


def conform_to_model(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Select ``keys`` followed by the 32 model columns with their declared types and metadata."""
    input_cols = set(df.columns)
    if missing := [name for name in (*keys, *MODEL) if name not in input_cols]:
        raise ValueError(
            f"the model needs columns that the input lacks: {', '.join(missing)}"
        )
    model_cols = (
        col(name).cast(column.model_type).alias(name, metadata=column.properties())
        for name, column in MODEL.items()
    )
    return df.select(*keys, *model_cols)


def format_columns(df: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Format calendar columns as strings: plain digits for numbers, a short date for ``Data``.

    ``date_pattern`` overrides the model's M/d/yyyy format, for example with ``dd/MM/yyyy``.
    """

    def format_column(name: str) -> Column:
        if name != DATE_KEY:
            return col(name).cast("string")
        return date_format(name, date_pattern) if date_pattern else short_date(name)

    return df.select(
        *(
            (
                format_column(name).alias(name)
                if "format" in _declared_properties(name)
                else name
            )
            for name in df.columns
        )
    )


def sort_key(df: DataFrame, label: str) -> str:
    """Return the chronological sort column declared for ``label``, defaulting to ``label``."""
    return df.schema[label].metadata.get("sort_by", label)


def sort_by_label(df: DataFrame, *labels: str) -> DataFrame:
    """Sort by label columns chronologically rather than alphabetically."""
    return df.orderBy(*(sort_key(df, label) for label in labels))


def label_pairs(sort_keys: Mapping[str, str] = SORT_KEYS) -> Column:
    """Return a generator that unpivots labels to ``label_column``, ``label`` and ``sort_value``."""
    pairs = (
        struct(
            lit(label).alias("label_column"),
            col(label).alias("label"),
            (unix_date(key) if key == DATE_KEY else col(key)).alias("sort_value"),
        )
        for label, key in sort_keys.items()
    )
    return inline(array(*pairs))


def summarize_by_calendar(
    df: DataFrame, by: Sequence[str], measures: Sequence[Column] | None = None
) -> DataFrame:
    """Aggregate ``measures``, grouping on each ``by`` column followed by its sort column.

    By default all remaining numeric columns are summed, except calendar columns, since years and
    week numbers are not additive.
    """
    group_cols = dict.fromkeys(
        name for label in by for name in (label, sort_key(df, label))
    )
    if measures is None:
        measures = [
            F.sum(field.name).alias(field.name)
            for field in df.schema
            if isinstance(field.dataType, NumericType)
            and field.name not in group_cols
            and field.metadata.get("summarize_by") != "none"
        ]
    return (
        df.groupBy(*group_cols).agg(*measures)
        if measures
        else df.select(*group_cols).distinct()
    )


def select_granularity(df: DataFrame, *folders: str) -> DataFrame:
    """Drop calendar columns outside ``folders``, keeping the date key and non-calendar columns."""
    if unknown := [folder for folder in folders if folder not in FOLDERS]:
        raise ValueError(f"unknown folders {unknown}; the model has {list(FOLDERS)}")
    return df.select(
        *(
            field.name
            for field in df.schema
            if field.metadata.get("is_key")
            or field.metadata.get("folder") in (None, *folders)
        )
    )


def _declared_properties(name: str) -> dict[str, str | bool]:
    return MODEL[name].properties() if name in MODEL else {}
