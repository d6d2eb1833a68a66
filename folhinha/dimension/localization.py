"""Localize each unit's month and weekday names using a lookup table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    when,
)

from folhinha.functions.attributes import DayAttributes, NameColumns
from folhinha.operators.expansion import expand_days
from folhinha.plans.joins import lookup_join
from folhinha.plans.partitioning import repartition_for_explode
from folhinha.plans.reducing import last_per_key
from folhinha.spec import PORTUGUESE, DayNames

_LOCALIZED_COLUMNS = (
    "MesNome",
    "MesNomeAbrev",
    "MesAnoNome",
    "DiaSemanaNome",
    "DiaSemanaNomeAbrev",
)


def with_locale_names(
    units: DataFrame, locale_names: DataFrame, fallback: DayNames = PORTUGUESE
) -> tuple[DataFrame, NameColumns]:
    """Join month and weekday name arrays to the units on ``locale_code``.

    Return the joined DataFrame and its name columns. Missing translations use ``fallback``.
    """

    def fill_missing_names(map_col: str, defaults: tuple[str, ...]) -> Column:
        names = enumerate(defaults, 1)
        return array(
            *(coalesce(col(map_col)[number], lit(name)) for number, name in names)
        )

    defaults_by_col = {
        "month_names": fallback.months,
        "weekday_names": fallback.weekdays,
    }
    joined_df = lookup_join(
        units, _group_names_by_locale(locale_names), ["locale_code"]
    )
    joined_df = joined_df.withColumns(
        {
            name: fill_missing_names(name, defaults)
            for name, defaults in defaults_by_col.items()
        }
    )
    return joined_df, NameColumns(*map(col, defaults_by_col))


def localized_day_names(
    units: DataFrame, locale_names: DataFrame, fallback: DayNames = PORTUGUESE
) -> DataFrame:
    """Return one row per unit and date, with names localized for the unit's ``locale_code``.

    Names are joined before the units are exploded into daily rows.
    """
    localized_units, name_cols = with_locale_names(units, locale_names, fallback)
    attributes_factory = partial(DayAttributes, names=name_cols)
    days = expand_days(
        repartition_for_explode(localized_units, "calendar_id"),
        attributes_factory,
        _LOCALIZED_COLUMNS,
    )
    return days.select("calendar_id", "Data", *_LOCALIZED_COLUMNS)


def _group_names_by_locale(locale_names: DataFrame) -> DataFrame:
    """Return one row per locale, with maps of up to 12 month names and 7 weekday names.

    Names are deduplicated by keeping the highest ``name_id``.
    """
    kind = col("name_kind")
    number = col("name_num")
    max_number = when(kind == "month", 12).when(kind == "weekday", 7)
    valid_names = locale_names.filter(
        number.between(1, max_number) & col("name_text").isNotNull()
    )

    def collect_name_map(name_kind: str) -> Column:
        entry = when(kind == name_kind, struct(number, "name_text"))
        return map_from_entries(collect_list(entry)).alias(f"{name_kind}_names")

    deduped_names = last_per_key(
        valid_names, ["locale_code", "name_kind", "name_num"], ["name_id"]
    )
    return deduped_names.groupBy("locale_code").agg(
        collect_name_map("month"), collect_name_map("weekday")
    )
