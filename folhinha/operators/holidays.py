"""Build holiday date tables from holiday rules and join them to other DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    inline,
    sort_array,
    struct,
    to_date,
)

from folhinha.functions.constants import constant_array
from folhinha.functions.easter import SUPPORTED_YEAR_BOUNDS, easter_date
from folhinha.functions.rule_book import (
    NAME_SEPARATOR,
    SPEC_RULE_TYPE,
    slot_date,
    get_spec_rules,
)
from folhinha.plans.columns import compute_once
from folhinha.spec import CalendarSpec


def resolve_rule_dates(
    rule_years: DataFrame, easter_rule: str = "gregorian"
) -> DataFrame:
    """Resolve each valid rule and year (``Ano``) to a name (``Feriado``) and date (``Data``).

    A 29 February rule has a null date in non-leap years. Weekend holidays are not moved.
    """
    year = col("Ano")
    holiday_date = slot_date(col("slot"), year, easter_date(year, easter_rule))
    resolved = compute_once(rule_years, Data=holiday_date).drop("slot")
    return resolved.withColumnRenamed("holiday_name", "Feriado")


def all_holidays(years: DataFrame, spec: CalendarSpec) -> DataFrame:
    """Explode each input row into one row per spec holiday in its year (``Ano``).

    Adds ``rule_order``, ``rule_kind``, ``Feriado`` and ``Data``. Rules are deduplicated by name,
    keeping the last, so a movable rule overrides a fixed one. Holidays sharing a date are all kept.
    """
    rules = inline(constant_array(get_spec_rules(spec), SPEC_RULE_TYPE))
    resolved = resolve_rule_dates(
        years.select("*", rules), spec.conventions.easter_rule
    )
    return resolved.filter(col("Data").isNotNull())


def fixed_holidays(years: DataFrame, spec: CalendarSpec) -> DataFrame:
    """Filter ``all_holidays`` to those that fall on the same date every year."""
    return all_holidays(years, spec).filter(col("rule_kind") == "fixed")


def movable_holidays(years: DataFrame, spec: CalendarSpec) -> DataFrame:
    """Filter ``all_holidays`` to those defined by an offset from Easter."""
    return all_holidays(years, spec).filter(col("rule_kind") == "movable")


def holiday_table(
    spark: SparkSession, first_year: int, last_year: int, spec: CalendarSpec
) -> DataFrame:
    """Return the spec's holidays from ``first_year`` to ``last_year``, inclusive."""
    return all_holidays(year_range(spark, first_year, last_year), spec)


def year_range(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """Return one row per year (``Ano``); raise if outside the supported Gregorian Easter range."""
    min_year, max_year = SUPPORTED_YEAR_BOUNDS
    if first_year < min_year or last_year > max_year:
        raise ValueError(f"holidays are defined from {min_year} to {max_year}")
    years = spark.range(first_year, last_year + 1, numPartitions=1)
    return years.select(col("id").cast("int").alias("Ano"))


def merge_collisions(holidays: DataFrame) -> DataFrame:
    """Aggregate to one row per date, concatenating holiday names in rule order."""
    sorted_holidays = sort_array(collect_list(struct("rule_order", "Feriado")))
    return holidays.groupBy("Data").agg(
        array_join(sorted_holidays["Feriado"], NAME_SEPARATOR).alias("Feriado")
    )


def join_holidays(
    df: DataFrame, date_col: str, holidays: DataFrame, on_collision: str = "merge"
) -> DataFrame:
    """Left join ``Feriado`` from a ``holiday_table``, which may also include one-off closures.

    ``merge`` preserves the row count; ``duplicate`` emits one row per holiday on the date.
    Spark chooses the join strategy based on the table's size.
    """
    return _join_holiday_names(
        df, date_col, _holiday_name_lookup(holidays, on_collision)
    )


def join_spec_holidays(
    df: DataFrame, date_col: str, years: DataFrame, spec: CalendarSpec
) -> DataFrame:
    """Like ``join_holidays``, using a spec's holidays and conventions for distinct ``years``.

    The holidays are broadcast, since their size is bounded by the spec's rules times 2,517 years.
    """
    holidays = all_holidays(
        years.filter(col("Ano").between(*SUPPORTED_YEAR_BOUNDS)), spec
    )
    return _join_holiday_names(
        df,
        date_col,
        broadcast(_holiday_name_lookup(holidays, spec.conventions.on_collision)),
    )


def _holiday_name_lookup(holidays: DataFrame, on_collision: str) -> DataFrame:
    if on_collision not in ("merge", "duplicate"):
        raise ValueError("on_collision must be 'merge' or 'duplicate'")
    if on_collision == "merge":
        holidays = merge_collisions(holidays)
    return holidays.select("Data", "Feriado").toDF("_holiday", "_name")


def _join_holiday_names(df: DataFrame, date_col: str, names: DataFrame) -> DataFrame:
    joined = df.join(names, to_date(date_col) == col("_holiday"), "left")
    return compute_once(joined, Feriado=col("_name")).drop("_holiday", "_name")
