"""Built-in queries that each enrich orders with one group of calendar columns by order date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, when

from folhinha.enrichment.labels import with_day_columns
from folhinha.functions import easter
from folhinha.model import CALENDAR_COLUMNS
from folhinha.operators import holidays, semantic
from folhinha.operators.spine import years_spanned
from folhinha.sources.inputs import read_input
from folhinha.spec import ORDER_HISTORY_SPEC, CalendarSpec

_LEGACY_SPEC = ORDER_HISTORY_SPEC.as_written()


def join_holidays(spark: SparkSession, folder: str) -> DataFrame:
    """Add the holiday name, if any, concatenating same-day holidays to avoid duplicate rows."""
    return _with_holidays(_read_orders(spark, folder), ORDER_HISTORY_SPEC)


def holiday_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag orders placed on a holiday."""
    return _enrich_orders(spark, folder, "E_Feriado")


def weekend_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag orders placed on a Saturday or Sunday."""
    return _enrich_orders(spark, folder, "E_FinalSemana")


def business_day_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Flag orders placed on a business day (neither a holiday nor a weekend)."""
    return _enrich_orders(spark, folder, "E_DiaUtil")


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Add the year, day of month and month number."""
    return _enrich_orders(spark, folder, "Ano", "Dia", "MesNum")


def month_names(spark: SparkSession, folder: str) -> DataFrame:
    """Add the month name and abbreviation."""
    return _enrich_orders(spark, folder, "MesNome", "MesNomeAbrev")


def month_period(spark: SparkSession, folder: str) -> DataFrame:
    """Add the month label and sort key."""
    return _enrich_orders(spark, folder, "MesAnoNome", "MesAnoNum")


def quarter_period(spark: SparkSession, folder: str) -> DataFrame:
    """Add the calendar quarter number, sort key and label."""
    return _enrich_orders(
        spark, folder, "TrimestreNum", "TrimestreAnoNum", "TrimestreAnoNome"
    )


def weekday_names(spark: SparkSession, folder: str) -> DataFrame:
    """Add the weekday number, name and abbreviation."""
    return _enrich_orders(
        spark, folder, "DiaSemanaNum", "DiaSemanaNome", "DiaSemanaNomeAbrev"
    )


def iso_week(spark: SparkSession, folder: str) -> DataFrame:
    """Add the ISO week number and ISO year."""
    return _enrich_orders(spark, folder, "SemanaIsoNum", "AnoIso")


def iso_week_period(spark: SparkSession, folder: str) -> DataFrame:
    """Add the ISO week sort key and label."""
    return _enrich_orders(spark, folder, "SemanaAnoIsoNum", "SemanaAnoIsoNome")


def fiscal_year(spark: SparkSession, folder: str) -> DataFrame:
    """Add the fiscal year label."""
    return _enrich_orders(spark, folder, "AnoFiscal")


def fiscal_month(spark: SparkSession, folder: str) -> DataFrame:
    """Add the fiscal month number and the month names that use it as their sort key."""
    return _enrich_orders(
        spark, folder, "MesFiscalNum", "MesFiscalNome", "MesFiscalNomeAbrev"
    )


def fiscal_quarter(spark: SparkSession, folder: str) -> DataFrame:
    """Add the fiscal quarter label."""
    return _enrich_orders(spark, folder, "TrimestreFiscal")


def current_day_label(spark: SparkSession, folder: str) -> DataFrame:
    """Add ``Data atual`` for the as-of date, otherwise the order date."""
    return _enrich_orders(spark, folder, "DataAtual")


def current_week_label(spark: SparkSession, folder: str) -> DataFrame:
    """Add ``Semana atual`` for the as-of week, otherwise the week label."""
    return _enrich_orders(spark, folder, "SemanaAtual")


def current_month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Add ``Mês atual`` for the as-of month, otherwise the month label."""
    return _enrich_orders(spark, folder, "MesAtual")


def current_quarter_label(spark: SparkSession, folder: str) -> DataFrame:
    """``Trimestre atual`` in today's quarter, else the quarter's label."""
    return _enrich_orders(spark, folder, "TrimestreAtual")


def current_year_label(spark: SparkSession, folder: str) -> DataFrame:
    """Add ``Ano atual`` for the as-of year, otherwise the order year."""
    return _enrich_orders(spark, folder, "AnoAtual")


def easter_date(spark: SparkSession, folder: str) -> DataFrame:
    """Add Easter Sunday for the order year and the order date's offset from it in days."""
    return _with_easter(_read_orders(spark, folder), ORDER_HISTORY_SPEC)


def format_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Add all 32 columns as strings in the model's display formats, for flat-file export."""
    return semantic.format_columns(_enrich_orders(spark, folder, *CALENDAR_COLUMNS))


def join_holidays_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Add legacy holiday names; an order on a date with two holidays fans out to two rows."""
    return _with_holidays(_read_orders(spark, folder), _LEGACY_SPEC)


def easter_date_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Add the legacy Easter estimate, which is a week late in some years."""
    return _with_easter(_read_orders(spark, folder), _LEGACY_SPEC)


def weekday_names_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Add the legacy weekday columns, which label each day with the next day's name."""
    weekday_cols = ("DiaSemanaNum", "DiaSemanaNome", "DiaSemanaNomeAbrev")
    return _enrich_orders(spark, folder, *weekday_cols, spec=_LEGACY_SPEC)


def weekend_flag_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Add the legacy weekend flag, which marks Friday and Saturday."""
    return _enrich_orders(spark, folder, "E_FinalSemana", spec=_LEGACY_SPEC)


def iso_week_period_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Add the ISO week sort key and its legacy label, which uses the calendar year."""
    return _enrich_orders(
        spark, folder, "SemanaAnoIsoNum", "SemanaAnoIsoNome", spec=_LEGACY_SPEC
    )


def fiscal_year_as_written(spark: SparkSession, folder: str) -> DataFrame:
    """Add the legacy fiscal year label, whose separator changes in January."""
    return _enrich_orders(spark, folder, "AnoFiscal", spec=_LEGACY_SPEC)


def _read_orders(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "orders").select("o_orderkey", "o_orderdate")


def _enrich_orders(
    spark: SparkSession,
    folder: str,
    *columns: str,
    spec: CalendarSpec = ORDER_HISTORY_SPEC,
) -> DataFrame:
    enriched_df = with_day_columns(
        _read_orders(spark, folder), "o_orderdate", *columns, spec=spec
    )
    return enriched_df.drop("o_orderdate")


def _with_holidays(orders: DataFrame, spec: CalendarSpec) -> DataFrame:
    years = years_spanned(orders, "o_orderdate")
    return holidays.join_spec_holidays(orders, "o_orderdate", years, spec).drop(
        "o_orderdate"
    )


def _with_easter(orders: DataFrame, spec: CalendarSpec) -> DataFrame:
    year = F.year("o_orderdate")
    rule = spec.conventions.easter_rule
    easter_sunday = when(
        year.between(*easter.SUPPORTED_YEAR_BOUNDS), easter.easter_date(year, rule)
    )
    offset = datediff("o_orderdate", "easter").alias("easter_offset")
    return orders.withColumn("easter", easter_sunday).select(
        "o_orderkey", "easter", offset
    )
