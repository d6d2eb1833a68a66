"""Predefined queries that enrich ledger entries and events with calendar attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from folhinha.enrichment import labels
from folhinha.model import BUSINESS_DAYS, CALENDAR_COLUMNS, CURRENT_LABELS, WEEKS
from folhinha.operators import semantic
from folhinha.operators.calendar import Calendar
from folhinha.operators.unit_calendars import UnitCalendars
from folhinha.sources.inputs import read_input, read_inputs


def attach_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each entry with all 32 standard calendar columns for its booking date."""
    entries = read_input(spark, folder, "ledger_entries").select(
        "entry_id", "booked_at"
    )
    return (
        Calendar(spark)
        .attach(entries, "booked_at", *CALENDAR_COLUMNS)
        .drop("booked_at")
    )


def attach_own_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich each entry with holiday, fiscal and current-month columns from its unit's calendar."""
    entries = read_input(spark, folder, "ledger_entries")
    holiday_columns = ("Feriado", "E_Feriado", "E_DiaUtil")
    columns = (
        *holiday_columns,
        "AnoFiscal",
        "MesFiscalNum",
        "TrimestreFiscal",
        "MesAtual",
    )
    enriched = UnitCalendars.read(spark, folder).attach(entries, "booked_at", *columns)
    return enriched.select("entry_id", "calendar_id", "Data", *columns)


def select_granularity(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich events with only the calendar columns in the week and business-day display folders."""
    events = Calendar(spark).attach(
        read_input(spark, folder, "events"), "ts", *CALENDAR_COLUMNS
    )
    return semantic.select_granularity(events, WEEKS, BUSINESS_DAYS)


def entry_holiday_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag entries of any year as booked on a holiday, a weekend or a business day."""
    return _enrich_entries(
        spark, folder, "Feriado", "E_Feriado", "E_FinalSemana", "E_DiaUtil"
    )


def entry_month_quarter_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return date parts, plus month and quarter keys and labels, for entries of any year."""
    month_columns = ("MesNum", "MesNome", "MesNomeAbrev", "MesAnoNome", "MesAnoNum")
    quarter_columns = ("TrimestreNum", "TrimestreAnoNum", "TrimestreAnoNome")
    return _enrich_entries(
        spark, folder, "Ano", "Dia", *month_columns, *quarter_columns
    )


def entry_week_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return weekday names, plus ISO week keys and labels, for entries of any year."""
    weekday_columns = ("DiaSemanaNum", "DiaSemanaNome", "DiaSemanaNomeAbrev")
    week_columns = ("SemanaIsoNum", "AnoIso", "SemanaAnoIsoNum", "SemanaAnoIsoNome")
    return _enrich_entries(spark, folder, *weekday_columns, *week_columns)


def entry_fiscal_periods(spark: SparkSession, folder: str) -> DataFrame:
    """Return each entry's fiscal year, month and quarter, using its unit's fiscal start month."""
    entries, specs = read_inputs(spark, folder, "ledger_entries", "calendar_specs")
    labelled = labels.with_unit_fiscal_periods(entries, "booked_at", specs)
    return labelled.select("entry_id", *labels.FISCAL_COLUMNS)


def entry_current_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Label entries that fall in their unit's current day, week, month, quarter and year."""
    entries, specs = read_inputs(spark, folder, "ledger_entries", "calendar_specs")
    labelled = labels.with_unit_current_labels(entries, "booked_at", specs)
    return labelled.select("entry_id", *CURRENT_LABELS)


def parse_document_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each entry's manually entered document date, flagging invalid values."""
    entries = read_input(spark, folder, "ledger_entries")
    parsed = labels.with_parsed_date(entries, "doc_date", "doc_day")
    enriched = Calendar(spark).attach(parsed, "doc_day", "AnoFiscal", "E_DiaUtil")
    return enriched.select("entry_id", "date_form", "doc_day", "AnoFiscal", "E_DiaUtil")


def _enrich_entries(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    entries = read_input(spark, folder, "ledger_entries").select(
        "entry_id", "booked_at"
    )
    return labels.with_day_columns(entries, "booked_at", *columns).drop("booked_at")
