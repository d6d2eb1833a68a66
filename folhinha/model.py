"""The 32-column calendar schema, with the reporting model's sort keys, folders and formats."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

DATE_KEY = "Data"

# Display folders in the reporting model.
DAYS = "Dia"
WEEKS = "Semanas"
MONTHS = "Meses"
QUARTERS = "Trimestres"
YEARS = "Ano"
BUSINESS_DAYS = "Dias Úteis / Feriados"
FOLDERS = (DAYS, WEEKS, MONTHS, QUARTERS, YEARS, BUSINESS_DAYS)

_STORED_TYPES = {"date": DateType(), "int": IntegerType(), "string": StringType()}

# Reporting model type and display format for each stored type.
_MODEL_TYPES = {"date": "timestamp_ntz", "int": "bigint", "string": "string"}
_FORMATS = {"date": "Short Date", "int": "0"}


class ModelColumn(NamedTuple):
    """A calendar column definition. Labels with ``sort_by`` sort by that column, not by text."""

    name: str
    stored_type: str
    folder: str
    sort_by: str | None = None

    @property
    def model_type(self) -> str:
        """The wider type that the reporting model declares."""
        return _MODEL_TYPES[self.stored_type]

    def properties(self, prefix: str = "") -> dict[str, str | bool]:
        """Return the column's Spark metadata, with ``prefix`` applied to the ``sort_by`` column."""
        metadata = {
            "folder": self.folder,
            "summarize_by": "none",
            "is_key": self.name == DATE_KEY,
        }
        if self.sort_by:
            metadata["sort_by"] = prefix + self.sort_by
        if self.stored_type in _FORMATS:
            metadata["format"] = _FORMATS[self.stored_type]
        return metadata


# The published columns, in table order.
_MODEL_COLUMNS = (
    ModelColumn("Data", "date", DAYS),
    ModelColumn("Feriado", "string", BUSINESS_DAYS),
    ModelColumn("E_Feriado", "int", BUSINESS_DAYS),
    ModelColumn("Ano", "int", YEARS),
    ModelColumn("Dia", "int", DAYS),
    ModelColumn("MesNum", "int", MONTHS),
    ModelColumn("MesNome", "string", MONTHS, sort_by="MesNum"),
    ModelColumn("MesNomeAbrev", "string", MONTHS, sort_by="MesNum"),
    ModelColumn("MesAnoNome", "string", MONTHS, sort_by="MesAnoNum"),
    ModelColumn("MesAnoNum", "int", MONTHS),
    ModelColumn("TrimestreNum", "int", QUARTERS),
    ModelColumn("TrimestreAnoNum", "int", QUARTERS),
    ModelColumn("TrimestreAnoNome", "string", QUARTERS, sort_by="TrimestreAnoNum"),
    ModelColumn("DiaSemanaNum", "int", DAYS),
    ModelColumn("DiaSemanaNome", "string", DAYS, sort_by="DiaSemanaNum"),
    ModelColumn("DiaSemanaNomeAbrev", "string", DAYS, sort_by="DiaSemanaNum"),
    ModelColumn("SemanaIsoNum", "int", WEEKS),
    ModelColumn("AnoIso", "int", YEARS),
    ModelColumn("SemanaAnoIsoNum", "int", WEEKS),
    ModelColumn("SemanaAnoIsoNome", "string", WEEKS, sort_by="SemanaAnoIsoNum"),
    ModelColumn("E_FinalSemana", "int", BUSINESS_DAYS),
    ModelColumn("E_DiaUtil", "int", BUSINESS_DAYS),
    ModelColumn("DataAtual", "string", DAYS, sort_by="Data"),
    ModelColumn("SemanaAtual", "string", WEEKS, sort_by="SemanaAnoIsoNum"),
    ModelColumn("MesAtual", "string", MONTHS, sort_by="MesAnoNum"),
    ModelColumn("TrimestreAtual", "string", QUARTERS, sort_by="TrimestreAnoNum"),
    ModelColumn("AnoAtual", "string", YEARS, sort_by="Ano"),
    ModelColumn("AnoFiscal", "string", YEARS),
    ModelColumn("MesFiscalNum", "int", MONTHS),
    ModelColumn("MesFiscalNome", "string", MONTHS, sort_by="MesFiscalNum"),
    ModelColumn("MesFiscalNomeAbrev", "string", MONTHS, sort_by="MesFiscalNum"),
    ModelColumn("TrimestreFiscal", "string", QUARTERS),
)

MODEL = {column.name: column for column in _MODEL_COLUMNS}
CALENDAR_COLUMNS = tuple(MODEL)
CALENDAR_SCHEMA = StructType(
    [
        StructField(
            column.name, _STORED_TYPES[column.stored_type], metadata=column.properties()
        )
        for column in _MODEL_COLUMNS
    ]
)
TEXT_COLUMNS = tuple(
    name for name, column in MODEL.items() if column.stored_type == "string"
)
SORT_KEYS = {name: column.sort_by for name, column in MODEL.items() if column.sort_by}
HOLIDAY_COLUMNS = frozenset({"Feriado", "E_Feriado", "E_DiaUtil"})

# Columns that are constant within a week and within a month, respectively.
WEEKLY_COLUMNS = frozenset(
    {"AnoIso", *(name for name in MODEL if MODEL[name].folder == WEEKS)}
)
MONTHLY_COLUMNS = (
    frozenset(name for name in MODEL if MODEL[name].folder in (MONTHS, QUARTERS, YEARS))
    - WEEKLY_COLUMNS
)

# The label each current-period column uses for dates in the current period.
CURRENT_LABELS = {
    "DataAtual": "Data atual",
    "SemanaAtual": "Semana atual",
    "MesAtual": "Mês atual",
    "TrimestreAtual": "Trimestre atual",
    "AnoAtual": "Ano atual",
}
