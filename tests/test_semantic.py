"""Tests for semantic model metadata and date table validation."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from folhinha import build_calendar
from folhinha.model import CALENDAR_COLUMNS, FOLDERS, WEEKS, YEARS
from folhinha.operators import semantic
from folhinha.operators.validation import (
    InvalidDateTable,
    require_date_table,
    validate_date_table,
)
from folhinha.spec import PORTUGUESE, STANDARD_SPEC
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def calendar(spark, tmp_path_factory):
    """Return the standard calendar after a Parquet round trip, which must preserve its metadata."""
    path = str(tmp_path_factory.mktemp("calendar") / "days")
    build_calendar(spark, STANDARD_SPEC).write.parquet(path)
    return spark.read.parquet(path)


def violations(calendar_df):
    return dict(
        collect_sorted_rows(validate_date_table(calendar_df).filter("violations > 0"))
    )


def test_columns_have_model_metadata(calendar):
    metadata = {field.name: field.metadata for field in calendar.schema}
    folder_counts = Counter(meta["folder"] for meta in metadata.values())
    assert [folder_counts[name] for name in FOLDERS] == [6, 4, 9, 5, 4, 4]
    assert sum("sort_by" in meta for meta in metadata.values()) == 14
    assert [name for name, meta in metadata.items() if meta["is_key"]] == ["Data"]
    assert {meta["summarize_by"] for meta in metadata.values()} == {"none"}
    assert metadata["Data"]["format"] == "Short Date"


def test_annotate_model_restores_metadata(calendar):
    stripped_df = calendar.select(
        *(col(name).alias(name, metadata={}) for name in calendar.columns)
    )
    assert semantic.annotate_model(stripped_df).schema == calendar.schema


def test_labels_sort_chronologically(calendar):
    months_df = calendar.select("MesFiscalNome", "MesFiscalNum").distinct()
    sorted_labels = [
        row[0] for row in semantic.sort_by_label(months_df, "MesFiscalNome").collect()
    ]
    assert sorted_labels == [*PORTUGUESE.months[3:], *PORTUGUESE.months[:3]]


def test_summary_includes_sort_keys_and_does_not_sum_calendar_columns(calendar):
    facts_df = calendar.filter("MesAnoNum = 202402").withColumn("sold", lit(2))
    summary_df = semantic.summarize_by_calendar(facts_df, ["MesAnoNome"])
    assert summary_df.columns == ["MesAnoNome", "MesAnoNum", "sold"]
    assert collect_sorted_rows(summary_df) == [("Fev/24", 202402, 58)]


def test_select_granularity_preserves_column_order_key_and_fact_columns(calendar):
    facts_df = calendar.withColumn("sold", lit(2))
    week_columns = [
        "SemanaIsoNum",
        "SemanaAnoIsoNum",
        "SemanaAnoIsoNome",
        "SemanaAtual",
    ]
    assert semantic.select_granularity(facts_df, WEEKS).columns == [
        "Data",
        *week_columns,
        "sold",
    ]
    weeks_first_df = semantic.select_granularity(facts_df, WEEKS, YEARS)
    assert (
        weeks_first_df.columns
        == semantic.select_granularity(facts_df, YEARS, WEEKS).columns
    )
    with pytest.raises(ValueError, match="Horas"):
        semantic.select_granularity(facts_df, "Horas")


@pytest.mark.parametrize(
    ("pattern", "text"), [(None, "3/5/2024"), ("dd/MM/yyyy", "05/03/2024")]
)
def test_display_formats(calendar, pattern, text):
    formatted_df = semantic.format_columns(
        calendar.filter("Data = '2024-03-05'"), pattern
    )
    assert collect_sorted_rows(formatted_df, "Data", "MesAnoNum", "Feriado") == [
        (text, "202403", None)
    ]


def test_conform_to_model_reorders_columns_drops_extras_and_is_idempotent(calendar):
    reordered_df = calendar.select(lit(1).alias("extra"), *reversed(calendar.columns))
    once_df = semantic.conform_to_model(reordered_df)
    twice_df = semantic.conform_to_model(once_df)
    assert once_df.columns == list(CALENDAR_COLUMNS)
    assert Counter(dict(once_df.dtypes).values()) == {
        "timestamp_ntz": 1,
        "bigint": 14,
        "string": 17,
    }
    assert [field.metadata for field in once_df.schema] == [
        f.metadata for f in calendar.schema
    ]
    assert (twice_df.schema, collect_sorted_rows(twice_df)) == (
        once_df.schema,
        collect_sorted_rows(once_df),
    )


def test_conform_to_model_reports_missing_column(calendar):
    with pytest.raises(ValueError, match="AnoFiscal"):
        semantic.conform_to_model(calendar.drop("AnoFiscal"))


def test_duplicate_date_does_not_mask_missing_date(calendar):
    duplicate_df = calendar.filter("Data = '2022-02-02'")
    null_key_df = duplicate_df.withColumn("Data", lit(None).cast("date"))
    invalid_df = (
        calendar.filter("Data != '2022-02-03'").union(duplicate_df).union(null_key_df)
    )
    assert violations(calendar) == {}
    assert violations(invalid_df) == {
        "null_key": 1,
        "duplicate_key": 1,
        "missing_day": 1,
    }


def test_legacy_calendar_fails_week_label_validation(spark):
    spec = STANDARD_SPEC.as_written()
    legacy_df = build_calendar(spark, spec).filter("Ano = 2024")
    with pytest.raises(InvalidDateTable, match="SemanaAnoIsoNome: 1, SemanaAtual: 1"):
        require_date_table(legacy_df)
