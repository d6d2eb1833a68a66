"""Schemas and readers for the input tables, each stored as ``NAME.parquet`` in one directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One parameter set per business unit.
    "calendar_specs": """
        calendar_id BIGINT, parent_id BIGINT, unit_name STRING, start_date STRING,
        as_of TIMESTAMP_NTZ, future_years INT, fiscal_start_month INT, locale_code STRING,
        time_zone STRING""",
    # Fixed-date holiday rules per unit.
    "fixed_rules": """
        rule_id BIGINT, calendar_id BIGINT, holiday_name STRING, month_num INT, day_num INT,
        rule_order INT""",
    # Easter-relative holiday rules per unit.
    "movable_rules": """
        rule_id BIGINT, calendar_id BIGINT, holiday_name STRING, offset_days INT, rule_order INT""",
    # Change feed for the fixed rules. Rows with the same edit_id are exact duplicates.
    "rule_edits": """
        edit_id BIGINT, rule_id BIGINT, edit_kind STRING, calendar_id BIGINT, holiday_name STRING,
        month_num INT, day_num INT, rule_order INT, edited_at TIMESTAMP_NTZ""",
    # Scheduled rebuilds; a null calendar_id means the standard calendar.
    "refresh_runs": "run_id BIGINT, calendar_id BIGINT, run_at TIMESTAMP_NTZ",
    # Transactions with UTC timestamps. Rows with the same entry_id are exact duplicates.
    "ledger_entries": """
        entry_id BIGINT, calendar_id BIGINT, account_id BIGINT, booked_at TIMESTAMP_NTZ,
        received_at TIMESTAMP_NTZ, doc_date STRING, channel STRING, quantity INT,
        amount_cents BIGINT, term_days INT, memo STRING""",
    # Service periods; end_date is inclusive, and null while the period is open.
    "date_ranges": """
        range_id BIGINT, calendar_id BIGINT, account_id BIGINT, start_date DATE, end_date DATE,
        amount_cents BIGINT""",
    # Version history of each unit's monthly targets.
    "month_targets": """
        target_id BIGINT, calendar_id BIGINT, month_key INT, amount_cents BIGINT,
        set_at TIMESTAMP_NTZ""",
    # Report filters of the form "calendar column = label".
    "saved_filters": """
        filter_id BIGINT, calendar_id BIGINT, filter_column STRING, filter_value STRING""",
    # Date tables that units maintain manually.
    "imported_days": """
        line_id BIGINT, calendar_id BIGINT, day_date DATE, cycle_label STRING, cycle_key INT""",
    # Month and weekday names by locale.
    "locale_names": """
        name_id BIGINT, locale_code STRING, name_kind STRING, name_num INT, name_text STRING""",
    # Order history and its shipped line items.
    "orders": """
        o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE,
        o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING""",
    "lineitem": """
        l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, l_quantity DOUBLE,
        l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, l_returnflag STRING,
        l_linestatus STRING, l_shipdate TIMESTAMP_NTZ""",
    # User activity.
    "events": """
        event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE,
        props STRING""",
}


def read_input(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read one input table with its declared schema to avoid schema inference."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{input_dir}/{table}.parquet")


def read_inputs(spark: SparkSession, input_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables in the given order."""
    return [read_input(spark, input_dir, table) for table in tables]
