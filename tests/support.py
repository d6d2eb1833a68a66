"""Helpers to build input tables and to compare results."""

from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from folhinha import plain_sql
from folhinha.sources.files import FileSystemClient
from folhinha.sources.inputs import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "DATE": pa.date32(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def make_arrow_table(table, records):
    """Build an Arrow table from dicts using the schema of ``table``; missing columns are null."""
    fields = (field.split() for field in SCHEMAS[table].split(","))
    schema = pa.schema((name, _ARROW_TYPES[sql_type]) for name, sql_type in fields)
    return pa.Table.from_pylist(list(records), schema)


def make_input_df(spark, table, records):
    """Build an input DataFrame from dicts using ``make_arrow_table``."""
    return spark.createDataFrame(make_arrow_table(table, records), SCHEMAS[table])


def write_inputs(folder, **tables):
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for table in SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])), f"{folder}/{table}.parquet"
        )
    return str(folder)


def collect_sorted_rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    rows = [tuple(row) for row in selected_df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def settings(spark, changes):
    """Temporarily override Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def capture_calendar_write_plans(spark, job):
    """Run ``job`` and return the physical plans of its calendar writes to bucket partitions."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []
    original_save = DataFrameWriter.save

    def save_and_capture_plan(writer, *args, **kwargs):
        original_save(writer, *args, **kwargs)
        if {"Data", "bucket"} <= set(writer._df.columns):
            spark._jsc.sc().listenerBus().waitUntilEmpty()
            plans.append(status_store.executionsList().last().physicalPlanDescription())

    with patch.object(DataFrameWriter, "save", save_and_capture_plan):
        job()
    return plans


@contextmanager
def stopped_before_commit(table):
    """Inject and expect a failure after rows are staged for ``table`` but before the commit."""
    original_move = FileSystemClient.move

    def fail_before_commit(fs, source, destination):
        if destination == f"{table.path}.work/ready":
            raise InterruptedError("stopped on purpose")
        original_move(fs, source, destination)

    with patch.object(FileSystemClient, "move", fail_before_commit):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


@contextmanager
def stopped_while_switching(table):
    """Inject and expect a failure after the first new file is moved into ``table``."""
    original_move = FileSystemClient.move

    def fail_after_move(fs, source, destination):
        original_move(fs, source, destination)
        if destination.startswith(f"{table.path}/"):
            raise InterruptedError("stopped on purpose")

    with patch.object(FileSystemClient, "move", fail_after_move):
        with pytest.raises(Exception, match="stopped on purpose"):
            yield


def list_data_files(table):
    """Return the data files of a saved table, excluding those under ``_kept``."""
    return {
        path for path in Path(table.path).rglob("part-*") if "_kept" not in path.parts
    }


def run_sql(folder, query_name, outer_query="FROM result"):
    """Run a named SQL query in DuckDB on ``folder``, exposed to ``outer_query`` as ``result``."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        query = (
            f"WITH result AS ({plain_sql.build_statement(query_name)}) {outer_query}"
        )
        return connection.sql(query).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    non_float_columns = [
        field.name for field in actual.schema if not pa.types.is_floating(field.type)
    ]
    sort_keys = [(name, "ascending") for name in non_float_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if name not in non_float_columns:
            actual_values = actual[name].to_numpy()
            expected_values = expected[name].to_numpy()
            np.testing.assert_allclose(
                actual_values, expected_values, rtol=1e-11, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_values, expected_values = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs:\n   found {actual_values}\n  wanted {expected_values}"
            )
