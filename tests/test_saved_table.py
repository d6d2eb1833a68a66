"""Tests that saved tables are plain directories updated by all-or-nothing commits."""

import itertools
from pathlib import Path
from unittest.mock import patch

import pyarrow.dataset as ds
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, date_from_unix_date, lit

from folhinha import SavedTable
from folhinha.sources import catalog
from folhinha.sources.files import FileSystemClient
from tests.support import list_data_files, collect_sorted_rows, settings

SCHEMA = "id BIGINT, value STRING"


@pytest.fixture
def table(spark, tmp_path):
    return SavedTable(spark, str(tmp_path / "table"))


@pytest.fixture
def bucketed(spark, tmp_path):
    return SavedTable(spark, str(tmp_path / "table"), SCHEMA, bucket_by="id")


def make_range_df(spark, first_id, last_id, value):
    return spark.range(first_id, last_id + 1, numPartitions=1).withColumn(
        "value", lit(value)
    )


def test_replace_exposes_only_new_rows_and_schema_to_all_readers(spark, table):
    table.replace(make_range_df(spark, 1, 2, "old"))
    table.replace(spark.range(1).toDF("other"))
    assert (table.read().columns, collect_sorted_rows(table.read())) == (
        ["other"],
        [(0,)],
    )
    assert collect_sorted_rows(
        spark.read.parquet(table.path, recursiveFileLookup=True)
    ) == [(0,)]
    assert ds.dataset(table.path).to_table().to_pylist() == [{"other": 0}]


def test_replace_archives_old_files_and_preserves_unrelated_files(spark, table):
    table.replace(make_range_df(spark, 1, 1, "old"))
    Path(table.path, "notes.txt").write_text("keep")
    table.replace(make_range_df(spark, 1, 1, "new"))
    assert Path(table.path, "notes.txt").read_text() == "keep"
    assert collect_sorted_rows(table.read()) == [(1, "new")]
    replaced_df = spark.read.parquet(
        f"{table.path}.work/replaced", recursiveFileLookup=True
    )
    assert collect_sorted_rows(replaced_df) == [(1, "old")]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(make_range_df(spark, 1, 1, "old"))
    failing_df = spark.range(8, numPartitions=4).withColumn(
        "value", 1 / (col("id") - 7)
    )
    with pytest.raises(PySparkException):
        table.replace(failing_df)
    assert collect_sorted_rows(table.read()) == [(1, "old")]
    table.replace(make_range_df(spark, 1, 1, "new"))
    assert collect_sorted_rows(table.read()) == [(1, "new")]


def test_commit_is_atomic_when_interrupted_at_any_file_move(spark, bucketed):
    def commit_value(value):
        with bucketed.change() as change:
            change.replace(bucketed, make_range_df(spark, 1, 2, value))
            change.note(bucketed, "value.txt", value)

    commit_value("start")
    original_move = FileSystemClient.move
    outcomes = set()
    for failure_index in range(11):
        move_counter = itertools.count()

        def move_or_fail(fs, source, destination):
            if next(move_counter) == failure_index:
                raise InterruptedError
            original_move(fs, source, destination)

        with patch.object(FileSystemClient, "move", move_or_fail), pytest.raises(
            InterruptedError
        ):
            commit_value(str(failure_index))
            raise InterruptedError
        value = bucketed.note("value.txt")
        actual = ds.dataset(bucketed.path).to_table().sort_by("id").to_pydict()
        assert actual == {"id": [1, 2], "value": [value, value]}
        outcomes.add((failure_index == 0, value == str(failure_index)))
    assert outcomes == {(True, False), (False, True)}


def test_update_reads_and_rewrites_only_affected_buckets(spark, bucketed):
    bucketed.replace(make_range_df(spark, 1, 40, "old"))
    files_before = list_data_files(bucketed)
    files_read = []

    def delete_row(existing_df):
        files_read.extend(existing_df.inputFiles())
        return existing_df.filter("id != 7")

    # A later session with a different shuffle partition count must resolve the same buckets.
    reopened_table = SavedTable(spark, bucketed.path, SCHEMA, bucket_by="id")
    with settings(
        spark, {"spark.sql.shuffle.partitions": "7"}
    ), reopened_table.change() as change:
        change.update(reopened_table, spark.range(7, 8), delete_row)
    assert (
        len(files_before) == 4
        and len(files_read) == len(files_before - list_data_files(bucketed)) == 1
    )
    assert collect_sorted_rows(bucketed.read(), "id") == [
        (n,) for n in range(1, 41) if n != 7
    ]


def test_commit_appends_rows_and_replaces_side_table(spark, table):
    for value in "ab":
        with table.change() as change:
            change.append(table, make_range_df(spark, 1, 1, value))
            change.replace(table.side_table("last"), make_range_df(spark, 9, 9, value))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.read.parquet(table.path))
        == [(1, "a"), (1, "b")]
    )
    assert collect_sorted_rows(table.side_table("last").read()) == [(9, "b")]


def test_missing_table_reads_as_empty_only_if_schema_is_known(table, bucketed):
    assert collect_sorted_rows(bucketed.read()) == [] and not bucketed.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_write_calendar_overwrites_existing_catalog_table(spark, file_format):
    days_df = spark.range(3).select(
        date_from_unix_date(-col("id").cast("int")).alias("Data")
    )
    spark.range(9).write.saveAsTable("dias", mode="overwrite")
    catalog.write_calendar(days_df, "default.dias", file_format)
    assert [
        tuple(row) for row in catalog.read_calendar(spark, "dias").collect()
    ] == collect_sorted_rows(days_df)
    assert spark.catalog.getTable("dias").tableType == "MANAGED"
    assert ("data_category", "Time") in collect_sorted_rows(
        spark.sql("SHOW TBLPROPERTIES dias")
    )


def test_register_refuses_to_drop_managed_table_at_same_location(spark):
    spark.range(2).write.saveAsTable("dono")
    warehouse_table = SavedTable(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/dono"
    )
    with pytest.raises(ValueError, match="managed table"):
        catalog.register_date_table(warehouse_table, "dono")
    assert spark.table("dono").count() == 2
