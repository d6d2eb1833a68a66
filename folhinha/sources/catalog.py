"""Register calendars in the catalog so that SQL users and reporting tools can query them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from folhinha.model import DATE_KEY
from folhinha.sources.files import FileSystemClient
from folhinha.sources.saved_table import SavedTable


def write_calendar(calendar: DataFrame, name: str, format: str = "parquet") -> None:
    """Overwrite the data and schema of the catalog table ``name`` and mark it as a date table."""
    options = {"overwriteSchema": "true"} if format == "delta" else {}
    calendar.write.saveAsTable(
        _quote_identifier(name), format, mode="overwrite", **options
    )
    _mark_as_date_table(calendar.sparkSession, name)


def register_date_table(table: SavedTable, name: str) -> None:
    """Register a saved table as the external table ``name`` and mark it as a date table.

    Replaces any existing table or view of that name. Columns keep their model properties.
    """
    spark = table.spark
    quoted_name = _quote_identifier(name)
    if spark.catalog.tableExists(quoted_name):
        table_type = spark.catalog.getTable(quoted_name).tableType
        if table_type == "MANAGED" and _is_in_table_location(
            spark, table.path, quoted_name
        ):
            raise ValueError(
                f"{table.path} belongs to the managed table {name}; choose another"
            )
        spark.sql(f"DROP {'VIEW' if table_type == 'VIEW' else 'TABLE'} {quoted_name}")
    # Infer the schema and partitions from the data files, if there are any.
    schema = table.schema if table.is_empty() else None
    spark.catalog.createTable(
        quoted_name, table.path, table.file_format, schema, **table.options
    )
    if not schema and (table.partition_by or table.bucket_by):
        spark.catalog.recoverPartitions(quoted_name)
    _mark_as_date_table(spark, name)


def refresh_date_table(table: SavedTable, name: str) -> None:
    """Sync the catalog table ``name`` with a saved table's files, unless it points elsewhere."""
    spark = table.spark
    quoted_name = _quote_identifier(name)
    if not spark.catalog.tableExists(quoted_name):
        register_date_table(table, name)
    elif _is_in_table_location(spark, table.path, quoted_name):
        if any(column.isPartition for column in spark.catalog.listColumns(quoted_name)):
            spark.sql(f"MSCK REPAIR TABLE {quoted_name} SYNC PARTITIONS")
        elif table.partition_by or table.bucket_by:
            register_date_table(table, name)
        spark.catalog.refreshTable(quoted_name)


def read_calendar(spark: SparkSession, name: str) -> DataFrame:
    """Read the calendar from the catalog table ``name``, ordered by date."""
    return spark.table(_quote_identifier(name)).orderBy(DATE_KEY)


def _mark_as_date_table(spark: SparkSession, name: str) -> None:
    spark.sql(
        f"ALTER TABLE {_quote_identifier(name)} SET TBLPROPERTIES ('data_category' = 'Time')"
    )


def _is_in_table_location(spark: SparkSession, path: str, quoted_name: str) -> bool:
    details = spark.sql(f"DESCRIBE EXTENDED {quoted_name}").filter(
        col("col_name") == "Location"
    )
    qualified_path = FileSystemClient(spark, path).qualified(path)
    return any(
        f"{qualified_path}/".startswith(f"{row.data_type}/")
        for row in details.collect()
    )


def _quote_identifier(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))
