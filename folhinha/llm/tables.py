"""Schemas for the corpus tables. Each table is stored as ``NAME.parquet`` in the input folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<DOUBLE>, label INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a corpus table, selecting and casting columns to match its declared schema."""
    df = spark.read.parquet(f"{folder}/{table}.parquet")
    fields = (field.split() for field in SCHEMAS[table].split(", "))
    return df.select(*(df[name].cast(data_type) for name, data_type in fields))
