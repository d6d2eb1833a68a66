"""DataFrame steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    inline,
    row_number,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from folhinha.plans.joins import salted_join

BROADCAST_ROWS = 500_000
_SLICE_CHARS = 1 << 20


def document_key() -> Column:
    """A join key for documents that also holds where ``doc_id`` is null or names several texts."""
    # Nullable like a saved copy of the key, or a join of the two would cast and shuffle anew.
    text_hash = when(col("text").isNotNull(), F.hash("text"))
    return F.struct(col("doc_id"), text_hash.alias("text_hash"))


def deduplicate_by_key(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """One of the rows of each key, the same on every run. Copies are dropped before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(_row_hash(rows)))
    return rows.withColumn("__copy", rank).where(col("__copy") == 1).drop("__copy")


def join_narrow(
    rows: DataFrame, side: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a saved table of a few fixed-width columns, whose row count thus bounds its size.

    It is broadcast up to ``BROADCAST_ROWS`` rows. Beyond that, frequent keys are salted.
    """
    if side.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(side), list(keys), how)
    return salted_join(rows, side, keys, how)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``max_rows`` labelled ids, chosen by a hash of the id.

    ``labels`` has ``doc_id`` and ``label``. Null ids and labels other than 0 and 1 are ignored,
    and so is an id with both labels. The chosen ids are broadcast, so no text is shuffled.
    """
    chosen = (
        labels.where(col("doc_id").isNotNull() & col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").cast("int").alias("label"), F.max("label").alias("highest"))
        .where(col("label") == col("highest"))
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    return docs.select("doc_id", "text").join(
        broadcast(chosen.drop("highest")), "doc_id"
    )


def with_text_columns(
    docs: DataFrame, compute: Callable[[list[str]], Mapping[str, Sequence]], schema: str
) -> DataFrame:
    """Add the columns of ``schema``, which ``compute`` derives from a list of texts.

    A null text counts as empty. Columns of the same names are replaced, and all others pass by
    without entering Python. Nothing is shuffled.
    """
    fields = StructType.fromDDL(schema)
    struct = to_arrow_type(fields)

    def as_struct(columns: Mapping[str, Sequence]) -> pa.Array:
        arrays = [pa.array(columns[field.name], field.type) for field in struct]
        return pa.StructArray.from_arrays(arrays, fields=list(struct))

    @arrow_udf(fields)
    def derive(texts: pa.Array) -> pa.Array:
        parts = [as_struct(compute(part)) for part in batch_texts(texts)]
        return pa.concat_arrays(parts) if parts else pa.array([], struct)

    # A generator keeps later filters from running the function a second time.
    return docs.drop(*fields.names).select("*", inline(array(derive("text"))))


def batch_texts(texts: pa.Array) -> Iterator[list[str]]:
    """Whole texts in lists of about a million characters, which bounds working memory."""
    part, chars = [], 0
    for value in texts:
        part.append(value.as_py() or "")
        chars += len(part[-1])
        if chars >= _SLICE_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def _row_hash(rows: DataFrame) -> Column:
    names = (name.replace("`", "``") for name in rows.columns)
    return xxhash64(*(col(f"`{name}`").cast("string") for name in names))
