"""Exactly-once writes from a stream to a saved table, no matter how late duplicates arrive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, pmod, shiftright
from pyspark.sql.streaming import DataStreamWriter

from folhinha.plans.lineage import cached
from folhinha.sources.saved_table import StagedChange, SavedTable

# IDs increase over time, so a batch spans few ranges. Ranges wrap modulo the partition count.
_RANGE_BITS = 24
_RANGE_PARTITIONS = 4096


def seen_ids_table(table: SavedTable) -> SavedTable:
    """Return the side table of record IDs already applied to ``table``, partitioned by ID range."""
    return table.side_table(
        "seen_ids", "id BIGINT, id_range BIGINT", partition_by="id_range"
    )


def apply_exactly_once(
    feed: DataFrame,
    id_col: str,
    table: SavedTable,
    write_batch: Callable[[DataFrame, StagedChange], object],
) -> DataStreamWriter:
    """Deduplicate ``feed`` and call ``write_batch`` to stage changes for each batch's new records.

    Records with the same ID must be exact duplicates. New IDs are committed together with the
    changes to ``table``, so no record is lost or applied twice, wherever a job fails and whichever
    checkpoint it resumes from. Without a watermark, a streaming ``dropDuplicates`` would instead
    keep every ID in memory indefinitely.
    """
    seen_table = seen_ids_table(table)
    id_range = shiftright(id_col, _RANGE_BITS)
    cols = col(id_col).alias("id"), pmod(id_range, lit(_RANGE_PARTITIONS)).alias(
        "id_range"
    )

    def process_batch(raw_batch: DataFrame, _: int) -> None:
        # Deduplicate on the join key so that the anti-join needs no second shuffle.
        with cached(raw_batch.dropDuplicates([id_col])) as batch:
            seen = seen_table.read(near=batch.select(*cols)).select(
                col("id").alias(id_col)
            )
            with cached(
                batch.join(seen, id_col, "left_anti")
            ) as unseen, table.change() as change:
                change.append(seen_table, unseen.select(*cols))
                write_batch(unseen, change)

    return feed.writeStream.foreachBatch(process_batch)
