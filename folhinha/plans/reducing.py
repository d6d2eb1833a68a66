"""Deduplication and aggregation helpers that produce one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, max_by, struct

from folhinha.plans.joins import fits_broadcast
from folhinha.plans.lineage import materialize

# About 100 MB as a hash table.
_MAX_BROADCAST_IDS = 2_000_000


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``.

    Uses an aggregate rather than a window, so a skewed key shuffles only one row per input
    partition.
    """
    value_cols = [name for name in df.columns if name not in keys]
    last_row = max_by(struct(*value_cols), struct(*order_by))
    return df.groupBy(*keys).agg(last_row.alias("_last")).select(*keys, "_last.*")


def deduplicate_by_id(df: DataFrame, id_col: str) -> DataFrame:
    """Return one row per ID, assuming rows with the same ID are exact duplicates.

    Only the ID column is shuffled first. If the duplicate IDs are few enough to broadcast, only
    their rows are shuffled in full. Small inputs skip this extra pass, as it is not worth the cost.
    """
    if fits_broadcast(df):
        return df.distinct()
    counts = df.groupBy(id_col).count()
    duplicate_ids = materialize(
        counts.filter(col("count") > 1).select(id_col), "repeated-ids"
    )
    if duplicate_ids.count() > _MAX_BROADCAST_IDS:
        return df.distinct()
    unique, duplicates = (
        df.join(broadcast(duplicate_ids), id_col, how) for how in ("anti", "semi")
    )
    return unique.unionByName(duplicates.distinct()).select(*df.columns)


def merge_aggregates(
    existing: DataFrame,
    increments: DataFrame,
    keys: Sequence[str],
    least: Sequence[str] = (),
    greatest: Sequence[str] = (),
) -> DataFrame:
    """Merge ``increments`` into the ``existing`` aggregates, returning one row per key.

    Columns in ``least`` take the minimum, those in ``greatest`` the maximum, and the rest the sum.
    """

    def build_aggregate(name: str) -> Column:
        return (F.min if name in least else F.max if name in greatest else F.sum)(
            name
        ).alias(name)

    aggregates = (
        build_aggregate(name) for name in existing.columns if name not in keys
    )
    return existing.unionByName(increments).groupBy(*keys).agg(*aggregates)
