"""Blocking strategies for similarity joins that avoid comparing all pairs in a single task."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    xxhash64,
)

from folhinha.llm.frames import join_narrow
from folhinha.plans.lineage import materialize

# Shuffling and sorting a row costs about as much as this many comparisons of 64-bit codes.
_COMPARISONS_PER_ROW = 100
_MAX_EXTRA_BLOCKS = 6


def to_signed_int64(bits: int) -> int:
    """Reinterpret a bit pattern as a signed 64-bit integer."""
    return bits - (1 << 64) if bits >> 63 else bits


def long_literal(bits: int) -> Column:
    """Return a BIGINT literal with the given bit pattern."""
    return lit(to_signed_int64(bits)).cast("long")


def pigeonhole_masks(
    radius: int,
    num_rows: int,
    split_bits: Callable[[int], Sequence[int]],
    entropy: float = 64,
) -> list[int]:
    """Return bit masks such that codes within Hamming distance ``radius`` match on at least one.

    ``split_bits(n)`` partitions the 64 bits into n blocks. The differing bits affect at most
    ``radius`` blocks, and each mask excludes one combination of that many blocks. More blocks
    mean more masks but smaller buckets, so the block count is chosen from ``num_rows`` and the
    ``entropy`` of a code in bits. It affects only the cost of a join, not its result.
    """

    def estimate_cost(num_blocks: int) -> float:
        rows_per_bucket = num_rows / 2 ** (entropy * (num_blocks - radius) / num_blocks)
        return math.comb(num_blocks, radius) * (_COMPARISONS_PER_ROW + rows_per_bucket)

    if not 0 <= radius < 32:
        raise ValueError("the bit distance must be between 0 and 31")
    num_blocks = min(
        range(radius + 1, radius + 1 + _MAX_EXTRA_BLOCKS), key=estimate_cost
    )
    return [
        sum(block_masks)
        for block_masks in itertools.combinations(
            split_bits(num_blocks), num_blocks - radius
        )
    ]


def with_chunks(df: DataFrame, id_column: str, chunk_size: int) -> DataFrame:
    """Hash-partition each ``cell`` into ``pieces`` chunks of about ``chunk_size`` rows.

    The ``piece`` column holds each row's chunk index.
    """
    chunk_counts = df.groupBy("cell").agg(
        ceil(count("*") / chunk_size).cast("int").alias("pieces")
    )
    oversized_cells = materialize(
        chunk_counts.filter(col("pieces") > 1), "crowded-cells"
    )
    return (
        join_narrow(df, oversized_cells, ["cell"])
        .withColumn("pieces", coalesce("pieces", lit(1)))
        .withColumn("piece", pmod(xxhash64(id_column), col("pieces")).cast("int"))
    )


def replicate_to_tiles(df: DataFrame, id_column: str, chunk_size: int) -> DataFrame:
    """Replicate rows into bounded-size tiles so each pair in a ``cell`` is compared exactly once.

    A ``tile`` holds either one chunk of a cell, with ``side`` 0, or two chunks, with sides 1 and
    -1. Two rows in a tile should be compared only if their sides sum to 0.
    """
    chunk = col("piece")
    other_chunk = col("other")
    return (
        with_chunks(df, id_column, chunk_size)
        .withColumn("other", explode(sequence(lit(0), col("pieces") - 1)))
        .withColumn(
            "tile",
            xxhash64("cell", least(chunk, other_chunk), greatest(chunk, other_chunk)),
        )
        .withColumn("side", signum(other_chunk - chunk).cast("tinyint"))
        .drop("pieces", "piece", "other")
    )
