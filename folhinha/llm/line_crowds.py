"""Matching within dense groups of similar lines, such as all lines that quote the same passage.

Most pairs in a dense group (the ``crowd`` column) are candidates that only edit distance can rule
out. Materializing those pairs and joining both lines to each would shuffle data quadratic in the
group size. Instead, lines are partitioned into tiles and compared in the join condition, so tasks
emit only matches. The number of comparisons is still quadratic in the lines that remain unlinked.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from folhinha.plans.partitioning import get_shuffle_partitions, repartition_for_explode

_DENSE_BAND_THRESHOLD = 8
_MIN_CHUNK_SIZE = 24


def assign_dense_groups(bands: DataFrame) -> DataFrame:
    """Return ``(variant, crowd)`` for lines in a dense band. Grouping affects cost, not results.

    Each line is assigned to the most central line it shares a dense band with: the one with the
    largest total band size. That line contains most of the content the others have in common.
    """
    total_band_size = (
        F.sum("lines").over(Window.partitionBy("variant")).alias("fullness")
    )
    dense_bands = bands.filter(col("lines") > _DENSE_BAND_THRESHOLD)
    centres = (
        dense_bands.select("band", "variant", total_band_size)
        .groupBy("band")
        .agg(F.max(struct("fullness", "variant")).alias("centre"))
    )
    # Hash the group id so that it does not collide with a component id.
    group_id = xxhash64(F.max("centre")).alias("crowd")
    return (
        dense_bands.join(centres.hint("merge"), "band").groupBy("variant").agg(group_id)
    )


def filter_multi_component_groups(members: DataFrame) -> DataFrame:
    """Return the members of each ``crowd`` that spans more than one ``component``.

    Adds ``members`` (the group size), ``outsiders`` (the number of members outside its largest
    component) and ``inside`` (whether this member belongs to the largest component).
    """
    group_stats = (
        members.groupBy("crowd", "component")
        .count()
        .groupBy("crowd")
        .agg(
            F.sum("count").alias("members"),
            F.max(struct("count", "component")).alias("most"),
        )
        .withColumn("outsiders", col("members") - col("most.count"))
        .filter(col("outsiders") > 0)
    )
    return (
        members.join(group_stats.hint("merge"), "crowd")
        .withColumn("inside", col("component") == col("most.component"))
        .drop("most")
    )


def find_links_within_groups(
    members: DataFrame, is_match: Column, max_chunk_size: int
) -> DataFrame:
    """Return component pairs ``(a, b)`` whose lines ``one`` and ``other`` satisfy ``is_match``.

    Expects groups from ``filter_multi_component_groups``. Each line outside a group's largest
    component is paired with each member in exactly one tile, which holds at most roughly
    ``max_chunk_size`` rows per side. The largest component is never compared with itself.
    """
    target_chunks = math.isqrt(get_shuffle_partitions(members.sparkSession)) + 1

    def count_chunks(count_col: str) -> Column:
        min_chunks = least(ceil(col(count_col) / _MIN_CHUNK_SIZE), lit(target_chunks))
        return greatest(min_chunks, ceil(col(count_col) / max_chunk_size))

    def assign_tiles(
        df: DataFrame, side: str, count_col: str, other_count_col: str
    ) -> DataFrame:
        chunked = df.select(
            "crowd",
            struct(*df.drop("crowd", count_col, other_count_col).columns).alias(side),
            pmod("variant", count_chunks(count_col)).alias(f"{count_col}_piece"),
            explode(sequence(lit(0), count_chunks(other_count_col) - 1)).alias(
                f"{other_count_col}_piece"
            ),
        )
        tile_key = xxhash64("crowd", "outsiders_piece", "members_piece").alias(
            f"{side}_tile"
        )
        return repartition_for_explode(chunked.select(tile_key, side), f"{side}_tile")

    left = assign_tiles(members.filter(~col("inside")), "one", "outsiders", "members")
    right = assign_tiles(members, "other", "members", "outsiders")
    should_compare = col("other.inside") | (
        col("one.component") < col("other.component")
    )
    # As a filter, ``is_match`` might not be pushed into the join, which would then emit every pair.
    join_condition = (col("one_tile") == col("other_tile")) & when(
        should_compare, is_match
    )
    return (
        left.join(right.hint("merge"), join_condition)
        .select(col("one.component").alias("a"), col("other.component").alias("b"))
        .distinct()
    )
