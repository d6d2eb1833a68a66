"""Value inheritance and roll-ups over a unit hierarchy that may be very deep or contain cycles.

A full transitive closure takes space quadratic in the depth, and traversing one edge at a time
takes one job per hop. Instead, each unit stores a few short paths: its first 16 ancestors, then 16
at a stride of 16, then 16 at a stride of 256. Every distance is a unique sum of these strides, so
one join per level reaches each ancestor exactly once, and rows are re-aggregated after each join.
Trees no deeper than 16 need a single level.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    coalesce,
    col,
    explode,
    least,
    lit,
    posexplode,
    when,
)

from folhinha.plans.joins import fits_broadcast, lookup_join, salted_join
from folhinha.plans.lineage import materialize
from folhinha.plans.partitioning import repartition_for_explode
from folhinha.plans.reducing import last_per_key

_DOUBLING_STEPS = 4
PATH_LENGTH = 2**_DOUBLING_STEPS


@dataclass(frozen=True, eq=False)
class UnitHierarchy:
    """The hierarchy of units in ``specs``, linked by ``parent_id``.

    A unit's ancestor chain is the unit itself, its parent, and so on. It ends at a parent that is
    null, has no spec or is already in the chain.
    """

    specs: DataFrame

    def inherit(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Return, for each unit and ``by`` key, the row of the nearest unit in its ancestor chain.

        ``df`` must be unique on ``calendar_id`` and ``by``. The result adds ``depth`` and
        ``source_calendar_id``: the distance to the source unit and that unit's id.
        """
        result = df.withColumns(
            {"source_calendar_id": col("calendar_id"), "depth": lit(0)}
        )
        for level, paths in enumerate(self._levels):
            ancestors = posexplode("path").alias("step", "ancestor_id")
            unit_ancestors = repartition_for_explode(paths, "calendar_id").select(
                "calendar_id", ancestors
            )
            ancestor_rows = result.withColumnRenamed("calendar_id", "ancestor_id")
            candidates = (
                lookup_join(unit_ancestors, ancestor_rows, ["ancestor_id"], "inner")
                .withColumn("depth", col("depth") + col("step") * PATH_LENGTH**level)
                .drop("step", "ancestor_id")
            )
            result = last_per_key(candidates, ["calendar_id", *by], [-col("depth")])
            if level + 1 < len(self._levels):
                result = materialize(result, "inherited")
        return result.withColumn("depth", col("depth").cast("int"))

    def roll_up(self, df: DataFrame, by: Sequence[str]) -> DataFrame:
        """Sum the rows of each unit and all its descendants, per ``by`` key.

        ``df`` must be unique on ``calendar_id`` and ``by``. All its other columns are treated as
        measures.
        """
        if len(self._levels) == 1:
            return _sum_along_paths(self._levels, df, by)
        # Long strides could traverse a cycle twice. All members of a cycle share their descendants,
        # so collapse each cycle into one root, then copy its totals to every member.
        heads = _find_cycle_heads(self._links)
        collapsed = _sum_by(_collapse_cycles(df, "calendar_id", heads), by)
        edges = _collapse_cycles(
            _collapse_cycles(self._links, "calendar_id", heads), "next_id", heads
        )
        forest = materialize(edges.distinct(), "unit-forest")
        totals = _sum_along_paths(_build_path_levels(forest), collapsed, by)
        member_totals = heads.join(
            totals.withColumnRenamed("calendar_id", "head_id"), "head_id"
        )
        non_head_totals = member_totals.filter(col("member_id") != col("head_id")).drop(
            "head_id"
        )
        return totals.unionByName(
            non_head_totals.withColumnRenamed("member_id", "calendar_id")
        )

    @cached_property
    def _links(self) -> DataFrame:
        return self.specs.select("calendar_id", col("parent_id").alias("next_id"))

    @cached_property
    def _levels(self) -> list[DataFrame]:
        return _build_path_levels(self._links)


def _build_path_levels(edges: DataFrame) -> list[DataFrame]:
    """Build levels of paths with increasing strides until they cover every ancestor chain."""
    levels = [materialize(_build_paths(edges), "unit-paths")]
    num_unfinished = _count_unfinished_paths(levels[0])
    # Paths on a cycle may never terminate, so stop at this upper bound on chain length.
    max_chain_length = num_unfinished + PATH_LENGTH
    while num_unfinished and PATH_LENGTH ** len(levels) < max_chain_length:
        levels.append(materialize(_build_paths(levels[-1]), "unit-paths"))
        num_unfinished = _count_unfinished_paths(levels[-1])
    return levels


def _build_paths(edges: DataFrame) -> DataFrame:
    """Build each unit's ``path`` of up to 16 distinct units, advancing ``next_id`` past its end."""
    paths = edges.select("calendar_id", array("calendar_id").alias("path"), "next_id")
    can_broadcast = fits_broadcast(edges)
    for _ in range(_DOUBLING_STEPS):
        paths = paths if can_broadcast else materialize(paths, "unit-walk")
        right = paths.toDF("ahead_id", "onward", "beyond_id")
        # A finished path joins to itself, a no-op that avoids skew on null join keys.
        left = paths.withColumn("ahead_id", coalesce("next_id", "calendar_id"))
        # Units under the same ancestor share a join key, so salt the join for large trees.
        keys = ["ahead_id"]
        joined = (
            left.join(right, keys, "left")
            if can_broadcast
            else salted_join(left, right, keys)
        )
        paths = joined.select(
            "calendar_id",
            array_union("path", coalesce("onward", "path")).alias("path"),
            col("beyond_id").alias("next_id"),
        )
    is_unvisited = ~array_contains("path", col("next_id"))
    return paths.withColumn("next_id", when(is_unvisited, col("next_id")))


def _count_unfinished_paths(paths: DataFrame) -> int:
    return paths.filter(col("next_id").isNotNull()).count()


def _find_cycle_heads(edges: DataFrame) -> DataFrame:
    """Map each unit on a cycle (``member_id``) to the lowest id in that cycle (``head_id``).

    Uses pointer jumping: each pass doubles the hop count and drops units whose chain has ended.
    Once the hop count exceeds the number of remaining units, every pointer targets a cycle member.
    """
    pointers = edges.withColumn("lowest_id", col("calendar_id"))
    hops = 1
    while hops <= pointers.count():
        successors = pointers.toDF("next_id", "beyond_id", "lowest_ahead")
        next_pointers = lookup_join(pointers, successors, ["next_id"], "inner").select(
            "calendar_id",
            col("beyond_id").alias("next_id"),
            least("lowest_id", "lowest_ahead").alias("lowest_id"),
        )
        pointers = materialize(next_pointers, "unit-walk")
        hops = 2 * hops
    target_ids = pointers.select(col("next_id").alias("calendar_id")).distinct()
    cycle_members = pointers.join(target_ids, "calendar_id", "left_semi")
    return cycle_members.select("calendar_id", "lowest_id").toDF("member_id", "head_id")


def _collapse_cycles(df: DataFrame, id_col: str, heads: DataFrame) -> DataFrame:
    """Replace each cycle member in ``id_col`` with the head of its cycle."""
    joined = lookup_join(df, heads.withColumnRenamed("member_id", id_col), [id_col])
    return joined.withColumn(id_col, coalesce("head_id", id_col)).select(*df.columns)


def _sum_along_paths(
    levels: Sequence[DataFrame], df: DataFrame, by: Sequence[str]
) -> DataFrame:
    for paths in levels:
        with_paths = df.join(paths.select("calendar_id", "path"), "calendar_id")
        df = _sum_by(
            with_paths.withColumn("calendar_id", explode("path")).drop("path"), by
        )
    return df


def _sum_by(df: DataFrame, by: Sequence[str]) -> DataFrame:
    measures = [name for name in df.columns if name not in ("calendar_id", *by)]
    return df.groupBy("calendar_id", *by).agg(
        *(F.sum(name).alias(name) for name in measures)
    )
