"""Deduplicate embeddings using k-means cells and tiled cosine similarity, keeping one per group.

Exact duplicates are first collapsed into one vector with a count. Each vector is assigned to a few
of its nearest cells, and a pair is only counted in the first cell it shares, so link counts can be
summed without double counting. Each tile emits one row per vector rather than one per pair.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    lit,
    mode,
    pmod,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from folhinha.llm.blocking import replicate_to_tiles
from folhinha.llm.components import connected_components, merge_roots
from folhinha.llm.frames import join_narrow
from folhinha.llm.spherical_cells import SphericalCells, normalize_rows
from folhinha.plans.lineage import materialize
from folhinha.plans.partitioning import get_shuffle_partitions, repartition_for_explode

_VALUES_PER_BATCH = 2_000_000
_SAMPLE_ROWS_PER_CELL = 16


@dataclass(frozen=True)
class EmbeddingDedup:
    """Links same-label vectors whose double-precision cosine similarity is at least ``min_cosine``.

    Cells are fitted on at most ``sample_rows`` vectors, and then every vector is assigned. Each
    probes enough cells to reach the target ``recall`` for pairs exactly at the threshold; recall
    is higher for closer pairs. Cells with more than ``tile_rows`` vectors are split into tiles and
    still compared exhaustively.
    """

    min_cosine: float = 0.93
    recall: float = 0.995
    sample_rows: int = 32_768
    tile_rows: int = 1024

    def groups(self, vectors: DataFrame) -> DataFrame:
        """Return ``(vec_id, n_links, component_id, kept)`` per ``(vec_id, embedding, label)`` row.

        ``n_links`` is the number of other rows linked directly, ``component_id`` is the smallest id
        in the connected component, and ``kept`` marks the row with that id.

        A row has no links if its label is null, or its vector is null, empty, all zeros, or has a
        null or non-finite element. Vectors of different dimensions never link. Duplicate rows link
        to each other and get the same result. ``component_id`` is null only if every id in the
        component is null. Other columns are ignored, and empty input produces empty output.
        """
        embedding = col("embedding").cast("array<double>")
        df = vectors.select("vec_id", "label", embedding.alias("embedding"))
        df = df.withColumn(
            "node", when(_is_comparable(), xxhash64("label", "embedding"))
        )
        unique_vectors = materialize(
            df.filter(col("node").isNotNull())
            .groupBy("node", "label", "embedding")
            .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies")),
            "vectors",
        )
        links = materialize(self._compare(unique_vectors), "vector-links")
        components = connected_components(links.select("node", "root").toDF("a", "b"))
        link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
        nodes = unique_vectors.join(link_counts, "node", "left").join(
            components, "node", "left"
        )
        nodes = nodes.select(
            "node",
            "first_id",
            (col("copies") - 1 + zeroifnull("partners")).alias("n_links"),
            coalesce("component", "node").alias("component"),
        )
        nodes = materialize(nodes, "vector-nodes")
        component_ids = nodes.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        results = join_narrow(df.select("vec_id", "node"), nodes, ["node"])
        results = join_narrow(
            results, materialize(component_ids, "vector-groups"), ["component"]
        )
        component_id = coalesce("component_id", "vec_id")
        return results.select(
            "vec_id",
            zeroifnull("n_links").alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(col("vec_id")).alias("kept"),
        )

    def _compare(self, unique_vectors: DataFrame) -> DataFrame:
        """Return each linked vector's link count (``partners``) and component ``root`` per tile."""
        schema = "node BIGINT, partners BIGINT, root BIGINT"
        dim = size("embedding")
        num_vectors, modal_dim = unique_vectors.agg(
            count("*"), mode(dim, deterministic=True)
        ).first()
        if not num_vectors:
            return unique_vectors.sparkSession.createDataFrame([], schema)
        cells = self._fit(unique_vectors.filter(dim == modal_dim), num_vectors)

        @arrow_udf("ARRAY<INT>")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            lengths = embeddings.value_lengths().to_numpy()
            cell_ids = np.empty((len(lengths), cells.probes), np.int32)
            for mask in (lengths == length for length in np.unique(lengths)):
                cell_ids[mask] = cells.nearest(
                    _to_normalized_matrix(embeddings.filter(mask))
                )
            return pa.array(list(cell_ids), pa.list_(pa.int32()))

        assigned = materialize(
            unique_vectors.withColumn("probed", assign_cells("embedding")),
            "vector-cells",
        )
        exploded = assigned.withColumn("centroid", explode("probed"))
        exploded = exploded.withColumn("cell", xxhash64("label", dim, "centroid"))
        min_batches = 4 * get_shuffle_partitions(unique_vectors.sparkSession)
        num_batches = max(
            min_batches, num_vectors * cells.probes * modal_dim // _VALUES_PER_BATCH
        )
        tiles = replicate_to_tiles(exploded, "node", self.tile_rows).drop(
            "label", "first_id", "cell"
        )
        tiles = tiles.withColumn("batch", pmod("tile", lit(num_batches)))

        def compare_batch(batch: pa.Table) -> pa.Table:
            return pa.concat_tables(
                _find_tile_duplicates(tile, self.min_cosine)
                for tile in _iter_tiles(batch)
            )

        return (
            repartition_for_explode(tiles, "batch")
            .groupBy("batch")
            .applyInArrow(compare_batch, schema)
        )

    def _fit(self, unique_vectors: DataFrame, num_vectors: int) -> SphericalCells:
        """Fit about ``sqrt(num_vectors)`` cells, which balances assignment and comparison costs."""
        sample_nodes = broadcast(
            unique_vectors.select("node").orderBy("node").limit(self.sample_rows)
        )
        table = (
            unique_vectors.join(sample_nodes, "node")
            .select("node", "embedding")
            .toArrow()
            .sort_by("node")
        )
        sample = _to_normalized_matrix(table["embedding"].combine_chunks())
        num_cells = max(
            min(math.isqrt(num_vectors), len(sample) // _SAMPLE_ROWS_PER_CELL), 1
        )
        # Training rows are unusually close to their centroids, so estimate recall on a holdout set.
        holdout_size = len(sample) // 4
        fitted = SphericalCells.fit(sample[holdout_size:], num_cells)
        return fitted.probing_for(
            sample[: holdout_size + 1], self.min_cosine, self.recall
        )


def _is_comparable() -> Column:
    is_finite = forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)


def _to_normalized_matrix(embeddings: pa.Array) -> np.ndarray:
    return normalize_rows(embeddings.flatten().to_numpy().reshape(len(embeddings), -1))


def _iter_tiles(batch: pa.Table) -> Iterator[pa.Table]:
    batch = batch.sort_by("tile")
    _, starts = np.unique(batch["tile"].to_numpy(), return_index=True)
    return (
        batch[start:stop] for start, stop in itertools.pairwise([*starts, len(batch)])
    )


def _find_tile_duplicates(tile: pa.Table, min_cosine: float) -> pa.Table:
    node, copies, side = (tile[name].to_numpy() for name in ("node", "copies", "side"))
    vectors = _to_normalized_matrix(tile["embedding"].combine_chunks())
    left = np.flatnonzero(side >= 0)
    right = np.flatnonzero(side <= 0)
    adjacency = vectors[left] @ vectors[right].T >= min_cosine
    if not side.any():
        adjacency = np.triu(adjacency, 1)
    if adjacency.any():
        probed = (
            tile["probed"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
        )
        earlier_centroids = np.unique(probed[probed < tile["centroid"][0].as_py()])
        for in_cell in (
            (probed == centroid).any(axis=1) for centroid in earlier_centroids
        ):
            adjacency[in_cell[left]] &= ~in_cell[right]
    rows, columns = np.nonzero(adjacency)
    src, dst = left[rows], right[columns]
    link_counts = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    nodes, node_idx = np.unique(node, return_inverse=True)
    roots = np.arange(len(nodes))
    merge_roots(roots, node_idx[src], node_idx[dst])
    result = {
        "node": node,
        "partners": link_counts.astype(np.int64),
        "root": nodes[roots[node_idx]],
    }
    return pa.table(result).filter(link_counts > 0)
