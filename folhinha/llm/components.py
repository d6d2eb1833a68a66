"""Connected components: a distributed DataFrame algorithm and a task-local NumPy union-find."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    explode,
    greatest,
    least,
)

from folhinha.llm.frames import BROADCAST_ROWS
from folhinha.plans.joins import salted_join
from folhinha.plans.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the ``(a, b)`` edges between 64-bit node IDs.

    ``component`` is the ID of one of the component's nodes. Each iteration contracts the graph by
    relabelling every node with the minimum ID among itself and its neighbours. IDs should be
    hashes or otherwise independent of the graph's topology, so that even a path graph converges in
    a logarithmic number of iterations. Each iteration is materialized, so losing an executor
    requires recomputing at most one.
    """
    edges = materialize(edges.select("a", "b").filter(col("a") != col("b")), "links")
    steps = []
    while num_edges := edges.count():
        endpoints = edges.select(explode(array("a", "b")), least("a", "b")).toDF(
            "node", "to"
        )
        node_mapping = materialize(
            endpoints.groupBy("node").agg(F.min("to").alias("component")), "merges"
        )
        steps.append((node_mapping, 2 * num_edges))
        contracted_edges = _relabel_nodes(
            _relabel_nodes(edges, "a", *steps[-1]), "b", *steps[-1]
        )
        canonical_edges = contracted_edges.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        )
        edges = materialize(
            canonical_edges.filter(col("a") != col("b")).distinct(), "links"
        )
    if not steps:
        return edges.toDF("node", "component")
    components = steps[0][0]
    for step in steps[1:]:
        components = _relabel_nodes(components, "component", *step)
    return materialize(components, "components") if steps[1:] else components


def merge_roots(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union the sets containing ``a[i]`` and ``b[i]``, updating ``roots`` in place.

    ``roots`` maps each item to the smallest index in its set.
    """
    while len(a):
        a, b = roots[a], roots[b]
        roots_differ = a != b
        a, b = a[roots_differ], b[roots_differ]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while len(a) and not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _relabel_nodes(
    df: DataFrame, column: str, node_mapping: DataFrame, max_nodes: int
) -> DataFrame:
    lookup = node_mapping.toDF(column, "merged")
    if max_nodes <= BROADCAST_ROWS:
        joined = df.join(broadcast(lookup), column, "left")
    else:
        joined = salted_join(df, lookup, [column])
    return joined.withColumn(column, coalesce("merged", column)).select(*df.columns)
