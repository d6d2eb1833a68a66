"""Near-duplicate document detection using SimHash and a segment-popcount embedding.

Each fingerprint is split into segments, and the popcount of each segment becomes one coordinate of
a point. Flipping a bit changes one coordinate by 1, so the Manhattan distance between two points is
a lower bound on the Hamming distance between their fingerprints.

The range join buckets the points using several grids. Each pair of adjacent values on an axis has
a candidate cell boundary, and these boundaries are partitioned into sets. A path of r steps crosses
boundaries from at most r sets, and each grid omits one combination of r sets, so points within
distance r share a cell in at least one grid. Candidate pairs in each cell are filtered by the
Manhattan bound and then by exact Hamming distance.
"""

from __future__ import annotations

import itertools
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from folhinha.llm.blocking import long_literal, pigeonhole_masks, replicate_to_tiles
from folhinha.llm.components import connected_components, merge_roots
from folhinha.llm.frames import (
    document_key,
    join_narrow,
    deduplicate_by_key,
    with_text_columns,
)
from folhinha.llm.words import whitespace_tokens
from folhinha.plans.lineage import materialize
from folhinha.plans.partitioning import get_shuffle_partitions, repartition_for_explode

_ROWS_PER_BATCH = 100_000
_HASHES_PER_CHUNK = 50_000


@dataclass(frozen=True)
class SimHashDedup:
    """Links documents whose fingerprints are within a Hamming distance of ``max_bits``.

    ``segment_bits`` (2, 4 or 8) and ``tile_rows`` affect only performance. Shorter segments give a
    tighter bound, and cells with more than ``tile_rows`` fingerprints are compared in tiles.
    """

    shingle_words: int = 3
    max_bits: int = 3
    seed: int = 42
    segment_bits: int = 2
    tile_rows: int = 1024

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8) or self.shingle_words < 1:
            raise ValueError(
                "segments have 2, 4 or 8 bits, and shingles at least one word"
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``(doc_id, fingerprint, component_id)`` for each ``(doc_id, text)`` row.

        ``component_id`` is the smallest ``doc_id`` in the row's connected component. Null and
        empty texts have fingerprint 0 and are matched normally. Duplicate rows are preserved.
        Rows with a null id are also matched, but ``component_id`` is null only if every id in the
        component is null. Other columns are ignored, and empty input produces empty output.
        """
        return self._grouped(docs).select(
            "document.doc_id", "fingerprint", col("keeper.doc_id").alias("component_id")
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each near-duplicate group, with all its columns."""
        representatives = self._grouped(docs).filter(col("document") == col("keeper"))
        keyed = docs.select(document_key().alias("document"), struct("*").alias("row"))
        retained = keyed.join(
            representatives.select("document"), "document", "left_semi"
        )
        return deduplicate_by_key(retained, "document").select("row.*")

    def fingerprint(self, text: str) -> int:
        """Return the signed 64-bit SimHash: bits set in over half of the XXH64 shingle hashes.

        A text shorter than a shingle is treated as a single shingle. A text without words gives 0.
        """
        words = whitespace_tokens(text)
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_size)))
        )
        hashes = map(xxhash.xxh64_intdigest, shingles, itertools.repeat(self.seed))
        hash_bytes = np.fromiter(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hash_bytes), _HASHES_PER_CHUNK):
            bits = np.unpackbits(hash_bytes[start : start + _HASHES_PER_CHUNK]).reshape(
                -1, 64
            )
            bit_counts += bits.sum(axis=0, dtype=np.uint16)
        return int(np.packbits(2 * bit_counts > len(hash_bytes)).view("<i8")[0])

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges ``(a, b)`` spanning the near-duplicate components of distinct fingerprints.

        Each batch of tiles emits a spanning forest of its matching pairs, so a cluster of near
        duplicates produces about as many edges as it has members.
        """
        num_fingerprints = fingerprints.count()
        grid_masks = pigeonhole_masks(
            self.max_bits, num_fingerprints, self._wall_sets, self._point_entropy()
        )
        cell_keys = [
            xxhash64(lit(grid_id), col("point").bitwiseAND(long_literal(mask)))
            for grid_id, mask in enumerate(grid_masks)
        ]
        points = fingerprints.select(
            "fingerprint", self.embed(col("fingerprint")).alias("point")
        )
        bucketed = points.withColumn("cell", explode(array(*cell_keys)))
        min_batches = 4 * get_shuffle_partitions(fingerprints.sparkSession)
        num_batches = max(
            min_batches, num_fingerprints * len(grid_masks) // _ROWS_PER_BATCH
        )
        tiles = replicate_to_tiles(bucketed, "fingerprint", self.tile_rows).select(
            "fingerprint",
            "point",
            "tile",
            "side",
            pmod("tile", lit(num_batches)).alias("batch"),
        )

        def link_batch(batch: pa.Table) -> pa.Table:
            return _spanning_links(batch, self.max_bits)

        return (
            repartition_for_explode(tiles, "batch")
            .groupBy("batch")
            .applyInArrow(link_batch, "a BIGINT, b BIGINT")
        )

    def embed(self, fingerprint: Column) -> Column:
        """Replace each segment of the fingerprint with its popcount, encoded in unary.

        Bit k of a segment is set if its popcount exceeds k. The Manhattan distance between two
        points therefore equals the Hamming distance between their encodings.
        """
        width = self.segment_bits
        low_bit_mask = sum(1 << bit for bit in range(0, 32, width))
        point = lit(0).cast("long")
        # Process 32 bits at a time so that sums cannot overflow into the sign bit.
        for offset in (0, 32):
            shifted = (
                shiftrightunsigned(fingerprint, offset + bit) for bit in range(width)
            )
            popcounts = sum(bits.bitwiseAND(low_bit_mask) for bits in shifted)
            for threshold in range(width):
                biased_counts = popcounts + low_bit_mask * (
                    2 ** (width - 1) - 1 - threshold
                )
                above_threshold = shiftrightunsigned(
                    biased_counts, width - 1
                ).bitwiseAND(low_bit_mask)
                point = point.bitwiseOR(shiftleft(above_threshold, offset + threshold))
        return point

    def _grouped(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``document`` key, ``fingerprint`` and representative (``keeper``)."""
        fingerprinted = with_text_columns(
            docs.select("doc_id", "text"),
            lambda texts: {"fingerprint": [self.fingerprint(text) for text in texts]},
            "fingerprint BIGINT",
        )
        keyed = fingerprinted.select(document_key().alias("document"), "fingerprint")
        doc_fingerprints = materialize(keyed, "fingerprints")
        sort_key = struct(col("document.doc_id").isNull().alias("nameless"), "document")
        first_docs = doc_fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first")
        )
        distinct = materialize(first_docs, "distinct-fingerprints")
        components = connected_components(self.links(distinct)).toDF(
            "fingerprint", "component"
        )

        def with_component(df: DataFrame) -> DataFrame:
            joined = join_narrow(df, components, ["fingerprint"])
            return joined.withColumn("component", coalesce("component", "fingerprint"))

        representative = F.min("first")["document"].alias("keeper")
        representatives = materialize(
            with_component(distinct).groupBy("component").agg(representative), "keepers"
        )
        return join_narrow(
            with_component(doc_fingerprints), representatives, ["component"], "inner"
        )

    def _wall_sets(self, num_sets: int) -> list[int]:
        """Assign cell boundaries to bitmasks round-robin, shifting the start by one per axis."""
        masks = [0] * num_sets
        for bit in range(64):
            axis, boundary = divmod(bit, self.segment_bits)
            masks[(axis + boundary) % num_sets] |= 1 << bit
        return masks

    def _point_entropy(self) -> float:
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )
        return -math.log2(collision_prob) * 64 / self.segment_bits


def _spanning_links(batch: pa.Table, max_bits: int) -> pa.Table:
    """Build a spanning forest by comparing rows at offsets 1, 2, ... within all tiles at once."""
    batch = batch.sort_by("tile")
    tile = batch["tile"].to_numpy()
    side = batch["side"].to_numpy()
    points, fingerprints = (
        batch[name].to_numpy().view(np.uint64) for name in ("point", "fingerprint")
    )
    nodes, node_indices = np.unique(fingerprints.view(np.int64), return_inverse=True)
    roots = np.arange(len(nodes))
    tile_end = np.searchsorted(tile, tile, side="right")
    rows = np.arange(len(tile))
    for offset in itertools.count(1):
        rows = rows[rows + offset < tile_end[rows]]
        if not len(rows):
            break
        matches = rows[
            np.bitwise_count(points[rows] ^ points[rows + offset]) <= max_bits
        ]
        matches = matches[side[matches] + side[matches + offset] == 0]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + offset])
            <= max_bits
        ]
        merge_roots(roots, node_indices[matches], node_indices[matches + offset])
    non_root = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[roots[non_root]], "b": nodes[non_root]})
