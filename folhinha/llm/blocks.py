"""Serialize arrays into compressed blocks keyed by shard for efficient shuffling.

Shuffling and sorting one row per token processes several times the size of the corpus. One row
per map task and shard costs about as much as shuffling the text itself.
"""

from __future__ import annotations

import itertools
import marshal
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard

BLOCK_SCHEMA = "shard INT, block BINARY"

_SMALL_ARRAY_THRESHOLD = 512


def serialize_blocks(blocks: Iterable[tuple[int, dict]]) -> pa.Table:
    """Serialize (shard, dict of arrays or scalars) pairs into a table with ``BLOCK_SCHEMA``.

    Arrays are split into byte planes before compression: the first byte of every value, then the
    second, and so on. Small or sorted numbers vary in few planes, so the rest compress very well.
    """
    compressor = zstandard.ZstdCompressor(level=1)

    def compress_array(values: np.ndarray) -> tuple:
        planes = values.ravel().view(np.uint8).reshape(-1, values.itemsize).T
        parts = planes if values.size > _SMALL_ARRAY_THRESHOLD else [planes]
        return (
            values.dtype.str,
            values.shape,
            [compressor.compress(p.tobytes()) for p in parts],
        )

    rows = []
    for shard, arrays in blocks:
        block = {
            name: compress_array(np.asarray(values)) for name, values in arrays.items()
        }
        rows.append({"shard": shard, "block": marshal.dumps(block)})
    return pa.Table.from_pylist(
        rows, pa.schema({"shard": pa.int32(), "block": pa.binary()})
    )


def deserialize_blocks(table: pa.Table) -> list[dict]:
    """Deserialize the dictionaries written by ``serialize_blocks`` earlier in the same job."""
    decompressor = zstandard.ZstdDecompressor()

    def decompress_array(dtype: str, shape: tuple, parts: list[bytes]) -> np.ndarray:
        planes = np.frombuffer(b"".join(map(decompressor.decompress, parts)), np.uint8)
        return (
            planes.reshape(np.dtype(dtype).itemsize, -1)
            .T.copy()
            .view(dtype)
            .reshape(shape)[()]
        )

    blocks = (marshal.loads(block.as_buffer()) for block in table["block"])
    return [
        {name: decompress_array(*array) for name, array in block.items()}
        for block in blocks
    ]


def group_indices_by_shard(
    shard_ids: np.ndarray, num_shards: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct shard in ``shard_ids`` with its indices in ascending order."""
    shard_ids = shard_ids.astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(np.diff(shard_ids[order].astype(np.int64), prepend=-1))
    for start, stop in itertools.pairwise([*starts, len(order)]):
        yield int(shard_ids[order[start]]), order[start:stop]


def downcast_counts(counts: np.ndarray) -> np.ndarray:
    """Cast counts to the smallest unsigned dtype that can hold them."""
    return counts.astype(np.min_scalar_type(int(counts.max(initial=0))))
