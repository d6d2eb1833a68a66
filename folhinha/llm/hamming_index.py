"""Sliding-window SimHash and a multi-index for exact Hamming radius search."""

from __future__ import annotations

import numpy as np

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


class RollingSimHash:
    """Computes the SimHash of any window of a hash sequence from prefix sums of its bit counts.

    Counts are packed into narrow lanes of 64-bit words. Overflow between lanes cancels out when
    prefix sums are subtracted, provided the counts for ``max_window_size`` hashes fit in one lane.
    """

    def __init__(self, hashes: np.ndarray, max_window_size: int) -> None:
        self._lane = np.min_scalar_type(max_window_size)
        bits = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .astype(self._lane, copy=False)
        )
        self._totals = np.cumulative_sum(
            bits.view(np.uint64), axis=0, include_initial=True
        )

    def sliding(self, size: int) -> np.ndarray:
        """Return the SimHash (bitwise majority) of each sliding window of ``size`` hashes."""
        counts = (self._totals[size:] - self._totals[:-size]).view(self._lane)
        return np.packbits(counts > size // 2).view(np.uint64)

    def adjoining(self, sizes: np.ndarray) -> np.ndarray:
        """Return the SimHashes of consecutive, non-overlapping windows of the given sizes."""
        prefix_sums = self._totals[np.cumulative_sum(sizes, include_initial=True)]
        counts = np.diff(prefix_sums, axis=0).view(self._lane)
        return np.packbits(counts > sizes[:, None] // 2).view(np.uint64)


def fingerprint(hashes: np.ndarray) -> np.uint64:
    """Return the SimHash of a non-empty array of hashes."""
    return RollingSimHash(hashes, len(hashes)).sliding(len(hashes))[0]


def fingerprints(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Return the ``fingerprint`` of each hash array in a non-empty list."""
    sizes = [len(hashes) for hashes in hash_arrays]
    return RollingSimHash(np.concatenate(hash_arrays), max(sizes)).adjoining(
        np.array(sizes)
    )


class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) over four blocks of 16 bits.

    The radius is split across blocks so that any two codes within it are within the per-block
    radius in at least one block. Each code is indexed under all block values within that radius,
    so an exact search takes one lookup per block. A ``compact`` index, suited to many codes and few
    queries, stores each code once per block and probes all those values at query time instead.
    """

    def __init__(self, codes: np.ndarray, radius: int, compact: bool = False) -> None:
        self._codes = codes
        self._radius = radius
        self._tables = []
        values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
        for block in range(min(_BLOCKS, radius + 1)):
            flip_masks = values[np.bitwise_count(values) <= (radius - block) // _BLOCKS]
            probe_masks, flip_masks = (
                (flip_masks, values[:1]) if compact else (None, flip_masks)
            )
            keys = (codes.view(np.uint16)[block::_BLOCKS, None] ^ flip_masks).ravel()
            bucket_sizes = np.bincount(keys, minlength=_BLOCK_VALUES)
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            offsets = np.cumulative_sum(
                bucket_sizes, include_initial=True, dtype=np.int32
            )
            self._tables.append((bucket_sizes > 0, offsets, entries, probe_masks))

    def search(self, queries: np.ndarray) -> set[tuple[int, int]]:
        """Return all ``(query index, code index)`` pairs within the Hamming radius."""
        matches = set()
        for block, (occupied, offsets, entries, probe_masks) in enumerate(self._tables):
            keys = queries.view(np.uint16)[block::_BLOCKS].astype(np.intp)
            if probe_masks is not None:
                keys = (keys[:, None] ^ probe_masks.astype(np.intp)).ravel()
            (query_idx,) = occupied.take(keys).nonzero()
            keys = keys.take(query_idx)
            if probe_masks is not None:
                query_idx //= len(probe_masks)
            cursor = offsets.take(keys)
            end = offsets[1:].take(keys)
            while len(query_idx):
                code_idx = entries.take(cursor)
                distance = np.bitwise_count(
                    queries.take(query_idx) ^ self._codes.take(code_idx)
                )
                (hits,) = (distance <= self._radius).nonzero()
                if len(hits):
                    matches.update(
                        zip(query_idx[hits].tolist(), code_idx[hits].tolist())
                    )
                cursor += 1
                (active,) = (cursor < end).nonzero()
                query_idx = query_idx.take(active)
                cursor = cursor.take(active)
                end = end.take(active)
        return matches
