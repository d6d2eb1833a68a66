"""Spherical k-means: partition the unit sphere into cells and assign vectors to them."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_ROWS_PER_CHUNK = 1024
_SAMPLE_PAIRS = 2000


@dataclass(frozen=True)
class SphericalCells:
    """Assigns each vector to its ``probes`` nearest unit-length ``centroids``."""

    centroids: np.ndarray
    probes: int = 1

    @classmethod
    def fit(
        cls, sample: np.ndarray, num_cells: int, iterations: int = 8
    ) -> SphericalCells:
        """Run Lloyd's algorithm on pre-shuffled unit vectors. Empty cells keep their centroids."""
        model = cls(sample[:num_cells])
        for _ in range(iterations):
            sums = np.zeros_like(model.centroids)
            np.add.at(sums, model.nearest(sample)[:, 0], sample)
            model = cls(
                normalize_rows(
                    np.where(sums.any(axis=1)[:, None], sums, model.centroids)
                )
            )
        return model

    def probing_for(
        self, sample: np.ndarray, cosine: float, recall: float
    ) -> SphericalCells:
        """Return a copy with enough probes to reach ``recall`` for pairs at similarity ``cosine``.

        Recall is the fraction of pairs that share a cell. It is estimated by pairing rows of
        ``sample`` with copies rotated in random directions.
        """
        anchors = np.resize(sample[::-1], (_SAMPLE_PAIRS, sample.shape[1]))
        noise = np.random.default_rng(0).normal(size=anchors.shape)
        orthogonal = normalize_rows(
            noise - anchors * (noise * anchors).sum(axis=1, keepdims=True)
        )
        ranks = [
            np.argsort(np.argsort(-vectors @ self.centroids.T)).astype(np.int32)
            for vectors in (
                anchors,
                cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal,
            )
        ]
        required_probes = np.maximum(*ranks).min(axis=1) + 1
        return SphericalCells(
            self.centroids, int(np.quantile(required_probes, recall, method="higher"))
        )

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's nearest cells, folding it to the centroid dimension if needed."""
        vectors = fold_dimensions(vectors, self.centroids.shape[1])
        chunks = np.split(
            vectors, range(_ROWS_PER_CHUNK, len(vectors), _ROWS_PER_CHUNK)
        )
        cell_indices = (
            np.argpartition(-chunk @ self.centroids.T, self.probes - 1)
            for chunk in chunks
        )
        return np.concatenate(
            [indices[:, : self.probes].astype(np.int32) for indices in cell_indices]
        )


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row without overflow or underflow. Zero rows are left unchanged."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def fold_dimensions(vectors: np.ndarray, dim: int) -> np.ndarray:
    """Resize each row to ``dim`` dimensions by summing component i into index ``i % dim``."""
    if vectors.shape[1] == dim:
        return vectors
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % dim)))
    return padded.reshape(len(vectors), -1, dim).sum(axis=1)
