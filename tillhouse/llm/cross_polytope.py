"""Cross-polytope locality-sensitive hashing (LSH) with multiprobe queries (Andoni et al., 2015)."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3
_VALUES_PER_BATCH = 1 << 17


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal fast Walsh-Hadamard transform to columns of power-of-2 length."""
    size = len(columns)
    for level in range(size.bit_length() - 1):
        halves = columns.reshape(1 << level, 2, -1)
        columns = np.stack(
            (halves[:, 0] + halves[:, 1], halves[:, 0] - halves[:, 1]), axis=1
        )
    return columns.reshape(size, -1) / size**0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """LSH for maximum inner product search: `tables` hash functions of `2 ** bits` buckets each.

    Each function pseudo-rotates a unit vector with random sign flips and Hadamard transforms, then
    selects the nearest signed axis. Codes from several rotations are concatenated to fill `bits`;
    the last rotation may use fewer axes. Bucket ids are unique across tables.
    """

    dimension: int
    longest: float
    tables: int
    bits: int
    seed: int

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each indexed vector in each table.

        An extra coordinate pads every vector to the maximum norm, `longest`. Queries are 0 in that
        coordinate, so the largest inner product has the smallest angle (Neyshabur and Srebro, 2015).
        """
        scaled = vectors / self.longest
        extra_coord = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return self._nearest(np.column_stack((scaled, extra_coord)), 1)

    def probes(self, queries: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the `num_probes` highest-scoring buckets per table for each query."""
        norms = np.linalg.norm(queries, axis=1, keepdims=True)
        return self._nearest(queries / np.where(norms > 0, norms, 1), num_probes)

    @property
    def _size(self) -> int:
        return 1 << self.dimension.bit_length()

    def _nearest(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        num_probes = min(num_probes, 1 << self.bits)
        bucket_ids = np.empty((len(unit_vectors), self.tables, num_probes), np.int64)
        batch_size = max(1, _VALUES_PER_BATCH // (self._size * num_probes))
        for start in range(0, len(unit_vectors), batch_size):
            batch = unit_vectors[start : start + batch_size]
            for table in range(self.tables):
                codes = np.full((len(batch), 1), table)
                scores = np.zeros((len(batch), 1), np.float32)
                for projections in self._signed_axes(batch, table):
                    width = projections.shape[1]
                    scores = (scores[:, :, None] + projections[:, None, :]).reshape(
                        len(batch), -1
                    )
                    k = min(num_probes, scores.shape[1])
                    top_k = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                    codes = (
                        np.take_along_axis(codes, top_k // width, axis=1) * width
                        + top_k % width
                    )
                    scores = np.take_along_axis(scores, top_k, axis=1)
                bucket_ids[start : start + batch_size, table] = codes
        return bucket_ids.reshape(len(unit_vectors), self.tables * num_probes)

    def _signed_axes(
        self, unit_vectors: np.ndarray, table: int
    ) -> Iterator[np.ndarray]:
        """Yield the vectors' projections onto the signed axes for each of the table's rotations."""
        rng = np.random.default_rng((self.seed, table))
        padded = np.pad(
            unit_vectors.T.astype(np.float32),
            ((0, self._size - unit_vectors.shape[1]), (0, 0)),
        )
        for bits_left in range(self.bits, 0, -self._size.bit_length()):
            rotated = np.ascontiguousarray(padded)
            for signs in rng.choice(
                np.float32([-1, 1]), (_ROTATION_ROUNDS, self._size, 1)
            ):
                rotated = hadamard_transform(rotated * signs)
            projections = rotated[: 1 << bits_left - 1].T
            yield np.hstack((projections, -projections))
