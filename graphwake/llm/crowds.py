"""Dense clusters of near-duplicate vectors, whose internal links can be counted without pairwise comparisons.

A cluster (*crowd*) consists of the unit vectors within half the threshold angle of a centre. By the triangle inequality
any two members are linked, and a vector more than 1.5 times that angle from the centre is linked to no member.
"""

import math
from dataclasses import dataclass

import numpy as np

from graphwake.llm.multi_index import normalize_rows

NO_CLUSTER = -1

# Maximum number of sampled vectors to search for centres, and minimum number of them needed to form a cluster.
_MAX_SEARCH_VECTORS = 2048
_MIN_CLUSTER_SAMPLES = 4

# Tolerance for cosine comparisons, so that floating-point rounding doesn't affect the result.
_MARGIN = 1e-9


@dataclass(frozen=True)
class Crowds:
    """Cluster centres and the cosine similarity threshold at which two vectors are linked."""

    centres: np.ndarray
    threshold: float

    @classmethod
    def among(
        cls, sample: np.ndarray, threshold: float, least_share: float
    ) -> "Crowds":
        """Find the clusters that contain at least the fraction ``least_share`` of a randomly ordered sample."""
        remaining = sample[:_MAX_SEARCH_VECTORS]
        centres = []
        min_size = max(_MIN_CLUSTER_SAMPLES, least_share * len(remaining))
        while len(remaining) >= min_size:
            centre = normalize_rows(
                remaining[remaining @ remaining[0] >= threshold - _MARGIN].mean(
                    axis=0, keepdims=True
                )
            )
            is_member = cls(centre, threshold).own(remaining) != NO_CLUSTER
            if is_member.sum() >= min_size:
                centres.append(centre[0])
                remaining = remaining[~is_member]
            else:
                remaining = remaining[1:]
        return cls(np.reshape(centres, (len(centres), sample.shape[1])), threshold)

    def own(self, vectors: np.ndarray) -> np.ndarray:
        """Return the index of the first cluster containing each vector, or ``NO_CLUSTER``."""
        is_inside = vectors @ self.centres.T >= self._cosine_at(0.5) + _MARGIN
        cluster_ids = np.where(
            is_inside, np.arange(len(self.centres)), len(self.centres)
        )
        return np.where(
            is_inside.any(axis=1),
            cluster_ids.min(axis=1, initial=len(self.centres)),
            NO_CLUSTER,
        )

    def within_reach(self, vectors: np.ndarray) -> np.ndarray:
        """Return a (vector, cluster) mask that is true where the vector is not a member but may be linked to one."""
        is_near = vectors @ self.centres.T >= self._cosine_at(1.5) - _MARGIN
        return is_near & (self.own(vectors)[:, None] != np.arange(len(self.centres)))

    def _cosine_at(self, angle_factor: float) -> float:
        return math.cos(
            min(angle_factor * math.acos(np.clip(self.threshold, -1, 1)), math.pi)
        )
