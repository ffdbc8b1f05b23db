"""Spherical-cap filters from a random product code (Becker, Ducas, Gama and Laarhoven 2016).

Each vector is randomly rotated and split into blocks. A filter's direction concatenates one random codeword per
block, so there are ``words ** blocks`` filters, but the cosine similarity to any of them is a sum of a few terms.
List decoding can therefore find all filters whose cap contains a vector without scanning the rest.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

# Shorter vectors are embedded in blocks of this width. In fewer dimensions the caps would be too narrow.
MIN_BLOCK_WIDTH = 22


@dataclass(frozen=True)
class CapFilters:
    """Locality-sensitive filters built from ``codes`` independent product codes.

    In any dimension, the fraction of the sphere covered by a cap is roughly the normal tail probability beyond
    ``height`` standard deviations. If a vector matches too few filters of a code, its threshold is lowered
    until ``least`` filters match.
    """

    codes: int = 4
    blocks: int = 3
    words: int = 512
    height: float = 5.45
    least: int = 12
    seed: int = 0

    def __post_init__(self):
        if self.codes * self.words**self.blocks >= 1 << 63 or self.least > self.words:
            raise ValueError(
                "Filters must be numbered in 63 bits, and a block needs at least `least` words."
            )

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of row indices and filter IDs, with one entry per vector-filter match."""
        threshold = self.rim_cosine(unit_vectors.shape[1])
        matches = [
            self._list_decode(self.block_scores(unit_vectors, code), code, threshold)
            for code in range(self.codes)
        ]
        return tuple(map(np.concatenate, zip(*matches)))

    def block_width(self, dimensions: int) -> int:
        return max(MIN_BLOCK_WIDTH, math.ceil(dimensions / self.blocks))

    def rim_cosine(self, dimensions: int) -> float:
        """Return the cosine similarity threshold at which a vector matches a filter."""
        return math.sqrt(
            -math.expm1(
                -(self.height**2) / (self.blocks * self.block_width(dimensions))
            )
        )

    def block_scores(self, unit_vectors: np.ndarray, code: int) -> np.ndarray:
        """Return each codeword's contribution to the cosine similarity, indexed by (block, row, codeword)."""
        rotation, codewords = _generate_product_code(self, code, unit_vectors.shape[1])
        return (unit_vectors @ rotation).reshape(
            len(unit_vectors), self.blocks, -1
        ).transpose(1, 0, 2) @ codewords

    def _list_decode(
        self, scores: np.ndarray, code: int, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build filter IDs block by block, pruning prefixes that can no longer reach the threshold."""
        num_rows = scores.shape[1]
        max_scores = scores.max(axis=2)
        budget = (
            max_scores.sum(axis=0)
            - np.minimum(threshold, self._last_of_nearest(scores))
            + 1e-12
        )
        rows = np.arange(num_rows)
        filter_ids = np.full(num_rows, code)
        slack = budget
        for block_scores, block_max in zip(scores, max_scores):
            candidate_rows, codewords = np.divmod(
                np.flatnonzero(block_scores >= (block_max - budget)[:, None]),
                self.words,
            )
            cost = block_max[candidate_rows] - block_scores[candidate_rows, codewords]
            offsets = np.searchsorted(candidate_rows, np.arange(num_rows + 1))
            num_candidates = np.diff(offsets)[rows]
            prefix_idx = np.repeat(np.arange(len(rows)), num_candidates)
            candidate_idx = (
                np.arange(len(prefix_idx))
                + (offsets[rows] + num_candidates - np.cumsum(num_candidates))[
                    prefix_idx
                ]
            )
            within_budget = cost[candidate_idx] <= slack[prefix_idx]
            prefix_idx = prefix_idx[within_budget]
            candidate_idx = candidate_idx[within_budget]
            rows = rows[prefix_idx]
            filter_ids = filter_ids[prefix_idx] * self.words + codewords[candidate_idx]
            slack = slack[prefix_idx] - cost[candidate_idx]
        return rows, filter_ids

    def _last_of_nearest(self, scores: np.ndarray) -> np.ndarray:
        top_scores = np.partition(scores, -self.least, axis=2)[:, :, -self.least :]
        top_sums = top_scores[0]
        for block_top in top_scores[1:]:
            combined = (top_sums[:, :, None] + block_top[:, None, :]).reshape(
                len(block_top), -1
            )
            top_sums = np.partition(combined, -self.least, axis=1)[:, -self.least :]
        return top_sums.min(axis=1)


@lru_cache(maxsize=16)
def _generate_product_code(
    filters: CapFilters, code: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Generate a code's rotation matrix and codewords. The seed makes them identical in every task."""
    rng = np.random.default_rng([filters.seed, code, dimensions])
    width = filters.block_width(dimensions)
    rotation = np.linalg.qr(
        rng.standard_normal((width * filters.blocks, dimensions))
    ).Q.T
    codewords = rng.standard_normal((filters.blocks, width, filters.words))
    return rotation, codewords / (
        math.sqrt(filters.blocks) * np.linalg.norm(codewords, axis=1, keepdims=True)
    )
