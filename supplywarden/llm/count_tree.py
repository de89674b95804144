"""An R-tree over count vectors that generates candidate pairs for a set similarity join.

Tokens are hashed into groups, and each set is represented by its vector of counts per group. The
overlap of two sets is at most the sum of their element-wise minima, so the upper corners of two
bounding boxes bound the overlap of every pair of sets inside them (Zhang et al., "An Efficient
Framework for Exact Set Similarity Search Using Tree Structure Indexes", 2017).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from supplywarden.llm.arrays import lengths_to_parent_indices

N_GROUPS = 256
_FAN_OUT = 8
_BOX_PAIRS_PER_BATCH = 512


def meets_jaccard_threshold(
    overlap: np.ndarray, size_sums: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Test the Jaccard ``threshold`` exactly, given each pair's overlap and sum of set sizes."""
    return (
        overlap * threshold.denominator >= (size_sums - overlap) * threshold.numerator
    )


def build_count_vectors(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count each set's tokens per group, given the concatenated token hashes and the set sizes."""
    flat_indices = lengths_to_parent_indices(sizes) * N_GROUPS + (
        tokens % N_GROUPS
    ).view(np.int64)
    counts = np.bincount(flat_indices, minlength=len(sizes) * N_GROUPS).reshape(
        -1, N_GROUPS
    )
    return counts.astype(np.min_scalar_type(counts.max()))


@dataclass(frozen=True)
class _Boxes:
    """One tree level: each bounding box's upper corner, set size range and tile range."""

    corner: np.ndarray
    least_size: np.ndarray
    most_size: np.ndarray
    first_tile: np.ndarray
    last_tile: np.ndarray

    def parents(self) -> "_Boxes":
        starts = np.arange(0, len(self.corner), _FAN_OUT)
        return _Boxes(
            np.maximum.reduceat(self.corner, starts),
            np.minimum.reduceat(self.least_size, starts),
            np.maximum.reduceat(self.most_size, starts),
            np.minimum.reduceat(self.first_tile, starts),
            np.maximum.reduceat(self.last_tile, starts),
        )

    def pairs_below(self, parent_pairs: np.ndarray) -> np.ndarray:
        """Expand ``parent_pairs`` into pairs of child boxes that share a tile, lower index first."""
        child_offsets = np.indices((_FAN_OUT, _FAN_OUT)).reshape(2, 1, -1)
        pairs = (parent_pairs[:, :, None] * _FAN_OUT + child_offsets).reshape(2, -1)
        pairs = pairs[:, (pairs[0] <= pairs[1]) & (pairs[1] < len(self.corner))]
        return pairs[:, self.last_tile[pairs[0]] >= self.first_tile[pairs[1]]]

    def may_match(
        self, left: np.ndarray, right: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        corner_bound = np.minimum(self.corner[left], self.corner[right]).sum(
            axis=1, dtype=np.uint32
        )
        max_overlap = np.minimum(
            corner_bound, np.minimum(self.most_size[left], self.most_size[right])
        )
        return meets_jaccard_threshold(
            max_overlap, self.least_size[left] + self.least_size[right], threshold
        )


class CountTree:
    """A bulk-loaded R-tree over rows ``set_indices`` of ``counts``. Pairs sets only within a tile."""

    def __init__(self, counts: np.ndarray, set_indices: np.ndarray, tiles: np.ndarray):
        sizes = counts.sum(axis=1, dtype=np.int64)
        # Sort-tile packing: by set size, then by the count in the first half of the groups.
        first_half_counts = counts[:, : N_GROUPS // 2].sum(axis=1)
        order = np.lexsort((first_half_counts[set_indices], sizes[set_indices], tiles))
        self._sets = set_indices[order]
        tiles = tiles[order]
        sizes = sizes[self._sets]
        self._levels = [_Boxes(counts[self._sets], sizes, sizes, tiles, tiles)]
        while len(self._levels[-1].corner) > _FAN_OUT:
            self._levels.append(self._levels[-1].parents())

    def surviving_pairs(
        self, threshold: Fraction, labels: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Self-join the tree depth first, yielding batches of candidate pairs that no bound prunes.

        Sets with equal ``labels`` are not paired. The caller may merge labels between batches.
        """
        stack = [(len(self._levels) - 1, np.zeros((2, 1), np.int64))]
        while stack:
            level, parent_pairs = stack.pop()
            boxes = self._levels[level]
            pairs = boxes.pairs_below(parent_pairs)
            if level == 0:
                pairs = pairs[:, np.not_equal(*labels[self._sets[pairs]])]
            pairs = pairs[:, boxes.may_match(*pairs, threshold)]
            if level == 0:
                yield self._sets[pairs]
                continue
            for start in range(0, pairs.shape[1], _BOX_PAIRS_PER_BATCH):
                stack.append(
                    (level - 1, pairs[:, start : start + _BOX_PAIRS_PER_BATCH])
                )
