"""Deep-shallow suffix sorting (Manzini and Ferragina, 2004), vectorized across buckets.

Multikey quicksort orders suffixes by their first few bytes, which resolves most of them. Groups
that remain tied share long prefixes, which quicksort would rescan at every partitioning step.
These groups are sorted with blind tries, which read each byte of a suffix once.
"""

from dataclasses import dataclass

import numpy as np

from supplywarden.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_runs,
)
from supplywarden.llm.texts import TextBuffer

SHALLOW_DEPTH = 16
_KEY_BYTES = 8


@dataclass(frozen=True)
class _Groups:
    """Suffix array ranges whose suffixes share a prefix of ``depth`` bytes."""

    start: np.ndarray
    size: np.ndarray
    depth: np.ndarray

    def __len__(self) -> int:
        return len(self.start)

    def __getitem__(self, index: np.ndarray) -> "_Groups":
        return _Groups(self.start[index], self.size[index], self.depth[index])

    def __add__(self, other: "_Groups") -> "_Groups":
        return _Groups(
            np.append(self.start, other.start),
            np.append(self.size, other.size),
            np.append(self.depth, other.depth),
        )


def sort_suffixes(
    texts: TextBuffer, suffixes: np.ndarray, bucket_sizes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each bucket of ``suffixes`` by their first ``depth`` bytes.

    Every suffix must be at least ``depth`` bytes long. Returns the suffix array and a mask of the
    entries that equal the previous entry up to that depth.
    """
    suffix_array = suffixes.copy()
    buckets = _Groups(
        lengths_to_offsets(bucket_sizes)[:-1], bucket_sizes, np.zeros_like(bucket_sizes)
    )
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % _KEY_BYTES)
    deep_groups = _multikey_quicksort(texts, suffix_array, buckets, shallow_depth)
    tied_groups = _blind_trie_sort(texts, suffix_array, deep_groups, depth)
    equals_previous = np.zeros(len(suffix_array), bool)
    equals_previous[ranges(tied_groups.start + 1, tied_groups.size - 1)] = True
    return suffix_array, equals_previous


def _multikey_quicksort(
    texts: TextBuffer, suffix_array: np.ndarray, groups: _Groups, max_depth: int
) -> _Groups:
    """Sort groups in place by three-way partitioning and return those still tied at ``max_depth``."""
    rng = np.random.default_rng(0)
    tied_groups = groups[:0]
    while True:
        groups = groups[groups.size > 1]
        tied_groups += groups[groups.depth >= max_depth]
        groups = groups[groups.depth < max_depth]
        if not groups:
            return tied_groups
        suffixes = suffix_array[ranges(groups.start, groups.size)]
        keys = texts.eights[suffixes + np.repeat(groups.depth, groups.size)].byteswap()
        offsets = lengths_to_offsets(groups.size)[:-1]
        pivots = np.repeat(keys[offsets + rng.integers(groups.size)], groups.size)
        partitions, starts = groups[:0], groups.start
        for mask, depth_increment in (
            (keys < pivots, 0),
            (keys == pivots, _KEY_BYTES),
            (keys > pivots, 0),
        ):
            sizes = np.add.reduceat(mask, offsets, dtype=np.int64)
            suffix_array[ranges(starts, sizes)] = suffixes[np.flatnonzero(mask)]
            partitions += _Groups(starts, sizes, groups.depth + depth_increment)
            starts = starts + sizes
        groups = partitions


def _blind_trie_sort(
    texts: TextBuffer, suffix_array: np.ndarray, groups: _Groups, max_depth: int
) -> _Groups:
    """Sort each group in place in blind trie leaf order and return the leaves with multiple suffixes.

    A blind trie stores only the depth of each branch and the byte on each edge. It is built one
    path at a time: every suffix diverges from the path to a pivot leaf at some depth and byte, and
    suffixes with the same depth and byte form a subtrie that is built in the next pass.
    """
    tied_groups = groups[:0]
    while groups:
        indices = ranges(groups.start, groups.size)
        trie_ids = lengths_to_parent_indices(groups.size)
        suffixes = suffix_array[indices]
        pivots = suffix_array[groups.start + groups.size // 2][trie_ids]
        branch_depths = _common_prefix_lengths(
            texts, suffixes, pivots, groups.depth[trie_ids], max_depth
        )
        edge_bytes = np.where(
            branch_depths < max_depth, texts.data[suffixes + branch_depths], 0
        )
        # Subtries left of the path sort by increasing depth, those right of it by decreasing depth.
        ranks = np.where(
            edge_bytes < texts.data[pivots + branch_depths],
            branch_depths,
            2 * max_depth - branch_depths,
        )
        subtrie_keys = (trie_ids * (2 * max_depth + 1) + ranks) * 256 + edge_bytes
        order = np.argsort(subtrie_keys, kind="stable")
        suffix_array[indices] = suffixes[order]
        run_starts, run_sizes = find_runs(subtrie_keys[order])
        groups = _Groups(
            indices[run_starts], run_sizes, branch_depths[order[run_starts]] + 1
        )[run_sizes > 1]
        tied_groups += groups[groups.depth >= max_depth]
        groups = groups[groups.depth < max_depth]
    return tied_groups


def _common_prefix_lengths(
    texts: TextBuffer,
    left: np.ndarray,
    right: np.ndarray,
    start_depth: np.ndarray,
    max_depth: int,
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, capped at ``max_depth``.

    The first ``start_depth`` bytes of each pair are assumed to be equal.
    """
    lcp = np.full(len(left), max_depth)
    pair_idx = np.flatnonzero(left != right)
    left = left[pair_idx]
    right = right[pair_idx]
    depth = start_depth[pair_idx]
    while len(pair_idx):
        diff = texts.eights[left + depth] ^ texts.eights[right + depth]
        mismatches = np.flatnonzero(diff)
        equal_bits = np.bitwise_count(~diff[mismatches] & (diff[mismatches] - 1))
        lcp[pair_idx[mismatches]] = np.minimum(
            depth[mismatches] + equal_bits // 8, max_depth
        )
        depth = depth + _KEY_BYTES
        active = (diff == 0) & (depth < max_depth)
        pair_idx = pair_idx[active]
        left = left[active]
        right = right[active]
        depth = depth[active]
    return lcp
