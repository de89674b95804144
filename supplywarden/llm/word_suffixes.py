"""Build and search a word-level suffix array over one shard of training text.

Words are encoded as positive token ids. Zero is a separator: it terminates a document and replaces
any word that does not occur in a test item.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from supplywarden.llm.arrays import find_runs


def build_suffix_array(
    tokens: np.ndarray, min_length: int, max_length: int
) -> np.ndarray:
    """Sort the candidate suffixes by prefix doubling, to a depth of ``max_length`` words.

    A match contains no separator and has at least ``min_length`` words, so suffixes in shorter
    segments between separators are excluded. ``tokens`` must end with a zero.
    """
    separator_positions = np.flatnonzero(tokens == 0)
    segment_sizes = np.diff(separator_positions, prepend=-1)
    suffix_lengths = np.repeat(separator_positions, segment_sizes) - np.arange(
        len(tokens)
    )
    suffix_array = np.flatnonzero(
        np.repeat(segment_sizes > min_length, segment_sizes) & (suffix_lengths > 0)
    )
    rank = np.zeros(len(tokens), np.int64)
    unsorted = np.arange(len(suffix_array))
    keys = tokens[suffix_array]
    depth = 1
    while len(unsorted):
        sort_order = np.argsort(keys)
        suffix_array[unsorted] = suffix_array[unsorted[sort_order]]
        run_starts, run_lengths = find_runs(keys[sort_order])
        rank[suffix_array[unsorted]] = np.repeat(unsorted[run_starts] + 1, run_lengths)
        is_tied = np.repeat(run_lengths > 1, run_lengths) & (
            suffix_lengths[suffix_array[unsorted]] >= depth
        )
        unsorted = unsorted[is_tied & (depth < max_length)]
        keys = (
            rank[suffix_array[unsorted]] * (len(suffix_array) + 1)
            + rank[suffix_array[unsorted] + depth]
        )
        depth *= 2
    return suffix_array


@dataclass(frozen=True)
class SuffixMatches:
    """Test suffixes whose first ``length`` words match the suffix array range ``[low, high)``."""

    length: int
    suffix: np.ndarray
    low: np.ndarray
    high: np.ndarray


def search(
    tokens: np.ndarray,
    suffix_array: np.ndarray,
    test_tokens: np.ndarray,
    suffixes: np.ndarray,
) -> Iterator[SuffixMatches]:
    """Binary-search all test ``suffixes`` at once, one word per step, until no match extends.

    A suffix is pruned early once all its occurrences are tails of occurrences of the preceding
    suffix, because that longer match subsumes it. Test items end with a negative sentinel.
    """

    def lower_bound(
        targets: np.ndarray, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        while len(pending := np.flatnonzero(low < high)):
            mid = (low[pending] + high[pending]) // 2
            is_less = tokens[suffix_array[mid] + length] < targets[pending]
            low[pending[is_less]] = mid[is_less] + 1
            high[pending[~is_less]] = mid[~is_less]
        return low

    low, high, length = (
        np.zeros_like(suffixes),
        np.full_like(suffixes, len(suffix_array)),
        0,
    )
    while len(suffixes):
        next_tokens = test_tokens[suffixes + length]
        previous_counts = high - low
        low = lower_bound(next_tokens, low, high)
        high = lower_bound(next_tokens + 1, low, high)
        is_active = low < high
        if length:
            is_active[1:] &= (np.diff(suffixes) > 1) | (
                (high - low)[:-1] < previous_counts[1:]
            )
        suffixes, low, high, length = (
            suffixes[is_active],
            low[is_active],
            high[is_active],
            length + 1,
        )
        yield SuffixMatches(length, suffixes, low, high)
