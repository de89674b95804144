"""Tests for vectorized path length computation in an isolation forest."""

import tracemalloc

import numpy as np
import pyarrow as pa

from supplywarden.detectors.paths import PathLengthCalculator


def _make_full_binary_tree(height: int) -> list[dict]:
    """Build a full binary tree over [0, 1) whose leaves alternate between one and two rows."""
    nodes = []
    for node_id in range(1, 2 << height):
        depth = node_id.bit_length() - 1
        split = {"feature_no": 1, "cut": (node_id + 0.5) / 2**depth - 1}
        split_fields = split if depth < height else dict.fromkeys(split)
        nodes.append(
            {
                "node_id": node_id,
                "depth": depth,
                "n_rows": 1 + node_id % 2,
                **split_fields,
            }
        )
    return nodes


def test_peak_memory_is_bounded_by_two_levels_of_row_bitsets():
    heights = [8, 0, 3, 8] * 25
    calculator = PathLengthCalculator(
        pa.array([_make_full_binary_tree(height) for height in heights])
    )
    points = (np.arange(1024)[:, None] + 0.5) / 1024
    tracemalloc.start()
    actual = calculator.mean(points)
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    expected_lengths = [
        height + ((1 + points[:, 0]) * 2**height).astype(int) % 2 for height in heights
    ]
    np.testing.assert_array_equal(actual, np.mean(expected_lengths, axis=0))
    total_bitset_bytes = sum(2**height - 1 for height in heights) * len(points) // 8
    assert peak_bytes < 2.5 * total_bitset_bytes
