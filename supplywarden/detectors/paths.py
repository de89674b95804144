"""Vectorised isolation forest path lengths for a batch of rows.

Row-by-row traversal costs three array lookups per row, tree and level. Storing each node's rows as
a bitset routes 64 rows per machine word, which is two to three times faster.
"""

import numpy as np
import pyarrow as pa

from supplywarden.distributed.batches import iter_row_slices

_EULER_GAMMA = 0.5772156649
_BLOCK_ROWS = 1024


def expected_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected depth at which a random tree over ``n_rows`` rows isolates a row."""
    approximation = (
        2 * (np.log(np.maximum(n_rows - 1, 1)) + _EULER_GAMMA)
        - 2 * (n_rows - 1) / n_rows
    )
    return np.where(n_rows <= 2, n_rows - 1, approximation)


def _interleave_tree_nodes(tree_ids: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Return the round-robin order and layer sizes for nodes sorted by ``tree_ids``.

    Layer k holds each tree's k-th node, largest trees first, so one slice ORs it into layer 0.
    """
    layer = np.arange(len(tree_ids)) - np.searchsorted(tree_ids, tree_ids)
    return (
        np.lexsort((tree_ids, -np.bincount(tree_ids)[tree_ids], layer)),
        np.bincount(layer).tolist(),
    )


class PathLengthCalculator:
    """Computes the path lengths of rows in ``trees``, where each tree is a list of nodes."""

    def __init__(self, trees: pa.ListArray):
        nodes = pa.Table.from_struct_array(trees.flatten())
        nodes = nodes.append_column("tree", trees.value_parent_indices())
        nodes = nodes.sort_by(
            [(name, "ascending") for name in ("depth", "tree", "node_id")]
        )
        tree_ids, node_ids, depths, n_rows = (
            nodes[name].to_numpy() for name in ("tree", "node_id", "depth", "n_rows")
        )
        is_internal = nodes["cut"].is_valid().to_numpy()
        height = int(depths.max())
        self.typical = expected_path_length(n_rows.max())

        # Index each leaf by its root-to-leaf path bits, padded with 0s (left) to the full height.
        # Rounding lengths to multiples of 2 ** -32 makes sums exact and independent of tree order.
        path_codes = (node_ids << (height - depths)) - (1 << height)
        lengths = np.round((depths + expected_path_length(n_rows)) * 2**32) / 2**32
        self._leaf_lengths = np.zeros((len(trees), 1 << height))
        self._leaf_lengths[tree_ids[~is_internal], path_codes[~is_internal]] = lengths[
            ~is_internal
        ]

        # Per level, store the internal node slice, parent branch indices, tree ids and layer sizes.
        self._levels, node_order = [], []
        tree_ids = tree_ids[is_internal]
        node_ids = node_ids[is_internal]
        depths = depths[is_internal]
        positions = np.zeros((len(trees), 1 << height), int)
        n_parents = 1
        for level in range(height):
            start, stop = np.searchsorted(depths, [level, level + 1])
            interleaved_order, layer_sizes = _interleave_tree_nodes(
                tree_ids[start:stop]
            )
            idx = start + interleaved_order
            branch_idx = positions[tree_ids[idx], node_ids[idx] // 2] + n_parents * (
                node_ids[idx] % 2
            )
            active_trees = tree_ids[idx[: layer_sizes[0]]]
            self._levels.append(
                (slice(start, stop), branch_idx, active_trees, layer_sizes)
            )
            positions[tree_ids[idx], node_ids[idx]], n_parents = np.arange(
                len(idx)
            ), len(idx)
            node_order.extend(idx)

        split_features, split_values = (
            nodes[name].drop_null().to_numpy()[node_order]
            for name in ("feature_no", "cut")
        )
        split_order = np.argsort(split_values)
        nodes_by_feature = {
            feature_no - 1: split_order[split_features[split_order] == feature_no]
            for feature_no in np.unique(split_features)
        }
        self._cuts = {
            feature_idx: (idx, split_values[idx])
            for feature_idx, idx in nodes_by_feature.items()
        }
        self._n_inner = len(split_values)

    def mean(self, points: np.ndarray) -> np.ndarray:
        """Return each row's path length, averaged over the trees."""
        path_codes = np.hstack(
            [
                self._turns(points[block])
                for block in iter_row_slices(len(points), _BLOCK_ROWS)
            ]
        )
        return sum(map(np.take, self._leaf_lengths, path_codes)) / len(path_codes)

    def _turns(self, points: np.ndarray) -> np.ndarray:
        """Encode the path for each tree and row as a byte, with one bit per level (1 = right)."""
        bitsets, bitset_idx = self._rows_above_cuts(points)
        n_trees = len(self._leaf_lengths)
        n_words = bitsets.shape[1]
        branches = ~np.zeros((2, n_words), np.uint64)
        path_codes = np.zeros((n_trees, 64 * n_words), np.uint8)
        for node_slice, branch_idx, active_trees, layer_sizes in self._levels:
            parent_branches = branches
            branches = np.empty((2 * len(branch_idx), n_words), np.uint64)
            left = branches[: len(branch_idx)]
            right = branches[len(branch_idx) :]
            parent_branches.take(branch_idx, axis=0, out=left, mode="clip")
            bitsets.take(bitset_idx[node_slice], axis=0, out=right, mode="clip")
            right &= left
            left ^= right
            right_union = np.zeros((len(active_trees), n_words), np.uint64)
            start = 0
            for size in layer_sizes:
                right_union[:size] |= right[start : start + size]
                start += size
            level_bits = np.zeros((n_trees, n_words), np.uint64)
            level_bits[active_trees] = right_union
            path_codes += path_codes
            path_codes += np.unpackbits(
                level_bits.view(np.uint8), axis=1, bitorder="little"
            )
        return path_codes[:, : len(points)]

    def _rows_above_cuts(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's top-k row bitsets and, per node, the index of the one above its split."""
        row_idx = np.arange(len(points), dtype=np.uint64)
        row_masks = np.zeros((len(points) + 1, (len(points) + 63) // 64), np.uint64)
        row_masks[row_idx, row_idx // 64] = 1 << row_idx % 64
        bitsets = np.empty((len(self._cuts), *row_masks.shape), np.uint64)
        bitset_idx = np.empty(self._n_inner, int)
        for i, (feature_idx, (node_idx, split_values)) in enumerate(self._cuts.items()):
            order = np.argsort(points[:, feature_idx])
            np.cumsum(row_masks[np.append(-1, order[::-1])], axis=0, out=bitsets[i])
            n_above = len(points) - np.searchsorted(
                points[order, feature_idx], split_values, side="right"
            )
            bitset_idx[node_idx] = i * len(row_masks) + n_above
        return bitsets.reshape(-1, row_masks.shape[1]), bitset_idx
