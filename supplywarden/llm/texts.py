"""Vectorized text processing within a task: bytes, words and shingles as NumPy arrays."""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from supplywarden.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_weighted_slices,
    ranges,
    find_runs,
)

# Approximate amount of text a task processes at a time, regardless of Spark's batch size.
BLOCK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 64

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_BLANK = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9A-Za-z\x80-\xFF]")


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a string or binary column to a list of bytes, with nulls as empty bytes."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _estimate_row_bytes(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
        + _ROW_OVERHEAD_BYTES
    )


def iter_column_blocks(
    column: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.Array]:
    """Split a text column into blocks of about ``block_bytes``."""
    return (
        column[row_slice]
        for row_slice in iter_weighted_slices(_estimate_row_bytes(column), block_bytes)
    )


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into blocks that each hold about ``block_bytes`` of ``text``."""
    for batch in batches:
        yield from (
            batch[row_slice]
            for row_slice in iter_weighted_slices(
                _estimate_row_bytes(batch["text"]), block_bytes
            )
        )


def iter_group_blocks(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Like :func:`iter_text_blocks`, but never split a group. Rows must be sorted by ``key``."""
    pending: list[pa.RecordBatch] = []
    for block in iter_text_blocks(batches):
        if pending and pending[-1][key][-1] != block[key][0]:
            yield pa.concat_batches(pending)
            pending = []
        last_group_start = find_runs(block[key].to_numpy())[0][-1]
        if last_group_start:
            yield pa.concat_batches([*pending, block[:last_group_start]])
            pending = []
        pending.append(block[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)


class TextBuffer:
    """A contiguous buffer of newline-terminated texts. ``lower`` lowercases ASCII letters only."""

    def __init__(self, values: list[bytes], lower: bool = False):
        joined = b"\n".join([*values, b"\n" * 8])
        self.raw = joined.lower() if lower else joined
        self.data = np.frombuffer(self.raw, np.uint8)
        # Zero-copy sliding window that reads the eight bytes at each offset as one uint64.
        self.eights = np.ndarray(len(self.raw) - 7, "<u8", self.raw, strides=(1,))
        self.lengths = np.array([len(value) for value in values], np.int64)
        self.offsets = lengths_to_offsets(self.lengths + 1)
        self.starts = self.offsets[:-1]

    def classes(self, table: bytes) -> np.ndarray:
        """Map every byte through the translation ``table``."""
        return np.frombuffer(self.raw.translate(table), np.uint8)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each byte position."""
        return np.searchsorted(self.starts, positions, "right") - 1

    def heads(
        self, starts: np.ndarray | slice, lengths: np.ndarray | int
    ) -> np.ndarray:
        """Return each span's prefix of up to eight bytes as a uint64."""
        return self.eights[starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]

    def hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return a 64-bit hash of the full contents of each span."""
        hashes = mix64(
            self.heads(starts, lengths) + lengths.astype(np.uint64) * GOLDEN_GAMMA
        )
        long_spans = np.flatnonzero(lengths > 8)
        n_tail_chunks = (lengths[long_spans] - 1) // 8
        chunk_offsets = 8 * ranges(1, n_tail_chunks)
        span_idx = np.repeat(long_spans, n_tail_chunks)
        tail_chunks = self.heads(
            starts[span_idx] + chunk_offsets, lengths[span_idx] - chunk_offsets
        )
        hashes[long_spans] += np.add.reduceat(
            mix64(tail_chunks ^ mix64(chunk_offsets)),
            lengths_to_offsets(n_tail_chunks)[:-1],
        )
        return hashes

    def words(self, byte_class_table: bytes = NOT_BLANK) -> "Words":
        """Tokenize into maximal runs of a :func:`build_byte_class_table` class, which must exclude newline."""
        boundaries = np.flatnonzero(
            np.diff(self.classes(byte_class_table).view(bool), prepend=False)
        )
        starts = boundaries[::2].copy()
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return Words(self, starts, boundaries[1::2] - starts, counts)


@dataclass(frozen=True)
class Words:
    """The byte span of every word in ``texts`` and the word count of each text."""

    texts: TextBuffer
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return self.texts.hashes(self.starts, self.lengths)

    def spelled(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(
            np.column_stack([self.starts, self.starts + self.lengths]), 0
        )
        offsets[-1] = len(self.texts.raw)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.raw)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(words_and_separators), 2))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles in order, and the count per text.

        A non-empty text with fewer than ``width`` words produces a single shingle.
        """
        padded_counts = self.counts + width - 1
        text_starts = lengths_to_offsets(padded_counts)[:-1]
        padded_hashes = np.zeros(padded_counts.sum() + width, np.uint64)
        padded_hashes[ranges(text_starts, self.counts)] = self.hashes()
        rolling_hashes = padded_hashes[:-width].copy()
        for shift in range(1, width):
            rolling_hashes *= GOLDEN_GAMMA
            rolling_hashes += padded_hashes[shift : shift - width]
        counts = np.maximum(self.counts - width + 1, np.minimum(self.counts, 1))
        return mix64(rolling_hashes[ranges(text_starts, counts)]), counts

    def shingle_sets(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct :meth:`shingles` in ascending order, and the count per text."""
        hashes, counts = self.shingles(width)
        for text_hashes in np.split(hashes, np.cumsum(counts)[:-1]):
            text_hashes.sort()
        text_idx = lengths_to_parent_indices(counts)
        distinct_idx, _ = find_runs(hashes, text_idx)
        return hashes[distinct_idx], np.bincount(
            text_idx[distinct_idx], minlength=len(counts)
        )
