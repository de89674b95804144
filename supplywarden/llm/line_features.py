"""Feature extraction for the line quality model, covering each line and its adjacent lines."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from supplywarden.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lengths_to_parent_indices,
    find_runs,
)
from supplywarden.llm.texts import TextBuffer, to_utf8_bytes

# Each byte is assigned to the first class whose pattern matches.
_BYTE_CLASS_PATTERNS = {
    "lower": rb"[a-z\x80-\xFF]",
    "upper": rb"[A-Z]",
    "digit": rb"[0-9]",
    "blank": rb"\s",
    "stop": rb"[.]",
    "pause": rb"[,;:'\"()-]",
    "emphasis": rb"[!?]",
    "layout": rb"[|<>\[\]{}/\\=_]",
    "symbol": rb".",
}
_BYTE_CLASS_IDS = {name: class_id for class_id, name in enumerate(_BYTE_CLASS_PATTERNS)}
_BYTE_CLASS_TABLE = bytes(
    next(
        i
        for i, pattern in enumerate(_BYTE_CLASS_PATTERNS.values())
        if re.fullmatch(pattern, bytes([value]))
    )
    for value in range(256)
)
_SHORT_WORD_BYTES = 3
_N_BASE_FEATURES = len(_BYTE_CLASS_PATTERNS) + 8

# Base features of the current, previous and next line.
N_FEATURES = 3 * _N_BASE_FEATURES


@dataclass(frozen=True)
class LineFeatures:
    """Features of the non-blank lines in a block of texts. ``counts`` is the number of such lines per text."""

    counts: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


def extract_line_features(column: pa.Array) -> LineFeatures:
    """Extract features for the non-blank lines of each text.

    The first and last lines of a text use their own features in place of the missing neighbour.
    """
    texts = TextBuffer(to_utf8_bytes(column))
    words = texts.words()
    byte_classes = texts.classes(_BYTE_CLASS_TABLE)
    newlines = np.flatnonzero(texts.data == ord("\n"))
    word_ends = np.searchsorted(words.starts, newlines)
    n_words = np.diff(word_ends, prepend=0)
    non_blank_lines = np.flatnonzero(n_words)
    n_words, last_word = n_words[non_blank_lines], word_ends[non_blank_lines] - 1
    first_word = last_word - n_words + 1
    starts = words.starts[first_word]
    ends = words.starts[last_word] + words.lengths[last_word]
    text_idx = texts.text_at(starts)
    lengths = ends - starts

    def mean_per_line(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, first_word, dtype=np.int64) / n_words

    hashes = (
        words.hashes()
        + lengths_to_parent_indices(n_words).astype(np.uint64) * GOLDEN_GAMMA
    )
    base_features = np.column_stack(
        [
            np.sqrt(_count_byte_classes(byte_classes, starts, ends) / lengths[:, None]),
            np.log(n_words) / 4,
            np.log(mean_per_line(words.lengths)) / 2,
            mean_per_line(words.lengths <= _SHORT_WORD_BYTES),
            mean_per_line(_match_neighbour_hashes(hashes, 1)),
            mean_per_line(
                _match_neighbour_hashes(hashes, 2) | _match_neighbour_hashes(hashes, 3)
            ),
            byte_classes[starts] == _BYTE_CLASS_IDS["upper"],
            byte_classes[ends - 1] == _BYTE_CLASS_IDS["stop"],
            _flag_duplicates(text_idx, texts.hashes(starts, lengths)),
        ]
    ).astype(np.float32)

    counts = np.bincount(text_idx, minlength=len(column))
    line_idx = np.arange(len(text_idx))
    offsets = lengths_to_offsets(counts)
    prev_idx = np.maximum(line_idx - 1, offsets[text_idx])
    next_idx = np.minimum(line_idx + 1, offsets[text_idx + 1] - 1)
    line_numbers = non_blank_lines - np.searchsorted(newlines, texts.starts)[text_idx]
    return LineFeatures(
        counts,
        line_numbers,
        lengths,
        np.hstack([base_features, base_features[prev_idx], base_features[next_idx]]),
    )


def _count_byte_classes(
    byte_classes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    boundaries = np.column_stack([starts, ends]).ravel()
    segment_sizes = np.diff(boundaries, prepend=0, append=len(byte_classes))
    bin_ids = (
        np.repeat(
            np.arange(len(segment_sizes)) * len(_BYTE_CLASS_PATTERNS), segment_sizes
        )
        + byte_classes
    )
    gap_and_line_counts = np.bincount(
        bin_ids, minlength=len(segment_sizes) * len(_BYTE_CLASS_PATTERNS)
    )
    return gap_and_line_counts.reshape(-1, len(_BYTE_CLASS_PATTERNS))[1::2]


def _match_neighbour_hashes(hashes: np.ndarray, lag: int) -> np.ndarray:
    is_match = np.zeros(len(hashes), bool)
    is_match[lag:] = hashes[lag:] == hashes[:-lag]
    return is_match


def _flag_duplicates(text_idx: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    order = np.lexsort((hashes, text_idx))
    is_duplicate = np.ones(len(order), bool)
    is_duplicate[order[find_runs(text_idx[order], hashes[order])[0]]] = False
    return is_duplicate
