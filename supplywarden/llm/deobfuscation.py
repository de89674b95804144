"""Normalize leetspeak, inserted separators and repeated characters with noisy-channel decoding.

Words are obfuscated by substituting homoglyphs (``1d10t``), inserting separators (``i d i o t``)
or repeating characters (``idiooot``). Characters that may result from these edits define a lattice
of candidate decodings. The Viterbi algorithm selects the most likely one under a character 4-gram
model trained on the corpus.

All paths converge after three unambiguous characters, so decoding each ambiguous span with three
characters of context on either side gives the best path through the whole text.
"""

import math
import string
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from supplywarden.llm.arrays import lengths_to_offsets
from supplywarden.llm.tallies import count_slots
from supplywarden.llm.texts import to_utf8_bytes

# Maps each homoglyph to the letters it may represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
}
# Homoglyphs that are treated as ordinary punctuation at the end of a word.
_WORD_INTERNAL_CHARS = "!|+"
_SEPARATOR_CHARS = " .-_*"

# Channel model: log probabilities of substituting a homoglyph and inserting a separator or repeat.
_SUBSTITUTION_LOG_PROB = math.log(0.2)
_INSERTION_LOG_PROB = math.log(0.5)
_MAY_SWAP, _MAY_DROP = 1, 2

# The model has 32 symbols: one per class below, one for other ASCII and one for non-ASCII.
_CHAR_CLASSES = [
    string.whitespace,
    *string.ascii_lowercase,
    string.digits,
    ".,;:?!",
    "-_'*",
]
_N_SYMBOLS = len(_CHAR_CLASSES) + 2
_FIRST_NON_ASCII = 128
_SYMBOL_TABLE = bytes(
    next(
        (i for i, chars in enumerate(_CHAR_CLASSES) if chr(code) in chars),
        len(_CHAR_CLASSES),
    )
    + (code >= _FIRST_NON_ASCII)
    for code in range(256)
)
_CONTEXT_LENGTH = 3
_N_STATES = _N_SYMBOLS**_CONTEXT_LENGTH


class _CodePointBuffer:
    """Lowercased texts as code points, each padded with enough newlines to reset the model context."""

    def __init__(self, column: pa.Array):
        texts = [
            text.decode(errors="replace").lower() for text in to_utf8_bytes(column)
        ]
        self.joined = ("\n" * 2 * _CONTEXT_LENGTH).join(["", *texts, ""])
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = (
            lengths_to_offsets(self.lengths + 2 * _CONTEXT_LENGTH)[:-1]
            + 2 * _CONTEXT_LENGTH
        )
        self.codes = np.frombuffer(self.joined.encode("utf-32-le"), "<u4")
        self._narrow = (
            np.minimum(self.codes, _FIRST_NON_ASCII).astype(np.uint8).tobytes()
        )

    def symbols(self) -> np.ndarray:
        return np.frombuffer(self._narrow.translate(_SYMBOL_TABLE), np.uint8)

    def among(self, chars: str) -> np.ndarray:
        table = bytes(chr(code) in chars for code in range(256))
        return np.frombuffer(self._narrow.translate(table), bool)

    def doubts(self) -> np.ndarray:
        """Flag each character as a possible substitution (``_MAY_SWAP``) and/or insertion (``_MAY_DROP``)."""
        is_letter = self.among(string.ascii_lowercase + chr(_FIRST_NON_ASCII))
        is_internal_only = self.among(_WORD_INTERNAL_CHARS)
        is_letter_like = is_letter | (
            self.among("".join(HOMOGLYPHS)) & ~is_internal_only
        )
        is_word_char = is_letter_like | (is_internal_only & np.roll(is_letter_like, -1))

        is_isolated = (
            is_word_char & ~np.roll(is_word_char, 1) & ~np.roll(is_word_char, -1)
        )
        is_separator = (
            self.among(_SEPARATOR_CHARS)
            & np.roll(is_isolated, 1)
            & np.roll(is_isolated, -1)
        )
        is_separator &= np.roll(is_separator, 2) | np.roll(is_separator, -2)

        # Only flag homoglyph runs adjacent to a letter, so that numbers and prices are preserved.
        is_homoglyph = is_word_char & ~is_letter
        run_bounds = np.flatnonzero(np.diff(is_homoglyph | is_separator, prepend=False))
        has_adjacent_letter = (
            is_letter[run_bounds[::2] - 1] | is_letter[run_bounds[1::2]]
        )
        is_homoglyph[is_homoglyph | is_separator] &= np.repeat(
            has_adjacent_letter, run_bounds[1::2] - run_bounds[::2]
        )

        is_repeat = (is_letter | is_homoglyph) & (self.codes == np.roll(self.codes, 1))
        is_repeat &= np.roll(is_repeat, 1) | np.roll(is_repeat, -1)
        return is_homoglyph * np.uint8(_MAY_SWAP) + (
            is_separator | is_repeat
        ) * np.uint8(_MAY_DROP)


def fit_character_model(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model on ``text`` and return its conditional log probabilities.

    N-grams with ambiguous characters are excluded, so that common obfuscations are not learned as
    normal language. Uses Witten-Bell interpolation. The table always has 32^4 entries.
    """

    def extract_ngram_ids(column: pa.Array) -> np.ndarray:
        buffer = _CodePointBuffer(column)
        symbols = buffer.symbols()
        is_unambiguous = buffer.doubts() == 0
        ngram_ids = symbols[:-_CONTEXT_LENGTH].astype(np.int32)
        is_valid = is_unambiguous[:-_CONTEXT_LENGTH].copy()
        for offset in range(1, _CONTEXT_LENGTH + 1):
            ngram_ids *= _N_SYMBOLS
            ngram_ids += symbols[offset : len(ngram_ids) + offset]
            is_valid &= is_unambiguous[offset : len(ngram_ids) + offset]
        # Skip all-whitespace 4-grams: they are mostly block padding, which varies with partitioning.
        return ngram_ids[is_valid & (ngram_ids > 0)]

    counts = count_slots(docs, extract_ngram_ids, _N_STATES * _N_SYMBOLS)
    probs = np.full(_N_SYMBOLS, 1 / _N_SYMBOLS)
    for order in range(1, _CONTEXT_LENGTH + 2):
        ngram_counts = counts.reshape(-1, *[_N_SYMBOLS] * order).sum(axis=0)
        n_distinct = np.maximum(
            np.count_nonzero(ngram_counts, axis=-1, keepdims=True), 1
        )
        probs = (ngram_counts + n_distinct * probs) / (
            ngram_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    return np.log(probs).astype(np.float32).ravel()


class Deobfuscator:
    """Decodes obfuscated text using a model from :func:`fit_character_model`."""

    def __init__(self, log_probs: np.ndarray):
        self._log_chances = memoryview(log_probs)
        self._decode = lru_cache(maxsize=1 << 14)(self._viterbi)

    def restore(self, column: pa.Array) -> list[str]:
        """Return the most likely decoding of each text, lowercased. Nulls become empty strings."""
        buffer = _CodePointBuffer(column)
        joined, flags = buffer.joined, buffer.doubts()
        ambiguous_idx = np.flatnonzero(flags)
        flag_bytes = flags.tobytes()
        span_starts = ambiguous_idx[np.diff(ambiguous_idx, prepend=0) > _CONTEXT_LENGTH]
        span_ends = (
            ambiguous_idx[np.diff(ambiguous_idx, append=len(joined)) > _CONTEXT_LENGTH]
            + 1
        )
        span_rows = np.searchsorted(buffer.starts, span_starts, "right") - 1

        cursors = buffer.starts.tolist()
        segments = [[] for _ in cursors]
        for row, start, end in zip(
            span_rows.tolist(), span_starts.tolist(), span_ends.tolist(), strict=True
        ):
            decoded = self._decode(
                joined[start - _CONTEXT_LENGTH : end + _CONTEXT_LENGTH],
                flag_bytes[start:end],
            )
            segments[row] += (joined[cursors[row] : start], decoded)
            cursors[row] = end
        rows = zip(
            segments, cursors, (buffer.starts + buffer.lengths).tolist(), strict=True
        )
        return [
            "".join([*row_segments, joined[start:end]])
            for row_segments, start, end in rows
        ]

    def _viterbi(self, span: str, flags: bytes) -> str:
        """Return the best decoding of ``span``, excluding the context on either side.

        Each state encodes the previous three symbols.
        """
        state = 0
        for char in span[:_CONTEXT_LENGTH]:
            state = state * _N_SYMBOLS + _char_to_symbol(char)
        best_paths = {state: (0.0, None)}
        for char, flag in zip(
            span[_CONTEXT_LENGTH:], flags + bytes(_CONTEXT_LENGTH), strict=True
        ):
            arcs = [(char, _char_to_symbol(char), 0.0)]
            if flag & _MAY_SWAP:
                arcs += [
                    (letter, _char_to_symbol(letter), _SUBSTITUTION_LOG_PROB)
                    for letter in HOMOGLYPHS[char]
                ]
            next_paths = {}
            if flag & _MAY_DROP:
                next_paths = {
                    state: (score + _INSERTION_LOG_PROB, path)
                    for state, (score, path) in best_paths.items()
                }
            for state, (score, path) in best_paths.items():
                for output_char, symbol, channel_log_prob in arcs:
                    ngram_id = state * _N_SYMBOLS + symbol
                    new_score = score + channel_log_prob + self._log_chances[ngram_id]
                    current_best = next_paths.get(ngram_id % _N_STATES)
                    if current_best is None or new_score > current_best[0]:
                        next_paths[ngram_id % _N_STATES] = (
                            new_score,
                            (output_char, path),
                        )
            best_paths = next_paths
        path, reversed_chars = (
            max(best_paths.values(), key=lambda candidate: candidate[0])[1],
            [],
        )
        while path:
            output_char, path = path
            reversed_chars.append(output_char)
        return "".join(reversed(reversed_chars[_CONTEXT_LENGTH:]))


def _char_to_symbol(char: str) -> int:
    return _SYMBOL_TABLE[min(ord(char), _FIRST_NON_ASCII)]
