"""Bloom filter cascades: exact membership within a known universe (Larisch et al., CRLite, 2017).

The first filter stores the members, the second stores the first's false positives, the third
stores the members that are false positives of the second, and so on until a filter has no false
positives. A key is a member if it passes an odd number of consecutive filters from the first.

Each filter is a matrix of 64-bit words in which a key sets one bit per row. Rows are at most half
full, so each row halves the false positive rate.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, lit, struct, xxhash64

from supplywarden.llm.arrays import mix64
from supplywarden.llm.staging import checkpoint_and_cleanup
from supplywarden.sources.scratch import scratch_scope

Cascade = list[np.ndarray]

_MIN_FILTER_ROWS = 4


def fingerprint(key: Column) -> Column:
    """Return the 128-bit hash that identifies a string key in a cascade."""
    return struct(*(xxhash64(lit(half), key).alias(half) for half in ("high", "low")))


def contains(cascade: Cascade, fingerprints: pa.StructArray) -> np.ndarray:
    """Return a membership mask. Fingerprints outside the universe may be false positives."""
    pass_counts = np.zeros(len(fingerprints), np.int64)
    candidates = np.arange(len(fingerprints))
    for level, words in enumerate(cascade):
        candidates = candidates[
            _probe_filter(fingerprints.take(candidates), level, words)
        ]
        pass_counts[candidates] += 1
    return pass_counts % 2 == 1


def build_cascade(
    members: DataFrame, universe: DataFrame, universe_size: int
) -> Cascade:
    """Build a cascade for ``members`` that is exact over ``universe``. Both need a ``print`` column.

    The universe is scanned once, and only keys that pass the first filter are shuffled. Each
    filter has enough rows to produce fewer false positives than the keys it stores, so the cascade
    uses about ``1.5 * log2(universe_size / members) + 6`` bits per member at any corpus size.
    """
    cascade = []
    with scratch_scope(members.sparkSession):
        included, excluded, n_excluded = (
            checkpoint_and_cleanup(members.distinct(), "members"),
            universe,
            universe_size,
        )
        while n_included := included.count():
            level = len(cascade)
            n_rows = _MIN_FILTER_ROWS + (n_excluded // n_included).bit_length()
            cascade.append(
                _build_filter(
                    included, level, n_rows, math.ceil(n_included / math.log(2) / 64)
                )
            )
            false_positives = _apply_filter(excluded, level, cascade[level])
            if level == 0:
                false_positives = false_positives.distinct().join(
                    included, "print", "anti"
                )
            included, excluded, n_excluded = (
                checkpoint_and_cleanup(false_positives, "false-positives"),
                included,
                n_included,
            )
    return cascade


def _split_fingerprints(fingerprints: pa.StructArray) -> np.ndarray:
    return np.stack([half.to_numpy() for half in fingerprints.flatten()]).view(
        np.uint64
    )


def _locate_bit(
    halves: np.ndarray, level: int, row: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask within one filter row."""
    bit_index = mix64(mix64(halves[0] + (level << 8 | row)) ^ halves[1]) % (64 * width)
    return (bit_index // 64).view(np.int64), np.uint64(1) << bit_index % 64


def _probe_filter(
    fingerprints: pa.StructArray, level: int, words: np.ndarray
) -> np.ndarray:
    halves = _split_fingerprints(fingerprints)
    candidates = np.arange(len(fingerprints))
    for row, row_words in enumerate(words):
        word_index, mask = _locate_bit(
            halves[:, candidates], level, row, len(row_words)
        )
        candidates = candidates[row_words[word_index] & mask > 0]
    return candidates


def _build_filter(keys: DataFrame, level: int, n_rows: int, width: int) -> np.ndarray:
    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = np.zeros((n_rows, width), np.uint64)
        for batch in batches:
            halves = _split_fingerprints(batch["print"])
            for row, row_words in enumerate(words):
                np.bitwise_or.at(row_words, *_locate_bit(halves, level, row, width))
        nonzero_indices = np.flatnonzero(words)
        yield pa.record_batch(
            {
                "word": nonzero_indices,
                "bits": words.ravel()[nonzero_indices].view(np.int64),
            }
        )

    partial_filters = keys.mapInArrow(set_bits, "word long, bits long")
    merged = partial_filters.groupBy("word").agg(bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(n_rows * width, np.int64)
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return words.view(np.uint64).reshape(n_rows, width)


def _apply_filter(keys: DataFrame, level: int, words: np.ndarray) -> DataFrame:
    broadcast_words = keys.sparkSession.sparkContext.broadcast(words)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            batch.take(_probe_filter(batch["print"], level, broadcast_words.value))
            for batch in batches
        )

    return keys.mapInArrow(probe, keys.schema)
