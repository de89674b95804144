"""Aggregate corpus-wide counts into a fixed-size array."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from supplywarden.llm.staging import limit_arrow_batch_size
from supplywarden.llm.texts import iter_text_blocks

_N_STRIPES = 256
_STRIPE_SCHEMA = "stripe long, counts binary"


def count_slots(
    texts_df: DataFrame, slot_fn: Callable[[pa.Array], np.ndarray], n_slots: int
) -> np.ndarray:
    """Count how often ``slot_fn`` returns each slot index across the ``text`` column.

    Each task computes partial counts, which are summed by stripe on the executors. Only the
    ``n_slots`` totals are collected to the driver. ``n_slots`` must be a multiple of 256.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_slots, np.int64)
        for block in iter_text_blocks(batches):
            np.add.at(counts, slot_fn(block["text"]), 1)
        yield _compress_stripes(dict(enumerate(counts.reshape(_N_STRIPES, -1))))

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for batch in batches:
            for row in batch.to_pylist():
                sums[row["stripe"]] = sums.get(row["stripe"], 0) + _decompress_counts(
                    row["counts"]
                )
        yield _compress_stripes(sums)

    limit_arrow_batch_size(texts_df.sparkSession)
    partial_counts_df = texts_df.select("text").mapInArrow(
        count_partition, _STRIPE_SCHEMA
    )
    totals = np.zeros((_N_STRIPES, n_slots // _N_STRIPES), np.int64)
    for row in (
        partial_counts_df.repartition("stripe")
        .mapInArrow(merge_counts, _STRIPE_SCHEMA)
        .collect()
    ):
        totals[row.stripe] = _decompress_counts(row.counts)
    return totals.ravel()


def _compress_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    nonzero_stripes = [stripe for stripe, counts in stripes.items() if counts.any()]
    compressed = [
        zstandard.compress(stripes[stripe].tobytes(), 1) for stripe in nonzero_stripes
    ]
    columns = [pa.array(nonzero_stripes, pa.int64()), pa.array(compressed, pa.binary())]
    return pa.record_batch(columns, ["stripe", "counts"])


def _decompress_counts(compressed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(compressed), np.int64)
