"""Exact substring deduplication across a corpus using sharded suffix arrays.

Equal strings contain the same anchor (minimizer): the short substring with the smallest hash. The
suffixes of a corpus can therefore be sorted in independent buckets, one per anchor. Consecutive
suffixes usually share an anchor and are shuffled together as one segment, and a segment's text is
shuffled only if its anchor occurs more than once. Hashes are used only for bucketing; equality is
determined by comparing bytes.

A bucket that is too large for one task is salted into chunks, whose suffix arrays resolve its
frequent strings. Each chunk forwards one occurrence of each distinct string to the next round,
where the strings are re-bucketed by longer anchors and sorted again.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, xxhash64

from supplywarden.llm.arrays import (
    GOLDEN_GAMMA,
    find_minimizers,
    lengths_to_parent_indices,
    ranges,
    find_runs,
)
from supplywarden.llm.corpus import Corpus
from supplywarden.llm.deep_shallow import sort_suffixes
from supplywarden.llm.spans import (
    SPAN_SCHEMA,
    remove_spans,
    merge_spans,
    with_span_text,
)
from supplywarden.llm.staging import (
    compute_group_size_limit,
    cluster_by_key,
    shuffle_hash_lookup,
    checkpoint_and_cleanup,
)
from supplywarden.llm.texts import (
    TextBuffer,
    iter_group_blocks,
    iter_text_blocks,
    to_utf8_bytes,
)
from supplywarden.settings import Setting
from supplywarden.sources.scratch import materialize_result

# Maximum number of suffixes sorted as one bucket. Each segment adds a fixed overhead for its bytes.
MAX_BUCKET_SUFFIXES = Setting("spark.supplywarden.llm.bucketSuffixes", 1 << 20)
_SEGMENT_OVERHEAD_SUFFIXES = 32

# Periodic text repeats one anchor indefinitely, so split it into segments of about this length.
_MAX_SEGMENT_LENGTH = 1024
# Each round reduces the number of candidate anchor positions in a string by this factor.
_ANCHOR_REFINEMENT_STEP = 12
# Number of positions processed at a time when selecting anchors, so the arrays fit in CPU cache.
_STRIDE = 1 << 15

_SEGMENT_SCHEMA = f"{SPAN_SCHEMA}, anchor long, uses int"


def remove_repeated_strings(docs: DataFrame, min_bytes: int = 200) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` that occurs more than once.

    Duplicates are detected on the original input and all occurrences are removed, whether they are
    in the same or different documents and whether or not they overlap. Substrings are compared as
    UTF-8 bytes and never cross document boundaries. Adds ``removed``, the merged byte ranges that
    were removed, and ``kept_bytes``, the exact remaining bytes; ``text`` also drops any multi-byte
    characters split by a removal.

    Null and empty texts, and texts shorter than ``min_bytes``, are unchanged. Duplicate rows count
    as separate occurrences, so each loses its entire text if it is long enough. Ids are ignored.
    Existing columns with the output names are overwritten, and empty input yields empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    corpus = Corpus(docs)
    anchor_bytes = max(1, min_bytes // 3)

    def compute_removals() -> DataFrame:
        return merge_spans(
            _find_repeated_spans(corpus.select("text"), min_bytes, anchor_bytes)
        )

    return remove_spans(
        corpus,
        materialize_result(docs.sparkSession, compute_removals, "repeated-strings"),
    )


def _find_repeated_spans(texts: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return spans that together cover all repeated substrings of ``length`` bytes in ``texts``."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_segments(block, length, anchor_bytes)
            for block in iter_text_blocks(batches)
        )

    segments = checkpoint_and_cleanup(
        texts.mapInArrow(extract_segments, _SEGMENT_SCHEMA), "anchors"
    )
    span_dfs = []
    while True:
        buckets = checkpoint_and_cleanup(
            _find_shared_anchors(segments, length), "buckets"
        )
        total_load, max_load = buckets.agg(F.sum("load"), F.max("load")).first()
        chunk_limit = _compute_chunk_limit(texts.sparkSession, total_load)
        candidates = shuffle_hash_lookup(segments, buckets, "anchor", ["key", "start"])
        if not span_dfs:
            candidates = checkpoint_and_cleanup(
                with_span_text(candidates, texts), "segments"
            )
        anchor_bytes = length - (length - anchor_bytes) // _ANCHOR_REFINEMENT_STEP
        round_output = checkpoint_and_cleanup(
            _sort_buckets(candidates, chunk_limit, length, anchor_bytes),
            "sorted-buckets",
        )
        span_dfs.append(
            round_output.filter("text IS NULL").select("key", "start", "end")
        )
        if (max_load or 0) <= chunk_limit:
            return reduce(DataFrame.union, span_dfs)
        segments = round_output.filter("text IS NOT NULL")


def _compute_chunk_limit(spark: SparkSession, total_load: int | None) -> int:
    """Return the maximum load per chunk.

    A chunk must hold at least several segments, or the number of copies of a string would never
    decrease between rounds.
    """
    group_limit = compute_group_size_limit(
        spark, total_load, MAX_BUCKET_SUFFIXES.get(spark), latitude=256
    )
    return max(group_limit, 8 * _SEGMENT_OVERHEAD_SUFFIXES)


def _find_shared_anchors(segments: DataFrame, length: int) -> DataFrame:
    """Return the anchors that occur more than once, with the ``load`` of each bucket."""
    load = col("end") - col("start") - length + 1 + _SEGMENT_OVERHEAD_SUFFIXES
    aggregations = (F.sum("uses").alias("uses"), F.sum(load).alias("load"))
    return segments.groupBy("anchor").agg(*aggregations).filter("uses > 1").drop("uses")


def _build_segments(
    block: pa.RecordBatch, length: int, anchor_bytes: int
) -> pa.RecordBatch:
    """Group consecutive substrings with equal anchors into segments.

    ``uses`` is the number of positions at which a segment uses its anchor.
    """
    texts = TextBuffer(to_utf8_bytes(block["text"]))
    change_offsets, anchors = _find_anchor_changes(texts, length, anchor_bytes)
    start_limits = texts.starts + np.maximum(texts.lengths - length + 1, 0)
    boundaries = np.sort(np.concatenate([change_offsets, texts.starts, start_limits]))
    text_idx = texts.text_at(boundaries[:-1])
    is_valid = (boundaries[:-1] < boundaries[1:]) & (
        boundaries[:-1] < start_limits[text_idx]
    )
    starts = boundaries[:-1][is_valid]
    ends = boundaries[1:][is_valid]
    text_idx = text_idx[is_valid]
    anchors = anchors[np.searchsorted(change_offsets, starts, "right") - 1]
    hashes = texts.hashes(anchors, np.full(len(anchors), anchor_bytes))

    starts = starts - texts.starts[text_idx]
    ends = ends - texts.starts[text_idx]
    run_starts, uses = find_runs(text_idx, hashes, starts // _MAX_SEGMENT_LENGTH)
    return pa.record_batch(
        {
            "key": block["key"].take(text_idx[run_starts]),
            "start": starts[run_starts].astype(np.int32),
            "end": (ends[run_starts + uses - 1] + length - 1).astype(np.int32),
            "anchor": hashes[run_starts].view(np.int64),
            "uses": uses.astype(np.int32),
        }
    )


def _find_anchor_changes(
    texts: TextBuffer, length: int, anchor_bytes: int
) -> np.ndarray:
    """Return two rows: the substring offsets where the anchor changes, and each anchor's offset."""
    changes = [np.empty((2, 0), np.int64)]
    n_substrings = texts.offsets[-1] - length
    for start in range(0, n_substrings, _STRIDE):
        end = min(start + _STRIDE, n_substrings) + length - 1
        hashes = _rolling_hashes(texts, start, end, anchor_bytes)
        anchors = find_minimizers(hashes, length - anchor_bytes + 1)
        change_offsets, _ = find_runs(anchors)
        changes.append(np.stack([change_offsets, anchors[change_offsets]]) + start)
    changes = np.concatenate(changes, axis=1)
    return changes[:, find_runs(changes[1])[0]]


def _rolling_hashes(texts: TextBuffer, start: int, end: int, width: int) -> np.ndarray:
    """Hash every ``width``-byte window between ``start`` and ``end`` using prefix doubling."""
    hashed_bytes = min(width, 8)
    hashes = (
        texts.heads(slice(start, end - hashed_bytes + 1), hashed_bytes) * GOLDEN_GAMMA
    )
    hashes ^= hashes >> 29
    while hashed_bytes < width:
        step = min(hashed_bytes, width - hashed_bytes)
        hashes = hashes[:-step] * GOLDEN_GAMMA + hashes[step:]
        hashed_bytes += step
    return hashes


def _sort_buckets(
    segments: DataFrame, chunk_limit: int, length: int, next_anchor_bytes: int
) -> DataFrame:
    """Return repeated spans (with null ``text``) and the next-round segments of split buckets."""

    def sort_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_group_blocks(batches, "chunk"):
            suffix_arrays = _ChunkSuffixArrays(block, length)
            tables = [
                pa.table(suffix_arrays.repeated_spans()),
                suffix_arrays.passed_on(next_anchor_bytes),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    n_chunks = ceil(col("load") / chunk_limit)
    chunk_key = xxhash64("anchor", pmod(xxhash64("key", "start"), n_chunks)).alias(
        "chunk"
    )
    salted_df = segments.select(
        chunk_key, (n_chunks > 1).alias("divided"), "uses", "key", "start", "text"
    )
    return cluster_by_key(salted_df, "chunk").mapInArrow(
        sort_chunks, f"{_SEGMENT_SCHEMA}, text binary"
    )


class _ChunkSuffixArrays:
    """Suffix arrays for a block of complete chunks, with identical segments deduplicated."""

    def __init__(self, block: pa.RecordBatch, length: int):
        self._block, self._length = block, length
        text_codes = block["text"].dictionary_encode().indices.to_numpy()
        chunk_idx = lengths_to_parent_indices(find_runs(block["chunk"].to_numpy())[1])
        _, self._rows, row_to_segment, copy_counts = np.unique(
            chunk_idx << 32 | text_codes, True, True, True
        )
        self._is_copy = copy_counts[row_to_segment] > 1
        self._texts = TextBuffer(to_utf8_bytes(block["text"].take(self._rows)))
        self._divided = block["divided"].to_numpy(zero_copy_only=False)[self._rows]

        # Skip sorting an unsplit bucket if it uses its anchor once or has only duplicate segments.
        chunk_starts, n_segments = find_runs(chunk_idx[self._rows])
        uses = np.add.reduceat(block["uses"].to_numpy()[self._rows], chunk_starts)
        needs_sort = (uses > 1) & (
            np.minimum.reduceat(copy_counts, chunk_starts) == 1
        ) | self._divided[chunk_starts]
        n_suffixes = (self._texts.lengths - length + 1) * np.repeat(
            needs_sort, n_segments
        )
        chunk_sizes = np.add.reduceat(n_suffixes, chunk_starts)
        suffixes = ranges(self._texts.starts, n_suffixes)
        self._order, self._tied = sort_suffixes(
            self._texts, suffixes, chunk_sizes, length
        )
        self._in_divided = np.repeat(self._divided[chunk_starts], chunk_sizes)

    def repeated_spans(self) -> pa.RecordBatch:
        """Return spans of duplicate segments and of substrings equal to a sort-order neighbour."""
        rows, starts, ends = self._stretches(
            self._order[self._tied | np.roll(self._tied, -1)]
        )
        duplicate_rows = np.flatnonzero(self._is_copy)
        rows = np.append(rows, duplicate_rows)
        starts = np.append(starts, np.zeros_like(duplicate_rows))
        ends = np.append(
            ends, pc.binary_length(self._block["text"]).to_numpy()[duplicate_rows]
        )
        return self._in_documents(rows, starts, ends)

    def passed_on(self, anchor_bytes: int) -> pa.Table:
        """Build the segments for the next round, using longer anchors.

        They contain one occurrence of each distinct substring in each chunk of a split bucket.
        """
        order = self._order[self._in_divided]
        tied = self._tied[self._in_divided]
        rows, starts, ends = self._stretches(
            np.minimum.reduceat(order, np.flatnonzero(~tied))
        )
        range_texts = {
            "key": np.arange(len(rows)),
            "text": self._bytes(rows, starts, ends),
        }
        segments = _build_segments(
            pa.record_batch(range_texts), self._length, anchor_bytes
        )
        range_idx = segments["key"].to_numpy()
        byte_ranges = rows[range_idx], *(
            starts[range_idx] + segments[bound] for bound in ("start", "end")
        )
        spans = self._in_documents(*byte_ranges)
        columns = [
            *spans.columns,
            segments["anchor"],
            segments["uses"],
            self._bytes(*byte_ranges),
        ]
        return pa.table(columns, [*segments.schema.names, "text"])

    def _stretches(
        self, suffixes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row and byte range covered by the substrings of each run of suffixes."""
        mask = np.zeros(len(self._texts.data), bool)
        mask[suffixes] = True
        boundaries = np.flatnonzero(np.diff(mask, prepend=False))
        segment_idx = self._texts.text_at(boundaries[::2])
        starts, ends = boundaries.reshape(-1, 2).T - self._texts.starts[segment_idx]
        return self._rows[segment_idx], starts, ends + self._length - 1

    def _bytes(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        texts = to_utf8_bytes(self._block["text"].take(rows))
        byte_ranges = zip(texts, starts.tolist(), ends.tolist(), strict=True)
        return pa.array(
            [text[start:end] for text, start, end in byte_ranges], pa.binary()
        )

    def _in_documents(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.RecordBatch:
        base_offsets = self._block["start"].to_numpy()[rows]
        return pa.record_batch(
            {
                "key": self._block["key"].take(rows),
                "start": (base_offsets + starts).astype(np.int32),
                "end": (base_offsets + ends).astype(np.int32),
            }
        )
