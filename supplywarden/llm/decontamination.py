"""Detect and remove training documents that overlap with a benchmark.

A word-level suffix array is built locally for each shard of the corpus. Every benchmark suffix
that meets the minimum length is binary-searched in every shard, yielding its exact matches with
their lengths and positions. The corpus is not shuffled unless the benchmark is too large for a
single pass.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_agg,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    array_sort,
    arrow_udf,
    col,
    concat_ws,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    when,
    xxhash64,
)

from supplywarden.distributed.batches import to_list_array
from supplywarden.functions.columns import alias_columns
from supplywarden.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    iter_weighted_slices,
    ranges,
    find_runs,
)
from supplywarden.llm.corpus import Corpus, unique_column_name
from supplywarden.llm.staging import checkpoint_and_cleanup
from supplywarden.llm.texts import (
    ALPHANUMERIC,
    TextBuffer,
    Words,
    iter_column_blocks,
    to_utf8_bytes,
)
from supplywarden.llm.word_suffixes import search, build_suffix_array
from supplywarden.settings import MIB, Setting
from supplywarden.sources.scratch import materialize_result

# Maximum benchmark size to broadcast at once. Larger benchmarks are processed in multiple passes.
BENCHMARK_BYTES = Setting("spark.supplywarden.llm.benchmarkBytes", 8 * MIB)

_SHARD_BYTES = 4 * MIB
_OCCURRENCES_PER_BATCH = 1 << 20


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Annotate each document with its matches in ``benchmark`` (columns ``item_id`` and ``text``).

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A match
    is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.

    Adds the following columns:

    - ``n_words``: the number of words in the document.
    - ``hit_words``: the zero-based positions of the words covered by any match.
    - ``item_ids``: the sorted IDs of the matched items.
    - ``contaminated``: whether the document has any match.
    - ``longest_match``: ``n_words``, ``first_word`` and ``item_id`` of the longest exact match,
      with ties broken by earliest position and then smallest item ID. Null for a clean document.

    Null text has no words, and an item without words matches nothing. Duplicate item IDs are listed
    once. An item with a null ID produces matches but is not listed. Duplicate documents each keep
    their row. Existing columns with the output names are overwritten. Empty input gives empty
    output, and an empty benchmark marks every document as clean.
    """
    matches_col = unique_column_name(docs, "_findings")
    matches = col(matches_col)

    def merge_arrays(field: str) -> Column:
        return array_sort(array_distinct(array_compact(flatten(matches[field]))))

    def with_sort_key(match: Column) -> Column:
        fields = {
            "n_words": match.length,
            "first_word": match.first_word,
            "item_id": match.item_id,
        }
        sort_key = struct(-match.length, match.first_word, match.item_id.isNull())
        return when(
            match.length > 0,
            struct(sort_key, struct(alias_columns(fields)).alias("match")),
        )

    output_cols = {
        "n_words": matches[0].n_words,
        "hit_words": merge_arrays("hit_words"),
        "item_ids": merge_arrays("item_ids"),
        "longest_match": array_min(transform(matches, with_sort_key)).match,
        "contaminated": array_max(matches.length) > 0,
    }
    return (
        _with_benchmark_matches(docs, benchmark, window_words, matches_col)
        .withColumns(output_cols)
        .drop(matches_col)
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_words: int = 10
) -> DataFrame:
    """Return the documents that :func:`find_contamination` marks as clean, with the input schema."""
    matches_col = unique_column_name(docs, "_findings")
    annotated_df = _with_benchmark_matches(docs, benchmark, window_words, matches_col)
    return annotated_df.filter(array_max(col(matches_col).length) == 0).drop(
        matches_col
    )


def _with_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, window_words: int, output_col: str
) -> DataFrame:
    """Add the array column ``output_col``, with one match summary per benchmark partition."""
    if window_words < 1:
        raise ValueError("window_words must be positive")
    items_df = checkpoint_and_cleanup(
        benchmark.select("item_id", "text").distinct(), "benchmark"
    )
    total_bytes = items_df.agg(
        F.sum(octet_length(concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_partitions = math.ceil(
        (total_bytes or 1) / BENCHMARK_BYTES.get(docs.sparkSession)
    )
    if n_partitions == 1:
        return docs.withColumn(output_col, array(_findings(items_df, window_words)))

    corpus = Corpus(docs)
    partition_id = pmod(xxhash64("item_id", "text"), lit(n_partitions))

    def match_in_passes() -> DataFrame:
        match_exprs = (
            _findings(items_df.filter(partition_id == i), window_words)
            for i in range(n_partitions)
        )
        pass_dfs = [
            checkpoint_and_cleanup(corpus.select(expr.alias("found")), "quotations")
            for expr in match_exprs
        ]
        return (
            reduce(DataFrame.union, pass_dfs)
            .groupBy("key")
            .agg(array_agg("found").alias(output_col))
        )

    return corpus.attach(
        materialize_result(docs.sparkSession, match_in_passes, "findings")
    )


def _findings(items_df: DataFrame, window_words: int) -> Column:
    """Build a column that matches ``text`` against a benchmark partition small enough to broadcast."""
    broadcast_items = items_df.sparkSession.sparkContext.broadcast(
        items_df.toArrow().sort_by("item_id")
    )
    item_id_type = items_df.schema["item_id"].dataType.simpleString()

    @arrow_udf(
        f"n_words long, hit_words array<long>, item_ids array<{item_id_type}>, "
        f"length long, first_word long, item_id {item_id_type}"
    )
    def find_matches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        benchmark = _BenchmarkSuffixes(broadcast_items.value, window_words)
        for batch in batches:
            yield from (
                _DocumentShard(block, benchmark).report()
                for block in iter_column_blocks(batch, _SHARD_BYTES)
            )

    return find_matches("text")


def _words(column: pa.Array | pa.ChunkedArray) -> Words:
    return TextBuffer(to_utf8_bytes(column), lower=True).words(ALPHANUMERIC)


def _concat_with_separator(
    token_ids: np.ndarray, counts: np.ndarray, end: int
) -> np.ndarray:
    """Insert the separator ``end`` after each text in a flat array of token IDs."""
    return np.insert(token_ids, np.cumsum(counts), end)


class _BenchmarkSuffixes:
    """The benchmark encoded as token IDs, with the suffixes that are at least one window long."""

    def __init__(self, items: pa.Table, window_words: int):
        words = _words(items["text"])
        encoded = words.spelled().dictionary_encode()
        self.ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.tokens = _concat_with_separator(
            encoded.indices.to_numpy() + 1, words.counts, end=-1
        )
        self.item_at = lengths_to_parent_indices(words.counts + 1)
        self.window = np.clip(words.counts, 1, window_words)
        self.suffixes = ranges(
            lengths_to_offsets(words.counts + 1)[:-1], words.counts - self.window + 1
        )
        self.shortest = self.window[words.counts > 0].min(initial=window_words)
        self.longest = words.counts.max(initial=0)


class _DocumentShard:
    """A block of documents with its suffix array."""

    def __init__(self, texts: pa.Array, benchmark: _BenchmarkSuffixes):
        words = _words(texts)
        token_ids = (
            pc.index_in(words.spelled(), benchmark.vocabulary).fill_null(-1).to_numpy()
            + 1
        )
        self._tests = benchmark
        self._n_words = words.counts
        self._tokens = _concat_with_separator(token_ids, words.counts, end=0)
        self._starts = lengths_to_offsets(words.counts + 1)[:-1]
        self._order = build_suffix_array(
            self._tokens, benchmark.shortest, benchmark.longest
        )

    def _doc_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._starts, positions, "right") - 1

    def _quotations(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find the benchmark matches in this shard.

        Returns the length and item index of the longest match starting at each token, and the
        distinct (document, item) index pairs that match.
        """
        benchmark = self._tests
        match_lengths, match_items = np.zeros((2, len(self._tokens)), np.int64)
        doc_item_pairs = np.empty((0, 2), np.int64)
        for matches in search(
            self._tokens, self._order, benchmark.tokens, benchmark.suffixes
        ):
            item_idx = benchmark.item_at[matches.suffix]
            intervals = np.column_stack(
                [matches.low, matches.high - matches.low, item_idx]
            )
            intervals = np.unique(
                intervals[matches.length >= benchmark.window[item_idx]], axis=0
            )
            starts, sizes, item_idx = intervals[find_runs(intervals[:, 0])[0]].T
            positions = self._order[ranges(starts, sizes)]
            match_lengths[positions], match_items[positions] = (
                matches.length,
                np.repeat(item_idx, sizes),
            )

            starts, sizes, item_idx = intervals[
                matches.length == benchmark.window[intervals[:, 2]]
            ].T
            for batch in iter_weighted_slices(sizes, _OCCURRENCES_PER_BATCH):
                doc_idx = self._doc_at(self._order[ranges(starts[batch], sizes[batch])])
                pairs = np.column_stack(
                    [doc_idx, np.repeat(item_idx[batch], sizes[batch])]
                )
                doc_item_pairs = np.unique(
                    np.vstack([doc_item_pairs, pairs[find_runs(*pairs.T)[0]]]), axis=0
                )
        return match_lengths, match_items, doc_item_pairs

    def report(self) -> pa.StructArray:
        match_lengths, match_items, doc_item_pairs = self._quotations()
        n_docs = len(self._starts)
        item_ids = self._tests.ids
        positions = np.arange(len(match_lengths))
        hit_positions = np.flatnonzero(
            np.maximum.accumulate(positions + match_lengths) > positions
        )
        hit_docs = self._doc_at(hit_positions)
        hits_by_length = hit_positions[
            np.lexsort((-match_lengths[hit_positions], hit_docs))
        ]
        first_hits, _ = find_runs(hit_docs)
        longest_starts = self._starts.copy()
        longest_starts[hit_docs[first_hits]] = hits_by_length[first_hits]

        def group_by_document(
            values: np.ndarray | pa.Array, doc_idx: np.ndarray
        ) -> pa.Array:
            return to_list_array(values, np.bincount(doc_idx, minlength=n_docs))

        return pa.record_batch(
            {
                "n_words": self._n_words,
                "hit_words": group_by_document(
                    hit_positions - self._starts[hit_docs], hit_docs
                ),
                "item_ids": group_by_document(
                    item_ids.take(doc_item_pairs[:, 1]), doc_item_pairs[:, 0]
                ),
                "length": match_lengths[longest_starts],
                "first_word": longest_starts - self._starts,
                "item_id": item_ids.take(
                    pa.array(
                        match_items[longest_starts],
                        mask=match_lengths[longest_starts] == 0,
                    )
                ),
            }
        ).to_struct_array()
