"""Paragraph deduplication using MinHash LSH candidates verified by exact Jaccard similarity.

Each line is treated as a paragraph. Line-level matching misses passages that are embedded in a
longer line or span several short lines, so those are found by seed-and-extend matching. Seeds are
word windows at content-defined positions, so every copy of a passage yields the same seeds. When a
seed occurs more than once, the match is extended word by word in both directions. Word sequences
are compared by their 64-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, inline, struct

from supplywarden.distributed.batches import to_vector_array
from supplywarden.llm.arrays import (
    GOLDEN_GAMMA,
    find_minimizers,
    mix64,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_runs,
)
from supplywarden.llm.corpus import Corpus
from supplywarden.llm.linking import JaccardSimilarity, find_similar_components
from supplywarden.llm.spans import (
    SPAN_SCHEMA,
    remove_spans,
    merge_spans,
    with_span_text,
)
from supplywarden.llm.staging import shuffle_hash_lookup, checkpoint_and_cleanup
from supplywarden.llm.texts import TextBuffer, Words, iter_text_blocks, to_utf8_bytes
from supplywarden.sources.scratch import materialize_result

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))
_SPAN_COLUMNS = ("key", "start", "end")


@dataclass(frozen=True)
class Banding:
    """LSH parameters: two sets collide if all ``rows`` MinHashes match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int = 48) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that meets the target.

        The target is a collision probability of at least ``recall`` at similarity ``threshold``.
        """
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).collision_chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
        )

    def collision_chance(self, similarity: float) -> float:
        """Return the probability that two sets with the given Jaccard similarity collide."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def signatures(self, shingles: np.ndarray, set_sizes: np.ndarray) -> np.ndarray:
        """Compute one hash per set and band from concatenated, non-empty shingle sets."""
        starts = lengths_to_offsets(set_sizes)[:-1]
        permuted = shingles.copy()
        band_hashes = np.tile(mix64(np.arange(self.bands)), (len(set_sizes), 1))
        for band in band_hashes.T:
            for _ in range(self.rows):
                permuted *= GOLDEN_GAMMA
                band[:] = mix64(band + np.minimum.reduceat(permuted, starts))
        return band_hashes.view(np.int64)


def remove_repeated_paragraphs(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    recall: float = 0.99,
    passage_words: int = 50,
) -> DataFrame:
    """Deduplicate paragraphs in ``text``, keeping the first in each cluster of similar paragraphs.

    Clusters are the connected components of verified pairs, and paragraphs are ordered by
    ``doc_id`` and then by offset. Two lines at the similarity threshold become a candidate pair
    with probability ``recall``; more similar lines do so with higher probability. Every line with
    at least one shingle is considered.

    Later copies of an exact passage of at least ``passage_words`` words are removed in full,
    regardless of position, as are copies of an entire text of any length. A shorter duplicate is
    removed if its copies share a seed, which is just over half a passage long. A run of one
    repeated word within a line is not treated as a duplicate of itself.

    Adds ``removed``, the byte ranges removed from the original text, and ``kept_bytes``. Null and
    empty texts are unchanged. Among duplicate rows, only one keeps its text. Null ids sort last.
    Existing columns with the output names are overwritten, and empty input yields empty output.
    """
    if passage_words < 2 * similarity.shingle_words:
        raise ValueError("A passage must be at least two shingles long")
    banding = Banding.tuned(similarity.threshold, recall)
    corpus = Corpus(docs)
    texts = corpus.select("text")
    spark = docs.sparkSession
    make_extractor = partial(
        _SpanExtractor,
        shingle_words=similarity.shingle_words,
        passage_words=passage_words,
    )

    def extract_spans(
        df: DataFrame, extract_fn: Callable, extra_schema: str
    ) -> DataFrame:
        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                extract_fn(make_extractor(block)) for block in iter_text_blocks(batches)
            )

        return df.mapInArrow(process_batches, f"{SPAN_SCHEMA}, {extra_schema}")

    def find_duplicate_lines() -> DataFrame:
        extract_lines = partial(_SpanExtractor.lines, banding=banding)
        lines = checkpoint_and_cleanup(
            extract_spans(texts, extract_lines, "node long, signatures array<long>"),
            "paragraphs",
        )
        return _select_duplicate_spans(
            checkpoint_and_cleanup(_cluster_lines(lines, texts, similarity), "clusters")
        )

    def find_shared_seeds() -> DataFrame:
        return _filter_shared_seeds(
            checkpoint_and_cleanup(
                extract_spans(texts, _SpanExtractor.seeds, "seed long, root long"),
                "seeds",
            )
        )

    def find_duplicate_passages() -> DataFrame:
        # Resolve seeds with identical context first, so that few need word-by-word extension.
        seeds = checkpoint_and_cleanup(
            _flag_duplicate_spans(
                materialize_result(spark, find_shared_seeds, "seeds")
            ),
            "marked-seeds",
        )
        unresolved = merge_spans(_filter_shared_seeds(seeds.filter("NOT copy")))
        candidate_spans = with_span_text(
            unresolved.select("key", inline("removed")), texts
        )
        excerpts = checkpoint_and_cleanup(
            extract_spans(candidate_spans, _SpanExtractor.excerpts, "root long"),
            "excerpts",
        )
        return (
            seeds.filter("copy")
            .select(*_SPAN_COLUMNS)
            .union(_select_duplicate_spans(excerpts))
        )

    def compute_removals() -> DataFrame:
        return merge_spans(
            materialize_result(spark, find_duplicate_lines, "lines").union(
                find_duplicate_passages()
            )
        )

    return remove_spans(
        corpus, materialize_result(spark, compute_removals, "repeated-paragraphs")
    )


def _cluster_lines(
    lines: DataFrame, texts: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    """Return the lines that have an exact or near duplicate, with their cluster id as ``root``.

    Lines with identical words share a ``node``, so they are joined and verified only once.
    """
    distinct_lines = lines.groupBy("node").agg(
        F.min(struct(*_SPAN_COLUMNS, "signatures")).alias("first")
    )
    distinct_lines = checkpoint_and_cleanup(
        distinct_lines.select("node", "first.*"), "distinct-paragraphs"
    )

    def with_text(nodes: DataFrame) -> DataFrame:
        node_spans = distinct_lines.drop("signatures").join(
            nodes.hint("shuffle_hash"), "node"
        )
        return with_span_text(node_spans, texts)

    signatures = distinct_lines.select("node", explode("signatures").alias("signature"))
    components = find_similar_components(signatures, with_text, similarity)
    exact_duplicates = lines.groupBy("node").count().filter("count > 1")
    edges = components.union(components.select("root", "root")).union(
        exact_duplicates.select("node", "node")
    )
    roots = checkpoint_and_cleanup(
        edges.groupBy("node").agg(F.min("root").alias("root")), "roots"
    )
    return shuffle_hash_lookup(
        lines.drop("signatures"), roots, "node", _SPAN_COLUMNS
    ).drop("node")


def _filter_shared_seeds(spans: DataFrame) -> DataFrame:
    """Filter materialized spans to those whose ``seed`` occurs more than once."""
    shared_seeds = spans.groupBy("seed").count().filter("count > 1").drop("count")
    return shuffle_hash_lookup(
        spans,
        checkpoint_and_cleanup(shared_seeds, "shared-seeds"),
        "seed",
        _SPAN_COLUMNS,
    )


def _flag_duplicate_spans(clustered_spans: DataFrame) -> DataFrame:
    """Add a ``copy`` flag marking spans that start after the first span of their cluster ends."""
    first_spans = clustered_spans.groupBy("root").agg(
        F.min(struct(*_SPAN_COLUMNS)).alias("kept"), count("*").alias("spans")
    )
    first_spans = checkpoint_and_cleanup(
        first_spans.filter("spans > 1").drop("spans"), "kept-paragraphs"
    )
    is_duplicate = expr("kept IS NOT NULL AND (key != kept.key OR start >= kept.end)")
    return (
        shuffle_hash_lookup(clustered_spans, first_spans, "root", _SPAN_COLUMNS, "left")
        .withColumn("copy", is_duplicate)
        .drop("kept")
    )


def _select_duplicate_spans(clustered_spans: DataFrame) -> DataFrame:
    """Return the spans that start after the first span of their cluster ends."""
    return _flag_duplicate_spans(clustered_spans).filter("copy").select(*_SPAN_COLUMNS)


class _SpanExtractor:
    """Extracts line, seed and excerpt spans from a block of full texts or text spans.

    An excerpt is a sliding window of ``passage_words // 2 + 1`` words. A stutter is a run of one
    repeated word that is at least as long as an excerpt.
    """

    def __init__(self, block: pa.RecordBatch, shingle_words: int, passage_words: int):
        self._block = block
        self._words: Words = TextBuffer(
            to_utf8_bytes(block["text"]), lower=True
        ).words()
        self._first_words = lengths_to_offsets(self._words.counts)[:-1]
        self._text_of = lengths_to_parent_indices(self._words.counts)
        self._shingle_words = shingle_words
        self._passage_words = passage_words
        self._excerpt_words = passage_words // 2 + 1
        self._hashes = hashes = self._words.hashes()
        self._sums = np.zeros(len(hashes) + 1, np.uint64)
        np.cumsum(
            hashes * np.full(len(hashes), GOLDEN_GAMMA).cumprod(), out=self._sums[1:]
        )
        self._rewind = np.full(len(hashes), _GOLDEN_GAMMA_INVERSE).cumprod()

    def lines(self, banding: Banding) -> pa.RecordBatch:
        """Return lines that contain a shingle, with ``node`` (content hash) and ``signatures``."""
        newline_offsets = np.flatnonzero(self._words.texts.data == ord("\n"))
        line_ends = np.searchsorted(self._words.starts, newline_offsets)
        word_counts = np.diff(line_ends, prepend=0)
        has_shingle = word_counts >= self._shingle_words
        starts = (line_ends - word_counts)[has_shingle]
        word_counts = word_counts[has_shingle]
        shingle_counts = word_counts - self._shingle_words + 1
        signatures = to_vector_array(
            banding.signatures(
                self._shingle_at[ranges(starts, shingle_counts)], shingle_counts
            )
        )
        return self._spans(
            starts,
            word_counts,
            node=self._wording(starts, word_counts),
            signatures=signatures,
        )

    def seeds(self) -> pa.RecordBatch:
        """Return a span per ``seed``, covering all words that a passage containing it can include.

        Spans with the same seed and words share a ``root``. A text shorter than a passage is its
        own seed, and a run of one repeated word yields a single span regardless of its length.
        """
        word_counts = self._words.counts
        width = self._excerpt_words
        seed_starts = self._chosen_excerpts()
        context_words = self._passage_words - width
        text_idx = self._text_of[seed_starts]
        starts = np.maximum(seed_starts - context_words, self._first_words[text_idx])
        n_words = (
            np.minimum(
                seed_starts + width + context_words,
                (self._first_words + word_counts)[text_idx],
            )
            - starts
        )
        seed = self._wording(seed_starts, width)
        root = mix64(self._wording(starts, n_words)).view(np.int64) ^ seed

        is_short = (word_counts > 0) & (word_counts < self._passage_words)
        text_hashes = self._wording(self._first_words[is_short], word_counts[is_short])
        run_hashes = self._wording(self._stutters[0], width)
        return pa.concat_batches(
            [
                self._spans(starts, n_words, seed=seed, root=root),
                self._spans(
                    self._first_words[is_short],
                    word_counts[is_short],
                    seed=text_hashes,
                    root=text_hashes,
                ),
                self._spans(*self._stutters, seed=run_hashes, root=run_hashes),
            ]
        )

    def excerpts(self) -> pa.RecordBatch:
        """Return all excerpts, except those of one repeated word, with their hash as ``root``."""
        width = self._excerpt_words
        starts = self._windows(width)
        starts = starts[~self._stutter_at[starts]]
        return self._spans(starts, width, root=self._wording(starts, width))

    def _chosen_excerpts(self) -> np.ndarray:
        """Select each passage's minimizer: the excerpt starting with the smallest shingle hash."""
        # Rank repeated-word runs last, since every position in them yields the same excerpt.
        ranks = np.where(self._stutter_at, ~np.uint64(0), self._shingle_at >> 1)
        minimizers = find_minimizers(
            ranks, self._passage_words - self._excerpt_words + 1
        )
        seed_starts = minimizers[self._windows(self._passage_words)]
        seed_starts = seed_starts[find_runs(seed_starts)[0]]
        return seed_starts[~self._stutter_at[seed_starts]]

    def _windows(self, width: int) -> np.ndarray:
        """Return the start index of every window of ``width`` words that fits within one text."""
        return ranges(self._first_words, np.maximum(self._words.counts - width + 1, 0))

    @cached_property
    def _shingle_at(self) -> np.ndarray:
        shingles, counts = self._words.shingles(self._shingle_words)
        shingle_at = np.zeros(len(self._hashes), np.uint64)
        shingle_at[ranges(self._first_words, counts)] = shingles
        return shingle_at

    @cached_property
    def _stutters(self) -> tuple[np.ndarray, np.ndarray]:
        """Start index and length of each repeated-word run at least as long as an excerpt."""
        starts, n_words = find_runs(self._hashes, self._text_of)
        is_long = n_words >= self._excerpt_words
        return starts[is_long], n_words[is_long]

    @cached_property
    def _stutter_at(self) -> np.ndarray:
        """Mask of the words that start an excerpt consisting of one repeated word."""
        starts, n_words = self._stutters
        mask = np.zeros(len(self._hashes), bool)
        mask[ranges(starts, n_words - self._excerpt_words + 1)] = True
        return mask

    def _wording(self, starts: np.ndarray, n_words: np.ndarray | int) -> np.ndarray:
        """Compute a position-independent polynomial hash of each word range."""
        sums = self._sums[starts + n_words] - self._sums[starts]
        return (sums * self._rewind[starts]).view(np.int64)

    def _spans(
        self, first_word: np.ndarray, n_words: np.ndarray | int, **extra_columns
    ) -> pa.RecordBatch:
        words = self._words
        last_word = first_word + n_words - 1
        text_idx = self._text_of[first_word]
        base_offsets = words.texts.starts[text_idx]
        if "start" in self._block.column_names:
            base_offsets = base_offsets - self._block["start"].to_numpy()[text_idx]
        return pa.record_batch(
            {
                "key": self._block["key"].take(text_idx),
                "start": (words.starts[first_word] - base_offsets).astype(np.int32),
                "end": (
                    words.starts[last_word] + words.lengths[last_word] - base_offsets
                ).astype(np.int32),
                **extra_columns,
            }
        )
