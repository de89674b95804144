"""Score documents for toxicity after deobfuscating their text.

The classifier is a sparse logistic regression on the words and word stems of the deobfuscated text.
Term weights are non-negative, so padding with benign text does not mask toxic content.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, desc, sqrt

from supplywarden.distributed.batches import to_list_array
from supplywarden.llm.arrays import lengths_to_parent_indices, find_runs
from supplywarden.llm.deobfuscation import Deobfuscator, fit_character_model
from supplywarden.llm.staging import checkpoint_and_cleanup
from supplywarden.llm.texts import (
    ALPHANUMERIC,
    TextBuffer,
    iter_column_blocks,
    iter_text_blocks,
    to_utf8_bytes,
)
from supplywarden.llm.training import (
    minimise_with_adam,
    sample_labelled_docs,
    sigmoid,
    with_prediction,
)
from supplywarden.sources.scratch import scratch_scope

_STEM_BYTES = (4, 5, 6, 7)
# Term density is the number of occurrences per this many words.
_DENSITY_WORDS = 100
_LASSO, _RIDGE = 0.25, 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A broadcast character model (4 MiB), the selected vocabulary and the regression weights."""

    characters: Broadcast
    terms: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs_df: DataFrame,
        labels_df: DataFrame,
        max_training_rows: int = 20_000,
        max_terms: int = 1000,
    ) -> "ToxicityModel":
        """Fit the character model on all of ``docs_df`` and the classifier on ``labels_df.toxic``.

        The classifier trains on at most ``max_training_rows`` labelled documents, untruncated. Null
        labels are ignored. If there are no labelled documents, every text scores 0.
        """
        spark = docs_df.sparkSession
        char_model = spark.sparkContext.broadcast(fit_character_model(docs_df))
        with scratch_scope(spark):
            sample_df = sample_labelled_docs(
                docs_df, labels_df, "toxic", max_training_rows
            )
            deobfuscated_text = _deobfuscate(char_model, col("text")).alias("text")
            sample_df = checkpoint_and_cleanup(
                sample_df.select("draw", "label", deobfuscated_text), "restored-sample"
            )
            vocabulary = _select_top_terms(sample_df, max_terms)
            return cls(
                char_model,
                vocabulary,
                _fit_logistic_regression(
                    _collect_term_hits(sample_df, vocabulary), len(vocabulary)
                ),
            )

    def restore(self, text: Column) -> Column:
        """Return the lowercased, deobfuscated text that the classifier uses as input."""
        return _deobfuscate(self.characters, text)

    def score(self, docs_df: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``score``, the probability that the full ``text`` is toxic, and ``predicted``.

        Only ``text`` is read, so duplicate rows get the same score and other columns may be null.
        Null or empty text is scored as having no vocabulary terms. Existing columns with the output
        names are overwritten, and empty input gives empty output. Scoring requires no shuffle.
        """
        char_model = self.characters
        vocabulary = self.terms
        weights = self.weights

        @arrow_udf("double")
        def toxicity_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
            deobfuscator = Deobfuscator(char_model.value)
            for column in columns:
                scores = [np.empty(0)]
                for block in iter_column_blocks(column):
                    hits = _count_term_hits(
                        [text.encode() for text in deobfuscator.restore(block)],
                        vocabulary,
                    )
                    scores.append(
                        sigmoid(_SparseDesignMatrix(pa.table(hits)).log_odds(weights))
                    )
                yield pa.array(np.concatenate(scores))

        return with_prediction(docs_df, toxicity_udf("text"), threshold)


def _deobfuscate(char_model: Broadcast, text: Column) -> Column:
    @arrow_udf("string")
    def deobfuscate_udf(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        deobfuscator = Deobfuscator(char_model.value)
        for column in columns:
            texts = [
                text
                for block in iter_column_blocks(column)
                for text in deobfuscator.restore(block)
            ]
            yield pa.array(texts, pa.string())

    return deobfuscate_udf(text)


def _extract_terms(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return every word and stem as an int64, the text index of each, and per-text word counts."""
    words = TextBuffer(texts).words(ALPHANUMERIC)
    word_text_idx = lengths_to_parent_indices(words.counts)
    terms = [words.hashes()]
    term_text_idx = [word_text_idx]
    for n_bytes in _STEM_BYTES:
        long_words = np.flatnonzero(words.lengths >= n_bytes)
        terms.append(words.texts.heads(words.starts[long_words], n_bytes))
        term_text_idx.append(word_text_idx[long_words])
    return (
        np.concatenate(terms).view(np.int64),
        np.concatenate(term_text_idx),
        words.counts,
    )


def _count_pairs(
    text_idx: np.ndarray, term_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct (text, term) pairs and their counts. Indices must fit in 32 bits."""
    pairs = np.sort(text_idx << 32 | term_idx)
    run_starts, counts = find_runs(pairs)
    return pairs[run_starts] >> 32, pairs[run_starts] & 0xFFFFFFFF, counts


def _select_top_terms(sample_df: DataFrame, max_terms: int) -> np.ndarray:
    """Select the terms most strongly associated with the toxic label, ranked by z-score."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            terms, term_text_idx, _ = _extract_terms(to_utf8_bytes(block["text"]))
            encoded_terms = pa.array(terms).dictionary_encode()
            text_idx, term_idx, _ = _count_pairs(
                term_text_idx, encoded_terms.indices.to_numpy()
            )
            toxic_counts = np.bincount(
                term_idx, block["label"].to_numpy()[text_idx]
            ).astype(np.int64)
            columns = {
                "term": encoded_terms.dictionary,
                "docs": np.bincount(term_idx),
                "toxic": toxic_counts,
            }
            yield pa.record_batch(columns)

    base_rate = sample_df.agg(avg("label")).first()[0] or 0.0
    z_score = (F.sum("toxic") - base_rate * F.sum("docs")) / sqrt(F.sum("docs") + 2)
    ranked_terms_df = (
        sample_df.mapInArrow(count_doc_frequencies, "term long, docs long, toxic long")
        .groupBy("term")
        .agg(z_score.alias("lean"), F.sum("toxic").alias("toxic"))
        .filter("lean > 0 AND toxic > 1")
        .orderBy(desc("lean"), "term")
    )
    return np.array([row.term for row in ranked_terms_df.take(max_terms)], np.int64)


def _count_term_hits(texts: list[bytes], vocabulary: np.ndarray) -> dict[str, pa.Array]:
    """Return each text's word count, matching ``vocabulary`` indices and term frequencies."""
    terms, term_text_idx, n_words = _extract_terms(texts)
    vocab_idx = pc.index_in(terms, pa.array(vocabulary)).fill_null(-1).to_numpy()
    matched = np.flatnonzero(vocab_idx >= 0)
    text_idx, term_idx, counts = _count_pairs(
        term_text_idx[matched], vocab_idx[matched]
    )
    lengths = np.bincount(text_idx, minlength=len(texts))
    return {
        "n_words": pa.array(n_words),
        "terms": to_list_array(term_idx.astype(np.int32), lengths),
        "counts": to_list_array(counts.astype(np.int32), lengths),
    }


def _collect_term_hits(sample_df: DataFrame, vocabulary: np.ndarray) -> pa.Table:
    def extract_hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            hits = _count_term_hits(to_utf8_bytes(block["text"]), vocabulary)
            yield pa.record_batch(
                {"draw": block["draw"], "label": block["label"], **hits}
            )

    schema = "draw double, label int, n_words long, terms array<int>, counts array<int>"
    return sample_df.mapInArrow(extract_hits, schema).toArrow().sort_by("draw")


class _SparseDesignMatrix:
    """A sparse design matrix: the intercept, then each term's log count and log density."""

    def __init__(self, hits: pa.Table):
        self._n_rows = len(hits)
        text_idx = pc.list_parent_indices(hits["terms"]).to_numpy()
        term_idx, counts = (
            pc.list_flatten(hits[name]).to_numpy() for name in ("terms", "counts")
        )
        n_words = np.maximum(hits["n_words"].to_numpy()[text_idx], _DENSITY_WORDS)
        raw_features = np.concatenate([counts, counts * (_DENSITY_WORDS / n_words)])
        self._rows = np.concatenate([text_idx, text_idx])
        self._columns = np.concatenate([2 * term_idx + 1, 2 * term_idx + 2])
        self._values = np.log2(1 + raw_features)

    def log_odds(self, weights: np.ndarray) -> np.ndarray:
        contributions = self._values * weights[self._columns]
        return weights[0] + np.bincount(self._rows, contributions, self._n_rows)

    def term_slopes(self, residuals: np.ndarray, n_weights: int) -> np.ndarray:
        return np.bincount(
            self._columns, self._values * residuals[self._rows], n_weights
        )


def _fit_logistic_regression(hits: pa.Table, n_terms: int) -> np.ndarray:
    lower_bounds = np.append(-np.inf, np.zeros(2 * n_terms))
    if not len(hits):
        return lower_bounds
    design_matrix = _SparseDesignMatrix(hits)
    labels = hits["label"].to_numpy()

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        residuals = sigmoid(design_matrix.log_odds(weights)) - labels
        gradient = (
            design_matrix.term_slopes(residuals, len(weights))
            + _LASSO
            + _RIDGE * weights
        )
        gradient[0] = residuals.sum()
        return gradient

    return minimise_with_adam(compute_gradient, lower_bounds, steps=400, rate=0.2)
