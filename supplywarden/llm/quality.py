"""Document quality scoring with a conditional random field (CRF) over lines.

The CRF labels each line good or bad based on its own features and on the features and labels of
its neighbours. A document's quality score is the expected fraction of its bytes in good lines.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import aggregate, arrow_udf, greatest, lit

from supplywarden.distributed.batches import to_list_array, to_matrix, to_vector_array
from supplywarden.llm.arrays import lengths_to_parent_indices, find_runs
from supplywarden.llm.chain_field import fit_chain_crf, compute_marginals
from supplywarden.llm.line_features import N_FEATURES, extract_line_features
from supplywarden.llm.texts import iter_column_blocks, iter_text_blocks
from supplywarden.llm.training import sample_labelled_docs, with_prediction
from supplywarden.sources.scratch import scratch_scope

_LINES_TYPE = (
    "array<struct<line: bigint, n_bytes: bigint, p_good: double, good: boolean>>"
)
_TRAINING_SCHEMA = "draw double, label int, line long, features array<float>"
_TRAINING_CHAIN_LINES = 64


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF that scores document quality line by line."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_training_rows: int = 5000,
        max_training_lines: int = 100_000,
    ) -> "QualityModel":
        """Fit the model on ``labels.quality``, within the given document and line limits.

        Labels are per document, so each line inherits its document's label. Training sequences
        cross document boundaries, which is how the CRF observes transitions between good and bad
        text. Null labels are ignored. If there are no labelled lines, the model predicts a
        probability of 0.5 for every line.
        """

        def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in iter_text_blocks(batches):
                lines = extract_line_features(block["text"])
                rows = block.select(["draw", "label"]).take(
                    lengths_to_parent_indices(lines.counts)
                )
                rows = rows.append_column("line", pa.array(lines.numbers))
                yield rows.append_column("features", to_vector_array(lines.features))

        with scratch_scope(docs.sparkSession):
            sample = sample_labelled_docs(docs, labels, "quality", max_training_rows)
            lines = sample.mapInArrow(featurize, _TRAINING_SCHEMA)
            # If the line limit is exceeded, truncate the longest documents first.
            table = lines.orderBy("line", "draw").limit(max_training_lines).toArrow()
        if not len(table):
            return cls(np.zeros(N_FEATURES + 2))
        table = table.sort_by([("draw", "ascending"), ("line", "ascending")])
        _, chain_lengths = find_runs(np.arange(len(table)) // _TRAINING_CHAIN_LINES)
        return cls(
            fit_chain_crf(
                to_matrix(table["features"]), table["label"].to_numpy(), chain_lengths
            )
        )

    def score(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add ``lines`` (per-line predictions for ``text``), ``score`` and ``predicted``.

        Each element of ``lines`` has the zero-based ``line`` number, ``n_bytes``, the marginal
        probability ``p_good`` and the label ``good``. Blank lines are skipped, and null or blank
        texts score 0. Only ``text`` is read, so duplicate rows get the same score and other columns
        may be null. Existing columns with the output names are overwritten, and empty input yields
        empty output. Scoring does not require a shuffle.
        """
        weights = self.weights

        @arrow_udf(_LINES_TYPE)
        def classify_lines_udf(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [_classify_lines(block, weights) for block in iter_column_blocks(texts)]
            )

        good_bytes = aggregate(
            "lines", lit(0.0), lambda acc, line: acc + line.n_bytes * line.p_good
        )
        total_bytes = aggregate("lines", lit(0.0), lambda acc, line: acc + line.n_bytes)
        classified_df = docs.withColumn("lines", classify_lines_udf("text"))
        return with_prediction(
            classified_df, good_bytes / greatest(total_bytes, lit(1.0)), threshold
        )


def _classify_lines(texts: pa.Array, weights: np.ndarray) -> pa.Array:
    lines = extract_line_features(texts)
    marginals = compute_marginals(weights, lines.features, lines.counts)
    predictions = pa.StructArray.from_arrays(
        [lines.numbers, lines.lengths, marginals, marginals >= 0.5],
        ["line", "n_bytes", "p_good", "good"],
    )
    return to_list_array(predictions, lines.counts)
