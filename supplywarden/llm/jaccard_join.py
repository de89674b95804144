"""Exact Jaccard self-join of documents on word n-grams, using count-vector R-trees.

A corpus does not fit in one tree, so documents are first partitioned by signature across many small
trees. This blocking step has no false negatives: if two sets differ in at most ``d`` shingles, and
the shingles are hashed into groups, then at most ``d`` groups differ. Under a global ordering of
the groups, the first ``d + 1`` of each set therefore have a group in common (prefix filtering).
Groups with many rare shingles sort first, so documents that share only boilerplate rarely collide.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode

from supplywarden.distributed.batches import to_list_array
from supplywarden.llm.arrays import mix64
from supplywarden.llm.corpus import Corpus
from supplywarden.llm.linking import JaccardSimilarity, find_similar_components
from supplywarden.llm.staging import checkpoint_and_cleanup
from supplywarden.llm.tallies import count_slots
from supplywarden.llm.texts import TextBuffer, iter_text_blocks, to_utf8_bytes
from supplywarden.sources.scratch import materialize_result

# Number of hash slots for shingle counts. Collisions affect performance but not correctness.
_FREQUENCY_SLOTS = 1 << 22
_MIN_GROUP_BITS = 6


def near_duplicate_groups(
    docs: DataFrame, similarity: JaccardSimilarity = JaccardSimilarity()
) -> DataFrame:
    """Assign each document to its connected component in the similarity graph.

    Adds ``n_shingles`` (the size of the document's shingle set), ``component_id`` (the smallest
    ``doc_id`` in the component) and ``is_representative`` (true for exactly one row per component,
    which has that ID).

    A text with fewer words than the shingle size is a single shingle. Null or blank text has no
    shingles and matches nothing. Repeated rows are treated as duplicates of each other. Null IDs
    sort last, so ``component_id`` is null only if all IDs in the component are. Existing columns
    with the output names are overwritten, and empty input gives empty output. The result is exact
    at any threshold, but blocking only prunes effectively at about 0.7 and above.
    """
    corpus = Corpus(docs)

    def build_components() -> DataFrame:
        return corpus.keys_to_ids(
            _assign_component_ids(corpus.select("text"), similarity), "component_id"
        )

    return corpus.attach(
        materialize_result(docs.sparkSession, build_components, "near-duplicate-groups")
    )


def _assign_component_ids(
    texts_df: DataFrame, similarity: JaccardSimilarity
) -> DataFrame:
    broadcast_rarity = texts_df.sparkSession.sparkContext.broadcast(
        _compute_rarity_scores(texts_df, similarity)
    )
    threshold = similarity.fraction

    def compute_signatures(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            shingles, sizes = similarity.sets(block["text"])
            shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
            signatures = [
                compute_group_signatures(s, broadcast_rarity.value, threshold)
                for s in shingle_sets
            ]
            signature_lists = to_list_array(
                np.concatenate(signatures), np.array([len(sigs) for sigs in signatures])
            )
            yield pa.record_batch(
                {
                    "node": block["key"],
                    "n_shingles": sizes,
                    "signatures": signature_lists,
                }
            )

    schema = "node long, n_shingles long, signatures array<long>"
    signatures_df = checkpoint_and_cleanup(
        texts_df.mapInArrow(compute_signatures, schema), "signatures"
    )
    components_df = find_similar_components(
        signatures_df.select("node", explode("signatures").alias("signature")),
        lambda nodes_df: texts_df.toDF("node", "text").join(
            nodes_df.hint("shuffle_hash"), "node"
        ),
        similarity,
    )
    return signatures_df.join(
        components_df.hint("shuffle_hash"), "node", "left"
    ).select(
        col("node").alias("key"),
        "n_shingles",
        coalesce("root", "node").alias("component_id"),
        col("root").isNull().alias("is_representative"),
    )


def _compute_rarity_scores(
    texts_df: DataFrame, similarity: JaccardSimilarity
) -> np.ndarray:
    """Score each hash slot from 255 (typical corpus count) down to 1 (unusually frequent).

    A large corpus fills every slot, so each count is scored by its excess over the median, relative
    to the median absolute deviation, which grows much more slowly than the corpus.
    """

    def hash_to_slots(column: pa.Array) -> np.ndarray:
        shingles, _ = (
            TextBuffer(to_utf8_bytes(column), lower=True)
            .words()
            .shingles(similarity.shingle_words)
        )
        return (shingles % _FREQUENCY_SLOTS).view(np.int64)

    counts = count_slots(texts_df, hash_to_slots, _FREQUENCY_SLOTS).astype(np.float32)
    excess = counts - np.median(counts)
    outlier_threshold = 3 * np.median(np.abs(excess)) + 1
    return np.maximum(
        255 * (outlier_threshold / np.maximum(excess, outlier_threshold)) ** 2, 1
    ).astype(np.uint8)


def compute_group_signatures(
    shingles: np.ndarray, rarity_scores: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return group hashes for a shingle set such that every similar set shares at least one.

    The number of groups is a power of two that depends on the set size. Two sets collide at the
    group count of the larger one, so signatures are also generated for every group count up to that
    of the largest possible match.
    """
    if not len(shingles):
        return np.empty(0, np.int64)

    def max_differences(size: int) -> int:
        return (
            size * (threshold.denominator - threshold.numerator) // threshold.numerator
        )

    def group_bits(size: int) -> int:
        return max(_MIN_GROUP_BITS, math.ceil(math.log2(2 * max_differences(size) + 2)))

    size = len(shingles)
    weights = rarity_scores[(shingles % len(rarity_scores)).view(np.int64)]
    prefixes = []
    for bits in range(group_bits(size), group_bits(size + max_differences(size)) + 1):
        group_ids = (shingles >> (64 - bits)).view(np.int64)
        group_sums = np.arange(1 << bits, 2 << bits, dtype=np.uint64)
        np.add.at(group_sums, group_ids, shingles)
        signatures = mix64(group_sums).view(np.int64)
        order = np.lexsort((signatures, -np.bincount(group_ids, weights, 1 << bits)))
        prefixes.append(signatures[order[: max_differences(size) + 1]])
    return np.concatenate(prefixes)
