"""Cluster verified near duplicates from signature collisions without materializing all pairs.

The smallest node with a given signature is its leader, and all nodes with that signature are its
followers. Followers are grouped by leader, so each text is shuffled once per leader rather than
once per signature. Within a task, a count-vector R-tree generates candidate pairs, their exact
Jaccard similarity is computed, and only a spanning forest is emitted.

A group that is too large for one task is hash-partitioned into chunks twice with different salts,
which connects large clusters of duplicates in linear time. Texts that remain outside the group's
largest component are then compared with the whole group, one pair of chunks at a time, so no edge
between components is missed.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)

from supplywarden.distributed.joins import join_lookup
from supplywarden.llm.arrays import (
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    find_runs,
)
from supplywarden.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    contract_edges,
    union_pairs,
)
from supplywarden.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from supplywarden.llm.staging import (
    compute_group_size_limit,
    cluster_by_key,
    shuffle_hash_lookup,
    checkpoint_and_cleanup,
)
from supplywarden.llm.texts import (
    TextBuffer,
    iter_column_blocks,
    iter_group_blocks,
    to_utf8_bytes,
)
from supplywarden.settings import MIB, Setting

# Maximum text size per chunk of a group. A fixed per-row overhead also bounds the row count.
CHUNK_BYTES = Setting("spark.supplywarden.llm.chunkBytes", 4 * MIB)
_ROW_OVERHEAD_BYTES = 2048


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard similarity of their word shingle sets meets a threshold.

    Words are split on ASCII whitespace, with A-Z lowercased. Shingles are stored as 64-bit hashes.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie in (0, 1]"
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction without floating-point error, so that 9/10 meets 0.9."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def sets(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated sorted shingle sets of a text column, and the size of each set."""
        word_blocks = (
            TextBuffer(to_utf8_bytes(block), lower=True).words()
            for block in iter_column_blocks(column)
        )
        shingle_sets = (words.shingle_sets(self.shingle_words) for words in word_blocks)
        tokens, sizes = map(np.concatenate, zip(*shingle_sets, strict=True))
        return tokens, sizes


def find_similar_components(
    signatures_df: DataFrame,
    with_text: Callable[[DataFrame], DataFrame],
    similarity: JaccardSimilarity,
) -> DataFrame:
    """Return the :func:`connected_components` of all similar texts that share a signature.

    ``signatures_df`` is a materialized DataFrame of ``node`` and ``signature`` for non-blank texts.
    ``with_text`` adds the ``text`` column to a DataFrame with one row per ``node``.
    """
    signature_stats_df = signatures_df.groupBy("signature").agg(
        F.min("node").alias("leader"), count("*").alias("holders")
    )
    leaders_df = checkpoint_and_cleanup(
        signature_stats_df.filter("holders > 1").drop("holders"), "leaders"
    )
    followers_df = (
        shuffle_hash_lookup(signatures_df, leaders_df, "signature", ["node"])
        .groupBy("node")
        .agg(collect_set("leader").alias("leaders"))
    )
    followers_df = checkpoint_and_cleanup(followers_df, "followers")
    row_bytes = (octet_length("text") + _ROW_OVERHEAD_BYTES).alias("weight")
    candidates_df = checkpoint_and_cleanup(
        with_text(followers_df).select("node", "leaders", "text", row_bytes), "texts"
    )
    members_df = candidates_df.select(
        explode("leaders").alias("leader"), "node", "text", "weight"
    )

    spark = signatures_df.sparkSession
    total_bytes = members_df.agg(F.sum("weight")).first()[0]
    chunk_bytes = compute_group_size_limit(
        spark, total_bytes, CHUNK_BYTES.get(spark), latitude=16
    )
    chunk_counts_df = members_df.groupBy("leader").agg(
        ceil(F.sum("weight") / chunk_bytes).alias("chunks")
    )
    large_groups_df = checkpoint_and_cleanup(
        chunk_counts_df.filter("chunks > 1"), "large-groups"
    )

    tiles_df = _assign_tiles_twice(
        join_lookup(members_df, large_groups_df, ["leader"], ["node"], "left")
    )
    components_df = connected_components(_find_tile_edges(tiles_df, similarity))
    if large_groups_df.isEmpty():
        return components_df
    large_group_members_df = join_lookup(
        members_df, large_groups_df, ["leader"], ["node"], "semi"
    )
    cross_tiles_df = _build_cross_component_tiles(
        large_group_members_df, components_df, chunk_bytes
    )
    return connected_components(
        components_df.union(_find_tile_edges(cross_tiles_df, similarity))
    )


def _assign_tiles_twice(members_df: DataFrame) -> DataFrame:
    salts = when(col("chunks").isNull(), lit([0])).otherwise(lit([0, 1]))
    chunk_id = pmod(xxhash64("node", "deal"), col("chunks"))
    tile_id = xxhash64("leader", "deal", chunk_id).alias("tile")
    return members_df.withColumn("deal", explode(salts)).select(tile_id, "node", "text")


def _build_cross_component_tiles(
    members_df: DataFrame, components_df: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Build tiles that compare each text outside its group's largest component with the whole group."""
    # Replace each node with its component root, then deduplicate texts within each component.
    labelled_df = shuffle_hash_lookup(
        members_df, components_df, "node", ["leader"], "left"
    )
    labelled_df = labelled_df.select(
        "leader", coalesce("root", "node").alias("node"), "text", "weight"
    )
    texts_df = checkpoint_and_cleanup(labelled_df.distinct(), "large-group-texts")

    def count_chunks(size_bytes: Column) -> Column:
        return ceil(size_bytes / chunk_bytes)

    layout_df = (
        texts_df.groupBy("leader", "node")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("leader")
        .agg(
            max_by("node", "weight").alias("largest"),
            count_chunks(F.max("weight")).alias("inner"),
            count_chunks(F.sum("weight") - F.max("weight")).alias("outer"),
        )
    )
    layout_df = checkpoint_and_cleanup(
        layout_df.filter(col("outer") > 0), "tile-layout"
    )
    n_inner = col("inner")
    n_outer = col("outer")
    row_hash = xxhash64("node", "text")
    in_largest = col("node") == col("largest")
    chunk_id = when(in_largest, n_outer + pmod(row_hash, n_inner)).otherwise(
        pmod(row_hash, n_outer)
    )
    partner_chunks = sequence(
        lit(0), when(in_largest, n_outer).otherwise(n_outer + n_inner) - 1
    )
    tile_id = xxhash64("leader", least("own", "partner"), greatest("own", "partner"))
    return (
        join_lookup(texts_df, layout_df, ["leader"], ["node", "text"])
        .select(
            "leader",
            "node",
            "text",
            chunk_id.alias("own"),
            explode(partner_chunks).alias("partner"),
        )
        .filter("own != partner")
        .select(tile_id.alias("tile"), "node", "text")
    )


def _find_tile_edges(tiles_df: DataFrame, similarity: JaccardSimilarity) -> DataFrame:
    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _find_block_edges(block, similarity)
            for block in iter_group_blocks(batches, "tile")
        )

    return cluster_by_key(tiles_df, "tile").mapInArrow(find_edges, EDGE_SCHEMA)


def _find_block_edges(
    block: pa.RecordBatch, similarity: JaccardSimilarity
) -> pa.RecordBatch:
    """Return a spanning forest connecting nodes with identical texts, or similar texts within a tile."""
    nodes = block["node"].to_numpy()
    tiles = block["tile"].to_numpy()
    encoded_texts = block["text"].dictionary_encode()
    row_to_text = encoded_texts.indices.to_numpy()
    labels = np.arange(len(encoded_texts.dictionary))
    _, first_row, row_to_node = np.unique(nodes, return_index=True, return_inverse=True)
    union_pairs(labels, row_to_text, row_to_text[first_row[row_to_node]])

    order = np.lexsort((row_to_text, tiles))
    candidate_rows = order[find_runs(tiles[order], row_to_text[order])[0]]
    _, tile_sizes = find_runs(tiles[candidate_rows])
    candidate_rows = candidate_rows[np.repeat(tile_sizes > 1, tile_sizes)]
    if len(candidate_rows):
        tokens, sizes = similarity.sets(encoded_texts.dictionary)
        token_sets = _TokenSets(tokens, sizes)
        tree = CountTree(
            build_count_vectors(tokens, sizes),
            row_to_text[candidate_rows],
            tiles[candidate_rows],
        )
        for pairs in tree.surviving_pairs(similarity.fraction, labels):
            token_sets.unite_similar(labels, pairs, similarity.fraction)

    text_to_node = np.empty(len(labels), np.int64)
    text_to_node[row_to_text] = nodes
    return contract_edges(nodes, text_to_node[labels[row_to_text]])


class _TokenSets:
    """Sorted token sets, indexed for vectorized pairwise intersection."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray):
        vocabulary, self._ranks = np.unique(tokens, return_inverse=True)
        self._stride = len(vocabulary)
        self._sizes = sizes
        self._starts = lengths_to_offsets(sizes)
        self._entries = lengths_to_parent_indices(sizes) * self._stride + self._ranks

    def _overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        sizes = self._sizes[right]
        pair_idx = lengths_to_parent_indices(sizes)
        lookup_keys = left[pair_idx].astype(np.int64) * self._stride
        lookup_keys += self._ranks[ranges(self._starts[right], sizes)]
        is_match = (
            self._entries.take(np.searchsorted(self._entries, lookup_keys), mode="clip")
            == lookup_keys
        )
        return np.bincount(pair_idx[is_match], minlength=len(left))

    def unite_similar(
        self, labels: np.ndarray, pairs: np.ndarray, threshold: Fraction
    ) -> None:
        """Union the candidate pairs that meet ``threshold``, updating ``labels`` in place.

        Each round verifies one pair per right-hand set, then drops pairs that are already connected.
        """
        while pairs.size:
            _, batch_idx = np.unique(pairs[1], return_index=True)
            left, right = pairs[:, batch_idx]
            total_sizes = self._sizes[left] + self._sizes[right]
            is_similar = meets_jaccard_threshold(
                self._overlaps(left, right), total_sizes, threshold
            )
            union_pairs(labels, left[is_similar], right[is_similar])
            pairs = np.delete(pairs, batch_idx, axis=1)
            pairs = pairs[:, np.not_equal(*labels[pairs])]
