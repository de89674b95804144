import random
from fractions import Fraction
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from supplywarden.llm.components import (
    EDGE_SCHEMA,
    EDGES_PER_TASK,
    connected_components,
)
from supplywarden.llm.count_tree import CountTree, build_count_vectors
from supplywarden.llm.jaccard_join import (
    compute_group_signatures,
    near_duplicate_groups,
)
from supplywarden.llm.linking import CHUNK_BYTES, JaccardSimilarity
from tests.builders import make_df, session_settings, values
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_prose,
    with_conflicting_columns,
    words,
)


def _make_near_duplicate_texts() -> list[str | None]:
    """Build texts of varying length, with variants above and below the similarity thresholds."""
    texts = [None, "", " \t", "One", "one ", "one two", "ONE\ntwo", "Ärger", "ärger"]
    for seed, length in enumerate((4, 12, 30, 60, 130, 300, 700)):
        original = make_prose(seed, length)
        texts += [
            original,
            original.upper(),
            f"{original} {make_prose(seed + 50, 1 + length // 9)}",
        ]
        texts += [
            replace_random_words(original, n_edits, n_edits)
            for n_edits in range(1, 2 + length // 25, 2)
        ]
    random.Random(0).shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "threshold"), [(3, "0.9"), (5, "0.8"), (1, "0.5")])
def test_groups_match_brute_force(spark, width, threshold):
    texts = _make_near_duplicate_texts()
    groups_df = near_duplicate_groups(
        documents(spark, texts), JaccardSimilarity(width, float(threshold))
    )
    shingle_counts = [len(brute_force.shingles(text, width)) for text in texts]
    expected = zip(
        shingle_counts, brute_force.similar_groups(texts, width, threshold), strict=True
    )
    assert values(groups_df, "n_shingles", "component_id", by="doc_id") == list(
        expected
    )


def test_similarity_threshold_is_inclusive(spark):
    tokens = words(1, 12)
    texts = [" ".join(tokens), " ".join(tokens[:-1]), " ".join(tokens[2:])]
    groups_df = near_duplicate_groups(
        documents(spark, texts), JaccardSimilarity(3, 0.9)
    )
    assert values(groups_df, "n_shingles", "component_id", by="doc_id") == [
        (10, 0),
        (9, 0),
        (8, 2),
    ]


def test_splitting_skewed_buckets_preserves_groups(spark, cluster_plans):
    frequent_text = make_prose(1, 200)
    tokens = words(2, 400)
    texts = [frequent_text] * 60 + [
        replace_random_words(frequent_text, seed, 1 + seed % 6) for seed in range(120)
    ]
    texts += [" ".join(tokens[start : start + 200]) for start in range(0, 200, 5)]
    random.Random(1).shuffle(texts)
    expected = brute_force.similar_groups(texts, 3, "0.9")
    assert 10 < len(set(expected)) < 100
    with session_settings(spark, {CHUNK_BYTES.key: 40_000, EDGES_PER_TASK.key: 150}):
        groups_df = near_duplicate_groups(
            documents(spark, texts), JaccardSimilarity(3, 0.9)
        )
    assert values(groups_df, "component_id", by="doc_id") == expected


def test_long_texts_are_compared_without_truncation(spark):
    base_text = make_prose(1, 60_000)
    texts = [
        base_text,
        replace_random_words(base_text, 0, 500),
        f"{base_text} {make_prose(2, 30_000)}",
    ]
    groups_df = near_duplicate_groups(documents(spark, texts))
    assert values(groups_df, "component_id", by="doc_id") == [0, 0, 2]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    text_a = make_prose(1, 20)
    text_b = make_prose(2, 20)
    docs_df = documents(
        spark,
        [text_a, text_a, text_a, text_b, None, None],
        ids=[None, 7, 7, None, 3, 3],
    )
    groups_df = near_duplicate_groups(
        with_conflicting_columns(docs_df, "component_id", "n_shingles")
    )
    actual = groups_df.select(
        "doc_id", "component_id", "is_representative", "node"
    ).collect()
    expected = [(None, 7, False), (7, 7, True), (7, 7, False), (None, None, True)]
    expected += [(3, 3, True)] * 2
    assert sorted(map(tuple, actual), key=str) == sorted(
        ((*row, "mine") for row in expected), key=str
    )


def test_empty_input_returns_no_rows(spark):
    groups_df = near_duplicate_groups(documents(spark, []))
    assert groups_df.select("doc_id", "n_shingles", "component_id").collect() == []


def test_similar_sets_always_share_a_signature():
    rng = np.random.default_rng(0)
    threshold = Fraction(4, 5)
    rarity = rng.integers(1, 256, 64).astype(np.uint8)
    for union_size in range(5, 1500, 5):
        tokens = rng.integers(2**64, size=union_size, dtype=np.uint64)
        n_right_only = rng.integers(union_size // 5 + 1)
        left, right = (
            tokens[n_right_only:],
            tokens[: union_size - (union_size // 5 - n_right_only)],
        )
        signatures = (
            compute_group_signatures(side, rarity, threshold) for side in (left, right)
        )
        assert len(np.intersect1d(*signatures))


def test_count_tree_keeps_all_similar_pairs_and_prunes_most_others():
    texts = [
        replace_random_words(make_prose(seed % 40, 80), seed, seed % 3)
        for seed in range(120)
    ]
    tokens, sizes = JaccardSimilarity(3).sets(pa.array(texts))
    indices = np.arange(len(texts))
    tree = CountTree(
        build_count_vectors(tokens, sizes), indices, np.zeros_like(indices)
    )
    candidate_pairs = np.hstack(list(tree.surviving_pairs(Fraction(4, 5), indices)))
    shingle_sets = [brute_force.shingles(text, 3) for text in texts]
    similar_pairs = {
        (i, j)
        for i, j in combinations(indices, 2)
        if 5 * len(shingle_sets[i] & shingle_sets[j])
        >= 4 * len(shingle_sets[i] | shingle_sets[j])
    }
    assert similar_pairs <= set(map(tuple, np.sort(candidate_pairs.T)))
    assert candidate_pairs.shape[1] < 2 * len(similar_pairs)


def test_connected_components_handles_long_chain_and_high_degree_node(
    spark, cluster_plans
):
    nodes = random.Random(0).sample(range(400), 400)
    edges = [*pairwise(nodes[:150]), *((nodes[150], n) for n in nodes[151:350])]
    edges_df = make_df(spark, EDGE_SCHEMA, [(max(edge), min(edge)) for edge in edges])
    with session_settings(spark, {EDGES_PER_TASK.key: 60}):
        actual = dict(connected_components(edges_df.repartition(8)).collect())
    expected = enumerate(brute_force.smallest_reachable(400, edges))
    assert actual == {node: root for node, root in expected if node != root}
