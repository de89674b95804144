"""Tests for the built-in corpus queries against the stored Parquet tables."""

import hashlib
import os
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

from supplywarden.llm import queries
from supplywarden.llm.statements import get_corpus_sql
from tests.builders import values
from tests.comparison import assert_same_rows, run_sql
from tests.llm import brute_force


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def _stored(folder: str, table_name: str, key_col: str, value_col: str) -> dict:
    table = pq.read_table(os.path.join(folder, f"{table_name}.parquet")).sort_by(
        key_col
    )
    return dict(
        zip(table[key_col].to_pylist(), table[value_col].to_pylist(), strict=True)
    )


@pytest.mark.parametrize(
    "name",
    [
        "archived_pages",
        "url_verdicts",
        "near_duplicate_documents",
        "benchmark_contamination",
    ],
)
def test_query_matches_reference_sql(spark, folder, name):
    actual = getattr(queries, name)(spark, folder).toArrow()
    assert_same_rows(actual, run_sql(folder, get_corpus_sql(name)))


@pytest.mark.parametrize(
    ("query", "label", "fold", "n_folds"),
    [
        (queries.toxicity_scores, "toxic", 2, 4),
        (queries.quality_scores, "quality", 0, 5),
    ],
)
def test_classifier_is_accurate_on_held_out_fold(
    spark, folder, query, label, fold, n_folds
):
    rows = query(spark, folder).collect()
    labels = _stored(folder, "labels", "doc_id", label)
    texts = _stored(folder, "documents", "doc_id", "text")
    assert sorted(row.doc_id for row in rows) == list(texts)
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % n_folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for true_label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == true_label
        ]
        assert np.mean([row.predicted == true_label for row in held_out_rows]) >= 0.6
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        np.mean([row.predicted == labels[row.doc_id] for row in held_out_rows]) >= 0.9
    )


def test_repeated_strings_match_brute_force(spark, data_dir):
    texts = list(_stored(data_dir, "documents", "doc_id", "text").values())
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for text, kept_bytes in zip(
            texts, brute_force.remove_repeated_substrings(texts, 200), strict=True
        )
    ]
    result_df = queries.repeated_strings(spark, data_dir)
    assert (
        values(result_df, "n_bytes", "n_removed", "kept_sha256", by="doc_id")
        == expected
    )


def test_paragraph_deduplication_removes_long_duplicate_passages(spark, folder):
    def count_duplicate_shingles(texts: list[str]) -> int:
        shingle_sets = [
            brute_force.shingles(text, 50) for text in texts if len(text.split()) >= 50
        ]
        return sum(map(len, shingle_sets)) - len(set().union(*shingle_sets))

    before = list(_stored(folder, "documents", "doc_id", "text").values())
    after = values(queries.deduplicated_paragraphs(spark, folder), "text", by="doc_id")
    assert count_duplicate_shingles(after) < count_duplicate_shingles(before) / 100
    assert np.mean(np.array(before, object) == np.array(after, object)) > 0.5


def test_embedding_neighbours_meet_target_recall(spark, folder):
    embeddings = _stored(folder, "embeddings", "vec_id", "embedding")
    ids = np.array(list(embeddings))
    vectors = np.array(list(embeddings.values()))
    scores = np.where(ids[:, None] == ids, -np.inf, vectors @ vectors.T)
    nearest_ids = ids[np.argsort(-scores, kind="stable")[:, :20]]
    expected = {
        (query_id, vec_id)
        for query_id, neighbours in zip(ids, nearest_ids, strict=True)
        for vec_id in neighbours
    }
    actual = values(queries.embedding_neighbours(spark, folder), "query_id", "vec_id")
    assert len(actual) == 20 * np.count_nonzero(ids % 20 == 0)
    assert len(expected.intersection(actual)) >= 0.9 * len(actual)


def test_source_mix_preserves_total_word_count(spark, folder):
    texts = _stored(folder, "documents", "doc_id", "text").values()
    mix_df = queries.source_mix(spark, folder)
    word_counts, sampled_counts = np.array(
        values(mix_df, "size", "taken", by="doc_id")
    ).T
    assert word_counts.tolist() == [
        len(brute_force.split_on_whitespace(text)) for text in texts
    ]
    assert (sampled_counts <= 3 * word_counts).all()
    assert sampled_counts.sum() == pytest.approx(word_counts.sum(), rel=1e-3)
