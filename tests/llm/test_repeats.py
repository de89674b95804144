import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from supplywarden.llm.arrays import ranges
from supplywarden.llm.deep_shallow import sort_suffixes
from supplywarden.llm.repeats import MAX_BUCKET_SUFFIXES, remove_repeated_strings
from supplywarden.llm.texts import TextBuffer
from tests.builders import session_settings, values
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_prose,
    with_conflicting_columns,
)

_BYTE_CHUNKS_STRATEGY = st.lists(
    st.sampled_from([b"a", b"b", b"\xff", b"\x00", b"ab" * 11, b"a" * 30])
)


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(_BYTE_CHUNKS_STRATEGY.map(b"".join), min_size=1, max_size=4),
    st.integers(1, 60),
)
def test_sort_suffixes_orders_suffixes_and_flags_ties(buckets, depth):
    text_buffer = TextBuffer(buckets)
    sizes = np.maximum(text_buffer.lengths - depth + 1, 0)
    sorted_offsets, is_tied = sort_suffixes(
        text_buffer, ranges(text_buffer.starts, sizes), sizes, depth
    )
    expected = []
    for bucket, size in zip(buckets, sizes, strict=True):
        substrings = sorted(bucket[start : start + depth] for start in range(size))
        expected += [
            (substring, substring in substrings[:i])
            for i, substring in enumerate(substrings)
        ]
    assert (
        list(
            zip(
                (text_buffer.raw[offset : offset + depth] for offset in sorted_offsets),
                is_tied,
                strict=True,
            )
        )
        == expected
    )


def _make_edge_case_texts() -> list[str | None]:
    shared_text = make_prose(1, 150)
    repeated_text = make_prose(2, 60)
    min_length_text = make_prose(3, 80)[:200]
    return [
        None,
        "",
        "short",
        "short",
        f"{make_prose(10, 90)} {shared_text} {make_prose(11, 40)}",
        f"{replace_random_words(shared_text, 0, 2)} {make_prose(12, 70)}",
        f"{repeated_text} {make_prose(13, 30)} {repeated_text}",
        f"1{min_length_text}2",
        f"3{min_length_text}4",
        f"5{make_prose(4, 80)[:199]}6",
        f"7{make_prose(4, 80)[:199]}8",
        "z" * 200,
        "y" * 201,
        f"{make_prose(14, 50)} {'ha' * 3000} {make_prose(15, 50)}",
        f"ä{'😀' * 20}{make_prose(5, 40)}é",
        f"Ĥ{'😀' * 20}{make_prose(5, 40)}è",
        f"{make_prose(16, 30_000)} {shared_text}",
    ]


@pytest.mark.parametrize("length", [200, 23])
def test_substring_deduplication_matches_brute_force(spark, length):
    texts = _make_edge_case_texts()
    deduped_df = remove_repeated_strings(documents(spark, texts), length)
    assert values(
        deduped_df, "kept_bytes", by="doc_id"
    ) == brute_force.remove_repeated_substrings(texts, length)


def test_splitting_oversized_buckets_preserves_result(spark, cluster_plans):
    frequent_text = make_prose(1, 70)
    rng = random.Random(0)
    texts = [frequent_text] * 30 + [
        replace_random_words(frequent_text, seed, 2) for seed in range(60)
    ]
    texts += ["".join(rng.choices("ab", [40, 1], k=600)) for _ in range(10)]
    with session_settings(spark, {MAX_BUCKET_SUFFIXES.key: 400}):
        deduped_df = remove_repeated_strings(documents(spark, texts), 200)
    assert values(
        deduped_df, "kept_bytes", by="doc_id"
    ) == brute_force.remove_repeated_substrings(texts, 200)


def test_matches_do_not_span_document_boundaries(spark):
    full_text = make_prose(1, 100)[:300]
    texts = [full_text[:150], full_text[150:], full_text]
    assert (
        values(remove_repeated_strings(documents(spark, texts)), "text", by="doc_id")
        == texts
    )


def test_merges_removed_ranges_and_drops_partial_utf8_characters(spark):
    docs_df = documents(spark, ["äabcdé-abcd", "Ĥabcdè", "wxyzabcd", "wxyz"])
    first, _, third, _ = remove_repeated_strings(docs_df, 4).orderBy("doc_id").collect()
    assert (first.text, first.kept_bytes) == ("-", b"\xc3\xa9-")
    assert list(map(tuple, first.removed)) == [(1, 7), (9, 13)]
    assert list(map(tuple, third.removed)) == [(0, 8)]


def test_handles_null_ids_duplicate_ids_and_conflicting_columns(spark):
    duplicate_text = make_prose(1, 60)
    unique_text = make_prose(2, 60)
    docs_df = documents(
        spark, [duplicate_text, duplicate_text, unique_text, None], ids=[3, 3, None, 4]
    )
    deduped_df = remove_repeated_strings(
        with_conflicting_columns(docs_df, "removed", "kept_bytes")
    )
    expected = [(unique_text, "mine"), ("", "mine"), ("", "mine"), (None, "mine")]
    assert values(deduped_df, "text", "end", by="doc_id") == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_strings(documents(spark, [])).collect() == []
