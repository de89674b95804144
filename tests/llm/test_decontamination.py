import random

import pytest

from supplywarden.llm.decontamination import (
    BENCHMARK_BYTES,
    decontaminate,
    find_contamination,
)
from tests.builders import make_df, get_physical_plan, session_settings, values
from tests.llm import brute_force
from tests.llm.corpora import (
    BENCHMARK_SCHEMA,
    documents,
    make_prose,
    with_conflicting_columns,
    words,
)

_RESULT_COLUMNS = ("n_words", "hit_words", "item_ids", "longest_match")


def _assert_equals_brute_force(spark, texts: list, items: dict, window: int) -> None:
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, items.items())
    result_df = find_contamination(documents(spark, texts), benchmark_df, window)
    expected = [brute_force.quotations(text, items, window) for text in texts]
    assert values(result_df, *_RESULT_COLUMNS, by="doc_id") == expected


def test_matching_ignores_ascii_case_and_punctuation(spark):
    question = words(1, 30)
    items = {
        2: " ".join(question),
        10: " ".join(question[15:]),
        3: "Größe? Ja!",
        4: "...",
        5: None,
    }
    texts = [
        None,
        "",
        f"{make_prose(2, 20)} {' '.join(question[3:12])} {make_prose(3, 20)}",
        f"{make_prose(4, 20)} {', '.join(question[3:13]).upper()} {make_prose(5, 20)}",
        "\n".join(question + question[:11]),
        "größe_ja and GRÖßE ja",
        " ".join(question[:5]),
        " ".join(question[5:10]),
    ]
    _assert_equals_brute_force(spark, texts, items, 10)


@pytest.mark.parametrize("benchmark_bytes", [10_000, 150])
def test_finds_overlapping_matches_with_small_vocabulary(spark, benchmark_bytes):
    rng = random.Random(0)

    def make_random_text(max_words: int, vocabulary: str) -> str:
        return " ".join(rng.choices(vocabulary, k=rng.randint(3, max_words)))

    texts = [make_random_text(60, "aabbc") for _ in range(40)] + ["a " * 80]
    items = {item_id: make_random_text(25, "ab") for item_id in range(12)} | {
        12: "a " * 20
    }
    with session_settings(spark, {BENCHMARK_BYTES.key: benchmark_bytes}):
        _assert_equals_brute_force(spark, texts, items, 6)


def test_removes_long_document_with_match_at_end(spark):
    item = make_prose(1, 25)
    long_text = make_prose(2, 800_000)
    docs = documents(spark, [f"{long_text} {item}", long_text, None])
    clean_df = decontaminate(docs, make_df(spark, BENCHMARK_SCHEMA, [(1, item)]))
    assert clean_df.columns == docs.columns
    assert values(clean_df, "doc_id") == [1, 2]
    assert "Exchange" not in get_physical_plan(clean_df)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    text_with_id = make_prose(1, 12)
    text_without_id = make_prose(2, 12)
    benchmark_df = make_df(
        spark,
        BENCHMARK_SCHEMA,
        [(1, text_with_id), (1, text_with_id), (1, "other"), (None, text_without_id)],
    )
    docs = documents(
        spark,
        [text_with_id, text_with_id, text_without_id, "clean"],
        ids=[5, 5, None, 6],
    )
    result_df = find_contamination(
        with_conflicting_columns(docs, *_RESULT_COLUMNS),
        with_conflicting_columns(benchmark_df),
    )
    assert values(result_df, "item_ids", "contaminated", "key", by="doc_id") == [
        ([], True, "mine"),
        ([1], True, "mine"),
        ([1], True, "mine"),
        ([], False, "mine"),
    ]


def test_handles_empty_inputs(spark):
    benchmark_df = make_df(spark, BENCHMARK_SCHEMA, [(1, "a b")])
    assert find_contamination(documents(spark, []), benchmark_df).collect() == []
    assert (
        decontaminate(documents(spark, ["a b", None]), benchmark_df.limit(0)).count()
        == 2
    )
