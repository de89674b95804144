import numpy as np
import pytest

from supplywarden.llm.linking import CHUNK_BYTES
from supplywarden.llm.paragraphs import Banding, remove_repeated_paragraphs
from tests.builders import session_settings, values
from tests.llm import brute_force
from tests.llm.corpora import (
    documents,
    replace_random_words,
    make_prose,
    with_conflicting_columns,
    words,
)


def _deduplicate_paragraphs(spark, texts: list[str | None]) -> list[str | None]:
    return values(
        remove_repeated_paragraphs(documents(spark, texts)), "text", by="doc_id"
    )


def test_tuned_banding_meets_target_recall_at_threshold():
    banding = Banding.tuned(0.8, recall=0.99)
    n_pairs = 4000
    tokens = np.random.default_rng(0).integers(
        2**64, size=(n_pairs, 100), dtype=np.uint64
    )

    def compute_collision_rate(left: np.ndarray, right: np.ndarray) -> float:
        sizes = np.full(n_pairs, left.shape[1])
        bands = [banding.signatures(side.ravel(), sizes) for side in (left, right)]
        return np.equal(*bands).any(axis=1).mean()

    assert compute_collision_rate(tokens[:, :90], tokens[:, 10:]) > 0.985
    assert compute_collision_rate(tokens[:, :55], tokens[:, 45:]) < 0.01
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.05, recall=0.999)


def test_keeps_first_occurrence_of_near_duplicate_paragraphs(spark):
    shared = make_prose(1, 120)
    unique = [make_prose(seed, 60) for seed in range(10, 15)]
    texts = [
        f"{unique[0]}\n{shared}",
        f"{replace_random_words(shared, 1, 1)}\n{unique[1]}",
        f"{unique[2]}\n{shared.upper()}\n{unique[2]}",
        f"{unique[3]}\nShort and common.",
        f"{unique[4]}\nShort and common.",
    ]
    assert _deduplicate_paragraphs(spark, texts) == [
        texts[0],
        f"\n{unique[1]}",
        f"{unique[2]}\n\n",
        *texts[3:],
    ]


def test_keeps_first_occurrence_of_short_lines(spark, cluster_plans):
    shared_lines = [make_prose(n_words, n_words) for n_words in (5, 9, 25)]
    unique_lines = [make_prose(seed, 8) for seed in range(100, 400)]
    texts = [
        f"{first_line}\n{shared_lines[i % 3]}"
        for i, first_line in enumerate(unique_lines)
    ]
    near_duplicate = f"{shared_lines[1]} more"
    expected = [
        *texts[:3],
        *(f"{first_line}\n" for first_line in unique_lines[3:]),
        "",
        "",
    ]
    assert (
        _deduplicate_paragraphs(spark, [*texts, near_duplicate, near_duplicate])
        == expected
    )


def test_removes_all_text_from_duplicate_short_documents(spark):
    texts = [
        f"{make_prose(1, 2)}\n{make_prose(2, 12)}",
        f"{make_prose(3, 3)}\n{make_prose(4, 4)}",
        make_prose(5, 2),
    ]
    reordered = f"{make_prose(4, 4)}\n{make_prose(3, 3)}"
    assert _deduplicate_paragraphs(spark, [*texts, *texts, reordered]) == [
        *texts,
        "",
        "",
        "",
        reordered,
    ]


def test_clusters_match_brute_force(spark, cluster_plans):
    """The paragraphs are below the minimum passage length, so only whole lines can be removed."""
    texts = [
        make_prose(seed % 5, 45) + f" tail{seed}" * (seed % 4) for seed in range(90)
    ]
    texts += [
        replace_random_words(make_prose(seed % 7, 45), seed, 3) for seed in range(30)
    ]
    group_ids = brute_force.similar_groups(texts, 5, "0.8")
    with session_settings(spark, {CHUNK_BYTES.key: 15_000}):
        actual = _deduplicate_paragraphs(spark, texts)
    assert actual == [text if group_ids[i] == i else "" for i, text in enumerate(texts)]


def test_removes_embedded_passage_after_first_occurrence(spark):
    passage = make_prose(1, 51)
    texts = [
        f"{make_prose(seed, 200)} {passage} {make_prose(seed + 100, 90)}"
        for seed in range(10, 16)
    ]
    texts.append(f"{make_prose(20, 50_000)} {passage}")
    first, *rest = _deduplicate_paragraphs(spark, texts)
    assert first == texts[0]
    for before, after in zip(texts[1:], rest, strict=True):
        prefix, _, suffix = before.partition(passage)
        assert after == prefix + suffix


def test_fully_removes_edge_case_passages_and_preserves_surrounding_text(
    spark, cluster_plans
):
    # The repeated-word runs and line breaks are synthetic test data.
    passage_words = words(1, 50)
    repeated_text = make_prose(2, 50)
    passages = [" ".join(passage_words), "\n".join(words(3, 50)), make_prose(4, 400)]
    passages += [
        f"{f'ha{n} ' * n}{make_prose(n, 30)}" for n in (20, 25, 26, 29, 30, 200)
    ]
    passages += [f"{make_prose(5, 3)} {'ho ' * 200}{make_prose(6, 3)}"]
    # Every excerpt of the first passage first occurs in a document containing only part of that passage.
    partial_texts = [
        f"{make_prose(7, 60)} {' '.join(passage_words[:-1])}",
        f"{' '.join(passage_words[1:])} {make_prose(8, 60)}",
    ]

    def wrap_in_prose(snippets: list[str], start_seed: int) -> list[str]:
        seeded_snippets = enumerate(snippets, start_seed)
        return [
            f"{make_prose(seed, 60)} {snippet} {make_prose(seed + 100, 60)}"
            for seed, snippet in seeded_snippets
        ]

    first_texts = wrap_in_prose(passages, 1000)
    later_texts = wrap_in_prose(passages, 2000)
    actual = _deduplicate_paragraphs(
        spark,
        [
            *partial_texts,
            *first_texts,
            *later_texts,
            *first_texts,
            " ".join([repeated_text] * 5),
        ],
    )
    assert actual[0] == partial_texts[0]
    empty_texts = [""] * len(passages)
    assert actual[3:] == [
        *first_texts[1:],
        *wrap_in_prose(empty_texts, 2000),
        *empty_texts,
        f"{repeated_text} ",
    ]


def test_handles_edge_case_rows(spark):
    text = make_prose(1, 40)
    docs_df = documents(
        spark, [None, "", text, text, text, "größe"], ids=[1, 2, 3, 3, None, 4]
    )
    deduped_df = remove_repeated_paragraphs(
        with_conflicting_columns(docs_df, "removed", "kept_bytes")
    )
    actual = sorted(
        map(tuple, deduped_df.select("doc_id", "text", "start").collect()), key=str
    )
    expected = [(1, None), (2, ""), (3, text), (3, ""), (None, ""), (4, "größe")]
    assert actual == sorted(((*row, "mine") for row in expected), key=str)


def test_empty_input_returns_no_rows(spark):
    assert _deduplicate_paragraphs(spark, []) == []
