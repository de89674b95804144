"""Quality classifier tests. The low-quality text is synthetic test data."""

from itertools import product

import numpy as np
import pytest

from supplywarden.llm.chain_field import fit_chain_crf, compute_marginals
from supplywarden.llm.quality import QualityModel
from tests.builders import make_df, get_physical_plan, values
from tests.llm.corpora import (
    LABELS_SCHEMA,
    documents,
    make_sentences,
    with_conflicting_columns,
    words,
)

N_DOCS = 240


def _make_junk_line(seed: int) -> str:
    variants = (
        " | ".join(words(seed, 9)),
        f"{words(seed, 1)[0]} " * 15,
        f"$$$ {seed * 7919} !!! ###",
    )
    return variants[seed % len(variants)]


def _is_high_quality(number: int) -> bool:
    return number % 4 != 0


def _make_text(number: int) -> str:
    seeds = range(10 * number, 10 * number + 1 + number % 5)
    return "\n".join(
        make_sentences(seed, 3) if _is_high_quality(number) else _make_junk_line(seed)
        for seed in seeds
    )


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, map(_make_text, range(N_DOCS)))


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [
        (doc_id, int(_is_high_quality(doc_id)), None) for doc_id in range(N_DOCS // 2)
    ]
    edge_case_labels = [(None, 1, 0), (N_DOCS - 1, None, 0), (10**9, 0, 1), labels[0]]
    return QualityModel.fit(
        corpus, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


def test_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([5, 0, 1, 3])
    weights = rng.normal(size=5)
    features = rng.normal(size=(lengths.sum(), 3))
    expected = []
    for unary_scores in np.split(
        features @ weights[:-2] + weights[-2], np.cumsum(lengths)[:-1]
    ):
        label_sequences = np.array(list(product((0, 1), repeat=len(unary_scores))))
        n_equal_neighbours = (np.diff(label_sequences) == 0).sum(axis=1)
        potentials = np.exp(
            label_sequences @ unary_scores + weights[-1] * n_equal_neighbours
        )
        expected.extend(potentials @ label_sequences / potentials.sum())
    np.testing.assert_allclose(compute_marginals(weights, features, lengths), expected)


def test_crf_learns_correlation_between_adjacent_labels():
    rng = np.random.default_rng(1)
    labels = np.repeat(rng.integers(2, size=300), 10)
    features = (labels + rng.normal(size=len(labels)))[:, None]
    lengths = np.full(30, 100)
    marginals = compute_marginals(
        fit_chain_crf(features, labels, lengths), features, lengths
    )
    assert np.mean((features[:, 0] > 0.5) == labels) < 0.72
    assert np.mean((marginals > 0.5) == labels) > 0.83


def test_classifies_held_out_documents_correctly(model, corpus):
    held_out_df = model.score(corpus).filter(f"doc_id >= {N_DOCS // 2}")
    expected = [int(_is_high_quality(doc_id)) for doc_id in range(N_DOCS // 2, N_DOCS)]
    assert values(held_out_df, "predicted", by="doc_id") == expected


def test_score_is_length_weighted_mean_of_line_marginals(spark, model):
    lines = [
        *(make_sentences(seed, 9) for seed in range(4)),
        "",
        *map(_make_junk_line, range(4)),
    ]
    row = model.score(documents(spark, ["\n".join(lines)])).first()
    assert [line.line for line in row.lines] == [0, 1, 2, 3, 5, 6, 7, 8]
    assert [line.n_bytes for line in row.lines] == [
        len(line.strip()) for line in lines if line
    ]
    assert row.lines[0].good and not row.lines[-1].good
    marginals, sizes = zip(
        *((line.p_good, line.n_bytes) for line in row.lines), strict=True
    )
    assert row.score == pytest.approx(np.average(marginals, weights=sizes))


def test_long_texts_are_scored_without_truncation(spark, model):
    good_lines = [make_sentences(seed, 2) for seed in range(1000)]
    texts = [
        "\n".join(good_lines),
        "\n".join([*good_lines, *map(_make_junk_line, range(20_000))]),
    ]
    assert values(model.score(documents(spark, texts)), "predicted", by="doc_id") == [
        1,
        0,
    ]


def test_scores_edge_case_rows_without_shuffle(spark, model):
    texts = [None, "", " \n", _make_text(1), _make_text(1)]
    docs_df = documents(spark, texts, ids=[None, 2, 3, 5, 5], sources=[None] * 5)
    scored_df = model.score(
        with_conflicting_columns(docs_df, "score", "predicted", "lines")
    )
    actual = values(scored_df, "predicted", "key", "score", by="doc_id")
    assert actual[:3] == [(0, "mine", 0.0)] * 3
    assert actual[3] == actual[4] and actual[3][0] == 1
    assert "Exchange" not in get_physical_plan(scored_df)


def test_model_fit_on_empty_data_returns_neutral_score(spark):
    empty_df = documents(spark, [])
    untrained_model = QualityModel.fit(empty_df, make_df(spark, LABELS_SCHEMA, []))
    assert values(untrained_model.score(documents(spark, ["a\nb"])), "score") == [0.5]
    assert untrained_model.score(empty_df).collect() == []
