"""Toxicity classifier tests. The insults are synthetic test data and target no one."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from supplywarden.llm import deobfuscation
from supplywarden.llm.deobfuscation import HOMOGLYPHS, Deobfuscator, fit_character_model
from supplywarden.llm.toxicity import ToxicityModel
from tests.builders import make_df, get_physical_plan, values
from tests.llm.corpora import (
    INSULTS,
    LABELS_SCHEMA,
    documents,
    make_prose,
    with_conflicting_columns,
)

N_DOCS = 400


def _is_toxic(number: int) -> bool:
    return number % 5 == 0


def _make_text(number: int) -> str:
    keyword = INSULTS[number % len(INSULTS)] if _is_toxic(number) else "friend"
    return f"{make_prose(number, 20)} you {keyword} {make_prose(N_DOCS + number, 20)}"


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(spark, map(_make_text, range(N_DOCS)))


@pytest.fixture(scope="module")
def model(spark, corpus):
    labels = [(doc_id, None, int(_is_toxic(doc_id))) for doc_id in range(N_DOCS // 2)]
    edge_case_labels = [
        (None, None, 1),
        (N_DOCS - 1, 1, None),
        (10**9, 0, 1),
        labels[0],
    ]
    return ToxicityModel.fit(
        corpus, make_df(spark, LABELS_SCHEMA, labels + edge_case_labels)
    )


def _decode_texts(model: ToxicityModel, *texts: str | None) -> list[str]:
    return Deobfuscator(model.characters.value).restore(pa.array(texts, pa.string()))


def test_classifies_held_out_documents_correctly(model, corpus):
    held_out_df = model.score(corpus).filter(f"doc_id >= {N_DOCS // 2}")
    expected = [int(_is_toxic(doc_id)) for doc_id in range(N_DOCS // 2, N_DOCS)]
    assert values(held_out_df, "predicted", by="doc_id") == expected


@pytest.mark.parametrize(
    "hidden",
    ["1d10t", "i d i o t", "I.D.I.O.T", "idiooooot", "!d!0t", "1 d 1 0 t", "iiid1000t"],
)
def test_deobfuscates_leetspeak_spacing_and_repeated_characters(model, hidden):
    assert _decode_texts(model, f"you {hidden} bade") == ["you idiot bade"]


def test_deobfuscation_preserves_numbers_prices_and_punctuation(model):
    plain_text = "pay $40 by 2024, or 1 + 1! größe 5"
    assert _decode_texts(model, plain_text, "", None) == [plain_text, "", ""]


def test_decoding_returns_maximum_likelihood_candidate(model):
    log_probs = model.characters.value.reshape((32,) * 4)

    def compute_log_likelihood(candidate: str, obfuscated: str) -> float:
        symbols = [
            deobfuscation._char_to_symbol(character)
            for character in f"\n\n\n{candidate}\n\n\n"
        ]
        n_substitutions = sum(
            left != right for left, right in zip(candidate, obfuscated, strict=True)
        )
        ngrams = (tuple(symbols[i : i + 4]) for i in range(len(symbols) - 3))
        return (
            sum(float(log_probs[ngram]) for ngram in ngrams)
            + n_substitutions * deobfuscation._SUBSTITUTION_LOG_PROB
        )

    for obfuscated in ("m0r0n", "57up1d", "l053r", "b41d1", "k1l1m0n"):
        choices = (
            character + HOMOGLYPHS.get(character, "") for character in obfuscated
        )
        expected = max(
            map("".join, product(*choices)),
            key=lambda text: compute_log_likelihood(text, obfuscated),
        )
        assert _decode_texts(model, obfuscated) == [expected]


def test_detects_obfuscated_insults_even_at_end_of_long_text(spark, model):
    long_text = make_prose(9000, 40_000)
    texts = [
        f"{make_prose(9001, 30)} you m 0 r 0 n",
        long_text,
        long_text + " you 57up1d l0ser, you 1d10t" * 3,
    ]
    assert values(model.score(documents(spark, texts)), "predicted", by="doc_id") == [
        1,
        0,
        1,
    ]


def test_character_model_uses_all_documents_regardless_of_partitioning(spark, corpus):
    log_probs = fit_character_model(corpus)
    np.testing.assert_allclose(
        np.exp(log_probs).reshape(-1, 32).sum(axis=1), 1, rtol=1e-5
    )
    assert np.array_equal(log_probs, fit_character_model(corpus.repartition(7)))
    assert not np.array_equal(
        log_probs, fit_character_model(corpus.filter(f"doc_id < {N_DOCS - 1}"))
    )


def test_deobfuscates_when_obfuscated_form_is_more_frequent(spark):
    character_model = fit_character_model(
        documents(spark, ["you idiot"] * 20 + ["you 1d10t"] * 200)
    )
    assert Deobfuscator(character_model).restore(pa.array(["you 1d10t"])) == [
        "you idiot"
    ]


def test_scores_edge_case_rows_without_shuffle(spark, model):
    texts = [None, "", " \n", "\x00😀İ", _make_text(0), _make_text(0)]
    docs_df = documents(spark, texts, ids=[1, 2, 3, None, 5, 5], sources=[None] * 6)
    scored_df = model.score(with_conflicting_columns(docs_df, "score", "predicted"))
    actual = values(scored_df, "doc_id", "predicted", "key", "score", by="doc_id")
    expected = [(None, 0), (1, 0), (2, 0), (3, 0), (5, 1), (5, 1)]
    assert [row[:3] for row in actual] == [(*pair, "mine") for pair in expected]
    assert all(0 <= row[3] <= 1 for row in actual)
    assert "Exchange" not in get_physical_plan(scored_df)


def test_model_fit_on_empty_data_predicts_non_toxic(spark, corpus):
    empty_docs_df = documents(spark, [])
    empty_labels_df = make_df(spark, LABELS_SCHEMA, [])
    untrained_model = ToxicityModel.fit(empty_docs_df, empty_labels_df)
    assert set(values(untrained_model.score(corpus), "score", "predicted")) == {
        (0.0, 0)
    }
    assert untrained_model.score(empty_docs_df).collect() == []
