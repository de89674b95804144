from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from supplywarden.llm.curriculum import Curriculum, assign_schedules_round_robin
from tests.builders import (
    CLUSTER_LIMITS,
    make_df,
    get_physical_plan,
    session_settings,
    values,
)
from tests.llm import brute_force
from tests.llm.corpora import documents, make_prose, with_conflicting_columns

SCHEDULES_SCHEMA = "source string, schedule array<double>"
CYCLE = [(1, 9), (1, 3), (1, 1)]


@pytest.fixture(scope="module")
def uneven(spark):
    """Skewed corpus: one dominant source, two too small for their weight, and one with no words."""
    sources = ["hot"] * 200 + ["B"] * 3 + ["a"] * 40 + ["é"] * 25 + [None] * 30
    texts = [make_prose(seed, 1 + seed % 17) for seed in range(len(sources))]
    return documents(spark, [*texts, None, " \n"], sources=[*sources, "blank", "a"])


def test_targets_follow_weights_capped_at_three_epochs(uneven):
    rows = (
        Curriculum(uneven, assign_schedules_round_robin(uneven, CYCLE))
        .usage()
        .collect()
    )
    source_sizes, sampled_words = Counter(), Counter()
    for row in rows:
        assert row.size == len(brute_force.split_on_whitespace(row.text))
        assert 0 <= row.taken <= 3 * row.size
        source_sizes[row.source] += row.size
        sampled_words[row.source] += row.taken
    weights = {"B": 5, "a": 2, "blank": 1, "hot": 5, "é": 2, None: 1}
    expected_targets = brute_force.capped_allocations(source_sizes, weights)
    assert expected_targets["B"] == 3 * source_sizes["B"]
    assert {row.source: row.source_size for row in rows} == source_sizes
    assert {row.source: row.target for row in rows} == pytest.approx(expected_targets)
    assert dict(sampled_words) == pytest.approx(expected_targets, abs=0.5)


def test_chunking_skewed_source_preserves_order(spark, uneven):
    def collect_sequence(docs) -> list:
        sequence = Curriculum(
            docs, assign_schedules_round_robin(docs, CYCLE)
        ).sequence()
        return sequence.select("doc_id", "epoch", "position", "taken").collect()

    baseline = collect_sequence(uneven)
    with session_settings(spark, CLUSTER_LIMITS):
        assert collect_sequence(uneven.repartition(5)) == baseline
    assert [row.position for row in baseline] == sorted(
        row.position for row in baseline
    )


def test_cumulative_word_count_matches_schedule_integral(spark):
    cases = {
        "rising": ([0.0, 2.0], lambda x: x**2),
        "steady": ([1.0], lambda x: x),
        "early": ([4.0, 0.0, 0.0], lambda x: 1 - max(1 - 2 * x, 0) ** 2),
    }
    docs = documents(spark, ["a b c"] * 600, sources=list(cases) * 200)
    schedules = make_df(
        spark,
        SCHEDULES_SCHEMA,
        [(source, weights) for source, (weights, _) in cases.items()],
    )
    sequence = Curriculum(docs, schedules).sequence()
    assert "rangepartitioning(position" in get_physical_plan(sequence)
    rows = sequence.collect()
    for source, (_, expected_cdf) in cases.items():
        for progress in np.linspace(0, 1, 11):
            cumulative_words = sum(
                row.taken
                for row in rows
                if row.source == source and row.position <= progress
            )
            assert cumulative_words == pytest.approx(
                600 * expected_cdf(progress), abs=3
            )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    texts = ["a b", "a b", "c", None, "w " * 300_000, "unscheduled"]
    docs = documents(
        spark, texts, [1, 1, None, 2, 3, 4], ["x", "x", "x", "x", "x", "y"]
    )
    schedules = make_df(
        spark, SCHEDULES_SCHEMA, [("x", [1.0]), ("x", [0.5]), ("absent", [1.0])]
    )
    curriculum = Curriculum(
        with_conflicting_columns(docs, "taken", "position", "epoch"),
        schedules,
        budget=5,
    )
    assert values(curriculum.usage(), "size", "taken", "key", by="doc_id") == [
        (size, taken, "mine")
        for size, taken in [(1, 3), (2, 6), (2, 6), (0, 0), (300_000, 900_000), (1, 0)]
    ]
    assert Counter(values(curriculum.sequence(), "doc_id")) == {None: 3, 1: 6, 3: 3}


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="finite and not negative"):
        Curriculum(
            documents(spark, ["a"]),
            make_df(spark, SCHEDULES_SCHEMA, [("web", [1.0, -1.0])]),
        )


def test_empty_input_returns_no_rows(spark):
    docs = documents(spark, [])
    curriculum = Curriculum(docs, assign_schedules_round_robin(docs, CYCLE))
    assert curriculum.usage().collect() == curriculum.sequence().collect() == []
