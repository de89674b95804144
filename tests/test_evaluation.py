"""Tests for train/test splits, thresholds and metrics."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr
from supplywarden.operators.splits import with_split
from supplywarden.operators.thresholds import Threshold, sweep_contamination
from tests.builders import make_df, values

SCORES_SCHEMA = "dataset string, model string, sample_id long, score double, label int"


def make_labelled_df(spark, n_rows, n_positives, n_partitions=3):
    return spark.range(0, n_rows, 1, n_partitions).selectExpr(
        f"'{n_rows}' AS name", "id", f"int(id < {n_positives}) AS label"
    )


def test_stratified_split_has_exact_test_sizes_per_group(spark):
    sizes = {
        (1831, 176): (550, 53),
        (10, 5): (3, 2),
        (20, 1): (6, 0),
        (7, 0): (3, 0),
        (1, 1): (1, 1),
    }
    df, *other_dfs = (make_labelled_df(spark, *size) for size in sizes)
    for other_df in other_dfs:
        df = df.unionByName(other_df)
    split_rows = with_split(df, ["id"], by=["name"]).collect()

    test_counts = Counter(
        (row.name, row.label) for row in split_rows if row.split == "test"
    )
    assert len(split_rows) == sum(n_rows for n_rows, _ in sizes)
    for (n_rows, _), (n_test_rows, n_test_positives) in sizes.items():
        assert test_counts[str(n_rows), 1] == n_test_positives
        assert test_counts[str(n_rows), 0] == n_test_rows - n_test_positives
    assert all(
        row.class_test_rows == test_counts[row.name, row.label] for row in split_rows
    )


def test_split_depends_on_seed_but_not_row_position_or_partitioning(spark):
    def get_test_ids(n_partitions, seed):
        split_df = with_split(
            make_labelled_df(spark, 5000, 0, n_partitions),
            ["id"],
            seed=seed,
            test_share=0.1,
        )
        return values(split_df.filter("split = 'test'"), "id")

    test_ids = get_test_ids(1, 42)
    assert len(test_ids) == 500
    assert sum(row_id < 2500 for row_id in test_ids) == pytest.approx(250, abs=45)
    assert get_test_ids(7, 42) == test_ids != get_test_ids(1, 43)


@pytest.mark.parametrize(
    ("label", "requested", "expected"),
    [
        (None, None, Threshold(0.01, 4.96)),
        ("0", None, Threshold(0.001, 4.996)),
        ("int(score = 5)", None, Threshold(0.2, 4.2)),
        ("0", 0.9, Threshold(0.5, 3.0)),
    ],
)
def test_contamination_uses_requested_value_or_label_rate_and_is_clamped(
    spark, label, requested, expected
):
    train_df = spark.range(1, 6).toDF("score")
    threshold = Threshold.learn(
        train_df, "score", expr(label) if label else None, requested
    )
    assert threshold.contamination == expected.contamination
    assert threshold.value == pytest.approx(expected.value)


def test_threshold_is_inclusive_and_flags_nothing_without_training_rows(spark):
    df = spark.range(1, 6).toDF("score")

    def get_flags(train_df):
        flagged_df = Threshold.learn(train_df, "score", None, 0.25).apply(df, "score")
        return values(flagged_df, "anomaly_flag", "contamination_used", by="score")

    assert get_flags(df) == [(flag, 0.25) for flag in (0, 0, 0, 1, 1)]
    assert get_flags(df.filter("score < 0")) == [(0, None)] * 5


def test_contamination_sweep_fits_on_train_and_evaluates_on_test(spark):
    train_rows = [("train", float(score), 0) for score in range(11)]
    test_rows = [("test", 9.5, 1), ("test", 9.0, 0), ("test", 6.0, 1), ("test", 1.0, 1)]
    df = make_df(spark, "split string, score double, label int", train_rows + test_rows)
    sweep_df = sweep_contamination(df, "score", col("label"), [100, 500])
    columns = (
        "contamination_permille",
        "threshold_train",
        "n_flagged",
        "true_positives",
    )
    assert values(sweep_df, *columns) == [(100, 9.0, 2, 1), (500, 5.0, 3, 2)]


@pytest.fixture
def six_scores(spark):
    pairs = zip([0.9, 0.8, 0.8, 0.4, 0.3, 0.1], [1, 0, 1, 0, 1, 0], strict=True)
    rows = [("six", "m", n, score, label) for n, (score, label) in enumerate(pairs)]
    tied_rows = [
        ("tied", "m", n, [0.0, -0.0][n % 2], int(n in (0, 9, 10, 11)))
        for n in range(20)
    ]
    return make_df(
        spark, SCORES_SCHEMA, [*rows, *tied_rows, ("unmixed", "m", 0, 1.0, 0)]
    )
