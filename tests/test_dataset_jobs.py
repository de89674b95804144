"""Tests for the dataset conversion and detector comparison jobs."""

import numpy as np
import pandas as pd
import pytest
from supplywarden.operators.samples import normalize_sample_columns, label_samples
from supplywarden.sources.schemas import SAMPLES
from tests.builders import make_df, values, write_table

MODELS = {"IsolationForest", "LOF", "OneClassSVM"}


def test_normalizes_label_encodings(spark):
    encodings = {
        "a": [0, 1],
        "b": [-1, 1],
        "c": [2, 4],
        "d": [-1, 0],
        "e": [1, 1],
        "f": [0, 1, 2],
    }
    rows = [
        (name, [0.0], float(label))
        for name, labels in encodings.items()
        for label in labels
    ]
    labelled_df = label_samples(
        make_df(spark, SAMPLES, [(n, *row) for n, row in enumerate(rows)])
    )
    assert values(labelled_df, "label", by="sample_id") == [
        0,
        1,
        1,
        0,
        0,
        1,
        0,
        1,
        *[None] * 5,
    ]


def test_selects_first_recognized_feature_and_label_columns(spark):
    schema = "dataset string, data array<int>, X array<int>, target int, Label int"
    raw_df = make_df(spark, schema, [("d", [1], [2], 3, 4)])
    assert tuple(normalize_sample_columns(raw_df).first()) == ("d", [2.0], 4.0)
    with pytest.raises(ValueError, match="No label column"):
        normalize_sample_columns(raw_df.drop("target", "Label"))
