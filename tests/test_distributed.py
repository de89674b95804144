"""Tests that the skew-resistant operators match unoptimized results and split up hot keys."""

import uuid
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, lit, row_number

from supplywarden.distributed import quantiles
from supplywarden.distributed.joins import (
    JoinSide,
    find_hot_keys,
    join_lookup,
    salted_join,
)
from supplywarden.distributed.models import map_with_models
from supplywarden.distributed.windows import (
    top_n_per_group,
    with_group_aggregates,
    with_rank,
    with_running_totals,
    with_trailing_window,
)
from supplywarden.settings import CHUNK_ROWS, MODEL_BROADCAST_BYTES, SMALL_TABLE_BYTES
from supplywarden.sources.scratch import is_small
from tests.builders import (
    NAN,
    deliveries,
    make_df,
    order,
    get_physical_plan,
    session_settings,
    shipment,
    values,
)

N_ROWS = 30_000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where a third of the rows have the key 'hot' and a sixth have a null key.

    The session settings ensure that sampling selects only a subset of the rows.
    """
    with session_settings(spark, {SMALL_TABLE_BYTES.key: 0, CHUNK_ROWS.key: 1000}):
        yield spark.range(N_ROWS).selectExpr(
            "id",
            "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id % 97) END AS key",
            "nullif(pmod(hash(id), 50), 0) AS position",
            "pmod(hash(id, 1), 1000) AS amount",
        )


def collect_row_counts(df):
    return Counter(zip(*df.toArrow().to_pydict().values(), strict=True))


def position_window():
    return Window.partitionBy("key").orderBy("position", "id")


def test_trailing_window_spans_chunk_boundaries_and_bounds_chunk_size(skewed):
    def build_columns(window):
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return {
            "total": F.sum("amount").over(window.rowsBetween(-29, 0)),
            "group_rows": F.count("*").over(full_frame),
        }

    chunked_df = with_trailing_window(
        skewed, ["key"], ["position", "id"], 29, build_columns
    )
    expected_df = skewed.withColumns(build_columns(position_window()))
    assert collect_row_counts(chunked_df.drop("group_rows")) == collect_row_counts(
        expected_df.drop("group_rows")
    )
    assert chunked_df.agg(F.max("group_rows")).first()[0] < 1500


def test_running_totals_carry_over_between_chunks(skewed):
    amounts = {"n": lit(1), "total": col("amount")}
    chunked_df = with_running_totals(skewed, ["key"], ["position", "id"], amounts)
    expected_df = skewed.withColumns(
        {name: F.sum(x).over(position_window()) for name, x in amounts.items()}
    )
    assert "_chunk" in get_physical_plan(chunked_df)
    assert collect_row_counts(chunked_df) == collect_row_counts(expected_df)


def test_global_rank_avoids_single_partition_shuffle(skewed):
    ranked_df = with_rank(skewed, "rank", col("position"), "id")
    expected_rank = row_number().over(Window.orderBy(desc_nulls_last("position"), "id"))
    assert "SinglePartition" not in get_physical_plan(ranked_df)
    assert collect_row_counts(ranked_df) == collect_row_counts(
        skewed.withColumn("rank", expected_rank)
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_group_aggregates_avoid_window_on_large_table(skewed, keys):
    df = skewed.dropna()
    joined_df = with_group_aggregates(df, keys, {"total": F.sum("amount")}, ["id"])
    expected_df = df.withColumn(
        "total", F.sum("amount").over(Window.partitionBy(*keys))
    )
    assert "Window" not in get_physical_plan(joined_df)
    assert collect_row_counts(
        joined_df.select(*expected_df.columns)
    ) == collect_row_counts(expected_df)


def test_top_n_per_group_applies_partial_limit_before_shuffle(skewed):
    assert "Partial" in get_physical_plan(top_n_per_group(skewed, ["key"], ["id"], 30))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_handles_hot_keys_on_one_or_both_sides(spark, cluster_plans, how):
    def make_join_side(id_col, key_counts):
        keys = [key for key, count in key_counts.items() for _ in range(count)]
        df = make_df(spark, f"{id_col} long, key string", enumerate(keys))
        return JoinSide(df, [id_col], find_hot_keys(df, col("key")))

    left = make_join_side(
        "l",
        {"left": 300, "right": 2, "both": 40, "alone": 99, "few": 1, "x": 1, None: 99},
    )
    right = make_join_side(
        "r", {"left": 2, "right": 900, "both": 33, "few": 2, None: 5}
    )
    assert set(left.hot.values) == {"left", "both", "alone"}
    assert set(right.hot.values) == {"right", "both"}
    expected_df = left.rows.join(right.rows, "key", how)
    assert collect_row_counts(
        salted_join(left, right, "key", how)
    ) == collect_row_counts(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_is_salted_when_too_large_to_broadcast(spark, skewed, how):
    lookup_df = make_df(
        spark, "key string, name string", [("hot", "a"), ("5", "b"), ("unused", "c")]
    )
    joined_df = join_lookup(skewed, lookup_df, ["key"], ["id"], how)
    assert "_salt" in get_physical_plan(joined_df)
    assert collect_row_counts(joined_df) == collect_row_counts(
        skewed.join(lookup_df, "key", how)
    )


def test_exact_quantiles_interpolate_like_numpy(skewed):
    df = skewed.selectExpr(
        "exp(hash(id) / 1e8) AS spread",
        "if(key = 'hot', 500, amount) AS tied",
        "position",
    )
    targets = [(name, p) for name in df.columns for p in (0.0, 0.5, 0.9937, 1.0)]
    table = df.toArrow()
    expected = [np.quantile(table[name].drop_null(), p) for name, p in targets]
    assert quantiles.exact_quantiles(df, targets) == pytest.approx(expected, rel=1e-12)


def test_quantiles_ignore_nan_and_recover_from_incorrect_bounds(spark, monkeypatch):
    monkeypatch.setattr(
        quantiles, "_brackets", lambda df, targets: [(4.0, 5.0)] * len(targets)
    )
    df = make_df(
        spark,
        "x double, y double",
        [(x, None) for x in (1.0, 2.0, 3.0, 5.0, NAN, None)],
    )
    assert quantiles.exact_quantiles(df, [("x", 0.5), ("y", 0.5)]) == [2.5, None]


@pytest.mark.parametrize(
    ("limit", "operator"), [(1 << 20, "MapInArrow"), (0, "CoGroups")]
)
def test_models_are_broadcast_only_within_size_limit(
    spark, cluster_plans, limit, operator
):
    def load_model(model):
        shift = sum(model["shift"].to_pylist())
        return lambda batch: batch.drop_columns("n").append_column(
            "n", pc.add(batch["n"], shift)
        )

    df = make_df(
        spark, "key string, n long", [*(("a", n) for n in range(100)), ("none", -1)]
    )
    models_df = make_df(
        spark, "key string, shift long", [("a", 400), ("a", 600), ("unused", 5)]
    )
    with session_settings(spark, {MODEL_BROADCAST_BYTES.key: limit}):
        shifted_df = map_with_models(df, models_df, "key", ["n"], load_model, df.schema)
    assert operator in get_physical_plan(shifted_df)
    assert values(shifted_df, "n") == [-1, *range(1000, 1100)]


def test_each_model_is_loaded_once_per_task(spark):
    def load_model(model):
        load_id = uuid.uuid4().hex
        return lambda batch: pa.table(
            {"key": batch["key"], "load_id": [load_id] * len(batch)}
        )

    df = spark.range(0, 30_000, 1, 1).selectExpr("id % 100 AS key", "'' AS load_id")
    loads_df = map_with_models(
        df, spark.range(100).toDF("key"), "key", ["key"], load_model, df.schema
    )
    assert loads_df.distinct().count() == 100


def test_exploding_join_of_small_inputs_is_salted_and_not_treated_as_small(spark):
    def build_deliveries(order_id_fn):
        orders = [order(row, order_id=order_id_fn(row)) for row in range(3000)]
        shipments = [shipment(row, order_id=order_id_fn(row)) for row in range(3000)]
        return deliveries(spark, orders, shipments)

    one_to_one_df = build_deliveries(str)
    exploded_df = build_deliveries(lambda row: "O1")
    assert is_small(one_to_one_df) and "_salt" not in get_physical_plan(one_to_one_df)
    assert not is_small(
        exploded_df.select("order_row")
    ) and "_salt" in get_physical_plan(exploded_df)
