"""Stress test that applies a shock to each supplier, one at a time."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    sequence,
    struct,
    when,
)

from supplywarden.distributed.joins import join_lookup
from supplywarden.distributed.windows import with_group_aggregates, with_running_totals
from supplywarden.operators.risk import (
    DEFAULT_WEIGHTS,
    rank_suppliers,
    score_suppliers,
    settled_score,
)
from supplywarden.operators.shocks import Shock, compute_baseline_and_shocked_kpis
from supplywarden.sources.scratch import materialize

_SUPPLIER_KEY = ["supplier_id"]
_KPI_COLUMNS = list(DEFAULT_WEIGHTS)


def run_stress_test(deliveries: DataFrame, shock: Shock = Shock()) -> DataFrame:
    """Shock each supplier in isolation and report the effect on its score, rank and the ranking."""
    return compute_stress_outcomes(
        *compute_baseline_and_shocked_kpis(deliveries, lit(True), shock)
    )


def compute_stress_outcomes(
    baseline_kpis: DataFrame, shocked_kpis: DataFrame
) -> DataFrame:
    """Compute the :func:`run_stress_test` result from each supplier's baseline and shocked KPIs.

    Most shocks leave the normalization bounds (each KPI's min and max) unchanged. In that case only
    the shocked supplier's score changes, and a single sort ranks all such scores against the
    baseline. The full ranking is recomputed only for shocks that change a bound.
    """
    n_late_orders = expr("bigint(round(late_rate * n_orders))")
    before_df = rank_suppliers(baseline_kpis).select(
        *_SUPPLIER_KEY,
        struct(*_KPI_COLUMNS).alias("before"),
        col("risk_score").alias("risk_score_before"),
        col("risk_rank").alias("risk_rank_before"),
        n_late_orders.alias("late_before"),
    )
    after_df = shocked_kpis.select(
        *_SUPPLIER_KEY,
        struct(*_KPI_COLUMNS).alias("after"),
        n_late_orders.alias("late_after"),
    )
    suppliers = materialize(
        _with_bounds_changed_flag(
            materialize(before_df.join(after_df, _SUPPLIER_KEY), "shocks")
        ),
        "shocks",
    )
    outcomes = _rerank_within_bounds(suppliers).unionByName(
        _recompute_rankings(suppliers)
    )
    return suppliers.join(outcomes, _SUPPLIER_KEY).select(
        *_SUPPLIER_KEY,
        "risk_score_before",
        "risk_rank_before",
        col("risk_score").alias("risk_score_after"),
        col("risk_rank").alias("risk_rank_after"),
        (col("late_after") - col("late_before")).alias("extra_late_orders"),
        "n_ranks_changed",
    )


def _with_bounds_changed_flag(suppliers: DataFrame) -> DataFrame:
    """Add ``moves_bound``, which is true if the supplier's shock changes any KPI's min or max.

    A bound changes if the shocked value falls outside it, or if the supplier was the only one at
    that bound and its value changes.
    """
    bound_specs = {
        f"{agg}_{kpi}": (agg, kpi) for kpi in _KPI_COLUMNS for agg in ("min", "max")
    }
    bounds = {
        name: expr(f"{agg}(before.{kpi})") for name, (agg, kpi) in bound_specs.items()
    }
    counts_at_bound = {
        f"at_{name}": expr(f"count_if(before.{kpi} = {name})")
        for name, (_, kpi) in bound_specs.items()
    }

    def is_bound_changed(name: str, agg: str, kpi: str) -> Column:
        exceeds_bound = f"after.{kpi} {'<' if agg == 'min' else '>'} {name}"
        leaves_bound = f"before.{kpi} = {name} AND after.{kpi} != {name}"
        return expr(f"{exceeds_bound} OR ({leaves_bound} AND at_{name} = 1)")

    bounds_df = with_group_aggregates(suppliers, [], bounds, _SUPPLIER_KEY)
    any_bound_changed = reduce(
        or_, (is_bound_changed(name, *spec) for name, spec in bound_specs.items())
    )
    counts_df = with_group_aggregates(bounds_df, [], counts_at_bound, _SUPPLIER_KEY)
    return counts_df.select(*suppliers.columns, any_bound_changed.alias("moves_bound"))


def _rerank_within_bounds(suppliers: DataFrame) -> DataFrame:
    """Compute outcomes for shocks that leave the normalization bounds unchanged.

    Only the shocked supplier and the suppliers between its old and new positions change rank.
    """
    passthrough_cols = [*_SUPPLIER_KEY, "risk_rank_before"]
    baseline_df = suppliers.selectExpr(
        *passthrough_cols, "before.*", "1 AS undisturbed"
    )
    shocked_df = suppliers.filter("NOT moves_bound").selectExpr(
        *passthrough_cols, "after.*", "0 AS undisturbed"
    )
    scored_df = score_suppliers(baseline_df.union(shocked_df)).withColumn(
        "descending", -settled_score()
    )
    sort_cols = ["descending", *_SUPPLIER_KEY, "undisturbed"]
    ranked_df = with_running_totals(
        scored_df, [], sort_cols, {"ahead": col("undisturbed")}
    )
    rank_sql = "if(ahead < risk_rank_before, ahead + 1, ahead)"
    return ranked_df.filter("undisturbed = 0").selectExpr(
        *_SUPPLIER_KEY,
        "risk_score",
        f"{rank_sql} AS risk_rank",
        f"if({rank_sql} = risk_rank_before, 0, abs({rank_sql} - risk_rank_before) + 1) AS n_ranks_changed",
    )


def _recompute_rankings(suppliers: DataFrame) -> DataFrame:
    bounds_changed_df = suppliers.filter("moves_bound").select(_SUPPLIER_KEY)
    scenario_ids = materialize(
        with_running_totals(
            bounds_changed_df, [], _SUPPLIER_KEY, {"own_scenario": lit(1)}
        ),
        "scenarios",
    )
    n_scenarios = scenario_ids.count()
    scenarios = (
        join_lookup(suppliers, scenario_ids, _SUPPLIER_KEY, _SUPPLIER_KEY, "left")
        .withColumn("scenario", explode(sequence(lit(0), lit(n_scenarios))))
        .filter("scenario > 0")
        .withColumn("is_shocked", expr("scenario <=> own_scenario"))
        .withColumn("kpis", expr("if(is_shocked, after, before)"))
        .select("scenario", *_SUPPLIER_KEY, "is_shocked", "risk_rank_before", "kpis.*")
    )
    shocked_outcome = when(
        col("is_shocked"), struct(*_SUPPLIER_KEY, "risk_score", "risk_rank")
    )
    n_ranks_changed = count_if(col("risk_rank") != col("risk_rank_before"))
    return (
        rank_suppliers(materialize(scenarios, "scenario-kpis"), by=["scenario"])
        .groupBy("scenario")
        .agg(
            F.max(shocked_outcome).alias("own"),
            n_ranks_changed.alias("n_ranks_changed"),
        )
        .select("own.*", "n_ranks_changed")
    )
