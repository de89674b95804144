"""Rank suppliers by risk, apply a shock scenario to the riskiest, and compare the rankings."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, min_by

from supplywarden.detectors.options import TrainingOptions
from supplywarden.functions.draws import DEFAULT_SEED
from supplywarden.jobs.order_scoring import run_order_scoring
from supplywarden.operators.risk import rank_suppliers, supplier_kpis
from supplywarden.operators.shocks import Shock, compare_rankings, apply_supplier_shock
from supplywarden.sources.outputs import OutputFolder
from supplywarden.sources.schemas import (
    ORDERS,
    SCORED_ORDERS,
    SHIPMENTS,
    scored_orders_spec,
)
from supplywarden.sources.tables import get_input_version, read_path

_SHOCKED_KPIS = ("late_rate", "var_lead_time", "backorder_rate")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RiskResult:
    """The saved ranking, the shocked supplier's ID, and the before-and-after comparison."""

    ranking: DataFrame
    shocked_supplier: str | None
    comparison: DataFrame


def run_supplier_risk(
    scored_path: str,
    outputs: OutputFolder,
    *,
    anomaly_flag: str = "anomaly_flag",
    weights: Mapping[str, float] | None = None,
    supplier_id: str | None = None,
    shock: Shock = Shock(),
    seed: int = DEFAULT_SEED,
) -> RiskResult:
    """Write ``supplier_kpis``, ``supplier_risk_rank`` and ``scenario_before_after``.

    The shock is applied to ``supplier_id``, which defaults to the riskiest supplier. Only that
    supplier's rows are re-aggregated. Raises ``ValueError`` if the given supplier has no orders.
    """
    scored = read_path(outputs.spark, scored_path, scored_orders_spec(anomaly_flag))
    if (
        supplier_id is not None
        and scored.filter(col("supplier_id") == supplier_id).isEmpty()
    ):
        raise ValueError(
            f"Cannot shock {supplier_id!r}: it has no orders in {scored_path}"
        )
    kpis = outputs.save("supplier_kpis", lambda: supplier_kpis(scored, anomaly_flag))
    ranking = outputs.save(
        "supplier_risk_rank", lambda: rank_suppliers(kpis, weights).orderBy("risk_rank")
    )
    target_id = (
        supplier_id or ranking.agg(min_by("supplier_id", "risk_rank")).first()[0]
    )
    log.info("Shocked supplier: %s", target_id)
    is_target = col("supplier_id") == lit(target_id)

    def build_comparison() -> DataFrame:
        shocked = apply_supplier_shock(scored.filter(is_target), target_id, shock, seed)
        kpis_after = kpis.filter(~is_target).unionByName(
            supplier_kpis(shocked, anomaly_flag)
        )
        comparison = compare_rankings(
            ranking, rank_suppliers(kpis_after, weights), _SHOCKED_KPIS
        )
        metric_cols = comparison.drop("supplier_id").columns
        flagged = comparison.select(
            "supplier_id", is_target.alias("is_shocked"), *metric_cols
        )
        return flagged.orderBy(desc("risk_score_delta"), "supplier_id")

    return RiskResult(
        ranking, target_id, outputs.save("scenario_before_after", build_comparison)
    )


def run_orders_to_risk(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    options: TrainingOptions = TrainingOptions(),
    file_format: str = "parquet",
    *,
    strict_dates: bool = False,
) -> RiskResult:
    """Score orders, then rank suppliers using the model's anomaly flag, as one resumable batch job.

    A rerun with the same inputs and options resumes at the first incomplete table.
    """
    run_key = f"{get_input_version(spark, input_dir, ORDERS, SHIPMENTS)} {options}"
    outputs = OutputFolder(spark, output_dir, file_format, run_key)
    run_order_scoring(input_dir, outputs, options, strict_dates=strict_dates)
    return run_supplier_risk(
        outputs.path(SCORED_ORDERS.name), outputs, seed=options.seed
    )
