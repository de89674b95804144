"""What-if simulation of supplier disruptions and their effect on the risk ranking.

A shock scales lead times and adds backorders. Anomaly flags are not recomputed, so only the late
rate, lead time KPIs and backorder rate change. Other suppliers' scores change only through
normalization.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    lit,
    when,
    zeroifnull,
)

from supplywarden.distributed.windows import top_n_with_position
from supplywarden.functions.draws import DEFAULT_SEED, uniform
from supplywarden.operators.keys import DELIVERY_KEY
from supplywarden.operators.risk import SCORE_DECIMALS, rank_suppliers, supplier_kpis
from supplywarden.operators.shipments import lead_time
from supplywarden.sources.scratch import materialize


@dataclass(frozen=True)
class Shock:
    """Parameters of a supplier disruption. Without a start date, ``days`` is only metadata."""

    lead_time_multiplier: float = 1.5
    backorder_probability: float = 0.10
    days: int = 10

    def __post_init__(self):
        if self.lead_time_multiplier < 0 or not 0 <= self.backorder_probability <= 1:
            raise ValueError(f"Impossible shock: {self}")


def _is_supplier(supplier_id: str | None) -> Column:
    return col("supplier_id") == lit(supplier_id).cast("string")


def _is_in_shock_period(shock: Shock, start: date | None) -> Column:
    if start is None:
        return lit(True)
    return datediff("order_date", lit(start)).between(0, shock.days - 1)


def _delayed_delivery_date(multiplier: Column | float) -> Column:
    """Return the delivery date after scaling the lead time. A null lead time counts as 0 days."""
    days = ceil(coalesce(lead_time(), lit(0)) * multiplier)
    return date_add("ship_date", days.cast("int"))


def _expected_backorder_rate(probability: Column | float) -> Column:
    return col("backorder_rate") + (1 - col("backorder_rate")) * probability


def find_busiest_supplier(deliveries: DataFrame) -> str | None:
    """Return the supplier with the most rows (lowest ID on ties), or None if the input is empty."""
    counts = deliveries.groupBy("supplier_id").count()
    top_row = counts.orderBy(desc("count"), "supplier_id").first()
    return top_row and top_row.supplier_id


def apply_supplier_shock(
    deliveries: DataFrame,
    supplier_id: str | None,
    shock: Shock = Shock(),
    seed: int = DEFAULT_SEED,
    start: date | None = None,
) -> DataFrame:
    """Apply ``shock`` to one supplier's rows and add scenario metadata to every row.

    The shock affects orders placed in the ``shock.days`` days from ``start``, or the supplier's
    full history if ``start`` is None. New backorders are sampled at random. Each effect is skipped
    if its input columns are missing.
    """
    is_affected = _is_supplier(supplier_id) & _is_in_shock_period(shock, start)
    updates = {}
    if {"ship_date", "delivery_date"} <= set(deliveries.columns):
        delayed_date = _delayed_delivery_date(shock.lead_time_multiplier)
        updates["delivery_date"] = when(is_affected, delayed_date).otherwise(
            col("delivery_date")
        )
    if "backorder_flag" in deliveries.columns:
        id_cols = [name for name in DELIVERY_KEY if name in deliveries.columns]
        is_sampled = uniform("shock", seed, *id_cols) < shock.backorder_probability
        updates["backorder_flag"] = when(is_affected & is_sampled, 1).otherwise(
            col("backorder_flag")
        )
    metadata = {
        "scenario": lit("shock"),
        "shock_supplier_id": lit(supplier_id).cast("string"),
        "shock_days": lit(shock.days),
    }
    return deliveries.withColumns({**updates, **metadata})


def compute_pharmacy_impact(
    deliveries: DataFrame,
    supplier_id: str | None,
    shock: Shock = Shock(),
    start: date | None = None,
) -> DataFrame:
    """Compute the extra lead time, late orders and backorders for each affected pharmacy.

    Only completed deliveries can be delayed. Backorders are expected values, not random samples.
    """
    affected_df = deliveries.filter(
        _is_supplier(supplier_id) & _is_in_shock_period(shock, start)
    )
    delayed_date = when(
        lead_time().isNotNull(), _delayed_delivery_date(shock.lead_time_multiplier)
    )
    becomes_late = (col("on_time") == 1) & (
        delayed_date > col("requested_delivery_date")
    )
    n_filled = count_if(col("backorder_flag") == 0)
    return affected_df.groupBy("supplier_id", "pharmacy_id").agg(
        count("*").alias("n_orders_hit"),
        zeroifnull(F.sum(datediff(delayed_date, "delivery_date"))).alias(
            "extra_lead_days"
        ),
        count_if(becomes_late).alias("extra_late_orders"),
        (n_filled * float(shock.backorder_probability)).alias(
            "expected_extra_backorders"
        ),
    )


def compare_rankings(
    before: DataFrame, after: DataFrame, kpi_cols: Sequence[str] = ()
) -> DataFrame:
    """Join two rankings by supplier and add score and rank deltas (after minus before).

    ``kpi_cols`` lists extra columns to include from ``after``. A negative rank delta means that
    the supplier became riskier.
    """
    risk_cols = ("risk_score", "risk_rank")
    before_df = before.select(
        "supplier_id", *(col(c).alias(f"{c}_before") for c in risk_cols)
    )
    after_df = after.select(
        "supplier_id", *(col(c).alias(f"{c}_after") for c in (*kpi_cols, *risk_cols))
    )
    deltas = {f"{c}_delta": col(f"{c}_after") - col(f"{c}_before") for c in risk_cols}
    return before_df.join(after_df, "supplier_id").withColumns(deltas)


def get_top_score_increases(comparison: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` rows of :func:`compare_rankings` by score increase, numbered from 1."""
    rounded_df = comparison.withColumn(
        "risk_score_delta", F.round("risk_score_delta", SCORE_DECIMALS)
    )
    return top_n_with_position(rounded_df, [desc("risk_score_delta"), "supplier_id"], n)


def _compute_kpis_by_multiplier(
    deliveries: DataFrame, is_affected: Column, multipliers: Sequence[float]
) -> DataFrame:
    """Compute KPIs per supplier and ``multiplier`` in one pass. A null multiplier is the baseline."""
    all_multipliers = lit([None, *map(float, multipliers)])
    row_multipliers = when(is_affected, all_multipliers).otherwise(
        F.slice(all_multipliers, 1, 1)
    )
    multiplier = col("multiplier")
    baseline_date = when(multiplier.isNull(), col("delivery_date"))
    exploded_df = deliveries.withColumn(
        "multiplier", explode(row_multipliers)
    ).withColumn(
        "delivery_date", baseline_date.otherwise(_delayed_delivery_date(multiplier))
    )
    return materialize(supplier_kpis(exploded_df, by=["multiplier"]), "stretched-kpis")


def compute_baseline_and_shocked_kpis(
    deliveries: DataFrame, is_affected: Column, shock: Shock
) -> tuple[DataFrame, DataFrame]:
    """Return baseline KPIs for all suppliers and shocked KPIs for those matching ``is_affected``.

    The shocked backorder rate is an expected value; no random sampling is involved.
    """
    kpis = _compute_kpis_by_multiplier(
        deliveries, is_affected, [shock.lead_time_multiplier]
    )
    shocked_kpis = kpis.filter("multiplier IS NOT NULL").withColumn(
        "backorder_rate", _expected_backorder_rate(shock.backorder_probability)
    )
    return kpis.filter("multiplier IS NULL"), shocked_kpis


def compute_expected_shock_impact(
    deliveries: DataFrame, supplier_id: str | None, shock: Shock = Shock()
) -> DataFrame:
    """Run :func:`compare_rankings` for one shock, using the expected backorder rate (no sampling)."""
    is_affected = _is_supplier(supplier_id)
    baseline_kpis, shocked_kpis = compute_baseline_and_shocked_kpis(
        deliveries, is_affected, shock
    )
    scenario_kpis = baseline_kpis.filter(~is_affected).unionByName(shocked_kpis)
    return compare_rankings(
        rank_suppliers(baseline_kpis), rank_suppliers(scenario_kpis)
    )


def compute_sensitivity_grid(
    deliveries: DataFrame,
    supplier_id: str | None,
    multiplier_pcts: Sequence[int] = (100, 150, 200, 250, 300),
    boost_pcts: Sequence[int] = (0, 10, 20, 30, 40, 50),
) -> DataFrame:
    """Rank all suppliers for each lead time multiplier and backorder probability, in percent.

    The input is scanned once. Only the supplier-level KPIs are replicated per scenario.
    """
    is_affected = _is_supplier(supplier_id)
    kpis = _compute_kpis_by_multiplier(
        deliveries, is_affected, [pct / 100 for pct in multiplier_pcts]
    )
    probability = when(is_affected, col("boost_pct") / 100).otherwise(0.0)
    scenarios = (
        kpis.withColumn("multiplier_pct", explode(lit(list(multiplier_pcts))))
        .filter(~is_affected | expr("multiplier = multiplier_pct / 100"))
        .withColumn("boost_pct", explode(lit(list(boost_pcts))))
        .withColumns(
            {
                "is_shocked": is_affected,
                "backorder_rate": _expected_backorder_rate(probability),
            }
        )
        .drop("multiplier")
    )
    return rank_suppliers(scenarios, by=["multiplier_pct", "boost_pct"])
