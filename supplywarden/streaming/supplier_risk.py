"""Supplier risk ranking, updated incrementally as shipment records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull
from pyspark.sql.streaming import StreamingQuery

from supplywarden.distributed.joins import join_lookup
from supplywarden.operators.deliveries import build_order_deliveries
from supplywarden.operators.keys import ORDER_ID_COLUMNS
from supplywarden.operators.risk import rank_suppliers
from supplywarden.operators.validation import ORDER_DATE_COLUMNS, is_valid_order
from supplywarden.sources import files
from supplywarden.sources.commits import SnapshotTable
from supplywarden.sources.keyed import KeyedTable, every_version
from supplywarden.sources.scratch import scratch_scope, materialize
from supplywarden.streaming.deliveries import open_order_id_table
from supplywarden.streaming.runner import for_each_batch

_ORDER_INDEX_COLUMNS = (
    "order_row",
    *ORDER_ID_COLUMNS,
    *ORDER_DATE_COLUMNS,
    "order_qty",
    "unit_price",
    "anomaly_flag",
)

# Per-supplier totals, each mapped to the SQL expression for one delivery row's contribution.
# Integer addition and subtraction are exact, so the KPIs do not depend on batch boundaries.
_TOTAL_EXPRESSIONS = {
    "n_orders": "1",
    "n_flagged": "anomaly_flag",
    "n_late": "late_flag",
    "n_backorders": "backorder_flag",
    "n_breaches": "cold_chain_breach",
    "n_damaged": "damage_flag",
    "n_lead_times": "int(lead_time IS NOT NULL)",
    "lead_days": "lead_time",
    "lead_days_squared": "bigint(lead_time) * lead_time",
}

_KPI_EXPRESSIONS = {
    "anomaly_rate_model": "n_flagged / n_orders",
    "late_rate": "n_late / n_orders",
    "var_lead_time": """
        coalesce(try_divide(
            double(
                n_lead_times::decimal(19) * lead_days_squared - lead_days::decimal(19) * lead_days
            ),
            double(n_lead_times) * (n_lead_times - 1)
        ), 0)""",
    "backorder_rate": "n_backorders / n_orders",
    "cold_chain_rate": "n_breaches / n_orders",
    "damage_rate": "n_damaged / n_orders",
}


class LiveSupplierRisk:
    """Publishes a complete ranking after every batch of shipments.

    ``orders`` are stored raw orders with an ``anomaly_flag``. On the first start, valid orders are
    copied to a narrow index, and each batch reads only the buckets containing its order IDs. An
    order counts as an unshipped row until its first shipment replaces it.
    """

    def __init__(self, spark: SparkSession, base_dir: str, orders: DataFrame):
        self._orders = orders
        self._checkpoint = files.join_path(base_dir, "checkpoint")
        self._ranking = SnapshotTable(spark, files.join_path(base_dir, "ranking"))
        self._index = open_order_id_table(
            spark, files.join_path(base_dir, "orders"), "order_row"
        )
        shipped_path = files.join_path(base_dir, "shipped_orders")
        self._shipped = KeyedTable(spark, shipped_path, ["order_id"], every_version)

    def start(
        self, shipments: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Publish the initial ranking from unshipped orders, then start streaming raw shipments."""
        self._index.upsert(
            "orders",
            self._orders.filter(is_valid_order()).select(*_ORDER_INDEX_COLUMNS),
        )
        if not self._ranking.count():
            with scratch_scope(shipments.sparkSession):
                self._publish(
                    "unshipped", _unshipped_order_deltas(self._index.read(), sign=1)
                )
        return for_each_batch(shipments, self.apply, self._checkpoint, trigger_interval)

    def apply(self, shipments: DataFrame, batch_id: int) -> None:
        """Apply one batch of raw shipments. Idempotent for a given ``batch_id``."""
        batch_label = str(batch_id)
        if self._ranking.find(batch_label):
            return
        orders = materialize(self._index.read(matching=shipments), "served-orders")
        newly_shipped_ids = self._record_first_shipments(shipments, batch_label)
        newly_shipped_orders = join_lookup(
            orders, newly_shipped_ids, ["order_id"], ["order_row"], "semi"
        )
        delivery_deltas = build_order_deliveries(
            orders, shipments, how="inner"
        ).selectExpr(
            "supplier_id",
            *(f"{expr} AS {name}" for name, expr in _TOTAL_EXPRESSIONS.items()),
        )
        previous_totals = self._ranking.read().select(*delivery_deltas.columns)
        self._publish(
            batch_label,
            previous_totals.unionByName(delivery_deltas).unionByName(
                _unshipped_order_deltas(newly_shipped_orders, sign=-1)
            ),
        )

    def read(self) -> DataFrame:
        """Return the latest ranking with its KPIs."""
        ranking = self._ranking.read()
        return ranking.select(
            "supplier_id", "n_orders", *_KPI_EXPRESSIONS, "risk_score", "risk_rank"
        )

    def _record_first_shipments(
        self, shipments: DataFrame, batch_label: str
    ) -> DataFrame:
        """Store and return the batch's order IDs that were not seen in any earlier batch."""
        order_ids = shipments.select("order_id").dropna().distinct()
        if self._shipped.count(before=batch_label):
            seen_ids = self._shipped.read(before=batch_label, matching=shipments)
            order_ids = order_ids.join(seen_ids, "order_id", "anti")
        order_ids = materialize(order_ids, "first-shipped")
        self._shipped.upsert(batch_label, order_ids)
        return order_ids

    def _publish(self, batch_label: str, partial_totals: DataFrame) -> None:
        sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in _TOTAL_EXPRESSIONS)
        totals = partial_totals.groupBy("supplier_id").agg(*sum_exprs)
        kpis = totals.withColumns(
            {name: F.expr(expr) for name, expr in _KPI_EXPRESSIONS.items()}
        )
        self._ranking.publish(batch_label, rank_suppliers(kpis))


def _unshipped_order_deltas(orders: DataFrame, sign: int) -> DataFrame:
    """Return the deltas that add (1) or retract (-1) valid orders' unshipped rows in the totals."""
    delta_exprs = dict.fromkeys(_TOTAL_EXPRESSIONS, 0) | {
        "n_orders": sign,
        "n_flagged": f"{sign} * anomaly_flag",
    }
    return orders.selectExpr(
        "supplier_id", *(f"{expr} AS {name}" for name, expr in delta_exprs.items())
    )
