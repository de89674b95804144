"""Input table schemas. Raw dates are read as strings so that validation can report invalid ones."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
VECTOR = ArrayType(DoubleType())


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType([StructField(name, dtype) for name, dtype in types.items()])


@dataclass(frozen=True)
class TableSpec:
    """The name, schema and read options of a table.

    ``row_number`` is the column that identifies a row by its position in the feed; it is generated
    if the files lack it. ``optional`` columns may be missing from the files. ``verbatim`` columns
    hold identifiers that are never null, so in CSV even a blank or ``NA`` is read literally.
    With ``keeps_others``, undeclared columns are also read (as strings, for CSV).
    """

    name: str
    schema: StructType
    row_number: str | None = None
    optional: tuple[str, ...] = ()
    verbatim: tuple[str, ...] = ()
    keeps_others: bool = False


LABEL_COLUMNS = ("anomaly_flag_gen", "anomaly_type_gen")

# The fields of an order record, in CSV export column order.
ORDER_FIELDS = {
    "order_date": TEXT,
    "order_id": TEXT,
    "pharmacy_id": TEXT,
    "supplier_id": TEXT,
    "product_id": TEXT,
    "order_qty": DOUBLE,
    "unit_price": DOUBLE,
    "requested_delivery_date": TEXT,
    "order_channel": TEXT,
    "is_priority": INT,
    "anomaly_flag_gen": INT,
    "anomaly_type_gen": TEXT,
}

ORDERS = TableSpec(
    "fact_orders_daily",
    columns(order_row=LONG, **ORDER_FIELDS, received_at=TIMESTAMP),
    row_number="order_row",
    optional=(*LABEL_COLUMNS, "order_channel", "is_priority", "received_at"),
)

SHIPMENTS = TableSpec(
    "fact_shipments",
    columns(
        shipment_row=LONG,
        shipment_id=TEXT,
        order_id=TEXT,
        ship_date=TEXT,
        delivery_date=TEXT,
        delivered_qty=LONG,
        route_id=TEXT,
        cold_chain_ok=INT,
        damage_flag=INT,
        received_at=TIMESTAMP,
    ),
    row_number="shipment_row",
    optional=("received_at",),
)

ORDER_CSV_LINES = TableSpec(
    "order_csv_lines",
    columns(line_id=LONG, file_name=TEXT, line_no=LONG, line_text=TEXT),
)

SUPPLIERS = TableSpec(
    "dim_supplier",
    columns(
        supplier_id=TEXT,
        supplier_name=TEXT,
        country=TEXT,
        base_capacity_units_per_day=LONG,
        quality_score_base=DOUBLE,
    ),
)

PRODUCTS = TableSpec(
    "dim_product",
    columns(
        product_id=TEXT, product_name=TEXT, is_cold_chain=INT, shelf_life_days=LONG
    ),
)

PHARMACIES = TableSpec(
    "dim_pharmacy",
    columns(pharmacy_id=TEXT, city=TEXT, tier=TEXT, demand_multiplier=DOUBLE),
)

STOCK_OPENING = TableSpec(
    "stock_opening", columns(pharmacy_id=TEXT, product_id=TEXT, opening_inventory=LONG)
)

STOCK_MOVEMENTS = TableSpec(
    "stock_movements",
    columns(
        movement_id=LONG,
        movement_date=DATE,
        pharmacy_id=TEXT,
        product_id=TEXT,
        arrivals=LONG,
        daily_sales=LONG,
        received_at=TIMESTAMP,
    ),
    optional=("received_at",),
)

SAMPLES = TableSpec(
    "outlier_samples",
    columns(sample_id=LONG, dataset=TEXT, features=VECTOR, raw_label=DOUBLE),
)

PROBES = TableSpec(
    "outlier_probes", columns(probe_id=LONG, dataset=TEXT, features=VECTOR)
)

BENCHMARK_RESULTS = TableSpec(
    "results",
    columns(
        dataset=TEXT,
        model=TEXT,
        anomaly_rate=DOUBLE,
        roc_auc=DOUBLE,
        pr_auc=DOUBLE,
        precision_at_k=DOUBLE,
        k=LONG,
    ),
    verbatim=("dataset", "model"),
)

STORED_POSITION_COLUMN = "stored_position"

# Scored-order columns required to compute supplier risk, in addition to an anomaly flag.
RISK_INPUT_FIELDS = {
    "supplier_id": TEXT,
    "requested_delivery_date": DATE,
    "ship_date": DATE,
    "delivery_date": DATE,
    "fill_rate": DOUBLE,
    "backorder_flag": INT,
    "cold_chain_breach": INT,
    "damage_flag": INT,
}

_ID_AND_REASON_COLUMNS = (
    "order_id",
    "pharmacy_id",
    "supplier_id",
    "product_id",
    "reason_codes",
    "reason_codes_rule",
)
_SCORED_FIELDS = {
    **dict.fromkeys([STORED_POSITION_COLUMN, "order_row", "shipment_row"], LONG),
    **dict.fromkeys(_ID_AND_REASON_COLUMNS, TEXT),
    **RISK_INPUT_FIELDS,
    "order_date": DATE,
    "anomaly_score": DOUBLE,
    "anomaly_flag": INT,
    "anomaly_flag_rule": INT,
}

# Scored orders with whichever columns they were saved with.
SCORED_ORDERS = TableSpec(
    "orders_scored",
    columns(**_SCORED_FIELDS),
    row_number=STORED_POSITION_COLUMN,
    optional=tuple(_SCORED_FIELDS),
    verbatim=_ID_AND_REASON_COLUMNS,
    keeps_others=True,
)


def scored_orders_spec(
    flag_column: str = "anomaly_flag", flag_required: bool = True
) -> TableSpec:
    """Build the spec for reading the supplier risk inputs and ``flag_column`` of scored orders."""
    flag_fields = {"anomaly_flag_rule": INT, flag_column: INT}
    fields = {
        "order_row": LONG,
        "shipment_row": LONG,
        **RISK_INPUT_FIELDS,
        **flag_fields,
    }
    optional = {"shipment_row", "anomaly_flag_rule", flag_column}
    if flag_required:
        optional.remove(flag_column)
    return TableSpec(
        "orders_scored", columns(**fields), "order_row", tuple(sorted(optional))
    )
