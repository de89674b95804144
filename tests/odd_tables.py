"""A complete set of small synthetic input tables that cover edge cases.

The data is skewed: a third of the rows share one supplier, series, order id, shipment id, movement
or vector. Nearly every column contains some nulls and invalid values. Orders labelled as anomalies
have inflated prices.
"""

import random
from datetime import datetime, timedelta
from pathlib import Path

from supplywarden.sources import schemas
from tests.builders import NAN, day, order, shipment, write_table

BAD_DATES = [
    None,
    "",
    "tbd",
    "2024",
    "2024-02-30",
    "2024-1-5",
    "2024-01-05\n",
    "0000-01-01",
]
BAD_IDS = [None, "", " ", "s1", "S1 ", "é", "\U0001f48a", "～"]
EDGE_CASE_STRINGS = [
    None,
    "",
    " web ",
    '"hi", twice',
    "a\\",
    "one\ntwo",
    "cr\rlf\r\n",
    "NA",
    "#",
    "é",
]

CSV_LINES = [
    "2024-01-01,O1,P1,S1,M1,10,2.5,2024-01-05,web,0,0,",
    '"2024-01-01","O2","P1","S1","M1","10","2.5","2024-01-05","a,""b""","1","0",""',
    'junk, O3 ,NA,"N/A",NULL,-3,NaN,,back\\slash,-0,007,null',
    '2024-01-01,O4,P1,S1,M1,10,2.5,2024-01-05,"ends in \\",0,0,é',
    ",,,,,,,,,,,",
    "",
    " ",
    "2024-01-01,O5,P1,S1,M1,10,2.5,2024-01-05,web,0,0",
    "2024-01-01,O6,P1,S1,M1,10,2.5,2024-01-05,web,0,0,,",
    '2024-01-01,O7,P1,S1,M1,10,2.5,2024-01-05,"web,0,0,',
    '2024-01-01,O8,P1,S1,M1,10,2.5,2024-01-05,w"eb,0,0,',
    '2024-01-01,O9,P1,S1,M1,10,2.5,2024-01-05,"web"x,0,0,',
    '2024-01-01,O10,P1,S1,M1,10,2.5,2024-01-05,web,0,0,,"',
    "2024-01-01,O11,P1,S1,M1,1e3,2.5,2024-01-05,web,0,0,",
    "2024-01-01,O12,P1,S1,M1, 10,2.5,2024-01-05,web,0,0,",
    "2024-01-01,O13,P1,S1,M1,10,2.5,2024-01-05,web,1.0,0,",
    "2024-01-01,O14,P1,S1,M1,10,2.5,2024-01-05,web,0,2147483648,",
]


def write_edge_case_tables(output_dir: Path) -> None:
    """Write every input table to ``output_dir``."""
    rng = random.Random(7)
    tables = {
        schemas.ORDERS: _orders(rng),
        schemas.SHIPMENTS: _shipments(rng),
        schemas.ORDER_CSV_LINES: [
            (n, "a.csv", n + 1, text)
            for n, text in enumerate(["header", *CSV_LINES * 5])
        ],
        schemas.SUPPLIERS: [
            (f"S{n}", "Acme", ["DE", "", None][n % 3], 5, 0.5) for n in range(5)
        ],
        schemas.PRODUCTS: [(f"M{n}", "Pill", [1, 1, 0, None][n], 90) for n in range(4)],
        schemas.PHARMACIES: [
            (f"P{n}", ["Ulm", "ulm", None][n % 3], "AB"[n % 2], multiplier)
            for n, multiplier in enumerate([1.0, 0.05, None, NAN, 2.2, -1.0])
        ],
        schemas.STOCK_OPENING: [
            ("P0", "M0", 5),
            ("P0", "M0", 9),
            ("P1", "M0", None),
            ("P1", "M1", -4),
            ("P9", "M9", 3),
        ],
        schemas.STOCK_MOVEMENTS: _make_movements(rng),
        schemas.SAMPLES: _make_samples(rng),
        schemas.PROBES: [
            (n, name, vector) for n, name, vector, _ in _make_samples(rng)[::4]
        ]
        + [(-1, "unknown", [1.0, 2.0, 3.0])],
    }
    for table, rows in tables.items():
        write_table(output_dir, table, rows)


def _corrupt_row(rng: random.Random, row: dict, bad_values: dict) -> dict:
    return row | {
        name: rng.choice(options)
        for name, options in bad_values.items()
        if rng.random() < 0.02
    }


def _random_arrival_time(rng: random.Random) -> datetime:
    return datetime(2024, 1, 1, 23, 30) + timedelta(days=rng.randrange(80))


def _orders(rng: random.Random) -> list[dict]:
    bad_values = {
        **dict.fromkeys(["order_date", "requested_delivery_date"], BAD_DATES),
        **dict.fromkeys(
            ["order_id", "pharmacy_id", "supplier_id", "product_id"], BAD_IDS
        ),
        "order_qty": [None, NAN, 0.0, -1.0, 0.5, 900.0],
        "unit_price": [None, NAN, 0.0, -1.0, 0.5],
    }
    rows = [order(0)]
    for row_id in range(1, 1200):
        is_hot_key = row_id % 3 == 0
        order_day = rng.randrange(1, 80)
        pharmacy, product = (
            (0, 0) if is_hot_key else (rng.randrange(8), rng.randrange(5))
        )
        row = order(
            row_id,
            order_id="O1" if row_id % 10 == 0 else f"O{rng.randrange(1, 1100)}",
            order_date=str(day(order_day)),
            requested_delivery_date=str(day(order_day + rng.randrange(6))),
            pharmacy_id=f"P{pharmacy}",
            product_id=f"M{product}",
            supplier_id="S0" if is_hot_key else f"S{rng.randrange(1, 13)}",
            order_qty=1233.1 if pharmacy == 7 else float(rng.randrange(5, 14)),
            unit_price=round(rng.uniform(1, 9), 2),
            order_channel=rng.choice(EDGE_CASE_STRINGS),
            anomaly_flag_gen=rng.choices([0, 1, None], [90, 5, 5])[0],
            received_at=_random_arrival_time(rng),
        )
        if row["anomaly_flag_gen"]:
            row["unit_price"] *= rng.uniform(5, 50)
        rows.append(_corrupt_row(rng, row, bad_values))
    return rows


def _shipments(rng: random.Random) -> list[dict]:
    bad_values = {
        **dict.fromkeys(["ship_date", "delivery_date"], BAD_DATES),
        **dict.fromkeys(["shipment_id", "order_id", "route_id"], BAD_IDS),
        "delivered_qty": [None, -5, 5000],
    }
    rows = [shipment(-1, order_id="O1"), shipment(-2, order_id="O1", cold_chain_ok=0)]
    for row_id in range(1200):
        is_hot_key = row_id % 3 == 0
        ship_day = rng.randrange(1, 80)
        row = shipment(
            row_id,
            shipment_id="H0" if is_hot_key else f"H{rng.randrange(3000)}",
            order_id="O0" if is_hot_key else f"O{rng.randrange(1200)}",
            ship_date=str(day(ship_day)),
            delivery_date=str(
                day(ship_day + rng.choices([-1, 1, 2, 3, 30], [1, 30, 30, 9, 1])[0])
            ),
            delivered_qty=rng.randrange(9, 16),
            route_id=f"R{rng.randrange(4)}",
            cold_chain_ok=rng.choices([1, 0, None], [90, 5, 5])[0],
            damage_flag=rng.choices([0, 1, None], [90, 5, 5])[0],
            received_at=_random_arrival_time(rng),
        )
        rows.append(_corrupt_row(rng, row, bad_values))
    return rows + [row | {"shipment_row": 2000 + n} for n, row in enumerate(rows[:60])]


def _make_movements(rng: random.Random) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    def make_movement(row_id: int) -> tuple:
        keys = [
            day(rng.randrange(1, 80)),
            f"P{rng.randrange(3)}",
            f"M{rng.randrange(2)}",
        ]
        quantities = [rng.choice([0, 0, 9]), rng.randrange(-1, 8)]
        return (row_id, *map(maybe_null, keys + quantities), _random_arrival_time(rng))

    rows = [make_movement(row_id) for row_id in range(400)]
    return (
        rows
        + rows[:20]
        + [(-1, day(9), "P0", "M0", 3, 1, _random_arrival_time(rng))] * 200
    )


def _make_samples(rng: random.Random) -> list[tuple]:
    dataset_specs = {
        "idle": (600, 3, [0.0, 1.0]),
        "a/b c+%é.csv": (60, 4, [1.0, -1.0]),
        "": (12, 2, [2.0, 4.0]),
        "one class": (10, 2, [1.0, 1.0]),
    }
    rows = [("three classes", [float(n), 1.0], float(n % 3)) for n in range(9)]
    for name, (n_samples, n_features, labels) in dataset_specs.items():
        for i in range(n_samples):
            is_anomaly = i % 7 == 1
            vector = [
                rng.gauss(0, 4 if is_anomaly else 1) for _ in range(n_features - 1)
            ] + [0.1]
            rows.append(
                (name, [0.1] * n_features if i % 3 == 0 else vector, labels[is_anomaly])
            )
        valid_vector = [1.0] * n_features
        invalid_vectors = [
            None,
            [],
            valid_vector[1:],
            [None, *valid_vector[1:]],
            [*valid_vector[1:], NAN],
        ]
        rows += [(name, vector, 9.0) for vector in invalid_vectors]
        rows += [(name, valid_vector, None), (name, valid_vector, NAN)]
    return [(sample_id, *row) for sample_id, row in enumerate(rows)]
