"""Tests for daily inventory and calendar-window demand, using hand-computed values."""

import statistics

import pytest

from supplywarden.operators.demand import compute_calendar_windows
from supplywarden.operators.inventory import (
    compute_daily_inventory,
    find_stockout_episodes,
)
from supplywarden.operators.validation import valid_orders
from supplywarden.sources.schemas import ORDERS, STOCK_MOVEMENTS, STOCK_OPENING
from tests.builders import day, make_df, order, values


@pytest.fixture
def inventory(spark):
    quantities_by_day = {
        1: (0, 2),
        2: (None, 4),
        4: (2, None),
        5: (0, 1),
        6: (1, 6),
        7: (3, 0),
        8: (0, 3),
    }
    movements = [
        (n, day(n), "P1", "M1", *quantities, None)
        for n, quantities in quantities_by_day.items()
    ]
    undated_movement = (99, None, "P1", "M1", 50, 0, None)
    return compute_daily_inventory(
        make_df(spark, STOCK_MOVEMENTS, [*movements, movements[0], undated_movement]),
        make_df(spark, STOCK_OPENING, [("P1", "M1", 1), ("P1", "M1", 3)]),
    )


def test_inventory_is_floored_at_zero_and_missing_days_are_filled(inventory):
    balances = values(
        inventory, "starting_inventory", "ending_inventory", by="stock_date"
    )
    assert balances == [(3, 1), (1, 0), (0, 0), (0, 2), (2, 1), (1, 0), (0, 3), (3, 0)]


def test_stockout_episodes_span_days_without_movements(inventory):
    columns = ("first_day", "n_days", "lost_units", "is_ongoing")
    episodes = values(find_stockout_episodes(inventory), *columns)
    assert episodes == [
        (day(2), 2, 3, False),
        (day(6), 1, 4, False),
        (day(8), 1, 0, True),
    ]


def test_days_without_orders_count_as_zero_after_first_order(spark):
    orders = [
        order(
            n,
            order_date=str(day(n)),
            requested_delivery_date=str(day(n)),
            order_qty=float(n),
        )
        for n in (1, 3, 8, 31)
    ]
    windows_df = compute_calendar_windows(valid_orders(make_df(spark, ORDERS, orders)))
    actual = values(
        windows_df, "day_mean_7d", "day_mean_30d", "day_std_30d", by="order_date"
    )
    assert actual[:2] == [(None, None, None), (4 / 3, None, None)]
    assert actual[2] == pytest.approx(
        (11 / 7, 12 / 8, statistics.stdev([1, 3, 8] + [0] * 5))
    )
    assert actual[3] == pytest.approx(
        (31 / 7, 42 / 30, statistics.stdev([3, 8, 31] + [0] * 27))
    )
