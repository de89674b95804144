"""Daily stock balances and stockouts.

Movements are aggregated by day before any window function runs, so a window partition has at most
one row per calendar day, regardless of the series' volume.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    date_sub,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    max_by,
    zeroifnull,
)

from supplywarden.functions.dates import explode_date_range
from supplywarden.operators.keys import SERIES_KEY

STOCKOUT_LOOKAHEAD_DAYS = 7


def _daily_series_window() -> WindowSpec:
    return Window.partitionBy(*SERIES_KEY).orderBy("stock_date")


def filter_valid_movements(movements: DataFrame) -> DataFrame:
    """Keep movements with a non-null date, pharmacy and product. Duplicates are not removed."""
    key_columns = ["movement_date", *SERIES_KEY]
    return movements.dropna(subset=key_columns).select(
        "movement_id", *key_columns, "arrivals", "daily_sales"
    )


def aggregate_daily_movements(movements: DataFrame) -> DataFrame:
    """Deduplicate movements and sum arrivals and sales per series and ``stock_date``.

    Rows with the same ``movement_id`` are assumed to be exact duplicates. Also supports streaming
    DataFrames.
    """
    return (
        filter_valid_movements(movements)
        .distinct()
        .groupBy(*SERIES_KEY, col("movement_date").alias("stock_date"))
        .agg(
            zeroifnull(F.sum("arrivals")).alias("arrivals"),
            zeroifnull(F.sum("daily_sales")).alias("daily_sales"),
            count("*").alias("n_movements"),
        )
    )


def _balances(daily_movements: DataFrame, opening_inventory: DataFrame) -> DataFrame:
    """Add each movement day's starting and ending inventory, and ``held_until``.

    ``held_until`` is the last date on which the ending balance applies.

    Unmet demand is lost, not backordered. The zero-floored balance therefore equals the unfloored
    balance plus its largest deficit to date, so two running aggregates replace a loop over days.
    """
    opening_counts = opening_inventory.groupBy(*SERIES_KEY).agg(
        F.max("opening_inventory").alias("counted")
    )
    running_window = _daily_series_window().rowsBetween(Window.unboundedPreceding, 0)
    opening_stock = greatest("counted", lit(0))
    unfloored_balance = opening_stock + F.sum(
        col("arrivals") - col("daily_sales")
    ).over(running_window)
    ending_balance = col("unfloored") - least(
        F.min("unfloored").over(running_window), lit(0)
    )
    starting_balance = coalesce(
        lag("ending_inventory").over(_daily_series_window()), opening_stock
    )
    held_until = coalesce(
        date_sub(lead("stock_date").over(_daily_series_window()), 1), "stock_date"
    )
    return (
        daily_movements.join(opening_counts, list(SERIES_KEY), "left")
        .withColumn("unfloored", unfloored_balance)
        .withColumn("ending_inventory", ending_balance)
        .withColumns({"starting_inventory": starting_balance, "held_until": held_until})
    )


def compute_daily_inventory(
    movements: DataFrame, opening_inventory: DataFrame
) -> DataFrame:
    """Compute each series' inventory for every day from its first movement to its last.

    Days without movements are forward-filled with the previous ending balance.
    """
    daily_balances = _balances(
        aggregate_daily_movements(movements), opening_inventory
    ).withColumn("day", explode_date_range(col("stock_date"), col("held_until")))
    return daily_balances.selectExpr(
        *SERIES_KEY,
        "day AS stock_date",
        "if(day = stock_date, starting_inventory, ending_inventory) AS starting_inventory",
        "if(day = stock_date, arrivals, 0) AS arrivals",
        "if(day = stock_date, daily_sales, 0) AS daily_sales",
        "ending_inventory",
        "int(ending_inventory = 0) AS stockout_flag",
    )


def compute_current_balances(
    daily_movements: DataFrame, opening_inventory: DataFrame
) -> DataFrame:
    """Compute each series' latest inventory and total stockout days to date.

    ``daily_movements`` is the output of :func:`aggregate_daily_movements`.
    """
    stockout_days = expr(
        "if(ending_inventory = 0, datediff(held_until, stock_date) + 1, 0)"
    )
    return (
        _balances(daily_movements, opening_inventory)
        .groupBy(*SERIES_KEY)
        .agg(
            F.max("stock_date").alias("stock_date"),
            max_by("ending_inventory", "stock_date").alias("ending_inventory"),
            expr("int(max_by(ending_inventory, stock_date) = 0)").alias(
                "stockout_flag"
            ),
            F.sum(stockout_days).alias("n_stockout_days"),
            F.sum("n_movements").alias("n_movements"),
        )
    )


def find_stockout_episodes(inventory: DataFrame) -> DataFrame:
    """Return one row per run of consecutive stockout days, with its lost sales.

    ``inventory`` is the output of :func:`compute_daily_inventory`.
    """
    # Gaps and islands: all days in a run have the same running count of in-stock days.
    running_window = _daily_series_window().rowsBetween(Window.unboundedPreceding, 0)
    run_id = F.sum(1 - col("stockout_flag")).over(running_window)
    is_last_day = lead("stock_date").over(_daily_series_window()).isNull()
    return (
        inventory.withColumns({"run": run_id, "is_last_day": is_last_day})
        .filter("stockout_flag = 1")
        .groupBy(*SERIES_KEY, "run")
        .agg(
            F.min("stock_date").alias("first_day"),
            F.max("stock_date").alias("last_day"),
            count("*").cast("int").alias("n_days"),
            F.sum(expr("daily_sales - starting_inventory - arrivals")).alias(
                "lost_units"
            ),
            bool_or("is_last_day").alias("is_ongoing"),
        )
        .drop("run")
    )


def compute_backorder_stockout_impact(
    deliveries: DataFrame,
    inventory: DataFrame,
    lookahead_days: int = STOCKOUT_LOOKAHEAD_DAYS,
) -> DataFrame:
    """Compute each supplier's stockout rate after backordered deliveries and after full ones.

    Each inventory day is first flagged if a stockout follows within ``lookahead_days``, which turns
    a range join into an equi-join. Deliveries are pre-aggregated by day before the join.
    """
    join_keys = [*SERIES_KEY, "stock_date"]
    upcoming_stockout = F.max("stockout_flag").over(
        _daily_series_window().rowsBetween(1, lookahead_days)
    )
    lookahead_flags = inventory.select(
        *join_keys, zeroifnull(upcoming_stockout).alias("runs_out")
    )
    delivery_counts = (
        deliveries.withColumnRenamed("delivery_date", "stock_date")
        .groupBy(*join_keys, "supplier_id", "backorder_flag")
        .agg(count("*").alias("n"))
    )
    return (
        delivery_counts.join(lookahead_flags, join_keys)
        .groupBy("supplier_id", "backorder_flag")
        .agg(
            F.sum("n").alias("n_deliveries"),
            expr("sum(n * runs_out)").alias("n_followed"),
        )
        .withColumn("stockout_rate", expr("n_followed / n_deliveries"))
    )
