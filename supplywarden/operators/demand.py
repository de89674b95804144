"""Daily demand: rolling calendar-day windows and the seasonal baseline."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofyear,
    expr,
    greatest,
    lit,
    sin,
    unix_date,
    var_pop,
    zeroifnull,
)

from supplywarden.functions.columns import nan_to_null
from supplywarden.functions.dates import explode_date_range
from supplywarden.operators.keys import SERIES_KEY
from supplywarden.operators.rolling import z_score_sql
from supplywarden.sources.scratch import materialize

# Demand model: yearly and weekly sinusoidal seasonality around a base number of orders per day.
YEARLY_AMPLITUDE = 0.20
WEEKLY_AMPLITUDE = 0.08
BASE_ORDERS_PER_DAY = 1.2
MIN_ORDERS_PER_DAY = 0.2

# Each calendar window's length, and the minimum days of history required to report its statistics.
WEEK_DAYS, MIN_WEEK_DAYS = 7, 3
MONTH_DAYS, MIN_MONTH_DAYS = 30, 7


def compute_calendar_windows(orders: DataFrame) -> DataFrame:
    """Compute each series' daily quantity and its rolling 7- and 30-calendar-day statistics.

    Days without orders count as zero, starting from the series' first order. They are accounted
    for arithmetically, which avoids expanding sparse series to one row per calendar day.
    """
    daily_totals = orders.groupBy(*SERIES_KEY, "order_date").agg(
        F.sum("order_qty").alias("day_qty")
    )
    series_window = Window.partitionBy(*SERIES_KEY).orderBy(unix_date("order_date"))
    week_window, month_window = (
        series_window.rangeBetween(1 - days, 0) for days in (WEEK_DAYS, MONTH_DAYS)
    )
    windowed = daily_totals.withColumns(
        {
            "age": datediff("order_date", F.min("order_date").over(series_window)) + 1,
            "week_total": F.sum("day_qty").over(week_window),
            "month_total": F.sum("day_qty").over(month_window),
            "order_days": count("*").over(month_window),
            "order_day_variance": var_pop("day_qty").over(month_window),
        }
    )
    week_days, month_days = (f"least(age, {days})" for days in (WEEK_DAYS, MONTH_DAYS))
    # Total sum of squares: within the order days, plus between order days and zero-order days.
    sum_of_squares = f"""
        order_days * order_day_variance
        + month_total * month_total * ({month_days} - order_days) / (order_days * {month_days})"""
    return windowed.selectExpr(
        *daily_totals.columns,
        f"if(age >= {MIN_WEEK_DAYS}, week_total / {week_days}, NULL) AS day_mean_7d",
        f"if(age >= {MIN_MONTH_DAYS}, month_total / {month_days}, NULL) AS day_mean_30d",
        f"if(age >= {MIN_MONTH_DAYS}, sqrt(({sum_of_squares}) / ({month_days} - 1)), NULL) AS day_std_30d",
    ).withColumn(
        "day_z_30d", expr(z_score_sql("day_qty", "day_mean_30d", "day_std_30d"))
    )


def season_factor(date_col: str) -> Column:
    """Return a date's demand relative to an average day. Both cycles use the day of the year."""
    day_of_year = dayofyear(date_col)
    yearly_factor = 1 + YEARLY_AMPLITUDE * sin(math.tau * day_of_year / 365)
    weekly_factor = 1 + WEEKLY_AMPLITUDE * sin(math.tau * (day_of_year % 7) / 7)
    return yearly_factor * weekly_factor


def compute_seasonal_baseline(pharmacies: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute expected and actual orders per pharmacy and day over the valid orders' date range."""
    join_keys = ["pharmacy_id", "calendar_date"]
    counts = (
        orders.withColumnRenamed("order_date", "calendar_date")
        .groupBy(*join_keys)
        .count()
    )
    actual_counts = materialize(counts, "daily-orders")
    min_date, max_date = actual_counts.agg(
        F.min("calendar_date"), F.max("calendar_date")
    ).first()
    expected_orders = (
        BASE_ORDERS_PER_DAY * nan_to_null("demand_multiplier") * col("season_factor")
    )
    return (
        pharmacies.repartition("pharmacy_id")
        .withColumn(
            "calendar_date",
            explode_date_range(lit(min_date).cast("date"), lit(max_date).cast("date")),
        )
        .withColumn("season_factor", season_factor("calendar_date"))
        .join(actual_counts, join_keys, "left")
        .select(
            *join_keys,
            "season_factor",
            greatest(expected_orders, lit(MIN_ORDERS_PER_DAY)).alias("expected_orders"),
            zeroifnull("count").alias("actual_orders"),
        )
    )
