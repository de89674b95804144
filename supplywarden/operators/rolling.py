"""Rolling window features that compare each row with the preceding rows of its series.

Window frames are row-based, not date-based, and include the current row. Nulls count toward the
frame size but not the number of observations. Each statistic is null until its frame has the
minimum number of non-null values.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import expr, sort_array, zeroifnull

from supplywarden.distributed.chunks import BoundarySampler
from supplywarden.distributed.windows import with_trailing_window
from supplywarden.operators.keys import DATE_SORT_KEY, SERIES_KEY, STORAGE_SORT_KEY

SHORT_WINDOW_ROWS = 7
WINDOW_ROWS = 30
HIGH_QUANTILE = 0.995
Z_EPSILON = 1e-6
_SQUARE_SPLIT_BASE = 1 << 22

# Minimum number of non-null values in the frame for each statistic.
MIN_PERIODS_QTY_SHORT_MEAN = 3
MIN_PERIODS_QTY_MOMENTS = 7
MIN_PERIODS_QTY_QUANTILE = 10
MIN_PERIODS_LEAD_TIME_MOMENTS = 10
MIN_PERIODS_LEAD_TIME_QUANTILE = 15

DEMAND_STATISTICS = (
    "qty_mean_7d",
    "qty_mean_30d",
    "qty_std_30d",
    "qty_z_30d",
    "qty_q995_30d",
)
LEAD_TIME_STATISTICS = (
    "lt_mean_30d_supplier",
    "lt_std_30d_supplier",
    "lt_z_30d_supplier",
    "lt_q995_30d_supplier",
)
DEMAND_FEATURES = (*DEMAND_STATISTICS, "qty_spike_flag")
LEAD_TIME_FEATURES = (*LEAD_TIME_STATISTICS, "late_flag_rule")


def z_score_sql(value: str, mean: str, stddev: str) -> str:
    """Return a SQL expression for the z-score of ``value``.

    Zero variance gives exactly 0; dividing by the epsilon would amplify rounding error in the mean.
    """
    return (
        f"if({stddev} = 0, {value} * 0D, ({value} - {mean}) / ({stddev} + {Z_EPSILON}))"
    )


@dataclass(frozen=True)
class _RollingWindow:
    """SQL builder for rolling statistics of ``value`` over ``length`` rows.

    Intermediate column names start with ``prefix``. Spark prunes the window aggregates that the
    query does not use.
    """

    prefix: str
    value: str
    length: int
    whole_numbers: bool = False

    @property
    def columns(self) -> list[str]:
        return [
            f"{self.prefix}_{suffix}"
            for suffix in ("count", "sum", "spread", "max", "sorted")
        ]

    def aggregates(self, window: WindowSpec) -> dict[str, Column]:
        x = f"double({self.value})"
        frame = window.rowsBetween(1 - self.length, 0)
        *totals, maximum, values = (
            expr(f"{name}({x})").over(frame)
            for name in ("count", "sum", "var_samp", "max", "collect_list")
        )
        if self.whole_numbers:
            totals = self._whole_totals(x, window)
        return dict(
            zip(self.columns, [*totals, maximum, sort_array(values)], strict=True)
        )

    def _whole_totals(self, x: str, window: WindowSpec) -> list[Column]:
        """Return the rolling count, sum and sum of squares as differences of running totals.

        Spark recomputes a sliding frame for every row but updates a running total incrementally.
        Integer sums are exact; squares are split into high and low parts to stay exact when large.
        """

        def rolling_total(agg_sql: str) -> Column:
            frames = (
                window.rowsBetween(Window.unboundedPreceding, n)
                for n in (0, -self.length)
            )
            current, lagged = (
                zeroifnull(expr(agg_sql).over(frame)) for frame in frames
            )
            return current - lagged

        high = f"rint({x} * {x} / {_SQUARE_SPLIT_BASE}) * {_SQUARE_SPLIT_BASE}"
        sum_squares = rolling_total(f"sum({high})") + rolling_total(
            f"sum({x} * {x} - {high})"
        )
        return [rolling_total(f"count({x})"), rolling_total(f"sum({x})"), sum_squares]

    def count(self) -> str:
        return f"int({self.columns[0]})"

    def moments(self, min_periods: int) -> list[str]:
        """Return SQL for the mean, sample standard deviation and z-score."""
        n, total, variance, _, _ = self.columns
        if self.whole_numbers:
            variance = f"({n} * {variance} - {total} * {total}) / ({n} * ({n} - 1))"
        mean = f"if({n} >= {min_periods}, {total} / {n}, NULL)"
        stddev = f"if({n} >= {min_periods}, sqrt({variance}), NULL)"
        return [mean, stddev, z_score_sql(self.value, mean, stddev)]

    def peak(self, min_periods: int) -> list[str]:
        """Return SQL for the linearly interpolated high quantile and a flag for reaching it.

        In a frame this small the quantile lies between the two largest values, so only the maximum
        reaches it. Comparing with the maximum keeps rounding error from affecting the flag.
        """
        n, _, _, maximum, values = self.columns
        position = f"(({n} - 1) * {HIGH_QUANTILE}D)"
        lower, upper = (
            f"{values}[int({func}({position}))]" for func in ("floor", "ceil")
        )
        return [
            f"if({n} >= {min_periods}, {lower} + ({upper} - {lower}) * ({position} % 1), NULL)",
            f"if({n} >= {min_periods} AND {self.value} >= {maximum}, 1, 0)",
        ]


_LEAD_TIME_WINDOW = _RollingWindow(
    "_lead", "lead_time", WINDOW_ROWS, whole_numbers=True
)


def derived_feature_columns() -> dict[str, Column]:
    """Return the features derivable from other features and the lead time window totals.

    These floating-point columns compress poorly, so it is cheaper to recompute them than to
    shuffle or materialize them.
    """
    moments = _LEAD_TIME_WINDOW.moments(MIN_PERIODS_LEAD_TIME_MOMENTS)
    return {
        "qty_z_30d": expr(z_score_sql("order_qty", "qty_mean_30d", "qty_std_30d")),
        **dict(zip(LEAD_TIME_STATISTICS[:3], map(expr, moments), strict=True)),
    }


def _alias_expressions(expressions: Sequence[str], names: Sequence[str]) -> list[str]:
    return [f"{sql} AS {name}" for sql, name in zip(expressions, names, strict=True)]


def with_demand_features(
    rows: DataFrame,
    *,
    order: Sequence[str] = DATE_SORT_KEY,
    sample: BoundarySampler | None = None,
    also: Mapping[str, Column] | None = None,
    sort: bool = False,
) -> DataFrame:
    """Add ``DEMAND_FEATURES``: rolling order quantity statistics per pharmacy and product.

    ``also`` maps column names to extra aggregates computed over the same frame. If ``sort`` is
    true, the output is sorted by series key and ``order``.
    """
    short_window = _RollingWindow("_short", "order_qty", SHORT_WINDOW_ROWS)
    long_window = _RollingWindow("_full", "order_qty", WINDOW_ROWS)

    def build_aggregates(window: WindowSpec) -> dict[str, Column]:
        frame = window.rowsBetween(1 - WINDOW_ROWS, 0)
        extra_aggs = {name: agg.over(frame) for name, agg in (also or {}).items()}
        return {
            **short_window.aggregates(window),
            **long_window.aggregates(window),
            **extra_aggs,
        }

    short_mean, _, _ = short_window.moments(MIN_PERIODS_QTY_SHORT_MEAN)
    feature_exprs = [
        short_mean,
        *long_window.moments(MIN_PERIODS_QTY_MOMENTS),
        *long_window.peak(MIN_PERIODS_QTY_QUANTILE),
    ]
    preceding = WINDOW_ROWS - 1
    windowed_df = with_trailing_window(
        rows, SERIES_KEY, order, preceding, build_aggregates, sample, sort=sort
    )
    return windowed_df.selectExpr(
        "*", *_alias_expressions(feature_exprs, DEMAND_FEATURES)
    ).drop(*short_window.columns, *long_window.columns)


def with_lead_time_features(
    rows: DataFrame,
    *,
    order: Sequence[str] = STORAGE_SORT_KEY,
    sample: BoundarySampler | None = None,
    count_as: str | None = None,
    keep_totals: bool = False,
) -> DataFrame:
    """Add ``LEAD_TIME_FEATURES``: rolling lead time statistics per supplier.

    The default order sorts a supplier's rows by series first, so a frame may include later dates;
    pass ``DATE_SORT_KEY`` to avoid look-ahead. ``count_as`` names an optional column for the number
    of non-null lead times in the frame. ``keep_totals`` retains the intermediate columns required
    by :func:`derived_feature_columns`.
    """
    rolling = _LEAD_TIME_WINDOW
    exprs = [
        *rolling.moments(MIN_PERIODS_LEAD_TIME_MOMENTS),
        *rolling.peak(MIN_PERIODS_LEAD_TIME_QUANTILE),
    ]
    feature_exprs = _alias_expressions(exprs, LEAD_TIME_FEATURES)
    if count_as:
        feature_exprs += _alias_expressions([rolling.count()], [count_as])
    partition_cols = ["supplier_id"]
    windowed_df = with_trailing_window(
        rows, partition_cols, order, WINDOW_ROWS - 1, rolling.aggregates, sample
    )
    return windowed_df.selectExpr("*", *feature_exprs).drop(
        *rolling.columns[3 if keep_totals else 0 :]
    )
