"""Exact, linearly interpolated quantiles for columns of any size.

Spark's ``percentile`` collects every distinct value in one task. This module instead counts values
with a grouped aggregation and uses cumulative counts to find the two values around each quantile.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, get, lit

from supplywarden.distributed.windows import with_group_aggregates, with_running_totals
from supplywarden.sources.scratch import materialize_unless_small

# A KLL sketch of this size has a rank error of about 0.1%; the margin allows several times that.
_SKETCH_SIZE = 2000
_BRACKET_MARGIN = 0.005
_UNBOUNDED_BRACKET = (-math.inf, math.inf)

QuantileTarget = tuple[str, float]


def quantile_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute one ``quantile`` per group from each distinct ``value`` and its frequency ``n``.

    Each row must also contain the target ``probability`` for its group.
    """
    counts = materialize_unless_small(counts, "value-counts")
    totals_df = with_group_aggregates(counts, keys, {"total": F.sum("n")}, ["value"])
    cumulative_df = with_running_totals(
        totals_df, keys, ["value"], {"through": col("n")}
    )
    neighbors_df = cumulative_df.withColumn(
        "position", expr("(total - 1) * probability")
    ).filter("through > floor(position) AND through - n <= ceil(position)")
    quantile = expr("min(value) + (max(value) - min(value)) * (max(position) % 1)")
    return neighbors_df.groupBy(*keys).agg(quantile.alias("quantile"))


def exact_quantiles(
    df: DataFrame, targets: Sequence[QuantileTarget]
) -> list[float | None]:
    """Return the quantile for each ``(column, probability)``, or None if the column has no values.

    All targets share two scans. The first uses a sketch to estimate a narrow bracket around each
    quantile. The second counts individual values only within it, so about 1% of them are shuffled.
    """
    if not targets:
        return []
    quantiles = _compute_bracketed_quantiles(df, targets, _brackets(df, targets))
    if all(value is None or math.isfinite(value) for value in quantiles):
        return quantiles
    # In rare cases a quantile lies outside its estimated bracket. Fall back to counting all values.
    return _compute_bracketed_quantiles(
        df, targets, [_UNBOUNDED_BRACKET] * len(targets)
    )


def _values(name: str) -> str:
    return f"nanvl(double(`{name}`), NULL)"


def _brackets(
    df: DataFrame, targets: Sequence[QuantileTarget]
) -> list[Sequence[float]]:
    def build_sketch_sql(name: str) -> str:
        return f"kll_sketch_agg_double({_values(name)}, {_SKETCH_SIZE}) AS `{name}`"

    def build_bracket_sql(name: str, probability: float) -> str:
        low = max(0, probability - _BRACKET_MARGIN)
        high = min(1, probability + _BRACKET_MARGIN)
        bounds_sql = f"kll_sketch_get_quantile_double(`{name}`, array({low}D, {high}D))"
        return f"if(kll_sketch_get_n_double(`{name}`) > 0, {bounds_sql}, NULL)"

    sketches_df = df.selectExpr(
        *map(build_sketch_sql, dict.fromkeys(name for name, _ in targets))
    )
    brackets_row = sketches_df.selectExpr(
        *(build_bracket_sql(*target) for target in targets)
    ).first()
    return [bounds or _UNBOUNDED_BRACKET for bounds in brackets_row]


def _compute_bracketed_quantiles(
    df: DataFrame,
    targets: Sequence[QuantileTarget],
    brackets: Sequence[Sequence[float]],
) -> list[float | None]:
    """Compute quantiles after mapping values outside each bracket to negative or positive infinity."""

    def build_value_sql(name: str, low: float, high: float) -> str:
        value = _values(name)
        return f"""
            CASE WHEN {value} < double('{low}') THEN double('-inf')
                 WHEN {value} > double('{high}') THEN double('inf')
                 ELSE {value} END"""

    value_exprs = [
        build_value_sql(name, *bounds)
        for (name, _), bounds in zip(targets, brackets, strict=True)
    ]
    probabilities = lit([float(probability) for _, probability in targets])
    counts = (
        df.selectExpr(f"posexplode(array({', '.join(value_exprs)})) AS (target, value)")
        .filter("value IS NOT NULL")
        .groupBy("target", "value")
        .agg(count("*").alias("n"))
        .withColumn("probability", get(probabilities, "target"))
    )
    quantiles_by_target = dict(quantile_from_counts(counts, ["target"]).collect())
    return [quantiles_by_target.get(target) for target in range(len(targets))]
