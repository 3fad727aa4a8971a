"""Exact quantiles for groups of any size.

Spark's ``percentile`` and ``median`` buffer all of a group's values in a single task. This module
counts and ranks distinct values across tasks, then aggregates only those at the target ranks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.operators.ordered import scan_groups

_QUANTILE_SCALE = 10_000


def exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    *,
    interpolate: bool = True,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Return one row per group with ``value_count``, the named quantiles and the named ``sums``.

    Rows with a null value are excluded. Quantile p is linearly interpolated at position
    ``p * (n - 1)`` of the sorted values; decimals stay exact. If ``interpolate`` is false, it is
    the smallest value whose cumulative fraction of rows is at least p.
    """
    sums = sums or {}
    value_counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(*group_by, value_col)
        .agg(
            F.count("*").alias("_copies"),
            *(F.sum(expr).alias(f"_{name}") for name, expr in sums.items()),
        )
    )
    ranked = scan_groups(
        value_counts,
        group_by,
        [value_col],
        sum_before={"_below": F.col("_copies")},
        sum_overall={
            "value_count": F.col("_copies"),
            **{name: F.col(f"_{name}") for name in sums},
        },
    )

    # A value's occurrences span positions _first to _last. Only values less than one rank away
    # from a quantile's position can be its lower or upper interpolation bound.
    positions = ", ".join(
        _position(quantile, interpolate) for quantile in quantiles.values()
    )
    bounds = ranked.selectExpr(
        "*",
        f"_below * {_QUANTILE_SCALE} AS _first",
        f"(_below + _copies - 1) * {_QUANTILE_SCALE} AS _last",
        f"posexplode(array({positions})) AS (_quantile, _position)",
    ).where(
        f"_position > _first - {_QUANTILE_SCALE} AND _position < _last + {_QUANTILE_SCALE}"
    )

    def interpolate_quantile(index: int) -> Column:
        agg_filter = f"FILTER (WHERE _quantile = {index})"
        lower = f"min({value_col}) {agg_filter}"
        upper = f"max({value_col}) {agg_filter}"
        fraction = f"CAST(max(_position) {agg_filter} % {_QUANTILE_SCALE} / {_QUANTILE_SCALE} AS decimal(5,4))"
        return F.expr(f"{lower} + ({upper} - {lower}) * {fraction}")

    return bounds.groupBy(*group_by, "value_count", *sums).agg(
        *(
            interpolate_quantile(index).alias(name)
            for index, name in enumerate(quantiles)
        )
    )


def _position(quantile: float, interpolate: bool) -> str:
    """Return SQL for a quantile's zero-based rank, scaled to an integer by ``_QUANTILE_SCALE``."""
    scaled = round(quantile * _QUANTILE_SCALE)
    if not 0 <= quantile <= 1 or scaled / _QUANTILE_SCALE != quantile:
        raise ValueError(
            f"a quantile lies between 0 and 1 and has up to four decimals: {quantile}"
        )
    if interpolate:
        return f"({scaled} * (value_count - 1))"
    return f"(greatest({scaled} * value_count - 1, 0) div {_QUANTILE_SCALE} * {_QUANTILE_SCALE})"
