"""Skew-tolerant running totals and previous values within groups.

A window function processes each group in a single task, and one region, reseller or product can
hold a third of all rows. Such groups are range-partitioned into slices using sampled boundaries.
Each slice is its own window partition and is combined with a one-row summary of the preceding
slices. Sampling affects only the boundaries, never the results.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.operators.frames import join_null_safe
from ordermart.sources.scratch import materialize

# Session config key: groups with fewer rows than this are not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.ordermart.minSliceRows"

_DEFAULT_MIN_SLICE_ROWS = 50_000
_SAMPLED_ROWS_PER_SLICE = 32
_MAX_BOUNDARIES = 20_000


def scan_groups(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *,
    descending: bool = False,
    sum_before: Mapping[str, Column] | None = None,
    sum_overall: Mapping[str, Column] | None = None,
    last_before: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Compute window aggregates over each ordered group and add them as the named columns.

    ``sum_before`` sums a value over the group's preceding rows and ``sum_overall`` over all its
    rows; empty sums are 0. ``last_before`` gives the last non-null value in the preceding rows.
    ``order_by`` must be unique within a group. Nulls sort lowest, and a null group key is treated
    like any other key.
    """
    spec = _ScanSpec(
        group_by, descending, sum_before or {}, sum_overall or {}, last_before or {}
    )
    input_df = materialize(df, "scan")
    sort_key = F.struct(*order_by)
    boundaries = _compute_slice_boundaries(input_df, group_by, sort_key)
    if boundaries is None:
        return input_df.withColumns(spec.over(group_by, order_by))

    sliced = boundaries.assign_slices(input_df, sort_key, "left")
    partial_results = sliced.withColumns(spec.over([*group_by, "_slice"], order_by))
    carry_in = spec.carried_into_slices(
        boundaries.assign_slices(input_df, sort_key, "inner"), sort_key
    )
    # Each boundary adds at most two slices, so at most 2 * _MAX_BOUNDARIES rows are broadcast.
    joined = partial_results.join(F.broadcast(carry_in), "_slice", "left")
    return joined.withColumns(spec.completed()).drop("_slice", "_carried")


@dataclass(frozen=True)
class _ScanSpec:
    group_by: Sequence[str]
    descending: bool
    sum_before: Mapping[str, Column]
    sum_overall: Mapping[str, Column]
    last_before: Mapping[str, Column]

    def over(
        self, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> dict[str, Column]:
        """Build the window expressions for the requested columns."""
        order = [F.desc(name) if self.descending else F.asc(name) for name in order_by]
        window = Window.partitionBy(*partition_by).orderBy(*order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        columns = {}
        for name, value in self.sum_before.items():
            columns[name] = F.zeroifnull(F.sum(value).over(preceding_window))
        for name, value in self.sum_overall.items():
            columns[name] = F.zeroifnull(F.sum(value).over(full_window))
        for name, value in self.last_before.items():
            columns[name] = F.last(value, ignorenulls=True).over(preceding_window)
        return columns

    def carried_into_slices(self, sliced: DataFrame, sort_key: Column) -> DataFrame:
        """Compute each slice's carry-in values by running the same scan over slice summaries."""
        last_by = F.min_by if self.descending else F.max_by
        summaries = sliced.groupBy("_slice").agg(
            *(F.any_value(name).alias(name) for name in self.group_by),
            *(F.sum(value).alias(name) for name, value in self.sum_before.items()),
            *(F.sum(value).alias(name) for name, value in self.sum_overall.items()),
            *(
                last_by(value, F.when(value.isNotNull(), sort_key)).alias(name)
                for name, value in self.last_before.items()
            ),
        )
        aggregates = (self.sum_before, self.sum_overall, self.last_before)
        summary_aggregates = (
            {name: F.col(name) for name in exprs} for exprs in aggregates
        )
        summary_spec = _ScanSpec(self.group_by, self.descending, *summary_aggregates)
        return summaries.withColumns(
            summary_spec.over(self.group_by, ["_slice"])
        ).select(
            "_slice",
            F.struct(*self.sum_before, *self.sum_overall, *self.last_before).alias(
                "_carried"
            ),
        )

    def completed(self) -> dict[str, Column]:
        """Build expressions that merge a slice's partial results with its carry-in values."""
        columns = {}
        for name in self.sum_before:
            columns[name] = F.col(name) + F.zeroifnull(f"_carried.{name}")
        for name in self.sum_overall:
            columns[name] = F.coalesce(f"_carried.{name}", name)
        for name in self.last_before:
            columns[name] = F.coalesce(name, f"_carried.{name}")
        return columns


@dataclass(frozen=True)
class _SliceBoundaries:
    """Numbered per-group split points (``_cut``): ``count`` rows, at most ``_MAX_BOUNDARIES``."""

    points: DataFrame
    group_by: Sequence[str]
    count: int

    def assign_slices(self, df: DataFrame, sort_key: Column, how: str) -> DataFrame:
        """Add a ``_slice`` ID that increases within each group; a left join keeps unsplit groups."""
        group_boundaries = self.points.groupBy(*self.group_by).agg(
            F.sort_array(F.collect_set("_cut")).alias("_cuts"),
            (F.min("_number") * (self.count + 1)).alias("_first_slice"),
        )
        df = join_null_safe(df, F.broadcast(group_boundaries), self.group_by, how)
        df = df.withColumns({"_position": sort_key, "_cuts_below": F.lit(0)})
        # Unroll the binary search so that it stays in whole-stage codegen.
        for power in reversed(range(self.count.bit_length())):
            probe = f"_cuts_below + {2**power}"
            step = f"if(get(_cuts, {probe} - 1) < _position, {probe}, _cuts_below)"
            df = df.withColumn("_cuts_below", F.expr(step))
        # The single-row explode is an optimizer barrier. Tracing the slice back through these
        # steps would take time exponential in the number of steps.
        df = df.withColumn(
            "_slice", F.expr("explode(array(_first_slice + _cuts_below))")
        )
        return df.drop("_cuts", "_first_slice", "_position", "_cuts_below")


def _compute_slice_boundaries(
    df: DataFrame, group_by: Sequence[str], sort_key: Column
) -> _SliceBoundaries | None:
    """Return boundaries that limit slices to about half a task's rows, or None if not needed."""
    spark = df.sparkSession
    row_count = df.count()
    num_slices = min(
        2 * int(spark.conf.get("spark.sql.shuffle.partitions")), _MAX_BOUNDARIES // 2
    )
    min_rows = int(spark.conf.get(MIN_SLICE_ROWS_SETTING, str(_DEFAULT_MIN_SLICE_ROWS)))
    rows_per_slice = max(math.ceil(row_count / num_slices), min_rows)
    if row_count <= rows_per_slice:
        return None

    stride = min(_SAMPLED_ROWS_PER_SLICE, rows_per_slice)
    sample = df.select(*group_by, sort_key.alias("_cut")).sample(
        stride / rows_per_slice, seed=0
    )
    row_num = F.row_number().over(Window.partitionBy(*group_by).orderBy("_cut"))
    boundaries = sample.withColumn("_ends_slice", row_num % stride == 0).where(
        "_ends_slice"
    )
    numbered = boundaries.limit(_MAX_BOUNDARIES).withColumn(
        "_number", F.monotonically_increasing_id()
    )
    points = materialize(numbered, "cuts")
    count = points.count()
    return _SliceBoundaries(points, group_by, count) if count else None
