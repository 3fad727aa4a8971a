"""Bootstrap confidence intervals for the regional mean cost per order.

Uses the Poisson bootstrap (Chamandy et al., 2012). Each resample gives every row a Poisson(1)
weight derived from a hash of the row, the resample and the seed. Weighted sums are aggregated
map-side, so each task shuffles one row per region and resample, regardless of region size.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import ratio
from ordermart.operators.frames import join_null_safe
from ordermart.sources.scratch import materialize

_MAX_DRAWS = 12
# Deviations are summed as fixed-point integers, so the result is independent of summation order.
# The unit is _MIN_UNIT, scaled up if a region's total cost would otherwise exceed _MAX_UNITS units.
_MIN_UNIT = 1e-6
_MAX_UNITS = 2**57


def region_cost_intervals(
    mart: DataFrame, resamples: int = 1000, confidence: float = 0.95, seed: int = 0
) -> DataFrame:
    """Compute each region's mean cost per order with its standard error and percentile interval."""
    exact_cost = F.expr(
        "CAST(try_divide(total_order_costs, total_orders) AS decimal(28,12))"
    )
    row_hash = F.xxhash64(F.lit(seed), "region", F.isnull("user_id"), "user_id")
    costs = materialize(
        mart.select("region", row_hash.alias("lot"), exact_cost.alias("cost")), "costs"
    )
    region_stats = costs.groupBy("region").agg(
        F.count("*").alias("mart_rows"),
        ratio(F.sum("cost"), F.count("*")).alias("mean"),
        F.greatest(
            ratio(F.sum(F.abs("cost")), F.lit(_MAX_UNITS)), F.lit(_MIN_UNIT)
        ).alias("unit"),
    )
    region_stats = materialize(region_stats, "scales")
    # Repartition before the explode to distribute the expanded rows across all tasks.
    num_partitions = int(mart.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    resampled = (
        join_null_safe(costs, region_stats, ["region"])
        .selectExpr("region", "lot", "bigint(rint((cost - mean) / unit)) AS deviation")
        .repartition(num_partitions, "lot")
        .withColumn("resample", F.expr(f"explode(sequence(1, {int(resamples)}))"))
        .withColumn("ticket", F.xxhash64("lot", "resample"))
        .withColumn("draws", _poisson_draws(F.col("ticket")))
        .groupBy("region", "resample")
        .agg(F.expr("try_divide(sum(draws * deviation), sum(draws)) AS units"))
    )
    region_shifts = (
        join_null_safe(resampled, region_stats, ["region"])
        .withColumn("shift", F.expr("units * unit"))
        .groupBy("region", "mart_rows", "mean")
        .agg(F.sort_array(F.collect_list("shift")).alias("shifts"))
    )
    mean = F.col("mean")
    shifts = F.col("shifts")
    tail_prob = (1 - confidence) / 2
    return region_shifts.select(
        "region",
        "mart_rows",
        mean.alias("avg_costs_per_order"),
        _standard_deviation(shifts).alias("std_error"),
        (mean + _percentile(shifts, tail_prob)).alias("ci_low"),
        (mean + _percentile(shifts, 1 - tail_prob)).alias("ci_high"),
    )


def _poisson_draws(uniform_hash: Column) -> Column:
    """Map a uniform 64-bit integer to a Poisson(1) count by inverse transform sampling."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(draws) for draws in range(_MAX_DRAWS)
    )
    first_threshold, *remaining_thresholds = (int((prob - 0.5) * 2**64) for prob in cdf)
    result = F.when(uniform_hash < first_threshold, 0)
    for draws, threshold in enumerate(remaining_thresholds, start=1):
        result = result.when(uniform_hash < threshold, draws)
    return result.otherwise(_MAX_DRAWS)


def _percentile(sorted_values: Column, quantile: float) -> Column:
    return F.get(
        sorted_values, F.round((F.size(sorted_values) - 1) * quantile).cast("int")
    )


def _standard_deviation(values: Column) -> Column:
    def raw_moment(power: int) -> Column:
        total = F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value**power)
        return ratio(total, F.size(values))

    return F.sqrt(F.greatest(raw_moment(2) - raw_moment(1) ** 2, F.lit(0.0)))
