"""A mergeable quantile sketch of non-negative values, stored as (``bucket``, ``count``) rows.

Buckets grow geometrically, as in DDSketch (Masson et al., 2019), so a quantile's error is at most 1%
of its value plus 0.00001, and values up to a billion need under 1,400 rows per group. Merging sums
the counts, so the result is independent of row order, partitioning and retries, and the sketch of a
new crawl can be merged into a stored one.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_LOG_GROWTH = 2 * math.log(1.01)
# Buckets are evenly spaced below this value, so 0 needs no special handling.
_LINEAR_RANGE = 1e-3


def sketch(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build a quantile sketch of each group's non-null values."""
    bucket = F.round(F.log1p(F.col(value_col) / _LINEAR_RANGE) / _LOG_GROWTH).cast(
        "int"
    )
    return (
        df.where(F.isnotnull(value_col)).groupBy(*keys, bucket.alias("bucket")).count()
    )


def merge(sketch_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys`` by summing their bucket counts."""
    return sketch_df.groupBy(*keys, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketch_df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return each group's ``count`` and one column per entry in ``quantiles``.

    Each estimate is the smallest bucket value whose cumulative fraction reaches that probability.
    """
    window = Window.partitionBy(*keys)
    cdf = F.sum("count").over(window.orderBy("bucket")) / F.sum("count").over(window)
    bucket_value = F.expm1(F.col("bucket") * _LOG_GROWTH) * _LINEAR_RANGE
    return (
        sketch_df.withColumn("reached", cdf)
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            *(
                F.min(F.when(F.col("reached") >= probability, bucket_value)).alias(name)
                for name, probability in quantiles.items()
            ),
        )
    )
