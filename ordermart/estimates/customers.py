"""Approximate distinct customer counts that shuffle mergeable sketches instead of user IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.times import month_start, quarter_start, quarter_sequence
from ordermart.operators.frames import overall
from ordermart.sources.scratch import materialize

# 2**14 registers: 16 KB at most, with a standard error of 0.8%.
_HLL_PRECISION = 14
# 2**15 retained hashes: about 256 KB, exact up to that many users and within 0.6% beyond.
_THETA_PRECISION = 15
_MERGE_GROUPS = 64


def build_customer_sketches(orders: DataFrame) -> DataFrame:
    """Return the order count and a HyperLogLog ``sketch`` of user IDs per region and month."""
    # Hash the IDs first because sketches ignore empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("user_id"), _HLL_PRECISION)
    return (
        orders.where("region IS NOT NULL")
        .groupBy("region", month_start("order_purchase_ts").alias("purchase_month"))
        .agg(F.count("*").alias("orders"), sketch.alias("sketch"))
    )


def approx_distinct_customers(sketches: DataFrame) -> DataFrame:
    """Merge sketches into a region-by-month cube of order counts and estimated distinct users."""
    return sketches.cube("region", "purchase_month").agg(
        F.sum("orders").alias("orders"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_users"),
    )


def approx_customer_overlap(orders: DataFrame) -> DataFrame:
    """Estimate the customer union and intersection sizes for each pair of quarters.

    Theta sketches intersect directly, so a small overlap is not lost in the error of two large
    counts. The self-join uses one sketch per calendar quarter, regardless of order volume.
    """
    sketch = F.theta_sketch_agg(F.xxhash64("user_id"), _THETA_PRECISION)
    # Aggregate in two stages so that no single task merges all of a quarter's partial sketches.
    merge_group = (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")
    sketches = materialize(
        orders.select(
            "user_id", quarter_start("order_purchase_ts").alias("quarter"), merge_group
        )
        .groupBy("quarter", "merge_group")
        .agg(sketch.alias("sketch"))
        .groupBy("quarter")
        .agg(F.theta_union_agg("sketch", _THETA_PRECISION).alias("sketch")),
        "quarters",
    )
    union = F.theta_union("a", "b", _THETA_PRECISION)
    intersection = F.theta_intersection("a", "b")
    return (
        sketches.select(F.col("quarter").alias("quarter_a"))
        .withColumn("last_quarter", overall(sketches, F.max("quarter")))
        .withColumn(
            "quarter_b", F.explode(quarter_sequence("quarter_a", "last_quarter"))
        )
        .where("quarter_b > quarter_a")
        .join(sketches.toDF("quarter_b", "b"), "quarter_b")
        .join(sketches.toDF("quarter_a", "a"), "quarter_a")
        .select(
            "quarter_a",
            "quarter_b",
            F.theta_sketch_estimate(union).alias("approx_either"),
            F.theta_sketch_estimate(intersection).alias("approx_both"),
        )
    )
