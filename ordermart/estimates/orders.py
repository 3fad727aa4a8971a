"""Order cost quantiles and best-selling products, each computed with a bounded-size shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.orders import is_delivered
from ordermart.mart.orders import item_totals, with_buyer
from ordermart.operators.frames import overall
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Marketplace

_RANK_ACCURACY = 1_000
_COUNTERS = 2**15


def approx_order_cost_quantiles(
    tables: Marketplace, percentiles: tuple[int, ...] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Estimate delivered order cost quantiles per region, with at most 0.1% rank error."""
    delivered = with_buyer(tables.orders.where(is_delivered()), tables.users, "left")
    costs = delivered.join(item_totals(tables.items), "order_id").where(
        "total_price IS NOT NULL"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    region_stats = costs.groupBy("region").agg(
        F.count("*").alias("orders"),
        F.lit(list(percentiles)).alias("quantile_pct"),
        F.percentile_approx("total_price", probabilities, _RANK_ACCURACY).alias(
            "approx_cost"
        ),
    )
    return region_stats.select(
        "region", "orders", F.inline(F.arrays_zip("quantile_pct", "approx_cost"))
    ).select("region", "quantile_pct", "orders", "approx_cost")


def best_sellers(items: DataFrame, at_least_one_in: int = 500) -> DataFrame:
    """Return unit counts for products with at least ``1 / at_least_one_in`` of all units.

    The first pass counts units in a fixed number of hash buckets. A heavy hitter's bucket always
    meets the threshold, so the second pass counts only products in those buckets. This avoids
    shuffling the long tail, and the resulting counts are exact.
    """
    units = items.where("product_id IS NOT NULL").select(
        "product_id", F.pmod(F.xxhash64("product_id"), _COUNTERS).alias("counter")
    )
    buckets = materialize(
        units.groupBy("counter").agg(F.count("*").alias("units")), "counters"
    )
    total_units = overall(buckets, F.sum("units"))
    heavy_buckets = buckets.where(
        F.col("units") * at_least_one_in >= total_units
    ).select("counter")
    return (
        # Safe to broadcast: at most at_least_one_in buckets can meet the threshold.
        units.join(F.broadcast(heavy_buckets), "counter", "left_semi")
        .groupBy("product_id")
        .agg(F.count("*").alias("approx_units"))
        .withColumn("total_units", total_units)
        .where(F.col("approx_units") * at_least_one_in >= F.col("total_units"))
    )
