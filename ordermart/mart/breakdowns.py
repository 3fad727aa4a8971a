"""Mart breakdowns by user, by region and across all report dimensions."""

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import sum_money, ratio
from ordermart.functions.orders import cost_per_order, order_segment
from ordermart.functions.times import month_start
from ordermart.mart.storage import durations_as_seconds
from ordermart.sources.scratch import materialize

MAIN_FEATURES = (
    "avg_order_cost",
    "avg_order_rating",
    "lifetime_seconds",
    "total_orders",
    "used_cancel",
    "used_installments",
    "used_money_transfer",
)


def filter_identified_users(mart: DataFrame) -> DataFrame:
    """Return the mart rows with a non-null ``user_id``."""
    return mart.where("user_id IS NOT NULL")


def person_feature_rollup(mart: DataFrame) -> DataFrame:
    """Aggregate the mart to one row per user.

    ``main_region`` is the region with the most orders, with ties broken by ascending name.
    """
    return (
        filter_identified_users(mart)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("regions"),
            F.min(F.struct(-F.col("total_orders"), "region"))["region"].alias(
                "main_region"
            ),
            F.min("first_order_ts").alias("first_order_ts"),
            F.max("last_order_ts").alias("last_order_ts"),
            F.sum("total_orders").alias("total_orders"),
            F.sum("num_canceled_orders").alias("num_canceled_orders"),
            sum_money("total_order_costs").alias("total_order_costs"),
            ratio(F.sum("total_order_costs"), F.sum("total_orders")).alias(
                "cost_per_order"
            ),
            F.max("used_money_transfer").alias("used_money_transfer"),
            F.max("used_installments").alias("used_installments"),
        )
    )


def top_customers_per_region(
    mart: DataFrame, min_orders: int = 3, k: int = 15
) -> DataFrame:
    """Return the top ``k`` repeat customers in each region by average order cost.

    ``times_region_mean`` is the ratio of that cost to the mean for the region's repeat customers.
    """
    feature_cols = ["user_id", "total_orders", "avg_order_cost", "used_installments"]
    repeat_customers = filter_identified_users(mart).where(
        F.col("total_orders") >= min_orders
    )
    repeat_customers = materialize(
        repeat_customers.select("region", *feature_cols), "regulars"
    )
    # Spark applies the rank limit before the shuffle, which reduces shuffle size for large regions.
    rank_window = Window.partitionBy("region").orderBy(
        F.desc("avg_order_cost"), "user_id"
    )
    top_k = repeat_customers.withColumn(
        "place", F.row_number().over(rank_window)
    ).where(F.col("place") <= k)
    region_means = repeat_customers.groupBy("region").agg(
        ratio(F.sum("avg_order_cost"), F.count("*")).alias("region_mean")
    )
    return top_k.join(region_means, "region").select(
        "region",
        "place",
        *feature_cols,
        ratio("avg_order_cost", "region_mean").alias("times_region_mean"),
    )


def region_segment_cube(mart: DataFrame) -> DataFrame:
    """Build a cube over region, segment and cohort month, with exact distinct user counts.

    Users with a single mart row cannot be double-counted in a subtotal, so they are pre-aggregated.
    Only multi-region users carry their ID through the cube's eight grouping sets.
    """
    dimensions = ["region", "segment", "cohort_month"]
    is_multi_region = F.count("*").over(Window.partitionBy("user_id")) > 1
    pre_aggregated = (
        mart.withColumns(
            {
                "segment": order_segment(),
                "cohort_month": month_start("first_order_ts"),
                "shared_user": F.when(is_multi_region, F.col("user_id")),
            }
        )
        .groupBy(*dimensions, "shared_user")
        .agg(
            F.count("*").alias("rows"),
            F.expr(
                "count_if(user_id IS NOT NULL AND shared_user IS NULL) AS single_users"
            ),
            F.sum("total_orders").alias("orders"),
            F.sum("total_order_costs").alias("costs"),
            F.sum(cost_per_order()).alias("costs_per_order"),
            F.sum("num_installment_orders").alias("installment_orders"),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("total_level"),
        F.sum("rows").alias("mart_rows"),
        (F.sum("single_users") + F.count_distinct("shared_user")).alias("total_users"),
        F.sum("orders").alias("total_orders"),
        sum_money("costs").alias("total_order_costs"),
        ratio(F.sum("costs_per_order"), F.sum("rows")).alias("avg_costs"),
        ratio(F.sum("installment_orders"), F.sum("orders")).alias("installments_ratio"),
    )
    return cube.select("total_level", *cube.drop("total_level").columns)


def mart_feature_correlations(
    mart: DataFrame, features: tuple[str, ...] = MAIN_FEATURES
) -> DataFrame:
    """Compute pairwise Pearson correlations per region; null if either feature is constant."""

    def build_correlation_sql(a: str, b: str) -> str:
        x = f"nvl2({b}, {a}, NULL)"
        y = f"nvl2({a}, {b}, NULL)"
        # Floating-point error can give a constant a nonzero variance, so compare min and max.
        both_vary = f"min({x}) < max({x}) AND min({y}) < max({y})"
        pearson = f"try_divide(covar_pop({a}, {b}), stddev_pop({x}) * stddev_pop({y}))"
        return f"""struct(
            '{a}' AS feature_a, '{b}' AS feature_b,
            count({x}) AS n_rows, if({both_vary}, {pearson}, NULL) AS correlation
        )"""

    pairs = F.array(
        *(F.expr(build_correlation_sql(a, b)) for a, b in combinations(features, 2))
    )
    return (
        durations_as_seconds(filter_identified_users(mart))
        .selectExpr("region", *(f"double({name}) AS {name}" for name in features))
        .groupBy("region")
        .agg(pairs.alias("pairs"))
        .select("region", F.inline("pairs"))
    )
