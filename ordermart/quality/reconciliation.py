"""Source-to-mart order reconciliation, with reasons for excluded orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.config import DEFAULT_MART_CONFIG, MartConfig
from ordermart.functions.numbers import sum_money
from ordermart.functions.orders import is_closed
from ordermart.functions.times import month_start
from ordermart.mart.customers import select_top_regions, filter_to_regions
from ordermart.mart.orders import paid_orders, with_delivered_cost
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Marketplace


def mart_order_reconciliation(
    tables: Marketplace, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Sum orders and delivered value by purchase month and outcome; each order has one outcome.

    Orders are pre-aggregated by region before the scope is known. Regions are then ranked from
    that small aggregate, so the source tables are read only once.
    """
    buyers = tables.users.selectExpr("buyer_id", "region", "true AS has_buyer")
    orders = tables.orders.join(buyers, "buyer_id", "left")
    orders = with_delivered_cost(orders, tables.items, config)
    outcome_in_scope = F.when(
        is_closed(config), F.when(F.col("is_paid"), "counted").otherwise("unpaid")
    ).otherwise("other_status")
    totals = materialize(
        orders.join(paid_orders(tables.payments), "order_id", "left")
        .groupBy(
            month_start("order_purchase_ts").alias("purchase_month"),
            "has_buyer",
            "region",
            outcome_in_scope.alias("outcome_in_scope"),
        )
        .agg(F.count("*").alias("orders"), F.sum("total_price").alias("value")),
        "tally",
    )

    region_counts = (
        totals.where("has_buyer").groupBy("region").agg(F.sum("orders").alias("cnt"))
    )
    scope = filter_to_regions(
        region_counts, select_top_regions(region_counts, config), config
    )
    outcome = (
        F.when(F.isnull("has_buyer"), "no_buyer")
        .when(F.isnull("cnt"), "other_region")
        .otherwise(F.col("outcome_in_scope"))
    )
    return (
        totals.join(scope, "region", "left")
        .groupBy("purchase_month", outcome.alias("outcome"))
        .agg(
            F.sum("orders").alias("orders"), sum_money("value").alias("delivered_value")
        )
    )
