"""Purchases: closed orders with a payment, a purchase timestamp and a known user, in any region."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.orders import is_closed, used_installments, used_promo
from ordermart.mart.orders import (
    group_by_order,
    get_dated_user_orders,
    with_delivered_cost,
)
from ordermart.sources.tables import Marketplace


def purchases(tables: Marketplace) -> DataFrame:
    """Return one row per purchase with its order, user, region, and promo and instalment flags."""
    payment_flags = group_by_order(tables.payments).agg(
        used_promo().alias("used_promo_in_order"),
        used_installments().alias("used_installments_in_order"),
    )
    return (
        get_dated_user_orders(tables).where(is_closed()).join(payment_flags, "order_id")
    )


def get_priced_purchases(tables: Marketplace) -> DataFrame:
    """Return purchases with ``total_price``, which is null for cancelled orders."""
    return with_delivered_cost(purchases(tables), tables.items)


def get_earliest_orders(orders: DataFrame, limit: int) -> DataFrame:
    """Return each user's first ``limit`` orders by timestamp and id, numbered by ``order_no``.

    Spark applies the limit map-side, so a high-volume account's full history is never shuffled.
    """
    user_window = Window.partitionBy("user_id").orderBy("order_purchase_ts", "order_id")
    ranked = orders.withColumn("order_no", F.row_number().over(user_window))
    return ranked.where(F.col("order_no") <= limit)
