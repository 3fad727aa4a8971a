"""Order-level transformations for the mart.

Payments, items and reviews each have a many-to-one relationship with orders. Each is aggregated to
one row per order before joining, which avoids join fan-out and lets map-side aggregation reduce
bulk orders before the shuffle.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from ordermart.config import DEFAULT_MART_CONFIG, MartConfig
from ordermart.functions.numbers import MONEY_TYPE, ratio
from ordermart.functions.orders import (
    first_payment_type,
    is_closed,
    is_delivered,
    repaired_score,
    used_installments,
    used_promo,
)
from ordermart.sources.tables import Marketplace


def group_by_order(df: DataFrame) -> GroupedData:
    """Group payments, items or reviews by ``order_id``, dropping rows where it is null."""
    return df.where("order_id IS NOT NULL").groupBy("order_id")


def with_buyer(orders: DataFrame, users: DataFrame, how: str = "inner") -> DataFrame:
    """Add each order's ``user_id`` and ``region``; ``how="left"`` keeps unmatched orders.

    ``users`` grows with order volume, so it has no broadcast hint. Adaptive query execution handles
    skew from buyers with many orders.
    """
    return orders.join(users.select("buyer_id", "user_id", "region"), "buyer_id", how)


def get_dated_user_orders(tables: Marketplace) -> DataFrame:
    """Return orders of any status with a non-null purchase timestamp and ``user_id``."""
    orders = with_buyer(tables.orders, tables.users)
    return orders.where("order_purchase_ts IS NOT NULL AND user_id IS NOT NULL")


def paid_orders(payments: DataFrame) -> DataFrame:
    """Return each ``order_id`` that has a payment, with ``is_paid`` set to true."""
    return group_by_order(payments).agg(F.lit(True).alias("is_paid"))


def payment_rows(payments: DataFrame) -> DataFrame:
    """Select the four payment columns without filtering or deduplicating."""
    return payments.select(
        "order_id", "payment_sequential", "payment_type", "payment_installments"
    )


def first_payment(payments: DataFrame) -> DataFrame:
    """Return each order's first payment type by sequence number, breaking ties by ascending type."""
    return group_by_order(payments).agg(
        first_payment_type().alias("first_payment_type")
    )


def order_promo_flag(
    payments: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Flag whether each order has a promo code payment."""
    return group_by_order(payments).agg(used_promo(config).alias("used_promo_in_order"))


def order_installment_flag(payments: DataFrame) -> DataFrame:
    """Flag whether each order has a payment with more than one installment."""
    return group_by_order(payments).agg(
        used_installments().alias("used_installments_in_order")
    )


def payment_aggregates(config: MartConfig = DEFAULT_MART_CONFIG) -> list[Column]:
    """Return the aggregate expressions for an order's payment profile."""
    return [
        first_payment_type().alias("first_payment_type"),
        used_promo(config).alias("used_promo_in_order"),
        used_installments().alias("used_installments_in_order"),
    ]


def order_payment_profile(
    payments: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Compute each paid order's first payment type, promo flag and installment flag in one pass."""
    return group_by_order(payment_rows(payments)).agg(*payment_aggregates(config))


def item_totals(items: DataFrame) -> DataFrame:
    """Compute ``total_price`` (item prices plus delivery costs) per order of any status.

    Each sum ignores nulls independently. The total is null if either column is entirely null for
    the order.
    """
    total_price = F.sum("price") + F.sum("delivery_cost")
    return group_by_order(items).agg(total_price.cast(MONEY_TYPE).alias("total_price"))


def delivered_order_cost(
    orders: DataFrame, items: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Return ``total_price`` for each delivered order that has items."""
    delivered_orders = orders.where(is_delivered(config)).select("order_id")
    return delivered_orders.join(item_totals(items), "order_id")


def with_delivered_cost(
    orders: DataFrame, items: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Add ``total_price``, which is null unless the order is delivered."""
    cost = F.when(is_delivered(config), F.col("total_price"))
    return orders.join(item_totals(items), "order_id", "left").withColumn(
        "total_price", cost
    )


def review_totals(
    reviews: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Compute the sum and count of corrected review scores per reviewed order of any status."""
    return group_by_order(reviews).agg(
        F.sum(repaired_score(config)).alias("total_score"),
        F.count("review_score").alias("count_review"),
    )


def order_review_totals(
    orders: DataFrame, reviews: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Return :func:`review_totals` for delivered and cancelled orders."""
    closed_orders = orders.where(is_closed(config)).select("order_id")
    return closed_orders.join(review_totals(reviews, config), "order_id")


def order_rating(totals: DataFrame) -> DataFrame:
    """Add the mean score to review totals; it is null where no review has a score."""
    return totals.withColumn("avg_review_score", ratio("total_score", "count_review"))


def with_rating(
    orders: DataFrame, reviews: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Add ``avg_review_score``, which is null unless the order is delivered or cancelled."""
    joined = orders.join(
        order_rating(review_totals(reviews, config)), "order_id", "left"
    )
    rating = F.when(is_closed(config), F.col("avg_review_score"))
    return joined.select(*orders.columns, rating.alias("avg_review_score"))


def order_features(
    tables: Marketplace, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Return the payment profile, cost and rating of each paid order.

    Includes orders that have payments but are missing from the orders table.
    """
    profile = order_payment_profile(tables.payments, config)
    orders = profile.join(
        tables.orders.select("order_id", "order_status"), "order_id", "left"
    )
    orders = with_rating(
        with_delivered_cost(orders, tables.items, config), tables.reviews, config
    )
    return orders.select(*profile.columns, "total_price", "avg_review_score")
