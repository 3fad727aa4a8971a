"""The customer feature mart: one row per user and region.

Each row is derived from three sets of orders. Most features cover *counted* orders, which are
delivered or cancelled and have a payment. Cancellations also cover unpaid orders, and the
money-transfer flag covers paid orders of any status. Orders are therefore not filtered up front:
each is mapped to a row of partial aggregates (*totals*), and one aggregation merges these rows.
Merged totals can be re-aggregated, which the snapshot, refresh and streaming jobs rely on.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.config import DEFAULT_MART_CONFIG, MartConfig
from ordermart.functions.numbers import MONEY_TYPE, flag
from ordermart.functions.orders import (
    first_payment_is,
    is_canceled,
    is_closed,
    is_delivered,
    used_installments,
    used_promo,
)
from ordermart.mart.orders import (
    group_by_order,
    item_totals,
    order_rating,
    review_totals,
    with_buyer,
)
from ordermart.sources.tables import Marketplace

MART_KEY = ("user_id", "region")

# Column name -> (aggregate function used to merge it, SQL expression for a single order's value).
_TOTALS = {
    "first_order_ts": ("min", "if(is_counted, order_purchase_ts, NULL)"),
    "last_order_ts": ("max", "if(is_counted, order_purchase_ts, NULL)"),
    "placed_orders": ("sum", "1L"),
    "total_orders": ("sum", "if(is_counted, 1L, 0L)"),
    "rating_sum": ("sum", "if(is_counted, avg_review_score, NULL)"),
    "scored_orders": ("sum", "if(is_counted AND avg_review_score IS NOT NULL, 1L, 0L)"),
    "num_orders_with_rating": (
        "sum",
        "if(is_counted AND count_review IS NOT NULL, 1L, 0L)",
    ),
    "canceled_orders": ("sum", "if(is_canceled, 1L, 0L)"),
    "cost_sum": ("sum", "if(is_delivered, total_price, NULL)"),
    "priced_orders": ("sum", "if(is_delivered AND total_price IS NOT NULL, 1L, 0L)"),
    "num_installment_orders": ("sum", "if(is_counted, used_installments_in_order, 0L)"),
    "num_orders_with_promo": ("sum", "if(is_counted, used_promo_in_order, 0L)"),
    "transfer_orders": ("sum", "if(first_paid_by_transfer, 1L, 0L)"),
}
TOTAL_COLUMNS = tuple(_TOTALS)


def user_feature_mart(
    tables: Marketplace, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Build the 17-column mart for each user and in-scope region with a counted order."""
    return finalize_mart(_customer_totals(tables, config), config)


def user_region_activity(
    tables: Marketplace, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Aggregate counted orders by user and region, leaving missing ratings and costs null."""
    return (
        _customer_totals(tables, config)
        .where("total_orders > 0")
        .selectExpr(
            *MART_KEY,
            "first_order_ts",
            "last_order_ts",
            "last_order_ts - first_order_ts AS lifetime",
            "total_orders",
            "try_divide(rating_sum, scored_orders) AS avg_order_rating",
            "num_orders_with_rating",
            "cost_sum AS total_order_costs",
            "try_divide(double(cost_sum), priced_orders) AS avg_order_cost",
            "num_installment_orders",
            "num_orders_with_promo",
        )
    )


def top_regions(
    users: DataFrame, orders: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Return the regions with the most orders of any status, with the order count as ``cnt``."""
    region_counts = (
        with_buyer(orders, users).groupBy("region").agg(F.count("*").alias("cnt"))
    )
    return select_top_regions(region_counts, config)


def select_top_regions(
    region_counts: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Select the top regions by ``cnt``. A null region is ranked too, but sorts last in a tie."""
    if config.top_regions is None:
        return region_counts
    ranked = region_counts.orderBy(F.desc("cnt"), F.asc_nulls_last("region"))
    return ranked.limit(config.top_regions)


def top_regions_from_totals(
    totals: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Compute :func:`top_regions` from totals, which must cover every region."""
    return select_top_regions(
        totals.groupBy("region").agg(F.sum("placed_orders").alias("cnt")), config
    )


def filter_to_regions(
    df: DataFrame, regions: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Drop rows with a null region and, if a region limit is set, rows outside ``regions``."""
    if config.top_regions is None:
        return df.where("region IS NOT NULL")
    selected_regions = regions.select("region").limit(config.top_regions)
    return df.join(F.broadcast(selected_regions), "region", "left_semi")


def user_cancellations(
    users: DataFrame, orders: DataFrame, config: MartConfig = DEFAULT_MART_CONFIG
) -> DataFrame:
    """Count cancelled orders, paid or unpaid, for each user and region with at least one."""
    canceled_orders = with_buyer(orders.where(is_canceled(config)), users)
    return canceled_orders.groupBy(*MART_KEY).agg(
        F.count("*").alias("num_canceled_orders")
    )


def order_transfer_flag(
    users: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    config: MartConfig = DEFAULT_MART_CONFIG,
) -> DataFrame:
    """Return paid orders of known buyers; ``money_flag`` is 1 if the first payment is a transfer."""
    transfer_flags = group_by_order(payments).agg(
        flag(first_payment_is(config.transfer_type)).alias("money_flag")
    )
    paid_orders = with_buyer(orders, users).join(transfer_flags, "order_id")
    return paid_orders.select("order_id", *MART_KEY, "money_flag")


def user_transfer_flag(order_flags: DataFrame) -> DataFrame:
    """Aggregate :func:`order_transfer_flag` by user and region: 1 if any order is flagged."""
    return order_flags.groupBy(*MART_KEY).agg(
        F.max("money_flag").alias("used_money_transfer")
    )


def paid_order_measures(tables: Marketplace, config: MartConfig) -> DataFrame:
    """Aggregate the mart's payment, item and review measures to one row per paid order."""
    payment_flags = group_by_order(tables.payments).agg(
        first_payment_is(config.transfer_type).alias("first_paid_by_transfer"),
        used_promo(config).alias("used_promo_in_order"),
        used_installments().alias("used_installments_in_order"),
    )
    costs = item_totals(tables.items)
    ratings = order_rating(review_totals(tables.reviews, config))
    return payment_flags.join(costs, "order_id", "left").join(
        ratings, "order_id", "left"
    )


def with_order_totals(
    orders: DataFrame, measures: DataFrame, config: MartConfig
) -> DataFrame:
    """Add columns holding each order's contribution to its customer's totals."""
    is_paid = F.col("used_promo_in_order").isNotNull()
    order_facts = orders.join(measures, "order_id", "left").withColumns(
        {
            "is_counted": is_closed(config) & is_paid,
            "is_delivered": is_delivered(config),
            "is_canceled": is_canceled(config),
        }
    )
    total_exprs = (f"{expr} AS {name}" for name, (_, expr) in _TOTALS.items())
    return order_facts.selectExpr(*orders.columns, *total_exprs)


def merge_totals(totals: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge partial totals into one row per user, region and ``extra_keys``."""
    merged = totals.groupBy(*MART_KEY, *extra_keys).agg(
        *(
            F.expr(f"{agg_func}({name}) AS {name}")
            for name, (agg_func, _) in _TOTALS.items()
        )
    )
    return merged.withColumn("cost_sum", F.col("cost_sum").cast(MONEY_TYPE))


def finalize_mart(totals: DataFrame, config: MartConfig) -> DataFrame:
    """Derive the mart's features from merged totals.

    Orders with a null ``user_id`` form one row per region. That row does not represent a single
    user, so its cancellation count is 0 and its transfer flag is null.
    """
    return (
        totals.where("total_orders > 0 AND region IS NOT NULL")
        .withColumns(
            {
                "missing_rating": F.lit(config.missing_rating).cast("double"),
                "num_canceled_orders": F.expr(
                    "if(user_id IS NULL, 0, canceled_orders)"
                ),
            }
        )
        .selectExpr(
            *MART_KEY,
            "first_order_ts",
            "last_order_ts",
            "last_order_ts - first_order_ts AS lifetime",
            "total_orders",
            "coalesce(try_divide(rating_sum, scored_orders), missing_rating) AS avg_order_rating",
            "num_orders_with_rating",
            "num_canceled_orders",
            "num_canceled_orders / total_orders AS canceled_orders_ratio",
            "coalesce(cost_sum, 0) AS total_order_costs",
            f"CAST(coalesce(try_divide(cost_sum, priced_orders), 0) AS {MONEY_TYPE}) AS avg_order_cost",
            "num_installment_orders",
            "num_orders_with_promo",
            "if(user_id IS NULL, NULL, int(transfer_orders > 0)) AS used_money_transfer",
            "int(num_installment_orders > 0) AS used_installments",
            "int(num_canceled_orders > 0) AS used_cancel",
        )
    )


def _customer_totals(tables: Marketplace, config: MartConfig) -> DataFrame:
    tables.verify()
    users = filter_to_regions(
        tables.users, top_regions(tables.users, tables.orders, config), config
    )
    orders = with_buyer(tables.orders, users)
    return merge_totals(
        with_order_totals(orders, paid_order_measures(tables, config), config)
    )
