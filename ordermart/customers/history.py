"""Order-level features derived from each customer's order history.

Both jobs use a single ordered scan per customer instead of a self-join. :func:`scan_groups`
handles skew by splitting the scan of a very large account across multiple tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import MONEY_TOTAL_TYPE
from ordermart.functions.orders import is_canceled, is_closed
from ordermart.functions.times import days, hours_between, seconds_between
from ordermart.operators.frames import join_null_safe
from ordermart.operators.ordered import scan_groups
from ordermart.sources.scratch import materialize


def customer_order_sequence(priced_purchases: DataFrame) -> DataFrame:
    """Compute each purchase's number, time gap, region change, recent orders and cumulative spend.

    Each purchase is exploded into its own row and two marker rows: ``recent`` is +1 just after the
    purchase and -1 just after 90 days have passed. The running sum of the markers gives the
    customer's order count over the 90 days preceding each purchase.
    """
    timeline = priced_purchases.selectExpr(
        "*", "explode(array(0, 1, -1)) AS recent"
    ).selectExpr(
        "user_id",
        "order_id",
        "recent",
        "recent != 0 AS is_marker",
        "if(recent < 0, order_purchase_ts + INTERVAL 90 DAY, order_purchase_ts) AS moment",
        "if(recent = 0, region, NULL) AS region",
        "if(recent = 0, total_price, NULL) AS total_price",
    )
    is_purchase = ~F.col("is_marker")
    with_history = scan_groups(
        timeline,
        ["user_id"],
        ["moment", "is_marker", "order_id"],
        sum_before={
            "earlier_orders": is_purchase.cast("int"),
            "earlier_cost": F.col("total_price"),
            "orders_prior_90d": F.col("recent"),
        },
        last_before={"previous": F.when(is_purchase, F.struct("moment", "region"))},
    )
    return with_history.where(is_purchase).select(
        "order_id",
        "user_id",
        F.expr("earlier_orders + 1 AS order_no"),
        seconds_between("previous.moment", "moment").alias("seconds_since_previous"),
        F.expr(
            "nvl2(previous, region IS DISTINCT FROM previous.region, NULL) AS region_changed"
        ),
        "orders_prior_90d",
        F.expr(
            f"CAST(earlier_cost + zeroifnull(total_price) AS {MONEY_TOTAL_TYPE}) AS cost_so_far"
        ),
    )


def cancellation_recovery(
    orders: DataFrame, items: DataFrame, within_days: int = 30
) -> DataFrame:
    """Match each cancellation to the user's next delivered order within ``within_days``, if any."""
    closed_orders = orders.where(is_closed()).select(
        "order_id", "user_id", "order_purchase_ts", is_canceled().alias("canceled")
    )
    delivered_order = F.when(
        ~F.col("canceled"), F.struct("order_id", "order_purchase_ts")
    )
    # In descending order, cancellations sort before delivered orders with the same timestamp.
    with_next_order = scan_groups(
        closed_orders,
        ["user_id"],
        ["order_purchase_ts", "canceled", "order_id"],
        descending=True,
        last_before={"next": delivered_order},
    )
    in_window = F.col("next.order_purchase_ts") <= F.col("order_purchase_ts") + days(
        within_days
    )
    cancellations = materialize(
        with_next_order.where("canceled")
        .withColumn("next", F.when(in_window, F.col("next")))
        .select(
            "order_id",
            "user_id",
            F.col("next.order_id").alias("next_order_id"),
            hours_between("order_purchase_ts", "next.order_purchase_ts").alias(
                "hours_to_next"
            ),
        ),
        "cancellations",
    )
    return cancellations.join(
        _find_repurchased_orders(cancellations, items), "order_id", "left"
    ).withColumn(
        "same_product", F.expr("nvl2(next_order_id, same_product IS NOT NULL, NULL)")
    )


def _find_repurchased_orders(cancellations: DataFrame, items: DataFrame) -> DataFrame:
    """Return the cancelled orders that share a product with their next order."""
    order_items = items.select("order_id", "product_id").dropna().distinct()
    recovered = cancellations.select("order_id", "next_order_id").dropna()
    canceled_items = join_null_safe(order_items, recovered, ["order_id"])
    next_items = order_items.withColumnRenamed("order_id", "next_order_id")
    matches = join_null_safe(
        canceled_items, next_items, ["next_order_id", "product_id"], "left_semi"
    )
    return matches.groupBy("order_id").agg(F.lit(True).alias("same_product"))
