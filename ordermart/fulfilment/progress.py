"""Order progress metrics: the fulfilment funnel and the daily backlog."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import flag
from ordermart.functions.orders import is_canceled, is_delivered
from ordermart.functions.times import date_of, hours_between, month_start
from ordermart.mart.orders import group_by_order, with_buyer
from ordermart.operators.frames import overall

# Funnel stages after purchase, as (count column, mean duration column, timestamp column).
_STAGES = (
    ("approved", "avg_hours_to_approve", "order_approved_at"),
    ("shipped", "avg_hours_to_ship", "order_delivered_carrier_ts"),
    ("delivered", "avg_hours_to_deliver", "order_delivered_ts"),
)


def fulfilment_funnel(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute order counts per stage and mean hours between stages, by purchase month.

    An order reaches a stage only if it reached the previous one and the timestamps are in order.
    """
    counts = [F.count("*").alias("purchased")]
    avg_hours = []
    reached = F.lit(True)
    prev_ts_col = "order_purchase_ts"
    for count_col, avg_col, ts_col in _STAGES:
        reached = reached & (F.col(ts_col) >= F.col(prev_ts_col))
        counts.append(F.count_if(reached).alias(count_col))
        avg_hours.append(
            F.avg(F.when(reached, hours_between(prev_ts_col, ts_col))).alias(avg_col)
        )
        prev_ts_col = ts_col
    reviewed = reached & (F.col("last_review") >= date_of("order_delivered_ts"))

    latest_reviews = group_by_order(reviews).agg(
        F.max("review_creation_date").alias("last_review")
    )
    return (
        orders.where("order_purchase_ts IS NOT NULL")
        .join(latest_reviews, "order_id", "left")
        .groupBy(month_start("order_purchase_ts").alias("purchase_month"))
        .agg(*counts, F.count_if(reviewed).alias("reviewed"), *avg_hours)
    )


def open_order_backlog(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Count end-of-day open and overdue orders per region, omitting days with no backlog.

    Instead of being exploded to one row per open day, each order emits at most three events:
    opened, overdue and closed. The backlog is the running sum of the daily deltas.
    """
    closed_at_unknown_time = is_canceled() | (
        is_delivered() & F.isnull("order_delivered_ts")
    )
    order_intervals = (
        with_buyer(orders.where(flag(closed_at_unknown_time) == 0), users, "left")
        .select(
            "region",
            date_of("order_purchase_ts").alias("opens"),
            date_of("order_delivered_ts").alias("closes"),
            F.col("order_estimated_delivery_dt").alias("promised"),
        )
        .where("opens IS NOT NULL AND (closes IS NULL OR closes > opens)")
        .withColumn("late", F.expr("coalesce(closes > promised, promised IS NOT NULL)"))
    )
    daily_deltas = (
        order_intervals.selectExpr(
            "region",
            """stack(3,
                opens, 1, 0,
                if(late, greatest(opens, promised), NULL), 0, 1,
                closes, -1, -int(late)
            ) AS (day, open_change, overdue_change)""",
        )
        .where("day IS NOT NULL")
        .groupBy("region", "day")
        .agg(
            F.sum("open_change").alias("open"), F.sum("overdue_change").alias("overdue")
        )
        .withColumn("last_day", overall(orders, F.max(date_of("order_purchase_ts"))))
        .where("day <= last_day")
    )
    region_window = Window.partitionBy("region").orderBy("day")
    running_totals = daily_deltas.select(
        "region",
        "day",
        F.coalesce(F.date_sub(F.lead("day").over(region_window), 1), "last_day").alias(
            "until"
        ),
        F.sum("open").over(region_window).alias("open_orders"),
        F.sum("overdue").over(region_window).alias("overdue_orders"),
    )
    return running_totals.where("open_orders > 0").selectExpr(
        "region",
        "explode(sequence(day, until)) AS report_date",
        "open_orders",
        "overdue_orders",
    )
