"""Customer retention and repeat-purchase analysis.

Purchases are first reduced to one row per user and calendar period, or to each user's first two.
Subsequent window partitions are bounded by the number of periods, regardless of orders per user.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.customers.purchases import get_earliest_orders
from ordermart.functions.numbers import sum_money, ratio
from ordermart.functions.orders import order_segment
from ordermart.functions.times import (
    days,
    days_between,
    month_start,
    calendar_months_between,
    quarter_start,
    quarter_sequence,
)
from ordermart.operators.frames import overall
from ordermart.sources.scratch import materialize


def cohort_retention(priced_purchases: DataFrame) -> DataFrame:
    """Compute monthly active users, orders and revenue for each first-purchase month cohort."""
    user_months = (
        priced_purchases.groupBy(
            "user_id", month_start("order_purchase_ts").alias("month")
        )
        .agg(F.count("*").alias("orders"), F.sum("total_price").alias("revenue"))
        .withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    )
    cohort_months = user_months.groupBy(
        "cohort_month",
        calendar_months_between("cohort_month", "month").alias("months_since"),
    ).agg(
        F.count("*").alias("active_users"),
        F.sum("orders").alias("orders"),
        sum_money("revenue").alias("revenue"),
    )
    window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_users = F.first("active_users").over(window)
    return cohort_months.select(
        "cohort_month",
        "months_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        "orders",
        ratio("active_users", cohort_users).alias("retention"),
        "revenue",
        ratio(F.sum("revenue").over(window), cohort_users).alias(
            "cumulative_revenue_per_user"
        ),
    )


def second_order_conversion(purchases: DataFrame, within_days: int = 90) -> DataFrame:
    """Compute the repeat rate within ``within_days`` by first-purchase region and payment flags.

    Users who have not yet been observed for the full conversion window are excluded.
    """
    group_cols = ["region", "used_promo_in_order", "used_installments_in_order"]
    cutoff_ts = F.col("order_purchase_ts") + days(within_days)
    days_to_second = F.when(
        F.col("second_ts") <= cutoff_ts, days_between("order_purchase_ts", "second_ts")
    )
    return (
        _get_first_purchases(purchases, group_cols)
        .where(cutoff_ts <= F.col("observed_until"))
        .groupBy(group_cols)
        .agg(
            F.count("*").alias("users"),
            F.count(days_to_second).alias("converted"),
            ratio(F.count(days_to_second), F.count("*")).alias("conversion_rate"),
            F.avg(days_to_second).alias("avg_days_to_second"),
        )
    )


def repurchase_survival(purchases: DataFrame) -> DataFrame:
    """Estimate Kaplan-Meier curves for time to second purchase, by first-purchase quarter."""
    duration = F.coalesce("second_ts", "observed_until") - F.col("order_purchase_ts")
    exits = (
        _get_first_purchases(purchases, [])
        .groupBy(
            quarter_start("order_purchase_ts").alias("cohort_quarter"),
            F.extract(F.lit("DAY"), duration).alias("days"),
        )
        .agg(F.count("*").alias("people"), F.count("second_ts").alias("repurchased"))
    )
    window = Window.partitionBy("cohort_quarter")
    conditional_survival = 1 - ratio("repurchased", "at_risk")
    return exits.withColumn(
        "at_risk", F.sum("people").over(window.orderBy(F.desc("days")))
    ).select(
        "cohort_quarter",
        "days",
        "at_risk",
        "repurchased",
        F.expr("people - repurchased AS censored"),
        F.product(conditional_survival).over(window.orderBy("days")).alias("survival"),
    )


def segment_transitions(purchases: DataFrame) -> DataFrame:
    """Count quarterly transitions between order-count segments, including self-transitions.

    Users with the same transition and subsequent inactive period are aggregated first, so only
    these counts, rather than individual users, are exploded across the inactive quarters.
    """
    user_window = Window.partitionBy("user_id").orderBy("quarter")
    user_quarters = (
        purchases.groupBy(
            "user_id", quarter_start("order_purchase_ts").alias("quarter")
        )
        .agg(F.count("*").alias("orders"))
        .withColumn("after", F.sum("orders").over(user_window))
        .withColumn("before", F.expr("after - orders"))
        .withColumn("idle_until", F.add_months(F.lead("quarter").over(user_window), -3))
    )
    previous_segment = F.when(F.col("before") == 0, "new").otherwise(
        order_segment("before")
    )
    counts = materialize(
        user_quarters.groupBy(
            "quarter",
            "idle_until",
            previous_segment.alias("moved_from"),
            order_segment("after").alias("to_segment"),
        ).agg(F.count("*").alias("users")),
        "moves",
    )
    transitions = (
        counts.withColumn(
            "idle_until", F.coalesce("idle_until", overall(counts, F.max("quarter")))
        )
        .withColumn(
            "quarter_start", F.explode(quarter_sequence("quarter", "idle_until"))
        )
        .withColumn(
            "from_segment",
            F.expr("if(quarter_start = quarter, moved_from, to_segment)"),
        )
        .groupBy("quarter_start", "from_segment", "to_segment")
        .agg(F.sum("users").alias("users"))
    )
    segment_window = Window.partitionBy("quarter_start", "from_segment")
    return transitions.withColumn(
        "share", ratio("users", F.sum("users").over(segment_window))
    )


def customer_growth_accounting(purchases: DataFrame) -> DataFrame:
    """Count new, retained, won-back and lapsed customers per month.

    ``active_users`` equals the previous month's count plus new and won-back users, minus lapsed
    users (those active in the previous month but not in this one).
    """
    user_window = Window.partitionBy("user_id").orderBy("month")
    gap_months = calendar_months_between(F.lag("month").over(user_window), "month")
    monthly = materialize(
        purchases.select("user_id", month_start("order_purchase_ts").alias("month"))
        .distinct()
        .withColumn("absence", gap_months)
        .groupBy("month")
        .agg(
            F.count("*").alias("active_users"),
            F.expr("count_if(absence IS NULL) AS new_users"),
            F.expr("count_if(absence = 1) AS retained_users"),
            F.expr("count_if(absence > 1) AS won_back_users"),
        ),
        "monthly",
    )
    previous_month = monthly.selectExpr(
        "add_months(month, 1) AS month", "active_users AS before"
    )
    return (
        monthly.join(previous_month, "month", "full")
        .where(F.col("month") <= overall(monthly, F.max("month")))
        .fillna(0)
        .selectExpr(*monthly.columns, "before - retained_users AS lapsed_users")
    )


def _get_first_purchases(purchases: DataFrame, extra_cols: list[str]) -> DataFrame:
    """Return each user's first purchase with second-purchase and observation-end timestamps."""
    purchases = materialize(
        purchases.select("user_id", "order_id", "order_purchase_ts", *extra_cols),
        "purchases",
    )
    user_window = Window.partitionBy("user_id").orderBy("order_purchase_ts", "order_id")
    return (
        get_earliest_orders(purchases, 2)
        .withColumn("second_ts", F.lead("order_purchase_ts").over(user_window))
        .where("order_no = 1")
        .withColumn("observed_until", overall(purchases, F.max("order_purchase_ts")))
    )
