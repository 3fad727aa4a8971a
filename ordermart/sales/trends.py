"""Regional sales and customer activity trends."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import sum_money, ratio
from ordermart.functions.orders import is_canceled, is_delivered
from ordermart.functions.times import (
    date_of,
    month_start,
    quarter_start,
    quarter_sequence,
)
from ordermart.mart.orders import with_buyer, with_delivered_cost
from ordermart.operators.frames import overall, stack
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Marketplace


def daily_orders(tables: Marketplace) -> DataFrame:
    """Count orders, deliveries and cancellations per region and purchase date."""
    return (
        with_buyer(
            tables.orders.where("order_purchase_ts IS NOT NULL"), tables.users, "left"
        )
        .groupBy("region", date_of("order_purchase_ts").alias("purchase_date"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_delivered()).alias("delivered_orders"),
            F.count_if(is_canceled()).alias("canceled_orders"),
        )
    )


def region_monthly_trend(tables: Marketplace) -> DataFrame:
    """Compute monthly orders, cancellations, revenue and growth per region, zero-filling gaps."""
    orders = with_buyer(
        tables.orders.where("order_purchase_ts IS NOT NULL"), tables.users, "left"
    )
    monthly = materialize(
        with_delivered_cost(orders, tables.items)
        .groupBy("region", month_start("order_purchase_ts").alias("purchase_month"))
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_canceled()).alias("canceled_orders"),
            F.sum("total_price").alias("revenue"),
        ),
        "monthly",
    )
    all_months = F.expr(
        "sequence(min(purchase_month), max(purchase_month), INTERVAL 1 MONTH)"
    )
    date_spine = (
        monthly.select("region")
        .distinct()
        .withColumn("months", overall(monthly, all_months))
        .select("region", F.explode("months").alias("purchase_month"))
    )
    gap_filled = (
        stack([monthly, date_spine])
        .groupBy("region", "purchase_month")
        .agg(
            F.zeroifnull(F.sum("orders")).alias("orders"),
            F.zeroifnull(F.sum("canceled_orders")).alias("canceled_orders"),
            sum_money("revenue").alias("revenue"),
        )
    )
    region_window = Window.partitionBy("region").orderBy("purchase_month")
    return gap_filled.withColumns(
        {
            "month_growth": ratio("revenue", F.lag("revenue", 1).over(region_window))
            - 1,
            "year_growth": ratio("revenue", F.lag("revenue", 12).over(region_window))
            - 1,
        }
    )


def rolling_active_customers(
    orders: DataFrame, window_days: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Compute exact active customer counts per region and day for each trailing window.

    On any date, a customer is counted only under their latest order date, which stays valid until
    their next one. This makes the counts additive: they are aggregated by (order date, days valid)
    and then exploded over the following days, avoiding a distinct count over a sliding window.
    """
    day = date_of("order_purchase_ts").alias("day")
    customer_days = orders.select("region", "user_id", day).distinct()
    next_order_day = F.lead("day").over(
        Window.partitionBy("region", "user_id").orderBy("day")
    )
    interval_counts = materialize(
        customer_days.withColumn(
            "lasts",
            F.least(F.date_diff(next_order_day, "day"), F.lit(max(window_days))),
        )
        .groupBy("region", "day", "lasts")
        .agg(F.count("*").alias("people")),
        "spells",
    )
    return (
        interval_counts.selectExpr("*", "explode(sequence(0, lasts - 1)) AS age")
        .withColumn("report_date", F.date_add("day", "age"))
        .where(F.col("report_date") <= overall(interval_counts, F.max("day")))
        .groupBy("region", "report_date")
        .agg(
            *(
                F.expr(f"sum(if(age < {days}, people, 0)) AS active_{days}d")
                for days in window_days
            )
        )
    )


def region_revenue_bridge(priced_purchases: DataFrame) -> DataFrame:
    """Decompose the year-over-year revenue change for each region and quarter by driver.

    Revenue = customers * orders per customer * cost per order. Prior-year values are replaced with
    current ones in that order, so the three effects sum to the total change. If either quarter has
    no purchases, the entire change is attributed to the customer effect. Every region has a row
    for every quarter of the marketplace's history; effects are null for the first year.
    """
    quarterly = priced_purchases.groupBy(
        "region", quarter_start("order_purchase_ts").alias("quarter")
    ).agg(
        F.count_distinct("user_id").alias("customers"),
        F.count("*").alias("orders"),
        F.sum("total_price").alias("revenue"),
    )
    quarterly = materialize(quarterly, "quarters")
    all_quarters = overall(
        quarterly, quarter_sequence(F.min("quarter"), F.max("quarter"))
    )
    date_spine = (
        quarterly.select("region")
        .distinct()
        .withColumn("quarter", F.explode(all_quarters))
    )
    gap_filled = (
        stack([quarterly, date_spine])
        .groupBy("region", "quarter")
        .agg(
            *(
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("customers", "orders")
            ),
            sum_money("revenue").alias("revenue"),
        )
        .withColumns(
            {
                "frequency": ratio("orders", "customers"),
                "cost": ratio("revenue", "orders"),
            }
        )
    )
    metrics = F.struct("customers", "frequency", "cost")
    prior_year_metrics = F.lag(metrics, 4).over(
        Window.partitionBy("region").orderBy("quarter")
    )

    def build_effect(effect_sql: str, fallback_sql: str = "0") -> Column:
        effect = F.expr(f"coalesce({effect_sql}, double({fallback_sql}))")
        return F.when(F.isnotnull("was"), effect)

    customer_effect_sql = "(customers - was.customers) * was.frequency * was.cost"
    return gap_filled.withColumn("was", prior_year_metrics).select(
        *quarterly.columns,
        build_effect(customer_effect_sql, fallback_sql="revenue").alias(
            "customer_effect"
        ),
        build_effect("customers * (frequency - was.frequency) * was.cost").alias(
            "frequency_effect"
        ),
        build_effect("orders * (cost - was.cost)").alias("order_cost_effect"),
    )
