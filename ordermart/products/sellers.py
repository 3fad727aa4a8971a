"""Order measures rolled up to sellers. An order counts once for each of its sellers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.functions.numbers import sum_money, ratio
from ordermart.functions.orders import (
    is_canceled,
    is_closed,
    is_delivered,
    repaired_score,
)
from ordermart.functions.times import date_of
from ordermart.mart.orders import group_by_order, with_buyer
from ordermart.operators.blocks import find_skewed_keys, salted_join, with_block_counts
from ordermart.operators.frames import join_null_safe, stack
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Marketplace


def seller_orders(items: DataFrame) -> DataFrame:
    """Return one row per order and seller, with the sum of item prices in ``goods``."""
    valid_items = items.dropna(subset=["order_id", "seller_id"])
    return valid_items.groupBy("order_id", "seller_id").agg(
        F.sum("price").alias("goods")
    )


def seller_scorecard(tables: Marketplace) -> DataFrame:
    """Aggregate orders, cancellations, customers, revenue, rating and days to answer per seller."""
    days_to_answer = F.date_diff(
        date_of("review_answer_timestamp"), "review_creation_date"
    )
    valid_answer_days = F.when(days_to_answer >= 0, days_to_answer)
    reviews = group_by_order(tables.reviews).agg(
        F.avg(repaired_score()).alias("rating"),
        F.sum(valid_answer_days).alias("answer_days"),
        F.count(valid_answer_days).alias("answers"),
    )
    orders = with_buyer(tables.orders, tables.users, "left").join(
        reviews, "order_id", "left"
    )
    return (
        join_null_safe(seller_orders(tables.items), orders, ["order_id"])
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(is_canceled()).alias("canceled_orders"),
            F.count_distinct("user_id").alias("customers"),
            sum_money(F.when(is_delivered(), F.col("goods"))).alias("revenue"),
            F.avg(F.when(is_closed(), F.col("rating"))).alias("avg_rating"),
            ratio(F.sum("answer_days"), F.sum("answers")).alias("avg_days_to_answer"),
        )
    )


def seller_rating_at_purchase(tables: Marketplace) -> DataFrame:
    """Compute the seller's rating from reviews before the purchase date, per order and seller.

    To avoid joining each order to every earlier review, this computes each seller's cumulative
    rating as of the start of each day, then joins orders to it on seller and day.
    """
    purchase_days = tables.orders.select(
        "order_id", date_of("order_purchase_ts").alias("day")
    )
    sales = seller_orders(tables.items).drop("goods")
    sales = materialize(sales.join(purchase_days, "order_id", "left"), "sales")
    dated_sales = sales.where("day IS NOT NULL")

    scores = (
        tables.reviews.dropna(
            subset=["order_id", "review_score", "review_creation_date"]
        )
        .groupBy("order_id", F.col("review_creation_date").alias("day"))
        .agg(F.count("*").alias("reviews"), F.sum(repaired_score()).alias("points"))
    )
    skewed_keys = find_skewed_keys(sales, "order_id")
    scores, sellers = (
        with_block_counts(df, skewed_keys, "order_id") for df in (scores, sales)
    )
    seller_scores = salted_join(
        scores, sellers.drop("day"), "order_id", deal_by="seller_id"
    )

    prior_days_window = (
        Window.partitionBy("seller_id")
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    review_count, score_sum = (
        F.sum(name).over(prior_days_window) for name in ("reviews", "points")
    )
    daily_ratings = (
        stack([seller_scores, dated_sales])
        .groupBy("seller_id", "day")
        .agg(F.sum("reviews").alias("reviews"), F.sum("points").alias("points"))
        .select(
            "seller_id",
            "day",
            F.zeroifnull(review_count).alias("prior_reviews"),
            ratio(score_sum, review_count).alias("prior_rating"),
        )
    )
    return join_null_safe(dated_sales, daily_ratings, ["seller_id", "day"]).drop("day")
