"""Delivery time metrics and the effect of delays on order ratings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.config import Bands
from ordermart.functions.numbers import band_label, flag, ratio
from ordermart.functions.orders import LOW_RATING, is_delivered
from ordermart.functions.times import date_of, days_between, month_start
from ordermart.mart.orders import with_buyer, with_rating
from ordermart.operators.quantiles import exact_quantiles
from ordermart.sources.tables import Marketplace

DELAY_BANDS = Bands((0, 3, 7), ("on_time", "late_1_3", "late_4_7", "late_8_plus"))


def delivery_days() -> Column:
    """Return the fractional days from purchase to delivery."""
    return days_between("order_purchase_ts", "order_delivered_ts")


def days_late() -> Column:
    """Return the calendar days from the promised date to delivery, negative if early."""
    return F.date_diff(date_of("order_delivered_ts"), "order_estimated_delivery_dt")


def filter_valid_deliveries(orders: DataFrame) -> DataFrame:
    """Keep delivered orders whose purchase and delivery timestamps are non-null and in order."""
    return orders.where(is_delivered()).where("order_delivered_ts >= order_purchase_ts")


def delivery_speed_by_region(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Compute mean, exact median and p90 delivery time and the late rate per region and month."""
    deliveries = with_buyer(filter_valid_deliveries(orders), users, "left").withColumns(
        {"purchase_month": month_start("order_purchase_ts"), "days": delivery_days()}
    )
    monthly_stats = exact_quantiles(
        deliveries,
        ["region", "purchase_month"],
        "days",
        {"median_days": 0.5, "p90_days": 0.9},
        sums={
            "total_days": F.col("days"),
            "promised": flag(days_late().isNotNull()),
            "late": flag(days_late() > 0),
        },
    )
    return monthly_stats.select(
        "region",
        "purchase_month",
        F.col("value_count").alias("orders"),
        ratio("total_days", "value_count").alias("avg_days"),
        "median_days",
        "p90_days",
        ratio("late", "promised").alias("late_share"),
    )


def delivery_delay_ratings(tables: Marketplace) -> DataFrame:
    """Aggregate the ratings of delivered orders by region and delay band."""
    delivered = with_buyer(tables.orders.where(is_delivered()), tables.users, "left")
    delay_band = F.when(days_late().isNull(), "unknown").otherwise(
        band_label(days_late(), DELAY_BANDS)
    )
    score = F.col("avg_review_score")
    return (
        with_rating(delivered, tables.reviews)
        .groupBy("region", delay_band.alias("delay_band"))
        .agg(
            F.count("*").alias("orders"),
            F.count(score).alias("rated_orders"),
            F.avg(score).alias("avg_rating"),
            ratio(F.count_if(score <= LOW_RATING), F.count(score)).alias(
                "low_rating_share"
            ),
        )
    )


def delivery_promise_gap(
    orders: DataFrame, users: DataFrame, target: float = 0.95
) -> DataFrame:
    """Compute the days to add to each region's promised dates to meet the ``target`` on-time rate.

    A negative value means the promised dates could be that many days earlier.
    """
    promised_days = F.date_diff(
        "order_estimated_delivery_dt", date_of("order_purchase_ts")
    )
    region_stats = exact_quantiles(
        with_buyer(filter_valid_deliveries(orders), users, "left").withColumn(
            "days_late", days_late()
        ),
        ["region"],
        "days_late",
        {"days_to_add": target},
        interpolate=False,
        sums={"promised_days": promised_days, "kept": flag(days_late() <= 0)},
    )
    return region_stats.select(
        "region",
        F.col("value_count").alias("orders"),
        ratio("promised_days", "value_count").alias("avg_promised_days"),
        ratio("kept", "value_count").alias("kept_share"),
        F.col("days_to_add").cast("int"),
    )
