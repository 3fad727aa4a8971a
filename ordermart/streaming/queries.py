"""Queries that run each streaming job to completion over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.mart.storage import durations_as_seconds
from ordermart.sources.schemas import CHANGES, ORDERS, PAYMENTS, REVIEWS
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.tables import load_tables
from ordermart.streaming.customers import CustomerMartJob, PurchaseSessionsJob
from ordermart.streaming.inputs import replay_table, state_partitions_for
from ordermart.streaming.orders import (
    CleanReviewsJob,
    PaymentProfileJob,
    ReviewMatchJob,
    union_deliveries_and_reviews,
)
from ordermart.streaming.regions import (
    CancelRateAlertsJob,
    DailyOrdersJob,
    StatusCountsJob,
)


def stream_customer_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the all-region customer mart incrementally from the order stream."""
    job = CustomerMartJob(
        spark, new_scratch_path(spark, "live-mart"), load_tables(spark, data_dir)
    )
    return durations_as_seconds(job.run(replay_table(spark, data_dir, ORDERS)))


def stream_purchase_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's orders so that a split checkout counts as one session."""
    job = PurchaseSessionsJob(
        spark, new_scratch_path(spark, "sessions"), load_tables(spark, data_dir)
    )
    return job.run(replay_table(spark, data_dir, ORDERS))


def stream_region_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily orders, deliveries and cancellations per region from the order stream."""
    job = DailyOrdersJob(
        spark, new_scratch_path(spark, "daily-orders"), load_tables(spark, data_dir)
    )
    return job.run(replay_table(spark, data_dir, ORDERS))


def stream_cancel_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 7-day sliding windows in which a region's cancellation rate exceeds 15%."""
    job = CancelRateAlertsJob(
        spark, new_scratch_path(spark, "alerts"), load_tables(spark, data_dir)
    )
    return job.run(replay_table(spark, data_dir, ORDERS))


def stream_order_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain order counts per region and status from the change feed."""
    job = StatusCountsJob(
        spark, new_scratch_path(spark, "statuses"), load_tables(spark, data_dir)
    )
    return job.run(replay_table(spark, data_dir, CHANGES))


def stream_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's payment profile incrementally from the payment stream."""
    job = PaymentProfileJob(spark, new_scratch_path(spark, "payment-profiles"))
    return job.run(replay_table(spark, data_dir, PAYMENTS))


def stream_review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate streamed reviews to the latest version per review and order, repairing scores."""
    num_partitions = state_partitions_for(spark, data_dir, REVIEWS)
    job = CleanReviewsJob(
        spark, new_scratch_path(spark, "clean-reviews"), num_partitions
    )
    return job.run(replay_table(spark, data_dir, REVIEWS))


def stream_order_review_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match streamed deliveries to streamed reviews written within 30 days after delivery."""
    orders, reviews = (
        replay_table(spark, data_dir, table) for table in (ORDERS, REVIEWS)
    )
    job = ReviewMatchJob(spark, new_scratch_path(spark, "review-matches"))
    return job.run(union_deliveries_and_reviews(orders, reviews))
