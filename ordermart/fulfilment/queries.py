"""Entry points that run the fulfilment queries on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.fulfilment import delivery, progress
from ordermart.sources.tables import load_tables


def fulfilment_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly order funnel through approval, shipment, delivery and review."""
    tables = load_tables(spark, data_dir)
    return progress.fulfilment_funnel(tables.orders, tables.reviews)


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open and overdue orders per region at the end of each day."""
    tables = load_tables(spark, data_dir)
    return progress.open_order_backlog(tables.orders, tables.users)


def delivery_speed_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery times and the late delivery rate per region and month."""
    tables = load_tables(spark, data_dir)
    return delivery.delivery_speed_by_region(tables.orders, tables.users)


def delivery_delay_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate ratings by region and by delay relative to the promised date."""
    return delivery.delivery_delay_ratings(load_tables(spark, data_dir))


def delivery_promise_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the days to add to each region's promised dates for a 95% on-time rate."""
    tables = load_tables(spark, data_dir)
    return delivery.delivery_promise_gap(tables.orders, tables.users)
