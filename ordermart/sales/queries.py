"""Entry points that run the sales analyses on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.customers.purchases import get_priced_purchases
from ordermart.mart.orders import get_dated_user_orders
from ordermart.sales import payments, trends
from ordermart.sources.tables import load_tables


def region_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, cancellations and revenue per region and month, with MoM and YoY growth."""
    return trends.region_monthly_trend(load_tables(spark, data_dir))


def rolling_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and 30-day active customer counts per region."""
    return trends.rolling_active_customers(
        get_dated_user_orders(load_tables(spark, data_dir))
    )


def region_revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose regional YoY revenue change into customer, frequency and order cost effects."""
    return trends.region_revenue_bridge(
        get_priced_purchases(load_tables(spark, data_dir))
    )


def payment_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total, installment and canceled orders for each sequence of payment types."""
    tables = load_tables(spark, data_dir)
    return payments.payment_paths(tables.orders, tables.payments)


def installment_cost_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the cost of installment orders with that of orders paid in full, per region."""
    return payments.installment_cost_comparison(load_tables(spark, data_dir))
