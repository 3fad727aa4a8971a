"""Entry points that run the estimation queries on a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.estimates import bootstrap, customers, orders
from ordermart.mart.customers import user_feature_mart
from ordermart.mart.orders import get_dated_user_orders
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.tables import load_tables
from ordermart.sources.versions import store_table


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by region and month, with totals, from stored sketches."""
    sketches = customers.build_customer_sketches(
        get_dated_user_orders(load_tables(spark, data_dir))
    )
    stored_sketches = store_table(sketches, new_scratch_path(spark, "sketches"))
    return customers.approx_distinct_customers(stored_sketches)


def approx_customer_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer overlap for each pair of quarters, as a cheap proxy for retention."""
    return customers.approx_customer_overlap(
        get_dated_user_orders(load_tables(spark, data_dir))
    )


def approx_order_cost_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order cost quantiles per region, a summary that is robust to outliers."""
    return orders.approx_order_cost_quantiles(load_tables(spark, data_dir))


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products that account for at least 0.2% of all units ordered."""
    return orders.best_sellers(load_tables(spark, data_dir).items)


def region_cost_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 95% confidence intervals for regional mean cost, to separate signal from noise."""
    return bootstrap.region_cost_intervals(
        user_feature_mart(load_tables(spark, data_dir))
    )
