"""Entry points that fit and apply each model to a directory of source tables with data through 2024."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.customers.purchases import get_priced_purchases
from ordermart.mart.customers import user_feature_mart
from ordermart.models import clusters, demand, orders
from ordermart.models.cost_regression import order_cost_regression
from ordermart.models.lifetime_value import lifetime_value_forecast
from ordermart.models.uplift import offer_uplift
from ordermart.sales.trends import daily_orders
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.tables import load_tables
from ordermart.sources.versions import store_table

START_OF_2024 = date(2024, 1, 1)
MIDDLE_OF_2024 = date(2024, 7, 1)
FORECAST_START = date(2024, 10, 1)


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict repeat purchase probability for customers acquired in the first half of 2024."""
    return orders.repeat_purchase_chance(
        load_tables(spark, data_dir),
        START_OF_2024,
        MIDDLE_OF_2024,
        new_scratch_path(spark, "model"),
    )


def cancellation_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict cancellation probability at checkout for paid orders placed since July 2024."""
    tables = load_tables(spark, data_dir)
    return orders.cancellation_risk(
        tables, MIDDLE_OF_2024, new_scratch_path(spark, "model")
    )


def low_rating_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict low-rating probability for delivered orders placed since July 2024, reviewed or not."""
    tables = load_tables(spark, data_dir)
    return orders.low_rating_risk(
        tables, MIDDLE_OF_2024, new_scratch_path(spark, "model")
    )


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual delivery times and checkout predictions for orders placed since July 2024."""
    tables = load_tables(spark, data_dir)
    return orders.delivery_time_estimate(
        tables, MIDDLE_OF_2024, new_scratch_path(spark, "model")
    )


def order_cost_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress log average order cost on payment behaviour, order count and a largest-region flag."""
    return order_cost_regression(user_feature_mart(load_tables(spark, data_dir)))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the mart's customers into five behavioural segments, using more than order count."""
    mart = user_feature_mart(load_tables(spark, data_dir))
    return clusters.customer_clusters(mart, new_scratch_path(spark, "centres"))


def region_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual daily orders per region for four weeks from 1 October 2024."""
    return demand.region_demand_forecast(
        daily_orders(load_tables(spark, data_dir)), FORECAST_START
    )


def customer_lifetime_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each customer's orders and spend, for setting retention budgets."""
    return lifetime_value_forecast(get_priced_purchases(load_tables(spark, data_dir)))


def offer_uplift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each customer's uplift from instalments or a promo code, and pick the best offer."""
    return offer_uplift(load_tables(spark, data_dir), new_scratch_path(spark, "models"))
