"""Customer analytics queries, each run against a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.customers import audiences, history, retention, trials, value
from ordermart.customers.purchases import get_priced_purchases, purchases
from ordermart.mart.breakdowns import person_feature_rollup
from ordermart.mart.customers import user_feature_mart
from ordermart.mart.orders import get_dated_user_orders
from ordermart.sources.tables import load_tables

CAMPAIGN_DATE = date(2025, 1, 1)


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort."""
    return retention.cohort_retention(
        get_priced_purchases(load_tables(spark, data_dir))
    )


def second_order_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 90-day second-order conversion by region and first-order payment flags."""
    return retention.second_order_conversion(purchases(load_tables(spark, data_dir)))


def repurchase_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate survival curves for time to second order, accounting for right censoring."""
    return retention.repurchase_survival(purchases(load_tables(spark, data_dir)))


def segment_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count quarterly customer transitions between order-count segments."""
    return retention.segment_transitions(purchases(load_tables(spark, data_dir)))


def customer_growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, won-back and lapsed customers per month."""
    return retention.customer_growth_accounting(purchases(load_tables(spark, data_dir)))


def customer_order_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each purchase's sequence number and customer history features."""
    return history.customer_order_sequence(
        get_priced_purchases(load_tables(spark, data_dir))
    )


def cancellation_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match cancellations to the next delivered order within 30 days and flag shared products."""
    tables = load_tables(spark, data_dir)
    return history.cancellation_recovery(get_dated_user_orders(tables), tables.items)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the mart's customers from 1 to 5 on recency, frequency and monetary value."""
    return value.rfm_scores(user_feature_mart(load_tables(spark, data_dir)))


def customer_value_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank customers by spend within each region and assign ABC classes."""
    return value.customer_value_concentration(
        user_feature_mart(load_tables(spark, data_dir))
    )


def retarget_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select satisfied single-order customers for retargeting at the start of 2025."""
    return audiences.retarget_audience(load_tables(spark, data_dir), CAMPAIGN_DATE)


def offer_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the mart's customers into balanced test and control groups."""
    mart = user_feature_mart(load_tables(spark, data_dir))
    return audiences.offer_test_split(person_feature_rollup(mart))


def offer_trial_readout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each offer's effect on repeat rate and spend, with 95% confidence intervals."""
    tables = load_tables(spark, data_dir)
    return trials.offer_trial_readout(tables.offers, get_priced_purchases(tables))
