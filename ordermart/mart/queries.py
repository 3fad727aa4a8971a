"""Entry points that compute the mart, its steps and its reports from a source data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordermart.config import ALL_REGIONS_CONFIG, ReportSettings
from ordermart.mart import breakdowns, customers, orders, reports
from ordermart.mart.customers import user_feature_mart
from ordermart.mart.storage import (
    MART_SCHEMA,
    durations_as_seconds,
    read_mart,
    write_mart,
)
from ordermart.operators.frames import stack
from ordermart.sources.csv_files import read_csv_text, read_result_csv, write_result_csv
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.tables import load_tables


def payment_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments with the four columns the mart uses."""
    return orders.payment_rows(load_tables(spark, data_dir).payments)


def first_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type of each order's first payment."""
    return orders.first_payment(load_tables(spark, data_dir).payments)


def order_promo_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each paid order used a promo code."""
    return orders.order_promo_flag(load_tables(spark, data_dir).payments)


def order_installment_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each paid order used installments."""
    return orders.order_installment_flag(load_tables(spark, data_dir).payments)


def order_payment_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first payment type, promo flag and installment flag of each paid order."""
    return orders.order_payment_profile(load_tables(spark, data_dir).payments)


def delivered_order_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost of each delivered order: item prices plus delivery costs."""
    tables = load_tables(spark, data_dir)
    return orders.delivered_order_cost(tables.orders, tables.items)


def order_review_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum and count of corrected review scores per delivered or cancelled order."""
    tables = load_tables(spark, data_dir)
    return orders.order_review_totals(tables.orders, tables.reviews)


def order_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean corrected review score of each delivered or cancelled order."""
    return orders.order_rating(order_review_totals(spark, data_dir))


def order_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payment profile, cost and rating of each paid order."""
    return orders.order_features(load_tables(spark, data_dir))


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three regions by order count, which define the mart's scope."""
    tables = load_tables(spark, data_dir)
    return customers.top_regions(tables.users, tables.orders)


def user_region_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counted orders by user and region, without filling nulls with the mart's defaults."""
    return durations_as_seconds(
        customers.user_region_activity(load_tables(spark, data_dir))
    )


def user_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cancelled orders per user and region, including users excluded from the mart."""
    tables = load_tables(spark, data_dir)
    return customers.user_cancellations(tables.users, tables.orders)


def order_transfer_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paid order's user, region and whether its first payment was a money transfer."""
    tables = load_tables(spark, data_dir)
    return customers.order_transfer_flag(tables.users, tables.orders, tables.payments)


def user_transfer_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag, per user and region, whether any order's first payment was a money transfer."""
    return customers.user_transfer_flag(order_transfer_flag(spark, data_dir))


def customer_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the 17-column mart for the top three regions, then read it back."""
    return durations_as_seconds(_store_mart(spark, data_dir))


def customer_mart_all_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart for all regions, leaving missing ratings null."""
    return durations_as_seconds(
        user_feature_mart(load_tables(spark, data_dir), ALL_REGIONS_CONFIG)
    )


def frequency_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the customer count, mean order count and mean cost per order-frequency segment."""
    return _export_report(reports.FREQUENCY_SEGMENTS, spark, data_dir)


def top_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top 15 customers by average order cost among those with at least three orders."""
    return _export_report(reports.TOP_CUSTOMERS, spark, data_dir)


def region_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report volume, cost, installment, promo code and cancellation metrics per mart region."""
    return _export_report(reports.REGION_STATS, spark, data_dir)


def monthly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly cohort metrics for customers whose first order was in 2023."""
    return _export_report(reports.MONTHLY_COHORTS, spark, data_dir)


def stored_mart_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the four reports on a stored mart and union their measures in long format.

    Uses the 2024 cohorts and the top 25 customers with at least five orders.
    """
    location = new_scratch_path(spark, "mart")
    write_mart(_mart(spark, data_dir), location)
    mart = read_mart(spark, location)
    reports_by_name = reports.build_standard_reports(
        ReportSettings(year=2024, min_orders=5, k=25)
    )
    return stack(
        reports.unpivot_report(name, report.run(mart, new_scratch_path(spark, name)))
        for name, report in reports_by_name.items()
    )


def mart_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the mart to CSV and read it back with every column as a raw string."""
    return read_csv_text(spark, _export_mart(spark, data_dir), MART_SCHEMA.names)


def mart_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten rows of the exported mart."""
    mart = read_result_csv(spark, _export_mart(spark, data_dir), MART_SCHEMA)
    return durations_as_seconds(reports.mart_preview(mart))


def person_feature_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the mart to one row per user to avoid double-counting across regions."""
    return breakdowns.person_feature_rollup(_mart(spark, data_dir))


def top_customers_per_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 repeat customers by average order cost in every region."""
    mart = user_feature_mart(load_tables(spark, data_dir), ALL_REGIONS_CONFIG)
    return breakdowns.top_customers_per_region(mart)


def region_segment_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube over region, segment and cohort month, including all subtotals."""
    return breakdowns.region_segment_cube(_mart(spark, data_dir))


def mart_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between the mart's main features within each region."""
    return breakdowns.mart_feature_correlations(_mart(spark, data_dir))


def _mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return user_feature_mart(load_tables(spark, data_dir))


def _store_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_mart(_mart(spark, data_dir), new_scratch_path(spark, "mart"))


def _export_mart(spark: SparkSession, data_dir: str) -> str:
    return write_result_csv(_mart(spark, data_dir), new_scratch_path(spark, "mart-csv"))


def _export_report(
    report: reports.Report, spark: SparkSession, data_dir: str
) -> DataFrame:
    mart = _store_mart(spark, data_dir)
    return durations_as_seconds(report.run(mart, new_scratch_path(spark, report.name)))
