"""Entry points that run the publishing and maintenance jobs end to end on a directory of tables."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.mart.customers import user_feature_mart
from ordermart.mart.storage import MART_TABLE, durations_as_seconds, publish_mart_table
from ordermart.operators.frames import stack
from ordermart.plans import diff, order_feed
from ordermart.plans.erasure import erase_inactive_customers
from ordermart.plans.publish import publish_mart_and_reports, regional_control_totals
from ordermart.plans.refresh import RefreshedMart
from ordermart.plans.snapshots import MartSnapshots, quarter_starts
from ordermart.sources.scratch import cached, materialize, new_scratch_path
from ordermart.sources.tables import load_tables
from ordermart.sources.versions import store_table

SNAPSHOT_DATES = quarter_starts(date(2023, 1, 1), date(2025, 1, 1))
INACTIVE_BEFORE = date(2023, 1, 1)


def mart_and_reports_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart, publish it and the four reports as CSV, and return control totals."""
    return publish_mart_and_reports(
        spark, data_dir, new_scratch_path(spark, "published")
    )


def order_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed's inserts, updates and deletes into the orders table and return the result."""
    tables = load_tables(spark, data_dir)
    orders_table = order_feed.StoredOrders(spark, new_scratch_path(spark, "orders"))
    orders_table.create(tables.orders)
    orders_table.merge(tables.changes)
    return orders_table.read()


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each order's status history with validity periods."""
    tables = load_tables(spark, data_dir)
    history = order_feed.order_status_history(tables.orders, tables.changes)
    return store_table(history, new_scratch_path(spark, "status-history"))


def mart_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change feed to the persisted mart in daily batches and return the result."""
    mart = RefreshedMart(spark, new_scratch_path(spark, "refreshed"))
    mart.refresh(load_tables(spark, data_dir))
    return durations_as_seconds(mart.read())


def mart_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart customers added, removed or updated by the change feed."""
    before = load_tables(spark, data_dir)
    after = before.replacing(
        market_orders=order_feed.apply_changes(before.orders, before.changes)
    )
    return diff.mart_version_diff(user_feature_mart(before), user_feature_mart(after))


def mart_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return quarter-start mart snapshots from Q1 2023 through Q1 2025."""
    snapshots = MartSnapshots(spark, new_scratch_path(spark, "snapshots"))
    snapshots.backfill(load_tables(spark, data_dir), SNAPSHOT_DATES)
    return durations_as_seconds(snapshots.read(*SNAPSHOT_DATES))


def mart_catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the mart as a catalog table and return its control totals before and after refresh."""
    tables = load_tables(spark, data_dir)
    mart = RefreshedMart(spark, new_scratch_path(spark, "refreshed"))
    location = new_scratch_path(spark, "published")
    # The files last only as long as the application, so register the table in a temporary database.
    database = f"ordermart_{uuid.uuid4().hex}"
    table_name = f"{database}.{MART_TABLE}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION '{new_scratch_path(spark, 'database')}'"
    )
    try:
        stage_totals = []
        for stage, run_stage in (("initial", mart.create), ("refreshed", mart.refresh)):
            run_stage(tables)
            publish_mart_table(mart.read(), location, table_name)
            totals = regional_control_totals(spark.table(table_name))
            stage_totals.append(
                materialize(totals.selectExpr(f"'{stage}' AS stage", "*"), stage)
            )
        return stack(stage_totals)
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def inactive_customer_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase customers inactive since 2023 and return audit counts for the tables and the mart."""
    tables = load_tables(spark, data_dir)
    with cached(user_feature_mart(tables), eager=False) as mart:
        return erase_inactive_customers(
            tables, mart, new_scratch_path(spark, "erased"), INACTIVE_BEFORE
        )
