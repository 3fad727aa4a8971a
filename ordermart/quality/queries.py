"""Entry points that run the data quality jobs on a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ordermart.operators.frames import stack
from ordermart.plans.snapshots import MartSnapshots
from ordermart.quality import audit, drift, reconciliation, spellings
from ordermart.quality.profile import source_profile
from ordermart.quality.quarantine import quarantine_orders
from ordermart.quality.regions import repair_regions
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.tables import load_tables

DRIFT_DATES = (date(2024, 1, 1), date(2025, 1, 1))


def source_tables_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for each column of the five source tables."""
    return source_profile(load_tables(spark, data_dir))


def source_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the source tables for referential integrity, duplicates and out-of-range values."""
    return audit.source_integrity_audit(load_tables(spark, data_dir))


def order_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each order was accepted or quarantined, with any failure reasons."""
    validated = quarantine_orders(
        load_tables(spark, data_dir), new_scratch_path(spark, "validated")
    )
    return stack(
        [
            validated.accepted.selectExpr("order_id", "true AS accepted"),
            validated.quarantine.selectExpr("order_id", "false AS accepted", "reasons"),
        ]
    )


def mart_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly order counts and value included in the mart or excluded, by reason."""
    return reconciliation.mart_order_reconciliation(load_tables(spark, data_dir))


def category_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings of regions, order statuses and payment types."""
    return spellings.category_near_misses(load_tables(spark, data_dir))


def buyer_region_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's region, spell-corrected or inferred from the postal prefix as needed."""
    return repair_regions(
        load_tables(spark, data_dir).users, new_scratch_path(spark, "buyers")
    )


def mart_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in the mart's main features during 2024."""
    snapshots = MartSnapshots(spark, new_scratch_path(spark, "snapshots"))
    snapshots.backfill(load_tables(spark, data_dir), DRIFT_DATES)
    return drift.mart_feature_drift(*map(snapshots.read, DRIFT_DATES))
