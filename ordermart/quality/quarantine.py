"""Validate orders and quarantine the invalid ones with their failure reasons."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.functions.orders import is_delivered
from ordermart.mart.orders import group_by_order, paid_orders, with_buyer
from ordermart.sources.schemas import ORDER_COLUMNS, ORDERS, SCHEMAS
from ordermart.sources.scratch import cached
from ordermart.sources.tables import Marketplace
from ordermart.sources.versions import VersionedOutput


class ValidatedOrders(NamedTuple):
    """The two output tables of a validation run; each order is in exactly one of them."""

    accepted: DataFrame
    quarantine: DataFrame


def validate_orders(tables: Marketplace) -> DataFrame:
    """Return every order with ``reasons``: its comma-separated failed rules, or null if valid."""
    amount_checks = group_by_order(tables.items).agg(
        F.expr("bool_and((price >= 0 AND delivery_cost >= 0) IS TRUE) AS amounts_valid")
    )
    orders = (
        with_buyer(tables.orders, tables.users, "left")
        .join(amount_checks, "order_id", "left")
        .join(paid_orders(tables.payments), "order_id", "left")
    )
    reasons = F.concat_ws(
        ",",
        *(F.when(failed, name) for name, failed in _build_validation_rules().items()),
    )
    return orders.select(*ORDER_COLUMNS, F.nullif(reasons, F.lit("")).alias("reasons"))


def quarantine_orders(tables: Marketplace, location: str) -> ValidatedOrders:
    """Validate orders and atomically replace both the accepted and quarantine tables."""
    spark = tables.orders.sparkSession
    with cached(validate_orders(tables)) as validated:

        def write_outputs(path: str) -> None:
            validated.where("reasons IS NULL").drop("reasons").write.parquet(
                f"{path}/accepted"
            )
            validated.where("reasons IS NOT NULL").write.parquet(f"{path}/quarantine")

        VersionedOutput(spark, location).publish(write_outputs)
    return read_validated_orders(spark, location)


def read_validated_orders(spark: SparkSession, location: str) -> ValidatedOrders:
    """Read the output tables of the latest completed validation run."""
    path = VersionedOutput(spark, location).require_current().path
    quarantine_schema = StructType(list(SCHEMAS[ORDERS])).add("reasons", "string")
    return ValidatedOrders(
        accepted=spark.read.schema(SCHEMAS[ORDERS]).parquet(f"{path}/accepted"),
        quarantine=spark.read.schema(quarantine_schema).parquet(f"{path}/quarantine"),
    )


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule name to its failure condition, in the order reasons are reported."""
    return {
        "no_customer": F.expr("user_id IS NULL OR region IS NULL"),
        "no_status": F.isnull("order_status"),
        "no_purchase_time": F.isnull("order_purchase_ts"),
        "time_order": F.expr(
            """order_approved_at < order_purchase_ts
            OR order_delivered_carrier_ts < greatest(order_purchase_ts, order_approved_at)
            OR order_delivered_ts
                < greatest(order_purchase_ts, order_approved_at, order_delivered_carrier_ts)"""
        ),
        "no_items": is_delivered() & F.isnull("amounts_valid"),
        "no_payment": is_delivered() & F.isnull("is_paid"),
        "bad_amount": ~F.col("amounts_valid"),
    }
