"""Erase long-inactive customers and all related records from the source tables and the mart.

The job writes only retained rows to its own output tables, so no output version, even an
uncommitted one, contains an erased row. Deleting the inputs is their owner's responsibility.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.concurrency import for_each_concurrently
from ordermart.functions.orders import is_closed
from ordermart.functions.times import date_of
from ordermart.mart.orders import with_buyer
from ordermart.operators.frames import create_small_df
from ordermart.operators.screening import left_join_sparse, bloom_prefilter
from ordermart.sources.schemas import ORDERS, SOURCE_TABLES, USERS
from ordermart.sources.scratch import cached
from ordermart.sources.tables import Marketplace
from ordermart.sources.versions import VersionedOutput, read_version, store_table

MART = "customer_feature_mart"

_SUMMARY_SCHEMA = "table_name string, rows_before long, rows_erased long, rows_after long, people_erased long"


def find_inactive_customers(tables: Marketplace, cutoff: date) -> DataFrame:
    """Return customers who have orders, all closed with a known purchase date before ``cutoff``."""
    is_past = F.coalesce(
        is_closed() & (date_of("order_purchase_ts") < cutoff), F.lit(False)
    )
    orders = tables.orders.select("buyer_id", is_past.alias("is_past"))
    orders = with_buyer(orders, tables.users).where("user_id IS NOT NULL")
    customers = orders.groupBy("user_id").agg(F.bool_and("is_past").alias("inactive"))
    return customers.where("inactive").select("user_id")


def erase_inactive_customers(
    tables: Marketplace, mart: DataFrame, location: str, cutoff: date
) -> DataFrame:
    """Write the five source tables and the mart to ``location``, excluding inactive customers.

    Returns audit counts per table. Other rows are unchanged, and the mart is not recomputed. A
    rerun writes only the missing tables. Reusing a location with a different cutoff or input is
    rejected, because its older files would retain rows that are now due for erasure.
    """
    spark = mart.sparkSession
    sources = {name: tables.table(name) for name in SOURCE_TABLES} | {MART: mart}
    outputs = {name: VersionedOutput(spark, f"{location}/{name}") for name in sources}
    request = {"cutoff": cutoff.isoformat(), "input": tables.fingerprint()}
    marker = VersionedOutput(spark, f"{location}/request")
    if (
        marker.current() or marker.publish(lambda folder: None, **request)
    ).properties != request:
        raise ValueError(f"{location} holds another erasure; start in a new location")

    with (
        cached(find_inactive_customers(tables, cutoff)) as user_keys,
        cached(_find_linked_keys(user_keys, tables.users, "buyer_id")) as buyer_keys,
        cached(_find_linked_keys(buyer_keys, tables.orders, "order_id")) as order_keys,
    ):
        erase_keys = {USERS: user_keys, MART: user_keys, ORDERS: buyer_keys}

        def erase_from_table(name: str) -> tuple:
            if outputs[name].current() is None:
                _write_retained_rows(
                    sources[name],
                    erase_keys.get(name, order_keys),
                    outputs[name].folder.path,
                )
            version = outputs[name].require_current()
            rows_before, rows_erased, users_erased = version.properties["counts"]
            return (
                name,
                rows_before,
                rows_erased,
                read_version(spark, version).count(),
                users_erased,
            )

        return create_small_df(
            spark, for_each_concurrently(erase_from_table, sources), _SUMMARY_SCHEMA
        )


def _find_linked_keys(erase_keys: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Return ``key`` and ``user_id`` for rows that match ``erase_keys`` on its first column."""
    join_key = erase_keys.columns[0]
    return (
        bloom_prefilter(df, erase_keys.select(join_key))
        .join(erase_keys, join_key)
        .select(key, "user_id")
    )


def _write_retained_rows(df: DataFrame, erase_keys: DataFrame, location: str) -> None:
    """Write rows that do not match ``erase_keys`` on its first column, and record audit counts."""
    join_key = erase_keys.columns[0]
    flagged = left_join_sparse(
        df, erase_keys.selectExpr(join_key, "user_id AS erased"), join_key
    )
    counts = flagged.agg(
        F.count("*"), F.count("erased"), F.count_distinct("erased")
    ).first()
    store_table(
        flagged.where("erased IS NULL").drop("erased"), location, counts=list(counts)
    )
