"""Merge the order change data capture (CDC) feed into the orders and derive status history.

Each change is either a full after-image of the order or a delete. Changes may be duplicated or
arrive out of order; an order's latest change is the one with the highest ``change_id``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.operators.frames import stack
from ordermart.operators.ordered import scan_groups
from ordermart.sources.keyed_table import KeyedTable
from ordermart.sources.schemas import ORDER_COLUMNS
from ordermart.sources.scratch import cached, materialize


def snapshot_as_changes(orders: DataFrame) -> DataFrame:
    """Convert an orders snapshot to change records that sort before any real change."""
    return orders.selectExpr("*", "bigint(NULL) AS change_id", "false AS is_deleted")


def get_latest_changes(changes: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest change for each combination of ``order_id`` and any ``extra_keys``."""
    keys = ["order_id", *extra_keys]
    payload = F.struct(*(name for name in changes.columns if name not in keys))
    latest = changes.groupBy(keys).agg(F.max_by(payload, "change_id").alias("newest"))
    return latest.select(*keys, "newest.*")


def filter_newer_changes(changes: DataFrame, table: KeyedTable) -> DataFrame:
    """Keep changes newer than the table's existing row, which is added as ``stored``.

    Expects one change per order.
    """
    existing = table.read(matching=changes.select("order_id"))
    return changes.join(
        existing.selectExpr("order_id", "struct(*) AS stored"), "order_id", "left"
    ).where("stored.change_id IS NULL OR change_id > stored.change_id")


def apply_changes(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the orders with the latest inserts, updates and deletes applied."""
    latest = get_latest_changes(changes)
    unchanged = orders.join(latest, "order_id", "left_anti")
    return unchanged.unionByName(latest.where("NOT is_deleted").select(orders.columns))


class StoredOrders:
    """A persisted copy of the orders, updated by merging changes.

    Deleted orders are kept as tombstones with their ``change_id``, so a late-arriving older change
    cannot reinsert them.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = KeyedTable(spark, location, ["order_id"])

    def create(self, orders: DataFrame) -> None:
        """Initialize the table from an orders snapshot, replacing any existing data."""
        self._table.create(snapshot_as_changes(orders.select(*ORDER_COLUMNS)), batch=0)

    def merge(self, changes: DataFrame) -> None:
        """Upsert changes idempotently, writing only the affected orders."""
        with cached(get_latest_changes(changes)) as latest:
            self._table.upsert(
                filter_newer_changes(latest, self._table), self._table.last_batch + 1
            )

    def read(self) -> DataFrame:
        """Return the current orders, each with the ``last_change_id`` applied to it, if any."""
        current = self._table.read().where("NOT is_deleted")
        return current.select(
            *ORDER_COLUMNS, F.col("change_id").alias("last_change_id")
        )


def order_status_history(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Build each order's status history with validity periods (SCD Type 2).

    Most orders have no changes and only one version, so they skip the window scans entirely.
    """
    change_log = changes.selectExpr(
        "order_id",
        "change_id",
        "if(is_deleted, NULL, order_status) AS order_status",
        "is_deleted",
        "changed_at AS valid_from",
    )
    change_log = materialize(change_log.distinct(), "changes")
    changed_orders = change_log.select("order_id").distinct()
    snapshot = snapshot_as_changes(orders.select("order_id", "order_status"))

    state = F.struct("order_status", "is_deleted")
    events = scan_groups(
        stack([change_log, snapshot.join(changed_orders, "order_id", "left_semi")]),
        ["order_id"],
        ["change_id"],
        last_before={"state_before": state},
    )
    versions = scan_groups(
        events.where(~state.eqNullSafe(F.col("state_before"))).drop("state_before"),
        ["order_id"],
        ["change_id"],
        descending=True,
        sum_before={"later_versions": F.lit(1)},
        sum_overall={"versions": F.lit(1)},
        last_before={"valid_to": F.col("valid_from")},
    ).selectExpr(
        "order_id",
        "int(versions - later_versions) AS version",
        "order_status",
        "is_deleted",
        "valid_from",
        "valid_to",
        "later_versions = 0 AS is_current",
    )
    unchanged = snapshot.join(changed_orders, "order_id", "left_anti").selectExpr(
        "order_id", "1 AS version", "order_status", "is_deleted", "true AS is_current"
    )
    return stack([versions, unchanged])
