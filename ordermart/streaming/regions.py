"""Streaming jobs that maintain regional counts and alerts from orders and their change feed."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordermart.functions.numbers import ratio
from ordermart.mart.orders import with_buyer
from ordermart.operators.frames import sum_by
from ordermart.plans.order_feed import (
    snapshot_as_changes,
    get_latest_changes,
    filter_newer_changes,
)
from ordermart.sales.trends import daily_orders
from ordermart.sources.keyed_table import KeyedTable
from ordermart.sources.scratch import cached
from ordermart.sources.tables import Marketplace
from ordermart.streaming.jobs import MergingJob, StreamJob, with_stored_rows


class DailyOrdersJob(StreamJob):
    """Maintains :func:`daily_orders` from a stream. Late orders count on their purchase date."""

    keys = ("region", "purchase_date")
    joins_static_tables = True

    def __init__(self, spark: SparkSession, location: str, tables: Marketplace):
        super().__init__(spark, location)
        self._tables = tables

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(daily_orders(self._tables.restricted_to(batch))) as deltas:
            self.table.upsert(
                sum_by(with_stored_rows(deltas, self.table), *self.keys), batch_id
            )


class CancelRateAlertsJob(MergingJob):
    """Alerts on sliding windows in which a region's cancellation rate exceeds ``max_rate``.

    An alert is retracted when late orders bring the window's rate back within the threshold.
    """

    keys = ("region", "window_start")
    joins_static_tables = True
    withdraws_rows = True

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Marketplace,
        window_days: int = 7,
        max_rate: Decimal = Decimal("0.15"),
        min_canceled: int = 2,
    ):
        super().__init__(spark, location)
        self._tables = tables
        self._window_days = window_days
        self._max_rate = max_rate
        self._min_canceled = min_canceled

    def totals_of(self, batch: DataFrame) -> DataFrame:
        daily_counts = daily_orders(self._tables.replacing(market_orders=batch)).where(
            "region IS NOT NULL"
        )
        starts = F.sequence(
            F.date_sub("purchase_date", self._window_days - 1), "purchase_date"
        )
        windows = daily_counts.withColumn("window_start", F.explode(starts))
        return self.merge(windows.select(*self.keys, "orders", "canceled_orders"))

    def merge(self, totals: DataFrame) -> DataFrame:
        return sum_by(totals, *self.keys)

    def finish(self, totals: DataFrame) -> DataFrame:
        canceled = F.col("canceled_orders")
        is_alert = (canceled >= self._min_canceled) & (
            canceled > F.col("orders") * self._max_rate
        )
        return totals.where(is_alert).withColumn(
            "cancel_rate", ratio(canceled, "orders")
        )


class StatusCountsJob(StreamJob):
    """Maintains order counts per region and status from an order snapshot and its change feed.

    Each order's region and status are stored so that a change can retract its previous count.
    """

    keys = ("region", "order_status")
    joins_static_tables = True

    def __init__(self, spark: SparkSession, location: str, tables: Marketplace):
        super().__init__(spark, location)
        self._tables = tables
        self._orders = KeyedTable(spark, f"{location}/orders", ["order_id"])

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        if not self.table.exists():
            self._orders.create(
                _get_order_contributions(
                    snapshot_as_changes(self._tables.orders), self._tables.users
                )
            )
            self.table.create(
                sum_by(self._orders.read().select(*self.keys, "orders"), *self.keys)
            )
        return super().start(stream, interval)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._orders.has_applied(batch_id):
            return
        incoming = _get_order_contributions(
            get_latest_changes(batch), self._tables.restricted_to(batch).users
        )
        with cached(incoming) as incoming, cached(
            filter_newer_changes(incoming, self._orders)
        ) as changes:
            # Commit orders last, so a replay after a failure between the writes uses the old ones.
            self._recount(changes, batch_id)
            self._orders.upsert(changes, batch_id)

    def _recount(self, changes: DataFrame, batch_id: int) -> None:
        """Add each changed order's new contribution to the counts and subtract its previous one."""
        deltas = changes.selectExpr("""stack(2,
                region, order_status, orders,
                stored.region, stored.order_status, -zeroifnull(stored.orders)
            ) AS (region, order_status, orders)""")
        # The table has only one row per region and status, so rewrite it in full.
        if not self.table.has_applied(batch_id):
            counts = sum_by(deltas.unionByName(self.table.read()), *self.keys)
            self.table.create(counts.where("orders > 0"), batch_id)


def _get_order_contributions(changes: DataFrame, users: DataFrame) -> DataFrame:
    """Return each order's region and status after a change; ``orders`` is 0 if it was deleted."""
    return with_buyer(changes, users, "left").selectExpr(
        "order_id",
        "change_id",
        "region",
        "order_status",
        "if(is_deleted, 0L, 1L) AS orders",
    )
