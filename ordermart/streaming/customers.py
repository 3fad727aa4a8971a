"""Streaming jobs that maintain customer tables from the order stream."""

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.config import ALL_REGIONS_CONFIG, MartConfig
from ordermart.functions.orders import is_canceled
from ordermart.functions.times import epoch_seconds
from ordermart.mart.customers import (
    MART_KEY,
    finalize_mart,
    merge_totals,
    with_order_totals,
    paid_order_measures,
)
from ordermart.mart.orders import get_dated_user_orders, with_buyer
from ordermart.operators.frames import stack
from ordermart.operators.screening import bloom_prefilter
from ordermart.sources.scratch import cached, materialize
from ordermart.sources.tables import Marketplace
from ordermart.streaming.jobs import MergingJob, StreamJob


class CustomerMartJob(MergingJob):
    """Maintains the customer mart for all regions.

    Buyers, items, payments and reviews come from the static ``tables``. Totals are tracked from a
    customer's first order of any kind, so a cancellation or transfer that precedes their first
    qualifying order is not lost.
    """

    keys = MART_KEY
    joins_static_tables = True

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Marketplace,
        config: MartConfig = ALL_REGIONS_CONFIG,
    ):
        if config.top_regions is not None:
            raise ValueError(
                "the streamed mart covers every region; set top_regions to None"
            )
        super().__init__(spark, location)
        self._tables = tables
        self._config = config

    @cached_property
    def _measures(self) -> DataFrame:
        """Payment, item and review aggregates, materialized once per run rather than per batch."""
        return materialize(paid_order_measures(self._tables, self._config), "measures")

    def totals_of(self, batch: DataFrame) -> DataFrame:
        measures = bloom_prefilter(self._measures, batch.select("order_id"))
        orders = with_buyer(
            batch, bloom_prefilter(self._tables.users, batch.select("buyer_id"))
        )
        return merge_totals(with_order_totals(orders, measures, self._config))

    def merge(self, totals: DataFrame) -> DataFrame:
        return merge_totals(totals)

    def finish(self, totals: DataFrame) -> DataFrame:
        return finalize_mart(totals, self._config)


class PurchaseSessionsJob(StreamJob):
    """Sessionizes each user's orders, splitting on gaps longer than ``gap_minutes``.

    Spark's session windows emit a session only after the watermark finalizes it, but here a late
    order must still extend or merge stored sessions. New orders are pre-aggregated into time slots
    the size of the gap, and only stored sessions in or adjacent to a new slot are reprocessed, so
    each user's window partition is bounded by the time range of the batch.
    """

    keys = ("user_id", "session_start")
    joins_static_tables = True

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        tables: Marketplace,
        gap_minutes: int = 30,
    ):
        super().__init__(spark, location)
        self._tables = tables
        self._gap_minutes = int(gap_minutes)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            return
        with cached(self._slots(batch)) as slots:
            interval_dfs = [slots]
            if self.table.exists():
                interval_dfs.append(self._sessions_beside(slots))
            with cached(
                self._in_changed_sessions(stack(interval_dfs))
            ) as affected_intervals:
                sessions = affected_intervals.groupBy("user_id", "session_no").agg(
                    F.min("session_start").alias("session_start"),
                    F.max("session_end").alias("session_end"),
                    F.sum("orders").alias("orders"),
                    F.sum("canceled_orders").alias("canceled_orders"),
                )
                stale_sessions = affected_intervals.where("slot IS NULL")
                self.table.upsert(
                    sessions.drop("session_no"), batch_id, removing=stale_sessions
                )

    def _slot(self, timestamp_col: str) -> Column:
        return F.floor(epoch_seconds(timestamp_col) / (60 * self._gap_minutes)).cast(
            "long"
        )

    def _sessions_beside(self, slots: DataFrame) -> DataFrame:
        stored_sessions = self.table.read(matching=slots.select("user_id").distinct())
        slot_range = F.sequence(
            self._slot("session_start") - 1, self._slot("session_end") + 1
        )
        session_slots = stored_sessions.withColumn("slot", F.explode(slot_range))
        return (
            session_slots.join(slots, ["user_id", "slot"], "left_semi")
            .drop("slot")
            .distinct()
        )

    def _slots(self, batch: DataFrame) -> DataFrame:
        buyers = bloom_prefilter(self._tables.users, batch.select("buyer_id"))
        return (
            get_dated_user_orders(
                self._tables.replacing(market_orders=batch, market_users=buyers)
            )
            .groupBy("user_id", self._slot("order_purchase_ts").alias("slot"))
            .agg(
                F.min("order_purchase_ts").alias("session_start"),
                F.max("order_purchase_ts").alias("session_end"),
                F.count("*").alias("orders"),
                F.count_if(is_canceled()).alias("canceled_orders"),
            )
        )

    def _in_changed_sessions(self, intervals: DataFrame) -> DataFrame:
        """Assign a session number to each interval and keep only sessions with a new slot."""
        user_window = Window.partitionBy("user_id").orderBy("session_start", "slot")
        prev_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        gap = F.expr(f"INTERVAL {self._gap_minutes} MINUTE")
        session_window = Window.partitionBy("user_id", "session_no")
        return (
            intervals.withColumn("after_pause", F.col("session_start") > prev_end + gap)
            .withColumn("session_no", F.count_if("after_pause").over(user_window))
            .withColumn("new_slots", F.count("slot").over(session_window))
            .where("new_slots > 0")
        )
