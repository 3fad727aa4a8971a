"""Incremental refresh of the stored mart from daily batches of order changes.

Three state tables are stored with the mart. *ledger*, keyed by customer, holds each order's
contribution to its customer's totals. *owners*, keyed by order, holds each order's customer and
last applied change. *regions* holds the order counts that determine the mart's scope. A refresh
therefore computes totals only for unapplied changes, reads only the affected customers' part of the
ledger, and ranks regions by applying deltas to their counts. A full ledger scan is needed only when
a region enters or leaves the scope.

A refresh first computes the updates for all pending days together and persists them as a plan,
which it then applies to the mart day by day. After an interruption, the plan resumes from the first
unapplied batch.
"""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordermart.concurrency import for_each_concurrently
from ordermart.config import DEFAULT_MART_CONFIG, MartConfig
from ordermart.functions.times import date_of
from ordermart.mart.customers import (
    MART_KEY,
    TOTAL_COLUMNS,
    top_regions_from_totals,
    finalize_mart,
    merge_totals,
    with_order_totals,
    paid_order_measures,
)
from ordermart.operators.frames import join_null_safe, stack, sum_by
from ordermart.plans.order_feed import (
    snapshot_as_changes,
    get_latest_changes,
    filter_newer_changes,
)
from ordermart.sources.keyed_table import KeyedTable
from ordermart.sources.scratch import materialize, release
from ordermart.sources.tables import Marketplace
from ordermart.sources.versions import Version, VersionedOutput

Scope = list[str] | None

_MAX_DAYS_PER_PLAN = 31
_LEDGER_COLUMNS = ("order_id", "change_id", *MART_KEY, *TOTAL_COLUMNS)
_VALID_ON_DAY = (
    "(valid_from IS NULL OR valid_from <= day) AND (valid_to IS NULL OR day < valid_to)"
)


class RefreshedMart:
    """A stored mart updated incrementally from the change feed, one batch per calendar day."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        config: MartConfig = DEFAULT_MART_CONFIG,
    ):
        self._spark = spark
        self._config = config
        self._mart = KeyedTable(spark, f"{location}/mart", MART_KEY)
        self._ledger = KeyedTable(spark, f"{location}/ledger", ["user_id", "order_id"])
        self._owners = KeyedTable(spark, f"{location}/owners", ["order_id"])
        self._regions = KeyedTable(spark, f"{location}/regions", ["region"])
        self._plans = VersionedOutput(spark, f"{location}/plans")

    @property
    def applied_through(self) -> date | None:
        """The latest day with applied changes. Late changes for that day may still arrive."""
        day = self._mart.notes.get("latest_day") if self._mart.exists() else None
        return date.fromisoformat(day) if day else None

    def read(self) -> DataFrame:
        """Read the stored mart."""
        return self._mart.read()

    def create(self, tables: Marketplace) -> None:
        """Build the mart from ``tables.orders``, unless it already exists with the same config."""
        tables.verify()
        if self._mart.exists():
            if (stored_config := self._mart.notes["config"]) != asdict(self._config):
                raise ValueError(f"the stored mart has other settings: {stored_config}")
            return
        self._ledger.create(
            self._ledger_rows(snapshot_as_changes(tables.orders), tables)
        )
        ledger = self._ledger.read()
        self._owners.create(ledger.select("order_id", "change_id", "user_id"))
        self._regions.create(sum_by(ledger.select("region", "placed_orders"), "region"))
        scope = None
        if self._config.top_regions is not None:
            top_regions = top_regions_from_totals(
                self._regions.read(), self._config
            ).collect()
            scope = [row.region for row in top_regions if row.region is not None]
        mart = finalize_mart(
            merge_totals(_filter_to_scope(ledger, scope)), self._config
        )
        self._mart.create(mart, scope=scope, config=asdict(self._config))

    def refresh(self, tables: Marketplace) -> None:
        """:meth:`create` the mart, then apply changes newer than each order's last applied change.

        This includes late-arriving changes for days that were already processed. Applied changes
        may be dropped from the feed; retaining them only costs a lookup of their orders.
        """
        self.create(tables)
        if latest_plan := self._plans.current():
            self._apply(latest_plan)
        while plan := self._plan(tables):
            self._apply(plan)
            if len(plan.properties["scopes"]) < _MAX_DAYS_PER_PLAN:
                break

    def _ledger_rows(
        self, orders: DataFrame, tables: Marketplace, *kept: str
    ) -> DataFrame:
        """Build ledger rows. Deleted orders and orders with an unknown buyer get a null region."""
        buyers = tables.users.selectExpr("buyer_id", *MART_KEY, "1L AS has_buyer")
        orders = orders.withColumn("buyer_id", F.expr("if(is_deleted, NULL, buyer_id)"))
        measures = paid_order_measures(tables, self._config)
        totals = with_order_totals(
            orders.join(buyers, "buyer_id", "left"), measures, self._config
        )
        placed_orders = F.zeroifnull("has_buyer")
        return totals.withColumn("placed_orders", placed_orders).select(
            *_LEDGER_COLUMNS, *kept
        )

    def _plan(self, tables: Marketplace) -> Version | None:
        """Publish the scopes, updated totals and final ledger rows for the earliest pending days."""
        dated_changes = tables.changes.withColumn("valid_from", date_of("changed_at"))
        unapplied = filter_newer_changes(
            get_latest_changes(dated_changes, "valid_from"), self._owners
        )
        unapplied = materialize(unapplied, "changes")
        pending_days = unapplied.select("valid_from").distinct().orderBy("valid_from")
        days = [day for (day,) in pending_days.take(_MAX_DAYS_PER_PLAN)]
        if not days:
            release(unapplied)
            return None

        changes = unapplied.where(F.col("valid_from") <= days[-1])
        versions = materialize(self._order_versions(changes, tables), "versions")
        region_deltas = materialize(self._region_moves(versions), "region-moves")
        scopes = self._scopes(region_deltas, days)
        affected = materialize(self._affected_customers(versions, scopes), "affected")
        outputs = {
            "customers": self._daily_totals(affected, versions).sortWithinPartitions(
                "day"
            ),
            "orders": versions.where("valid_from IS NULL OR valid_to IS NULL"),
            "regions": sum_by(region_deltas.drop("valid_from"), "region"),
        }

        def write_plan(path: str) -> None:
            for_each_concurrently(
                lambda name: outputs[name].write.parquet(f"{path}/{name}"), outputs
            )

        previous_plan = self._plans.current()
        plan = self._plans.publish(
            write_plan,
            first_batch=_last_batch(previous_plan) + 1 if previous_plan else 0,
            scopes={day.isoformat(): scope for day, scope in scopes.items()},
        )
        release(unapplied, versions, region_deltas, affected)
        return plan

    def _order_versions(self, changes: DataFrame, tables: Marketplace) -> DataFrame:
        """Return the ledger row versions of each changed order, with their validity intervals."""
        incoming = self._ledger_rows(
            changes, tables.restricted_to(changes), "valid_from"
        )
        existing_keys = changes.where("stored IS NOT NULL").select(
            "stored.user_id", "order_id"
        )

        # An order has at most one row per day here, however often it was changed.
        order_window = Window.partitionBy("order_id").orderBy(
            F.asc_nulls_first("valid_from")
        )
        max_prior_id = F.max("change_id").over(
            order_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            stack([incoming, self._ledger.read(matching=existing_keys)])
            .withColumn("newest_before", max_prior_id)
            .where("newest_before IS NULL OR change_id > newest_before")
            .withColumn("valid_to", F.lead("valid_from").over(order_window))
        )

    def _region_moves(self, versions: DataFrame) -> DataFrame:
        """Return each region's stored order count and its daily deltas."""
        deltas = versions.selectExpr(
            "region",
            """stack(2, valid_from, placed_orders, valid_to, -placed_orders)
            AS (valid_from, placed_orders)""",
        )
        deltas = stack([deltas.where("valid_from IS NOT NULL"), self._regions.read()])
        return sum_by(deltas, "region", "valid_from")

    def _scopes(self, region_deltas: DataFrame, days: list[date]) -> dict[date, Scope]:
        """Return the regions in scope at the end of each day, at most ``top_regions`` per day."""
        if self._config.top_regions is None:
            return dict.fromkeys(days)
        rank_window = Window.partitionBy("day").orderBy(
            F.desc("cnt"), F.asc_nulls_last("region")
        )
        top_regions = (
            region_deltas.withColumn("day", F.explode(F.lit(days)))
            .where("valid_from IS NULL OR valid_from <= day")
            .groupBy("day", "region")
            .agg(F.sum("placed_orders").alias("cnt"))
            .withColumn("place", F.row_number().over(rank_window))
            .where(f"place <= {self._config.top_regions} AND region IS NOT NULL")
            .collect()
        )
        return {
            day: [row.region for row in top_regions if row.day == day] for day in days
        }

    def _affected_customers(
        self, versions: DataFrame, scopes: dict[date, Scope]
    ) -> DataFrame:
        """Return, per day, customers whose orders changed or whose region entered or left scope."""
        affected = [
            versions.selectExpr(
                *MART_KEY, "explode(array(valid_from, valid_to)) AS day"
            )
        ]
        previous_scope = self._mart.notes["scope"]
        for day, scope in scopes.items():
            if scope_diff := set(previous_scope or ()) ^ set(scope or ()):
                orders = _filter_to_scope(
                    stack([versions, self._ledger.read()]), sorted(scope_diff)
                )
                affected.append(orders.select(*MART_KEY, F.lit(day).alias("day")))
            previous_scope = scope
        return stack(affected).dropna(subset=["region", "day"]).distinct()

    def _daily_totals(self, affected: DataFrame, versions: DataFrame) -> DataFrame:
        """Compute end-of-day totals for each affected customer and day."""
        customer_orders = self._ledger.read(matching=affected.select("user_id"))
        # Pre-aggregate each customer's unchanged orders to avoid merging them again for every day.
        unchanged = merge_totals(
            customer_orders.join(versions, "order_id", "left_anti")
        )
        history = join_null_safe(stack([versions, unchanged]), affected, MART_KEY)
        # Union in the affected keys so that a customer with no remaining orders still has a row.
        return merge_totals(stack([history.where(_VALID_ON_DAY), affected]), "day")

    def _apply(self, plan: Version) -> None:
        last_batch = _last_batch(plan)
        if self._ledger.has_applied(last_batch):
            return
        customers, orders, regions = (
            self._spark.read.parquet(f"{plan.path}/{name}")
            for name in ("customers", "orders", "regions")
        )
        daily_scopes = sorted(plan.properties["scopes"].items())
        for batch, (day, scope) in enumerate(
            daily_scopes, start=plan.properties["first_batch"]
        ):
            affected = customers.where(f"day = DATE '{day}'")
            updates = finalize_mart(_filter_to_scope(affected, scope), self._config)
            latest_day = max(day, self._mart.notes.get("latest_day", day))
            self._mart.upsert(
                updates, batch, removing=affected, scope=scope, latest_day=latest_day
            )

        current_orders = orders.where("valid_to IS NULL")
        self._regions.upsert(regions, last_batch)
        self._owners.upsert(current_orders, last_batch)
        self._ledger.upsert(
            current_orders, last_batch, removing=orders.where("valid_from IS NULL")
        )


def _last_batch(plan: Version) -> int:
    return plan.properties["first_batch"] + len(plan.properties["scopes"]) - 1


def _filter_to_scope(df: DataFrame, scope: Scope) -> DataFrame:
    return df if scope is None else df.where(F.col("region").isin(scope))
