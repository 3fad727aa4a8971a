"""Snapshots of the mart as of past dates."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.concurrency import for_each_concurrently
from ordermart.config import DEFAULT_MART_CONFIG, MartConfig
from ordermart.functions.times import date_of
from ordermart.mart.customers import (
    top_regions_from_totals,
    finalize_mart,
    filter_to_regions,
    merge_totals,
    with_order_totals,
    paid_order_measures,
)
from ordermart.mart.orders import with_buyer
from ordermart.mart.storage import read_mart, write_mart
from ordermart.operators.frames import stack
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Marketplace
from ordermart.sources.versions import VersionedOutput


def quarter_starts(start_date: date, end_date: date) -> list[date]:
    """Return the quarter start dates between ``start_date`` and ``end_date``, inclusive."""
    years = range(start_date.year, end_date.year + 1)
    candidates = (date(year, month, 1) for year in years for month in (1, 4, 7, 10))
    return [day for day in candidates if start_date <= day <= end_date]


class MartSnapshots:
    """Point-in-time mart snapshots, each built from the orders purchased before its date.

    Each snapshot is a separate table that can be read and replaced independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        config: MartConfig = DEFAULT_MART_CONFIG,
    ):
        self._spark = spark
        self._location = location
        self._config = config

    def backfill(self, tables: Marketplace, dates: Sequence[date]) -> None:
        """Build those of the snapshots that are missing or were made with other settings."""
        self.rebuild(tables, [day for day in dates if not self.exists(day)])

    def rebuild(self, tables: Marketplace, dates: Sequence[date]) -> None:
        """Build or replace snapshots, reading the source tables once for all of them."""
        if not dates:
            return
        tables.verify()
        purchase_date = date_of("order_purchase_ts")
        first_seen = F.coalesce(
            *(F.when(purchase_date < day, day) for day in sorted(dates))
        )
        orders = with_buyer(
            tables.orders.where(purchase_date < max(dates)), tables.users
        )
        measures = paid_order_measures(tables, self._config)
        totals = with_order_totals(
            orders.withColumn("first_seen", first_seen), measures, self._config
        )
        period_totals = materialize(merge_totals(totals, "first_seen"), "periods")

        def build_snapshot(day: date) -> None:
            history = period_totals.where(F.col("first_seen") <= day)
            history = filter_to_regions(
                history, top_regions_from_totals(history, self._config), self._config
            )
            mart = finalize_mart(merge_totals(history), self._config)
            write_mart(mart, self._path(day), config=asdict(self._config))

        for_each_concurrently(build_snapshot, sorted(set(dates)))

    def exists(self, day: date) -> bool:
        """Return whether a complete snapshot with the current config exists for this date."""
        version = VersionedOutput(self._spark, self._path(day)).current()
        return version is not None and version.properties.get("config") == asdict(
            self._config
        )

    def read(self, *dates: date) -> DataFrame:
        """Read and union the snapshots for these dates, adding a ``snapshot_date`` column."""
        return stack(
            read_mart(self._spark, self._path(day)).select(
                F.lit(day).alias("snapshot_date"), "*"
            )
            for day in dates
        )

    def _path(self, day: date) -> str:
        return f"{self._location}/{day.isoformat()}"
