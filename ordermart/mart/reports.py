"""The four standard reports built on the mart.

A report's mean cost is the unweighted mean of each mart row's cost per order, not total cost over
total orders. The mart has one row per user and region, so a user can appear in several groups.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DayTimeIntervalType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from ordermart.config import ORDER_SEGMENTS, Bands, ReportSettings
from ordermart.functions.numbers import ratio
from ordermart.functions.orders import cost_per_order, order_segment
from ordermart.functions.times import exact_seconds
from ordermart.mart.storage import (
    MART_SCHEMA,
    durations_as_seconds,
    seconds_as_durations,
)
from ordermart.sources.csv_files import write_result_csv
from ordermart.sources.schemas import schema_of
from ordermart.sources.scratch import materialize


def frequency_segments(mart: DataFrame, segments: Bands = ORDER_SEGMENTS) -> DataFrame:
    """Compute customer count, mean order count and mean cost per order by frequency segment."""
    return mart.groupBy(order_segment(segments=segments).alias("segment")).agg(
        F.count("user_id").alias("total_users"),
        F.avg("total_orders").alias("avg_orders"),
        F.avg(cost_per_order()).alias("avg_costs"),
    )


def top_customers(mart: DataFrame, min_orders: int = 3, k: int = 15) -> DataFrame:
    """Return the top ``k`` rows by average order cost among those with ``min_orders`` or more."""
    return (
        mart.where(F.col("total_orders") >= min_orders)
        .orderBy(*_order_by_cost_desc())
        .limit(k)
    )


def region_stats(mart: DataFrame) -> DataFrame:
    """Compute user and order counts, mean cost and usage ratios per region.

    The installment and promo ratios are shares of orders; the cancel ratio is a share of users.
    """
    # user_id is unique within a region, so a plain count avoids the extra count-distinct shuffle.
    user_count = F.count("user_id")
    order_count = F.sum("total_orders")
    return mart.groupBy("region").agg(
        user_count.alias("total_users"),
        order_count.alias("total_orders"),
        F.avg(cost_per_order()).alias("avg_costs_per_order"),
        ratio(F.sum("num_installment_orders"), order_count).alias("installments_ratio"),
        ratio(F.sum("num_orders_with_promo"), order_count).alias("promo_ratio"),
        ratio(F.sum("used_cancel"), user_count).alias("cancel_ratio"),
    )


def monthly_cohorts(mart: DataFrame, year: int = 2023) -> DataFrame:
    """Aggregate customers by first-order month in ``year``, including all their later orders."""
    # A range predicate is pushed down to the Parquet scan; year(first_order_ts) would not be.
    year_filter = (
        f"first_order_ts >= TIMESTAMP_NTZ '{year:04d}-01-01' "
        f"AND first_order_ts < TIMESTAMP_NTZ '{year + 1:04d}-01-01'"
    )
    user_count = F.count_distinct("user_id")
    lifetime_seconds = exact_seconds(F.col("lifetime"))
    return (
        mart.where(year_filter)
        .groupBy(F.month("first_order_ts").alias("month"))
        .agg(
            user_count.alias("total_users"),
            F.sum("total_orders").alias("total_orders"),
            F.avg(cost_per_order()).alias("avg_costs"),
            F.avg("avg_order_rating").alias("avg_rating"),
            ratio(F.sum("used_money_transfer"), user_count).alias(
                "money_transfer_ratio"
            ),
            ratio(F.sum(lifetime_seconds), F.count(lifetime_seconds)).alias(
                "avg_lifetime_seconds"
            ),
        )
    )


def mart_preview(mart: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return the first rows sorted by user and region, since file read order is not guaranteed."""
    return mart.orderBy(F.asc_nulls_last("user_id"), F.asc_nulls_last("region")).limit(
        num_rows
    )


@dataclass(frozen=True)
class Report:
    """A report definition: a transformation of the mart and the schema of its CSV export."""

    name: str
    compute: Callable[[DataFrame], DataFrame]
    schema: StructType
    cost_column: str
    sort_by: str | None = None

    def export(self, mart: DataFrame, location: str, **properties: Any) -> None:
        """Compute the report and overwrite its CSV export."""
        self._write(self.compute(mart), location, **properties)

    def run(self, mart: DataFrame, location: str) -> DataFrame:
        """Materialize the report, overwrite its CSV export and return the result."""
        result = materialize(self.compute(mart), self.name)
        self._write(result, location)
        return result

    def _write(self, result: DataFrame, location: str, **properties: Any) -> None:
        df = seconds_as_durations(result)
        write_result_csv(
            df.sort(self.sort_by) if self.sort_by else df, location, **properties
        )


FULL_MART = Report(
    "customer_feature_mart", lambda mart: mart, MART_SCHEMA, "avg_order_cost"
)
FREQUENCY_SEGMENTS = Report(
    "frequency_segments",
    frequency_segments,
    schema_of(
        segment=StringType(),
        total_users=LongType(),
        avg_orders=DoubleType(),
        avg_costs=DoubleType(),
    ),
    cost_column="avg_costs",
    sort_by="avg_orders",
)
TOP_CUSTOMERS = Report("top_customers", top_customers, MART_SCHEMA, "avg_order_cost")
REGION_STATS = Report(
    "region_stats",
    region_stats,
    schema_of(
        region=StringType(),
        total_users=LongType(),
        total_orders=LongType(),
        avg_costs_per_order=DoubleType(),
        installments_ratio=DoubleType(),
        promo_ratio=DoubleType(),
        cancel_ratio=DoubleType(),
    ),
    cost_column="avg_costs_per_order",
    sort_by="region",
)
MONTHLY_COHORTS = Report(
    "monthly_cohorts",
    monthly_cohorts,
    schema_of(
        month=IntegerType(),
        total_users=LongType(),
        total_orders=LongType(),
        avg_costs=DoubleType(),
        avg_rating=DoubleType(),
        money_transfer_ratio=DoubleType(),
        avg_lifetime=DayTimeIntervalType(),
    ),
    cost_column="avg_costs",
    sort_by="month",
)
PUBLISHED_REPORTS = (
    FULL_MART,
    FREQUENCY_SEGMENTS,
    TOP_CUSTOMERS,
    REGION_STATS,
    MONTHLY_COHORTS,
)


def build_standard_reports(
    settings: ReportSettings = ReportSettings(),
) -> dict[str, Report]:
    """Return the four standard reports configured with ``settings``, keyed by name."""
    compute_top_customers = partial(
        top_customers, min_orders=settings.min_orders, k=settings.k
    )
    reports = (
        FREQUENCY_SEGMENTS,
        replace(TOP_CUSTOMERS, compute=compute_top_customers),
        REGION_STATS,
        replace(MONTHLY_COHORTS, compute=partial(monthly_cohorts, year=settings.year)),
    )
    return {report.name: report for report in reports}


def unpivot_report(name: str, result: DataFrame) -> DataFrame:
    """Unpivot a report's numeric measures to long format so that all reports share one schema."""
    result = durations_as_seconds(result)
    if name == TOP_CUSTOMERS.name:
        # An unpartitioned window is safe here because the result is already limited to the top k.
        rank = F.row_number().over(Window.orderBy(*_order_by_cost_desc()))
        row_key = rank
        customer_cols = [F.col("user_id"), F.col("region")]
    else:
        row_key = F.col(result.columns[0])
        customer_cols = [F.lit(None).cast("string")] * 2
    measures = [
        field.name
        for field in result.schema[1:]
        if isinstance(field.dataType, NumericType)
    ]
    measure_map = F.map_from_arrays(
        F.lit(measures), F.array(*(F.col(c).cast("double") for c in measures))
    )
    df = result.select(row_key.cast("string"), measure_map, *customer_cols)
    return df.toDF("row_key", "cells", "user_id", "region").select(
        F.lit(name).alias("report"),
        "row_key",
        F.explode("cells").alias("measure", "value"),
        "user_id",
        "region",
    )


def _order_by_cost_desc() -> list[Column]:
    tiebreakers = (F.asc_nulls_last(name) for name in ("user_id", "region"))
    return [F.desc_nulls_first("avg_order_cost"), *tiebreakers]
