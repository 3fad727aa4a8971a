"""Audience selection for offers and group assignment for A/B tests."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.orders import is_delivered, order_segment
from ordermart.functions.times import date_of
from ordermart.mart.orders import group_by_order, with_buyer, with_rating
from ordermart.operators.frames import join_null_safe
from ordermart.operators.ordered import scan_groups
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Marketplace


def retarget_audience(
    tables: Marketplace,
    campaign_date: date,
    min_days: int = 30,
    max_days: int = 180,
    min_rating: float = 4,
) -> DataFrame:
    """Select single-order customers for retargeting.

    The order must have been delivered ``min_days`` to ``max_days`` before ``campaign_date`` and be
    unrated or rated at least ``min_rating``. Each row includes the order's most expensive product,
    on which to base the offer.
    """
    orders = with_buyer(tables.orders, tables.users).where("user_id IS NOT NULL")
    elapsed_days = F.date_diff(F.lit(campaign_date), date_of("order_delivered_ts"))
    candidate = F.when(
        is_delivered() & elapsed_days.between(min_days, max_days),
        F.struct(
            "region",
            "order_id",
            "order_status",
            elapsed_days.alias("days_since_delivery"),
        ),
    )
    candidates = (
        orders.groupBy("user_id")
        .agg(F.count("*").alias("orders"), F.any_value(candidate).alias("candidate"))
        .where("orders = 1 AND candidate IS NOT NULL")
        .select("user_id", "candidate.*")
    )
    is_satisfied = F.coalesce(F.col("avg_review_score") >= min_rating, F.lit(True))
    audience = materialize(
        with_rating(candidates, tables.reviews).where(is_satisfied), "audience"
    )

    items = tables.items.select("order_id", "product_id", "price").dropna()
    audience_items = join_null_safe(items, audience, ["order_id"], "left_semi")
    top_product = F.min(F.struct(-F.col("price"), "product_id"))["product_id"].alias(
        "product_id"
    )
    return audience.join(
        group_by_order(audience_items).agg(top_product), "order_id", "left"
    ).select("user_id", "region", "order_id", "days_since_delivery", "product_id")


def offer_test_split(customers: DataFrame, seed: int = 0) -> DataFrame:
    """Assign customers to balanced test and control arms, stratified by main region and segment.

    Uses a matched-pairs design: customers are sorted by spend, and a seeded hash assigns one of
    each adjacent pair to the test arm. Use a different ``seed`` for each trial.
    """
    strata_cols = ["main_region", "segment"]
    ranked = scan_groups(
        customers.select(
            "user_id",
            "main_region",
            order_segment().alias("segment"),
            "total_order_costs",
            F.xxhash64(F.lit(seed), "user_id").alias("lot"),
        ),
        strata_cols,
        ["total_order_costs", "lot", "user_id"],
        descending=True,
        sum_before={"place": F.lit(1)},
    )
    first_is_test = F.xxhash64(F.lit(seed), *strata_cols, F.expr("place div 2")) > 0
    arm = F.when(first_is_test == (F.col("place") % 2 == 0), "test").otherwise(
        "control"
    )
    return ranked.select("user_id", *strata_cols, arm.alias("arm"))
