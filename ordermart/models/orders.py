"""Order-level models: cancellation, delivery time, low rating and repeat purchase.

Each job splits its orders at a cutoff date, fits and stores a model on the earlier ones and scores
the later ones with the stored model. Each feature is computed from a single order, so nothing about
the scored orders can leak into training.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.customers.purchases import get_earliest_orders
from ordermart.fulfilment.delivery import (
    days_late,
    delivery_days,
    filter_valid_deliveries,
)
from ordermart.functions.numbers import flag
from ordermart.functions.orders import LOW_RATING, is_canceled, is_closed, is_delivered
from ordermart.functions.times import date_of, days
from ordermart.mart.orders import (
    group_by_order,
    get_dated_user_orders,
    payment_aggregates,
    with_buyer,
    with_rating,
)
from ordermart.models.linear import Features, StoredModel, fit_classifier, fit_regressor
from ordermart.operators.frames import join_null_safe
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Marketplace

_ORDER_FACT_COLUMNS = (
    "order_id",
    "region",
    "order_status",
    "order_purchase_ts",
    "order_delivered_ts",
    "order_estimated_delivery_dt",
)


def _log1p_sql(expr: str) -> str:
    return f"log1p(greatest({expr}, 0))"


def _clamp_sql(expr: str, lower: int, upper: int) -> str:
    return f"nvl2({expr}, least(greatest({expr}, {lower}), {upper}), NULL)"


CHECKOUT_FEATURES = Features(
    numbers={
        "goods": _log1p_sql("goods"),
        "delivery_charge": _log1p_sql("delivery_charge"),
        "units": _log1p_sql("units"),
        "promised_days": _log1p_sql(
            "date_diff(order_estimated_delivery_dt, date(order_purchase_ts))"
        ),
        "promo": "used_promo_in_order",
        "installments": "used_installments_in_order",
        "no_goods": "(goods > 0) IS NOT TRUE",
        "no_promise": "order_estimated_delivery_dt IS NULL",
    },
    categories={
        "region": "region",
        "lead_seller": "lead_seller",
        "first_payment": "first_payment_type",
        "plan_length": _clamp_sql("longest_plan", 1, 12),
        "time_of_day": "hour(order_purchase_ts) div 3",
        "month": "month(order_purchase_ts)",
    },
)
DELIVERY_FEATURES = CHECKOUT_FEATURES + Features(
    numbers={
        "delivery_days": _log1p_sql("delivery_days"),
        "days_late": _log1p_sql("days_late"),
    },
    categories={"days_late": _clamp_sql("days_late", 0, 8)},
)
POST_REVIEW_FEATURES = DELIVERY_FEATURES + Features(
    categories={
        "status": "order_status",
        "rating": _clamp_sql("floor(avg_review_score)", 1, 5),
    }
)


def enrich_orders(orders: DataFrame, tables: Marketplace) -> DataFrame:
    """Add the item, payment and delivery columns that the features are computed from."""
    item_sort_key = F.struct(F.isnull("order_item_id"), "order_item_id", "seller_id")
    item_stats = group_by_order(tables.items).agg(
        F.count("*").alias("units"),
        F.sum("price").alias("goods"),
        F.sum("delivery_cost").alias("delivery_charge"),
        F.min(item_sort_key)["seller_id"].alias("lead_seller"),
    )
    payment_stats = group_by_order(tables.payments).agg(
        *payment_aggregates(), F.max("payment_installments").alias("longest_plan")
    )
    return (
        orders.join(item_stats, "order_id", "left")
        .join(payment_stats, "order_id", "left")
        .withColumns({"delivery_days": delivery_days(), "days_late": days_late()})
    )


def cancellation_risk(
    tables: Marketplace, score_from: date, location: str
) -> DataFrame:
    """Predict the cancellation probability of each paid, closed order from checkout features."""
    closed_orders = _with_region(tables.orders.where(is_closed()), tables)
    paid_orders = enrich_orders(closed_orders, tables).where(
        "used_promo_in_order IS NOT NULL"
    )
    examples = paid_orders.withColumn("label", flag(is_canceled()))
    scored = _fit_and_score_orders(examples, CHECKOUT_FEATURES, score_from, location)
    return scored.select("order_id", "label", "probability")


def low_rating_risk(tables: Marketplace, score_from: date, location: str) -> DataFrame:
    """Predict the probability of a low rating for each delivered order, including unreviewed ones."""
    delivered_orders = _with_region(tables.orders.where(is_delivered()), tables)
    examples = with_rating(
        enrich_orders(delivered_orders, tables), tables.reviews
    ).withColumn("label", (F.col("avg_review_score") <= LOW_RATING).cast("int"))
    scored = _fit_and_score_orders(examples, DELIVERY_FEATURES, score_from, location)
    return scored.select("order_id", "label", "probability")


def repeat_purchase_chance(
    tables: Marketplace,
    score_from: date,
    score_before: date,
    location: str,
    within_days: int = 180,
) -> DataFrame:
    """Predict each new customer's repeat purchase probability from their first order.

    Another order within 24 hours is part of the same purchase and does not count as a repeat.
    """
    orders = materialize(
        get_dated_user_orders(tables).select("user_id", *_ORDER_FACT_COLUMNS), "orders"
    )
    first_orders = get_earliest_orders(
        orders.where(date_of("order_purchase_ts") < score_before), 1
    )
    first_orders = materialize(first_orders, "first-orders")

    first_order_times = first_orders.selectExpr(
        "user_id", "order_purchase_ts AS first_ts"
    )
    time_since_first = F.col("order_purchase_ts") - F.col("first_ts")
    repeat_customers = (
        join_null_safe(orders, first_order_times, ["user_id"])
        .where((time_since_first > days(1)) & (time_since_first <= days(within_days)))
        .groupBy("user_id")
        .agg(F.lit(1).alias("label"))
    )
    labelled = first_orders.join(repeat_customers, "user_id", "left").fillna(
        {"label": 0}
    )
    examples = with_rating(enrich_orders(labelled, tables), tables.reviews)
    scored = _fit_and_score_orders(examples, POST_REVIEW_FEATURES, score_from, location)
    return scored.selectExpr(
        "user_id", "order_id AS first_order_id", "label", "probability"
    )


def delivery_time_estimate(
    tables: Marketplace, score_from: date, location: str
) -> DataFrame:
    """Return each order's actual delivery days and the days predicted from checkout features.

    The target is log-transformed, so the model estimates the typical time rather than a mean
    inflated by outliers such as lost parcels. It trains only on orders delivered before
    ``score_from``.
    """
    deliveries = _with_region(filter_valid_deliveries(tables.orders), tables)
    examples = materialize(enrich_orders(deliveries, tables), "examples")
    train_df = examples.where(date_of("order_delivered_ts") < score_from)
    fit_regressor(train_df, CHECKOUT_FEATURES, "log1p(delivery_days)", location)

    scoring_df = examples.where(date_of("order_purchase_ts") >= score_from)
    scored = StoredModel(scoring_df.sparkSession, location).predict(
        scoring_df, "log_days"
    )
    return scored.selectExpr(
        "order_id",
        "delivery_days AS actual_days",
        "greatest(expm1(log_days), 0) AS predicted_days",
    )


def _with_region(orders: DataFrame, tables: Marketplace) -> DataFrame:
    return with_buyer(orders, tables.users, "left").select(*_ORDER_FACT_COLUMNS)


def _fit_and_score_orders(
    examples: DataFrame, features: Features, score_from: date, location: str
) -> DataFrame:
    examples = materialize(examples, "examples")
    purchase_date = date_of("order_purchase_ts")
    fit_classifier(
        examples.where(purchase_date < score_from), features, "label", location
    )
    model = StoredModel(examples.sparkSession, location)
    return model.predict(examples.where(purchase_date >= score_from), "probability")
