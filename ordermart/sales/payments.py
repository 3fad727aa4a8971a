"""Payment method and installment plan analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.config import Bands
from ordermart.functions.numbers import band_label, ratio
from ordermart.functions.orders import is_canceled, is_delivered, payment_sort_key
from ordermart.mart.orders import group_by_order, item_totals, with_buyer
from ordermart.operators.frames import overall
from ordermart.operators.ordered import scan_groups
from ordermart.operators.quantiles import exact_quantiles
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Marketplace

PAID_IN_FULL = "full"
PLAN_BANDS = Bands(
    upper_bounds=(1, 3, 6, 12), labels=(PAID_IN_FULL, "2-3", "4-6", "7-12", "13+")
)


def payment_paths(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Count orders by their sequence of payment types, e.g. ``card > promo``.

    Consecutive payments of the same type are collapsed before collecting, so the array for each
    order is bounded by its path length rather than its number of payments.
    """
    steps = (
        payments.where("order_id IS NOT NULL")
        .groupBy("order_id", "payment_sequential", "payment_type")
        .agg(F.max("payment_installments").alias("installments"))
        .select("order_id", payment_sort_key().alias("position"), "installments")
    )
    label = F.coalesce("position.payment_type", F.lit("?"))
    steps = scan_groups(
        steps, ["order_id"], ["position"], last_before={"previous": label}
    )
    step = F.struct("position", label.alias("label"))
    type_change = F.when(~label.eqNullSafe(F.col("previous")), step)
    paths = steps.groupBy("order_id").agg(
        F.array_join(F.sort_array(F.collect_list(type_change))["label"], " > ").alias(
            "payment_path"
        ),
        F.max("installments").alias("installments"),
    )
    path_counts = materialize(
        paths.join(orders, "order_id")
        .groupBy("payment_path")
        .agg(
            F.count("*").alias("orders"),
            F.count_if(F.col("installments") > 1).alias("installment_orders"),
            F.count_if(is_canceled()).alias("canceled_orders"),
        ),
        "paths",
    )
    return path_counts.select(
        "payment_path",
        "orders",
        ratio("orders", overall(path_counts, F.sum("orders"))).alias("share"),
        "installment_orders",
        "canceled_orders",
    )


def installment_cost_comparison(tables: Marketplace) -> DataFrame:
    """Compute the mean and exact median order cost per region and installment plan band."""
    plans = group_by_order(tables.payments).agg(
        band_label(F.max("payment_installments"), PLAN_BANDS).alias("plan_band")
    )
    orders = (
        with_buyer(tables.orders.where(is_delivered()), tables.users, "left")
        .join(item_totals(tables.items), "order_id")
        .join(plans, "order_id")
    )
    band_stats = exact_quantiles(
        orders,
        ["region", "plan_band"],
        "total_price",
        {"median_cost": 0.5},
        sums={"revenue": F.col("total_price")},
    ).withColumn("avg_cost", ratio("revenue", "value_count"))
    # After aggregation, each region's window partition has only one row per band.
    paid_in_full_cost = F.max(
        F.when(F.col("plan_band") == PAID_IN_FULL, F.col("avg_cost"))
    )
    return band_stats.select(
        "region",
        "plan_band",
        F.col("value_count").alias("orders"),
        "avg_cost",
        F.col("median_cost").cast("double"),
        ratio("avg_cost", paid_in_full_cost.over(Window.partitionBy("region"))).alias(
            "times_full"
        ),
    )
