"""Score and rank the mart's customers by value without a single-partition sort."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import ratio
from ordermart.functions.times import epoch_seconds
from ordermart.mart.breakdowns import filter_identified_users
from ordermart.operators.frames import join_null_safe, overall
from ordermart.operators.ordered import scan_groups
from ordermart.operators.quantiles import exact_quantiles
from ordermart.sources.scratch import materialize

_QUINTILES = {"first": 0.2, "second": 0.4, "third": 0.6, "fourth": 0.8}


def rfm_scores(mart: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary scores from 1 to 5; ties get the same score.

    A score is 1 plus the number of exact quintile thresholds the value exceeds. Only twelve
    thresholds need to be computed, and scoring the customers requires no shuffle.
    """
    # Expressed as microseconds, order counts and cents, all three fit losslessly in a long column.
    measures = {
        "recency": epoch_seconds("last_order_ts") * 1_000_000,
        "frequency": F.col("total_orders"),
        "monetary": F.col("total_order_costs") * 100,
    }
    measure_cols = (value.cast("long").alias(name) for name, value in measures.items())
    valid_users = filter_identified_users(mart).where("last_order_ts IS NOT NULL")
    customers = materialize(
        valid_users.select("user_id", "region", *measure_cols), "customers"
    )

    values = customers.unpivot([], list(measures), "measure", "value")
    quintiles = exact_quantiles(
        values, ["measure"], "value", _QUINTILES, interpolate=False
    )
    thresholds = F.array(*_QUINTILES).cast("array<bigint>")
    thresholds_by_measure = F.map_from_entries(
        F.collect_list(F.struct("measure", thresholds))
    )
    score_exprs = (
        f"1 + size(filter(quintiles['{name}'], quintile -> quintile < {name})) AS {name}_score"
        for name in measures
    )
    return (
        customers.withColumn("quintiles", overall(quintiles, thresholds_by_measure))
        .selectExpr("user_id", "region", *score_exprs)
        .withColumn(
            "rfm_code",
            F.format_string("%d%d%d", *(f"{name}_score" for name in measures)),
        )
    )


def customer_value_concentration(mart: DataFrame) -> DataFrame:
    """Compute each paying customer's rank, cumulative revenue share and ABC class by region.

    Class A customers account for the first 80% of revenue and class B for the next 15%.
    """
    group_cols = ["region", "total_order_costs"]
    paying_users = filter_identified_users(mart).where("total_order_costs > 0")
    customers = materialize(paying_users.select("user_id", *group_cols), "customers")
    spend_levels = scan_groups(
        customers.groupBy(group_cols).agg(
            F.count("*").alias("customers"),
            F.sum("total_order_costs").alias("spending"),
        ),
        ["region"],
        ["total_order_costs"],
        descending=True,
        sum_before={
            "customers_above": F.col("customers"),
            "spending_above": F.col("spending"),
        },
        sum_overall={"revenue": F.col("spending")},
    )
    classified_levels = spend_levels.select(
        *group_cols,
        F.expr("customers_above + 1 AS spend_rank"),
        ratio(F.expr("spending_above + spending"), "revenue").alias("cumulative_share"),
        F.when(F.expr("spending_above < 0.80 * revenue"), "A")
        .when(F.expr("spending_above < 0.95 * revenue"), "B")
        .otherwise("C")
        .alias("value_class"),
    )
    return join_null_safe(customers, classified_levels, group_cols)
