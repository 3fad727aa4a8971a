"""Row-level diff between two versions of the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.mart.customers import MART_KEY

COMPARED_COLUMNS = (
    "first_order_ts",
    "last_order_ts",
    "total_orders",
    "num_canceled_orders",
    "total_order_costs",
    "used_money_transfer",
)


def mart_version_diff(
    old_df: DataFrame,
    new_df: DataFrame,
    compare_cols: tuple[str, ...] = COMPARED_COLUMNS,
) -> DataFrame:
    """Return customers that were added, removed or changed in any of ``compare_cols``."""
    join_condition = F.expr(
        " AND ".join(f"old.{key} <=> new.{key}" for key in MART_KEY)
    )
    joined = old_df.selectExpr("struct(*) AS old").join(
        new_df.selectExpr("struct(*) AS new"), join_condition, "full"
    )
    diff_sql = ", ".join(
        f"if(old.{name} <=> new.{name}, NULL, '{name}')" for name in compare_cols
    )
    return (
        joined.withColumn("differences", F.expr(f"concat_ws(',', {diff_sql})"))
        .withColumn(
            "change_kind",
            F.when(F.isnull("old"), "added")
            .when(F.isnull("new"), "removed")
            .when(F.col("differences") != "", "changed"),
        )
        .where("change_kind IS NOT NULL")
        .selectExpr(
            *(f"coalesce(new.{key}, old.{key}) AS {key}" for key in MART_KEY),
            "change_kind",
            "if(change_kind = 'changed', differences, NULL) AS changed_columns",
            "old.total_orders AS old_orders",
            "new.total_orders AS new_orders",
            "old.total_order_costs AS old_costs",
            "new.total_order_costs AS new_costs",
        )
    )
