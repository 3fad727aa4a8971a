"""Detection of item price outliers relative to each product's median price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.quantiles import exact_quantiles
from ordermart.sources.scratch import materialize


def item_price_outliers(
    items: DataFrame, factor: int = 5, min_rows: int = 5
) -> DataFrame:
    """Return items priced more than ``factor`` times above or below their product's median.

    The exact median is computed over positive prices, for products with at least ``min_rows`` of them.
    """
    valid_items = items.where("product_id IS NOT NULL AND price > 0")
    medians = exact_quantiles(
        valid_items, ["product_id"], "price", {"median_price": 0.5}
    )
    # Materialize the medians so Spark knows their size and can choose a broadcast or shuffle join.
    medians = materialize(medians.where(F.col("value_count") >= min_rows), "medians")
    price = F.col("price")
    median = F.col("median_price")
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        items.join(medians, "product_id")
        .select(
            "order_id",
            "order_item_id",
            "product_id",
            "price",
            median.cast("double"),
            direction.alias("direction"),
        )
        .where("direction IS NOT NULL")
    )
