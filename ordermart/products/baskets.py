"""Market basket analysis. A basket is the set of products in one delivered order."""

import math
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import ratio
from ordermart.functions.orders import is_delivered
from ordermart.operators.frames import join_null_safe, stack
from ordermart.operators.graph import connected_components, pagerank
from ordermart.operators.itemsets import frequent_itemsets, item_columns
from ordermart.sources.scratch import materialize
from ordermart.sources.tables import Marketplace


class Baskets:
    """Distinct (``basket``, ``item``) pairs, materialized once and reused across aggregations."""

    def __init__(self, basket_items: DataFrame):
        self.contents = materialize(basket_items, "baskets")

    @cached_property
    def count(self) -> int:
        """The number of baskets."""
        return self.contents.select("basket").distinct().count()

    @cached_property
    def item_counts(self) -> DataFrame:
        """The number of ``baskets`` containing each ``item``."""
        counts = self.contents.groupBy("item").agg(F.count("*").alias("baskets"))
        return materialize(counts, "items")

    def itemsets(self, min_baskets: int, max_size: int) -> list[DataFrame]:
        """Return frequent itemsets of each size from 2 up; see :func:`frequent_itemsets`."""
        return list(
            frequent_itemsets(self.contents, self.item_counts, min_baskets, max_size)
        )

    def pairs(self, min_baskets: int = 2) -> DataFrame:
        """Return item pairs ``a`` < ``b`` with their co-occurrence count in ``together``."""
        (pairs,) = self.itemsets(min_baskets, max_size=2)
        return pairs.toDF("a", "b", "together")

    def pairs_with_counts(self, min_baskets: int = 2) -> DataFrame:
        """Return :meth:`pairs` with each item's basket count in ``with_a`` and ``with_b``."""
        return (
            self.pairs(min_baskets)
            .join(self.item_counts.toDF("a", "with_a"), "a")
            .join(self.item_counts.toDF("b", "with_b"), "b")
        )


def delivered_baskets(tables: Marketplace) -> Baskets:
    """Build baskets from delivered orders, deduplicating the products within each order."""
    products = tables.items.select("order_id", "product_id").dropna().distinct()
    delivered = products.join(
        tables.orders.where(is_delivered()), "order_id", "left_semi"
    )
    return Baskets(delivered.toDF("basket", "item"))


def product_pair_affinity(baskets: Baskets, min_baskets: int = 2) -> DataFrame:
    """Return frequent product pairs with their lift and confidence in both directions."""
    return baskets.pairs_with_counts(min_baskets).selectExpr(
        "a AS product_a",
        "b AS product_b",
        "together AS pair_orders",
        "with_a AS orders_a",
        "with_b AS orders_b",
        "together / with_a AS confidence_a_to_b",
        "together / with_b AS confidence_b_to_a",
        f"double(together) * {baskets.count} / (double(with_a) * with_b) AS lift",
    )


def frequent_bundles(
    baskets: Baskets,
    max_size: int = 4,
    min_baskets: int = 3,
    inverse_min_support: int = 5000,
) -> DataFrame:
    """Return sets of two to ``max_size`` products that meet both the minimum count and support."""
    threshold = max(min_baskets, math.ceil(baskets.count / inverse_min_support))
    return stack(
        itemsets.select(
            F.concat_ws(",", *item_columns(size)).alias("bundle"),
            F.lit(size).alias("bundle_size"),
            F.col("baskets").alias("orders"),
            ratio("baskets", F.lit(baskets.count)).alias("support"),
        )
        for size, itemsets in enumerate(baskets.itemsets(threshold, max_size), start=2)
    )


def product_bundle_groups(baskets: Baskets, min_jaccard_percent: int = 10) -> DataFrame:
    """Assign each product to its connected component in the co-purchase graph.

    Two products share an edge if they co-occur in at least two baskets and the Jaccard similarity
    of their basket sets is at least ``min_jaccard_percent`` percent.
    """
    union_count = F.expr("with_a + with_b - together")
    edges = baskets.pairs_with_counts().where(
        F.col("together") * 100 >= union_count * min_jaccard_percent
    )
    components = connected_components(materialize(edges.select("a", "b"), "links"))
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    groups = join_null_safe(components, sizes, ["component"]).withColumnRenamed(
        "node", "item"
    )
    return baskets.item_counts.join(groups, "item", "left").selectExpr(
        "item AS product_id",
        "coalesce(component, item) AS group_id",
        "coalesce(size, 1) AS group_size",
    )


def product_centrality(baskets: Baskets) -> DataFrame:
    """Compute each product's weighted PageRank in the graph of repeated co-purchases."""
    edges = baskets.pairs().withColumnRenamed("together", "weight")
    return pagerank(edges).withColumnRenamed("node", "product_id")
