"""Exact frequent itemset mining for baskets of any size.

Uses Apriori (Agrawal and Srikant, 1994): only frequent itemsets are extended, one item at a time.
Unlike Spark ML's FP-growth, this can stop at a maximum size, so three identical baskets of 200
items do not produce 2**200 itemsets. A regular basket extends each itemset by at most one block of
items. Two optimizations handle the pair explosion in larger, *skewed* baskets without dropping or
truncating any:

* An itemset found in two baskets also occurs outside its largest one. Candidate generation
  therefore skips each itemset's largest skewed basket, and candidates from the other baskets are
  looked up in it afterwards. A single basket with a third of all rows thus takes linear work.
* Other skewed baskets use a salted join, which distributes their work across tasks.
"""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.blocks import find_skewed_keys, salted_join, with_block_counts
from ordermart.operators.frames import join_null_safe
from ordermart.sources.scratch import materialize


def item_columns(size: int) -> list[str]:
    """Return the column names for an itemset of the given size, in ascending item order."""
    return [f"item_{i}" for i in range(1, size + 1)]


def frequent_itemsets(
    basket_items: DataFrame, item_counts: DataFrame, min_baskets: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield itemsets found in at least ``min_baskets`` baskets, for sizes 2 to ``max_size``.

    ``basket_items`` holds distinct, non-null (``basket``, ``item``) pairs. ``item_counts`` holds
    each ``item`` and its support count, ``baskets``. Both are read repeatedly and should be
    materialized. One DataFrame is yielded per size, with the :func:`item_columns` and ``baskets``.
    """
    if min_baskets < 2:
        raise ValueError("a frequent set is in at least two baskets")
    filtered_items = _filter_frequent_items(basket_items, item_counts, min_baskets)
    occurrences = filtered_items.withColumnRenamed("item", "item_1")
    for size in range(2, max_size + 1):
        item_cols = item_columns(size)
        next_items = filtered_items.withColumnRenamed("item", item_cols[-1])
        candidates = _extend_itemsets(occurrences, next_items, item_cols)
        counts = _count_candidates(candidates, next_items, item_cols)
        frequent = materialize(
            counts.where(F.col("baskets") >= min_baskets), "itemsets"
        )
        yield frequent.select(*item_cols, "baskets")
        if size < max_size:
            occurrences = _find_occurrences(candidates, frequent, item_cols)


def _filter_frequent_items(
    basket_items: DataFrame, item_counts: DataFrame, min_baskets: int
) -> DataFrame:
    """Keep each basket's frequent items and add its salting block count, ``blocks``."""
    frequent_items = item_counts.where(F.col("baskets") >= min_baskets).select("item")
    filtered = basket_items.select("basket", "item").join(
        frequent_items, "item", "left_semi"
    )
    return materialize(
        with_block_counts(filtered, find_skewed_keys(basket_items, "basket"), "basket"),
        "members",
    )


def _extend_itemsets(
    occurrences: DataFrame, next_items: DataFrame, item_cols: list[str]
) -> DataFrame:
    """Extend itemsets with greater items, skipping each one's largest skewed basket (``spared``)."""
    *prefix, next_col = item_cols
    largest_basket = F.max_by("basket", F.struct("blocks", "basket")).alias("spared")
    skipped = occurrences.where("blocks > 1").groupBy(prefix).agg(largest_basket)
    to_extend = join_null_safe(occurrences, skipped, prefix, "left").where(
        "NOT basket <=> spared"
    )
    joined = salted_join(to_extend, next_items, "basket", deal_by=next_col)
    return joined.where(F.col(next_col) > F.col(prefix[-1]))


def _count_candidates(
    candidates: DataFrame, next_items: DataFrame, item_cols: list[str]
) -> DataFrame:
    """Count each candidate's support; ``blocks`` is non-null if its skipped basket contains it."""
    partial_counts = candidates.groupBy(*item_cols, "spared").agg(
        F.count("*").alias("baskets")
    )
    skewed_basket_items = next_items.where("blocks > 1").withColumnRenamed(
        "basket", "spared"
    )
    joined = join_null_safe(
        partial_counts, skewed_basket_items, ["spared", item_cols[-1]], "left"
    )
    return joined.withColumn("baskets", F.expr("baskets + int(blocks IS NOT NULL)"))


def _find_occurrences(
    candidates: DataFrame, frequent: DataFrame, item_cols: list[str]
) -> DataFrame:
    """Return one row per frequent itemset and basket that contains it."""
    in_expanded = join_null_safe(
        candidates, frequent.select(item_cols), item_cols, "left_semi"
    )
    in_skipped = frequent.where("blocks IS NOT NULL").withColumnRenamed(
        "spared", "basket"
    )
    columns = ["basket", "blocks", *item_cols]
    return materialize(
        in_expanded.select(columns).union(in_skipped.select(columns)), "occurrences"
    )
