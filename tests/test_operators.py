"""Compare the generic operators with brute-force results on skewed input with one hot key."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermart.operators import blocks, screening
from ordermart.operators.frames import join_null_safe, create_small_df
from ordermart.operators.graph import connected_components, pagerank
from ordermart.operators.ordered import MIN_SLICE_ROWS_SETTING, scan_groups
from ordermart.operators.quantiles import exact_quantiles
from ordermart.products.baskets import Baskets
from ordermart.session import session_settings
from tests.support import (
    SMALL_SKEW_THRESHOLDS,
    assert_same_rows,
    exact_pagerank,
    get_physical_plan,
    collect_tuples,
)

SMALL_SLICE_SETTINGS = {MIN_SLICE_ROWS_SETTING: "3"}


def skewed_rows(num_rows: int = 400) -> list[tuple]:
    """Generate (group, position, value) rows with a hot null key and a long run of null values."""
    rng = random.Random(3)
    return [
        (
            rng.choice([None, None, None, "", "warm", f"g{rng.randrange(40)}"]),
            position or None,
            (
                None
                if 100 < position < 250
                else rng.choice([None, -2, 0, 7, rng.randrange(500)])
            ),
        )
        for position in rng.sample(range(num_rows), num_rows)
    ]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("session", [{}, SMALL_SLICE_SETTINGS], ids=["whole", "sliced"])
def test_scan_groups(spark, descending, session):
    rows = skewed_rows()
    value = F.col("value")
    with session_settings(spark, session):
        scanned_df = scan_groups(
            create_small_df(spark, rows, "name string, position int, value int"),
            ["name"],
            ["position"],
            descending=descending,
            sum_before={"before": value},
            sum_overall={"overall": value},
            last_before={"previous": value},
        )
    assert ("BroadcastHashJoin" in get_physical_plan(scanned_df)) == bool(session)

    expected = []
    for group in {row[0] for row in rows}:
        group_rows = [row for row in rows if row[0] == group]
        group_rows.sort(key=lambda row: row[1] or 0, reverse=descending)
        for i, row in enumerate(group_rows):
            preceding = [other[2] for other in group_rows[:i] if other[2] is not None]
            group_total = sum(other[2] or 0 for other in group_rows)
            expected.append(
                (
                    *row,
                    sum(preceding),
                    group_total,
                    preceding[-1] if preceding else None,
                )
            )
    assert_same_rows(collect_tuples(scanned_df), expected)


def test_scan_groups_splits_hot_key_across_partitions(spark):
    df = spark.range(200_000).selectExpr("'hot' AS name", "id")
    settings = {
        MIN_SLICE_ROWS_SETTING: "1000",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        scanned_df = scan_groups(df, ["name"], ["id"], sum_before={"place": F.lit(1)})
        partition_stats_df = scanned_df.groupBy(
            F.spark_partition_id().alias("task")
        ).agg(F.count("*").alias("rows"), F.expr("count_if(place != id) AS wrong"))
        row_counts, mismatch_counts = zip(
            *collect_tuples(partition_stats_df, "rows", "wrong")
        )
    assert (sum(row_counts), sum(mismatch_counts)) == (200_000, 0)
    assert max(row_counts) < 200_000 / 6


def test_scan_groups_supports_thousands_of_shuffle_partitions(spark):
    df = spark.range(60_000, numPartitions=2).selectExpr("'hot' AS name", "id")
    with session_settings(
        spark, {**SMALL_SLICE_SETTINGS, "spark.sql.shuffle.partitions": "4000"}
    ):
        scanned_df = scan_groups(df, ["name"], ["id"], sum_before={"place": F.lit(1)})
        assert scanned_df.where("place = id").count() == 60_000


def test_null_safe_join_between_aggregations_uses_skew_join(spark):
    df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "xxhash64(id) AS value"
    )
    with session_settings(spark, SMALL_SKEW_THRESHOLDS):
        min_df = df.groupBy("key").agg(F.min("value").alias("least"))
        joined_df = (
            join_null_safe(df, min_df, ["key"])
            .where("value > least")
            .groupBy("key")
            .count()
        )
        assert sum(count for _, count in joined_df.collect()) == 300_000 - 5000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "interpolate, method", [(True, "linear"), (False, "inverted_cdf")]
)
def test_exact_quantiles(spark, interpolate, method):
    rows = skewed_rows()
    probabilities = {
        "least": 0,
        "low": 0.125,
        "median": 0.5,
        "high": 0.75,
        "greatest": 1,
    }
    with session_settings(spark, SMALL_SLICE_SETTINGS):
        quantiles_df = exact_quantiles(
            create_small_df(spark, rows, "name string, position int, value double"),
            ["name"],
            "value",
            probabilities,
            interpolate=interpolate,
            sums={"total": F.col("value")},
        )
    groups = defaultdict(list)
    for group, _, value in rows:
        if value is not None:
            groups[group].append(float(value))
    expected = [
        (
            group,
            len(values),
            sum(values),
            *np.quantile(values, list(probabilities.values()), method=method).tolist(),
        )
        for group, values in groups.items()
    ]
    assert_same_rows(collect_tuples(quantiles_df), expected)


def test_exact_quantiles_rejects_out_of_range_probability(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(
            spark.range(3).selectExpr("id", "1 AS name"), ["name"], "id", {"p90": 90}
        )


@pytest.mark.parametrize("min_baskets", [2, 4])
def test_frequent_itemsets_with_several_bulk_baskets(spark, monkeypatch, min_baskets):
    monkeypatch.setattr(blocks, "BLOCK_ROWS", 4)
    rng = random.Random(5)
    sizes = [24, 12, 12, 9, 5, *(rng.randint(1, 4) for _ in range(60))]
    baskets = [sorted({0, *rng.sample(range(24), size)}) for size in sizes]
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemset_dfs = Baskets(
        create_small_df(spark, rows, "basket int, item int")
    ).itemsets(min_baskets, 4)
    for size, itemset_df in enumerate(itemset_dfs, start=2):
        counts = Counter(
            items for basket in baskets for items in combinations(basket, size)
        )
        expected = [
            (*items, count) for items, count in counts.items() if count >= min_baskets
        ]
        assert expected
        assert_same_rows(collect_tuples(itemset_df), expected)


def test_oversized_basket_is_counted_without_pair_explosion(spark):
    """A 200,000-item basket has 20 billion pairs, so enumerating them would hang this test."""
    oversized_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(200_000).selectExpr(
        "id div 2 AS basket", "id AS item"
    )
    pairs_df = Baskets(oversized_basket_df.union(two_item_baskets_df)).pairs()
    valid_pairs_df = pairs_df.where("a % 2 = 0 AND b = a + 1 AND together = 2")
    assert pairs_df.count() == valid_pairs_df.count() == 100_000


def test_connected_components_on_long_chain_star_and_cycle(spark):
    node_ids = random.Random(2).sample(range(1000), 420)
    chain = node_ids[:260]
    star = node_ids[260:400]
    cycle = node_ids[400:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], leaf) for leaf in star[1:]),
        *zip(cycle, cycle[1:] + cycle[:1]),
        (cycle[1], cycle[0]),
        (cycle[3], cycle[3]),
    ]
    components_df = connected_components(create_small_df(spark, edges, "a int, b int"))
    expected = [(node, min(nodes)) for nodes in (chain, star, cycle) for node in nodes]
    assert_same_rows(collect_tuples(components_df), expected)


def test_pagerank_on_star_chain_and_isolated_edge(spark):
    rng = random.Random(4)
    edges = [
        *((0, leaf, rng.choice([2, 3, 500])) for leaf in range(1, 150)),
        *((node, node + 1, 2) for node in range(149, 220)),
        (300, 301, 9),
    ]
    actual = collect_tuples(
        pagerank(create_small_df(spark, edges, "a int, b int, weight int"))
    )
    expected = exact_pagerank(edges)
    assert {node: degree for node, degree, _ in actual} == Counter(
        n for e in edges for n in e[:2]
    )
    assert {node: score for node, _, score in actual} == pytest.approx(
        expected, rel=5e-4
    )
    assert sum(score for *_, score in actual) == pytest.approx(1, abs=1e-9)


@pytest.mark.parametrize("words", [1, 1 << 20])
def test_sparse_left_join_is_exact_regardless_of_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr(screening, "_WORDS", words)
    left_df = spark.range(600).selectExpr("nullif(id % 300, 0) AS key", "id")
    right_df = spark.range(40).selectExpr(
        "int(nullif(id % 30 * 11, 0)) AS key", "id AS partner"
    )
    assert_same_rows(
        collect_tuples(screening.left_join_sparse(left_df, right_df, "key")),
        collect_tuples(join_null_safe(left_df, right_df, ["key"], "left")),
    )
