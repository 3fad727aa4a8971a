"""Tests that approximate and randomized results match exact values within their error bounds."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from statistics import fmean, pstdev

import pytest

from ordermart.customers.audiences import offer_test_split
from ordermart.estimates import orders
from ordermart.estimates.bootstrap import region_cost_intervals
from ordermart.estimates.customers import (
    approx_customer_overlap,
    approx_distinct_customers,
    build_customer_sketches,
)
from ordermart.operators.frames import create_small_df
from tests.support import (
    exact_pagerank,
    collect_rows,
    parametrize_queries,
    select,
    collect_tuples,
)

FROM_DATED_CUSTOMER_ORDERS = (
    "FROM placed_orders WHERE user_id IS NOT NULL AND order_purchase_ts IS NOT NULL"
)


@parametrize_queries("approx_distinct_customers", "sf0.1", "messy")
def test_distinct_customer_counts_are_within_tolerance_at_every_cube_level(result):
    expected_rows = select(
        f"""SELECT region, month, count(*), count(DISTINCT user_id)
        FROM (SELECT *, date_trunc('month', order_purchase_ts)::DATE AS month {FROM_DATED_CUSTOMER_ORDERS})
        WHERE region IS NOT NULL GROUP BY CUBE (region, month)""",
        result.data_dir,
    )
    actual_by_key = {(row["region"], row["purchase_month"]): row for row in result.rows}
    assert len(result.rows) == len(expected_rows)
    for region, month, order_count, user_count in expected_rows:
        assert actual_by_key[region, month]["orders"] == order_count
        assert abs(actual_by_key[region, month]["approx_users"] - user_count) <= max(
            0.05 * user_count, 2
        )


@parametrize_queries("approx_customer_overlap", "sf0.1", "messy")
def test_customer_overlap_is_within_tolerance_for_every_quarter_pair(result):
    users_by_quarter = defaultdict(set)
    sql = f"SELECT date_trunc('quarter', order_purchase_ts)::DATE, user_id {FROM_DATED_CUSTOMER_ORDERS}"
    for quarter, user_id in select(sql, result.data_dir):
        users_by_quarter[quarter].add(user_id)
    pairs = [(row["quarter_a"], row["quarter_b"]) for row in result.rows]
    assert sorted(pairs) == list(combinations(sorted(users_by_quarter), 2))
    for row, (a, b) in zip(result.rows, pairs):
        assert_overlap(
            row,
            len(users_by_quarter[a] | users_by_quarter[b]),
            len(users_by_quarter[a] & users_by_quarter[b]),
        )


def assert_overlap(row: dict, either: int, both: int) -> None:
    assert abs(row["approx_either"] - either) <= 0.05 * either + 2
    assert abs(row["approx_both"] - both) <= 0.1 * both + 0.003 * either + 1


def test_sketch_error_and_size_are_bounded_for_one_million_users(spark):
    def make_quarter_orders(start_id: int, end_id: int, quarter_start: str):
        return spark.range(start_id, end_id).selectExpr(
            "string(id) AS user_id",
            "'North' AS region",
            f"TIMESTAMP_NTZ '{quarter_start}' AS order_purchase_ts",
        )

    orders_df = make_quarter_orders(0, 520_000, "2023-01-01").union(
        make_quarter_orders(490_000, 1_000_000, "2023-10-01")
    )
    (overlap,) = collect_rows(approx_customer_overlap(orders_df))
    assert_overlap(overlap, either=1_000_000, both=30_000)
    sketches_df = build_customer_sketches(orders_df)
    assert (
        max(len(sketch) for (sketch,) in collect_tuples(sketches_df, "sketch")) < 17_000
    )
    estimates = collect_tuples(approx_distinct_customers(sketches_df), "approx_users")
    assert max(estimates)[0] == pytest.approx(1_000_000, rel=0.05)


@parametrize_queries("approx_order_cost_quantiles", "sf0.1", "messy")
def test_cost_quantiles_are_observed_values_within_rank_tolerance(result):
    costs_by_region = dict(
        select(
            """SELECT region, list(total_price ORDER BY total_price)
            FROM placed_orders JOIN delivered_order_cost USING (order_id)
            WHERE total_price IS NOT NULL GROUP BY region""",
            result.data_dir,
            uses="placed_orders, delivered_order_cost",
        )
    )
    assert Counter((row["region"], row["quantile_pct"]) for row in result.rows) == {
        (region, percentile): 1
        for region in costs_by_region
        for percentile in (25, 50, 75, 90, 99)
    }
    for row in result.rows:
        sorted_costs = costs_by_region[row["region"]]
        approx_cost = row["approx_cost"]
        min_rank = bisect_left(sorted_costs, approx_cost) + 1
        max_rank = bisect_right(sorted_costs, approx_cost)
        target_rank = len(sorted_costs) * row["quantile_pct"] / 100
        tolerance = 0.005 * len(sorted_costs) + 1
        assert row["orders"] == len(sorted_costs)
        assert (
            min_rank <= max_rank
            and min_rank - tolerance <= target_rank <= max_rank + tolerance
        )


@parametrize_queries("approx_best_sellers", "sf0.1", "messy")
def test_best_sellers_match_exact_counts(result):
    sql = "SELECT product_id FROM order_items WHERE product_id IS NOT NULL"
    units = Counter(product for (product,) in select(sql, result.data_dir))
    expected = {
        (product, n, units.total())
        for product, n in units.items()
        if n * 500 >= units.total()
    }
    assert sorted(tuple(row.values()) for row in result.rows) == sorted(expected)


def test_best_sellers_exclude_false_positives_from_hash_collisions(spark, monkeypatch):
    monkeypatch.setattr(orders, "_COUNTERS", 2)
    products = ["hit"] * 10 + ["near miss"] * 9 + [f"p{i}" for i in range(81)] + [None]
    items_df = create_small_df(
        spark, [(product,) for product in products], "product_id string"
    )
    assert collect_tuples(orders.best_sellers(items_df, at_least_one_in=10)) == [
        ("hit", 10, 100)
    ]


def assert_interval(row: dict, values: list[float]) -> None:
    mean = fmean(values)
    std_error = pstdev(values) / math.sqrt(len(values))
    assert row["mart_rows"] == len(values)
    assert row["avg_costs_per_order"] == pytest.approx(mean, rel=1e-9)
    assert row["std_error"] >= 0 and row["ci_low"] <= row["ci_high"]
    if len(values) >= 100:
        assert row["std_error"] == pytest.approx(std_error, rel=0.2)
        point_estimate = row["avg_costs_per_order"]
        for margin in (point_estimate - row["ci_low"], row["ci_high"] - point_estimate):
            assert 0.8 * std_error <= margin <= 3.5 * std_error


@parametrize_queries("region_cost_intervals", "sf0.1", "messy", "example")
def test_bootstrap_intervals_are_consistent_with_standard_error(result):
    sql = "SELECT region, list(cost_per_order) FROM segmented_mart GROUP BY region"
    costs_by_region = dict(select(sql, result.data_dir, uses="segmented_mart"))
    assert sorted(row["region"] for row in result.rows) == sorted(costs_by_region)
    for row in result.rows:
        assert_interval(row, costs_by_region[row["region"]])


def test_bootstrap_intervals_handle_edge_cases_regardless_of_row_order(spark):
    costs_by_region = {
        "all alike": [10] * 300,
        "one whale": [10] * 299 + [1_000_000],
        "alone": [7],
    }
    costs_by_region["one typing error"] = [10] * 299 + [9 * 10**15]
    rows = [
        (f"u{i}", region, cost)
        for region in costs_by_region
        for i, cost in enumerate(costs_by_region[region])
    ]
    mart = create_small_df(
        spark, rows, "user_id string, region string, cost bigint"
    ).selectExpr(
        "*", "CAST(cost AS decimal(18,2)) AS total_order_costs", "3L AS total_orders"
    )
    intervals_df = region_cost_intervals(mart)
    for row in collect_rows(intervals_df):
        assert_interval(row, [cost / 3 for cost in costs_by_region[row["region"]]])
    assert collect_tuples(region_cost_intervals(mart.repartition(3))) == collect_tuples(
        intervals_df
    )


@parametrize_queries("offer_test_split", "sf0.1", "messy")
def test_experiment_arms_are_balanced_in_size_and_spend(result):
    users = select(
        """SELECT user_id, main_region, total_orders, total_order_costs::DOUBLE
        FROM person_feature_rollup""",
        result.data_dir,
        uses="person_feature_rollup",
    )
    assignments = {row["user_id"]: row for row in result.rows}
    assert len(result.rows) == len(users)
    segments = ["1 заказ", "2-5 заказов", "6-10 заказов", "11 и более заказов"]
    strata = defaultdict(lambda: {"test": [], "control": []})
    for user_id, region, order_count, spend in users:
        stratum = (region, segments[bisect_left([1, 5, 10], order_count)])
        assert (
            assignments[user_id]["main_region"],
            assignments[user_id]["segment"],
        ) == stratum
        strata[stratum][assignments[user_id]["arm"]].append(spend)
    for test_spend, control_spend in (arms.values() for arms in strata.values()):
        pooled_spend = test_spend + control_spend
        assert abs(len(test_spend) - len(control_spend)) <= 1
        if len(pooled_spend) >= 200:
            tolerance = 8 * pstdev(pooled_spend) / math.sqrt(len(pooled_spend))
            assert abs(fmean(test_spend) - fmean(control_spend)) <= tolerance


def test_arm_assignment_depends_on_seed_not_row_order(spark):
    rows = [(f"u{i}", "North", 1, i // 10) for i in range(400)]
    schema = (
        "user_id string, main_region string, total_orders int, total_order_costs int"
    )

    def assign_arms(users: list[tuple], seed: int) -> set[tuple]:
        assignments_df = offer_test_split(create_small_df(spark, users, schema), seed)
        return set(collect_tuples(assignments_df, "user_id", "arm"))

    baseline = assign_arms(rows, seed=1)
    assert assign_arms(random.Random(0).sample(rows, len(rows)), seed=1) == baseline
    assert 140 < len(baseline & assign_arms(rows, seed=2)) < 260


@parametrize_queries("product_centrality", "sf0.01", "messy")
def test_centrality_matches_exact_pagerank_within_tolerance(result):
    sql = "SELECT product_a, product_b, pair_orders FROM product_pair_affinity"
    edges = select(sql, result.data_dir, uses="product_pair_affinity")
    degrees = Counter(product for edge in edges for product in edge[:2])
    assert len(result.rows) == len(degrees)
    assert {row["product_id"]: row["neighbours"] for row in result.rows} == degrees
    scores = {row["product_id"]: row["score"] for row in result.rows}
    assert scores == pytest.approx(exact_pagerank(edges), rel=1e-3)
