"""Test catalog queries against their SQL definitions and on empty input."""

import re

from ordermart.catalog import get_all_queries
from ordermart.definitions import list_definition_names, load_sql_definition
from tests.support import (
    UNSCALABLE_PLAN_PATTERN,
    assert_same_table,
    run_sql,
    parametrize_queries,
)

QUERIES_WITH_SQL = [
    name for name in get_all_queries() if name in list_definition_names()
]
QUERIES_WITHOUT_SQL = [
    name for name in get_all_queries() if name not in list_definition_names()
]


@parametrize_queries(QUERIES_WITH_SQL, "sf0.01", "messy", "empty")
def test_query_matches_sql_definition(result):
    assert_same_table(
        result.table, run_sql(load_sql_definition(result.name), result.data_dir)
    )


@parametrize_queries(QUERIES_WITH_SQL, "messy")
def test_query_returns_rows_and_has_scalable_plan(result):
    assert result.table.num_rows > 0
    assert not UNSCALABLE_PLAN_PATTERN.findall(result.plan)
    assert "ExistingRDD" not in result.plan


@parametrize_queries(QUERIES_WITHOUT_SQL, "empty")
def test_query_returns_no_rows_for_empty_input(result):
    assert result.table.num_rows == 0
    assert result.table.num_columns > 0


@parametrize_queries(QUERIES_WITHOUT_SQL, "single")
def test_query_returns_finite_values_for_single_order(result):
    float_values = [
        value
        for row in result.rows
        for value in row.values()
        if isinstance(value, float)
    ]
    assert all(abs(value) < float("inf") for value in float_values)


@parametrize_queries(
    ["second_order_conversion", "repurchase_survival", "top_customers_per_region"],
    "messy",
)
def test_window_group_limit_is_applied_before_shuffle(result):
    assert re.search(r"WindowGroupLimit .* Partial", result.plan)
