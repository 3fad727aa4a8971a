"""Tests for the mart's business rules against hand-calculated expected results."""

from datetime import timedelta

import pytest

from ordermart import MartConfig, load_tables, user_feature_mart
from ordermart.config import DEFAULT_MART_CONFIG, Bands
from ordermart.mart.customers import order_transfer_flag, top_regions
from ordermart.mart.orders import first_payment
from ordermart.mart.storage import MART_SCHEMA, read_mart, write_mart
from ordermart.session import session_settings
from ordermart.sources.schemas import USERS
from tests.marketplaces import worked_example
from tests.support import (
    CARD,
    DELIVERED,
    PROMO,
    SMALL_SKEW_THRESHOLDS,
    TRANSFER,
    Shop,
    assert_same_rows,
    to_datetime,
    money,
    get_physical_plan,
    collect_rows,
    collect_tuples,
)

EXPECTED = {
    "user_id": ["u1", "u1", "u2", "u3", "u4"],
    "region": ["North", "South", "North", "South", "East"],
    "first_order_ts": [
        to_datetime("2023-01-10 10:00:00"),
        to_datetime("2023-01-20 00:00:00"),
        to_datetime("2023-02-01 00:00:00"),
        to_datetime("2022-12-31 23:59:59"),
        to_datetime("2023-12-31 23:59:59"),
    ],
    "last_order_ts": [
        to_datetime("2024-01-10 10:00:01"),
        to_datetime("2023-01-20 00:00:00"),
        to_datetime("2023-02-01 00:00:00"),
        to_datetime("2022-12-31 23:59:59"),
        to_datetime("2023-12-31 23:59:59"),
    ],
    "lifetime": [timedelta(days=365, seconds=1), *[timedelta(0)] * 4],
    "total_orders": [3, 1, 1, 1, 1],
    "avg_order_rating": [2.5, 0.0, 0.0, 4.0, 5.0],
    "num_orders_with_rating": [3, 0, 1, 1, 1],
    "num_canceled_orders": [1, 0, 2, 0, 0],
    "canceled_orders_ratio": [1 / 3, 0.0, 2.0, 0.0, 0.0],
    "total_order_costs": [money(amount) for amount in (200.01, 250, 0, 100, 0)],
    "avg_order_cost": [money(amount) for amount in (100.01, 250, 0, 100, 0)],
    "num_installment_orders": [2, 0, 0, 0, 0],
    "num_orders_with_promo": [1, 0, 0, 0, 1],
    "used_money_transfer": [1, 1, 0, 1, 0],
    "used_installments": [1, 0, 0, 0, 0],
    "used_cancel": [1, 0, 1, 0, 0],
}


def example_with_null(column: str, value_to_replace: str) -> Shop:
    shop = worked_example()
    for buyer in shop.rows[USERS]:
        if buyer[column] == value_to_replace:
            buyer[column] = None
    return shop


def test_example_mart_matches_expected_schema_and_rows(spark, data_dirs):
    mart = user_feature_mart(load_tables(spark, data_dirs["example"]))
    assert mart.dtypes == [
        (field.name, field.dataType.simpleString()) for field in MART_SCHEMA
    ]
    assert mart.columns == list(EXPECTED)
    assert_same_rows(collect_tuples(mart), list(zip(*EXPECTED.values())))


def test_child_tables_are_scanned_once_with_column_pruning(spark, data_dirs):
    plan = get_physical_plan(
        user_feature_mart(load_tables(spark, data_dirs["example"]))
    )
    scans = [
        line.split("] Batched")[0] for line in plan.splitlines() if "FileScan" in line
    ]
    for column in ("price", "payment_type", "review_score"):
        assert sum(column in scan for scan in scans) == 1
    for column in ("product_id", "review_id", "zip_code_prefix", "order_approved_at"):
        assert not any(column in scan for scan in scans)


def test_hot_buyer_key_triggers_skew_join(spark, data_dirs):
    ids_df = spark.range(150_000, numPartitions=8)
    tables = load_tables(spark, data_dirs["example"]).replacing(
        market_orders=ids_df.selectExpr(
            "md5(string(id)) AS order_id",
            "string(if(id % 3 = 0, 0, id)) AS buyer_id",
            f"'{DELIVERED}' AS order_status",
            "TIMESTAMP_NTZ '2023-06-01' AS order_purchase_ts",
        ),
        market_users=ids_df.selectExpr(
            "string(id) AS buyer_id", "string(id) AS user_id", "'North' AS region"
        ),
        order_payments=ids_df.selectExpr(
            "md5(string(id)) AS order_id",
            "1 AS payment_sequential",
            f"'{CARD}' AS payment_type",
            "1 AS payment_installments",
        ),
    )
    with session_settings(spark, SMALL_SKEW_THRESHOLDS):
        repeat_customers_df = user_feature_mart(tables).where("total_orders > 1")
        assert [row["total_orders"] for row in collect_rows(repeat_customers_df)] == [
            50_000
        ]
    assert "skew=true" in get_physical_plan(repeat_customers_df)


def test_top_regions_breaks_ties_by_name(spark, tmp_path):
    tables = worked_example().order("o14", "u6", "West").load(spark, tmp_path)
    regions = collect_tuples(top_regions(tables.users, tables.orders))
    assert regions == [("East", 3), ("North", 5), ("South", 3)]


def test_null_region_counts_toward_top_regions_but_is_excluded_from_mart(
    spark, tmp_path
):
    mart = user_feature_mart(example_with_null("region", "North").load(spark, tmp_path))
    customers = collect_tuples(mart, "user_id", "region")
    assert customers == [("u1", "South"), ("u3", "South"), ("u4", "East")]


def test_null_user_id_has_zero_cancellations_and_null_transfer_flag(spark, tmp_path):
    mart = user_feature_mart(example_with_null("user_id", "u2").load(spark, tmp_path))
    (row,) = collect_rows(mart.where("user_id IS NULL"))
    assert (row["total_orders"], row["num_canceled_orders"], row["used_cancel"]) == (
        1,
        0,
        0,
    )
    assert row["used_money_transfer"] is None


def test_first_payment_sorts_by_sequence_then_type_with_nulls_last(spark, tmp_path):
    cases = {
        "tie": ([(1, TRANSFER), (1, CARD)], CARD),
        "tie won by transfer": ([(1, PROMO), (1, TRANSFER), (1, None)], TRANSFER),
        "no number": ([(None, TRANSFER), (2**31 - 1, PROMO)], PROMO),
        "no number alone": ([(None, TRANSFER)], TRANSFER),
        "no type": ([(1, None), (2, TRANSFER)], None),
        "negative": ([(-(2**31), TRANSFER), (-1, CARD)], TRANSFER),
    }
    shop = Shop()
    for order_id, (payments, _) in cases.items():
        shop.order(order_id, payments=payments)
    tables = shop.load(spark, tmp_path)

    first_payment_types = dict(collect_tuples(first_payment(tables.payments)))
    assert first_payment_types == {
        order_id: expected_type for order_id, (_, expected_type) in cases.items()
    }
    flags_df = order_transfer_flag(tables.users, tables.orders, tables.payments)
    assert dict(collect_tuples(flags_df, "order_id", "money_flag")) == {
        order_id: int(payment_type == TRANSFER)
        for order_id, payment_type in first_payment_types.items()
    }


def test_avg_order_cost_rounds_half_away_from_zero(spark, tmp_path):
    shop = Shop()
    for user_id, price in [("up", 1), ("up", 1.01), ("down", -1), ("down", -1.01)]:
        shop.order(f"costing {price}", user_id, items=[(price, 0)])
    mart = user_feature_mart(shop.load(spark, tmp_path))
    avg_cost_by_user = dict(collect_tuples(mart, "user_id", "avg_order_cost"))
    assert avg_cost_by_user == {"up": money(1.01), "down": money(-1.01)}


def test_statuses_payment_types_top_regions_and_missing_rating_are_configurable(
    spark, tmp_path
):
    shop = (
        Shop()
        .order(
            "o1",
            "ann",
            status="done",
            payments=[(1, "wire"), (2, "coupon")],
            scores=[900],
        )
        .order("o2", "bob", status="void")
        .order("o3", "cyd", "South", status="done")
    )
    config = MartConfig(
        "done", "void", "coupon", "wire", 10, 100, top_regions=1, missing_rating=3
    )
    mart = user_feature_mart(shop.load(spark, tmp_path), config)
    columns = (
        "avg_order_rating",
        "num_orders_with_promo",
        "used_money_transfer",
        "used_cancel",
    )
    assert collect_tuples(mart, "user_id", *columns) == [
        ("ann", 9.0, 1, 1, 0),
        ("bob", 3.0, 0, 0, 1),
    ]


def test_rerun_replaces_stored_mart(spark, data_dirs, tmp_path):
    tables = load_tables(spark, data_dirs["example"])
    for config in (MartConfig(top_regions=None), DEFAULT_MART_CONFIG):
        write_mart(user_feature_mart(tables, config), tmp_path)
    assert_same_rows(
        collect_tuples(read_mart(spark, tmp_path)), list(zip(*EXPECTED.values()))
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: MartConfig(top_regions=0),
        lambda: MartConfig(score_divisor=0),
        lambda: Bands((1, 5), ("few", "many")),
        lambda: Bands((5, 1), ("few", "some", "many")),
    ],
)
def test_invalid_config_raises_value_error(make):
    with pytest.raises(ValueError):
        make()
