"""Tests for the four reports, using the worked example and synthetic edge-case marts."""

from datetime import timedelta

import pytest

from ordermart import MartConfig, load_tables, user_feature_mart
from ordermart.config import Bands
from ordermart.mart import reports
from ordermart.mart.storage import write_mart
from ordermart.session import session_settings
from ordermart.sources.csv_files import read_csv_text, read_result_csv
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    collect_tuples,
)


@pytest.fixture(scope="module")
def mart(spark, data_dirs, tmp_path_factory):
    mart_df = user_feature_mart(load_tables(spark, data_dirs["example"]))
    return write_mart(mart_df, tmp_path_factory.mktemp("mart"))


def test_frequency_segments(mart):
    expected = [("1 заказ", 4, 1.0, 87.5), ("2-5 заказов", 1, 3.0, 66.67)]
    assert_same_rows(collect_tuples(reports.frequency_segments(mart)), expected)


def test_top_customers(mart):
    assert collect_tuples(reports.top_customers(mart), "user_id", "region") == [
        ("u1", "North")
    ]


def test_region_stats(mart):
    expected = [
        ("North", 2, 4, 33.335, 0.5, 0.25, 1.0),
        ("South", 2, 2, 175.0, 0.0, 0.0, 0.0),
        ("East", 1, 1, 0.0, 0.0, 1.0, 0.0),
    ]
    assert_same_rows(collect_tuples(reports.region_stats(mart)), expected)


def test_monthly_cohorts(mart):
    expected = [
        (1, 1, 4, 158.335, 1.25, 2.0, 15_768_000.5),
        (2, 1, 1, 0.0, 0.0, 0.0, 0.0),
        (12, 1, 1, 0.0, 5.0, 0.0, 0.0),
    ]
    assert_same_rows(collect_tuples(reports.monthly_cohorts(mart)), expected)
    assert collect_tuples(
        reports.monthly_cohorts(mart, year=2022), "month", "total_users"
    ) == [(12, 1)]


def test_unrated_customers_can_be_excluded_from_cohort_rating(spark, data_dirs):
    tables = load_tables(spark, data_dirs["example"])
    cohorts_df = reports.monthly_cohorts(
        user_feature_mart(tables, MartConfig(missing_rating=None))
    )
    assert dict(collect_tuples(cohorts_df, "month", "avg_rating")) == {
        1: 2.5,
        2: None,
        12: 5.0,
    }


def test_cohort_year_filter_is_pushed_down_to_parquet_scan(spark, mart):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(reports.monthly_cohorts(mart))
    assert "GreaterThanOrEqual(first_order_ts,2023-01-01" in plan
    assert "LessThan(first_order_ts,2024-01-01" in plan


def test_segment_boundaries_and_customers_without_orders(spark):
    mart_df = spark.range(1).selectExpr(
        "'u' AS user_id",
        "10.00 AS total_order_costs",
        "explode(array(NULL, 0, 1, 2, 5, 6, 10, 11)) AS total_orders",
    )
    segment_sizes = dict(
        collect_tuples(reports.frequency_segments(mart_df), "segment", "total_users")
    )
    assert segment_sizes == {
        "1 заказ": 3,
        "2-5 заказов": 2,
        "6-10 заказов": 2,
        "11 и более заказов": 1,
    }
    custom_segments_df = reports.frequency_segments(
        mart_df, Bands((5,), ("few", "many"))
    )
    assert collect_tuples(custom_segments_df, "segment", "total_users") == [
        ("few", 5),
        ("many", 3),
    ]


def test_top_customers_breaks_ties_by_user_id_with_nulls_last(spark):
    mart_df = spark.range(17).selectExpr(
        "nullif(format_string('u%02d', id), 'u00') AS user_id",
        "'North' AS region",
        "3 AS total_orders",
        "5.00 AS avg_order_cost",
    )
    top_user_ids = [
        row["user_id"] for row in collect_rows(reports.top_customers(mart_df))
    ]
    assert top_user_ids == [f"u{number:02d}" for number in range(1, 16)]


def test_avg_lifetime_avoids_interval_overflow(spark):
    mart_df = spark.range(300_000).selectExpr(
        "string(id) AS user_id",
        "TIMESTAMP_NTZ '2023-05-01 00:00:00' AS first_order_ts",
        "INTERVAL '365 00:00:00' DAY TO SECOND AS lifetime",
        *(
            f"1 AS {name}"
            for name in ("total_orders", "total_order_costs", "avg_order_rating")
        ),
        "0 AS used_money_transfer",
    )
    assert collect_tuples(reports.monthly_cohorts(mart_df), "avg_lifetime_seconds") == [
        (31_536_000.0,)
    ]


def test_cohort_export_formats_avg_lifetime_as_duration(spark, mart, tmp_path):
    report = reports.MONTHLY_COHORTS
    report.export(mart, tmp_path)
    text_df = read_csv_text(spark, tmp_path, report.schema.names)
    assert (
        dict(collect_tuples(text_df, "month", "avg_lifetime"))["1"]
        == "182 days 12:00:00.5"
    )
    typed_df = read_result_csv(spark, tmp_path, report.schema)
    assert dict(collect_tuples(typed_df, "month", "avg_lifetime"))[1] == timedelta(
        seconds=15_768_000.5
    )


def test_top_customers_export_is_sorted_by_cost_descending(spark, data_dirs, tmp_path):
    report = reports.TOP_CUSTOMERS
    report.export(user_feature_mart(load_tables(spark, data_dirs["sf0.01"])), tmp_path)
    assert len(list(tmp_path.glob("v*/*.csv"))) == 1
    records = collect_rows(read_result_csv(spark, tmp_path, report.schema))
    costs = [record["avg_order_cost"] for record in records]
    assert len(costs) == 15
    assert costs == sorted(costs, reverse=True)
