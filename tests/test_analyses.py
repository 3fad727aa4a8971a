"""Edge-case tests for the analysis queries, with hand-computed expected results."""

from datetime import timedelta

import pytest

from ordermart.catalog import get_all_queries
from ordermart.sources.schemas import REVIEWS
from tests.support import (
    CANCELED,
    CARD,
    PENDING,
    PROMO,
    Shop,
    assert_same_rows,
    to_datetime,
    day,
    money,
    collect_tuples,
)

START = to_datetime("2023-01-01 12:00")
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on a test dataset and collects the given columns."""

    def run_query(name: str, shop: Shop, *columns: str) -> list[tuple]:
        return collect_tuples(
            get_all_queries()[name](spark, shop.write(tmp_path / name)), *columns
        )

    return run_query


def test_recent_orders_include_day_90_and_exclude_same_timestamp(run):
    shop = (
        Shop()
        .order("a", purchased=START)
        .order("b", purchased=START, region=None, status=CANCELED)
        .order("c", purchased=START + timedelta(days=90), region=None)
        .order("d", purchased=START + timedelta(days=90) + ONE_MICROSECOND)
    )
    assert run("customer_order_sequence", shop) == [
        ("a", "ann", 1, None, None, 0, money(100)),
        ("b", "ann", 2, 0.0, True, 0, money(100)),
        ("c", "ann", 3, 7_776_000.0, False, 2, money(200)),
        ("d", "ann", 4, 0.000001, True, 1, money(300)),
    ]


def test_cancellation_recovery_requires_strictly_later_order_within_30_days(run):
    shop = (
        Shop()
        .order("lost", purchased=START, status=CANCELED, products=["cup", "pot"])
        .order("same instant", purchased=START, products=["cup"])
        .order("won a", purchased=START + timedelta(days=30), products=["pot"])
        .order("won b", purchased=START + timedelta(days=30), products=["pan"])
        .order("missed", "bob", purchased=START, status=CANCELED)
        .order(
            "too late", "bob", purchased=START + timedelta(days=30) + ONE_MICROSECOND
        )
    )
    assert run("cancellation_recovery", shop) == [
        ("lost", "ann", "won a", 720.0, True),
        ("missed", "bob", None, None, None),
    ]


def test_censored_customers_leave_risk_set_without_lowering_survival(run):
    shop = Shop()
    for user_id, day_offsets in {
        "ann": [0, 2],
        "bob": [5],
        "cyd": [0, 10],
        "dee": [0],
    }.items():
        for offset in day_offsets:
            shop.order(
                f"{user_id}{offset}", user_id, purchased=START + timedelta(days=offset)
            )
    curve = run(
        "repurchase_survival", shop, "days", "at_risk", "repurchased", "survival"
    )
    assert sorted(curve) == [(2, 4, 1, 0.75), (5, 3, 0, 0.75), (10, 2, 1, 0.375)]


def test_value_class_ends_when_higher_spenders_reach_share_threshold(run):
    shop = Shop()
    for user_id, spend in {"a": 40, "b": 40, "c": 15, "d": 5, "e": 0}.items():
        shop.order(user_id, user_id, items=[(spend, 0)])
    columns = ("user_id", "spend_rank", "cumulative_share", "value_class")
    assert run("customer_value_concentration", shop, *columns) == [
        ("a", 1, 0.8, "A"),
        ("b", 1, 0.8, "A"),
        ("c", 3, 0.95, "B"),
        ("d", 4, 1.0, "C"),
    ]
    rfm_codes = dict(run("rfm_scores", shop, "user_id", "rfm_code"))
    assert rfm_codes == {"a": "114", "b": "114", "c": "113", "d": "112", "e": "111"}


def test_payment_path_collapses_consecutive_duplicates_and_sorts_null_sequence_last(
    run,
):
    payments = [
        (None, PROMO),
        (3, None),
        (4, "?"),
        (1, PROMO),
        (2, PROMO),
        (3, CARD),
        (1, PROMO),
    ]
    paths = run("payment_paths", Shop().order("o1", payments=payments), "payment_path")
    assert paths == [(f"{PROMO} > {CARD} > ? > {PROMO}",)]


def test_order_is_overdue_from_estimated_date_until_day_before_delivery(run):
    shop = (
        Shop()
        .order(
            "late",
            purchased="2023-06-01 23:00",
            order_estimated_delivery_dt=day("2023-06-02"),
            order_delivered_ts=to_datetime("2023-06-04 01:00"),
        )
        .order(
            "same day",
            purchased="2023-06-04 09:00",
            order_delivered_ts=to_datetime("2023-06-04 18:00"),
        )
        .order("stuck", status=PENDING, purchased="2023-06-05 09:00")
        .order("latest", status=CANCELED, purchased="2023-06-06 09:00")
    )
    backlog = {row[1].day: row[2:] for row in run("open_order_backlog", shop)}
    assert backlog == {1: (1, 0), 2: (1, 1), 3: (1, 1), 5: (1, 0), 6: (1, 0)}


def test_seller_rating_excludes_reviews_created_on_purchase_date(run):
    shop = Shop()
    for order_id, purchase_ts in {
        "early": "2023-06-01 10:00",
        "later": "2023-06-03 23:00",
    }.items():
        shop.order(order_id, purchased=purchase_ts).item(order_id, seller="s1")
    shop.item("unknown", seller="s1").item("unknown", seller="s1")
    for order_id, review_day, score in [
        ("unknown", 2, 50),
        ("early", 2, 2),
        ("early", 3, 1),
    ]:
        review_date = day(f"2023-06-0{review_day}")
        shop.add(
            REVIEWS,
            order_id=order_id,
            review_score=score,
            review_creation_date=review_date,
        )
    assert run("seller_rating_at_purchase", shop) == [
        ("early", "s1", 0, None),
        ("later", "s1", 2, 3.5),
    ]


def test_bundle_groups_require_jaccard_similarity_of_at_least_10_percent(run):
    baskets = ["ab"] * 2 + ["a"] * 18 + ["xy"] * 2 + ["x"] * 10 + ["y"] * 9
    shop = Shop()
    for i, products in enumerate(baskets):
        shop.order(f"o{i}", products=products)
    bundle_groups = run("product_bundle_groups", shop)
    assert bundle_groups == [("a", "a", 2), ("b", "a", 2), ("x", "x", 1), ("y", "y", 1)]


def test_price_at_exactly_five_times_median_is_not_an_outlier(run):
    shop = Shop()
    for price in (0, 0.02, 0.03, 0.1, 0.2, 0.75, 0.76, None):
        shop.item("o1", "pin", price)
    assert run("item_price_outliers", shop, "price", "median_price", "direction") == [
        (money(0), 0.15, "low"),
        (money(0.02), 0.15, "low"),
        (money(0.76), 0.15, "high"),
    ]


def test_revenue_bridge_effects_sum_to_revenue_change(run):
    shop = Shop().order("then", purchased="2023-02-01 10:00")
    for i, user_id in enumerate(["ann", "ann", "bob"]):
        shop.order(f"now{i}", user_id, purchased="2024-03-01 10:00", items=[(90, 0)])
    effect_columns = ("customer_effect", "frequency_effect", "order_cost_effect")
    assert_same_rows(
        run("region_revenue_bridge", shop, "revenue", *effect_columns),
        [
            (money(100), None, None, None),
            *[(money(0), None, None, None)] * 3,
            (money(270), 100.0, 100.0, -30.0),
        ],
    )
