"""Boundary-condition tests for the queries, with hand-computed expected rows."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermart.catalog import get_all_queries
from ordermart.sources.schemas import ORDERS, REVIEWS, USERS
from tests.support import (
    CANCELED,
    CARD,
    DELIVERED,
    INSTALLMENTS,
    PENDING,
    PROMO,
    TRANSFER,
    Shop,
    assert_same_rows,
    to_datetime,
    day,
    money,
    collect_tuples,
)

CASES: dict[str, tuple[Callable[[Shop], list[tuple]], list[str], str]] = {}
JUNE = day("2023-06-01")


def register_case(columns: str = "", where: str = "true"):
    """Register a function, named after its query, that populates a Shop and returns the expected rows."""
    return lambda setup_case: CASES.setdefault(
        setup_case.__name__, (setup_case, columns.split(), where)
    )


def delivered(delivered_ts: str | None, estimated_date: str | None = None) -> dict:
    return {
        "order_delivered_ts": to_datetime(delivered_ts),
        "order_estimated_delivery_dt": day(estimated_date),
    }


@register_case()
def order_features(shop):
    shop.order(
        "a",
        payments=[(None, CARD, 2), (3, PROMO, 1)],
        items=[(5, None), (5, 1)],
        scores=[47, 5],
    )
    shop.order("b", status=PENDING, scores=[5]).order("unpaid", payments=[])
    shop.payment("unknown", 1, None)
    return [
        ("a", PROMO, 1, 1, money(11), 4.5),
        ("b", CARD, 0, 0, None, None),
        ("unknown", None, 0, 0, None, None),
    ]


@register_case(
    "user_id total_orders avg_order_rating num_orders_with_rating avg_order_cost"
)
def user_region_activity(shop):
    shop.order("a", status=CANCELED, scores=[None]).order("b", payments=[], scores=[5])
    shop.order("c", "bob", scores=[2, 3]).order("d", "bob", status=CANCELED, scores=[5])
    return [("ann", 1, None, 1, None), ("bob", 2, 3.75, 2, 100.0)]


@register_case()
def user_cancellations(shop):
    shop.order("a", None, None, CANCELED, payments=[]).order("b", status=CANCELED + " ")
    for order_id, buyer_id in (("c", "buyer-a"), ("d", "nobody")):
        shop.add(ORDERS, order_id=order_id, buyer_id=buyer_id, order_status=CANCELED)
    return [(None, None, 2)]


@register_case()
def user_transfer_flag(shop):
    shop.order("a", status=PENDING, payments=[(2, TRANSFER, 1), (None, CARD, 1)])
    shop.order("b", "bob", payments=[(1, TRANSFER, 1), (1, CARD, 1)]).order(
        "c", "cyd", payments=[]
    )
    return [("ann", "North", 1), ("bob", "North", 0)]


@register_case("user_id first_order_ts")
def mart_preview(shop):
    for user_id in [None, "", *"Zabcdefghi"]:
        shop.order(f"of {user_id}", user_id, purchased="2023-06-01 12:00:00.999999")
    return [
        (user_id, to_datetime("2023-06-01 12:00:00.999"))
        for user_id in ["", *"Zabcdefgh"]
    ]


@register_case(
    "user_id regions main_region first_order_ts cost_per_order used_installments"
)
def person_feature_rollup(shop):
    shop.order("a", region="south", purchased=None, payments=[(1, CARD, 2)])
    shop.order("b", region="West", status=CANCELED).order("c", None)
    return [("ann", 2, "West", to_datetime("2023-06-01 12:00"), 50.0, 1)]


@register_case("place user_id times_region_mean", where="place IN (1, 2, 15, 16)")
def top_customers_per_region(shop):
    costs = dict.fromkeys("abcdefghijklmno", 10) | {"p": 170, None: 999, "twice": 999}
    for user_id, cost in costs.items():
        for i in range(2 if user_id == "twice" else 3):
            shop.order(f"{user_id}{i}", user_id, items=[(cost, 0)])
    return [(1, "p", 8.5), (2, "a", 0.5), (15, "n", 0.5)]


@register_case(
    "total_level cohort_month mart_rows total_users avg_costs", where="total_level >= 6"
)
def region_segment_cube(shop):
    shop.order("a").order("b").order(
        "c", region="South", purchased=None, items=[(10, 0)]
    )
    return [(6, JUNE, 1, 1, 100.0), (6, None, 1, 1, 10.0), (7, None, 2, 1, 55.0)]


@register_case(
    "feature_b n_rows correlation",
    where="feature_a = 'avg_order_cost' AND feature_b < 'u'",
)
def mart_feature_correlations(shop):
    shop.order("a", "a", items=[(1, 0)], scores=[1]).order(
        "b", "b", items=[(2, 0)], scores=[3]
    )
    shop.order("c", "c", items=[(3, 0)], scores=[2], purchased=None).order("d", None)
    return [
        ("avg_order_rating", 3, 0.5),
        ("lifetime_seconds", 2, None),
        ("total_orders", 3, None),
    ]


@register_case(
    "column_name row_count null_count distinct_count",
    where="column_name IN ('region', 'price')",
)
def source_tables_load(shop):
    for i, region in enumerate(["a", "a", "A", "a ", "", None]):
        shop.add(USERS, buyer_id=str(i), region=region)
    return [("region", 6, 1, 4), ("price", 0, 0, 0)]


@register_case("rule bad_rows total_rows", where="bad_rows > 0")
def source_integrity_audit(shop):
    shop.order(
        "a",
        "",
        "",
        payments=[(1, CARD, 1), (1, PROMO, 0), (None, None, 1), (None, None, 1)],
    )
    shop.add(ORDERS, order_id="b", buyer_id="buyer-a").item("b", price=0)
    return [
        *[("shared_buyer", 2, 2), ("no_payment", 1, 2), ("bad_price", 1, 2)],
        *[("repeated_row", 1, 4), ("tied_sequence", 2, 4), ("bad_installments", 1, 4)],
    ]


@register_case()
def mart_order_reconciliation(shop):
    shop.order("a").order("b", payments=[]).order("c", status=None, payments=[])
    shop.order("d", region=None, status=PENDING).add(ORDERS, order_id="e")
    amount_by_outcome = {
        "counted": 100,
        "unpaid": 100,
        "other_status": 0,
        "other_region": 0,
    }
    june_rows = [
        (JUNE, outcome, 1, money(amount))
        for outcome, amount in amount_by_outcome.items()
    ]
    return [*june_rows, (None, "no_buyer", 1, money(0))]


@register_case()
def category_near_misses(shop):
    # The typos are intentional. "Омск" and "Округ 1" are also one character short of a common value, but are valid names.
    statuses = [DELIVERED] * 30 + [
        "Доставлен",
        "доставлен ",
        "Доствлено",
        "Отправлено",
        CANCELED,
    ]
    regions = ["Томск"] * 16 + ["Округ 12"] * 17 + ["Омск", "Округ 1"]
    for i, (status, region) in enumerate(zip(statuses, regions)):
        shop.order(str(i), region=region, status=status)
    return [("order_status", status, 1, DELIVERED, 30) for status in statuses[30:33]]


@register_case("buyer_id region repair", where="repair != 'kept'")
def buyer_region_repair(shop):
    buyers = [("North", "00001"), ("NORTH", "00001"), ("South", "00001"), ("", "00001")]
    buyers += [("North", "00002"), ("South", "00002"), (None, "00002")]
    buyers += [("North", "00003\n"), ("", "00003\n")]
    for i, (region, zip_prefix) in enumerate(buyers):
        shop.add(USERS, buyer_id=str(i), region=region, zip_code_prefix=zip_prefix)
    unknown_rows = [(buyer_id, None, "unknown") for buyer_id in "68"]
    return [("1", "North", "respelled"), ("3", "North", "inferred"), *unknown_rows]


@register_case("version order_status is_deleted valid_from valid_to is_current")
def order_status_history(shop):
    shop.order("a", status=None).change(1, "2025-01-01", "a").change(
        3, "2025-01-02", "a", PENDING
    )
    shop.change(2, "2025-01-02", "a", deleted=True).change(
        2, "2025-01-02", "a", deleted=True
    )
    changed_at = to_datetime("2025-01-02")
    return [
        (1, None, False, None, changed_at, False),
        (2, None, True, changed_at, changed_at, False),
        (3, PENDING, False, changed_at, None, True),
    ]


@register_case("user_id change_kind changed_columns old_orders new_orders")
def mart_version_diff(shop):
    shop.order("a").order("b", "bob").order("c", "cyd", status=PENDING).order("d", None)
    shop.change(1, "2025-01-01", "a", CANCELED).change(
        2, "2025-01-01", "b", deleted=True
    )
    shop.change(3, "2025-01-01", "c", DELIVERED).change(4, "2025-01-01", "d", DELIVERED)
    return [
        ("ann", "changed", "num_canceled_orders,total_order_costs", 1, 1),
        ("bob", "removed", None, 1, None),
        ("cyd", "added", None, None, 1),
    ]


@register_case(
    "months_since cohort_users active_users retention cumulative_revenue_per_user"
)
def cohort_retention(shop):
    shop.order("a", purchased="2023-12-31 23:59:59").order(
        "b", purchased="2024-01-01 00:00:00"
    )
    shop.order("c", "bob", purchased="2023-12-01").order(
        "d", "bob", "South", CANCELED, "2024-03-01"
    )
    return [(0, 2, 2, 1.0, 100.0), (1, 2, 1, 0.5, 150.0), (3, 2, 1, 0.5, 150.0)]


@register_case("users converted avg_days_to_second")
def second_order_conversion(shop):
    shop.order("a", purchased="2023-01-01").order(
        "b", region="South", purchased="2023-04-01"
    )
    shop.order("c", "bob", purchased="2023-01-01").order(
        "d", "bob", purchased="2023-04-01 00:00:01"
    )
    shop.order("e", "cyd", purchased="2023-01-01 00:00:01")
    shop.order("f", "too recent", purchased="2023-01-01 00:00:02")
    return [(3, 1, 90.0)]


@register_case()
def segment_transitions(shop):
    shop.order("a", purchased="2023-03-31 23:59:59").order("b", purchased="2023-04-01")
    shop.order("c", "bob", purchased="2023-01-01")
    return [
        (day("2023-01-01"), "new", "1 заказ", 2, 1.0),
        (day("2023-04-01"), "1 заказ", "1 заказ", 1, 0.5),
        (day("2023-04-01"), "1 заказ", "2-5 заказов", 1, 0.5),
    ]


@register_case()
def customer_growth_accounting(shop):
    for user_id, month in [("ann", 1), ("ann", 2), ("bob", 1), ("bob", 4)]:
        shop.order(f"{user_id}{month}", user_id, purchased=f"2023-0{month}-15")
    counts_by_month = {
        1: (2, 2, 0, 0, 0),
        2: (1, 0, 1, 0, 1),
        3: (0, 0, 0, 0, 1),
        4: (1, 0, 0, 1, 0),
    }
    return [
        (day(f"2023-0{month}-01"), *counts) for month, counts in counts_by_month.items()
    ]


@register_case("user_id days_since_delivery product_id")
def retarget_audience(shop):
    delivery_times = {
        29: "2024-12-03",
        30: "2024-12-02 23:59",
        180: "2024-07-05",
        181: "2024-07-04 23:59",
    }
    for days_ago, delivered_ts in delivery_times.items():
        shop.order(
            str(days_ago),
            str(days_ago),
            products="ba",
            scores=[3, 50],
            **delivered(delivered_ts),
        )
    shop.order("unhappy", "unhappy", scores=[3, 4], **delivered("2024-10-01"))
    shop.order("first", **delivered("2024-10-01")).order(
        "second", region="South", status=None
    )
    return [("30", 30, "a"), ("180", 180, "a")]


@register_case("offer outcome test_users control_users effect std_error")
def offer_trial_readout(shop):
    for user_id, arm in {
        "ann": "test",
        "bob": "test",
        "cyd": "control",
        "stranger": "control",
    }.items():
        shop.assign(user_id, PROMO, arm, "2023-01-01")
    shop.assign("ann", INSTALLMENTS, "control", "2023-01-01").assign(
        "bob", PROMO, None, "2022-01-01"
    )
    shop.assign("alone", INSTALLMENTS, "test", "2023-01-01")
    shop.order("a", purchased="2023-04-01").order("b", "bob", purchased="2023-01-01")
    shop.order("c", "cyd", purchased="2023-04-01 00:00:00.000001")
    return [
        *[(PROMO, "repeat", 2, 2, 0.5, 0.5), (PROMO, "spend", 2, 2, 50.0, 50.0)],
        *[(INSTALLMENTS, outcome, 1, 0, None, None) for outcome in ("repeat", "spend")],
    ]


@register_case(
    "purchase_month orders month_growth year_growth",
    where="month(purchase_month) IN (6, 7)",
)
def region_monthly_trend(shop):
    shop.order("a").order("b", purchased="2024-06-30", items=[(150, 0)])
    return [
        (JUNE, 1, None, None),
        (day("2023-07-01"), 0, -1.0, None),
        (day("2024-06-01"), 1, None, 0.5),
    ]


@register_case(
    "quarter customer_effect frequency_effect order_cost_effect",
    where="quarter > '2023-09-01'",
)
def region_revenue_bridge(shop):
    shop.order("a", purchased="2023-01-05").order(
        "b", purchased="2023-04-05", items=[(900, 0)]
    )
    for i, user_id in enumerate(["ann", "bob", "bob"]):
        shop.order(f"c{i}", user_id, purchased="2024-01-05", items=[(80, 0)])
    shop.order("d", purchased="2024-07-05", items=[(30, 0)])
    return [
        (day("2023-10-01"), None, None, None),
        (day("2024-01-01"), 100.0, 100.0, -60.0),
        (day("2024-04-01"), -900.0, 0.0, 0.0),
        (day("2024-07-01"), 30.0, 0.0, 0.0),
    ]


@register_case(
    "active_1d active_7d active_30d", where="day(report_date) IN (1, 7, 8, 30)"
)
def rolling_active_customers(shop):
    shop.order("a").order("b", status=None).order("c", "bob", purchased="2023-07-01")
    return [(1, 1, 1), (0, 1, 1), (0, 0, 1), (0, 0, 1), (1, 1, 1)]


@register_case("plan_band orders median_cost times_full")
def installment_cost_comparison(shop):
    for i, (installments, cost) in enumerate(
        [(None, 10), (1, 30), (3, 40), (4, 50), (12, 60), (13, 70)]
    ):
        shop.order(
            str(i), payments=[(1, CARD, installments), (2, CARD, 0)], items=[(cost, 0)]
        )
    median_cost_by_band = {"2-3": 40.0, "4-6": 50.0, "7-12": 60.0, "13+": 70.0}
    return [
        ("full", 2, 20.0, 1.0),
        *((band, 1, cost, cost / 20) for band, cost in median_cost_by_band.items()),
    ]


@register_case()
def fulfilment_funnel(shop):
    for order_id, approval_time in (("a", "12:00"), ("approved too early", "11:59")):
        stage_times = {
            "order_approved_at": approval_time,
            "order_delivered_carrier_ts": "13:30",
        }
        timestamps = {
            stage: to_datetime(f"2023-06-01 {time}")
            for stage, time in stage_times.items()
        }
        shop.order(order_id, **timestamps, **delivered("2023-06-02 13:30"))
        for review_date in ("2023-06-02", "2023-06-02", "2023-06-01"):
            shop.add(REVIEWS, order_id=order_id, review_creation_date=day(review_date))
    return [(JUNE, 2, 1, 1, 1, 1, 0.0, 1.5, 24.0)]


@register_case("orders avg_days median_days p90_days late_share")
def delivery_speed_by_region(shop):
    shop.order("a", **delivered("2023-06-01 12:00")).order(
        "b", **delivered("2023-06-01 11:59")
    )
    shop.order("c", **delivered("2023-06-02 12:00", "2023-06-02"))
    shop.order("d", **delivered("2023-06-12 12:00", "2023-06-11"))
    return [(3, 4.0, 1.0, 9.0, 0.5)]


@register_case("delay_band orders rated_orders avg_rating low_rating_share")
def delivery_delay_ratings(shop):
    for days_late, scores in {0: [], 3: [None], 4: [1, 3], 7: [50], 8: [1]}.items():
        shop.order(
            str(days_late),
            scores=scores,
            **delivered(f"2023-06-1{days_late} 23:59", "2023-06-10"),
        )
    shop.order("undated")
    unrated_rows = [
        (band, 1, 0, None, None) for band in ("on_time", "late_1_3", "unknown")
    ]
    return [
        *unrated_rows,
        ("late_4_7", 2, 2, 3.5, 0.5),
        ("late_8_plus", 1, 1, 1.0, 1.0),
    ]


@register_case()
def delivery_promise_gap(shop):
    for i, delivery_day in enumerate([11] * 18 + [14, 30]):
        shop.order(str(i), **delivered(f"2023-06-{delivery_day} 08:00", "2023-06-11"))
    return [("North", 20, 10.0, 0.9, 3)]


@register_case()
def seller_scorecard(shop):
    shop.order("a", items=[], scores=[5]).order(
        "b", status=CANCELED, items=[], scores=[1, 3]
    )
    for order_id in ("a", "a", "b", "unknown"):
        shop.item(order_id, seller="s", delivery_cost=1)
    for answer_ts in (
        "2023-06-04 23:59",
        "2023-06-04 23:59",
        "2023-06-01",
        "2023-05-31 23:59",
    ):
        shop.add(
            REVIEWS,
            order_id="a",
            review_creation_date=JUNE,
            review_answer_timestamp=to_datetime(answer_ts),
        )
    return [("s", 2, 1, 1, money(20), 3.5, 2.0)]


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Run the selected cases in a thread pool and yield futures of (actual, expected) rows by name."""

    def run_case(name: str, data_dir) -> tuple[list[tuple], list[tuple]]:
        setup_case, columns, where = CASES[name]
        shop = Shop()
        expected = setup_case(shop)
        result_df = get_all_queries()[name](spark, shop.write(data_dir)).where(where)
        return collect_tuples(result_df, *columns), expected

    selected_tests = [
        test for test in request.session.items if test.module is request.module
    ]
    case_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
            for name in case_names
        }


@pytest.mark.parametrize("name", CASES)
def test_query_boundary_conditions(outcomes, name):
    assert_same_rows(*outcomes[name].result())
