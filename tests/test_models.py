"""Model tests: holdout accuracy, data leakage and edge-case inputs."""

import math
import random
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ordermart import load_tables
from ordermart.customers.purchases import get_priced_purchases
from ordermart.customers.trials import ARMS
from ordermart.models import clusters, linear, orders
from ordermart.models.convergence import ConvergenceWarning
from ordermart.models.cost_regression import order_cost_regression
from ordermart.models.demand import region_demand_forecast
from ordermart.models.lifetime_value import lifetime_value_forecast
from ordermart.models.linear import Features, StoredModel, fit_classifier, fit_regressor
from ordermart.models.uplift import offer_uplift
from ordermart.operators.frames import create_small_df
from ordermart.sources.versions import VersionedOutput, read_table
from tests.support import (
    CARD,
    DELIVERED,
    INSTALLMENTS,
    PROMO,
    Shop,
    assert_same_rows,
    collect_rows,
    parametrize_queries,
    select,
    collect_tuples,
)

pytestmark = pytest.mark.filterwarnings(
    "error::ordermart.models.convergence.ConvergenceWarning"
)

CUTOFF = date(2024, 7, 1)
SCORING_PERIOD_FILTER = f"order_purchase_ts >= DATE '{CUTOFF}'"

# Per classifier: SQL for the expected rows and labels, minimum AUC and maximum calibration bias.
CLASSIFIERS = {
    "cancellation_risk_model": (
        f"""SELECT order_id, (order_status = 'Отменено')::INT
        FROM market_orders SEMI JOIN order_payments USING (order_id)
        WHERE order_status IN ('Доставлено', 'Отменено') AND {SCORING_PERIOD_FILTER}""",
        0.63,
        0.03,
    ),
    "low_rating_model": (
        f"""SELECT order_id, (avg_review_score <= 2)::INT
        FROM market_orders LEFT JOIN order_rating USING (order_id)
        WHERE order_status = 'Доставлено' AND {SCORING_PERIOD_FILTER}""",
        0.72,
        0.03,
    ),
    "repeat_purchase_model": (
        """SELECT user_id, first(order_id ORDER BY order_purchase_ts, order_id), bool_or(
            order_purchase_ts > began + INTERVAL 24 HOUR
            AND order_purchase_ts <= began + INTERVAL 180 DAY
        )::INT
        FROM (
            SELECT *, min(order_purchase_ts) OVER (PARTITION BY user_id) AS began FROM placed_orders
        )
        WHERE user_id IS NOT NULL AND began >= DATE '2024-01-01' AND began < DATE '2024-07-01'
        GROUP BY user_id""",
        0.59,
        0.04,
    ),
}


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


@parametrize_queries(CLASSIFIERS, "sf0.1", "messy")
def test_classifier_scores_expected_rows(result):
    query, *_ = CLASSIFIERS[result.name]
    expected = select(query, result.data_dir, uses="placed_orders, order_rating")
    assert_same_rows([tuple(row.values())[:-1] for row in result.rows], expected)
    assert all(0 <= row["probability"] <= 1 for row in result.rows)


@parametrize_queries(CLASSIFIERS, "sf0.1")
def test_classifier_meets_holdout_auc_and_calibration_thresholds(result):
    _, min_auc, max_bias = CLASSIFIERS[result.name]
    scored = result.table.to_pandas().dropna()
    assert area_under_curve(scored.label, scored.probability) >= min_auc
    assert scored.probability.mean() == pytest.approx(scored.label.mean(), abs=max_bias)


@parametrize_queries("delivery_time_model", "sf0.1", "messy")
def test_delivery_time_model_beats_median_baseline(result):
    from_clause = """FROM (
        SELECT *, (epoch_us(order_delivered_ts) - epoch_us(order_purchase_ts)) / 86400e6 AS days
        FROM market_orders WHERE order_status = 'Доставлено' AND days >= 0
    )"""
    expected = select(
        f"SELECT order_id, days {from_clause} WHERE {SCORING_PERIOD_FILTER}",
        result.data_dir,
    )
    assert_same_rows(
        [(row["order_id"], row["actual_days"]) for row in result.rows], expected
    )
    assert all(0 <= row["predicted_days"] < math.inf for row in result.rows)
    if len(expected) >= 5000:
        query = f"SELECT median(days) {from_clause} WHERE order_delivered_ts < DATE '{CUTOFF}'"
        ((median_days,),) = select(query, result.data_dir)
        scored = result.table.to_pandas()
        mae = (scored.actual_days - scored.predicted_days).abs().mean()
        assert mae <= 0.85 * (scored.actual_days - median_days).abs().mean()


@parametrize_queries("order_cost_drivers", "sf0.01", "messy")
def test_cost_regression_matches_numpy_least_squares(result):
    observations = np.array(
        select(
            """WITH input AS (
                FROM customer_feature_mart WHERE user_id IS NOT NULL AND avg_order_cost > 0
            )
            SELECT ln(avg_order_cost), 1, used_installments, used_money_transfer,
                num_orders_with_promo > 0, ln(total_orders),
                region = (SELECT region FROM input GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
            FROM input""",
            result.data_dir,
            uses="customer_feature_mart",
        ),
        dtype=float,
    )
    target = observations[:, 0]
    design = observations[:, 1:]
    coefficients, (rss,), *_ = np.linalg.lstsq(design, target)
    std_errors = np.sqrt(
        np.diag(np.linalg.inv(design.T @ design)) * rss / (len(target) - 6)
    )
    fit_stats = (float(1 - rss / len(target) / target.var()), len(target))
    names = ["intercept", "used_installments", "used_money_transfer"]
    names += ["used_promo", "log_orders", "largest_region"]
    expected = [
        (*term, *fit_stats)
        for term in zip(names, coefficients.tolist(), std_errors.tolist())
    ]
    assert_same_rows([tuple(row.values()) for row in result.rows], expected)


@parametrize_queries("customer_clusters", "sf0.01", "sf0.1")
def test_five_clusters_meet_explained_variance_threshold(result):
    customers = select(
        """SELECT user_id, region, ln(total_orders), ln(1 + greatest(avg_order_cost, 0)),
            avg_order_rating, num_installment_orders / total_orders,
            num_orders_with_promo / total_orders
        FROM customer_feature_mart WHERE user_id IS NOT NULL ORDER BY 1, 2""",
        result.data_dir,
        uses="customer_feature_mart",
    )
    assigned = result.table.to_pandas().sort_values(
        ["user_id", "region"], ignore_index=True
    )
    assert list(zip(assigned.user_id, assigned.region)) == [
        row[:2] for row in customers
    ]
    assert set(assigned.cluster_id) == set(range(5))
    points = pd.DataFrame([row[2:] for row in customers])
    points = (points - points.mean()) / points.std(ddof=0)
    sq_distances = (
        (points - points.groupby(assigned.cluster_id).transform("mean")) ** 2
    ).sum(axis=1)
    assert sq_distances.sum() <= 0.56 * (points**2).sum().sum()
    assert assigned.distance.to_numpy() == pytest.approx(
        np.sqrt(sq_distances.to_numpy()), abs=0.05
    )


@parametrize_queries("region_demand_forecast", "sf0.1", "messy")
def test_demand_forecast_covers_all_regions_and_meets_error_threshold(result):
    start = date(2024, 10, 1)
    placed_orders = select(
        """SELECT region, order_purchase_ts::DATE FROM placed_orders
        WHERE region IS NOT NULL AND order_purchase_ts IS NOT NULL""",
        result.data_dir,
    )
    daily_counts = Counter(placed_orders)
    region_counts = Counter(region for region, day in placed_orders if day < start)
    days = [start + timedelta(days=offset) for offset in range(28)]
    expected = [
        (region, day, daily_counts[region, day])
        for region in region_counts
        for day in days
    ]
    assert_same_rows([tuple(row.values())[:3] for row in result.rows], expected)
    assert all(0 <= row["predicted_orders"] < math.inf for row in result.rows)

    forecast = result.table.to_pandas()
    top_regions = forecast[
        forecast.region.isin([region for region, _ in region_counts.most_common(3)])
    ]
    if top_regions.actual_orders.sum() >= 1000:
        errors = (top_regions.actual_orders - top_regions.predicted_orders).abs()
        assert errors.sum() <= 0.28 * top_regions.actual_orders.sum()


@parametrize_queries(
    ["customer_lifetime_value_forecast", "offer_uplift_estimate"], "messy"
)
def test_each_customer_has_one_finite_estimate(result):
    user_ids = select(
        "SELECT DISTINCT user_id FROM purchases", result.data_dir, uses="purchases"
    )
    assert_same_rows([(row["user_id"],) for row in result.rows], user_ids)
    estimates = result.table.to_pandas().select_dtypes("number")
    assert np.isfinite(estimates).all(axis=None)
    assert estimates.filter(like="probability").stack().between(0, 1).all()


@parametrize_queries(
    ["cancellation_risk_model", "low_rating_model", "delivery_time_model"], "messy"
)
def test_order_models_have_no_target_leakage(spark, tmp_path, result):
    tables = load_tables(spark, result.data_dir)

    def override_holdout_columns(**columns: str):
        overrides = {
            name: F.expr(f"if({SCORING_PERIOD_FILTER}, {sql}, {name})")
            for name, sql in columns.items()
        }
        return tables.replacing(market_orders=tables.orders.withColumns(overrides))

    stages = ("order_approved_at", "order_delivered_carrier_ts", "order_delivered_ts")
    delays = {stage: f"{stage} + ({stage} - order_purchase_ts)" for stage in stages}
    if result.name == "cancellation_risk_model":
        swapped_status = (
            "decode(order_status, 'Доставлено', 'Отменено', 'Отменено', 'Доставлено')"
        )
        modified_tables = override_holdout_columns(
            order_status=swapped_status, **delays
        )
        scored_df = orders.cancellation_risk(modified_tables, CUTOFF, tmp_path)
    elif result.name == "low_rating_model":
        train_reviews_df = tables.reviews.join(
            tables.orders.where(SCORING_PERIOD_FILTER), "order_id", "left_anti"
        )
        modified_tables = tables.replacing(order_reviews=train_reviews_df)
        scored_df = orders.low_rating_risk(modified_tables, CUTOFF, tmp_path)
    else:
        scored_df = orders.delivery_time_estimate(
            override_holdout_columns(**delays), CUTOFF, tmp_path
        )

    original_scores = {row["order_id"]: list(row.values())[-1] for row in result.rows}
    assert {row[0]: row[-1] for row in collect_tuples(scored_df)} == pytest.approx(
        original_scores, abs=1e-6
    )


@parametrize_queries("repeat_purchase_model", "messy")
def test_repeat_purchase_model_has_no_leakage_from_later_orders(
    spark, tmp_path, result
):
    tables = load_tables(spark, result.data_dir)
    scored_df = spark.createDataFrame(result.table).select("user_id", "first_order_id")
    later_orders_df = tables.orders.join(tables.users, "buyer_id").join(
        scored_df, "user_id"
    )
    later_orders_df = later_orders_df.where("order_id != first_order_id").select(
        "order_id"
    )
    modified_tables = tables.replacing(
        market_orders=tables.orders.join(later_orders_df, "order_id", "left_anti")
    )
    rescored = collect_rows(
        orders.repeat_purchase_chance(
            modified_tables, date(2024, 1, 1), CUTOFF, tmp_path
        )
    )

    assert any(row["label"] for row in result.rows) and not any(
        row["label"] for row in rescored
    )
    original_scores = {row["user_id"]: row["probability"] for row in result.rows}
    new_scores = {row["user_id"]: row["probability"] for row in rescored}
    assert new_scores == pytest.approx(original_scores, abs=1e-6)


def test_fit_warns_when_max_iterations_reached(spark, tmp_path, monkeypatch):
    df = spark.range(200)
    features = Features({"id": "id"}, {"digit": "id % 10"})
    fit_classifier(df, features, "int(id % 7 < id % 10)", tmp_path)
    assert VersionedOutput(spark, tmp_path).current().properties["converged"]
    monkeypatch.setattr(linear, "_MAX_ITERATIONS", 1)
    with pytest.warns(ConvergenceWarning):
        fit_classifier(df, features, "int(id % 7 < id % 10)", tmp_path)
    assert not VersionedOutput(spark, tmp_path).current().properties["converged"]


def test_stored_model_restores_features_and_handles_nulls_and_unseen_categories(
    spark, tmp_path
):
    train_df = spark.range(20_000).selectExpr(
        "id % 10 AS size", "if(id % 3 = 0, 'far', 'near') AS place"
    )
    features = Features({"size": "size"}, {"place": "place"})
    fit_regressor(train_df, features, "2 * size + if(place = 'far', 6, 0)", tmp_path)
    rows = [(1, "far"), (1, "near"), (None, "near"), (1, "unseen"), (1, None)]
    test_df = create_small_df(spark, rows, "size int, place string")
    scored_df = StoredModel(spark, tmp_path).predict(test_df, "predicted")
    predicted = {row[:2]: row[2] for row in collect_tuples(scored_df)}
    assert [predicted[row] for row in rows[:3]] == pytest.approx([8, 2, 0], abs=0.1)
    assert all(2 < predicted[row] < 8 for row in rows[3:])


@pytest.mark.parametrize("label", [0, 1])
def test_classifier_trained_on_single_class_predicts_that_class(spark, tmp_path, label):
    df = spark.range(50)
    fit_classifier(df, Features({"id": "id"}), str(label), tmp_path)
    probabilities = collect_tuples(
        StoredModel(spark, tmp_path).predict(df, "chance"), "chance"
    )
    assert [prob for (prob,) in probabilities] == pytest.approx([label] * 50, abs=0.05)


def make_synthetic_mart(spark, size: int, **columns: str):
    defaults = {
        "user_id": "string(id)",
        "region": "if(id % 7 < 4, 'North', 'South')",
        "total_orders": "1 + id % 4",
        "avg_order_cost": "10 + id * id % 17",
        "avg_order_rating": "id % 6",
        "num_installment_orders": "id % 2",
        "used_installments": "int(id % 3 = 1)",
        "used_money_transfer": "int(id % 5 = 0)",
        "num_orders_with_promo": "int(id % 11 < 3)",
    }
    return spark.range(size).selectExpr(
        *(f"{sql} AS {name}" for name, sql in (defaults | columns).items())
    )


@pytest.mark.parametrize(
    "size, columns, terms",
    [
        (100, {}, 6),
        (6, {}, 0),
        (100, {"avg_order_cost": "12.30"}, 0),
        (100, {"region": "'North'"}, 0),
        (100, {"used_money_transfer": "int(id % 3 != 1)"}, 0),
        (100, {"total_orders": "if(id % 5 = 0, 3, 7)"}, 0),
    ],
    ids=[
        "sound",
        "too few",
        "constant target",
        "one region",
        "opposite flags",
        "dependent log",
    ],
)
def test_regression_returns_no_rows_for_degenerate_input(spark, size, columns, terms):
    assert (
        order_cost_regression(make_synthetic_mart(spark, size, **columns)).count()
        == terms
    )


def test_clusters_are_deterministic_and_reproducible_from_stored_centroids(
    spark, tmp_path
):
    mart_df = make_synthetic_mart(spark, 600, num_orders_with_promo="0")
    expected = collect_tuples(clusters.customer_clusters(mart_df, tmp_path))
    assert (
        collect_tuples(clusters.customer_clusters(mart_df.repartition(3), tmp_path))
        == expected
    )
    features_df = clusters.build_behaviour_features(mart_df)
    assert (
        collect_tuples(
            clusters.assign_clusters(features_df, read_table(spark, tmp_path))
        )
        == expected
    )


def test_small_mart_clustering_uses_all_rows_across_partitions(spark, monkeypatch):
    original_fit, weights = clusters.KMeans.fit, []

    def spy_fit(estimator, points_df):
        partition_weights_df = points_df.groupBy(F.spark_partition_id()).sum("weight")
        weights.extend(weight for _, weight in partition_weights_df.collect())
        return original_fit(estimator, points_df)

    monkeypatch.setattr(clusters.KMeans, "fit", spy_fit)
    features_df = clusters.build_behaviour_features(make_synthetic_mart(spark, 600))
    clusters.fit_clusters(features_df, k=5, starts=1)
    assert sum(weights) == features_df.count()
    assert max(weights) < sum(weights) / 4


def test_forecast_is_stable_with_one_extra_day_of_history(spark):
    start = date(2024, 10, 1)

    def forecast_last_day(history_days: int) -> float:
        rows = [
            ("North", start - timedelta(lag), 800 - 9 * lag)
            for lag in range(1, history_days + 1)
        ]
        daily_df = create_small_df(
            spark, rows, "region string, purchase_date date, orders bigint"
        )
        return max(collect_tuples(region_demand_forecast(daily_df, start)))[-1]

    assert forecast_last_day(55) == pytest.approx(forecast_last_day(56), rel=0.01)
    assert forecast_last_day(55) == pytest.approx(800 + 9 * 27, rel=0.1)


def test_forecast_extrapolates_trend_and_weekly_seasonality_without_leakage(spark):
    start = date(2024, 10, 1)

    def compute_demand(offset: int) -> int:
        return (2000 + 5 * offset) * (1 if offset % 7 else 2)

    rows = [
        ("North", start + timedelta(days=offset), compute_demand(offset))
        for offset in range(-280, 0)
    ]
    rows += [("North", start, 10**9), ("New", start, 5), ("Gone", date(2001, 1, 1), 3)]
    daily_df = create_small_df(
        spark, rows, "region string, purchase_date date, orders bigint"
    )
    forecast_df = region_demand_forecast(daily_df, start, days=14)
    predicted = sorted(
        collect_tuples(forecast_df, "region", "forecast_date", "predicted_orders")
    )
    assert [row[0] for row in predicted] == ["Gone"] * 14 + ["North"] * 14
    expected = [0] * 14 + [compute_demand(offset) for offset in range(14)]
    assert [row[2] for row in predicted] == pytest.approx(expected, rel=0.02, abs=1e-6)


def test_lifetime_value_predicts_next_year_orders_and_spend(spark, data_dirs):
    purchases_df = get_priced_purchases(load_tables(spark, data_dirs["sf0.1"]))
    forecast = pd.DataFrame(
        collect_rows(lifetime_value_forecast(purchases_df, as_of=date(2023, 12, 31)))
    )
    holdout_rows = select(
        """SELECT user_id, count(*), coalesce(sum(total_price), 0)::DOUBLE
        FROM purchases LEFT JOIN delivered_order_cost USING (order_id)
        WHERE bought::DATE BETWEEN DATE '2024-01-01' AND DATE '2023-12-31' + 360 GROUP BY 1""",
        data_dirs["sf0.1"],
        uses="purchases, delivered_order_cost",
    )
    actual = pd.DataFrame(
        holdout_rows, columns=["user_id", "later_orders", "later_spend"]
    )
    merged = forecast.merge(actual, how="left").fillna(0)
    assert merged.expected_orders_next_year.sum() == pytest.approx(
        merged.later_orders.sum(), rel=0.25
    )
    assert merged.expected_spend_next_year.sum() == pytest.approx(
        merged.later_spend.sum(), rel=0.25
    )
    assert (
        area_under_curve(merged.later_orders > 0, merged.expected_orders_next_year)
        >= 0.75
    )
    top_decile = merged.nlargest(len(merged) // 10, "lifetime_value")
    assert top_decile.later_spend.sum() >= 0.5 * merged.later_spend.sum()


def test_lifetime_value_uses_full_purchase_history(spark):
    today = date(2024, 12, 31)
    days_ago = {"regular": [0, *range(1000, 2800, 30)], "rare": [0, 2770]}
    days_ago |= {
        "silent": [940, 970],
        "long silent": [3300, 3330],
        "constant": range(0, 12_000, 15),
    }
    days_ago |= {f"u{i}": range(i * 17, 3650, 200 + i * 9) for i in range(200)}
    rows = [
        (user, today - timedelta(days=lag))
        for user in days_ago
        for lag in days_ago[user]
    ]
    purchases_df = create_small_df(
        spark, rows, "user_id string, order_purchase_ts date"
    )
    forecast = lifetime_value_forecast(
        purchases_df.withColumn("total_price", F.lit(50.0))
    )
    forecast = forecast.toPandas().set_index("user_id")
    assert np.isfinite(forecast).all(axis=None)
    predicted_orders = forecast.expected_orders_next_year
    prob_active = forecast.probability_active
    assert (
        predicted_orders["constant"]
        > predicted_orders["regular"]
        > 5 * predicted_orders["rare"]
    )
    assert prob_active["silent"] > 5 * prob_active["long silent"]


def test_lifetime_value_extrapolates_steep_noise_free_price_trend(spark):
    purchases_df = spark.range(730).selectExpr(
        "string(id) AS user_id",
        "date_sub(DATE '2024-12-31', int(id)) AS order_purchase_ts",
        "100 * pow(2, -id / 360) AS total_price",
    )
    costs = lifetime_value_forecast(purchases_df).toPandas().expected_order_cost
    assert list(costs) == pytest.approx([100 * math.sqrt(2)] * 730, rel=0.05)


def estimate_synthetic_uplift(
    spark, work_dir, cost_factor, return_chance
) -> pd.DataFrame:
    """Estimate uplift on a synthetic A/B test where expensive orders are paid in installments."""
    rng = random.Random(11)
    shop = Shop()

    def add_order(user_id: str, region: str, day: int, median_cost: float) -> None:
        cost = round(median_cost * rng.lognormvariate(0, 0.3), 2)
        purchase_ts = datetime(2023, 1, 1) + timedelta(days=day)
        payments = [(1, CARD, 6 if cost > 100 else 1)]
        shop.order(
            f"{user_id}-{day}",
            user_id,
            region,
            DELIVERED,
            purchase_ts,
            payments,
            [(cost, 0)],
        )

    for user_id in map(str, range(16_000)):
        region, offer, arm = map(
            rng.choice, (["North", "South"], [INSTALLMENTS, PROMO], ARMS)
        )
        treatment = offer if arm == "test" else None
        add_order(user_id, region, 0, 100)
        shop.assign(user_id, offer, arm, "2023-01-01")
        if rng.random() < return_chance(treatment):
            add_order(user_id, region, 30, 100 * cost_factor(treatment, region))
    return offer_uplift(shop.load(spark, work_dir), work_dir / "effects").toPandas()


def test_uplift_recovers_known_treatment_effects(spark, tmp_path):
    """Installments raise order cost by 50% in the North only; promo codes raise the repeat rate."""
    estimates = estimate_synthetic_uplift(
        spark,
        tmp_path,
        cost_factor=lambda offer, region: (
            1.5 if (offer, region) == (INSTALLMENTS, "North") else 1
        ),
        return_chance=lambda offer: 0.7 if offer == PROMO else 0.5,
    )
    by_region = estimates.groupby("region")
    effects = by_region.mean(numeric_only=True)
    assert list(effects.installments_cost_uplift) == pytest.approx([50, 0], abs=5)
    assert list(effects.promo_cost_uplift) == pytest.approx([0, 0], abs=5)
    assert list(effects.installments_repeat_uplift) == pytest.approx([0, 0], abs=0.05)
    assert list(effects.promo_repeat_uplift) == pytest.approx([0.2, 0.2], abs=0.05)
    assert list(by_region.best_offer.agg(pd.Series.mode)) == ["installments", "promo"]


def test_uplift_is_robust_to_installment_selection_bias(spark, tmp_path):
    estimates = estimate_synthetic_uplift(
        spark, tmp_path, lambda offer, region: 1, lambda offer: 0.3
    )
    assert estimates.filter(like="cost_uplift").abs().mean().max() < 2
    assert (estimates.best_offer == "none").mean() > 0.9
