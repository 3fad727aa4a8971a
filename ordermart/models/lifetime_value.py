"""Customer lifetime value forecasting.

This is a discrete-time buy-till-you-die model (Fader, Hardie and Shang, 2010). In each 15-day
period a customer may churn permanently and otherwise may purchase, each with a customer-specific
probability. The sufficient statistic for a customer is their purchase *pattern*: the number of
periods with a repeat purchase (frequency), the last such period (recency) and their tenure. Spark
aggregates the purchases to a customer count per pattern. A mixture over a grid of the two
probabilities is fitted by Newton's method from sums over those counts, and the forecasts are joined
back by pattern.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.functions.numbers import ratio
from ordermart.functions.times import date_of
from ordermart.models.convergence import converged
from ordermart.operators.frames import overall
from ordermart.sources.scratch import materialize
from ordermart.workers import ship_package_to_executors

_PERIOD_DAYS = 15
_PERIODS_PER_YEAR = 24
_PATTERN_COLUMNS = ["repeat_periods", "last_period", "known_periods"]
_FORECAST_SCHEMA = (
    "repeat_periods int, last_period int, known_periods int, "
    "probability_active double, periods_next_year double, periods_discounted double"
)
_PROBABILITY_GRID = np.geomspace(0.004, 0.98, 16)
_BUY, _LEAVE = (
    grid.ravel() for grid in np.meshgrid(_PROBABILITY_GRID, _PROBABILITY_GRID)
)
# Prior pseudo-count of customers, spread evenly over the mixture components so no weight reaches 0.
_PRIOR_CUSTOMERS = 16
_MAX_NEWTON_STEPS = 60
# Prior weight, in orders or periods, for shrinking a customer's averages towards the global average.
_PRIOR_WEIGHT = 2
# Prior standard deviation of the daily drift in order cost: about 20% a year in either direction.
_PRIOR_DAILY_DRIFT = 0.0005


def lifetime_value_forecast(
    priced_purchases: DataFrame, as_of: date | None = None, discount_rate: float = 0.1
) -> DataFrame:
    """Forecast each customer's active probability, next-year orders and spend, and lifetime value.

    ``lifetime_value`` is all expected future spend, discounted to ``as_of`` at the annual
    ``discount_rate``. Only purchases up to ``as_of`` are used; it defaults to the latest purchase
    date. A cancelled order counts as a zero-cost order. Amounts are at the price level expected for
    the coming year.
    """
    customers = materialize(
        _build_customer_histories(priced_purchases, as_of), "customers"
    )
    patterns = materialize(customers.groupBy(_PATTERN_COLUMNS).count(), "patterns")
    ship_package_to_executors(patterns.sparkSession)
    forecasts = materialize(
        _forecast_patterns(patterns, _fit_mixture_weights(patterns), discount_rate),
        "outlooks",
    )

    def smoothed_ratio(numerator: str, denominator: str) -> Column:
        global_ratio = overall(customers, ratio(F.sum(numerator), F.sum(denominator)))
        return (F.col(numerator) + _PRIOR_WEIGHT * global_ratio) / (
            F.col(denominator) + _PRIOR_WEIGHT
        )

    return (
        customers.join(forecasts, _PATTERN_COLUMNS)
        .withColumn("order_cost", smoothed_ratio("spent", denominator="orders"))
        .withColumn(
            "orders_per_period", smoothed_ratio("orders", denominator="active_periods")
        )
        .selectExpr(
            "user_id",
            "orders",
            "days_since_last_order",
            "probability_active",
            "order_cost AS expected_order_cost",
            "periods_next_year * orders_per_period AS expected_orders_next_year",
            "periods_next_year * orders_per_period * order_cost AS expected_spend_next_year",
            "periods_discounted * orders_per_period * order_cost AS lifetime_value",
        )
    )


def _build_customer_histories(
    priced_purchases: DataFrame, as_of: date | None
) -> DataFrame:
    dated_purchases = priced_purchases.withColumn("day", date_of("order_purchase_ts"))
    purchases = materialize(
        dated_purchases.select("user_id", "day", "total_price"), "purchases"
    )
    cutoff_date = F.lit(as_of) if as_of else overall(purchases, F.max("day"))
    history = purchases.withColumn("days_ago", F.date_diff(cutoff_date, "day")).where(
        "days_ago >= 0"
    )
    return (
        _adjust_to_next_year_prices(history)
        .groupBy(
            "user_id", F.expr(f"int(days_ago div {_PERIOD_DAYS})").alias("periods_ago")
        )
        .agg(
            F.count("*").alias("orders"),
            F.sum("total_price").alias("spent"),
            F.min("days_ago").alias("days_ago"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("orders").alias("orders"),
            F.greatest(F.sum("spent"), F.lit(0.0)).alias("spent"),
            F.min("days_ago").alias("days_since_last_order"),
            F.count("*").alias("active_periods"),
            F.expr("int(count(*) - 1) AS repeat_periods"),
            F.expr("max(periods_ago) - min(periods_ago) AS last_period"),
            F.max("periods_ago").alias("known_periods"),
        )
    )


def _adjust_to_next_year_prices(purchases: DataFrame) -> DataFrame:
    """Extrapolate each order's cost to the middle of next year using the marketplace's cost trend.

    The trend is shrunk by its standard error, so it is near zero for a short or noisy history.
    """
    regr_args = (F.ln("total_price"), -F.col("days_ago"))
    variance = (F.regr_syy(*regr_args) + 1) / (F.regr_count(*regr_args) + 1)
    drift = F.zeroifnull(
        F.regr_sxy(*regr_args)
        / (F.regr_sxx(*regr_args) + variance / _PRIOR_DAILY_DRIFT**2)
    )
    horizon_days = F.col("days_ago") + _PERIODS_PER_YEAR * _PERIOD_DAYS / 2
    growth = F.exp(overall(purchases, drift) * horizon_days)
    return purchases.withColumn("total_price", F.col("total_price") * growth)


def _compute_likelihoods(patterns: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return P(pattern) and P(pattern, still active) per pattern (rows) and component (columns).

    Each row is rescaled to avoid underflow on long histories; the factor cancels on normalisation.
    """
    frequency, recency, tenure = (
        patterns[name].to_numpy()[:, None] for name in _PATTERN_COLUMNS
    )
    p_idle = (1 - _LEAVE) * (1 - _BUY)
    log_likelihood = frequency * np.log((1 - _LEAVE) * _BUY) + (
        recency - frequency
    ) * np.log(p_idle)
    p_to_last_purchase = np.exp(
        log_likelihood - log_likelihood.max(axis=1, keepdims=True)
    )
    p_active = p_to_last_purchase * p_idle ** (tenure - recency)
    return p_active + (p_to_last_purchase - p_active) * _LEAVE / (1 - p_idle), p_active


def _fit_mixture_weights(patterns: DataFrame) -> np.ndarray:
    """Return the MAP estimate of the mixture weights. Each step is one pass over the patterns."""
    n_customers = patterns.agg(F.sum("count")).first()[0]
    weights = np.full(len(_BUY), 1 / len(_BUY))
    steps = 0
    while n_customers and steps < _MAX_NEWTON_STEPS:
        factors, improvement = _newton_step(
            weights, _sum_posterior_outer_products(patterns, weights)
        )
        weights = weights * factors / (weights @ factors)
        if improvement < 1e-6 * n_customers:
            break
        steps += 1
    converged("the lifetime value model", steps, _MAX_NEWTON_STEPS)
    return weights


def _sum_posterior_outer_products(
    patterns: DataFrame, weights: np.ndarray
) -> np.ndarray:
    """Sum the outer products of the posterior component probabilities over all customers."""
    shape = (len(weights), len(weights))

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            joint = _compute_likelihoods(batch)[0] * weights
            posterior = joint / joint.sum(axis=1, keepdims=True)
            total += posterior.T @ (posterior * batch["count"].to_numpy()[:, None])
        yield pa.record_batch({"total": [total.tobytes()]})

    partition_sums = patterns.mapInArrow(sum_partition, "total binary").rdd
    return (
        partition_sums.map(lambda row: np.frombuffer(row.total))
        .treeReduce(np.add)
        .reshape(shape)
    )


def _newton_step(
    weights: np.ndarray, curvature: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return weight multipliers maximising the log-prior plus a quadratic log-likelihood model.

    Also returns the approximate improvement in the objective. The step is damped so that no weight
    drops by more than 90%, because the quadratic approximation does not hold that far out.
    """
    prior = _PRIOR_CUSTOMERS / len(weights)
    likelihood_gradient = (
        curvature.sum(axis=1) - (curvature.sum() + _PRIOR_CUSTOMERS) * weights
    )
    factors = np.ones(len(weights))
    for _ in range(_MAX_NEWTON_STEPS):
        gradient = likelihood_gradient - curvature @ (factors - 1) + prior / factors
        step = np.linalg.solve(curvature + np.diag(prior / factors**2), gradient)
        factors += step / max(1, np.max(-step / factors) / 0.9)
        if gradient @ step < 1e-6:
            break
    return 0.1 + 0.9 * factors, float((likelihood_gradient + prior) @ (factors - 1))


def _forecast_patterns(
    patterns: DataFrame, weights: np.ndarray, discount_rate: float
) -> DataFrame:
    """Return each pattern's probability of being active and expected number of purchase periods."""
    retention = 1 - _LEAVE
    discounted_retention = retention / (1 + discount_rate) ** (1 / _PERIODS_PER_YEAR)
    periods_next_year = _BUY * retention * (1 - retention**_PERIODS_PER_YEAR) / _LEAVE
    periods_discounted = _BUY * discounted_retention / (1 - discounted_retention)

    def forecast_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            likelihood, active_likelihood = _compute_likelihoods(batch)
            active_posterior = (
                active_likelihood * weights / (likelihood @ weights)[:, None]
            )
            forecast = {
                "probability_active": active_posterior.sum(axis=1).clip(max=1),
                "periods_next_year": active_posterior @ periods_next_year,
                "periods_discounted": active_posterior @ periods_discounted,
            }
            yield pa.record_batch(
                {name: batch[name] for name in _PATTERN_COLUMNS} | forecast
            )

    return patterns.mapInArrow(forecast_partition, _FORECAST_SCHEMA)
