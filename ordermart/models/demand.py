"""A forecast of daily orders per region.

A single region's daily counts are too noisy to estimate a trend or weekly seasonality, so both are
fitted on all regions pooled. Only the level is estimated per region, as its recent orders relative
to that shared baseline. Even a region with a single order gets a forecast. The full history is
used, with exponentially decaying weights.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.sources.scratch import materialize

_SHAPE_HALF_LIFE_DAYS = 182
_LEVEL_HALF_LIFE_DAYS = 42
# Ridge penalty on the slope: with four weeks of history, the trend is shrunk by half.
_SLOPE_PENALTY = 28**3 / 12
# Pseudo-count added to each weekday's actual and expected orders, to shrink noisy factors towards 1.
_WEEKDAY_PRIOR_ORDERS = 20


def region_demand_forecast(
    daily_orders: DataFrame, start: date, days: int = 28
) -> DataFrame:
    """Return predicted and actual orders for ``days`` from ``start``, fitted on earlier dates only.

    ``daily_orders`` has ``orders`` per ``region`` and ``purchase_date``. Every region with an
    order before ``start`` gets a forecast.
    """
    counts = daily_orders.where("region IS NOT NULL").select(
        "region", F.date_diff("purchase_date", F.lit(start)).alias("day"), "orders"
    )
    counts = materialize(counts.where(F.col("day") < days), "daily-orders")
    history = counts.where("day < 0")

    baseline = _fit_trend_and_seasonality(history, days)
    days_ago = np.arange(len(baseline) - days, 0, -1)
    weighted_baseline = float(
        baseline[:-days] @ 0.5 ** (days_ago / _LEVEL_HALF_LIFE_DAYS)
    )
    weighted_orders = F.sum(
        F.col("orders") * F.pow(2.0, F.col("day") / _LEVEL_HALF_LIFE_DAYS)
    )
    forecast = (
        history.groupBy("region")
        .agg(
            F.zeroifnull(F.try_divide(weighted_orders, F.lit(weighted_baseline))).alias(
                "level"
            )
        )
        .select(
            "*", F.posexplode(F.lit(baseline[-days:].tolist())).alias("day", "shape")
        )
    )
    return forecast.join(counts, ["region", "day"], "left").select(
        "region",
        F.date_add(F.lit(start), "day").alias("forecast_date"),
        F.zeroifnull("orders").alias("actual_orders"),
        F.expr("level * shape AS predicted_orders"),
    )


def _fit_trend_and_seasonality(history: DataFrame, horizon_days: int) -> np.ndarray:
    """Return a linear trend times weekday factors, from the first order through the forecast horizon.

    The fit uses weighted sums per weekday and only includes days on which the marketplace had orders.
    """
    daily_totals = history.groupBy("day").agg(F.sum("orders").alias("orders"))
    weight = F.pow(2.0, F.col("day") / _SHAPE_HALF_LIFE_DAYS)
    day = F.col("day").cast("double")
    terms = (F.lit(1), day, day * day, F.col("orders"), day * F.col("orders"))
    by_weekday = daily_totals.groupBy(F.pmod("day", F.lit(7)).alias("weekday"))
    by_weekday = by_weekday.agg(
        F.min("day"), *(F.sum(weight * term) for term in terms)
    ).collect()
    sums, first_day = np.zeros((len(terms), 7)), -1
    for weekday, min_day, *weekday_sums in by_weekday:
        sums[:, weekday], first_day = weekday_sums, min(first_day, min_day)

    day_offsets = np.arange(first_day, horizon_days)
    weights, sum_x, sum_xx, sum_y, sum_xy = sums
    if not weights.any():
        return np.zeros(len(day_offsets))
    mean_day = sum_x.sum() / weights.sum()
    mean_orders = sum_y.sum() / weights.sum()
    slope = (sum_xy - mean_day * sum_y).sum() / (
        (sum_xx - mean_day * sum_x).sum() + _SLOPE_PENALTY
    )
    intercept = mean_orders - slope * mean_day
    expected_orders = (intercept * weights + slope * sum_x).clip(min=0)
    weekday_factors = (sum_y + _WEEKDAY_PRIOR_ORDERS) / (
        expected_orders + _WEEKDAY_PRIOR_ORDERS
    )
    return (intercept + slope * day_offsets).clip(min=0) * weekday_factors[
        day_offsets % 7
    ]
