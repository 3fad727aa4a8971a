"""Ordinary least-squares (OLS) regression of average order cost on the mart's customer features."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.mart.breakdowns import filter_identified_users
from ordermart.operators.frames import create_small_df
from ordermart.sources.scratch import materialize

_TERMS = {
    "used_installments": "used_installments",
    "used_money_transfer": "used_money_transfer",
    "used_promo": "num_orders_with_promo > 0",
    "log_orders": "ln(total_orders)",
    "largest_region": "region = largest",
}
_TARGET = "ln(avg_order_cost)"
_RESULT_SCHEMA = (
    "term string, coefficient double, std_error double, r_squared double, n_rows bigint"
)
_COLLINEARITY_TOLERANCE = 1e-10


def order_cost_regression(mart: DataFrame) -> DataFrame:
    """Regress log average order cost and return each term's coefficient and standard error.

    Spark computes the means and covariances in one pass, and the fit is solved from them on the
    driver. The result is empty if there are too few customers, the target is constant or the terms
    are collinear.
    """
    customers = materialize(
        filter_identified_users(mart).where("avg_order_cost > 0"), "customers"
    )
    region_counts = customers.groupBy("region").count()
    largest_region = (
        region_counts.orderBy(F.desc("count"), "region")
        .limit(1)
        .select("region")
        .scalar()
    )
    variables = [*_TERMS.values(), _TARGET]
    observations = customers.withColumn("largest", largest_region).selectExpr(
        *(f"double({sql}) AS v{i}" for i, sql in enumerate(variables))
    )

    columns = observations.columns
    covariance_exprs = (
        f"covar_pop({a}, {b})" for a, b in combinations_with_replacement(columns, 2)
    )
    n_rows, all_nonconstant, means, upper_triangle = observations.selectExpr(
        "count(*)",
        " AND ".join(f"min({name}) < max({name})" for name in columns),
        f"array({', '.join(f'avg({name})' for name in columns)})",
        f"array({', '.join(covariance_exprs)})",
    ).first()

    results = []
    if n_rows > len(_TERMS) + 1 and all_nonconstant:
        covariance = np.zeros((len(columns), len(columns)))
        covariance[np.triu_indices(len(columns))] = upper_triangle
        results = _fit_least_squares(
            n_rows, np.array(means), covariance + np.triu(covariance, 1).T
        )
    return create_small_df(mart.sparkSession, results, _RESULT_SCHEMA)


def _fit_least_squares(
    n_rows: int, means: np.ndarray, covariance: np.ndarray
) -> list[tuple]:
    """Regress the last variable on the others and an intercept."""
    cov_xx = covariance[:-1, :-1]
    cov_xy = covariance[:-1, -1]
    target_variance = covariance[-1, -1]
    std_devs = np.sqrt(np.diag(cov_xx))
    correlation = cov_xx / np.outer(std_devs, std_devs)
    if np.linalg.eigvalsh(correlation).min() < _COLLINEARITY_TOLERANCE:
        return []

    inv_cov = np.linalg.inv(cov_xx)
    slopes = inv_cov @ cov_xy
    intercept = means[-1] - means[:-1] @ slopes
    residual_variance = max(target_variance - slopes @ cov_xy, 0.0)
    error_scale = residual_variance / (n_rows - len(slopes) - 1)
    std_errors = np.sqrt(
        error_scale * np.r_[1 + means[:-1] @ inv_cov @ means[:-1], np.diag(inv_cov)]
    )
    return [
        (
            term,
            float(coef),
            float(std_error),
            float(1 - residual_variance / target_variance),
            n_rows,
        )
        for term, coef, std_error in zip(
            ["intercept", *_TERMS], [intercept, *slopes], std_errors
        )
    ]
