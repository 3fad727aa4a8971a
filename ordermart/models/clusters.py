"""Behavioural customer segmentation using k-means on mart features."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.concurrency import for_each_concurrently
from ordermart.mart.breakdowns import filter_identified_users
from ordermart.models.convergence import converged
from ordermart.operators.frames import create_small_df
from ordermart.sources.scratch import cached, materialize
from ordermart.sources.versions import store_table

_FEATURES = {
    "log_orders": "ln(total_orders)",
    "log_order_cost": "log1p(greatest(avg_order_cost, 0))",
    "rating": "zeroifnull(avg_order_rating)",
    "installment_share": "num_installment_orders / total_orders",
    "promo_share": "num_orders_with_promo / total_orders",
}
_MODEL_SCHEMA = "feature string, mean double, deviation double, centres array<double>, converged boolean"
# Floating-point sums vary slightly between runs; rounding keeps the stored model deterministic.
_DECIMALS = 10
_CUSTOMERS_PER_TASK = 500_000
# Independent of session settings so that seeded initialisation is the same on any Spark cluster.
_MIN_TASKS = 8
_MAX_ITERATIONS = 300

Scales = dict[str, tuple[float, float]]


def customer_clusters(mart: DataFrame, location: str, k: int = 5) -> DataFrame:
    """Fit and store ``k`` centroids, then assign each customer to the nearest one."""
    customers = materialize(build_behaviour_features(mart), "behaviour")
    return assign_clusters(customers, store_table(fit_clusters(customers, k), location))


def build_behaviour_features(mart: DataFrame) -> DataFrame:
    """Compute the five unscaled clustering features for each identified customer."""
    feature_exprs = (f"double({sql}) AS {name}" for name, sql in _FEATURES.items())
    return filter_identified_users(mart).selectExpr("user_id", "region", *feature_exprs)


def fit_clusters(customers: DataFrame, k: int, starts: int = 3) -> DataFrame:
    """Fit k-means and return the model as one row per feature.

    Each row holds the feature's mean, standard deviation and standardised centroid coordinates.
    K-means can converge to a poor local optimum, so the lowest-cost model from ``starts`` seeded
    runs is selected. The ``converged`` column records whether that run converged.
    """
    spark = customers.sparkSession
    scales = _compute_scales(customers)
    if not scales:
        return create_small_df(spark, [], _MODEL_SCHEMA)

    # Seeded initialisation samples by row position, so partition and sort deterministically.
    num_partitions = max(_MIN_TASKS, math.ceil(customers.count() / _CUSTOMERS_PER_TASK))
    unique_points = customers.groupBy(*_FEATURES).agg(F.count("*").alias("weight"))
    unique_points = unique_points.repartition(
        num_partitions, F.xxhash64(*_FEATURES)
    ).sortWithinPartitions(*_FEATURES)
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    points = assembler.transform(_standardise(unique_points, scales)).select(
        "features", "weight"
    )
    with cached(points) as points:

        def fit(seed: int) -> KMeansModel:
            # Unlike the block solver, the row solver handles fewer than k distinct points.
            kmeans = KMeans(k=k, seed=seed, weightCol="weight", tol=1e-3, solver="row")
            return kmeans.setMaxIter(_MAX_ITERATIONS).fit(points)

        models = for_each_concurrently(fit, range(starts))
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9g}")
    )
    centroids = sorted(
        centroid.round(_DECIMALS).tolist() for centroid in best_model.clusterCenters()
    )
    has_converged = converged("k-means", best_model.summary.numIter, _MAX_ITERATIONS)
    model_rows = [
        (name, *scales[name], list(values), has_converged)
        for name, values in zip(scales, zip(*centroids))
    ]
    return create_small_df(spark, model_rows, _MODEL_SCHEMA)


def assign_clusters(customers: DataFrame, model: DataFrame) -> DataFrame:
    """Return each customer's nearest cluster and centroid distance in a :func:`fit_clusters` model."""
    model_rows = model.take(len(_FEATURES))
    scales = {row.feature: (row.mean, row.deviation) for row in model_rows}
    squared_distances = (
        " + ".join(
            f"pow({name} - ({value!r}D), 2)"
            for name, value in sorted(zip(scales, centroid))
        )
        for centroid in zip(*(row.centres for row in model_rows))
    )
    return (
        _standardise(customers, scales)
        .withColumn(
            "squares",
            F.expr(f"array({', '.join(squared_distances)})").cast("array<double>"),
        )
        .selectExpr(
            "user_id",
            "region",
            "int(array_position(squares, array_min(squares))) - 1 AS cluster_id",
            "sqrt(array_min(squares)) AS distance",
        )
    )


def _compute_scales(customers: DataFrame) -> Scales:
    """Return each feature's mean and population standard deviation, or ``{}`` for empty input."""
    summary = customers.selectExpr(
        *(f"array(avg({name}), stddev_pop({name})) AS {name}" for name in _FEATURES)
    ).first()
    return {
        name: (round(mean, _DECIMALS), round(stddev, _DECIMALS))
        for name, (mean, stddev) in summary.asDict().items()
        if mean is not None
    }


def _standardise(customers: DataFrame, scales: Scales) -> DataFrame:
    return customers.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in scales.items()
        }
    )
