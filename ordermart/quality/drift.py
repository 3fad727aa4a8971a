"""Feature drift between two versions of the mart, used to detect stale models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermart.mart.breakdowns import MAIN_FEATURES, filter_identified_users
from ordermart.mart.storage import durations_as_seconds
from ordermart.operators.quantiles import exact_quantiles

_DECILES = {f"decile_{n}": n / 10 for n in range(1, 10)}
# Lower bound on a bin's share, which keeps the logarithm finite for empty bins.
_MIN_SHARE = 1e-4


def mart_feature_drift(
    old_mart: DataFrame, new_mart: DataFrame, features: tuple[str, ...] = MAIN_FEATURES
) -> DataFrame:
    """Compute each feature's mean in two stored marts and its population stability index (PSI).

    Bin edges are the old mart's exact deciles. Each edge value also gets its own bin, so drift is
    still detected in flags and order counts, whose deciles coincide. A PSI below 0.1 is commonly
    read as stable and one above 0.25 as a large shift.
    """
    old_values, new_values = (
        _unpivot_features(mart, features) for mart in (old_mart, new_mart)
    )
    deciles = exact_quantiles(
        old_values, ["feature"], "value", _DECILES, interpolate=False
    )
    bin_edges = deciles.select("feature", F.array(*_DECILES).alias("edges"))
    bin_id = sum(
        F.signum(F.col("value") - F.col("edges")[n]) for n in range(len(_DECILES))
    )
    bins = (
        old_values.withColumn("old", F.col("value"))
        .unionByName(
            new_values.withColumn("new", F.col("value")), allowMissingColumns=True
        )
        # Safe to broadcast: there is only one row per feature.
        .join(F.broadcast(bin_edges), "feature")
        .groupBy("feature", bin_id.alias("bin"))
        .agg(
            *(F.count(side).alias(f"{side}_rows") for side in ("old", "new")),
            *(F.sum(side).alias(f"{side}_sum") for side in ("old", "new")),
        )
    )
    feature_window = Window.partitionBy("feature")
    shares = {
        f"{side}_share": F.greatest(
            F.try_divide(f"{side}_rows", F.sum(f"{side}_rows").over(feature_window)),
            F.lit(_MIN_SHARE),
        )
        for side in ("old", "new")
    }
    return (
        bins.withColumns(shares)
        .groupBy("feature")
        .agg(
            F.expr("try_divide(sum(old_sum), sum(old_rows)) AS old_mean"),
            F.expr("try_divide(sum(new_sum), sum(new_rows)) AS new_mean"),
            F.expr(
                "sum((new_share - old_share) * ln(new_share / old_share)) AS stability_index"
            ),
        )
    )


def _unpivot_features(mart: DataFrame, features: tuple[str, ...]) -> DataFrame:
    numeric_features = durations_as_seconds(filter_identified_users(mart)).selectExpr(
        *(f"double({name}) AS {name}" for name in features)
    )
    return numeric_features.unpivot([], list(features), "feature", "value").dropna()
