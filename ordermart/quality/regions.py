"""Correct and impute buyer regions, since the mart matches region names exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.operators.frames import join_null_safe
from ordermart.quality.spellings import near_misses
from ordermart.sources.schemas import SCHEMAS, USERS
from ordermart.sources.scratch import materialize
from ordermart.sources.versions import store_table


def repair_regions(users: DataFrame, location: str) -> DataFrame:
    """Write the buyers with repaired regions, and return each buyer's old and new region.

    ``repair`` records the action: a misspelling is 'respelled' to its canonical value, and any other
    name is 'kept'. A null or empty region is 'inferred' by strict majority of the buyers that have
    a region and the same five-digit postal prefix; otherwise it is null and marked 'unknown'. The
    written table is a drop-in replacement for the source table.
    """
    fixes = near_misses(users.selectExpr("'region' AS column_name", "region AS value"))
    fixes = materialize(
        fixes.selectExpr("value AS old_region", "usual_value"), "near-misses"
    )
    corrected = users.withColumnRenamed("region", "old_region").join(
        fixes, "old_region", "left"
    )
    corrected = corrected.withColumn(
        "named", F.expr("coalesce(usual_value, nullif(old_region, ''))")
    )

    votes = corrected.where(
        F.isnotnull("named") & F.col("zip_code_prefix").rlike(r"\A[0-9]{5}\z")
    )
    majority_regions = (
        votes.groupBy("zip_code_prefix", "named")
        .count()
        .groupBy("zip_code_prefix")
        .agg(
            F.expr(
                "if(2 * max(count) > sum(count), max_by(named, count), NULL) AS majority"
            )
        )
    )
    repaired = join_null_safe(
        corrected, majority_regions, ["zip_code_prefix"], "left"
    ).selectExpr(
        "buyer_id",
        "user_id",
        "zip_code_prefix",
        "old_region",
        "coalesce(named, majority) AS region",
        """CASE
            WHEN usual_value IS NOT NULL THEN 'respelled'
            WHEN named IS NOT NULL THEN 'kept'
            WHEN majority IS NOT NULL THEN 'inferred'
            ELSE 'unknown'
        END AS repair""",
    )
    repaired = materialize(repaired, "repaired-buyers")
    store_table(repaired.select(SCHEMAS[USERS].names), location)
    return repaired.select("buyer_id", "old_region", "region", "repair")
