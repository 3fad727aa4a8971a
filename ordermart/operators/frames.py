"""Helpers to join, union, aggregate and create DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on same-named keys with null-safe equality; ``how`` is inner or any left join.

    Also use this when the left side may be skewed. Adaptive query execution splits a hot key only
    if both sides come straight from a shuffle and no downstream operator relies on the join's
    partitioning. A plain join next to an aggregation on the same key reuses that aggregation's
    shuffle and so cannot be split; null-safe keys always get their own shuffles.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum every other column, keeping the column names."""
    sums = (F.expr(f"sum({name}) AS {name}") for name in df.columns if name not in keys)
    return df.groupBy(*keys).agg(*sums)


def overall(df: DataFrame, aggregate: Column) -> Column:
    """Return a global aggregate of ``df`` as a scalar subquery, usable in any other DataFrame."""
    return df.select(aggregate).scalar()


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, such as a model's parameters.

    The rows are converted through Arrow, so evaluating the result needs no Python worker.
    """
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
