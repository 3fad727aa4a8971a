"""Column-level profiling of the source tables."""

from pyspark.sql import DataFrame

from ordermart.operators.frames import stack
from ordermart.sources.schemas import SOURCE_TABLES
from ordermart.sources.tables import Marketplace


def source_profile(tables: Marketplace) -> DataFrame:
    """Run :func:`profile_columns` on all five source tables."""
    return stack(profile_columns(tables.table(name), name) for name in SOURCE_TABLES)


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Compute row, null and exact distinct counts for every column in a single table scan."""
    column_stats_sql = ", ".join(f"""struct(
            '{name}' AS column_name,
            count(*) AS row_count,
            count_if({name} IS NULL) AS null_count,
            count(DISTINCT {name}) AS distinct_count
        )""" for name in df.columns)
    return df.selectExpr(f"array({column_stats_sql}) AS columns").selectExpr(
        f"'{table_name}' AS table_name", "inline(columns)"
    )
