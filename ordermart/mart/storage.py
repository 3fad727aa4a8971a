"""Mart schema and storage.

Stored and exported tables represent lifetimes as intervals. For compatibility with all clients,
query results expose them as numeric seconds in columns with a ``_seconds`` suffix.
"""

from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DayTimeIntervalType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
)

from ordermart.functions.times import seconds, seconds_to_interval
from ordermart.mart.customers import MART_KEY
from ordermart.sources.csv_files import import_csv
from ordermart.sources.keyed_table import KeyedTable
from ordermart.sources.schemas import duration_columns, schema_of
from ordermart.sources.versions import VersionedOutput, store_table

MART_SCHEMA = schema_of(
    user_id=StringType(),
    region=StringType(),
    first_order_ts=TimestampNTZType(),
    last_order_ts=TimestampNTZType(),
    lifetime=DayTimeIntervalType(),
    total_orders=LongType(),
    avg_order_rating=DoubleType(),
    num_orders_with_rating=LongType(),
    num_canceled_orders=LongType(),
    canceled_orders_ratio=DoubleType(),
    total_order_costs=DecimalType(18, 2),
    avg_order_cost=DecimalType(18, 2),
    num_installment_orders=LongType(),
    num_orders_with_promo=LongType(),
    used_money_transfer=IntegerType(),
    used_installments=IntegerType(),
    used_cancel=IntegerType(),
)

MART_TABLE = "product_user_features"

_SECONDS_SUFFIX = "_seconds"
_LOCATION_PROPERTY = "ordermart.location"


def write_mart(mart: DataFrame, location: str, **properties: Any) -> DataFrame:
    """Overwrite the stored mart and return a DataFrame that reads it back.

    The mart is not partitioned by region: region names are free text and may not be valid directory
    names, and every report reads all regions anyway.
    """
    return store_table(mart.to(MART_SCHEMA), location, **properties)


def read_mart(spark: SparkSession, location: str) -> DataFrame:
    """Read the mart from a stored table, a refreshed table or a plain Parquet directory."""
    table = KeyedTable(spark, location, MART_KEY)
    if table.exists():
        return _conform_to_mart_schema(table.read(), location)
    try:
        df = spark.read.parquet(str(location))
    except AnalysisException as error:
        raise FileNotFoundError(f"no mart has been stored in {location}") from error
    return _conform_to_mart_schema(df, location)


def read_mart_table(spark: SparkSession, table: str = MART_TABLE) -> DataFrame:
    """Read the mart from a table in the session catalog, such as ``analytics.customers``."""
    if not spark.catalog.tableExists(table):
        raise FileNotFoundError(f"the catalog has no table {table}")
    return _conform_to_mart_schema(spark.table(table), table)


def publish_mart_table(mart: DataFrame, location: str, table: str = MART_TABLE) -> None:
    """Publish the mart as the catalog table ``table``, which may be database-qualified.

    Data is written to a new directory under ``location`` before the table location is updated, so a
    failure leaves the previous version readable. An existing table that was not published from this
    location is never modified. Other sessions that have read the table need ``REFRESH TABLE`` to
    see the change.
    """
    spark = mart.sparkSession
    output = VersionedOutput(spark, location)
    quoted_name = ".".join(
        "`{}`".format(part.replace("`", "``")) for part in table.split(".")
    )
    table_exists = spark.catalog.tableExists(quoted_name)
    if table_exists:
        properties = dict(spark.sql(f"SHOW TBLPROPERTIES {quoted_name}").collect())
        if properties.get(_LOCATION_PROPERTY) != output.folder.path:
            raise ValueError(
                f"table {table} exists and was not published from {location}"
            )

    write_mart(mart, location)
    quoted_path = _quote_sql_literal(
        output.folder.qualified(output.require_current().name)
    )
    if table_exists:
        spark.sql(f"ALTER TABLE {quoted_name} SET LOCATION {quoted_path}")
    else:
        spark.sql(
            f"CREATE TABLE {quoted_name} ({MART_SCHEMA.toDDL()}) USING parquet LOCATION {quoted_path} "
            f"TBLPROPERTIES ('{_LOCATION_PROPERTY}' = {_quote_sql_literal(output.folder.path)})"
        )
    spark.catalog.refreshTable(quoted_name)


def import_mart_csv(spark: SparkSession, source: str, location: str) -> DataFrame:
    """Overwrite the stored mart with the contents of a CSV export and return it."""
    return import_csv(spark, source, MART_SCHEMA, location)


def durations_as_seconds(df: DataFrame) -> DataFrame:
    """Convert each interval column ``x`` to a numeric column ``x_seconds``."""
    duration_cols = duration_columns(df.schema)
    converted = df.withColumns({name: seconds(F.col(name)) for name in duration_cols})
    return converted.withColumnsRenamed(
        {name: name + _SECONDS_SUFFIX for name in duration_cols}
    )


def seconds_as_durations(df: DataFrame) -> DataFrame:
    """Convert each ``x_seconds`` column to an interval column ``x``."""
    seconds_cols = [name for name in df.columns if name.endswith(_SECONDS_SUFFIX)]
    converted = df.withColumns(
        {name: seconds_to_interval(F.col(name)) for name in seconds_cols}
    )
    return converted.withColumnsRenamed(
        {name: name.removesuffix(_SECONDS_SUFFIX) for name in seconds_cols}
    )


def _conform_to_mart_schema(df: DataFrame, source: str) -> DataFrame:
    if missing_cols := [name for name in MART_SCHEMA.names if name not in df.columns]:
        raise ValueError(f"{source} is no mart: it lacks {', '.join(missing_cols)}")
    return df.to(MART_SCHEMA)


def _quote_sql_literal(text: str) -> str:
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
