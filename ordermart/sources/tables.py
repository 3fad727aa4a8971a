"""Load the marketplace tables as DataFrames and validate them against their declared schemas."""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from ordermart.concurrency import for_each_concurrently
from ordermart.operators.frames import join_null_safe
from ordermart.operators.screening import bloom_prefilter
from ordermart.sources import schemas

_INTEGERS_BY_WIDTH = [ByteType(), ShortType(), IntegerType(), LongType()]


class SourceSchemaError(ValueError):
    """Raised when a source table is missing, lacks a column or has an incompatible column type."""


class Marketplace:
    """Lazy access to the five source tables, the change feed and the experiment assignment log.

    ``orders`` is unique on ``order_id`` and ``users`` on ``buyer_id``, a per-order customer ID.
    Any other column may contain nulls, duplicates or orphaned foreign keys.
    """

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = load_table
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the named table, loading it on first access."""
        if name not in self._opened:
            self._opened[name] = self._open_table(name)
        return self._opened[name]

    def replacing(self, **overrides: DataFrame) -> "Marketplace":
        """Return a new Marketplace with the named tables replaced."""
        return Marketplace(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def restricted_to(self, orders: DataFrame) -> "Marketplace":
        """Return a Marketplace limited to ``orders`` and their buyers, items, payments and reviews.

        Large tables are Bloom-filtered during the scan, so few unrelated rows are shuffled even
        when the batch has too many IDs to broadcast.
        """

        def load_table(name: str) -> DataFrame:
            if name == schemas.ORDERS:
                return orders
            is_users = name == schemas.USERS
            keys = orders.select("buyer_id" if is_users else "order_id")
            df = bloom_prefilter(self.table(name), keys)
            return join_null_safe(
                df, keys.distinct() if is_users else keys, keys.columns, "left_semi"
            )

        return Marketplace(load_table)

    def verify(self) -> None:
        """Open all five source tables up front so schema errors fail a job before it writes."""
        for_each_concurrently(self.table, schemas.SOURCE_TABLES)

    def fingerprint(self) -> int | None:
        """Hash the source files' paths, sizes and modification times; return None if no files."""
        files = [
            unquote(file)
            for name in schemas.SOURCE_TABLES
            for file in self.table(name).inputFiles()
        ]
        if not files:
            return None
        listing = self.orders.sparkSession.read.format("binaryFile").load(files)
        return listing.selectExpr(
            "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()[0]

    @property
    def orders(self) -> DataFrame:
        return self.table(schemas.ORDERS)

    @property
    def users(self) -> DataFrame:
        return self.table(schemas.USERS)

    @property
    def items(self) -> DataFrame:
        return self.table(schemas.ITEMS)

    @property
    def payments(self) -> DataFrame:
        return self.table(schemas.PAYMENTS)

    @property
    def reviews(self) -> DataFrame:
        return self.table(schemas.REVIEWS)

    @property
    def changes(self) -> DataFrame:
        return self.table(schemas.CHANGES)

    @property
    def offers(self) -> DataFrame:
        return self.table(schemas.OFFERS)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table's Parquet file or directory under ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def load_tables(spark: SparkSession, data_dir: str) -> Marketplace:
    """Return a Marketplace backed by a directory of Parquet tables."""
    return Marketplace(lambda name: read_source_table(spark, data_dir, name))


def load_catalog_tables(
    spark: SparkSession, database: str, **table_names: str
) -> Marketplace:
    """Return a Marketplace backed by a database in any Spark catalog.

    Override table names with keyword arguments, e.g. ``market_orders="orders"``.
    """

    def load_table(name: str) -> DataFrame:
        df = _open_and_validate(
            name, lambda: spark.table(f"{database}.{table_names.get(name, name)}")
        )
        return df.to(schemas.SCHEMAS[name])

    return Marketplace(load_table)


def store_bucketed_tables(tables: Marketplace, database: str, buckets: int) -> None:
    """Copy the five source tables into a database, each bucketed and sorted by its join key.

    When read with :func:`load_catalog_tables`, items, payments and reviews are aggregated per order
    and joined without a shuffle, and users are not shuffled either. The tables must not exist yet.
    Each bucket is read by one task, so prefer plain files if a single order heavily skews a table.
    """
    for name in schemas.SOURCE_TABLES:
        join_key = "buyer_id" if name == schemas.USERS else "order_id"
        # Rebalancing keeps the file count per bucket low while still splitting skewed keys.
        df = tables.table(name).hint("rebalance", buckets, join_key)
        df.write.bucketBy(buckets, join_key).sortBy(join_key).saveAsTable(
            f"{database}.{name}"
        )


def read_source_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table with its declared schema, without filtering or cleaning any values."""
    path = table_path(data_dir, name)
    _open_and_validate(name, lambda: spark.read.parquet(path))
    return spark.read.schema(schemas.SCHEMAS[name]).parquet(path)


def _open_and_validate(name: str, load_table: Callable[[], DataFrame]) -> DataFrame:
    try:
        df = load_table()
    except AnalysisException as error:
        raise SourceSchemaError(f"table {name} cannot be read: {error}") from error
    schema_errors = _find_schema_errors(df.schema, schemas.SCHEMAS[name])
    if schema_errors:
        raise SourceSchemaError(f"table {name}: {'; '.join(schema_errors)}")
    return df


def _find_schema_errors(
    actual_schema: StructType, expected_schema: StructType
) -> list[str]:
    actual_types = {field.name: field.dataType for field in actual_schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column {field.name} is missing")
        elif not _is_lossless_cast(actual_type, field.dataType):
            errors.append(
                f"column {field.name} is {actual_type.simpleString()}, "
                f"which cannot be read as {field.dataType.simpleString()}"
            )
    return errors


def _is_lossless_cast(source: DataType, target: DataType) -> bool:
    if source in _INTEGERS_BY_WIDTH and target in _INTEGERS_BY_WIDTH:
        return _INTEGERS_BY_WIDTH.index(source) <= _INTEGERS_BY_WIDTH.index(target)
    if isinstance(source, DecimalType) and isinstance(target, DecimalType):
        integer_digits_fit = (
            source.precision - source.scale <= target.precision - target.scale
        )
        return integer_digits_fit and source.scale <= target.scale
    return source == target or (source, target) == (TimestampType(), TimestampNTZType())
