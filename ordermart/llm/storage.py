"""Read corpus tables and materialize intermediate results without accumulating shuffle files."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermart.session import session_settings
from ordermart.sources.files import Folder
from ordermart.sources.scratch import materialize

_SMALL_FILE_BYTES = 64 << 20
# With a few numeric columns, this many rows fit in a hash table of under 100 MB.
_BROADCAST_ROWS = 1_000_000
# Several copies of each Python worker batch are held off-heap, so batch size is capped in bytes.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# For kernels that do not benefit from large batches.
SMALL_BATCH_SETTINGS = {_BATCH_BYTES_SETTING: str(3 << 19)}
_STEP_SETTINGS = {
    _BATCH_BYTES_SETTING: str(12 << 20),
    # A materialized step's shuffle files are never needed again, even after executor loss.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Use a shuffled hash join to avoid sorting texts when every partition on one side is small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet``, repartitioning a single small file so it is not just one task."""
    filename = f"{name}.parquet"
    df = spark.read.parquet(f"{folder}/{filename}")
    if (
        len(df.inputFiles()) == 1
        and Folder(spark, folder).size(filename) <= _SMALL_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


@contextmanager
def stored_steps(spark: SparkSession) -> Iterator[None]:
    """Apply the materialization settings to a block in which every action writes a table."""
    with session_settings(spark, _STEP_SETTINGS):
        yield


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` in the shared scratch folder, free its shuffle files and read it back."""
    with stored_steps(df.sparkSession):
        return materialize(df, label)


def store_in_small_batches(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` like :func:`store`, sending small Arrow batches to the Python workers."""
    with session_settings(df.sparkSession, _STEP_SETTINGS | SMALL_BATCH_SETTINGS):
        return materialize(df, label)


def broadcast_if_small(df: DataFrame, made_from: DataFrame) -> DataFrame:
    """Broadcast ``df`` if its materialized source table ``made_from`` is within the row limit.

    ``df`` should hold only a few numeric values per source row. Broadcasting avoids shuffling the
    other side of a join, which may contain the texts. Above the limit both sides are shuffled, with
    the same result.
    """
    return F.broadcast(df) if made_from.count() <= _BROADCAST_ROWS else df


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for compute-heavy work; the explicit count prevents AQE coalescing."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
