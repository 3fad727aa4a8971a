"""Streaming readers for the source tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from ordermart.sources.files import Folder
from ordermart.sources.schemas import SCHEMAS
from ordermart.sources.scratch import new_scratch_path
from ordermart.sources.tables import read_source_table, table_path

_BYTES_PER_STATE_PARTITION = 256 * 2**20


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files from a directory using the table's declared schema."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(path))


def replay_table(
    spark: SparkSession, data_dir: str, table: str, num_batches: int = 3
) -> DataFrame:
    """Replay a stored table as a stream of micro-batches to backfill a job.

    A table with enough files is streamed in place; otherwise it is first copied into smaller files.
    """
    df = read_source_table(spark, data_dir, table)
    path = table_path(data_dir, table)
    if len(df.inputFiles()) < max(num_batches, 2):
        path = new_scratch_path(spark, table)
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(path)
        df = spark.read.schema(df.schema).parquet(path)
    return read_stream(
        spark, path, table, math.ceil(len(df.inputFiles()) / num_batches)
    )


def state_partitions_for(spark: SparkSession, data_dir: str, table: str) -> int:
    """Estimate the state partitions needed to hold an entire table, with at least one per core."""
    size = Folder(spark, table_path(data_dir, table)).size()
    return max(
        math.ceil(size / _BYTES_PER_STATE_PARTITION),
        spark.sparkContext.defaultParallelism,
    )
