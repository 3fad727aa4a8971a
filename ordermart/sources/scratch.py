"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from ordermart.session import session_settings
from ordermart.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_workspaces: dict[tuple[str, str], str] = {}
_workspaces_lock = Lock()
_scratch_tables: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return tempfile.gettempdir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's scratch directory, which is deleted on exit."""
    shared_dir = get_shared_folder(spark)
    key = (spark.sparkContext.applicationId, shared_dir)
    with _workspaces_lock:
        if key not in _workspaces:
            _workspaces[key] = Folder(spark, shared_dir).make_temporary(
                _unique_name("ordermart")
            )
    return f"{_workspaces[key]}/{_unique_name(prefix)}"


def materialize(frame: DataFrame, prefix: str = "step") -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back.

    This truncates the lineage and is resilient to executor loss. Downstream steps benefit from
    column pruning, and Spark plans their joins using the table's actual size.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, prefix)
    frame.write.parquet(path)
    table = spark.read.schema(frame.schema).parquet(path)
    _scratch_tables[table] = path
    return table


def release(*frames: DataFrame) -> None:
    """Delete the scratch tables behind :func:`materialize` results that will not be read again.

    Other DataFrames are ignored, so only files written by this application can be deleted.
    """
    for frame in frames:
        if path := _scratch_tables.pop(frame, None):
            workspace, _, name = path.rpartition("/")
            Folder(frame.sparkSession, workspace).remove(name)


@contextmanager
def cached(frame: DataFrame, eager: bool = True) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block; lost partitions are recomputed.

    If ``eager``, populate the cache on entry so joins in the block are planned on its actual size.
    """
    # Let AQE coalesce partitions; otherwise even a tiny batch writes a file per shuffle partition.
    coalesce_settings = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with session_settings(frame.sparkSession, coalesce_settings):
        frame = frame.persist()
    try:
        if eager:
            compute(frame)
        yield frame
    finally:
        frame.unpersist()


def compute(frame: DataFrame) -> None:
    """Force evaluation of a DataFrame for its side effects, discarding the output."""
    frame.write.format("noop").mode("append").save()


def _unique_name(prefix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:12]}"
