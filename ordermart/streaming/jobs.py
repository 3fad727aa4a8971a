"""Base classes for streaming jobs: checkpointing, an output table and exactly-once batches.

Rows can arrive months late and must still be counted, so no job sets a watermark. Jobs that only
aggregate keep their state in Spark's state store. Jobs that join keep it in a table and run inside
``foreachBatch``, because only there can adaptive query execution split skewed join keys and avoid
shuffling a static table for a small batch.

Jobs that join use a snapshot of buyers, items, payments and reviews taken at startup, and count
each order once. Run them after each load of those tables, on the orders available at that point.
They reject a trigger interval, since the snapshot would lack the buyer of nearly every later order.
"""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordermart.session import session_settings
from ordermart.sources.keyed_table import KeyedTable
from ordermart.sources.scratch import cached, compute

# State never expires, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamJob(ABC):
    """A job that maintains the table at ``location`` and resumes from its checkpoint on restart."""

    keys: tuple[str, ...]
    joins_static_tables = False

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location)
        self.table = KeyedTable(spark, f"{location}/table", self.keys)

    def transform(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations whose output is passed to :meth:`apply_batch`."""
        return stream

    @abstractmethod
    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Update the table with a micro-batch, which may be a replay of the previous one."""

    def sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by name. Each has its own checkpoint."""
        writer = self.transform(stream).writeStream.outputMode("update")
        return {"table": writer.foreachBatch(self._apply_in_turn)}

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        """Process available data and stop, or trigger every ``interval`` (e.g. ``"1 minute"``)."""
        if interval and self.joins_static_tables:
            raise ValueError(
                f"{type(self).__name__} would miss new buyers if it kept running; "
                "run it after each load of the static tables instead"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        checkpoint_dir = f"{self.location}/checkpoints"
        return [
            sink.trigger(**trigger).start(checkpointLocation=f"{checkpoint_dir}/{name}")
            for name, sink in self.sinks(stream).items()
        ]

    def run(self, stream: DataFrame, interval: str | None = None) -> DataFrame:
        """:meth:`start` the job, await termination and return the output table."""
        queries = self.start(stream, interval)
        try:
            # Poll every query on each pass so that a failure in any of them is raised.
            while not all([query.awaitTermination(1) for query in queries]):
                continue
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def read(self) -> DataFrame:
        """Read the output table as of the last committed batch."""
        return self.table.read()

    def _apply_in_turn(self, batch: DataFrame, batch_id: int) -> None:
        last_id = -1 if self.table.last_batch is None else self.table.last_batch
        if batch_id not in (last_id, last_id + 1):
            raise RuntimeError(
                f"in {self.location} the checkpoint is at batch {batch_id} and the table "
                f"at {last_id}; they do not belong together, so start afresh in a new location"
            )
        self.apply_batch(batch, batch_id)


class StatefulJob(StreamJob):
    """A job whose :meth:`transform` is a streaming aggregation that emits the changed rows.

    ``state_partitions`` cannot be changed after the first start. It defaults to the session's
    shuffle partition count, and each partition adds a small overhead to every batch.
    """

    def __init__(
        self, spark: SparkSession, location: str, state_partitions: int | None = None
    ):
        super().__init__(spark, location)
        self._state_partitions = state_partitions

    def start(
        self, stream: DataFrame, interval: str | None = None
    ) -> list[StreamingQuery]:
        spark = stream.sparkSession
        settings = {
            name: spark.conf.get(name, value) for name, value in _STATE_DEFAULTS.items()
        }
        if self._state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self._state_partitions)
        with session_settings(spark, settings):
            return super().start(stream, interval)

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self.table.has_applied(batch_id):
            # The state store only commits if the batch is evaluated, even on a replay.
            compute(batch)
        self.table.upsert(batch, batch_id)


class MergingJob(StreamJob):
    """A job that merges each batch into stored totals and derives the output rows from them."""

    withdraws_rows = False

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._totals = KeyedTable(spark, f"{location}/totals", self.keys)

    @abstractmethod
    def totals_of(self, batch: DataFrame) -> DataFrame:
        """Aggregate a batch into one row of partial totals per key."""

    @abstractmethod
    def merge(self, totals: DataFrame) -> DataFrame:
        """Merge partial totals into one row per key."""

    @abstractmethod
    def finish(self, totals: DataFrame) -> DataFrame:
        """Derive the output rows from the merged totals."""

    def apply_batch(self, batch: DataFrame, batch_id: int) -> None:
        if self._totals.has_applied(batch_id):
            return
        with (
            cached(self.totals_of(batch)) as batch_totals,
            cached(
                self.merge(with_stored_rows(batch_totals, self._totals)), eager=False
            ) as merged,
        ):
            # Commit totals last, so a replay after a failure between the writes uses the old ones.
            rows_to_delete = merged if self.withdraws_rows else None
            self.table.upsert(self.finish(merged), batch_id, rows_to_delete)
            self._totals.upsert(merged, batch_id)


def with_stored_rows(df: DataFrame, table: KeyedTable) -> DataFrame:
    """Union ``df`` with the rows of ``table`` that have matching keys."""
    if not table.exists():
        return df
    return df.unionByName(table.read(matching=df.select(table.keys)))
