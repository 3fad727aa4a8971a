"""Upserts and deletes on plain Parquet, for the refresh and streaming jobs."""

from collections.abc import Sequence
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermart.operators.frames import join_null_safe, stack
from ordermart.operators.screening import bloom_prefilter
from ordermart.sources.versions import Version, VersionedOutput

Batch = int

# Session config key for the target maximum size of a bucket, in bytes.
BUCKET_BYTES_SETTING = "spark.ordermart.bucketBytes"

_DEFAULT_BUCKET_BYTES = 32 << 20
_MAX_BUCKETS = 1 << 16
_MAX_CHANGE_SETS = 16
_MAX_CHANGE_SHARE = 0.25


class KeyedTable:
    """A merge-on-read table with one row per key. Key comparisons are null-safe.

    Each batch writes only its changed rows, and reads merge these change sets with the base layer.
    The batch ID is committed together with its rows, so each batch is applied exactly once.
    Accumulated change sets are compacted into one, or into the base once they reach a quarter of
    its size, so a small batch does not require rewriting a large table.

    A layer (base or change set) that exceeds the bucket size is hash-partitioned on the first key
    column, so lookups can prune partitions that cannot contain the requested keys.

    An instance sees a snapshot of the table as of its first access, plus its own writes.
    """

    def __init__(self, spark: SparkSession, location: str, keys: Sequence[str]):
        self._spark = spark
        self._output = VersionedOutput(spark, location)
        self.keys = list(keys)

    @cached_property
    def _version(self) -> Version | None:
        return self._output.current()

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._version is not None

    @property
    def last_batch(self) -> Batch | None:
        """The ID of the last applied batch. Batch IDs are strictly increasing."""
        return self._version.properties["batch"] if self._version else None

    @property
    def notes(self) -> dict[str, Any]:
        """Custom metadata that the job committed with its writes."""
        return self._current.properties["notes"]

    def has_applied(self, batch: Batch) -> bool:
        """Return whether the batch has already been applied."""
        return self.last_batch is not None and batch <= self.last_batch

    def create(self, df: DataFrame, batch: Batch | None = None, **notes: Any) -> None:
        """Create or overwrite the table with ``df``."""
        schema = df.schema.jsonValue()
        self._write_layer(
            df, schema=schema, builds_on=[], buckets=[], batch=batch, notes=notes
        )

    def upsert(
        self,
        df: DataFrame,
        batch: Batch,
        removing: DataFrame | None = None,
        **notes: Any,
    ) -> None:
        """Delete the keys in ``removing`` and then upsert ``df``, in a single commit."""
        if self.has_applied(batch):
            return
        if not self.exists():
            self.create(df, batch, **notes)
            return
        # The highest _step wins per key. Each batch uses two values so upserts override deletes.
        seq_num = 2 * len(self._layers)
        changes = df.selectExpr(
            *self._schema.names, f"{seq_num + 1} AS _step", "true AS _present"
        )
        if removing is not None:
            tombstones = removing.selectExpr(
                *self.keys, f"{seq_num} AS _step", "false AS _present"
            )
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write_changes(
            changes, builds_on=self._layers, batch=batch, notes=self.notes | notes
        )
        if len(self._layers) > _MAX_CHANGE_SETS:
            self._compact()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally filtered to the keys in ``matching``."""
        # Tombstones contain only keys, so filtering on other columns would resurrect deleted rows.
        if matching is not None and not set(matching.columns) <= set(self.keys):
            raise ValueError(
                f"rows can be looked up only by {self.keys}, not {matching.columns}"
            )
        bucket_ids = self._needed_buckets(matching)

        def filter_by_keys(df: DataFrame) -> DataFrame:
            if matching is None:
                return df
            if max(self._bucket_counts) > 1:
                df = bloom_prefilter(df, matching)
            return join_null_safe(df, matching, matching.columns, "left_semi")

        base_layer, *change_layers = self._layers
        base = filter_by_keys(self._read_layers([base_layer], self._schema, bucket_ids))
        if not change_layers:
            return base
        changes = filter_by_keys(self._read_changes(change_layers, bucket_ids))
        unchanged = join_null_safe(
            base, changes.select(self.keys), self.keys, "left_anti"
        )
        upserted = self._newest(changes).where("_present").select(base.columns)
        return unchanged.unionByName(upserted)

    @property
    def _current(self) -> Version:
        return self._version or self._output.require_current()

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._current.properties["schema"])

    @property
    def _layers(self) -> list[str]:
        """The directory names of the base layer and its change sets, oldest first."""
        version = self._current
        return [*version.properties.get("builds_on", []), version.name]

    @property
    def _bucket_counts(self) -> list[int]:
        """The number of buckets in each layer, always a power of two."""
        return self._current.properties.get("buckets", [1] * len(self._layers))

    def _bucket(self, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(self.keys[0]), F.lit(num_buckets))

    def _needed_buckets(self, matching: DataFrame | None) -> list[int] | None:
        """Return the keys' bucket IDs at the highest bucket count, or None for a full scan."""
        max_buckets = max(self._bucket_counts)
        if max_buckets == 1 or matching is None or self.keys[0] not in matching.columns:
            return None
        return [
            bucket
            for (bucket,) in matching.select(self._bucket(max_buckets))
            .distinct()
            .collect()
        ]

    def _read_layers(
        self, layers: list[str], schema: StructType, bucket_ids: list[int] | None = None
    ) -> DataFrame:
        counts_by_layer = dict(zip(self._layers, self._bucket_counts))
        counts_by_path = {
            self._output.folder.child(layer): counts_by_layer[layer] for layer in layers
        }
        unbucketed = [path for path, count in counts_by_path.items() if count == 1]
        scans = (
            [self._spark.read.schema(schema).parquet(*unbucketed)] if unbucketed else []
        )
        partitioned_schema = StructType(list(schema)).add("_bucket", "integer")
        for path, count in counts_by_path.items():
            if count > 1:
                df = self._spark.read.schema(partitioned_schema).parquet(path)
                if bucket_ids is not None:
                    df = df.where(
                        F.col("_bucket").isin({bucket % count for bucket in bucket_ids})
                    )
                scans.append(df.drop("_bucket"))
        return stack(scans)

    def _read_changes(
        self, layers: list[str], bucket_ids: list[int] | None = None
    ) -> DataFrame:
        schema = self._schema.add("_step", "integer").add("_present", "boolean")
        return self._read_layers(layers, schema, bucket_ids)

    def _newest(self, changes: DataFrame) -> DataFrame:
        value_cols = [name for name in changes.columns if name not in self.keys]
        latest = F.max_by(F.struct(*value_cols), "_step").alias("newest")
        return changes.groupBy(self.keys).agg(latest).select(*self.keys, "newest.*")

    def _write_changes(
        self, changes: DataFrame, builds_on: list[str], **properties: Any
    ) -> None:
        parent_layers = {
            "builds_on": builds_on,
            "buckets": self._bucket_counts[: len(builds_on)],
        }
        self._write_layer(
            changes, **(self._current.properties | parent_layers | properties)
        )

    def _write_layer(
        self, df: DataFrame, buckets: list[int], **properties: Any
    ) -> None:
        """Commit ``df`` as the top layer, then bucket it if needed once its size is known."""
        self._version = self._output.publish(
            df.write.parquet, buckets=[*buckets, 1], **properties
        )
        bucket_bytes = int(
            self._spark.conf.get(BUCKET_BYTES_SETTING, str(_DEFAULT_BUCKET_BYTES))
        )
        full_buckets = self._output.folder.size(self._version.name) // bucket_bytes
        if full_buckets:
            num_buckets = min(1 << full_buckets.bit_length(), _MAX_BUCKETS)
            layer_df = self._read_layers([self._version.name], df.schema)
            bucketed = layer_df.withColumn("_bucket", self._bucket(num_buckets)).hint(
                "rebalance", "_bucket"
            )
            self._version = self._output.publish(
                bucketed.write.partitionBy("_bucket").parquet,
                buckets=[*buckets, num_buckets],
                **properties,
            )

    def _compact(self) -> None:
        base_bytes, *change_bytes = map(self._output.folder.size, self._layers)
        if sum(change_bytes) >= _MAX_CHANGE_SHARE * base_bytes:
            self.create(self.read(), self.last_batch, **self.notes)
        else:
            compacted = self._newest(self._read_changes(self._layers[1:]))
            self._write_changes(
                compacted.withColumn("_step", F.lit(1)), builds_on=self._layers[:1]
            )
