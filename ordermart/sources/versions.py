"""Versioned outputs with atomic commits.

Overwriting a directory deletes it first, so a job that fails midway leaves readers with missing
or partial data. Instead, each write goes to a new numbered subdirectory, which becomes the
current version once its commit file is written::

    mart/v000001-9f3a/part-*.parquet, _COMMIT      superseded
    mart/v000002-51c7/part-*.parquet, _COMMIT      current
    mart/v000003-0be2/_temporary/                  uncommitted, never read

This module never deletes data; :meth:`VersionedOutput.unused` lists the directories that can be
cleaned up. Concurrent writes to the same location are not supported.
"""

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermart.sources.files import Folder

_COMMIT_FILE = "_COMMIT"
_VERSION_GLOB = "v" + "[0-9]" * 6 + "*-*"


@dataclass(frozen=True)
class Version:
    """A committed version of an output, with its directory and commit metadata.

    The ``builds_on`` property lists earlier versions whose files this version still references.
    """

    name: str
    path: str
    properties: dict[str, Any]


class VersionedOutput:
    """Manages the versions of a single output location."""

    def __init__(self, spark: SparkSession, location: str):
        self.folder = Folder(spark, location)
        self._last_number: int | None = None

    def current(self) -> Version | None:
        """Return the latest committed version, or None if there is none."""
        for name in self._names_newest_first():
            commit_file = f"{name}/{_COMMIT_FILE}"
            if self.folder.holds(commit_file):
                properties = json.loads(self.folder.read_text(commit_file))
                return Version(name, self.folder.child(name), properties)
        return None

    def require_current(self) -> Version:
        """Return the latest committed version, or raise ``FileNotFoundError``."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing has been stored in {self.folder.path}")
        return version

    def publish(self, write_fn: Callable[[str], None], **properties: Any) -> Version:
        """Call ``write_fn`` with a new directory path, then commit it as the current version."""
        if self._last_number is None:
            self._last_number = max(map(_number, self._names_newest_first()), default=0)
        self._last_number += 1
        name = f"v{self._last_number:06d}-{uuid.uuid4().hex[:4]}"
        write_fn(self.folder.child(name))
        self.folder.write_text(f"{name}/{_COMMIT_FILE}", json.dumps(properties))
        return Version(name, self.folder.child(name), properties)

    def unused(self) -> list[str]:
        """Return the paths of superseded and abandoned versions that no new reader will open."""
        current = self.require_current()
        referenced_versions = current.properties.get("builds_on", [])
        return [
            self.folder.child(name)
            for name in reversed(self._names_newest_first())
            if _number(name) < _number(current.name) and name not in referenced_versions
        ]

    def _names_newest_first(self) -> list[str]:
        return sorted(self.folder.names(_VERSION_GLOB), key=_number, reverse=True)


def store_table(df: DataFrame, location: str, **properties: Any) -> DataFrame:
    """Atomically replace the Parquet table at ``location`` and read back the new version."""
    spark = df.sparkSession
    version = VersionedOutput(spark, location).publish(
        df.write.parquet, schema=df.schema.jsonValue(), **properties
    )
    return read_version(spark, version)


def read_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the current version of a table written by :func:`store_table`."""
    return read_version(spark, VersionedOutput(spark, location).require_current())


def read_version(spark: SparkSession, version: Version) -> DataFrame:
    """Read a specific version of a table written by :func:`store_table`."""
    if "builds_on" in version.properties:
        raise ValueError(
            f"{version.path} belongs to a table with upserts; read it as a KeyedTable"
        )
    schema = StructType.fromJson(version.properties["schema"])
    return spark.read.schema(schema).parquet(version.path)


def _number(name: str) -> int:
    return int(name[1:].split("-")[0])
