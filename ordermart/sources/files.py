"""Hadoop FileSystem helpers that work on any file system Spark is configured to access."""

from pyspark.sql import SparkSession

_MAX_READ_BYTES = 2**31 - 1


class Folder:
    """A directory on HDFS, an object store or the local file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the path of an entry in this directory."""
        return f"{self.path}/{name}"

    def qualified(self, name: str) -> str:
        """Return the fully qualified path of an entry, including the file system scheme."""
        return self._files.makeQualified(self._entry(name)).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return sorted entry names matching a glob, or an empty list for a missing directory."""
        matches = self._files.globStatus(self._entry(pattern)) or []
        return sorted(status.getPath().getName() for status in matches)

    def holds(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._entry(name))

    def size(self, name: str = "") -> int:
        """Return the total size in bytes of an entry, or of the whole directory by default."""
        return self._files.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        return self.read_start(name, _MAX_READ_BYTES).decode()

    def read_start(self, name: str, length: int) -> bytes:
        """Read up to ``length`` bytes from the start of a file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readNBytes(length))
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_name = f"{name}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry created by this application."""
        if not self._files.rename(self._entry(name), self._entry(new_name)):
            raise OSError(f"could not create {self.child(new_name)}")

    def make_temporary(self, name: str) -> str:
        """Create a subdirectory that is deleted when this Spark application exits."""
        if self.holds(name):
            raise FileExistsError(self.child(name))
        self._files.mkdirs(self._entry(name))
        self._files.deleteOnExit(self._entry(name))
        return self.child(name)

    def remove(self, name: str) -> None:
        """Recursively delete an entry created by this application."""
        self._files.delete(self._entry(name), True)

    def _entry(self, name: str):
        return self._hadoop_path(self.child(name))
