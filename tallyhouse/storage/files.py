"""Read and write small metadata files on any file system that Spark can write to."""

import json
import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or a local disk. Deletion is not supported."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists in the directory."""
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def read_record(self, name: str) -> dict:
        """Read a JSON file written by ``add_record``."""
        return json.loads(self.read_text(name))

    def add_record(self, name: str, record: dict) -> None:
        """Create a JSON file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(
            posixpath.join(posixpath.dirname(name), f".{uuid.uuid4().hex}.draft")
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(json.dumps(record).encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path}/{name} was written by another run")

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        return self._files.globStatus(self._entry(pattern)) or []
