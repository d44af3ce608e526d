"""Small-file access through the session's Hadoop file system, so paths resolve the same way as in Spark."""

import json
import uuid
from copy import copy

from pyspark.sql import SparkSession


class Folder:
    """A folder on any file system that Spark is configured to access."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._entry(name))

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        statuses = self._files.listStatus(self._entry("")) if self.exists() else []
        return [status.getPath().getName() for status in statuses]

    def size(self, name: str) -> int:
        """Return the total size of a file or subfolder in bytes, or 0 if it does not exist."""
        return (
            self._files.getContentSummary(self._entry(name)).getLength()
            if self.exists(name)
            else 0
        )

    def subfolder(self, name: str) -> "Folder":
        child = copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def make_subfolder(self, name: str) -> str:
        self._files.mkdirs(self._entry(name))
        return f"{self.path}/{name}"

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: dict) -> None:
        """Create a JSON file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, f"{self.path}/{name}")

    def move(self, name: str, path: str) -> None:
        """Rename an entry to `path`, which must be on the same file system and must not already exist."""
        target = self._hadoop_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._entry(name), target
        ):
            raise FileExistsError(f"Another writer has created {path}.")

    def discard(self, name: str) -> None:
        """Recursively delete an entry if it exists. Intended only for entries the caller has just created."""
        self._files.delete(self._entry(name), True)

    def discard_at_exit(self, name: str) -> None:
        """Like `discard`, but deferred until the application exits."""
        self._files.deleteOnExit(self._entry(name))

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
