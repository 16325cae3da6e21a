"""Path operations and small marker files on any file system Spark is configured for."""

import json
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_PARTIAL_FILE_ERRORS = ("ChecksumException", "EOFException")


class Storage:
    """A wrapper around the Hadoop file system for `location`. Handles metadata, not table data."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self.filesystem = self.hadoop_path(location).getFileSystem(hadoop_conf)

    def depth(self, path: str) -> int:
        """Return the number of path components below the file system root."""
        return self.filesystem.makeQualified(self.hadoop_path(path)).depth()

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self.filesystem.makeQualified(self.hadoop_path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self.filesystem.exists(self.hadoop_path(path))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of a folder's direct children, or [] if it does not exist."""
        if not self.exists(folder):
            return []
        entries = self.filesystem.listStatus(self.hadoop_path(folder))
        return sorted(entry.getPath().getName() for entry in entries)

    def any_data_file(self, folder: str) -> str | None:
        """Return the path of any file Spark would read in an existing folder, or None."""
        entries = self.filesystem.listStatusIterator(self.hadoop_path(folder))
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return f"{folder}/{name}"
        return None

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents, unless they exist."""
        self.filesystem.mkdirs(self.hadoop_path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a folder. An existing folder at `target` is never overwritten."""
        self.filesystem.rename(self.hadoop_path(source), self.hadoop_path(target))

    def write_json(self, path: str, content: Any) -> None:
        """Write a small JSON marker file."""
        stream = self.filesystem.create(self.hadoop_path(path), True)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()

    def read_json(self, path: str) -> Any:
        """Read a JSON marker file, or return None if it is missing or partially written."""
        if not self.exists(path):
            return None
        stream = self.filesystem.open(self.hadoop_path(path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        except json.JSONDecodeError:
            return None
        except Py4JJavaError as error:
            if error.java_exception.getClass().getSimpleName() in _PARTIAL_FILE_ERRORS:
                return None
            raise
        finally:
            stream.close()
