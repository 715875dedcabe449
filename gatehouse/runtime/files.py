"""Lightweight metadata operations on any file system that Spark supports."""

from collections.abc import Iterator
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on HDFS, an object store or the local disk, resolved using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def names(self) -> Iterator[str]:
        """Yield the entry names Spark would read, skipping hidden entries such as uncommitted output."""
        entries = self._fs.listStatusIterator(self._path) if self.exists() else None
        while entries is not None and entries.hasNext():
            if not (name := entries.next().getPath().getName()).startswith(("_", ".")):
                yield name

    def holds_data(self) -> bool:
        """Return whether this path contains any entries visible to Spark."""
        return any(self.names())

    def size_in_bytes(self) -> int:
        """Return the total size of the files under this path, which may be a glob pattern."""
        return sum(
            self._fs.getContentSummary(status.getPath()).getLength()
            for status in self._fs.globStatus(self._path)
        )

    def hidden_sibling(self, label: str) -> str:
        """Return a unique hidden sibling path that readers of the parent directory ignore."""
        parent = self._fs.makeQualified(self._path).getParent().toString()
        return f"{parent}/_{self._path.getName()}.{label}-{uuid4().hex}"

    def move_to(self, path: str) -> None:
        """Move this directory to ``path``, which must not already exist."""
        target = self._new_path(path)
        if self._fs.exists(target) or not self._fs.rename(self._path, target):
            raise OSError(f"could not move {self._path.toString()} to {path}")

    def read_text(self) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_empty(self) -> None:
        """Create an empty marker file."""
        self._fs.create(self._path, False).close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".draft-{uuid4().hex}")
        stream = self._fs.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def remove(self) -> None:
        """Recursively delete this path. Use only on scratch directories created and populated by the current run."""
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Create this directory and register it for deletion when the application exits."""
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)
