"""File system operations that the DataFrame API does not provide.

These use the session's Hadoop FileSystem, so they work wherever Spark can read and write.
"""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A path on any file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return (
            self._files.getContentSummary(self._path).getLength()
            if self.exists()
            else 0
        )

    def names(self) -> set[str]:
        entries = self._files.listStatus(self._path) if self.exists() else []
        return {entry.getPath().getName() for entry in entries}

    def visible_names(self) -> set[str]:
        """List entry names, excluding the marker and temporary files that Spark ignores."""
        return {name for name in self.names() if not name.startswith(("_", "."))}

    def text(self, name: str) -> str:
        """Read a small file in this directory as text."""
        stream = self._files.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to a location that does not exist yet."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri()} to {target.uri()}")

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        if not self._files.mkdirs(self._path):
            raise OSError(f"cannot create {self.uri()}")


class TemporaryFolder(Folder):
    """A new, randomly named directory that is deleted on application exit at the latest."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/wardline-{uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._path)

    def remove(self, name: str = "") -> None:
        """Recursively delete the directory, or only the entry ``name`` if given."""
        self._files.delete(self._path.suffix(f"/{name}") if name else self._path, True)
