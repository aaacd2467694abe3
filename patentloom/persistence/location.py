"""File system operations that Spark's readers and writers do not provide."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A path on any file system accessible to the session: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self._spark, f"{self}/{name}")

    def __str__(self) -> str:
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Fetch the listing as a single string to avoid several JVM calls per entry.
        jvm = self._spark._jvm
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(path.rsplit("/", 1)[1] for path in listing.split("\0") if path)

    def is_mounted(self) -> bool:
        return str(self).startswith("file:")

    def mounted_path(self) -> str:
        """Return the OS path, for libraries that cannot read through Hadoop."""
        if not self.is_mounted():
            raise ValueError(
                f"{self} must be on a file system that is mounted on every executor"
            )
        return self._fs.makeQualified(self._path).toUri().getPath()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._fs.create(self._path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def move_if_free(self, target: "Location") -> bool:
        """Rename this file to ``target`` unless it already exists, and return whether the file was moved."""
        self._fs.mkdirs(target._path.getParent())
        return not target.exists() and self._fs.rename(self._path, target._path)


class TemporaryFolder(Location):
    """A new, uniquely named folder under ``parent``, deleted on ``discard`` or when the application exits.

    Temporary folders are the only paths this library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/patentloom-{uuid.uuid4().hex}")
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def is_parquet(path: str) -> bool:
    """Return whether a file or folder path has the ``.parquet`` extension."""
    return str(path).rstrip("/").endswith(".parquet")
