"""Folder operations on any Hadoop-compatible file system, using the Hadoop FileSystem API."""

from collections.abc import Iterator
from uuid import uuid4

from py4j.java_gateway import JavaClass
from pyspark.sql import SparkSession

# Read all files recursively. By default a stream skips files over a week older than the newest it has seen.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}

BYTES_PER_BATCH = "spark.arqueo.bytesPerBatch"


def get_stream_options(spark: SparkSession) -> dict[str, str]:
    """Return ``ALL_FILES_OPTIONS``, limiting micro-batches to about ``spark.arqueo.bytesPerBatch`` if it is set.

    Files beyond the limit are deferred to later micro-batches.
    """
    max_bytes = spark.conf.get(BYTES_PER_BATCH, None)
    return ALL_FILES_OPTIONS | ({"maxBytesPerTrigger": max_bytes} if max_bytes else {})


class Folder:
    """A folder on shared cluster storage."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = _get_java_class(spark, "org.apache.hadoop.fs.Path")(
            self.path
        )
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified path, including the file system scheme."""
        return self._fs.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def create(self) -> "Folder":
        self._fs.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM, since a long-running stream leaves too many entries to fetch one by one over Py4J.
        paths = _get_java_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._hadoop_path)
        )
        listing = (
            _get_java_class(self.spark, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
        )
        names = (path.rpartition("/")[2] for path in listing.splitlines())
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_sizes(self) -> Iterator[int]:
        """Yield the size in bytes of each file, listing the folder recursively and lazily."""
        files = self._fs.listFiles(self._hadoop_path, True)
        while files.hasNext():
            yield files.next().getLen()

    def size(self) -> int:
        """Return the total size in bytes of all files, including those in subfolders."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def move_to(self, target: "Folder") -> None:
        """Rename atomically, so readers of ``target`` never see partial contents."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file atomically."""
        temp_file = self / f".{name}.draft"
        stream = self._fs.create(temp_file._hadoop_path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_file.move_to(self / name)


class ManagedFolder(Folder):
    """A folder with a unique random name. Only these folders, owned by the current run, can be deleted."""

    def __init__(self, parent: Folder, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._hadoop_path)


def _get_java_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, name)
