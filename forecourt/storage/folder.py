"""Access to a folder on any file system that Spark can write to."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A thin wrapper around the Hadoop FileSystem API for the file operations the warehouse needs."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop = self._jvm.org.apache.hadoop.fs
        self._as_path = self._hadoop.Path
        path = self._as_path(location)
        self._fs = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def create(self) -> None:
        """Create the folder if it does not exist."""
        if not self._fs.mkdirs(self._path):
            raise OSError(f"Cannot create {self.location}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_path = self._child(f"{prefix}-{uuid4().hex}")
        if not self._fs.mkdirs(temp_path):
            raise OSError(f"Cannot create a folder in {self.location}")
        self._fs.deleteOnExit(temp_path)
        return temp_path.toString()

    @contextmanager
    def borrowed(self, prefix: str) -> Iterator[str]:
        """Yield a subfolder from `create_temporary` and delete it when the ``with`` block exits."""
        location = self.create_temporary(prefix)
        try:
            yield location
        finally:
            self._fs.delete(self._as_path(location), True)
            self._fs.cancelDeleteOnExit(self._as_path(location))

    def exists(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        matches = self._hadoop.FileUtil.stat2Paths(
            self._fs.globStatus(self._child(pattern))
        )
        # Concatenate the paths in the JVM to avoid one Py4J call per path.
        lines = (
            self._jvm.scala.Predef.genericWrapArray(matches).mkString("\n")
            if matches
            else ""
        )
        return sorted(
            line.removeprefix(f"{self.location}/") for line in lines.splitlines()
        )

    def file_sizes(self, name: str) -> dict[str, int]:
        """Return the size in bytes of each data file in a subfolder, keyed by path relative to this folder."""
        sizes = {
            status.getPath().getName(): status.getLen()
            for status in self._fs.listStatus(self._child(name))
        }
        return {
            f"{name}/{file}": size
            for file, size in sizes.items()
            if not file.startswith(("_", "."))
        }

    def read_text(self, name: str) -> str:
        """Return the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._child(f"{name}.{uuid4().hex}.draft")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{self.location}/{name} was created by another writer"
            )

    def _child(self, name: str):
        return self._as_path(f"{self.location}/{name}")
