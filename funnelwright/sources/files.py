"""Small-file I/O and folder listings on any Spark-supported file system (local, HDFS, S3, GCS)."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession

# Suffix that identifies the subfolders this run creates and is therefore allowed to delete.
RUN_ID = uuid4().hex[:12]


class Folder:
    """A folder accessed using the session's Hadoop configuration. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._entry("").getFileSystem(spark._jsc.hadoopConfiguration())

    def _entry(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def address_of(self, name: str) -> str:
        """Return the fully qualified path of an entry, including the file system scheme."""
        return self._system.makeQualified(self._entry(name)).toString()

    def has(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._system.exists(self._entry(name))

    def has_folder(self, name: str) -> bool:
        """Return whether the named subfolder exists."""
        return self._system.isDirectory(self._entry(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        matches = self._system.globStatus(self._entry(pattern)) or []
        return [match.getPath().getName() for match in matches]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name that matches a glob pattern, or None."""
        matches = self._system.globStatus(self._entry(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._system.getContentSummary(self._entry(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._system.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._entry(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a file atomically by renaming a temporary file, failing if the target exists."""
        temp_name = f"draft-{uuid4().hex}"
        self.write_bytes(temp_name, text.encode())
        if self.has(name) or not self._system.rename(
            self._entry(temp_name), self._entry(name)
        ):
            raise FileExistsError(f"{self.path}/{name} was written by another job")

    def new_child(self, prefix: str) -> str:
        """Generate a unique name for a subfolder that only this run may delete."""
        return f"{prefix}-{uuid4().hex[:12]}-{RUN_ID}"

    def remove_if_own(self, name: str) -> None:
        """Delete a subfolder only if this run generated its name with `new_child`."""
        if name.endswith(f"-{RUN_ID}"):
            self._system.delete(self._entry(name), True)

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[str]:
        """Create a temporary subfolder, yield its path and delete it on exit."""
        name = self.new_child(prefix)
        self._system.mkdirs(self._entry(name))
        try:
            yield f"{self.path}/{name}"
        finally:
            self.remove_if_own(name)
