"""Basic file operations for any Hadoop-compatible file system available to the session."""

import hashlib
from collections.abc import Iterable, Iterator
from uuid import uuid4

from pyspark.sql import SparkSession

HIDDEN_FILE_PREFIXES = ("_", ".")


def digest(values: Iterable[str]) -> str:
    """Return a short, order-independent hash of the given strings."""
    return hashlib.sha256("\n".join(sorted(values)).encode()).hexdigest()[:20]


class Location:
    """A file or directory, accessed with the same Hadoop configuration as Spark's readers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._handle = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, for readers unaware of the default file system."""
        return self._files.makeQualified(self._handle).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._files.exists(self._handle)

    def is_file(self) -> bool:
        return self._files.isFile(self._handle)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName()
            for status in self._files.listStatus(self._handle)
        )
        return sorted(
            name for name in names if not name.startswith(HIDDEN_FILE_PREFIXES)
        )

    def signature(self) -> str:
        """Return a fingerprint of the path, size and modification time of every data file."""

        def iter_file_metadata(path: object) -> Iterator[str]:
            for status in self._files.listStatus(path):
                if status.getPath().getName().startswith(HIDDEN_FILE_PREFIXES):
                    continue
                if status.isDirectory():
                    yield from iter_file_metadata(status.getPath())
                else:
                    yield f"{status.getPath()} {status.getLen()} {status.getModificationTime()}"

        return f"{self.path}@{digest(iter_file_metadata(self._handle))}"

    def read_text(self) -> str:
        stream = self._files.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text_file(self, name: str, text: str) -> None:
        """Atomically create a file in this directory by writing and renaming a temporary file."""
        temp_file = self / f"_draft-{uuid4().hex}"
        target = self / name
        stream = self._files.create(temp_file._handle, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if target.exists() or not self._files.rename(temp_file._handle, target._handle):
            raise FileExistsError(f"Another writer has created {target.path}")
