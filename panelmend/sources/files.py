"""File operations on any supported file system, using the Hadoop FileSystem API."""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A file or directory path that is accessible to all executors."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._location = str(location)
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self._location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, posixpath.join(self._location, name))

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._system.isFile(self._path)

    def child_names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it doesn't exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def glob(self, pattern: str) -> list[str]:
        """Return the subpaths that match ``pattern``; ``{a,b}`` needs no directory listing."""
        matches = self._system.globStatus((self / pattern)._path) or []
        return [match.getPath().toString() for match in matches]

    def modified(self) -> int:
        """Return the modification time of this file, or of this directory's list of entries."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def fingerprint(self) -> dict[str, int]:
        """Return the size, file count and modification time, used to detect replaced content."""
        summary = self._system.getContentSummary(self._path)
        stats = {"bytes": summary.getLength(), "files": summary.getFileCount()}
        return stats | {"modified": self.modified()}

    def read_json(self) -> dict:
        """Read and parse a small JSON file."""
        stream = self._system.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, content: dict) -> None:
        """Write a small JSON file, failing if it already exists."""
        self.write_bytes(json.dumps(content, indent=2).encode())

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    @contextmanager
    def scratch(self) -> Iterator["SharedPath"]:
        """Yield a hidden temporary path under this directory and delete it on exit."""
        scratch_path = self / f"_scratch-{uuid.uuid4().hex}"
        try:
            yield scratch_path
        finally:
            self._system.delete(scratch_path._path, True)

    @contextmanager
    def staged(self) -> Iterator["SharedPath"]:
        """Yield a hidden staging path, then atomically rename it to this path.

        If the write fails, the staging path is deleted and this path is not created.
        """
        parent_dir = self._system.makeQualified(self._path).getParent().toString()
        staging_path = (
            SharedPath(self.spark, parent_dir) / f"_staging-{uuid.uuid4().hex}"
        )
        try:
            yield staging_path
            if self.exists():
                raise FileExistsError(f"another run has written {self} in the meantime")
            if not self._system.rename(staging_path._path, self._path):
                raise OSError(f"could not rename {staging_path} to {self}")
        except Exception:
            self._system.delete(staging_path._path, True)
            raise

    def _remove(self) -> None:
        """Delete this path recursively. Only use on paths created by the current run."""
        self._system.delete(self._path, True)
