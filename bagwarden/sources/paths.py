"""Hadoop file system paths for driver-side bookkeeping between Spark jobs."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class SharedPath:
    """A path resolved through the Hadoop FileSystem API, the same way Spark's readers resolve it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._new_path = self._java("org.apache.hadoop.fs.Path")
        unqualified = self._new_path(str(path))
        self._fs = unqualified.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(unqualified)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "SharedPath":
        child = copy.copy(self)
        child.uri = f"{self.uri.removesuffix('/')}/{name}"
        child._path = self._new_path(child.uri)
        return child

    @property
    def name(self) -> str:
        """The final path component."""
        return self.uri.rpartition("/")[2]

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file."""
        return self._fs.isFile(self._path)

    def make_folder(self) -> None:
        """Create the directory and its parents if they don't exist."""
        self._fs.mkdirs(self._path)

    def make_empty_file(self) -> None:
        """Create an empty file. It has no content, so readers can't observe a partial write."""
        self._fs.create(self._path).close()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the URIs of the matching files and directories."""
        statuses = self._fs.globStatus(self._path)
        if not statuses:
            return []
        # Fetch all paths in one Py4J call instead of three calls per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def count_matches(self) -> int:
        """Count the glob :meth:`matches` without fetching them from the JVM."""
        return len(self._fs.globStatus(self._path) or [])

    def file_sizes(self) -> dict[str, int]:
        """Return the size in bytes of each directory entry by name, or an empty dict if the directory is missing."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return {entry.getPath().getName(): entry.getLen() for entry in entries}

    def total_bytes(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return (
            self._fs.getContentSummary(self._path).getLength() if self.exists() else 0
        )

    def copy_to(self, target: "SharedPath") -> None:
        """Copy this file, overwriting ``target``."""
        copy_file = self._java("org.apache.hadoop.fs.FileUtil").copy
        copy_file(
            self._fs,
            self._path,
            target._fs,
            target._path,
            False,
            True,
            self._fs.getConf(),
        )

    def rename_to(self, target: "SharedPath") -> None:
        """Rename to ``target``, which must not exist. On object storage, a directory is moved file by file."""
        self._fs.mkdirs(target._path.getParent())
        # If the target is created concurrently, Hadoop moves the source into it and reports success.
        if (
            target.exists()
            or not self._fs.rename(self._path, target._path)
            or (target / self.name).exists()
        ):
            raise FileExistsError(
                f"could not create {target.uri}; another job may have written it"
            )

    @contextmanager
    def staging_folder(self) -> Iterator["SharedPath"]:
        """Yield a temporary subdirectory that is hidden from Spark's readers and deleted on exit."""
        staging = self / f"_staging-{uuid.uuid4().hex}"
        staging.make_folder()
        try:
            yield staging
        finally:
            self._fs.delete(staging._path, True)

    def remember(self, name: str, value: str) -> str:
        """Write ``value`` to the file ``name`` in this directory if the file is absent. Return the stored value."""
        if (stored := self.recall(name)) is not None:
            return stored
        with self.staging_folder() as staging:
            staged_file = staging / name
            writer = self._fs.create(staged_file._path)
            writer.writeUTF(value)
            writer.close()
            staged_file.rename_to(self / name)
        return value

    def recall(self, name: str) -> str | None:
        """Return the value stored under ``name`` by :meth:`remember`, or None if there is none."""
        file = self / name
        if not file.exists():
            return None
        reader = self._fs.open(file._path)
        try:
            return reader.readUTF()
        finally:
            reader.close()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
