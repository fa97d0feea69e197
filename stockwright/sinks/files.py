"""Path operations on the cluster's file system, using the Hadoop FileSystem API."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class SharedPath:
    """A file or directory accessible to all executors. Intended for metadata, not bulk data I/O."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "SharedPath":
        return SharedPath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.location)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def is_folder(self) -> bool:
        return self._file_system.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            status.getPath().getName()
            for status in self._file_system.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def first_file(self, prefix: str) -> "SharedPath | None":
        """Return any file whose name starts with ``prefix``, without listing the whole directory."""
        statuses = self._file_system.listStatusIterator(self._path)
        while statuses.hasNext():
            name = statuses.next().getPath().getName()
            if name.startswith(prefix):
                return self / name
        return None

    def size(self) -> int:
        """Return the size in bytes of this file, or of everything under this directory."""
        return self._file_system.getContentSummary(self._path).getLength()

    def head(self, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes of this file."""
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readNBytes(num_bytes))
        finally:
            stream.close()

    def create(self, content: str = "") -> None:
        """Create a small file, failing if it already exists."""
        stream = self._file_system.create(self._path, False)
        try:
            stream.write(content.encode())
        finally:
            stream.close()

    def mark_finished(self) -> None:
        """Create the success marker if it is missing; a cluster may be configured not to write it."""
        if not (self / SUCCESS_MARKER).exists():
            (self / SUCCESS_MARKER).create()

    def move_to(self, target: "SharedPath") -> None:
        """Move this file or directory to ``target``, which must not exist."""
        if target.exists() or not self._file_system.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    @contextmanager
    def staging_area(self) -> Iterator["SharedPath"]:
        """Yield a unique path for a hidden staging subdirectory, which is deleted on exit."""
        staging_dir = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            staging_dir._file_system.delete(staging_dir._path, True)
