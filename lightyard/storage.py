"""Minimal directory operations for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._location).toString()

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.getFileStatus(self._location).isFile()

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._location).getLength()

    def names(self) -> list[str]:
        """Return the directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        ]

    def suffixes(self, prefix: str) -> list[str]:
        """Return the entry names that start with ``prefix``, with the prefix removed."""
        return [
            name.removeprefix(prefix)
            for name in self.names()
            if name.startswith(prefix)
        ]

    def numbered(self, prefix: str) -> list[int]:
        """Return the integer ``n`` of each entry named ``{prefix}{n}``, in ascending order."""
        return sorted(map(int, self.suffixes(prefix)))

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def move_to(self, target: Folder) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def write_note(self, name: str, text: str) -> None:
        with closing(self._files.create((self / name)._location, False)) as stream:
            stream.write(bytearray(text, "utf-8"))

    def read_note(self, name: str) -> str:
        with closing(self._files.open((self / name)._location)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")

    @contextmanager
    def drafted(self) -> Iterator[StagingFolder]:
        """Yield a hidden staging directory and atomically rename it to this path on success.

        Readers never see partial output. An existing directory is never overwritten.
        """
        if self.exists():
            raise FileExistsError(self.path)
        staging = StagingFolder(self)
        try:
            yield staging
            staging.publish()
        except BaseException:
            staging.discard()
            raise


class TempFolder(Folder):
    """A new, uniquely named directory. Only directories created this way are ever deleted."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._files.delete(self._location, True)


class StagingFolder(TempFolder):
    """A hidden sibling directory of ``target`` that is renamed to ``target`` on publish."""

    def __init__(self, target: Folder):
        super().__init__(target.spark, f"{target.uri().rpartition('/')[0]}/_draft-")
        self._target = target

    def publish(self) -> None:
        self.move_to(self._target)
        self.path, self._location = self._target.path, self._target._location
