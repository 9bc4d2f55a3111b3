"""Folder operations on any Hadoop-compatible file system."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Paths that the current run has claimed or created and not yet removed.
_OWN_PATHS: set[str] = set()


@dataclass(frozen=True)
class Folder:
    """Operations on small marker files that DataFrame readers and writers do not provide."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._file_system.exists(self._location):
            return []
        entries = self._file_system.listStatus(self._location)
        return sorted(entry.getPath().getName() for entry in entries)

    def read_text(self, name: str) -> str:
        """Read the file `name` into a string. Intended for small files."""
        stream = self._file_system.open((self / name)._location)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a new file `name`. Fails if the file already exists."""
        stream = self._file_system.create((self / name)._location, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file. It becomes visible to readers atomically under the new name."""
        if not self._file_system.rename(
            (self / name)._location, (self / new_name)._location
        ):
            raise OSError(f"could not rename {name} to {new_name} in {self.path}")

    def claim(self) -> OwnedFolder:
        """Register this path as output owned by the current run. Fails if it already exists."""
        if self._file_system.exists(self._location):
            raise FileExistsError(self.path)
        _OWN_PATHS.add(self.path)
        return OwnedFolder(self.spark, self.path)

    def create(self) -> OwnedFolder:
        """Claim and create this folder. Fails if it already exists."""
        folder = self.claim()
        self._file_system.mkdirs(self._location)
        return folder

    def if_own(self) -> OwnedFolder | None:
        """Return an `OwnedFolder` if the current run claimed or created this folder, else None."""
        return OwnedFolder(self.spark, self.path) if self.path in _OWN_PATHS else None

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system's scheme and authority."""
        return self._file_system.makeQualified(self._location).toString()

    @cached_property
    def _location(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> JavaObject:
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())


class OwnedFolder(Folder):
    """A folder owned by the current run. Only owned folders can be removed."""

    def remove(self) -> None:
        """Recursively delete the folder if it exists."""
        self._file_system.cancelDeleteOnExit(self._location)
        self._file_system.delete(self._location, True)
        _OWN_PATHS.discard(self.path)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._file_system.deleteOnExit(self._location)
