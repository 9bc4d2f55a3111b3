"""Versioned tables that are replaced atomically without interrupting readers.

Each write creates a new version folder, followed by a small manifest next to it. Renaming the
manifest from `.staged` to `.published` commits the version. No data is moved, so a job can safely
be interrupted at any point, and a table can be rebuilt from its own current version. Retention
works the same way: the manifest is renamed to `.removed` before any files are deleted. Each table
supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime, timedelta
from itertools import pairwise
from posixpath import splitext
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollbook.session import eager_shuffle_cleanup
from rollbook.storage.folder import Folder
from rollbook.storage.scratch import COMPRESSION_OPTIONS, create_scratch_folder

_STAGED = ".staged"
_PUBLISHED = ".published"
_REMOVED = ".removed"

# For tables with entity columns: the Bloom filter lets ID lookups skip nearly all row groups, and
# dictionary encoding is disabled for high-cardinality columns to save write time.
_PARQUET_OPTIONS = {
    **COMPRESSION_OPTIONS,
    "parquet.bloom.filter.enabled#sourcedId": "true",
    "parquet.bloom.filter.adaptive.enabled": "true",
    "parquet.enable.dictionary#sourcedId": "false",
    "parquet.enable.dictionary#metadata": "false",
}


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching the stored timestamps."""
    return datetime.now(UTC).replace(tzinfo=None)


@dataclass(frozen=True)
class Version:
    """A fully written version of a table.

    `label` lets a job identify its own writes, for example by run ID. `builds_on` lists the
    earlier versions that an incremental version depends on, and is empty for a full snapshot.
    `refreshed_at` is the write time, and `as_of` is the source snapshot time, if known.
    """

    table_folder: Folder
    name: str
    schema: StructType = field(default_factory=StructType)
    refreshed_at: datetime = field(default_factory=utc_now)
    label: str | None = None
    builds_on: Sequence[str] = ()
    as_of: datetime | None = None

    @property
    def path(self) -> str:
        """The path of this version's data folder."""
        return (self.table_folder / self.name).path

    def read(self) -> DataFrame:
        """Read this version's Parquet files, excluding the versions it depends on."""
        return self.table_folder.spark.read.schema(self.schema).parquet(self.path)

    def read_parts(self) -> list[DataFrame]:
        """Read each version in `builds_on`, oldest first, followed by this version."""
        return [
            replace(self, name=name).read() for name in (*self.builds_on, self.name)
        ]


@dataclass(frozen=True)
class PublishedVersion:
    """A version history entry. `replaced_at` is the next version's refresh time, if any."""

    version: Version
    replaced_at: datetime | None
    is_readable: bool

    @property
    def state(self) -> str:
        """The lifecycle state: 'current', 'retained' (for existing readers) or 'removed'."""
        if not self.is_readable:
            return "removed"
        return "retained" if self.replaced_at else "current"


@dataclass(frozen=True)
class Table:
    """A versioned table stored in a folder."""

    folder: Folder

    def stage(self, df: DataFrame, **metadata: Any) -> Version:
        """Write `df` as an uncommitted version. `metadata` sets additional `Version` fields."""
        version = Version(self.folder, self._next_name(), df.schema, **metadata)
        with eager_shuffle_cleanup(df.sparkSession):
            df.write.options(**_PARQUET_OPTIONS).parquet(version.path)
        return self._seal(version)

    def commit(self, version: Version) -> Version:
        """Make a staged version the current one."""
        self.folder.rename(version.name + _STAGED, version.name + _PUBLISHED)
        return version

    def publish(self, df: DataFrame, **metadata: Any) -> Version:
        """Replace the table's contents with `df`."""
        return self.commit(self.stage(df, **metadata))

    def publish_files(self, write_fn: Callable[[str], None]) -> Version:
        """Replace the table's contents with the files `write_fn` writes to the given path."""
        version = Version(self.folder, self._next_name())
        with eager_shuffle_cleanup(self.folder.spark):
            write_fn(version.path)
        return self.commit(self._seal(version))

    def current(self) -> Version | None:
        """Return the latest published version, if any."""
        name = self._newest(_PUBLISHED)
        return self._load(name, _PUBLISHED) if name else None

    def pending(self) -> Version | None:
        """Return the version that an interrupted job staged but did not commit, if any."""
        name = self._newest(_STAGED)
        if name <= self._newest(_PUBLISHED):
            return None
        try:
            return self._load(name, _STAGED)
        except json.JSONDecodeError:
            # The job was interrupted while writing the manifest.
            return None

    def require_current(self) -> Version:
        """Return the current version, or raise if the table was never published."""
        version = self.current()
        if version is None:
            raise FileNotFoundError(f"nothing is published in {self.folder.path}")
        return version

    def read(self) -> DataFrame:
        """Read the current version. The result stays pinned to it after the table is replaced."""
        return self.require_current().read()

    def superseded(self) -> list[str]:
        """List paths of older versions that the current one does not need, for retention jobs."""
        current = self.current()
        if current is None:
            return []
        older_names = [name for name in self._entries() if name < current.name]
        referenced = tuple(current.builds_on)
        return [
            (self.folder / name).path
            for name in older_names
            if not name.startswith(referenced)
        ]

    def publications(self) -> list[PublishedVersion]:
        """Return the full history of published versions, oldest first."""
        manifests = [
            name for name in self._entries() if name.endswith((_PUBLISHED, _REMOVED))
        ]
        versions = [self._load(*splitext(name)) for name in manifests]
        replacement_times = [*(version.refreshed_at for version in versions[1:]), None]
        is_readable = (name.endswith(_PUBLISHED) for name in manifests)
        return list(map(PublishedVersion, versions, replacement_times, is_readable))

    def current_at(self, timestamp: datetime) -> Version:
        """Return the version current at `timestamp`. Raise if none existed or it was removed."""
        history = [
            entry
            for entry in self.publications()
            if entry.version.refreshed_at <= timestamp
        ]
        if not history or not history[-1].is_readable:
            raise FileNotFoundError(
                f"{self.folder.path} keeps no version for {timestamp}"
            )
        return history[-1].version

    def expired(self, now: datetime, grace_period: timedelta) -> list[Version]:
        """Return the readable versions replaced at least `grace_period` before `now`."""
        version_pairs = pairwise(self.readable())
        return [
            old for old, new in version_pairs if new.refreshed_at + grace_period <= now
        ]

    def readable(self) -> list[Version]:
        """Return the current version and all retained versions, oldest first."""
        manifests = [name for name in self._entries() if name.endswith(_PUBLISHED)]
        return [self._load(*splitext(name)) for name in manifests]

    def retire(self, version: Version) -> None:
        """Mark a superseded version as removed. Call `free` to clean up its files."""
        if version.name == self._newest(_PUBLISHED):
            raise ValueError(f"{version.path} is the current version")
        self.folder.rename(version.name + _PUBLISHED, version.name + _REMOVED)

    def free(self) -> list[str]:
        """Delete the files of retired and abandoned versions that no readable version references.

        Only folders written by this run are deleted. Return the paths of the skipped folders.
        """
        referenced = {
            name
            for version in self.readable()
            for name in (*version.builds_on, version.name)
        }
        current_name = self._newest(_PUBLISHED)
        older_names = [
            name for name in self._entries() if "." not in name and name < current_name
        ]
        skipped_paths = []
        for folder in (
            self.folder / name for name in older_names if name not in referenced
        ):
            if owned_folder := folder.if_own():
                owned_folder.remove()
            else:
                skipped_paths.append(folder.path)
        return skipped_paths

    def _entries(self) -> list[str]:
        return [name for name in self.folder.names() if name[:8].isdigit()]

    def _next_name(self) -> str:
        last_number = max((int(name[:8]) for name in self._entries()), default=0)
        name = f"{last_number + 1:08d}-{uuid.uuid4().hex[:8]}"
        (self.folder / name).claim()
        return name

    def _newest(self, suffix: str) -> str:
        manifests = [name for name in self._entries() if name.endswith(suffix)]
        return max(manifests, default="").removesuffix(suffix)

    def _seal(self, version: Version) -> Version:
        manifest = {
            "refreshed_at": version.refreshed_at.isoformat(),
            "label": version.label,
            "builds_on": version.builds_on,
            "as_of": version.as_of and version.as_of.isoformat(),
            "schema": version.schema.jsonValue(),
        }
        self.folder.write_text(version.name + _STAGED, json.dumps(manifest))
        return version

    def _load(self, name: str, suffix: str) -> Version:
        manifest = json.loads(self.folder.read_text(name + suffix))
        return Version(
            self.folder,
            name,
            StructType.fromJson(manifest["schema"]),
            datetime.fromisoformat(manifest["refreshed_at"]),
            manifest["label"],
            tuple(manifest["builds_on"]),
            manifest.get("as_of") and datetime.fromisoformat(manifest["as_of"]),
        )


@dataclass(frozen=True)
class TableStore:
    """A collection of output tables, one per subfolder, each created on first write."""

    folder: Folder

    def __getitem__(self, name: str) -> Table:
        return Table(self.folder / name)

    def area(self, name: str) -> TableStore:
        """Return a nested store with its own table namespace."""
        return TableStore(self.folder / name)


def open_store(spark: SparkSession, output_dir: str | None = None) -> TableStore:
    """Open the table store at `output_dir`, defaulting to a scratch folder for trial runs."""
    return TableStore(
        Folder(spark, output_dir)
        if output_dir
        else create_scratch_folder(spark, "output")
    )
