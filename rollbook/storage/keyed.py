"""Merge-on-read tables whose upsert cost scales with the size of the change, not the table."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.grouping import last_per_key, union_by_name
from rollbook.operators.joins import lookup_join, bloom_lookup_join
from rollbook.operators.sizing import estimate_input_bytes
from rollbook.storage.tables import Table, Version, utc_now

# Compact once a read would have to merge more than this many versions.
MAX_PARTS = 16

# Rewrite the full table only when the upserts reach this fraction of the base version's size.
REWRITE_SHARE = 0.25

# Spark config key for the number of hours a superseded version stays readable.
GRACE_HOURS_KEY = "spark.rollbook.upserts.graceHours"
_DEFAULT_GRACE_HOURS = "24"

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per `key`: the greatest by `order`, with ties going to the latest write.

    An upsert writes only the incoming rows; deduplication happens on read. Upserts are idempotent,
    so an interrupted step can be safely retried. Key columns must not be null.

    Each compaction retires versions superseded for longer than the grace period set by
    `GRACE_HOURS_KEY`. Once no version depends on their files, those written by the current run
    are deleted, and folders from other runs are logged for manual cleanup.
    """

    table: Table
    key: Sequence[str]
    order: Sequence[str] = ()

    def start_from(self, df: DataFrame) -> None:
        """Initialize the table with `df`, unless it already has a published version."""
        if self.table.current() is None:
            self.table.publish(df)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert `df`, which must have at most one row per key, and return the written rows."""
        current_version = self.table.current()
        dependencies = (
            (*current_version.builds_on, current_version.name)
            if current_version
            else ()
        )
        new_version = self.table.publish(df, builds_on=dependencies)
        if len(dependencies) >= MAX_PARTS:
            self._retire_expired()
            self._compact(new_version)
        return new_version.read()

    def read(self) -> DataFrame:
        """Return the current row for each key. Only upserted keys are deduplicated."""
        base_df, *upserts = self.table.require_current().read_parts()
        if not upserts:
            return base_df
        join_keys = list(self.key)
        upserted_keys = union_by_name(upserts).select(*join_keys)
        # Without ordering columns, an upsert always supersedes the matching base row.
        base_candidates = (
            [bloom_lookup_join(base_df, upserted_keys, join_keys, "left_semi")]
            if self.order
            else []
        )
        unchanged_df = bloom_lookup_join(base_df, upserted_keys, join_keys, "left_anti")
        return (
            self._winners([*base_candidates, *upserts])
            .unionByName(unchanged_df)
            .select(*base_df.columns)
        )

    def _retire_expired(self) -> None:
        grace_hours = self.table.folder.spark.conf.get(
            GRACE_HOURS_KEY, _DEFAULT_GRACE_HOURS
        )
        for version in self.table.expired(
            utc_now(), timedelta(hours=float(grace_hours))
        ):
            self.table.retire(version)
        if orphaned_folders := self.table.free():
            logger.warning(
                "an earlier run wrote these unneeded folders; delete them: %s",
                orphaned_folders,
            )

    def _compact(self, version: Version) -> None:
        base_df, *upserts = version.read_parts()
        if estimate_input_bytes(
            union_by_name(upserts)
        ) >= REWRITE_SHARE * estimate_input_bytes(base_df):
            self.table.publish(self.read())
        else:
            dependencies = version.builds_on[:1]
            self.table.publish(self._winners(upserts), builds_on=dependencies)

    def _winners(self, parts: Sequence[DataFrame]) -> DataFrame:
        return last_per_key(
            _union_with_part_numbers(parts), self.key, [*self.order, "part_no"]
        ).drop("part_no")


class GroupedTable(KeyedTable):
    """A table with any number of rows per `key`. An upsert replaces all rows with matching keys."""

    def _winners(self, parts: Sequence[DataFrame]) -> DataFrame:
        df = _union_with_part_numbers(parts)
        latest_parts = df.groupBy(*self.key).agg(F.max("part_no").alias("part_no"))
        return lookup_join(df, latest_parts, latest_parts.columns, "left_semi").select(
            *parts[0].columns
        )


def _union_with_part_numbers(parts: Sequence[DataFrame]) -> DataFrame:
    return union_by_name(
        part.withColumn("part_no", F.lit(part_no)) for part_no, part in enumerate(parts)
    )
