"""Incremental refresh of users and demographics from changed source rows.

Only the ids that the changes can affect (see `propagation`) are rebuilt.
"""

from __future__ import annotations

from datetime import datetime

from rollbook.plans.joined_snapshots import JoinedSnapshot
from rollbook.plans.propagation import PERSON_ENTITIES
from rollbook.sources.extract import Extract
from rollbook.storage.tables import TableStore, utc_now


class PersonSnapshot(JoinedSnapshot):
    """The incrementally refreshed snapshot of users or demographics, in `merged/<entity>`."""

    lineages = PERSON_ENTITIES


def init_person_snapshots(
    store: TableStore, source: Extract, refreshed_at: datetime | None = None
) -> None:
    """Build the users and demographics snapshots from `source` if missing from `store`."""
    PersonSnapshot.start_all(store, source, refreshed_at or utc_now())


def refresh_person_snapshots(
    store: TableStore,
    source: Extract,
    changes: Extract,
    refreshed_at: datetime | None = None,
) -> None:
    """Incrementally update both snapshots from `changes` to match a full rebuild of `source`.

    Changes only identify the ids to rebuild, so extra or replayed changes are harmless. Each
    snapshot is committed atomically, and repeating an interrupted call finishes the remaining work.
    """
    PersonSnapshot.merge_all(store, source, changes, refreshed_at or utc_now())
