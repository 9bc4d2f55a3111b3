"""Tests for version retention across scheduled refreshes and cleanup of unused files."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from rollbook.concurrency import run_concurrently
from rollbook.entities.roster import Roster
from rollbook.storage.keyed import KeyedTable
from rollbook.storage.scratch import materialize, create_scratch_folder, scratch_scope
from rollbook.storage.tables import open_store, utc_now
from tests.support.results import values

DAY = timedelta(days=1)
STUDENT_SECTION_RESOURCE = "studentSectionAssociations"


def march_datetime(day):
    return datetime(2025, 3, day)


def local(path):
    return Path(path.removeprefix("file:"))


def list_version_folders(table):
    return sorted(
        path.name for path in local(table.folder.path).iterdir() if path.is_dir()
    )


def expire_and_vacuum(table, now, grace_period):
    for version in table.expired(now, grace_period):
        table.retire(version)
    return table.free()


def test_vacuum_retains_only_versions_within_grace_period(spark, store):
    table = store["numbers"]
    table.stage(spark.range(99))
    for day in range(1, 9):
        table.publish(spark.range(day), refreshed_at=march_datetime(day))
        assert expire_and_vacuum(table, march_datetime(day), 2 * DAY) == []
    states = [publication.state for publication in table.publications()]
    assert states == ["removed"] * 5 + ["retained"] * 2 + ["current"]
    assert list_version_folders(table) == [version.name for version in table.readable()]
    assert table.current_at(march_datetime(6) + DAY / 2).read().count() == 6
    with pytest.raises(FileNotFoundError):
        table.current_at(march_datetime(5))
    with pytest.raises(ValueError, match="current"):
        table.retire(table.current())


def test_vacuum_retains_files_referenced_by_readable_or_pending_versions(spark, store):
    table = KeyedTable(store["state"], ["id"])
    for row_id in range(3):
        table.upsert(spark.range(row_id, row_id + 1))
    pending_version = table.table.stage(spark.range(5))
    assert expire_and_vacuum(table.table, utc_now(), 0 * DAY) == []
    assert values(table.read(), "id") == [0, 1, 2]
    table.table.commit(pending_version)
    expire_and_vacuum(table.table, utc_now(), 0 * DAY)
    assert list_version_folders(table.table) == [pending_version.name]


def test_vacuum_reports_but_does_not_delete_files_from_other_runs(
    spark, store, tmp_path
):
    for day in (1, 2):
        store["numbers"].publish(spark.range(day), refreshed_at=march_datetime(day))
    copied_store = open_store(
        spark, shutil.copytree(store.folder.path, str(tmp_path / "copy"))
    )
    old_version, _ = copied_store["numbers"].readable()
    assert expire_and_vacuum(copied_store["numbers"], march_datetime(9), DAY) == [
        old_version.path
    ]
    assert copied_store["numbers"].publications()[0].state == "removed"
    assert Path(old_version.path).is_dir()


def test_scratch_scope_cleans_up_own_and_worker_thread_folders(spark):
    outer_scope_df = materialize(spark.range(3), "numbers")
    with pytest.raises(InterruptedError), scratch_scope():
        folders = [
            create_scratch_folder(spark, "a"),
            *run_concurrently(lambda: create_scratch_folder(spark, "b")),
        ]
        assert all(local(folder.path).exists() for folder in folders)
        raise InterruptedError
    assert not any(local(folder.path).exists() for folder in folders)
    assert outer_scope_df.count() == 3
