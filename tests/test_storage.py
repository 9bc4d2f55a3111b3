"""Tests for published tables, keyed tables and scratch space."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from rollbook.storage import keyed
from rollbook.storage.folder import Folder
from rollbook.storage.keyed import KeyedTable
from rollbook.storage.scratch import (
    CHECKPOINT_DIR_KEY,
    materialize,
    materialize_and_check_any,
)
from rollbook.storage.tables import open_store
from tests.support.results import collect_by_key, values


def test_readers_keep_snapshot_when_table_is_rebuilt_from_itself(spark, store):
    table = store["numbers"]
    table.publish(spark.range(2))
    snapshot_df = table.read()
    table.publish(snapshot_df.selectExpr("id + 10 AS id"))
    assert values(snapshot_df, "id") == [0, 1]
    assert values(table.read(), "id") == [10, 11]


def test_staged_version_is_not_visible_until_committed(spark, store):
    table = store["numbers"]
    table.stage(spark.range(3), label="nightly")
    with pytest.raises(FileNotFoundError):
        table.read()
    table.commit(table.pending())
    assert (table.current().label, table.pending()) == ("nightly", None)


def test_failed_write_preserves_published_version(spark, store):
    table = store["numbers"]
    table.publish(spark.range(1))
    with pytest.raises(PySparkException):
        table.publish(
            spark.range(9).selectExpr("if(id = 7, raise_error('lost'), id) AS id")
        )
    assert (values(table.read(), "id"), table.pending()) == ([0], None)


def test_partially_written_manifest_is_not_pending(spark, store):
    store["numbers"].publish(spark.range(1))
    store["numbers"].folder.write_text("00000002-0a1b2c3d.staged", '{"refreshed')
    assert store["numbers"].pending() is None


@pytest.mark.parametrize(
    ("rewrite_share", "built_on", "superseded"), [(0, 1, 4), (100, 2, 3)]
)
def test_upsert_resolves_conflicts_by_order_column_then_recency_across_compaction(
    spark, store, monkeypatch, rewrite_share, built_on, superseded
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 3)
    monkeypatch.setattr(keyed, "REWRITE_SHARE", rewrite_share)
    table = KeyedTable(store["state"], ["key"], ["time"])
    batches = [
        "(1, 5, 'first'), (2, 5, 'first'), (3, 5, 'first')",
        "(1, 4, 'too old'), (2, 5, 'rewritten')",
        "(4, 1, 'new')",
        "(4, 1, 'new')",
        "(1, 3, 'older still')",
    ]
    for values_sql in batches:
        table.upsert(
            spark.sql(f"SELECT * FROM VALUES {values_sql} AS t(key, time, value)")
        )
    latest_by_key = collect_by_key(table.read(), "key", "value")
    assert latest_by_key == {1: "first", 2: "rewritten", 3: "first", 4: "new"}
    assert len(store["state"].current().builds_on) == built_on
    assert (
        len([path for path in store["state"].superseded() if Path(path).is_dir()])
        == superseded
    )


@pytest.mark.parametrize(("grace_hours", "folders"), [("0", 4), ("1", 10)])
def test_compacted_versions_are_vacuumed_after_grace_period(
    spark, output_dir, monkeypatch, grace_hours, folders
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 2)
    monkeypatch.setattr(keyed, "REWRITE_SHARE", 0)
    session = spark.newSession()
    session.conf.set(keyed.GRACE_HOURS_KEY, grace_hours)
    table = KeyedTable(open_store(session, output_dir)["state"], ["id"])
    for row_id in range(7):
        assert values(table.upsert(session.range(row_id, row_id + 1, 1, 1)), "id") == [
            row_id
        ]
    assert values(table.read(), "id") == list(range(7))
    assert (
        sum(entry.is_dir() for entry in Path(output_dir, "state").iterdir()) == folders
    )
    referenced = {
        name
        for version in table.table.readable()
        for name in (*version.builds_on, version.name)
    }
    assert all(Path(output_dir, "state", name).is_dir() for name in referenced)


def test_upsert_retires_but_does_not_delete_versions_from_earlier_runs(
    spark, output_dir, monkeypatch, caplog
):
    monkeypatch.setattr(keyed, "MAX_PARTS", 1)
    monkeypatch.setattr(keyed, "REWRITE_SHARE", 0)
    session = spark.newSession()
    session.conf.set(keyed.GRACE_HOURS_KEY, "0")
    table = KeyedTable(open_store(session, output_dir)["state"], ["id"])
    table.start_from(session.range(1))
    old_version = table.table.current()
    monkeypatch.setattr("rollbook.storage.folder._OWN_PATHS", set())
    for size in (2, 3):
        table.upsert(session.range(size))
    assert old_version not in table.table.readable()
    assert values(old_version.read(), "id") == [0] and old_version.path in caplog.text


def test_scratch_tables_are_written_under_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


@pytest.mark.parametrize(("size", "found"), [(0, False), (5, False), (9, True)])
def test_materialize_and_check_any_detects_matching_rows(spark, size, found):
    assert (
        materialize_and_check_any(spark.range(size).distinct(), "numbers", "id > 7")[1]
        is found
    )


def test_folder_create_raises_if_path_exists(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create()
