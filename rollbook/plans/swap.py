"""Simulate an interrupted and resumed refresh to show what readers see in each phase."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from rollbook.entities.roster import Roster
from rollbook.ingest.sessions import SESSIONS
from rollbook.plans.refresh import refresh_entity
from rollbook.sources.parquet import read_extract
from rollbook.storage.tables import TableStore, open_store


def simulate_interrupted_refresh(
    old_roster: Roster, new_roster: Roster, store: TableStore, entity: str
) -> DataFrame:
    """Refresh `entity` from `old_roster` to `new_roster`, interrupting just before the commit.

    Returns the rows visible at the interruption (phase 'stopped') and after the retry ('finished').
    """
    refresh_entity(old_roster, store, entity)
    run_id = uuid.uuid4().hex
    store[entity].stage(new_roster.in_id_order(entity), label=run_id)
    before_commit = store[entity].read()

    refresh_entity(new_roster, store, entity, run_id)
    after_commit = store[entity].read()
    return before_commit.selectExpr("'stopped' AS phase", "*").unionByName(
        after_commit.selectExpr("'finished' AS phase", "*")
    )


def refresh_staged_swap(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage and commit the posted sessions in `drill/`, and return the rows read in each phase."""
    extract = read_extract(spark, source_dir)
    snapshots = simulate_interrupted_refresh(
        Roster.live(extract),
        Roster.live(SESSIONS.preview(extract)),
        open_store(spark, output_dir).area("drill"),
        "academicSessions",
    )
    return snapshots.drop("status", "parent", "metadata")
