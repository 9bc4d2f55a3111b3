"""Full refresh: rebuild entities from the source and replace their snapshots."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import map_concurrently
from rollbook.entities.catalog import ENTITIES
from rollbook.entities.roster import SOURCE_TABLES, Roster, build_live_roster
from rollbook.functions.ids import pack_id
from rollbook.operators.grouping import union_by_name, fill_missing_labels
from rollbook.operators.id_order import summarize_id_ranges
from rollbook.sources.parquet import check_schemas
from rollbook.storage.tables import TableStore, Version, open_store, utc_now

logger = logging.getLogger(__name__)


def refresh_entity(
    roster: Roster,
    store: TableStore,
    entity: str,
    run_id: str | None = None,
    as_of: datetime | None = None,
    refreshed_at: datetime | None = None,
) -> Version:
    """Replace one entity's snapshot. `as_of` records when the roster's source was extracted.

    The old snapshot is superseded at `refreshed_at`, which defaults to the current time.
    Retries with the same `run_id` skip completed work: a snapshot already published by that run
    is kept, and one already staged by it is committed.
    """
    table = store[entity]
    if run_id is not None:
        current = table.current()
        pending = table.pending()
        if current and current.label == run_id:
            return current
        if pending and pending.label == run_id:
            return table.commit(pending)
    df = roster.in_id_order(entity)
    return table.publish(
        df, label=run_id, as_of=as_of, refreshed_at=refreshed_at or utc_now()
    )


def refresh(
    roster: Roster,
    store: TableStore,
    entities: Iterable[str] = ENTITIES,
    run_id: str | None = None,
    as_of: datetime | None = None,
    source_dir: str | None = None,
    refreshed_at: datetime | None = None,
) -> dict[str, Version]:
    """Refresh `entities` concurrently. If one fails, the others are still published.

    If the roster's `source_dir` is given, each entity first validates its source table schemas.
    """

    def timed_refresh(entity: str) -> Version:
        start_time = time.monotonic()
        try:
            if source_dir:
                check_schemas(store.folder.spark, source_dir, SOURCE_TABLES[entity])
            version = refresh_entity(roster, store, entity, run_id, as_of, refreshed_at)
        except Exception:
            logger.exception(
                "refreshing %s failed; its last snapshot stays in place", entity
            )
            raise
        logger.info("refreshed %s in %.1f s", entity, time.monotonic() - start_time)
        return version

    return map_concurrently(timed_refresh, entities)


def summarize_snapshot(
    df: DataFrame, label_column: str, labels: Iterable[str]
) -> DataFrame:
    """Return the row count, distinct id count and last modified time per `label_column` value.

    `df` must be read from storage. Files sorted by id are aggregated as they are scanned; ids are
    shuffled only if their ranges turn out to overlap.
    """
    aggregations = (
        F.sum("row_count").alias("row_count"),
        F.sum("id_count").alias("id_count"),
        F.max("last_modified").alias("last_modified"),
    )
    stats = (
        summarize_id_ranges(df, label_column)
        .groupBy(label_column)
        .agg(*aggregations, F.count_if("overlaps"))
    )
    per_label = stats.collect()
    if any(overlaps for *_, overlaps in per_label):
        per_id = df.groupBy(label_column, pack_id("sourcedId")).agg(
            F.count("*").alias("row_count"),
            F.lit(1).alias("id_count"),
            F.max("dateLastModified").alias("last_modified"),
        )
        totals = per_id.groupBy(label_column).agg(*aggregations)
    else:
        summary_rows = [row[:-1] for row in per_label]
        totals = df.sparkSession.createDataFrame(summary_rows, stats.schema[:-1])
    return fill_missing_labels(totals, label_column, labels)


def refresh_full(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    entities: Iterable[str] = ENTITIES,
    run_id: str | None = None,
    as_of: datetime | None = None,
) -> DataFrame:
    """Rebuild and publish the entity snapshots, then read them back and summarize them."""
    roster = build_live_roster(spark, source_dir)
    store = open_store(spark, output_dir)
    versions = refresh(roster, store, entities, run_id, as_of, source_dir)
    published = union_by_name(
        version.read().selectExpr(
            f"'{entity}' AS entity", "sourcedId", "dateLastModified"
        )
        for entity, version in versions.items()
    )
    return summarize_snapshot(published, "entity", versions)


def orgs(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the schools, districts and states, and return the new snapshot."""
    return _publish("orgs", spark, source_dir, output_dir)


def academic_sessions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the school years and terms, and return the new snapshot."""
    return _publish("academicSessions", spark, source_dir, output_dir)


def courses(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the courses that each district offers, and return the new snapshot."""
    return _publish("courses", spark, source_dir, output_dir)


def classes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the classes, and return the new snapshot."""
    return _publish("classes", spark, source_dir, output_dir)


def demographics(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the students' demographics, and return the new snapshot."""
    return _publish("demographics", spark, source_dir, output_dir)


def enrollments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the student and teacher class enrollments, and return the new snapshot."""
    return _publish("enrollments", spark, source_dir, output_dir)


def users(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the students, staff and parents, and return the new snapshot."""
    return _publish("users", spark, source_dir, output_dir)


def _publish(
    entity: str, spark: SparkSession, source_dir: str, output_dir: str | None
) -> DataFrame:
    roster = build_live_roster(spark, source_dir)
    store = open_store(spark, output_dir)
    return refresh(roster, store, [entity], source_dir=source_dir)[entity].read()
