"""Enrollment version history (SCD Type 2) and point-in-time queries.

The history table has one narrow row per association version, sorted by id. A version is valid from
`valid_from` (inclusive) to `valid_to` (exclusive); a null bound is open-ended. Writes are ordered
by event time (`sent_at`), so late-arriving writes land in the correct position.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities.enrollments import (
    MEMBER_TYPES,
    build_enrollment_facts,
    seats,
    with_links,
)
from rollbook.functions.ids import class_id, enrollment_id
from rollbook.functions.ordering import coalesce_empty_array, collect_sorted_list
from rollbook.functions.text import timestamp_ntz_literal
from rollbook.ingest.associations import ASSOCIATIONS, as_associations
from rollbook.ingest.payloads import filter_accepted
from rollbook.operators.grouping import last_per_key
from rollbook.operators.id_order import sort_by_id
from rollbook.operators.joins import lookup_join, bloom_lookup_join
from rollbook.operators.timelines import find_latest_event_times
from rollbook.requests import log
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.sources.schemas import ASSOCIATION_KEY
from rollbook.storage.scratch import materialize, scratch_scope
from rollbook.storage.tables import TableStore, open_store

HISTORY_TABLE = "history/enrollments"


def build_enrollment_versions(extract: Extract) -> DataFrame:
    """Build enrollment rows with validity intervals from stored associations and accepted writes.

    Each POST opens a version, even if it changes nothing, and every write closes the previous one.
    Writes with the same association key and timestamp are deduplicated, keeping the last call.
    """
    payloads = filter_accepted(ASSOCIATIONS.payloads(extract))
    calls = payloads.select(
        *ASSOCIATION_KEY, "sent_at", "call_id", "http_method", "end_date"
    )
    deduplicated = as_associations(
        last_per_key(calls, [*ASSOCIATION_KEY, "sent_at"], ["call_id"])
    )
    writes = materialize(
        deduplicated.withColumn("valid_from", F.col("last_modified_date")), "writes"
    )

    write_times = writes.select(
        _association_key(), F.col("valid_from").alias("valid_to")
    )
    end_times = find_latest_event_times(write_times, ["seat"], "valid_to").select(
        _version_key("earlier"), "valid_to"
    )
    stored = extract.associations(*MEMBER_TYPES).distinct()
    posted = writes.filter("NOT deleted").drop("deleted")
    open_versions = _with_version(stored.unionByName(posted, allowMissingColumns=True))
    versions = bloom_lookup_join(
        open_versions, materialize(end_times, "ends"), ["version"], "left"
    )
    versions = materialize(versions.drop("seat", "version"), "ended")
    return seats(extract, versions).withColumn("sourcedId", enrollment_id())


def publish_history(extract: Extract, store: TableStore) -> DataFrame:
    """Overwrite the history table. Its rows depend only on `extract`, so reruns are idempotent."""
    with scratch_scope():
        sorted_versions = sort_by_id(
            build_enrollment_versions(extract), enrollment_id()
        )
        # Both ids are recomputed after the shuffle to keep them out of the shuffled data.
        return (
            store[HISTORY_TABLE]
            .publish(sorted_versions.withColumn("class_id", class_id()))
            .read()
        )


def enrollments_as_of(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the enrollment entity at time `as_of`, with associations deduplicated."""
    return with_links(
        build_enrollment_facts(
            history.filter(_is_valid_at(timestamp_ntz_literal(as_of)))
        )
    )


def join_lookups_to_versions(history: DataFrame, lookups: DataFrame) -> DataFrame:
    """Join the materialized `lookups` to every `version` of their sourcedId valid at `sent_at`.

    An as-of join on version start times finds the only candidate version of each association,
    which avoids comparing a lookup with every version of its id.
    """
    requested_ids = lookups.select("sourcedId").distinct()
    versions = bloom_lookup_join(history, requested_ids, ["sourcedId"], "left_semi")
    versions = _with_version(versions).select(
        "sourcedId", "seat", "version", "valid_from", "valid_to"
    )
    versions = materialize(versions, "versions")
    probes = lookup_join(
        lookups, versions.select("sourcedId", "seat").distinct(), ["sourcedId"]
    )
    start_times = versions.selectExpr("seat", "valid_from AS sent_at").dropna()
    as_of_matches = lookup_join(
        probes,
        find_latest_event_times(start_times, ["seat"], "sent_at", probes),
        ["seat", "sent_at"],
    )
    candidates = as_of_matches.select(*lookups.columns, _version_key("latest"))
    matched = lookup_join(
        candidates, versions.select("version", "valid_from", "valid_to"), ["version"]
    )
    return matched.filter(_is_valid_at(F.col("sent_at"))).select(
        *lookups.columns, "version"
    )


def enrollment_history(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the enrollment history and list the logged lookups that resolve to each version."""
    extract = read_extract(spark, source_dir)
    history = publish_history(extract, open_store(spark, output_dir))
    calls = extract["api_calls"].filter(
        "resource_name = 'enrollments' AND resource_id IS NOT NULL"
    )
    lookups = materialize(log.logged_reads(calls, "resource_id", "sent_at"), "lookups")
    matched = join_lookups_to_versions(
        history, lookups.withColumnRenamed("resource_id", "sourcedId")
    )
    lookup_ids = matched.groupBy("version").agg(
        collect_sorted_list("call_id").alias("lookup_ids")
    )
    versions = build_enrollment_facts(
        _with_version(history), "version", "valid_from", "valid_to"
    )
    joined = bloom_lookup_join(
        versions, materialize(lookup_ids, "answers"), ["version"], "left"
    )
    output_columns = [
        "sourcedId",
        "role",
        "beginDate",
        "endDate",
        "valid_from",
        "valid_to",
    ]
    return joined.select(*output_columns, coalesce_empty_array("lookup_ids"))


def _is_valid_at(timestamp: Column) -> Column:
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= timestamp)
    return has_started & (F.isnull("valid_to") | (F.col("valid_to") > timestamp))


def _with_version(df: DataFrame) -> DataFrame:
    return df.select("*", _association_key()).select("*", _version_key("valid_from"))


def _association_key() -> Column:
    """Return the association key as a struct, so that comparisons are null-safe."""
    return F.struct(*ASSOCIATION_KEY).alias("seat")


def _version_key(start_column: str) -> Column:
    return F.struct("seat", F.col(start_column).alias("valid_from")).alias("version")
