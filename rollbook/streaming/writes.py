"""Streaming jobs that consume the API gateway's write log."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import run_concurrently
from rollbook.functions.ids import session_id
from rollbook.functions.ordering import collect_sorted_set
from rollbook.ingest.associations import ASSOCIATIONS, latest_writes
from rollbook.ingest.load import CALL_ORDER, LoadSpec
from rollbook.ingest.payloads import filter_accepted, rejects
from rollbook.ingest.sessions import SESSIONS, latest_sessions
from rollbook.operators.sizing import broadcast_if_small
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract, read_stream
from rollbook.sources.schemas import ASSOCIATION_KEY, SESSION_KEY
from rollbook.storage.keyed import KeyedTable
from rollbook.storage.scratch import materialize
from rollbook.storage.tables import TableStore, open_store
from rollbook.streaming.sink import process_available_batches, upsert_aggregates

REFRESH_INTERVAL = "15 minutes"


def upsert_associations(
    extract: Extract, calls: DataFrame, store: TableStore
) -> DataFrame:
    """Upsert the latest write for each association key and return the resulting state.

    Deletes leave a 'tobedeleted' tombstone, so an older, late-arriving POST cannot restore the key.
    """
    table_name = "live/associations"
    state_table = KeyedTable(
        store[table_name], ASSOCIATION_KEY, ["last_modified_date", "last_call_id"]
    )

    def upsert_batch(payloads: DataFrame) -> None:
        state_table.upsert(
            latest_writes(payloads).selectExpr(
                *ASSOCIATION_KEY,
                "if(http_method = 'POST', end_date, NULL) AS end_date",
                "if(http_method = 'POST', 'active', 'tobedeleted') AS status",
                "call_id AS last_call_id",
                "sent_at AS last_modified_date",
            )
        )

    _process_call_stream(ASSOCIATIONS, extract, calls, store, table_name, upsert_batch)
    return state_table.read()


def upsert_sessions(extract: Extract, calls: DataFrame, store: TableStore) -> DataFrame:
    """Upsert posted sessions into a snapshot of the stored sessions and return its entity rows.

    The snapshot has one row per session with an array of types, so a single upsert replaces or
    removes all of a session's entity rows. Stored sessions have null ordering columns, so any API
    call supersedes them.
    """
    table_name = "live/sessions"
    snapshot = KeyedTable(store[table_name], SESSION_KEY, CALL_ORDER)
    stored_sessions = extract.at_known_schools(extract["school_sessions"]).selectExpr(
        "*", "cast(NULL AS timestamp_ntz) AS sent_at", "bigint(NULL) AS call_id"
    )
    snapshot.start_from(_build_snapshot_rows(extract, stored_sessions))

    def upsert_batch(payloads: DataFrame) -> None:
        snapshot.upsert(_build_snapshot_rows(extract, latest_sessions(payloads)))

    _process_call_stream(SESSIONS, extract, calls, store, table_name, upsert_batch)
    return snapshot.read().selectExpr(
        "sourcedId",
        "string(school_year) AS schoolYear",
        "explode(types) AS type",
        "title",
        "startDate",
        "endDate",
        "dateLastModified",
    )


def count_writes_per_window(
    calls: DataFrame, interval: str = REFRESH_INTERVAL
) -> DataFrame:
    """Count the writes sent in each refresh window and how many were logged after it ended."""
    writes = (
        calls.filter("http_method IN ('POST', 'DELETE')")
        .select("call_id", "sent_at", "logged_at", "http_method", "resource_name")
        .dropDuplicates(["call_id"])
        .withColumn("interval", F.window("sent_at", interval))
    )
    return writes.groupBy(
        F.col("interval.start").alias("window_start"), "resource_name"
    ).agg(
        F.count("*").alias("calls"),
        F.expr("count_if(http_method = 'DELETE') AS deletes"),
        F.count_if(F.col("logged_at") >= F.col("interval.end")).alias("late_calls"),
    )


def stream_association_changes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the state of each student section association as writes and deletes arrive."""
    calls = read_stream(spark, source_dir, "api_calls")
    extract = read_extract(spark, source_dir)
    return upsert_associations(extract, calls, open_store(spark, output_dir))


def stream_academic_sessions(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the session snapshot as session payloads arrive."""
    calls = read_stream(spark, source_dir, "api_calls")
    return upsert_sessions(
        read_extract(spark, source_dir), calls, open_store(spark, output_dir)
    )


def stream_refresh_windows(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain total and late write counts for each refresh window."""
    counts = count_writes_per_window(read_stream(spark, source_dir, "api_calls"))
    key_columns = ["window_start", "resource_name"]
    return upsert_aggregates(
        counts, open_store(spark, output_dir), "live/refresh_windows", key_columns
    )


def _process_call_stream(
    load_spec: LoadSpec,
    extract: Extract,
    calls: DataFrame,
    store: TableStore,
    table_name: str,
    upsert_fn: Callable[[DataFrame], None],
) -> None:
    """Validate each batch of `load_spec` calls, quarantine rejects and upsert accepted payloads."""
    quarantine = KeyedTable(store[f"quarantine/{table_name}"], ["call_id"])

    def process_batch(batch_df: DataFrame) -> None:
        payloads = materialize(load_spec.judge(extract, batch_df), "payloads")
        run_concurrently(
            lambda: quarantine.upsert(rejects(payloads)),
            lambda: upsert_fn(filter_accepted(payloads)),
        )

    process_available_batches(load_spec.calls(calls), store, table_name, process_batch)


def _build_snapshot_rows(extract: Extract, sessions: DataFrame) -> DataFrame:
    join_key = "term_descriptor_id"
    term_types = extract.crosswalk.values("Term", "type", join_key).groupBy(join_key)
    term_types = broadcast_if_small(
        term_types.agg(collect_sorted_set("type").alias("types"))
    )
    sessions_with_titles = sessions.join(
        extract.crosswalk.codes("title", join_key), join_key, "left"
    )
    return sessions_with_titles.join(term_types, join_key, "left").select(
        *SESSION_KEY,
        *CALL_ORDER,
        session_id().alias("sourcedId"),
        "types",
        "title",
        F.expr("string(begin_date) AS startDate"),
        F.expr("string(end_date) AS endDate"),
        F.col("last_modified_date").alias("dateLastModified"),
    )
