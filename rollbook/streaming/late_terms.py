"""Stream sessions, codes and mappings, allowing a session to arrive before its term.

Instead of being rejected, such a session is buffered in a table keyed by the missing term and
published by the batch containing that term, however late it arrives. Among publishable records for
a session, the most recently sent wins, so the final snapshot is independent of arrival order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import run_concurrently, map_concurrently
from rollbook.functions.ids import session_id
from rollbook.ingest.load import CALL_ORDER, LoadSpec
from rollbook.ingest.payloads import UNKNOWN_REFERENCE, filter_accepted, rejects
from rollbook.ingest.seeds import DESCRIPTORS, MAPPING_KEY, MAPPINGS, add_mappings
from rollbook.ingest.sessions import SESSIONS
from rollbook.operators.crosswalk import CODE_KEY, ROSTER_NAMESPACE
from rollbook.operators.grouping import first_per_key, last_per_key, union_by_name
from rollbook.operators.joins import lookup_join
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract, read_stream
from rollbook.sources.schemas import SESSION_KEY
from rollbook.storage.keyed import KeyedTable
from rollbook.storage.scratch import materialize
from rollbook.storage.tables import TableStore, open_store
from rollbook.streaming.sink import process_available_batches

_TABLE_NAME = "live/resolved_sessions"
_LOADS = (DESCRIPTORS, MAPPINGS, SESSIONS)
_SESSION_COLUMNS = [
    *SESSION_KEY,
    *CALL_ORDER,
    *CODE_KEY,
    "begin_date",
    "end_date",
    "last_modified_date",
]


class SessionResolver:
    """Resolve session terms using `extract` as the baseline and `store` for stream state."""

    def __init__(self, extract: Extract, store: TableStore) -> None:
        self._extract, self._store = extract, store
        self._sessions = KeyedTable(store[_TABLE_NAME], SESSION_KEY, CALL_ORDER)
        self._held = KeyedTable(
            store["live/held_sessions"], [*CODE_KEY, *SESSION_KEY], CALL_ORDER
        )
        self._codes = KeyedTable(store["live/posted_codes"], CODE_KEY)
        self._mappings = KeyedTable(store["live/posted_mappings"], ["call_id"])
        self._quarantine = KeyedTable(store[f"quarantine/{_TABLE_NAME}"], ["call_id"])

    def follow(self, calls: DataFrame) -> None:
        """Process all available data in the `calls` stream."""
        stored_sessions = self._extract.at_known_schools(
            self._extract["school_sessions"]
        )
        terms = self._extract["descriptors"].selectExpr(
            "*", "descriptor_id AS term_descriptor_id"
        )
        # Stored sessions have null ordering columns, so any API call supersedes them.
        initial_sessions = lookup_join(
            stored_sessions, terms, ["term_descriptor_id"]
        ).selectExpr(
            "*", "cast(NULL AS timestamp_ntz) AS sent_at", "bigint(NULL) AS call_id"
        )
        self._sessions.start_from(initial_sessions.select(*_SESSION_COLUMNS))
        process_available_batches(calls, self._store, _TABLE_NAME, self._take)

    def waiting(self) -> DataFrame:
        """Return the latest payload per session and term where the term is still unresolved."""
        return self._held.read().filter("NOT is_known").select(*_SESSION_COLUMNS)

    def read(self) -> DataFrame:
        """Return entity rows for the published sessions, using the current crosswalk."""
        crosswalk = add_mappings(
            self._extract["descriptor_mappings"], self._mappings.read()
        )
        term_types = crosswalk.filter(
            F.col("mapped_namespace") == ROSTER_NAMESPACE + "Term"
        )
        return lookup_join(self._sessions.read(), term_types, CODE_KEY).select(
            session_id().alias("sourcedId"),
            F.expr("string(school_year) AS schoolYear"),
            F.col("mapped_value").alias("type"),
            F.col("code_value").alias("title"),
            F.expr("string(begin_date) AS startDate"),
            F.expr("string(end_date) AS endDate"),
            F.col("last_modified_date").alias("dateLastModified"),
        )

    def _take(self, batch_df: DataFrame) -> None:
        """Process a batch. Publishing sessions before marking them resolved makes retries safe."""

        def validate_payloads(load_spec: LoadSpec) -> DataFrame:
            return materialize(
                load_spec.judge(self._extract, load_spec.calls(batch_df)), "payloads"
            )

        codes, mappings, sessions = map_concurrently(validate_payloads, _LOADS).values()
        can_defer = F.isnotnull("school_found") & F.col("term").contains("#")
        can_defer &= F.col("reason") == UNKNOWN_REFERENCE
        sessions = sessions.withColumn("reason", F.when(~can_defer, F.col("reason")))
        accepted_mappings = filter_accepted(mappings).select(
            *CALL_ORDER, *MAPPING_KEY, "mapped_value"
        )
        upserted_codes, _, _ = run_concurrently(
            lambda: self._codes.upsert(
                filter_accepted(codes).select(*CODE_KEY).distinct()
            ),
            lambda: self._mappings.upsert(
                first_per_key(accepted_mappings, MAPPING_KEY, CALL_ORDER)
            ),
            lambda: self._quarantine.upsert(
                union_by_name(map(rejects, (codes, mappings, sessions)))
            ),
        )

        candidates = _parse_session_payloads(filter_accepted(sessions))
        if self._held.table.current():
            candidates = candidates.unionByName(
                lookup_join(self.waiting(), upserted_codes, CODE_KEY, "left_semi")
            )
        known_codes = (
            self._extract["descriptors"]
            .select(*CODE_KEY)
            .union(self._codes.read())
            .distinct()
        )
        latest_df = last_per_key(candidates, self._held.key, CALL_ORDER)
        flagged_df = lookup_join(
            latest_df, known_codes.selectExpr("*", "true AS is_known"), CODE_KEY, "left"
        )
        flagged_df = materialize(flagged_df.fillna({"is_known": False}), "sessions")
        resolved_df = flagged_df.filter("is_known").select(*_SESSION_COLUMNS)
        self._sessions.upsert(last_per_key(resolved_df, SESSION_KEY, CALL_ORDER))
        self._held.upsert(flagged_df)


def stream_late_terms(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update sessions incrementally, buffering each one until its term code arrives."""
    resolver = SessionResolver(
        read_extract(spark, source_dir), open_store(spark, output_dir)
    )
    resolver.follow(read_stream(spark, source_dir, "api_calls"))
    return resolver.read()


def _parse_session_payloads(payloads: DataFrame) -> DataFrame:
    """Build session rows, splitting `term` into namespace and code value at the first '#'."""
    term_parts = F.split("term", "#", 2)
    parsed_df = payloads.withColumns(
        {"namespace": term_parts[0], "code_value": term_parts[1]}
    )
    return parsed_df.withColumn("last_modified_date", F.col("sent_at")).select(
        *_SESSION_COLUMNS
    )
