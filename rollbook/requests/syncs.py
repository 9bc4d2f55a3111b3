"""Reconstruct each client's paginated sync sessions and detect skipped or duplicate fetches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.entities.roster import Roster, open_roster
from rollbook.functions.ordering import coalesce_empty_array, collect_sorted_list
from rollbook.operators.joins import lookup_join
from rollbook.operators.timelines import with_session_start
from rollbook.requests import log, syntax
from rollbook.sources.parquet import read_extract
from rollbook.storage.scratch import materialize

SYNC_SESSION_GAP = timedelta(minutes=15)

_PAGINATION_KEY = ["client_key", "resource_name", "direction"]
_SYNC_KEY = [*_PAGINATION_KEY, "started_at"]


def audit_syncs(
    roster: Roster, calls: DataFrame, session_gap: timedelta = SYNC_SESSION_GAP
) -> DataFrame:
    """Return one audit row per sync session.

    A sync consists of a client's unfiltered page requests for one collection and sort direction.
    Inactivity longer than `session_gap` starts a new sync. Row positions are 1-based in the sort
    direction. `skipped` lists the ranges missed between the first and last delivered positions,
    and `repeated` lists the ranges fetched more than once. Rejected calls deliver no rows.
    """
    row_counts = (
        roster.across_collections()
        .groupBy(F.col("collection").alias("resource_name"))
        .count()
    )
    row_counts = materialize(
        row_counts.withColumnRenamed("count", "total_count"), "sizes"
    )
    pages = lookup_join(
        _get_page_calls(calls), row_counts, ["resource_name"], "left"
    ).fillna({"total_count": 0})
    pages = with_session_start(
        materialize(pages, "pages"), _PAGINATION_KEY, "sent_at", session_gap
    )
    syncs = pages.groupBy(*_SYNC_KEY, "total_count").agg(
        F.min(F.struct("sent_at", "call_id"))["call_id"].alias("first_call_id"),
        F.count("*").alias("calls"),
        F.count_if("is_refused").alias("refused_calls"),
    )
    delivered_rows = F.zeroifnull("delivered_rows")
    return syncs.join(_compute_coverage(pages), _SYNC_KEY, "left").select(
        "first_call_id",
        *_SYNC_KEY,
        "calls",
        "refused_calls",
        delivered_rows.alias("delivered_rows"),
        (delivered_rows == F.col("total_count")).alias("complete"),
        coalesce_empty_array("skipped"),
        coalesce_empty_array("repeated"),
    )


def sync_gaps(
    spark: SparkSession, source_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Report the records that each logged sync skipped or fetched more than once."""
    calls = read_extract(spark, source_dir)["api_calls"]
    return audit_syncs(open_roster(spark, source_dir, published_dir), calls)


def _get_page_calls(calls: DataFrame) -> DataFrame:
    page_calls = calls.filter(log.is_plain_page() & F.isnotnull("client_key"))
    annotated_calls = page_calls.withColumns(
        {"clauses": log.clauses(), **log.paging()}
    ).withColumns(
        {
            "is_refused": log.verdict() != syntax.OK,
            "direction": F.expr("if(descending, 'desc', 'asc')"),
        }
    )
    columns = [
        "client_key",
        "direction",
        "sent_at",
        "is_refused",
        "page_offset",
        "page_limit",
    ]
    return log.logged_listings(annotated_calls, *columns)


def _compute_coverage(pages: DataFrame) -> DataFrame:
    """Compute the delivered row count and the skipped and repeated ranges of each non-empty sync.

    Uses a sweep line: each page emits +1 at its first position and -1 after its last. Boundaries
    of adjacent pages cancel out, so even for the largest collection only the sync's endpoints,
    gaps and overlaps remain.
    """
    page_ranges = pages.withColumn(
        "page_end", F.expr("least(page_offset + page_limit, total_count)")
    )
    boundaries = page_ranges.filter(
        "NOT is_refused AND page_end > page_offset"
    ).selectExpr(
        *_SYNC_KEY,
        "stack(2, page_offset + 1, 1, page_end + 1, -1) AS (first_place, step)",
    )
    deltas = (
        boundaries.groupBy(*_SYNC_KEY, "first_place")
        .agg(F.sum("step").alias("step"))
        .filter("step != 0")
    )
    sync_window = Window.partitionBy(*_SYNC_KEY).orderBy("first_place")
    coverage_ranges = (
        deltas.withColumn("times", F.sum("step").over(sync_window))
        .filter("times < 2 OR times - step < 2")
        .withColumn("last_place", F.lead("first_place").over(sync_window) - 1)
    )

    def collect_ranges(condition: str) -> Column:
        return collect_sorted_list(
            F.when(F.expr(condition), F.struct("first_place", "last_place"))
        )

    return coverage_ranges.groupBy(*_SYNC_KEY).agg(
        F.expr(
            "sum(last_place - first_place + 1) FILTER (WHERE times > 0) AS delivered_rows"
        ),
        collect_ranges("times = 0 AND last_place IS NOT NULL").alias("skipped"),
        collect_ranges("times > 1").alias("repeated"),
    )
