"""Batch processing of all logged read requests of one type in a single pass over the roster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities.catalog import Entity
from rollbook.entities.roster import Roster, explode_collections, open_roster
from rollbook.functions.documents import to_json_document
from rollbook.functions.text import parse_strict_timestamp
from rollbook.operators.id_order import bucket_ids
from rollbook.operators.joins import lookup_join, bloom_lookup_join
from rollbook.operators.ranking import count_greater
from rollbook.requests import log, syntax
from rollbook.sources.parquet import read_extract
from rollbook.storage.scratch import materialize

_DELTA_PATTERN = rf"\A{syntax.TIME_FIELD}>=?'([^']*)'\z"


def resolve_lookups(roster: Roster, calls: DataFrame) -> DataFrame:
    """Return the HTTP status, match count and one matching document for each logged id lookup."""
    lookup_calls = calls.filter(F.isnotnull("resource_id") & log.is_collection())
    requests = log.logged_reads(lookup_calls, "resource_id")
    lookup_ids = materialize(
        requests.selectExpr("resource_id AS sourcedId").distinct(), "wanted"
    )

    def aggregate_matches(entity: Entity, df: DataFrame) -> DataFrame:
        matched_rows = bloom_lookup_join(df, lookup_ids, ["sourcedId"], "left_semi")
        matched_rows = matched_rows.select("*", explode_collections(entity))
        matches_by_id = matched_rows.groupBy("collection", "sourcedId").agg(
            F.count("*").alias("matches"),
            F.max("dateLastModified").alias("last_modified"),
            F.min(to_json_document(list(entity.columns))).alias("doc"),
        )
        return materialize(matches_by_id, "matches")

    matches = roster.across_entities(aggregate_matches).withColumnsRenamed(
        {"collection": "resource_name", "sourcedId": "resource_id"}
    )
    return lookup_join(
        requests, matches, ["resource_name", "resource_id"], "left"
    ).selectExpr(
        "call_id",
        "resource_name",
        "resource_id",
        "if(matches IS NULL, 404, 200) AS http_status",
        "coalesce(matches, 0) AS matches",
        "last_modified",
        "doc",
    )


def resolve_page_requests(roster: Roster, calls: DataFrame) -> DataFrame:
    """Return the page size and first and last ids for each logged request with no filter or sort.

    Ids are bucketed by prefix, and the bucket counts locate each page boundary. Only buckets that
    contain a boundary are sorted.
    """
    page_calls = calls.filter(log.is_plain_page())
    paging_cols = log.paging()
    requests = log.logged_listings(page_calls.withColumns(paging_cols), *paging_cols)

    ids = roster.across_collections("sourcedId").withColumnRenamed(
        "collection", "resource_name"
    )
    buckets = bucket_ids(materialize(ids, "ids"), "resource_name")
    pages = materialize(
        lookup_join(requests, buckets.totals(), ["resource_name"], "left")
        .fillna({"total_count": 0})
        .selectExpr(
            "*",
            "greatest(0, least(page_limit, total_count - page_offset)) AS row_count",
        ),
        "pages",
    )
    boundaries = (
        pages.filter("row_count > 0")
        .selectExpr(
            "*",
            "posexplode(array(page_offset, page_offset + row_count - 1)) AS (end, n)",
        )
        .withColumn("position", F.expr("if(descending, total_count - 1 - n, n)"))
        .select("call_id", "resource_name", "end", "position")
    )
    ids_by_call = buckets.ids_at(boundaries).groupBy("call_id")
    boundary_ids = ids_by_call.agg(
        F.expr("min_by(sourcedId, end) AS first_id"),
        F.expr("max_by(sourcedId, end) AS last_id"),
    )
    return pages.join(boundary_ids, "call_id", "left").select(
        "call_id", "resource_name", "total_count", "row_count", "first_id", "last_id"
    )


def count_delta_rows(roster: Roster, calls: DataFrame) -> DataFrame:
    """Count the rows modified since the timestamp in each logged delta request."""
    since = parse_strict_timestamp(F.regexp_extract("q_filter", _DELTA_PATTERN, 1))
    delta_calls = calls.withColumn("since", since).filter("since IS NOT NULL")
    is_inclusive = F.col("q_filter").contains(">=").cast("int")
    requests = log.logged_listings(
        delta_calls.withColumn("tick", _encode_timestamp("since") - is_inclusive),
        "since",
        "tick",
    )
    changes = (
        roster.across_collections(syntax.TIME_FIELD)
        .filter(F.isnotnull(syntax.TIME_FIELD))
        .select(
            F.expr("collection AS resource_name"),
            _encode_timestamp(syntax.TIME_FIELD).alias("tick"),
        )
    )
    counts = count_greater(changes, requests, "resource_name", "tick")
    return lookup_join(requests, counts, ["resource_name", "tick"]).selectExpr(
        "call_id", "resource_name", "since", "greater AS changed_rows"
    )


def get_one_batch(
    spark: SparkSession, source_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Resolve all logged single-record lookups."""
    calls = read_extract(spark, source_dir)["api_calls"]
    return resolve_lookups(open_roster(spark, source_dir, published_dir), calls)


def page_request_batch(
    spark: SparkSession, source_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Resolve all logged page requests from clients that paginate through entire collections."""
    calls = read_extract(spark, source_dir)["api_calls"]
    return resolve_page_requests(open_roster(spark, source_dir, published_dir), calls)


def delta_request_counts(
    spark: SparkSession, source_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Count the rows modified since the client's watermark for every logged delta sync."""
    calls = read_extract(spark, source_dir)["api_calls"]
    return count_delta_rows(open_roster(spark, source_dir, published_dir), calls)


def _encode_timestamp(column: str) -> Column:
    """Encode a timestamp as twice its whole epoch seconds, plus one if it has a fractional part.

    Clients filter on whole seconds, so this preserves every comparison while bounding cardinality.
    """
    seconds = f"cast({column} - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS decimal(18, 6))"
    return F.expr(f"bigint(floor({seconds}) + ceil({seconds}))")
