"""Batch evaluation of logged user searches by ID, email address or name."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import run_concurrently
from rollbook.entities.catalog import COLLECTIONS, USERS
from rollbook.entities.roster import Roster, explode_collections, open_roster
from rollbook.operators.joins import lookup_join
from rollbook.requests import log, syntax
from rollbook.requests.matching import with_probes, with_row_probes
from rollbook.sources.parquet import read_extract
from rollbook.storage.scratch import materialize

# The fields by which clients search for a user.
SEARCH_FIELDS = ("identifier", "username", "email", "givenName", "familyName")

_USER_COLLECTIONS = [
    name for name, collection in COLLECTIONS.items() if collection.entity is USERS
]


def run_user_searches(roster: Roster, calls: DataFrame) -> DataFrame:
    """Return the matching row count, distinct user count and minimum ID for each logged search.

    Matches are aggregated once per probe (lookup key) and shared across searches. A search with
    multiple probes reuses the counts of its widest probe, the one matching the most rows, and
    only scans the matches of the remaining probes.
    """
    searches, profiles = run_concurrently(
        lambda: materialize(_get_logged_searches(calls), "searches"),
        lambda: _build_search_profiles(roster["users"]),
    )
    probes = with_probes(searches).select("search", "probe").distinct()
    matches = lookup_join(
        with_row_probes(profiles, probes), probes.select("probe").distinct(), ["probe"]
    )
    matches = materialize(
        matches.select("probe", "sourcedId", "profile", "copies"), "hits"
    )

    probe_stats = matches.groupBy("probe").agg(
        F.sum("copies").alias("rows"),
        F.count_distinct("sourcedId").alias("users"),
        F.min("sourcedId").alias("first_id"),
    )
    search_stats = (
        lookup_join(probes, probe_stats, ["probe"])
        .groupBy("search")
        .agg(
            F.expr("max(struct(rows, users, probe)) AS widest"),
            F.collect_list("probe").alias("probes"),
            F.min("first_id").alias("first_id"),
        )
    )
    search_stats = materialize(search_stats, "found")
    search_stats = search_stats.join(
        _count_narrow_probe_matches(search_stats, matches), "search", "left"
    )
    return lookup_join(searches, search_stats, ["search"], "left").selectExpr(
        "call_id",
        "coalesce(widest.rows, 0) + coalesce(more_rows, 0) AS total_count",
        "coalesce(widest.users, 0) + coalesce(more_users, 0) AS user_count",
        "first_id",
    )


def user_search_batch(
    spark: SparkSession, source_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Evaluate all logged user searches by ID, email address or name."""
    calls = read_extract(spark, source_dir)["api_calls"]
    return run_user_searches(open_roster(spark, source_dir, published_dir), calls)


def _get_logged_searches(calls: DataFrame) -> DataFrame:
    """Return user search calls with parsed filters. Identical queries share a `search` ID."""

    def is_search_clause(clause: Column) -> Column:
        return (clause["operator"] == "=") & clause["field"].isin(*SEARCH_FIELDS)

    user_calls = calls.filter(
        F.col("resource_name").isin(_USER_COLLECTIONS) & ~log.is_mixed()
    )
    return (
        log.logged_listings(user_calls.filter("q_filter != ''"), "q_filter")
        .select(
            "call_id",
            F.expr("md5(concat(resource_name, '?', q_filter)) AS search"),
            F.col("resource_name").alias("collection"),
            log.clauses().alias("clauses"),
            F.col("q_filter").contains(syntax.OR).alias("any_clause"),
        )
        .filter(F.forall("clauses", is_search_clause))
    )


def _build_search_profiles(users: DataFrame) -> DataFrame:
    """Group user rows by ID, role and search fields, with each group's row count in `copies`."""
    map_entries = ", ".join(f"'{field}', {field}" for field in SEARCH_FIELDS)
    return (
        users.groupBy("sourcedId", "role", *SEARCH_FIELDS)
        .agg(F.count("*").alias("copies"))
        .select(
            explode_collections(USERS),
            "sourcedId",
            F.struct(*SEARCH_FIELDS).alias("profile"),
            F.expr(f"map({map_entries}) AS facts"),
            "copies",
        )
    )


def _count_narrow_probe_matches(
    search_stats: DataFrame, matches: DataFrame
) -> DataFrame:
    """Count the rows and users per search that are matched only by its narrower probes."""
    narrow_probes = search_stats.selectExpr(
        "search",
        "widest.probe AS widest",
        "explode(array_remove(probes, widest.probe)) AS probe",
    )
    counted_profiles = matches.groupBy(F.col("probe").alias("widest"), "sourcedId").agg(
        F.collect_list("profile").alias("counted")
    )
    narrow_matches = (
        lookup_join(matches, narrow_probes, ["probe"]).drop("probe").distinct()
    )
    return (
        narrow_matches.join(counted_profiles, ["widest", "sourcedId"], "left")
        .filter("array_contains(counted, profile) IS NOT TRUE")
        .groupBy("search")
        .agg(
            F.sum("copies").alias("more_rows"),
            F.expr(
                "count(DISTINCT if(counted IS NULL, sourcedId, NULL)) AS more_users"
            ),
        )
    )
