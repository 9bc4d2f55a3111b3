"""Crosswalk checks: unmapped codes, drift from posted mappings, and the impact of adopting them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.ids import user_id
from rollbook.functions.ordering import coalesce_empty_array, collect_sorted_list
from rollbook.ingest.load import CALL_ORDER
from rollbook.ingest.payloads import PLACEHOLDER
from rollbook.ingest.seeds import MAPPING_KEY, MAPPINGS
from rollbook.operators.crosswalk import ROSTER_NAMESPACE
from rollbook.operators.grouping import last_per_key, union_by_name
from rollbook.people.staff import get_main_roles
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.storage.scratch import materialize

# Where each descriptor kind is used: (table, column, row filter).
_DESCRIPTOR_USAGES = {
    "Calendar": ("calendar_dates", "event_descriptor_id", "true"),
    "Position": ("section_associations", "position_descriptor_id", "true"),
    "Race": ("person_records", "descriptor_id", "kind = 'studentRace'"),
    "Sex": ("people", "sex_descriptor_id", "true"),
    "StaffClass": ("person_records", "descriptor_id", "kind = 'staffAssignment'"),
    "Term": ("school_sessions", "term_descriptor_id", "true"),
}


def find_unmapped_codes(extract: Extract) -> DataFrame:
    """Return the descriptor ids in use that have no roster mapping, with a row count for each."""
    usages = union_by_name(
        extract[table]
        .filter(predicate)
        .selectExpr(f"'{kind}' AS kind", f"{column} AS descriptor_id")
        for kind, (table, column, predicate) in _DESCRIPTOR_USAGES.items()
    )
    return (
        usages.filter("descriptor_id IS NOT NULL")
        .groupBy("kind", "descriptor_id")
        .agg(F.count("*").alias("row_count"))
        .join(extract["descriptors"], "descriptor_id", "left")
        .withColumn("mapped_namespace", F.concat(F.lit(ROSTER_NAMESPACE), "kind"))
        .join(extract["descriptor_mappings"], MAPPING_KEY, "left_anti")
        .select("kind", "descriptor_id", "namespace", "code_value", "row_count")
    )


def diff_mappings(extract: Extract) -> DataFrame:
    """Return the codes where the stored crosswalk differs from the latest posted mapping."""
    payloads = MAPPINGS.payloads(extract).filter(
        f"reason IS NULL OR reason = '{PLACEHOLDER}'"
    )
    posted = payloads.selectExpr(
        *MAPPING_KEY, *CALL_ORDER, "mapped_value AS posted_value"
    )
    stored = (
        extract["descriptor_mappings"]
        .groupBy(*MAPPING_KEY)
        .agg(collect_sorted_list("mapped_value").alias("stored_values"))
    )
    diff_type = (
        F.when(F.isnull("posted_value"), "only_stored")
        .when(F.col("posted_value") == "?", "placeholder")
        .when(F.size("stored_values") == 0, "only_posted")
        .otherwise("differs")
    )
    return (
        stored.join(last_per_key(posted, MAPPING_KEY, CALL_ORDER), MAPPING_KEY, "full")
        .select(*MAPPING_KEY, coalesce_empty_array("stored_values"), "posted_value")
        .filter("stored_values != array(posted_value)")
        .withColumn("verdict", diff_type)
    )


def build_proposed_mappings(extract: Extract) -> DataFrame:
    """Return the crosswalk that would result from upserting all non-placeholder posted values."""
    updates = (
        diff_mappings(extract)
        .filter("verdict IN ('only_posted', 'differs')")
        .selectExpr(*MAPPING_KEY, "posted_value")
    )
    return (
        extract["descriptor_mappings"]
        .join(updates, MAPPING_KEY, "full")
        .selectExpr(
            *MAPPING_KEY, "coalesce(posted_value, mapped_value) AS mapped_value"
        )
        .distinct()
    )


def find_role_changes(extract: Extract, mappings: DataFrame) -> DataFrame:
    """Return the staff whose main role would change if `mappings` replaced the stored crosswalk."""
    proposed = extract.replacing(descriptor_mappings=materialize(mappings, "crosswalk"))
    return (
        extract.people("staff")
        .join(
            get_main_roles(extract).selectExpr("usi", "role AS old_role"), "usi", "left"
        )
        .join(
            get_main_roles(proposed).selectExpr("usi", "role AS new_role"),
            "usi",
            "left",
        )
        .filter("old_role IS DISTINCT FROM new_role")
        .select(user_id().alias("user_id"), "old_role", "new_role")
    )


def unmapped_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Show which codes in use lack a mapping, and how many source rows each affects."""
    return find_unmapped_codes(read_extract(spark, source_dir))


def crosswalk_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the stored crosswalk with the mappings posted by API clients."""
    return diff_mappings(read_extract(spark, source_dir))


def crosswalk_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the staff whose role would change if the posted crosswalk were adopted."""
    extract = read_extract(spark, source_dir)
    return find_role_changes(extract, build_proposed_mappings(extract))
