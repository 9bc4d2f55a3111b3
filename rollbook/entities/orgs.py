"""The organization entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.entities.catalog import ORGS
from rollbook.functions.documents import provenance_json
from rollbook.functions.ids import hash_id
from rollbook.functions.links import link
from rollbook.operators.joins import lookup_join
from rollbook.sources.extract import Extract

# Maps each published organization type to its source resource name and key field.
ORG_TYPES = {
    "school": ("schools", "schoolId"),
    "district": ("localEducationAgencies", "localEducationAgencyId"),
    "state": ("stateEducationAgencies", "stateEducationAgencyId"),
}


def get_published_orgs(extract: Extract) -> DataFrame:
    """Return source rows for schools, districts and states. Service centers are not published."""
    return extract["education_orgs"].filter(F.col("org_type").isin(*ORG_TYPES))


def get_orgs_with_parent_ids(extract: Extract) -> DataFrame:
    """Return the published organizations with parent_id and repaired_parent_id.

    For backward compatibility with IDs that consumers have stored, a school's parent_id hashes
    its district's UUID and so matches no sourcedId. repaired_parent_id hashes district_id, which
    does match.
    """
    district_lookup_df = extract["education_orgs"].selectExpr(
        "org_id AS district_id", "org_uuid AS district_uuid"
    )
    is_district_school = F.expr("org_type = 'school' AND district_uuid IS NOT NULL")
    state_parent_id = F.when(F.col("org_type") == "district", hash_id("state_id"))
    return lookup_join(
        get_published_orgs(extract), district_lookup_df, ["district_id"], "left"
    ).withColumns(
        {
            "parent_id": state_parent_id.when(
                is_district_school, hash_id("district_uuid")
            ),
            "repaired_parent_id": state_parent_id.when(
                is_district_school, hash_id("district_id")
            ),
        }
    )


def build_orgs(extract: Extract, repair_links: bool = False) -> DataFrame:
    """Build one row per school, district and state, linked to its parent organization."""
    parent_id = F.col("repaired_parent_id" if repair_links else "parent_id")
    metadata_exprs = [
        F.when(
            F.col("org_type") == org_type, provenance_json(resource, {key: "org_id"})
        )
        for org_type, (resource, key) in ORG_TYPES.items()
    ]
    return ORGS.complete(
        get_orgs_with_parent_ids(extract).select(
            hash_id("org_id").alias("sourcedId"),
            F.col("last_modified_date").alias("dateLastModified"),
            F.col("org_name").alias("name"),
            F.col("org_type").alias("type"),
            F.col("org_id").cast("string").alias("identifier"),
            F.when(parent_id.isNotNull(), link("org", parent_id)).alias("parent"),
            F.coalesce(*metadata_exprs).alias("metadata"),
        )
    )
