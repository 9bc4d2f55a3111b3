"""Links from one entity to another: (href, sourcedId, type)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The target entity of each link type.
LINK_TARGETS = {
    "academicSession": "academicSessions",
    "class": "classes",
    "course": "courses",
    "org": "orgs",
    "user": "users",
}


def link(link_type: str, sourced_id: Column) -> Column:
    """Build a link struct for `sourced_id`. If the id is null, the href is just the entity path."""
    href = F.concat_ws("", F.lit(f"/{LINK_TARGETS[link_type]}/"), sourced_id)
    return F.struct(
        href.alias("href"),
        sourced_id.alias("sourcedId"),
        F.lit(link_type).alias("type"),
    )


def school_role(is_primary: Column, role: Column, school_id: Column) -> Column:
    """Build one struct of a user's `roles` array."""
    return F.struct(
        F.when(is_primary, "primary").otherwise("secondary").alias("roleType"),
        role.alias("role"),
        link("org", F.md5(school_id.cast("string"))).alias("org"),
    )
