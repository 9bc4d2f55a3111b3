"""The enrollment entity, by far the largest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.entities.catalog import ENROLLMENTS
from rollbook.functions.documents import provenance_json
from rollbook.functions.ids import class_id, enrollment_id, hash_id, user_id
from rollbook.functions.links import link
from rollbook.operators.id_order import sort_by_id
from rollbook.operators.joins import grouped_lookup_join, join_to_keys
from rollbook.operators.sizing import hint_hash_join_if_small, repartition_if_small
from rollbook.sources.extract import Extract
from rollbook.sources.schemas import SECTION_KEY

# Person types that can attend or teach a section.
MEMBER_TYPES = ("student", "staff")


def join_person(
    extract: Extract, associations_df: DataFrame, source_df: DataFrame | None = None
) -> DataFrame:
    """Inner join `associations_df` to students and staff, adding unique_id.

    The person lookup is grouped by school_id. If `associations_df` is expensive to compute, pass
    the DataFrame it was filtered from as `source_df` to supply the person-to-school mapping.
    """
    people_df = extract.people(*MEMBER_TYPES).select("usi", "person_type", "unique_id")
    join_keys = ["usi", "person_type"]
    source_df = associations_df if source_df is None else source_df
    return grouped_lookup_join(
        associations_df,
        hint_hash_join_if_small(people_df),
        join_keys,
        "school_id",
        source_df,
    )


def seats(extract: Extract, associations_df: DataFrame | None = None) -> DataFrame:
    """Return the associations whose person and section exist, adding unique_id and class_id.

    Defaults to all student and staff associations. Each row (a "seat") is one enrollment. Jobs
    that only count or group use these narrow rows instead of the full entity.
    """
    if associations_df is None:
        associations_df = repartition_if_small(
            extract.associations(*MEMBER_TYPES), "usi", *SECTION_KEY
        )
    section_matches_df = join_to_keys(associations_df, extract["sections"], SECTION_KEY)
    seats_df = join_person(extract, section_matches_df, associations_df)
    non_key_cols = [column for column in seats_df.columns if column not in SECTION_KEY]
    return seats_df.select(*SECTION_KEY, *non_key_cols, class_id().alias("class_id"))


def class_role() -> Column:
    """Return the enrollment role. All staff map to 'teacher', regardless of job title."""
    return F.expr("if(person_type = 'staff', 'teacher', 'student')")


def build_enrollments(extract: Extract, repair_links: bool = False) -> DataFrame:
    """Build one enrollment per row of `seats`, without deduplicating.

    For backward compatibility with IDs that consumers have stored, the user link hashes
    unique_id alone and so matches no user. `repair_links` uses the actual user ID instead.
    """
    return with_links(build_enrollment_facts(seats(extract)), repair_links=repair_links)


def ordered_enrollments(extract: Extract, repair_links: bool = False) -> DataFrame:
    """Build enrollments sorted by ID.

    The sort runs on the narrow `seats` rows, which are a fifth the size of entity rows.
    """
    sorted_df = sort_by_id(seats(extract), enrollment_id())
    return with_links(build_enrollment_facts(sorted_df), repair_links=repair_links)


def build_enrollment_facts(seats_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Project `seats_df` to the scalar enrollment columns, link keys and `extra_cols`."""
    is_staff = F.col("person_type") == "staff"
    return seats_df.select(
        (
            "sourcedId"
            if "sourcedId" in seats_df.columns
            else enrollment_id().alias("sourcedId")
        ),
        F.col("last_modified_date").alias("dateLastModified"),
        class_role().alias("role"),
        F.expr("string(begin_date) AS beginDate"),
        F.expr("string(end_date) AS endDate"),
        F.when(is_staff, _enrollment_provenance("staff"))
        .otherwise(_enrollment_provenance("student"))
        .alias("metadata"),
        # Recompute class_id so it can be pruned from upstream shuffles.
        class_id().alias("class_id"),
        "person_type",
        "unique_id",
        "school_id",
        *extra_cols,
    )


def with_links(
    facts_df: DataFrame, *extra_cols: str, repair_links: bool = False
) -> DataFrame:
    """Add link columns to `facts_df` and conform it to the entity schema, keeping `extra_cols`."""
    columns = {
        "class": link("class", F.col("class_id")),
        "user": link("user", user_id() if repair_links else hash_id("unique_id")),
        "school": link("org", hash_id("school_id")),
        "primary": F.lit("false"),
    }
    return ENROLLMENTS.complete(facts_df.withColumns(columns), *extra_cols)


def _enrollment_provenance(person_type: str) -> Column:
    natural_key = {
        f"{person_type}UniqueId": "unique_id",
        "localCourseCode": "local_course_code",
        "schoolId": "school_id",
        "sectionIdentifier": "section_identifier",
        "sessionName": "session_name",
        "beginDate": "begin_date",
    }
    return provenance_json(f"{person_type}SectionAssociations", natural_key)
