"""The class entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.entities.catalog import CLASSES
from rollbook.functions.documents import provenance_json
from rollbook.functions.ids import class_id, course_id, hash_id, session_id
from rollbook.functions.links import link
from rollbook.functions.ordering import collect_sorted_set
from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import repartition_if_small
from rollbook.sources.extract import Extract
from rollbook.sources.schemas import OFFERING_KEY, SECTION_KEY

# Natural key for a class's provenance metadata. Consumers depend on the lowercase 'schoolid'.
_NATURAL_KEY = {
    "localCourseCode": "local_course_code",
    "schoolid": "school_id",
    "sectionIdentifier": "section_identifier",
    "sessionName": "session_name",
}


def get_offered_sections(extract: Extract) -> DataFrame:
    """Return sections joined to their course offering and district. These become classes."""
    offerings_df = extract.with_district(extract["course_offerings"])
    return lookup_join(extract["sections"], offerings_df, OFFERING_KEY)


def get_class_keys(extract: Extract) -> DataFrame:
    """Return the section key and class_id of each section offered at a known school."""
    offerings_df = extract.at_known_schools(extract["course_offerings"])
    sections_df = lookup_join(
        extract["sections"], offerings_df, OFFERING_KEY, "left_semi"
    )
    return sections_df.select(*SECTION_KEY, class_id().alias("class_id"))


def get_periods_by_identifier(extract: Extract) -> DataFrame:
    """Collect the distinct period names for each section identifier, across all schools."""
    periods_df = extract["sections"].select(
        "section_identifier", F.explode("class_periods").alias("period")
    )
    return (
        periods_df.filter("period IS NOT NULL")
        .groupBy("section_identifier")
        .agg(collect_sorted_set("period").alias("period_names"))
    )


def build_classes(extract: Extract, repair_links: bool = False) -> DataFrame:
    """Build one row per section whose offering exists at a known school.

    The course link is keyed by the organization that defines the course, whereas courses are
    keyed by the district that offers them. `repair_links` keys the link by district as well.
    """
    return build_classes_with_district(extract, repair_links).drop("district_id")


def build_classes_with_district(
    extract: Extract, repair_links: bool = False
) -> DataFrame:
    """Build the class entity with an extra column for the school's district_id."""
    sections_df = repartition_if_small(get_offered_sections(extract), *SECTION_KEY)
    return build_classes_from_sections(
        sections_df, get_periods_by_identifier(extract), repair_links
    )


def build_classes_from_sections(
    offered_sections_df: DataFrame, periods_df: DataFrame, repair_links: bool = False
) -> DataFrame:
    """Build class rows, including district_id, from the given sections and period lookup."""
    sections_df = lookup_join(
        offered_sections_df, periods_df, ["section_identifier"], "left"
    )
    course_id_col = course_id("district_id" if repair_links else "course_org_id")
    classes_df = sections_df.select(
        class_id().alias("sourcedId"),
        F.col("last_modified_date").alias("dateLastModified"),
        F.expr("coalesce(local_course_title, '') AS title"),
        F.col("local_course_code").alias("classCode"),
        F.lit("scheduled").alias("classType"),
        F.col("classroom_code").alias("location"),
        link("course", course_id_col).alias("course"),
        link("org", hash_id("school_id")).alias("school"),
        F.array(link("academicSession", session_id())).alias("terms"),
        F.array_join("period_names", ",").alias("periods"),
        provenance_json("sections", _NATURAL_KEY).alias("metadata"),
        "district_id",
    )
    return CLASSES.complete(classes_df, "district_id")
