"""The course entity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.entities.catalog import COURSES
from rollbook.functions.documents import provenance_json
from rollbook.functions.ids import course_id, hash_id
from rollbook.functions.links import link
from rollbook.operators.joins import salted_join
from rollbook.sources.extract import Extract


def build_courses(extract: Extract) -> DataFrame:
    """Build one row per catalog course, district and school year in which its code is offered.

    Offerings join to the catalog on course_code alone, so a code defined by several
    organizations fans out to one row per definition. The ID excludes the year and the defining
    organization, so it is not unique.
    """
    catalog_df = extract["course_catalog"].drop("org_id")
    offerings_df = extract.with_district(extract["course_offerings"])
    offered_codes_df = offerings_df.select(
        "course_code", "district_id", "school_year"
    ).distinct()
    courses_df = salted_join(
        offered_codes_df, catalog_df, ["course_code"], spread_by=["district_id"]
    )
    natural_key = {"localEducationAgencyId": "district_id", "courseCode": "course_code"}
    return COURSES.complete(
        courses_df.select(
            course_id().alias("sourcedId"),
            F.col("last_modified_date").alias("dateLastModified"),
            F.col("course_title").alias("title"),
            link("academicSession", hash_id("school_year")).alias("schoolYear"),
            F.col("course_code").alias("courseCode"),
            link("org", hash_id("district_id")).alias("org"),
            provenance_json("courses", natural_key).alias("metadata"),
        )
    )
