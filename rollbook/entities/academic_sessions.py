"""The academic session entity: school years and their terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.entities.calendars import derive_district_years
from rollbook.entities.catalog import ACADEMIC_SESSIONS
from rollbook.functions.documents import provenance_json
from rollbook.functions.ids import hash_id, session_id
from rollbook.functions.links import link
from rollbook.sources.extract import Extract


def build_academic_sessions(extract: Extract) -> DataFrame:
    """Union the school years of all districts with the sessions of all known schools."""
    return build_school_year_rows(extract).unionByName(build_session_rows(extract))


def build_school_year_rows(extract: Extract) -> DataFrame:
    """Build one row per district and school year with instructional days.

    The ID is derived from the year alone, so it is shared across districts.
    """
    return ACADEMIC_SESSIONS.complete(
        derive_district_years(extract).select(
            hash_id("school_year").alias("sourcedId"),
            F.expr("concat(bigint(school_year) - 1, '-', school_year) AS title"),
            F.lit("schoolYear").alias("type"),
            F.expr("string(first_day) AS startDate"),
            F.expr("string(last_day) AS endDate"),
            F.expr("string(school_year) AS schoolYear"),
            provenance_json("schoolYearTypes", {"schoolYear": "school_year"}).alias(
                "metadata"
            ),
        )
    )


def build_session_rows(extract: Extract) -> DataFrame:
    """Build one row per session and mapped term type. Unmapped sessions are dropped."""
    sessions_df = (
        extract.at_known_schools(extract["school_sessions"])
        .join(
            extract.crosswalk.values("Term", "type", "term_descriptor_id"),
            "term_descriptor_id",
        )
        .join(
            extract.crosswalk.codes("title", "term_descriptor_id"), "term_descriptor_id"
        )
    )
    natural_key = {"schoolId": "school_id", "sessionName": "session_name"}
    return ACADEMIC_SESSIONS.complete(
        sessions_df.select(
            session_id().alias("sourcedId"),
            F.col("last_modified_date").alias("dateLastModified"),
            "title",
            "type",
            F.expr("string(begin_date) AS startDate"),
            F.expr("string(end_date) AS endDate"),
            link("academicSession", hash_id("school_year")).alias("parent"),
            F.expr("string(school_year) AS schoolYear"),
            provenance_json("sessions", natural_key).alias("metadata"),
        )
    )
