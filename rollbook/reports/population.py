"""Demographic breakdown of enrolled students by school and district."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities.demographics import get_student_demographics
from rollbook.operators.joins import lookup_join
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.sources.schemas import SECTION_KEY

# Maps each reported group to the SQL predicate that selects its students.
_DEMOGRAPHIC_GROUPS = {
    "female": "sex = 'female'",
    "male": "sex = 'male'",
    "hispanic": "is_hispanic",
    "two_or_more": "several_races",
}


def count_enrolled_students(extract: Extract) -> DataFrame:
    """Count distinct enrolled students per school or district and year, in total and by group."""
    demographic_flags = (
        get_student_demographics(extract)
        .groupBy("usi")
        .agg(
            *(
                F.expr(f"any({condition}) AS {group}")
                for group, condition in _DEMOGRAPHIC_GROUPS.items()
            )
        )
    )
    sections = extract["sections"].select(*SECTION_KEY)
    enrollments = lookup_join(
        extract.associations("student"), sections, SECTION_KEY, "left_semi"
    )
    enrollments = enrollments.select("usi", "school_id", "school_year").distinct()
    memberships = (
        extract.with_district(lookup_join(enrollments, demographic_flags, ["usi"]))
        .selectExpr(
            "stack(2, 'school', school_id, 'district', district_id) AS (level, org_id)",
            "school_year",
            "usi",
            *_DEMOGRAPHIC_GROUPS,
        )
        .filter("org_id IS NOT NULL")
        .distinct()
    )
    return memberships.groupBy("level", "org_id", "school_year").agg(
        F.count("*").alias("students"),
        *(F.count_if(group).alias(group) for group in _DEMOGRAPHIC_GROUPS),
    )


def org_demographics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the enrolled students by sex, race and ethnicity for every school and district."""
    return count_enrolled_students(read_extract(spark, source_dir))
