"""Derive student grade levels and roles from school enrollments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.links import school_role
from rollbook.functions.ordering import nulls_last_sort_key, collect_sorted_list
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract


def grade_rank() -> Column:
    """Return a sort key whose maximum is the latest enrollment. Null dates sort as the latest."""
    return F.struct(
        *nulls_last_sort_key("entry_date"),
        *nulls_last_sort_key("exit_date"),
        "grade_level",
    )


def school_rank(date_column: str) -> Column:
    """Return a sort key whose maximum is the latest school. Ties go to the lowest school_id."""
    return F.struct(
        *nulls_last_sort_key(date_column),
        F.bitwise_not("school_id").alias("reversed"),
        "school_id",
    )


def get_school_enrollments(extract: Extract) -> DataFrame:
    """Return the studentSchool records at known schools."""
    enrollments = extract.records("studentSchool").withColumnRenamed(
        "org_id", "school_id"
    )
    return extract.at_known_schools(enrollments)


def get_yearly_grade_levels(extract: Extract) -> DataFrame:
    """Return the grade level of the latest enrollment per student and school year."""
    enrollments = extract.records("studentSchool").join(
        extract.crosswalk.codes("grade_level"), "descriptor_id"
    )
    return enrollments.groupBy("usi", "school_year").agg(
        F.max(grade_rank())["grade_level"].alias("grade_level")
    )


def build_enrollment_lists(extract: Extract) -> DataFrame:
    """Return each student's latest_school_id and `stays`, a compact form of their role list."""
    enrollment = F.expr("struct(school_id, is_primary IS NOT TRUE AS unmarked)")
    return (
        get_school_enrollments(extract)
        .groupBy("usi")
        .agg(
            F.max(school_rank("entry_date"))["school_id"].alias("latest_school_id"),
            collect_sorted_list(enrollment).alias("stays"),
        )
    )


def enrollments_to_roles(role: str) -> Column:
    """Map each enrollment to a `role`, which is primary if flagged so or at the latest school.

    Parents inherit their children's lists with the role 'parent'.
    """

    def to_role(enrollment: Column) -> Column:
        is_primary = ~enrollment["unmarked"] | (
            enrollment["school_id"] == F.col("latest_school_id")
        )
        return school_role(is_primary, F.lit(role), enrollment["school_id"])

    return F.transform("stays", to_role)


def build_student_role_lists(extract: Extract) -> DataFrame:
    """Return each student's latest school and list of roles."""
    return (
        build_enrollment_lists(extract)
        .withColumn("roles", enrollments_to_roles("student"))
        .drop("stays")
    )


def student_grades(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the grade level at which each student ended each school year."""
    return get_yearly_grade_levels(read_extract(spark, source_dir))


def student_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find each student's latest school and list their primary and secondary roles."""
    return build_student_role_lists(read_extract(spark, source_dir))
