"""Reports on each section's primary teacher and each teacher's workload."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities.enrollments import seats, join_person
from rollbook.functions.ids import user_id
from rollbook.functions.ordering import collect_sorted_list
from rollbook.operators.joins import lookup_join, join_to_keys
from rollbook.operators.sizing import repartition_if_small
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.sources.schemas import SECTION_KEY
from rollbook.storage.scratch import materialize_and_check_any

# In sections with more teachers than this, students are counted once per team, not per teacher.
LARGE_TEAM_THRESHOLD = 8

_TEACHER_YEAR_KEY = ["user_id", "school_year"]


def summarize_section_teachers(extract: Extract) -> DataFrame:
    """Count teachers and primary teachers per section, including the primary's id if unique."""
    primary_positions = extract.crosswalk.meaning(
        "Position", "TRUE", "position_descriptor_id"
    )
    teachers = (
        extract.associations("staff")
        .join(primary_positions, "position_descriptor_id", "left")
        .groupBy(*SECTION_KEY, "usi", "person_type")
        .agg(F.expr("any(code_value IS NOT NULL) AS is_primary"))
    )
    section_stats = (
        join_person(extract, teachers)
        .groupBy(*SECTION_KEY)
        .agg(
            F.count("*").alias("teachers"),
            F.count_if("is_primary").alias("primaries"),
            F.min(F.when(F.col("is_primary"), user_id())).alias("a_primary"),
        )
    )
    return (
        extract["sections"]
        .join(section_stats, SECTION_KEY, "left")
        .selectExpr(
            *SECTION_KEY,
            "coalesce(teachers, 0) AS teachers",
            "coalesce(primaries, 0) AS primaries",
            "if(primaries = 1, a_primary, NULL) AS primary_user_id",
        )
    )


def compute_yearly_loads(extract: Extract) -> DataFrame:
    """Count each teacher's sections, schools, distinct students and seats per school year."""
    assignments = seats(extract, extract.associations("staff"))
    assignments = assignments.select(
        user_id().alias("user_id"), *SECTION_KEY
    ).distinct()
    team_flags = assignments.groupBy(*SECTION_KEY).agg(
        (F.count("*") > LARGE_TEAM_THRESHOLD).alias("large_team")
    )
    assignments, has_large_teams = materialize_and_check_any(
        lookup_join(assignments, team_flags, SECTION_KEY), "taught", "large_team"
    )
    associations = repartition_if_small(
        extract.associations("student"), "usi", *SECTION_KEY
    )
    enrollments = associations.select("usi", *SECTION_KEY).distinct()
    enrollments = join_to_keys(
        enrollments, extract.people("student"), ["usi"], associations
    )

    small_team_students = _count_seats_per_student(
        assignments.filter("NOT large_team"), enrollments, _TEACHER_YEAR_KEY
    )
    counts = small_team_students.selectExpr(
        *_TEACHER_YEAR_KEY, "1L AS students", "seats"
    )
    if has_large_teams:
        counts = counts.unionByName(
            _compute_large_team_counts(
                assignments.filter("large_team"), enrollments, small_team_students
            )
        )
    student_totals = counts.groupBy(*_TEACHER_YEAR_KEY).agg(
        F.sum("students").alias("students"), F.sum("seats").alias("seats")
    )
    section_totals = assignments.groupBy(*_TEACHER_YEAR_KEY).agg(
        F.count("*").alias("section_count"),
        F.count_distinct("school_id").alias("schools"),
    )
    return section_totals.join(student_totals, _TEACHER_YEAR_KEY, "left").fillna(0)


def primary_teachers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each section's primary teacher, including sections with none or several."""
    return summarize_section_teachers(read_extract(spark, source_dir))


def teacher_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each teacher's sections, schools and distinct students per year."""
    return compute_yearly_loads(read_extract(spark, source_dir))


def _count_seats_per_student(
    assignments: DataFrame, enrollments: DataFrame, group_cols: list[str]
) -> DataFrame:
    """Count seats (enrollments) in the assigned sections, grouped by `group_cols` and student."""
    joined = lookup_join(enrollments, assignments, SECTION_KEY)
    return joined.groupBy(*group_cols, "usi").agg(F.count("*").alias("seats"))


def _compute_large_team_counts(
    assignments: DataFrame, enrollments: DataFrame, small_team_students: DataFrame
) -> DataFrame:
    """Count each teacher's large-team students and seats without a teacher-student fan-out.

    Counts are computed once per distinct set of large-team sections and shared by its teachers.
    Students already in a teacher's small-team sections are subtracted to avoid double counting.
    """
    section_sets = assignments.groupBy(*_TEACHER_YEAR_KEY).agg(
        collect_sorted_list(F.struct(*SECTION_KEY)).alias("sections")
    )
    section_sets = section_sets.withColumn("share", F.sha2(F.to_json("sections"), 256))
    sections_by_set = section_sets.selectExpr("share", "inline(sections)").distinct()
    students_by_set = _count_seats_per_student(sections_by_set, enrollments, ["share"])
    counts_by_set = students_by_set.groupBy("share").agg(
        F.count("*").alias("students"), F.sum("seats").alias("seats")
    )
    section_sets = section_sets.drop("sections")
    double_counted = lookup_join(
        small_team_students, section_sets, _TEACHER_YEAR_KEY
    ).join(students_by_set, ["share", "usi"], "left_semi")
    return (
        lookup_join(section_sets, counts_by_set, ["share"])
        .drop("share")
        .unionByName(
            double_counted.selectExpr(
                *_TEACHER_YEAR_KEY, "-1L AS students", "0L AS seats"
            )
        )
    )
