"""User views for systems that provision accounts and access."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities.users import build_users
from rollbook.functions.ids import user_id
from rollbook.functions.ordering import collect_sorted_set
from rollbook.operators.joins import lookup_join
from rollbook.people.staff import get_main_roles, get_staff_schools
from rollbook.people.students import get_school_enrollments
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract


def get_members_by_school(extract: Extract) -> DataFrame:
    """Return one row per known school and student or teacher who has ever belonged to it."""
    teachers = get_main_roles(extract).filter("role = 'teacher'").select("usi")
    teacher_schools = lookup_join(
        get_staff_schools(extract), teachers, ["usi"], "left_semi"
    )
    members = (
        get_school_enrollments(extract)
        .selectExpr("school_id", "usi", "'student' AS person_type", "'student' AS role")
        .union(teacher_schools.selectExpr("school_id", "usi", "'staff'", "'teacher'"))
        .distinct()
    )
    return lookup_join(members, extract["people"], ["usi", "person_type"]).select(
        "school_id",
        user_id().alias("user_id"),
        "role",
        F.col("first_name").alias("given_name"),
        F.col("last_surname").alias("family_name"),
    )


def flatten_roles(users: DataFrame) -> DataFrame:
    """Return one row per user, organization and role, marked primary if any of its entries is."""
    exploded_roles = users.selectExpr("sourcedId AS user_id", "inline(roles)")
    return exploded_roles.groupBy(
        "user_id", F.col("org.sourcedId").alias("org_sourced_id"), "role"
    ).agg(F.expr("if(any(roleType = 'primary'), 'primary', 'secondary') AS role_type"))


def merge_user_rows(users: DataFrame) -> DataFrame:
    """Merge each user's rows into one, collecting the values that differ into arrays."""

    def merge_arrays(column: str) -> Column:
        return F.expr(
            f"sort_array(array_compact(array_distinct(flatten(collect_set({column})))))"
        )

    return users.groupBy(
        "sourcedId", "role", "identifier", "givenName", "familyName"
    ).agg(
        collect_sorted_set("email").alias("emails"),
        merge_arrays("grades").alias("grades"),
        merge_arrays("roles.org.sourcedId").alias("org_ids"),
        merge_arrays("userIds").alias("userIds"),
        F.count("*").alias("source_rows"),
    )


def school_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the students and teachers of every school."""
    return get_members_by_school(read_extract(spark, source_dir))


def user_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten the role lists of all users into one table for granting access."""
    return flatten_roles(build_users(read_extract(spark, source_dir)))


def users_merged(spark: SparkSession, source_dir: str) -> DataFrame:
    """Collapse the users to one row per id, for consumers that need unique accounts."""
    return merge_user_rows(build_users(read_extract(spark, source_dir)))
