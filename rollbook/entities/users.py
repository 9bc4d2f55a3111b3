"""The user entity: students, staff and parents in a common schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.concurrency import map_concurrently
from rollbook.entities.catalog import USERS
from rollbook.functions.documents import provenance_json
from rollbook.functions.ids import user_id
from rollbook.operators.grouping import union_by_name
from rollbook.operators.joins import lookup_join
from rollbook.operators.sizing import repartition_if_small
from rollbook.people.emails import (
    get_parent_emails,
    get_staff_emails,
    get_student_emails,
)
from rollbook.people.identifiers import build_staff_id_lists, build_student_id_lists
from rollbook.people.staff import build_staff_role_lists, with_main_role
from rollbook.people.students import (
    build_enrollment_lists,
    enrollments_to_roles,
    get_yearly_grade_levels,
)
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract


def build_users(extract: Extract) -> DataFrame:
    """Union student, staff and parent users. Students and parents may have multiple rows each."""
    builders = (student_users, staff_users, parent_users)
    return union_by_name(
        map_concurrently(lambda build: build(extract), builders).values()
    )


def student_users(extract: Extract) -> DataFrame:
    """Return one row per student, school year with a grade level, and id-issuing organization."""
    students = (
        repartition_if_small(extract.people("student"), "usi")
        .join(get_student_emails(extract), "usi", "left")
        .join(build_enrollment_lists(extract), "usi", "left")
        .withColumn("roles", enrollments_to_roles("student"))
        .join(build_student_id_lists(extract), "usi", "left")
        .join(get_yearly_grade_levels(extract), "usi", "left")
    )
    return _build_user_rows(
        students,
        role=F.lit("student"),
        userIds=F.array_prepend(
            F.coalesce("ids", F.array()), _unique_id_struct("studentUniqueId")
        ),
        grades=F.array("grade_level"),
        metadata=provenance_json("students", {"studentUniqueId": "unique_id"}),
    )


def staff_users(extract: Extract) -> DataFrame:
    """Return one row per staff member. `userIds` is null for staff with no external ids."""
    staff = (
        extract.people("staff")
        .join(get_staff_emails(extract), "usi", "left")
        .join(with_main_role(extract, build_staff_role_lists(extract)), "usi", "left")
        .join(build_staff_id_lists(extract), "usi", "left")
    )
    return _build_user_rows(
        staff,
        role=F.col("role"),
        userIds=F.array_prepend("ids", _unique_id_struct("staffUniqueId")),
        metadata=provenance_json(
            "staffs", {"staffUniqueId": "unique_id"}, staffClassification="role"
        ),
    )


def parent_users(extract: Extract) -> DataFrame:
    """Return one row per contact, child and valid email, with roles at that child's schools.

    Emails are joined through the contact-student association, so a contact with no children has
    a null email.
    """
    contacts = extract.people("contact")
    students = build_enrollment_lists(extract).join(
        extract.people("student"), "usi", "left_semi"
    )
    students = students.withColumnRenamed("usi", "student_usi")
    associations = extract.records("contactStudent").select("usi", "student_usi")
    unlinked_contacts = contacts.select("usi").join(
        associations.select("usi").distinct(), "usi", "left_anti"
    )

    # Drive the joins from the associations to avoid skew from contacts with very many children.
    children = lookup_join(
        repartition_if_small(associations, *associations.columns),
        students,
        ["student_usi"],
        "left",
    )
    children = lookup_join(children, get_parent_emails(extract), ["usi"], "left")
    parents = lookup_join(
        children.unionByName(unlinked_contacts, allowMissingColumns=True),
        contacts,
        ["usi"],
    )
    return _build_user_rows(
        parents.withColumn("roles", enrollments_to_roles("parent")),
        role=F.lit("parent"),
        userIds=F.array(_unique_id_struct("contactUniqueId")),
        metadata=provenance_json("contacts", {"contactUniqueId": "unique_id"}),
    )


def users_student(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the student users, with email, identifiers, school roles and grade level."""
    return student_users(read_extract(spark, source_dir))


def users_staff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the staff users, with email, identifiers, main role and school roles."""
    return staff_users(read_extract(spark, source_dir))


def users_parent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the parent users, with their email and roles at their children's schools."""
    return parent_users(read_extract(spark, source_dir))


def _unique_id_struct(id_type: str) -> Column:
    return F.struct(
        F.lit(id_type).alias("type"), F.col("unique_id").alias("identifier")
    )


def _build_user_rows(people: DataFrame, **extra_columns: Column) -> DataFrame:
    """Project `people` to the user schema, adding the type-specific `extra_columns`.

    `people` must already have `email` and `roles` columns.
    """
    users = people.withColumns({"sourcedId": user_id(), **extra_columns}).selectExpr(
        "sourcedId",
        "last_modified_date AS dateLastModified",
        "coalesce(email, '') AS username",
        "'true' AS enabledUser",
        "first_name AS givenName",
        "last_surname AS familyName",
        "middle_name AS middleName",
        "preferred_first_name AS preferredFirstName",
        "preferred_last_surname AS preferredLastName",
        "unique_id AS identifier",
        "email",
        "roles",
        *extra_columns,
    )
    return USERS.complete(users)
