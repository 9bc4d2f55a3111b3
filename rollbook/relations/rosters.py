"""Class membership, aggregated by class and by user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities.classes import get_class_keys
from rollbook.entities.enrollments import MEMBER_TYPES, class_role, join_person
from rollbook.functions.ids import class_id, user_id
from rollbook.functions.ordering import collect_sorted_set
from rollbook.operators.joins import join_to_keys
from rollbook.operators.sizing import repartition_if_small
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.sources.schemas import SECTION_KEY


def get_class_members(extract: Extract) -> DataFrame:
    """Return one row per class association, regardless of its dates, using the entity ids.

    This flat form scales to any class size; the aggregates below collect all members into one row.
    """
    associations = repartition_if_small(
        extract.associations(*MEMBER_TYPES), "usi", *SECTION_KEY
    )
    class_associations = join_to_keys(
        associations, get_class_keys(extract), SECTION_KEY
    )
    return join_person(extract, class_associations, associations).select(
        "school_id",
        "school_year",
        class_id().alias("class_id"),
        user_id().alias("user_id"),
        class_role().alias("role"),
    )


def get_members_by_class(extract: Extract) -> DataFrame:
    """Return the students and teachers of each class, merging sections that share a class id."""
    classes = get_class_keys(extract).select("school_id", "class_id")
    members_by_class = (
        get_class_members(extract)
        .unionByName(classes, allowMissingColumns=True)
        .groupBy("school_id", "class_id")
        .agg(
            _collect_id_set(F.expr("if(role = 'student', user_id, NULL)")).alias(
                "student_ids"
            ),
            _collect_id_set(F.expr("if(role = 'teacher', user_id, NULL)")).alias(
                "teacher_ids"
            ),
        )
    )
    return members_by_class.selectExpr(
        "school_id",
        "class_id",
        "bigint(size(student_ids)) AS students",
        "bigint(size(teacher_ids)) AS teachers",
        "student_ids",
        "teacher_ids",
    )


def get_classes_by_user(extract: Extract) -> DataFrame:
    """Return the classes of each student and teacher per school year."""
    return (
        get_class_members(extract)
        .groupBy("user_id", "school_year", "role")
        .agg(
            F.expr("bigint(size(collect_set(school_id))) AS schools"),
            _collect_id_set("class_id").alias("class_ids"),
        )
    )


def class_rosters(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the students and teachers of every class."""
    return get_members_by_class(read_extract(spark, source_dir))


def user_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the classes of every student and teacher by school year."""
    return get_classes_by_user(read_extract(spark, source_dir))


def _collect_id_set(id_col: Column | str) -> Column:
    """Aggregate MD5 ids with `collect_sorted_set`, shuffling them as binary instead of hex."""
    return F.transform(
        collect_sorted_set(F.unhex(id_col)), lambda digest: F.lower(F.hex(digest))
    )
