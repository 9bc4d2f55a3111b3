"""Households: connected components of the student-contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import lookup_join
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.storage.scratch import materialize


def get_guardian_links(extract: Extract) -> DataFrame:
    """Return the (usi, student_usi) links whose contact and student both exist in the extract."""
    links = extract.records("contactStudent").select("usi", "student_usi")
    contacts = extract.people("contact").select("usi")
    students = extract.people("student").selectExpr("usi AS student_usi")
    links = lookup_join(links, contacts, ["usi"], "left_semi")
    return lookup_join(links, students, ["student_usi"], "left_semi")


def assign_households(extract: Extract) -> DataFrame:
    """Return each student and contact with their household id (minimum usi) and member counts."""
    edges = get_guardian_links(extract).selectExpr("usi AS a", "student_usi AS b")
    components = connected_components(edges).withColumnRenamed("node", "usi")
    members = materialize(
        extract.people("student", "contact")
        .join(components, "usi", "left")
        .selectExpr("usi", "person_type", "coalesce(component, usi) AS component"),
        "households",
    )
    household_stats = members.groupBy("component").agg(
        F.min("usi").alias("household_id"),
        F.expr("count_if(person_type = 'student') AS students"),
        F.expr("count_if(person_type = 'contact') AS contacts"),
    )
    return lookup_join(members, household_stats, ["component"]).drop("component")


def households(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group students and contacts into households for family accounts."""
    return assign_households(read_extract(spark, source_dir))
