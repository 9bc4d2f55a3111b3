"""Relate courses to the classes and schools that offer them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.ids import class_id, course_id
from rollbook.functions.ordering import collect_sorted_set
from rollbook.operators.grouping import first_per_key
from rollbook.operators.joins import lookup_join
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.sources.schemas import OFFERING_KEY


def get_classes_by_course(extract: Extract) -> DataFrame:
    """Return each district course's classes across all years (empty if it has no sections)."""
    course_codes = extract["course_catalog"].select("course_code").distinct()
    offerings = extract.with_district(extract["course_offerings"])
    offerings = lookup_join(offerings, course_codes, ["course_code"], "left_semi")
    sections = lookup_join(extract["sections"], offerings, OFFERING_KEY)
    classes = sections.select(
        "district_id", "course_code", class_id().alias("class_id")
    )
    return (
        classes.unionByName(
            offerings.select("district_id", "course_code"), allowMissingColumns=True
        )
        .groupBy(course_id().alias("course_id"))
        .agg(collect_sorted_set("class_id").alias("class_ids"))
        .selectExpr("course_id", "bigint(size(class_ids)) AS class_count", "class_ids")
    )


def get_courses_by_school(extract: Extract) -> DataFrame:
    """Return the catalog courses that each school offers in each year.

    Uses the district's title, falling back to the title from the lowest org_id defining the code.
    """
    catalog = extract["course_catalog"].select("course_code", "org_id", "course_title")
    fallback_titles = first_per_key(catalog, ["course_code"], ["org_id"]).drop("org_id")
    district_titles = catalog.toDF("course_code", "district_id", "own_title")
    offering_counts = extract.with_district(
        extract["course_offerings"]
        .groupBy("school_id", "school_year", "course_code")
        .agg(F.count("*").alias("offerings"))
    )
    offering_counts = lookup_join(offering_counts, fallback_titles, ["course_code"])
    return lookup_join(
        offering_counts, district_titles, ["course_code", "district_id"], "left"
    ).select(
        "school_id",
        "school_year",
        "course_code",
        course_id().alias("course_id"),
        F.coalesce("own_title", "course_title").alias("title"),
        "offerings",
    )


def course_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the classes for each district's course."""
    return get_classes_by_course(read_extract(spark, source_dir))


def school_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the courses that each school offers per school year."""
    return get_courses_by_school(read_extract(spark, source_dir))
