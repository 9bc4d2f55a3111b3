"""Mappings from terms to their classes and grading periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.ids import class_id, session_id
from rollbook.functions.ordering import collect_sorted_set
from rollbook.operators.joins import salted_join, lookup_join
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.sources.schemas import OFFERING_KEY, SESSION_KEY

_SCHOOL_YEAR_KEY = ["school_id", "school_year"]


def get_sessions_by_type(extract: Extract, session_type: str) -> DataFrame:
    """Return the sessions at known schools whose term descriptor maps to `session_type`."""
    descriptors = extract.crosswalk.meaning("Term", session_type, "term_descriptor_id")
    sessions = extract["school_sessions"].join(
        descriptors, "term_descriptor_id", "left_semi"
    )
    return extract.at_known_schools(sessions).select(
        *SESSION_KEY, "begin_date", "end_date"
    )


def get_classes_by_term(extract: Extract) -> DataFrame:
    """Return each term with the ids of the classes taught in it."""
    terms = get_sessions_by_type(extract, "term").select(*SESSION_KEY)
    offerings = lookup_join(
        extract["course_offerings"], terms, SESSION_KEY, "left_semi"
    )
    classes = lookup_join(extract["sections"], offerings, OFFERING_KEY, "left_semi")
    return (
        classes.select(*SESSION_KEY, class_id().alias("class_id"))
        .unionByName(terms, allowMissingColumns=True)
        .groupBy(*SESSION_KEY)
        .agg(collect_sorted_set("class_id").alias("class_ids"))
        .select(*SESSION_KEY, session_id().alias("term_id"), "class_ids")
    )


def get_grading_periods_by_term(extract: Extract) -> DataFrame:
    """Join each term to the grading periods within its date range, by school and school year."""
    terms = get_sessions_by_type(extract, "term").toDF(
        *_SCHOOL_YEAR_KEY, "term_name", "opens", "closes"
    )
    periods = get_sessions_by_type(extract, "gradingPeriod").withColumnRenamed(
        "session_name", "period_name"
    )
    return (
        salted_join(periods, terms, _SCHOOL_YEAR_KEY, spread_by=["period_name"])
        .filter(
            "period_name != term_name AND begin_date >= opens AND end_date <= closes"
        )
        .select(
            *_SCHOOL_YEAR_KEY,
            "term_name",
            "period_name",
            session_id("term_name").alias("term_id"),
            session_id("period_name").alias("period_id"),
        )
    )


def term_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each school's terms with the classes taught in them."""
    return get_classes_by_term(read_extract(spark, source_dir))


def term_grading_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the grading periods that fall within each term."""
    return get_grading_periods_by_term(read_extract(spark, source_dir))
