"""Parent mailing lists for each class."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.ids import class_id, user_id
from rollbook.operators.joins import lookup_join
from rollbook.people.emails import get_parent_emails
from rollbook.relations.families import get_guardian_links
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract
from rollbook.sources.schemas import SECTION_KEY


def build_parent_mailing_lists(
    extract: Extract, school_year: int, as_of: date
) -> DataFrame:
    """Return one row per class, parent and publishable email for students enrolled on `as_of`."""
    begin = F.col("begin_date")
    end = F.col("end_date")
    active_associations = (
        extract.associations("student")
        .filter(F.col("school_year") == school_year)
        .filter((begin.isNull() | (begin <= as_of)) & (end.isNull() | (end > as_of)))
    )
    classes = extract["sections"].select(*SECTION_KEY, class_id().alias("class_id"))
    class_students = lookup_join(active_associations, classes, SECTION_KEY)
    class_students = class_students.selectExpr(
        "class_id", "usi AS student_usi"
    ).distinct()

    contacts = extract.people("contact").select("usi", user_id().alias("parent_id"))
    emails = get_parent_emails(extract).filter("email IS NOT NULL").distinct()
    emails = lookup_join(emails, contacts, ["usi"])
    parents = (
        lookup_join(
            class_students, get_guardian_links(extract).distinct(), ["student_usi"]
        )
        .groupBy("class_id", "usi")
        .agg(F.count("*").alias("children"))
    )
    return lookup_join(parents, emails, ["usi"]).select(
        "class_id", "parent_id", "email", "children"
    )


def class_parent_emails(
    spark: SparkSession,
    source_dir: str,
    school_year: int = 2025,
    as_of: date = date(2025, 2, 3),
) -> DataFrame:
    """Build each class's parent mailing list as of a date, using only publishable emails."""
    return build_parent_mailing_lists(
        read_extract(spark, source_dir), school_year, as_of
    )
