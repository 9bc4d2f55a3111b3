"""Rules for selecting the email address to publish for each person."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.ordering import nulls_last_sort_key
from rollbook.functions.text import EMAIL_PATTERN, is_full_match
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract

# Preferred email types for students and staff.
STUDENT_EMAIL_TYPE = "Home/Personal"
STAFF_EMAIL_TYPE = "Work"


def email_rank(preferred_type: str) -> Column:
    """Build a struct sort key that ranks a person's best address first.

    Ties go to the record that forbids publishing, so a duplicate address cannot override a
    do-not-publish flag.
    """
    return F.struct(
        (~F.col("email_type").eqNullSafe(preferred_type)).alias("other_type"),
        *nulls_last_sort_key("email_type"),
        *nulls_last_sort_key("email_address"),
        F.expr("do_not_publish IS NOT TRUE AS publishable"),
    )


def get_student_emails(extract: Extract) -> DataFrame:
    """Return each student's published address as (usi, email_type, email)."""
    candidates = extract.records("studentEmail").join(
        extract.crosswalk.codes("email_type"), "descriptor_id"
    )
    return _select_best_email_if_publishable(candidates, STUDENT_EMAIL_TYPE)


def get_staff_emails(extract: Extract) -> DataFrame:
    """Return each staff member's published address. Office addresses use their title as the type."""
    candidates = (
        extract.records("staffEmail", "staffOffice")
        .join(extract.crosswalk.codes("mail_type"), "descriptor_id", "left")
        .filter("kind = 'staffOffice' OR mail_type IS NOT NULL")
        .selectExpr(
            "usi",
            "email_address",
            "if(kind = 'staffOffice', contact_title, mail_type) AS email_type",
            "kind = 'staffEmail' AND do_not_publish AS do_not_publish",
        )
    )
    return _select_best_email_if_publishable(candidates, STAFF_EMAIL_TYPE)


def get_parent_emails(extract: Extract) -> DataFrame:
    """Return all primary contact addresses whose do-not-publish flag is explicitly false."""
    publishable = extract.records("contactEmail").filter(
        "is_primary AND NOT do_not_publish"
    )
    return publishable.selectExpr("usi", "email_address AS email")


def student_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select each student's top-ranked address, or none if it is flagged do-not-publish."""
    return get_student_emails(read_extract(spark, source_dir))


def staff_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select each staff member's address from their own and their office addresses."""
    return get_staff_emails(read_extract(spark, source_dir))


def parent_email(spark: SparkSession, source_dir: str) -> DataFrame:
    """List publishable parent addresses, excluding any with a null flag."""
    return get_parent_emails(read_extract(spark, source_dir)).dropna().distinct()


def email_validity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the format of each staff address, since it may be used as a username."""
    addresses = read_extract(spark, source_dir).records("staffEmail", "staffOffice")
    email = F.col("email_address")
    return addresses.select(
        "usi",
        "kind",
        email.alias("email"),
        is_full_match(email, EMAIL_PATTERN).alias("is_valid"),
    )


def _select_best_email_if_publishable(
    candidates: DataFrame, preferred_type: str
) -> DataFrame:
    """Return each person's top-ranked address if publishable, with no fallback to other addresses."""
    top_ranked = candidates.groupBy("usi").agg(
        F.min(email_rank(preferred_type)).alias("best")
    )
    return top_ranked.filter("best.publishable").selectExpr(
        "usi", "best.email_type", "best.email_address AS email"
    )
