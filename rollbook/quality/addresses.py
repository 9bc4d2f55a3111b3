"""Checks on published email addresses: username collisions and do-not-publish violations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities.users import build_users
from rollbook.functions.ids import user_id
from rollbook.functions.ordering import collect_sorted_set
from rollbook.functions.text import normalize_text
from rollbook.operators.joins import lookup_join
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract


def find_username_collisions(users: DataFrame) -> DataFrame:
    """Return the logins shared by multiple users, ignoring case and surrounding spaces."""
    return (
        users.select(normalize_text("username").alias("login"), "sourcedId")
        .filter("login != ''")
        .groupBy("login")
        .agg(collect_sorted_set("sourcedId").alias("user_ids"))
        .selectExpr("login", "bigint(size(user_ids)) AS user_count", "user_ids")
        .filter("user_count > 1")
    )


def find_leaked_emails(extract: Extract, users: DataFrame) -> DataFrame:
    """Return the published emails flagged do-not-publish by the user or by anyone else."""
    suppressions = (
        extract.records("studentEmail", "staffEmail", "contactEmail")
        .filter("do_not_publish")
        .select("usi", normalize_text("email_address").alias("address"))
        .filter("address != ''")
        .distinct()
    )
    suppression_counts = suppressions.groupBy("address").agg(
        F.count("*").alias("suppressed_by")
    )
    people = extract["people"].select("usi", user_id().alias("user_id"))
    user_suppressions = lookup_join(suppressions, people, ["usi"]).selectExpr(
        "user_id", "address", "true AS own"
    )

    published = users.selectExpr("sourcedId AS user_id", "email")
    published = published.withColumn("address", normalize_text("email"))
    leaks = lookup_join(
        lookup_join(published, suppression_counts, ["address"]),
        user_suppressions,
        ["user_id", "address"],
        "left",
    )
    leaks = leaks.selectExpr(
        "user_id", "email", "suppressed_by", "own IS TRUE AS by_self"
    )
    return leaks.distinct()


def shared_usernames(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the usernames that several users would share at sign-in."""
    return find_username_collisions(build_users(read_extract(spark, source_dir)))


def suppressed_email_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find published email addresses that are flagged do-not-publish on another record."""
    extract = read_extract(spark, source_dir)
    return find_leaked_emails(extract, build_users(extract))
