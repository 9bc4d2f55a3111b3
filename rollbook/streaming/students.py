"""Streaming job that updates published student details from incoming person records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.ids import user_id
from rollbook.functions.ordering import collect_sorted_set
from rollbook.operators.joins import lookup_join
from rollbook.people.emails import STUDENT_EMAIL_TYPE, email_rank
from rollbook.people.students import grade_rank, school_rank
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract, read_stream
from rollbook.storage.keyed import KeyedTable
from rollbook.storage.scratch import materialize
from rollbook.storage.tables import TableStore, open_store
from rollbook.streaming.sink import process_available_batches


def aggregate_student_details(extract: Extract, records: DataFrame) -> DataFrame:
    """Aggregate all records so far into a published email, grades and school entries per `usi`.

    The state retains the top-ranked email even if it is not publishable, because in that case it
    suppresses all other addresses.
    """
    records_with_codes = (
        records.filter("kind IN ('studentEmail', 'studentSchool')")
        .join(extract.crosswalk.codes("code"), "descriptor_id", "left")
        .selectExpr(
            "*", "code AS email_type", "code AS grade_level", "org_id AS school_id"
        )
    )
    is_school_record = F.col("kind") == "studentSchool"
    has_code = F.isnotnull("code")
    year_grade_rank = F.struct("school_year", grade_rank().alias("rank"))
    state_df = records_with_codes.groupBy("usi").agg(
        F.min(
            F.when(~is_school_record & has_code, email_rank(STUDENT_EMAIL_TYPE))
        ).alias("address"),
        collect_sorted_set(F.when(is_school_record & has_code, year_grade_rank)).alias(
            "stays"
        ),
        F.collect_set(F.when(is_school_record, school_rank("entry_date"))).alias(
            "entries"
        ),
    )
    is_last_in_year = (
        "i + 1 = size(stays) OR NOT stay.school_year <=> stays[i + 1].school_year"
    )
    return state_df.selectExpr(
        "usi",
        "if(address.publishable, address.email_address, NULL) AS email",
        f"filter(stays, (stay, i) -> {is_last_in_year}).rank.grade_level AS grades",
        "entries",
    )


def with_latest_school(extract: Extract, student_details: DataFrame) -> DataFrame:
    """Replace each student's `entries` with the ID of the known school they entered most recently.

    This join runs outside the streaming query, where skewed school partitions could not be split.
    """
    entries = student_details.selectExpr("*", "explode_outer(entries) AS entry")
    schools = extract.schools.selectExpr("school_id", "true AS known")
    return (
        lookup_join(
            entries.selectExpr("*", "entry.school_id"), schools, ["school_id"], "left"
        )
        .groupBy(*student_details.drop("entries").columns)
        .agg(F.expr("max(if(known, entry, NULL)).school_id AS latest_school_id"))
    )


def upsert_students(
    extract: Extract, records: DataFrame, store: TableStore
) -> DataFrame:
    """Upsert details from incoming records into a table of all students and return its contents."""
    table_name = "live/students"
    table = KeyedTable(store[table_name], ["sourcedId"])
    students = extract.people("student").select("usi", user_id().alias("sourcedId"))
    initial_df = students.selectExpr(
        "sourcedId",
        "string(NULL) AS email",
        "bigint(NULL) AS latest_school_id",
        "cast(array() AS array<string>) AS grades",
    )
    table.start_from(initial_df)

    def upsert_batch(batch_df: DataFrame) -> None:
        # Materialize first: a join may skip input, but state is only saved if all of it is read.
        updated_students = students.join(materialize(batch_df, "details"), "usi")
        table.upsert(
            with_latest_school(extract, updated_students).select(*initial_df.columns)
        )

    process_available_batches(
        aggregate_student_details(extract, records), store, table_name, upsert_batch
    )
    return table.read()


def stream_student_users(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each student's published email, latest school and grades as records arrive."""
    records = read_stream(spark, source_dir, "person_records")
    return upsert_students(
        read_extract(spark, source_dir), records, open_store(spark, output_dir)
    )
