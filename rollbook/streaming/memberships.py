"""Streaming jobs that derive enrollments and class sizes from section associations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.entities.enrollments import MEMBER_TYPES, build_enrollment_facts, seats
from rollbook.functions.ids import class_id
from rollbook.operators.joins import bloom_distinct
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract, read_stream
from rollbook.sources.schemas import SECTION_KEY
from rollbook.storage.keyed import KeyedTable
from rollbook.storage.scratch import materialize
from rollbook.storage.tables import TableStore, open_store
from rollbook.streaming.sink import process_available_batches, upsert_aggregates

_ENROLLMENT_COLUMNS = [
    "sourcedId",
    "class_id",
    "role",
    "beginDate",
    "endDate",
    "dateLastModified",
]
_CLASS_YEAR_KEY = ["class_id", "school_year"]


def append_enrollments(
    extract: Extract, associations: DataFrame, store: TableStore
) -> DataFrame:
    """Append enrollments for incoming associations to a table and return its contents.

    The table is keyed by association, which deduplicates redelivered rows and keeps the stream
    stateless. This lets Spark split partitions for skewed sections in each batch's joins.
    """
    table_name = "live/enrollments"
    key_columns = ["usi", *SECTION_KEY]
    table = KeyedTable(store[table_name], ["sourcedId", *key_columns])

    def upsert_batch(batch_df: DataFrame) -> None:
        deduplicated_df = materialize(bloom_distinct(batch_df), "arrived")
        memberships = seats(extract, deduplicated_df).withColumn(
            "association", F.struct(*key_columns)
        )
        table.upsert(
            build_enrollment_facts(memberships, "association").select(
                *_ENROLLMENT_COLUMNS, "association.*"
            )
        )

    process_available_batches(
        associations.filter(F.col("person_type").isin(*MEMBER_TYPES)),
        store,
        table_name,
        upsert_batch,
    )
    return table.read().select(*_ENROLLMENT_COLUMNS)


def aggregate_class_sizes(associations: DataFrame) -> DataFrame:
    """Compute distinct student and teacher counts and the last modified time per class and year.

    Members are deduplicated for the counts, but every row contributes to the last modified time.
    """
    memberships = associations.filter(F.col("person_type").isin(*MEMBER_TYPES)).select(
        class_id().alias("class_id"),
        "school_year",
        "person_type",
        "usi",
        "last_modified_date",
    )
    distinct_members = (
        memberships.drop("last_modified_date").dropDuplicates().drop("usi")
    )
    modification_times = memberships.drop("person_type", "usi")
    return (
        distinct_members.unionByName(modification_times, allowMissingColumns=True)
        .groupBy(*_CLASS_YEAR_KEY)
        .agg(
            F.expr("count_if(person_type = 'student') AS students"),
            F.expr("count_if(person_type = 'staff') AS teachers"),
            F.max("last_modified_date").alias("last_modified"),
        )
    )


def stream_enrollments(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish enrollments as their associations arrive, without waiting for a refresh."""
    associations = read_stream(spark, source_dir, "section_associations")
    extract = read_extract(spark, source_dir)
    return append_enrollments(extract, associations, open_store(spark, output_dir))


def stream_class_sizes(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update each class's student and teacher counts as associations arrive."""
    class_sizes = aggregate_class_sizes(
        read_stream(spark, source_dir, "section_associations")
    )
    return upsert_aggregates(
        class_sizes, open_store(spark, output_dir), "live/class_sizes", _CLASS_YEAR_KEY
    )
