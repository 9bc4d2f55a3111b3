"""Referential integrity checks for orphan rows that would be silently dropped from the entities."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.documents import JSON_OPTIONS
from rollbook.operators.grouping import union_by_name, fill_missing_labels
from rollbook.operators.joins import lookup_join, split_by_bloom_filter
from rollbook.operators.sizing import fits_broadcast
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import check_schemas, read_extract
from rollbook.sources.schemas import (
    OFFERING_KEY,
    SECTION_KEY,
    SESSION_KEY,
    TABLE_SCHEMAS,
)
from rollbook.storage.tables import TableStore, open_store


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from `columns` of `table` to the `parent` rows that match the `only` filter."""

    table: str
    columns: Sequence[str]
    parent: str
    parent_columns: Sequence[str] = ()
    only: str = "true"

    def checked(self, extract: Extract) -> DataFrame:
        """Return the rows whose foreign key columns are all non-null."""
        return extract[self.table].dropna(subset=list(self.columns))

    def orphans(self, extract: Extract) -> DataFrame:
        """Return the rows with no parent. For all other rows, only distinct keys are shuffled."""
        parents = extract[self.parent].filter(self.only)
        parent_keys = parents.select(*(self.parent_columns or self.columns)).toDF(
            *self.columns
        )
        children = self.checked(extract)
        if not fits_broadcast(parent_keys):
            missing_keys = (
                children.select(*self.columns)
                .distinct()
                .join(parent_keys, parent_keys.columns, "left_anti")
            )
            children, _ = split_by_bloom_filter(children, missing_keys, self.columns)
        return lookup_join(children, parent_keys, self.columns, "left_anti")


def _org_foreign_key(table: str, column: str, org_type: str) -> ForeignKey:
    return ForeignKey(
        table, [column], "education_orgs", ["org_id"], f"org_type = '{org_type}'"
    )


FOREIGN_KEYS = {
    "org_district": _org_foreign_key("education_orgs", "district_id", "district"),
    "session_school": _org_foreign_key("school_sessions", "school_id", "school"),
    "calendar_school": _org_foreign_key("calendar_dates", "school_id", "school"),
    "offering_session": ForeignKey("course_offerings", SESSION_KEY, "school_sessions"),
    "offering_course": ForeignKey(
        "course_offerings",
        ["course_code", "course_org_id"],
        "course_catalog",
        ["course_code", "org_id"],
    ),
    "section_offering": ForeignKey("sections", OFFERING_KEY, "course_offerings"),
    "association_section": ForeignKey("section_associations", SECTION_KEY, "sections"),
    "association_person": ForeignKey(
        "section_associations", ["usi", "person_type"], "people"
    ),
    "record_person": ForeignKey("person_records", ["usi"], "people"),
    "record_org": ForeignKey("person_records", ["org_id"], "education_orgs"),
    "record_descriptor": ForeignKey("person_records", ["descriptor_id"], "descriptors"),
}


def orphan_rows(extract: Extract) -> DataFrame:
    """Return every row that violates a foreign key as JSON, with its rule and source table."""
    return union_by_name(
        foreign_key.orphans(extract).select(
            F.lit(rule).alias("rule"),
            F.lit(foreign_key.table).alias("source_table"),
            F.to_json(F.struct(*TABLE_SCHEMAS[foreign_key.table]), JSON_OPTIONS).alias(
                "row"
            ),
        )
        for rule, foreign_key in FOREIGN_KEYS.items()
    )


def audit_integrity(extract: Extract, store: TableStore) -> DataFrame:
    """Publish the orphans in `quarantine/orphans` and count checked and orphan rows per rule."""
    orphans = store["quarantine/orphans"].publish(orphan_rows(extract)).read()
    flagged_rows = union_by_name(
        foreign_key.checked(extract).selectExpr(f"'{rule}' AS rule", "false AS orphan")
        for rule, foreign_key in FOREIGN_KEYS.items()
    ).unionByName(orphans.selectExpr("rule", "true AS orphan"))
    counts = flagged_rows.groupBy("rule").agg(
        F.expr("count_if(NOT orphan) AS checked_rows"),
        F.expr("count_if(orphan) AS orphan_rows"),
    )
    return fill_missing_labels(counts, "rule", FOREIGN_KEYS)


def source_integrity(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the extract's schemas and count the orphan rows."""
    check_schemas(spark, source_dir)
    return audit_integrity(
        read_extract(spark, source_dir), open_store(spark, output_dir)
    )
