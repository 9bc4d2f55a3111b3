"""Person identifiers from external systems, such as library or payroll."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.ordering import collect_sorted_list
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract


def build_student_id_lists(extract: Extract) -> DataFrame:
    """Build one list of ids per student and issuing organization."""
    return _build_id_lists(extract, "studentIdCode", "usi", "org_id")


def build_staff_id_lists(extract: Extract) -> DataFrame:
    """Build one list of ids per staff member."""
    return _build_id_lists(extract, "staffIdCode", "usi")


def build_user_id_lists(extract: Extract) -> DataFrame:
    """Build the id lists for all known students and staff. `org_id` is null for staff."""
    students = build_student_id_lists(extract).withColumn(
        "person_type", F.lit("student")
    )
    staff = build_staff_id_lists(extract).withColumn("person_type", F.lit("staff"))
    return (
        students.unionByName(staff, allowMissingColumns=True)
        .join(extract.people("student", "staff"), ["usi", "person_type"], "left_semi")
        .select("usi", "person_type", "org_id", "ids")
    )


def user_identifiers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the external system ids of students and staff."""
    return build_user_id_lists(read_extract(spark, source_dir))


def _build_id_lists(extract: Extract, kind: str, *group_cols: str) -> DataFrame:
    codes = extract.records(kind).join(extract.crosswalk.codes("type"), "descriptor_id")
    id_struct = F.expr("struct(type, identification_code AS identifier)")
    return codes.groupBy(*group_cols).agg(collect_sorted_list(id_struct).alias("ids"))
