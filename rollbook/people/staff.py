"""Staff classifications and roles derived from school and district assignments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.links import school_role
from rollbook.functions.ordering import collect_sorted_list
from rollbook.operators.joins import lookup_join
from rollbook.people.students import school_rank
from rollbook.sources.extract import Extract
from rollbook.sources.parquet import read_extract


def get_staff_schools(extract: Extract) -> DataFrame:
    """Return staffSchool records at known schools: usi, school_id, district_id and create_date."""
    records = extract.records("staffSchool").selectExpr(
        "usi", "org_id AS school_id", "create_date"
    )
    return extract.with_district(records)


def get_staff_assignments(extract: Extract) -> DataFrame:
    """Return one row per assignment and mapped classification, which is null if unmapped."""
    assignments = extract.records("staffAssignment").select(
        "usi", "org_id", "descriptor_id"
    )
    classifications = extract.crosswalk.values("StaffClass", "classification")
    return assignments.join(classifications, "descriptor_id", "left")


def get_teaching_staff(extract: Extract) -> DataFrame:
    """Return the usi of each staff member associated with at least one section."""
    return extract.associations("staff").select("usi").distinct()


def classify_staff_schools(extract: Extract) -> DataFrame:
    """Return one row per staff-school association, school assignment and district assignment.

    Uses the school assignment's classification, falling back to the district assignment's.
    """
    return _resolve_classification(
        get_staff_schools(extract), get_staff_assignments(extract)
    )


def get_district_assignments(extract: Extract) -> DataFrame:
    """Return one row per staff-school association and assignment at that school's district.

    Unknown districts and job codes are excluded.
    """
    districts = (
        extract["education_orgs"].filter("org_type = 'district'").select("org_id")
    )
    assignments = (
        lookup_join(get_staff_assignments(extract), districts, ["org_id"], "left_semi")
        .join(extract.crosswalk.codes("job_code"), "descriptor_id")
        .withColumnRenamed("org_id", "district_id")
    )
    return (
        get_staff_schools(extract)
        .join(assignments, ["usi", "district_id"])
        .select("usi", "school_id", "district_id", "job_code", "classification")
    )


def build_staff_role_lists(extract: Extract) -> DataFrame:
    """Return each staff member's latest school, alphabetically first classification and roles."""
    staff = (
        classify_staff_schools(extract)
        .groupBy("usi")
        .agg(
            F.max(school_rank("create_date"))["school_id"].alias("latest_school_id"),
            F.min("classification").alias("classification"),
            collect_sorted_list(F.struct("school_id", "classification")).alias("posts"),
        )
    )

    def build_role(assignment: Column) -> Column:
        is_primary = assignment["school_id"] == F.col("latest_school_id")
        return school_role(
            is_primary, assignment["classification"], assignment["school_id"]
        )

    return staff.withColumn("roles", F.transform("posts", build_role)).drop("posts")


def with_main_role(extract: Extract, staff: DataFrame) -> DataFrame:
    """Add `teaches` and `role` to `staff`, which has one row per usi with its minimum classification.

    Unclassified staff default to 'teacher' if they teach; otherwise their role is null.
    """
    teachers = get_teaching_staff(extract).withColumn("teaches", F.lit(True))
    return staff.join(teachers, "usi", "left").withColumns(
        {
            "role": F.expr("coalesce(classification, if(teaches, 'teacher', NULL))"),
            "teaches": F.expr("teaches IS TRUE"),
        }
    )


def get_main_roles(extract: Extract) -> DataFrame:
    """Return the alphabetically first role of each staff member who has one.

    Duplicates do not affect the minimum, so assignments are deduplicated to limit join fan-out.
    """
    assignments = (
        get_staff_assignments(extract)
        .select("usi", "org_id", "classification")
        .distinct()
    )
    staff = (
        _resolve_classification(get_staff_schools(extract), assignments)
        .groupBy("usi")
        .agg(F.min("classification").alias("classification"))
    )
    return (
        with_main_role(extract, staff)
        .filter("role IS NOT NULL")
        .select("usi", "role", "teaches")
    )


def staff_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify staff at each of their schools, preferring school over district assignments."""
    return classify_staff_schools(read_extract(spark, source_dir))


def district_staff_classification(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the district assignments of staff for each school where they work."""
    return get_district_assignments(read_extract(spark, source_dir))


def staff_main_role(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each staff member one role; unclassified staff who teach default to 'teacher'."""
    return get_main_roles(read_extract(spark, source_dir))


def staff_roles(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each staff member's roles by school, marking those at the latest school as primary."""
    return build_staff_role_lists(read_extract(spark, source_dir)).drop(
        "classification"
    )


def _resolve_classification(
    staff_schools: DataFrame, assignments: DataFrame
) -> DataFrame:
    at_school = assignments.selectExpr(
        "usi", "org_id AS school_id", "classification AS at_school"
    )
    at_district = assignments.selectExpr(
        "usi", "org_id AS district_id", "classification AS at_district"
    )
    staff_schools = lookup_join(staff_schools, at_school, ["usi", "school_id"], "left")
    staff_schools = lookup_join(
        staff_schools, at_district, ["usi", "district_id"], "left"
    )
    return staff_schools.selectExpr(
        "usi",
        "school_id",
        "create_date",
        "coalesce(at_school, at_district) AS classification",
    )
