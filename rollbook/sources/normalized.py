"""Build an extract from the thirty normalized tables of the operational store.

The extract unions the store's subtype tables and narrow child tables, so that jobs read a few
large tables instead of many small ones.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.ordering import collect_sorted_list
from rollbook.operators.grouping import union_by_name
from rollbook.sources.extract import Extract
from rollbook.sources.schemas import SECTION_KEY, conform_to_schema

TableLoader = Callable[[str], DataFrame]

# Source USIs start at 1 per person type, so they are interleaved in this order to avoid collisions.
_PERSON_TYPES = ("student", "staff", "contact")

# Source table for each kind of person record.
RECORD_TABLES = {
    "studentSchool": "studentSchoolAssociation",
    "studentOrg": "studentEducationOrganizationAssociation",
    "studentRace": "studentEducationOrganizationAssociationRace",
    "studentEmail": "studentEducationOrganizationAssociationElectronicMail",
    "studentIdCode": "studentEducationOrganizationAssociationStudentIdentifica_c15030",
    "staffEmail": "staffElectronicMail",
    "staffIdCode": "staffIdentificationCode",
    "staffSchool": "staffSchoolAssociation",
    "staffAssignment": "staffEducationOrganizationAssignmentAssociation",
    "staffOffice": "staffEducationOrganizationContactAssociation",
    "contactEmail": "contactElectronicMail",
    "contactStudent": "studentContactAssociation",
}

# Source descriptor column for each kind of person record that has one.
RECORD_DESCRIPTORS = {
    "studentSchool": "entryGradeLevelDescriptorId",
    "studentRace": "raceDescriptorId",
    "studentEmail": "electronicMailTypeDescriptorId",
    "studentIdCode": "studentIdentificationSystemDescriptorId",
    "staffEmail": "electronicMailTypeDescriptorId",
    "staffIdCode": "staffIdentificationSystemDescriptorId",
    "staffAssignment": "staffClassificationDescriptorId",
    "contactEmail": "electronicMailTypeDescriptorId",
}

# Source column renames per extract table, for names that differ by more than case and underscores.
_COLUMN_RENAMES = {
    "descriptor_mappings": {"value": "code_value"},
    "education_orgs": {"id": "org_uuid", "nameOfInstitution": "org_name"},
    "calendar_dates": {
        "date": "calendar_date",
        "calendarEventDescriptorId": "event_descriptor_id",
    },
    "course_catalog": {"educationOrganizationId": "org_id"},
    "course_offerings": {"educationOrganizationId": "course_org_id"},
    "sections": {"locationClassroomIdentificationCode": "classroom_code"},
    "people": {
        "birthSexDescriptorId": "sex_descriptor_id",
        "birthCountryDescriptorId": "country_descriptor_id",
        "birthStateAbbreviationDescriptorId": "state_descriptor_id",
    },
    "person_records": {
        "educationOrganizationId": "org_id",
        "schoolId": "org_id",
        "exitWithdrawDate": "exit_date",
        "primarySchool": "is_primary",
        "primaryEmailAddressIndicator": "is_primary",
        "hispanicLatinoEthnicity": "is_hispanic",
        "doNotPublishIndicator": "do_not_publish",
        "electronicMailAddress": "email_address",
    },
    "section_associations": {"classroomPositionDescriptorId": "position_descriptor_id"},
}


def build_extract_from_normalized(
    load: TableLoader, namespaces: Mapping[str, str] | None = None
) -> Extract:
    """Build an extract from the source tables that `load` returns by name. Its call log is empty.

    `namespaces` remaps the source descriptor namespaces, primarily to move target vocabularies to
    `uri://roster/<kind>`.
    """
    source_loaders: dict[str, Callable[[], list[DataFrame]]] = {
        "descriptors": lambda: [load("descriptor")],
        "descriptor_mappings": lambda: [load("descriptorMapping")],
        "education_orgs": lambda: [_load_organizations(load)],
        "school_sessions": lambda: [load("session")],
        "calendar_dates": lambda: [_load_calendar(load)],
        "course_catalog": lambda: [load("course")],
        "course_offerings": lambda: [load("courseOffering")],
        "sections": lambda: [_load_sections(load)],
        "people": lambda: [
            _load_people(load, person_type) for person_type in _PERSON_TYPES
        ],
        "person_records": lambda: [_load_records(load, kind) for kind in RECORD_TABLES],
        "section_associations": lambda: [
            _load_section_associations(load, "student"),
            _load_section_associations(load, "staff"),
        ],
        "api_calls": lambda: [load("descriptor").select().limit(0)],
    }

    def build_table(table: str) -> DataFrame:
        renamed_dfs = (
            part.withColumnsRenamed(_COLUMN_RENAMES.get(table, {}))
            for part in source_loaders[table]()
        )
        df = union_by_name(conform_to_schema(part, table) for part in renamed_dfs)
        namespace_columns = [
            column for column in df.columns if column.endswith("namespace")
        ]
        return (
            df.replace(dict(namespaces), subset=namespace_columns)
            if namespaces and namespace_columns
            else df
        )

    return Extract(build_table)


def _load_organizations(load: TableLoader) -> DataFrame:
    subtypes = [
        load("school").selectExpr(
            "schoolId AS org_id",
            "'school' AS org_type",
            "localEducationAgencyId AS district_id",
        ),
        load("localEducationAgency").selectExpr(
            "localEducationAgencyId AS org_id",
            "'district' AS org_type",
            "stateEducationAgencyId AS state_id",
            "parentLocalEducationAgencyId AS parent_district_id",
        ),
        load("stateEducationAgency").selectExpr(
            "stateEducationAgencyId AS org_id", "'state' AS org_type"
        ),
    ]
    hierarchy = union_by_name(
        conform_to_schema(subtype, "education_orgs") for subtype in subtypes
    )
    orgs = load("educationOrganization").withColumnRenamed(
        "educationOrganizationId", "org_id"
    )
    return orgs.join(
        hierarchy.drop("org_uuid", "org_name", "last_modified_date"), "org_id", "left"
    ).fillna({"org_type": "other"})


def _load_calendar(load: TableLoader) -> DataFrame:
    join_keys = ["schoolId", "schoolYear", "calendarCode", "date"]
    return (
        load("calendarDate")
        .select(*join_keys)
        .join(load("calendarDateCalendarEvent"), join_keys, "left")
    )


def _load_sections(load: TableLoader) -> DataFrame:
    join_keys = [column.replace("_", "") for column in SECTION_KEY]
    periods_by_section = load("sectionClassPeriod").groupBy(*join_keys)
    return load("section").join(
        periods_by_section.agg(
            collect_sorted_list("classPeriodName").alias("class_periods")
        ),
        join_keys,
        "left",
    )


def _load_people(load: TableLoader, person_type: str) -> DataFrame:
    people = _with_person_key(load(person_type), person_type)
    return people.withColumnRenamed(f"{person_type}UniqueId", "unique_id")


def _load_section_associations(load: TableLoader, person_type: str) -> DataFrame:
    return _with_person_key(load(f"{person_type}SectionAssociation"), person_type)


def _load_records(load: TableLoader, kind: str) -> DataFrame:
    owner_type = next(
        person_type for person_type in _PERSON_TYPES if kind.startswith(person_type)
    )
    student_usi_expr = _usi_expr("student") if kind == "contactStudent" else "NULL"
    columns = {
        "kind": F.lit(kind),
        "descriptor_id": F.expr(RECORD_DESCRIPTORS.get(kind, "NULL")),
        "student_usi": F.expr(student_usi_expr),
    }
    return (
        _with_person_key(load(RECORD_TABLES[kind]), owner_type)
        .withColumns(columns)
        .drop("studentUSI")
    )


def _with_person_key(df: DataFrame, person_type: str) -> DataFrame:
    return df.withColumns(
        {"usi": F.expr(_usi_expr(person_type)), "person_type": F.lit(person_type)}
    )


def _usi_expr(person_type: str) -> str:
    return f"bigint({person_type}USI) * {len(_PERSON_TYPES)} + {_PERSON_TYPES.index(person_type)}"
