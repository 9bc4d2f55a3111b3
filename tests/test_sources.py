"""Tests for reading extracts, seed files and the normalized store."""

import json
from datetime import datetime
from types import SimpleNamespace

import pytest
from rollbook.sources.jdbc import Database
from rollbook.sources.normalized import RECORD_TABLES, build_extract_from_normalized
from rollbook.sources.parquet import (
    SchemaError,
    check_schemas,
    read_extract,
    write_extract,
)
from rollbook.sources.schemas import TABLE_SCHEMAS
from tests.support import rows as r
from tests.support.results import to_multiset, collect_dicts, values

MODIFIED_SQL = "TIMESTAMP_NTZ '2025-01-01' lastModifiedDate"
SESSION_SQL = "11 schoolId, 2025 schoolYear, 'Fall' sessionName"
SECTION_SQL = f"{SESSION_SQL}, 'ART' localCourseCode, 'A' sectionIdentifier"
CALENDAR_DATE_SQL = (
    "11 schoolId, 2025 schoolYear, 'main' calendarCode, DATE '2025-01-01' date"
)
NAMES_SQL = f"'Ada' firstName, 'Quill' lastSurname, {MODIFIED_SQL}"
EMAIL_SQL = "5 electronicMailTypeDescriptorId, 'mail' electronicMailAddress, false doNotPublishIndicator"

# Maps each normalized table to a SELECT list for one input row and the expected extract row.
NORMALIZATION_CASES = {
    "descriptor": (
        "1 descriptorId, 'old:term' namespace, 'Autumn' codeValue, 'Autumn' shortDescription",
        r.code(1, "Term", "Autumn", "term"),
    ),
    "descriptorMapping": (
        "'old:term' namespace, 'Autumn' value, 'old:target' mappedNamespace, 'term' mappedValue",
        [],
    ),
    "educationOrganization": (
        "col educationOrganizationId, 'uuid-' || col id, 'Org ' || col nameOfInstitution, "
        f"{MODIFIED_SQL} FROM explode(array(1, 7, 9, 11))",
        r.org(7, "other"),
    ),
    "school": ("11 schoolId, 1 localEducationAgencyId", r.school()),
    "localEducationAgency": (
        "1 localEducationAgencyId, 9 stateEducationAgencyId, 2 parentLocalEducationAgencyId",
        r.org(1, "district", state_id=9, parent_district_id=2),
    ),
    "stateEducationAgency": ("9 stateEducationAgencyId", r.org(9, "state")),
    "session": (
        f"{SESSION_SQL}, DATE '2025-01-01' beginDate, DATE '2025-03-31' endDate, 1 termDescriptorId, "
        f"60 totalInstructionalDays, {MODIFIED_SQL}",
        r.session(1),
    ),
    "calendarDate": (CALENDAR_DATE_SQL, []),
    "calendarDateCalendarEvent": (
        f"{CALENDAR_DATE_SQL}, 2 calendarEventDescriptorId",
        r.calendar_day(1, 2),
    ),
    "course": (
        f"'ART1' courseCode, 1 educationOrganizationId, 'Art' courseTitle, {MODIFIED_SQL}",
        r.course(),
    ),
    "courseOffering": (
        f"{SESSION_SQL}, 'ART' localCourseCode, 'ART1' courseCode, 1 educationOrganizationId",
        r.offering(),
    ),
    "section": (
        f"{SECTION_SQL}, 'R1' locationClassroomIdentificationCode, {MODIFIED_SQL}",
        r.section(classroom_code="R1", class_periods=["P1"]),
    ),
    "sectionClassPeriod": (f"{SECTION_SQL}, 'P1' classPeriodName", []),
    "student": (
        f"1 studentUSI, 'U3' studentUniqueId, 4 birthSexDescriptorId, {NAMES_SQL}",
        r.person(3, sex_descriptor_id=4),
    ),
    "staff": (f"1 staffUSI, 'U4' staffUniqueId, {NAMES_SQL}", r.person(4, "staff")),
    "contact": (
        f"1 contactUSI, 'U5' contactUniqueId, {NAMES_SQL}",
        r.person(5, "contact"),
    ),
    "studentSectionAssociation": (
        f"1 studentUSI, {SECTION_SQL}, {MODIFIED_SQL}",
        r.seat(3),
    ),
    "staffSectionAssociation": (
        f"1 staffUSI, {SECTION_SQL}, 6 classroomPositionDescriptorId, {MODIFIED_SQL}",
        r.seat(4, "staff", position_descriptor_id=6),
    ),
}

EXPECTED_EMAIL_FIELDS = {
    "descriptor_id": 5,
    "email_address": "mail",
    "do_not_publish": False,
}
PERSON_RECORD_CASES = {
    "studentSchool": (
        "1 studentUSI, 11 schoolId, 7 entryGradeLevelDescriptorId, true primarySchool, "
        "DATE '2025-01-02' exitWithdrawDate",
        {
            "usi": 3,
            "org_id": 11,
            "descriptor_id": 7,
            "is_primary": True,
            "exit_date": r.day(2),
        },
    ),
    "studentOrg": (
        "1 studentUSI, 1 educationOrganizationId, true hispanicLatinoEthnicity",
        {"usi": 3, "org_id": 1, "is_hispanic": True},
    ),
    "studentRace": ("1 studentUSI, 8 raceDescriptorId", {"usi": 3, "descriptor_id": 8}),
    "studentEmail": (f"1 studentUSI, {EMAIL_SQL}", {"usi": 3, **EXPECTED_EMAIL_FIELDS}),
    "studentIdCode": (
        "1 studentUSI, 9 studentIdentificationSystemDescriptorId, '007' identificationCode",
        {"usi": 3, "descriptor_id": 9, "identification_code": "007"},
    ),
    "staffEmail": (f"1 staffUSI, {EMAIL_SQL}", {"usi": 4, **EXPECTED_EMAIL_FIELDS}),
    "staffIdCode": (
        "1 staffUSI, 9 staffIdentificationSystemDescriptorId",
        {"usi": 4, "descriptor_id": 9},
    ),
    "staffSchool": (
        "1 staffUSI, 11 schoolId, TIMESTAMP_NTZ '2024-01-01' createDate",
        {"usi": 4, "org_id": 11, "create_date": datetime(2024, 1, 1)},
    ),
    "staffAssignment": (
        "1 staffUSI, 1 educationOrganizationId, 3 staffClassificationDescriptorId",
        {"usi": 4, "org_id": 1, "descriptor_id": 3},
    ),
    "staffOffice": (
        "1 staffUSI, 'Desk' contactTitle",
        {"usi": 4, "contact_title": "Desk"},
    ),
    "contactEmail": (
        f"1 contactUSI, {EMAIL_SQL}, true primaryEmailAddressIndicator",
        {"usi": 5, "is_primary": True, **EXPECTED_EMAIL_FIELDS},
    ),
    "contactStudent": ("1 contactUSI, 1 studentUSI", {"usi": 5, "student_usi": 3}),
}


def test_builds_extract_from_all_normalized_tables(spark, extract, tmp_path):
    cases = NORMALIZATION_CASES | {
        RECORD_TABLES[kind]: (select_list, r.record(kind=kind, **fields))
        for kind, (select_list, fields) in PERSON_RECORD_CASES.items()
    }
    assert len(cases) == 30

    def load_table(table):
        df = spark.sql(f"SELECT {cases[table][0]}")
        return df.toDF(*(column.lower() for column in df.columns))

    extract_dir = str(tmp_path / "stacked")
    namespaces = {"old:term": "uri://core/Term", "old:target": "uri://roster/Term"}
    write_extract(build_extract_from_normalized(load_table, namespaces), extract_dir)
    check_schemas(spark, extract_dir, TABLE_SCHEMAS)
    actual = read_extract(spark, extract_dir)
    expected = extract(*(row for _, row in cases.values()))
    for table in TABLE_SCHEMAS:
        assert to_multiset(collect_dicts(actual[table])) == to_multiset(
            collect_dicts(expected[table])
        ), table


def test_large_tables_use_partitioned_jdbc_reads(spark):
    def fake_jdbc(url, table, properties, **partition_options):
        if partition_options:
            return partition_options
        return spark.sql(f"SELECT * FROM {table}".replace("store.", ""))

    spark.range(5, 10).toDF("studentUSI").createOrReplaceTempView("pupil")
    spark.range(3).createOrReplaceTempView("code")
    database = Database(
        SimpleNamespace(read=SimpleNamespace(jdbc=fake_jdbc)), "jdbc:none", "store"
    )
    expected_options = {
        "column": "studentusi",
        "lowerBound": 5,
        "upperBound": 10,
        "numPartitions": 16,
    }
    assert database.read("pupil") == expected_options
    assert database.read("code").count() == 3


def test_schema_error_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    invalid_df = spark.sql(
        "SELECT 'ART1' course_code, '1' org_id, 'Art' course_title, 1 extra"
    )
    invalid_df.write.parquet(str(tmp_path / "course_catalog.parquet"))
    with pytest.raises(
        SchemaError, match="org_id .* is string; .*modified_date .* is missing"
    ):
        check_schemas(spark, str(tmp_path), ["course_catalog"])
