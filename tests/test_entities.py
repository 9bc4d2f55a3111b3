"""Tests for each entity's transformation rules, using handcrafted rows."""

import json
from datetime import datetime

import pytest

from rollbook.entities.academic_sessions import (
    build_school_year_rows,
    build_session_rows,
)
from rollbook.entities.calendars import summarize_district_year_agreement
from rollbook.entities.catalog import ENTITIES
from rollbook.entities.classes import build_classes
from rollbook.entities.courses import build_courses
from rollbook.entities.demographics import build_demographics
from rollbook.entities.enrollments import build_enrollments
from rollbook.entities.orgs import build_orgs
from rollbook.entities.roster import Roster
from rollbook.entities.users import parent_users, staff_users, student_users
from tests.support import rows as r
from tests.support.results import collect_by_key, collect_dicts, only, values
from tests.support.rows import md5


@pytest.mark.parametrize("name", ENTITIES)
def test_empty_extract_returns_empty_entity_with_published_schema(extract, name):
    entity_df = Roster.live(extract())[name]
    assert entity_df.dtypes == list(ENTITIES[name].columns.items())
    assert entity_df.collect() == []


def test_resolves_org_parents(extract):
    source = extract(
        r.org(9, "state"),
        r.org(1, "district", state_id=9),
        r.org(2, "district"),
        r.org(3, "serviceCenter", state_id=9),
        r.school(11, 1),
        r.school(12, 404),
        r.school(13, None),
    )
    expected = {
        "9": None,
        "1": md5(9),
        "2": None,
        "11": md5("uuid-1"),
        "12": None,
        "13": None,
    }
    assert (
        collect_by_key(build_orgs(source), "identifier", "parent.sourcedId") == expected
    )
    repaired_df = build_orgs(source, repair_links=True)
    assert (
        collect_by_key(repaired_df, "identifier", "parent.href")["11"]
        == f"/orgs/{md5(1)}"
    )


def test_session_has_one_row_per_mapped_type(extract):
    source = extract(
        r.school(),
        r.code(1, "Term", "Autumn", "term", "semester"),
        r.code(2, "Term", "Unmapped"),
        r.session(1),
        r.session(2, session_name="Dropped"),
        r.session(1, school_id=404),
    )
    assert values(build_session_rows(source), "sourcedId", "type", "title") == [
        (md5("11-Fall"), "semester", "Autumn"),
        (md5("11-Fall"), "term", "Autumn"),
    ]


def test_school_year_dates_use_mode_across_schools_with_earliest_as_tiebreaker(extract):
    source = extract(
        r.code(1, "Calendar", "Lessons", "TRUE"),
        r.code(2, "Calendar", "Closed", "FALSE"),
        *(r.school(11), r.school(12), r.school(13, None)),
        r.calendar_day(1, 2),
        [
            r.calendar_day(n, 1, calendar_code=name)
            for n in (5, 20)
            for name in ("a", "b")
        ],
        [r.calendar_day(n, 1, school_id=12) for n in (3, 25)],
        r.calendar_day(9, 1, school_id=13),
    )
    assert values(build_school_year_rows(source), "title", "startDate", "endDate") == [
        ("2024-2025", "2025-01-03", "2025-01-20"),
        ("2024-2025", "2025-01-09", "2025-01-09"),
    ]
    agreement_df = summarize_district_year_agreement(source)
    assert collect_by_key(agreement_df, "district_id", "differing_schools") == {
        1: 2,
        None: 0,
    }


@pytest.mark.parametrize("broadcast_limit", ["10MB", "-1"])
def test_course_has_one_row_per_district_year_and_definition(
    extract, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    source = extract(
        *(r.school(11), r.school(12), r.school(13, None)),
        *(r.course(), r.course(org_id=2), r.course(course_code="UNUSED")),
        *(r.offering(), r.offering(school_id=12), r.offering(school_year=2024)),
        r.offering(school_id=13),
        r.offering(local_course_code="X", course_code="art1"),
    )
    in_district = [(f"/orgs/{md5(1)}", md5("1-ART1"))] * 4
    without_district = [("/orgs/", md5("-ART1"))] * 2
    assert (
        values(build_courses(source), "org.href", "sourcedId")
        == without_district + in_district
    )


def test_class_id_is_lowercased_but_links_and_metadata_preserve_case(extract):
    source = extract(
        r.school(),
        r.offering(local_course_code='É"1', course_org_id=9),
        r.section(local_course_code='É"1', class_periods=["P2", None, "P2"]),
        r.section(school_id=404, class_periods=["P1"]),
    )
    row = only(build_classes(source))
    assert row["sourcedId"] == md5('é"1-11-a-fall')
    assert row["terms"][0]["sourcedId"] == md5("11-Fall")
    assert row["course"]["sourcedId"] == md5("9-ART1")
    assert (row["title"], row["periods"]) == ("", "P1,P2")
    assert row["metadata"] == (
        '{"source":{"resource":"sections","naturalKey":{"localCourseCode":"É\\"1",'
        '"schoolid":11,"sectionIdentifier":"A","sessionName":"Fall"}}}'
    )


def test_duplicate_and_unmapped_race_records_count_toward_two_or_more_races(extract):
    races_by_usi = {1: [1], 2: [1, 1], 3: [1, 2], 4: [1, 404], 5: [], 6: [3]}
    source = extract(
        r.code(1, "Race", "A", "asian"),
        r.code(2, "Race", "Declined"),
        r.code(3, "Race", "Both", "asian", "white"),
        [r.person(usi, birth_city=str(usi)) for usi in races_by_usi],
        [
            r.record(usi, "studentRace", descriptor_id=race)
            for usi in races_by_usi
            for race in races_by_usi[usi]
        ],
    )
    demographics_df = build_demographics(source)
    assert values(
        demographics_df, "cityOfBirth", "asian", "demographicRaceTwoOrMoreRaces"
    ) == [
        ("1", "true", "false"),
        ("2", "true", "true"),
        ("3", "true", "true"),
        ("4", "true", "false"),
        ("5", "false", "false"),
        ("6", "true", "true"),
    ]


def test_demographics_last_modified_comes_from_latest_record(extract):
    last_modified = datetime(2025, 2, 1)
    source = extract(
        r.person(1),
        r.record(1, "studentOrg", is_hispanic=True),
        r.record(1, "studentOrg", is_hispanic=False, last_modified_date=last_modified),
    )
    row = only(build_demographics(source))
    assert (row["hispanicOrLatinoEthnicity"], row["dateLastModified"]) == (
        "true",
        last_modified,
    )


def test_enrollments_keep_duplicates_and_require_matching_person_and_section(extract):
    source = extract(
        *(r.section(), r.person(1), r.person(2, "staff")),
        [r.seat(1, begin_date=r.day(2))] * 2,
        r.seat(2, "staff"),
        *(r.seat(2), r.seat(404), r.seat(1, section_identifier="a")),
    )
    assert values(build_enrollments(source), "role", "sourcedId", "user.sourcedId") == [
        *[("student", md5("u1-art-11-a-fall-2025-01-02"), md5("U1"))] * 2,
        ("teacher", md5("u2-art-11-a-fall-"), md5("U2")),
    ]
    repaired_df = build_enrollments(source, repair_links=True)
    assert set(values(repaired_df, "user.sourcedId")) == {md5("STU-U1"), md5("STA-U2")}


def test_student_has_one_row_per_year_and_issuing_org(extract):
    source = extract(
        r.code(1, "Grade", "Five"),
        r.code(2, "StudentId", "Library"),
        r.person(1),
        [
            r.record(1, "studentSchool", descriptor_id=1, school_year=year)
            for year in (2024, None)
        ],
        [
            r.record(1, "studentIdCode", descriptor_id=2, org_id=org)
            for org in (7, None)
        ],
    )
    rows = collect_dicts(student_users(source))
    assert [row["sourcedId"] for row in rows] == [md5("STU-U1")] * 4
    assert [entry["type"] for entry in rows[0]["userIds"]] == [
        "studentUniqueId",
        "Library",
    ]


def test_users_include_people_without_records(extract):
    source = extract(r.person(1), r.person(2, "staff"))
    student = only(student_users(source))
    staff = only(staff_users(source))
    assert (student["username"], student["grades"], student["roles"]) == (
        "",
        [None],
        None,
    )
    assert (staff["userIds"], staff["role"]) == (None, None)
    assert json.loads(staff["metadata"])["source"]["staffClassification"] is None


def test_parent_has_one_row_per_child_and_null_email_without_children(extract):
    email_fields = {
        "email_address": "p@example.test",
        "is_primary": True,
        "do_not_publish": False,
    }
    source = extract(
        *(r.school(), r.person(1), r.person(8, "contact"), r.person(9, "contact")),
        [r.record(usi, "studentSchool", org_id=r.SCHOOL) for usi in (1, 404)],
        [
            r.record(8, "contactStudent", student_usi=child_usi)
            for child_usi in (1, 404)
        ],
        [r.record(usi, "contactEmail", **email_fields) for usi in (8, 9)],
        r.record(8, "contactEmail", **email_fields | {"do_not_publish": None}),
    )
    assert values(parent_users(source), "identifier", "email", "roles.role") == [
        ("U8", "p@example.test", None),
        ("U8", "p@example.test", ["parent"]),
        ("U9", None, None),
    ]
